"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows of a group (such as a language) are the leaves of a tree in which every
eight consecutive nodes become one. The groups' own roots are the leaves of a
last tree, whose root stands for the whole dataset. A row's proof is the list of
its neighbours' digests on the way up: with it, anyone can check one row against
the root without reading the others.

A leaf's rank is written in digits of base eight. Grouping by all digits but the
last nests eight children in a struct, grouping by all but the last two nests
those, and so on. After four digits a block of at most 4,096 leaves is one row,
and the blocks' digests are the leaves of the next pass. Proofs come out of the
nested rows by exploding them again; only whole blocks are joined with what lies
above them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import materialize
from marquee.sources.tables import table_scan

#: Nodes that become one, and levels of the tree in one block.
FAN_OUT, LEVELS = 8, 4
#: More levels than a table of 64-bit size can have.
MOST_LEVELS = 21
#: What a document's leaf covers, in this order.
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column) -> Column:
    """The digest of one row: each value with its length before it, ``-`` for a null."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the neighbours in its proof."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def siblings(path: Column) -> Column:
    """All neighbours' digests of a proof as one string, from the leaf up."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def _ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``grp``, ``key``, ``digest``, ``item``) with their rank ``at`` in the group and the tree's ``height``.

    Ranges of the order are counted first, so no task sees a whole group.
    """
    rows = materialize(leaves.withColumn("row", F.monotonically_increasing_id()))
    order = ["key", "digest", "row"]
    slabs = materialize(rows.repartitionByRange("grp", *order).withColumn("slab", F.spark_partition_id()))
    counts = slabs.groupBy(F.col("grp").alias("g"), F.col("slab").alias("s")).agg(F.count("*").alias("n"))
    whole = Window.partitionBy("g")
    before = F.sum("n").over(whole.orderBy("s")) - F.col("n")
    size = F.sum("n").over(whole)
    height = sum((size > F.lit(FAN_OUT**k)).cast("int") for k in range(MOST_LEVELS))
    counts = counts.select("g", "s", before.alias("before"), height.alias("height"))
    own = F.row_number().over(Window.partitionBy("slab", "grp").orderBy(*order)) - 1
    joined = slabs.withColumn("own", own).join(counts, (F.col("slab") == F.col("s")) & F.col("grp").eqNullSafe(F.col("g")))
    return joined.select("grp", (F.col("own") + F.col("before")).alias("at"), "height", "digest", "item")


def _nested(nodes: DataFrame) -> DataFrame:
    """One row per block of up to 4,096 consecutive ``nodes``, with its digest and all of them inside ``item``."""
    digits = [f"digit{k}" for k in range(1, LEVELS + 1)]
    places = [F.expr(f"at div {FAN_OUT**k} % {FAN_OUT}").alias(name) for k, name in enumerate(digits)]
    rows = nodes.select("grp", F.expr(f"at div {FAN_OUT**LEVELS}").alias("block"), "height", *places, "digest", "item")
    rows = rows.repartition("grp", "block")
    for level, digit in enumerate(digits, start=1):
        left = ["grp", "block", "height", *digits[level:]]
        rows = rows.groupBy(*left).agg(F.sort_array(F.collect_list(F.struct(digit, "digest", "item"))).alias("nodes"))
        own = F.sha2(F.array_join("nodes.digest", ""), 256)
        # A tree that is complete below this level passes its root on.
        digest = F.when(F.col("height") >= level, own).otherwise(F.col("nodes")[0]["digest"])
        rows = rows.select(*left, digest.alias("digest"), F.struct("nodes").alias("item"))
    return rows


def _unnested(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes inside ``blocks``, each with the proof from itself to the root.

    ``above`` has the proof of each block by ``grp`` and ``at``.
    """
    carried = [c for c in above.columns if c not in ("grp", "at", "path", "digest", "item")]
    own = above.select(F.col("grp").alias("g"), "at", "path", *carried)
    rows = blocks.join(own, F.col("grp").eqNullSafe(F.col("g")) & (F.col("block") == F.col("at")))
    rows = rows.select("grp", F.col("block").alias("at"), "height", "path", *carried, "digest", "item")
    for level in range(LEVELS, 0, -1):
        rows = rows.select("grp", "at", "height", "path", *carried, F.col("item.nodes.digest").alias("run"), F.posexplode("item.nodes").alias("pos", "node"))
        around = F.struct(
            F.array_join(F.slice("run", F.lit(1), F.col("pos")), "").alias("before"),
            F.array_join(F.slice("run", F.col("pos") + 2, F.lit(FAN_OUT)), "").alias("after"),
        )
        path = F.when(F.col("height") >= level, F.concat(F.array(around), "path")).otherwise(F.col("path"))
        at = F.col("at") * FAN_OUT + F.col("node")[f"digit{level}"]
        rows = rows.select("grp", at.alias("at"), "height", path.alias("path"), *carried, "node.digest", "node.item")
    return rows.drop("height")


def _tree(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every pass, lowest first, and one row per group with its root."""
    nodes = _ranked(leaves)
    passes = []
    while True:
        blocks = materialize(_nested(nodes))
        passes.append(blocks)
        nodes = blocks.select("grp", F.col("block").alias("at"), (F.col("height") - LEVELS).alias("height"), "digest", F.lit(None).cast("string").alias("item"))
        if blocks.where(F.col("height") > LEVELS).isEmpty():
            return passes, nodes


def merkle_proofs(leaves: DataFrame, group: str, order: str, digest: str, keep: list[str]) -> DataFrame:
    """Subroot, root and proof of every row of ``leaves``.

    ``digest`` names the column with the rows' own digests. Leaves of a ``group``
    ascend by ``order``, nulls first, and rows that tie by their digest. A null
    group is a group of its own and comes first. Returns the columns ``keep``,
    then ``leaf``, ``subroot``, ``root`` and ``path``, an array with the digests
    ``before`` and ``after`` the row's own node on each level. Other columns of
    ``leaves`` play no part. An empty table has no rows.
    """
    item = F.struct(*[F.col(name).alias(f"kept{k}") for k, name in enumerate(keep)], F.lit(0).alias("end"))
    rows = leaves.select(F.col(group).alias("grp"), F.col(order).alias("key"), F.col(digest).alias("digest"), item.alias("item"))
    passes, subroots = _tree(rows)
    named = subroots.select(F.lit(0).alias("grp"), F.col("grp").alias("key"), "digest", F.col("grp").alias("item"))
    upper, root = _tree(named)
    above = root.select("grp", "at", F.array().cast("array<struct<before:string,after:string>>").alias("path"), F.col("digest").alias("root"))
    for blocks in reversed(upper):
        above = _unnested(blocks, above)
    above = above.select(F.col("item").alias("grp"), F.lit(0).alias("at"), "path", "root", F.col("digest").alias("subroot"))
    for blocks in reversed(passes):
        above = _unnested(blocks, above)
    kept = [F.col("item")[f"kept{k}"].alias(name) for k, name in enumerate(keep)]
    return above.select(*kept, F.col("digest").alias("leaf"), "subroot", "root", "path")


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The proof of every document, with a tree per language."""
    docs = table_scan(spark, source_dir, "documents")
    leaves = docs.select("doc_id", "lang", leaf_digest(*[F.col(c) for c in DOCUMENT_FIELDS]).alias("own"))
    return merkle_proofs(leaves, "lang", "doc_id", "own", ["doc_id"])

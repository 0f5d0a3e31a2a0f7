"""Removal of lines that spread over many sites.

A line's spread is the number of distinct sites (``source``) it stands on. A
HyperLogLog sketch of sites per line hash gives it with partial aggregation, so
a line that fills a third of the corpus is reduced before the shuffle. Where
the estimate is too near the threshold to tell, the distinct sites are counted.

Lines such as "And." reach many sites by chance, the more the larger the corpus
is. How often chance gives a line follows from how often its words stand
elsewhere and how many lines have as many words. A line must stand in clearly
more documents than that; for a line of many words, that is next to none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import materialize
from marquee.sources.tables import table_scan

#: Registers of a sketch, as a power of two: a relative error of about 1.6 %.
REGISTERS = 12
#: Estimates within this share of the threshold are counted exactly.
NEAR = 0.1
#: How much likelier a word is beside the other words of its line than elsewhere, at most.
COMPANY = 30.0
#: Hashes of lines that may be copied to every task (8 MB).
FEW = 1_000_000
#: What separates words.
NO_WORD = r"[^\p{L}\p{N}]+"


def words_of(text: Column) -> Column:
    """The words of a lower-case text, in order."""
    return F.array_remove(F.split(text, NO_WORD), "")


def lines_of(docs: DataFrame) -> DataFrame:
    """Each line that isn't blank: ``in_doc``, ``site``, ``at``, ``line`` and its ``hash``.

    Case and outer white space don't count.
    """
    lines = docs.where("doc_id is not null").select(F.col("doc_id").alias("in_doc"), F.col("source").alias("site"), F.posexplode(F.split(F.lower("text"), "\n")).alias("at", "line"))
    return lines.withColumn("line", F.trim("line", F.lit(" \t\r"))).where("line != ''").withColumn("hash", F.xxhash64("line"))


def above_chance(found: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``hash`` and ``first_doc`` of each line in ``found`` that stands in clearly more documents than chance gives.

    ``found`` has ``hash``, ``first_doc``, ``n`` (times the line stands) and
    ``in_docs``. A line without words is never above chance.
    """
    lengths = lines.groupBy("length").agg(F.count("*").alias("as_long"))
    words = docs.where("doc_id is not null").select(F.explode(words_of(F.lower("text"))).alias("word"))
    words = materialize(words.groupBy("word").agg(F.count("*").alias("times")))
    total = words.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]

    # Few lines are left, mostly; then a copy of their hashes goes to every task.
    hashes = found.select("hash")
    hashes = F.broadcast(hashes) if found.count() <= FEW else hashes
    texts = lines_of(docs).join(hashes, "hash", "left_semi").groupBy("hash").agg(F.first("line").alias("line"))
    own = found.join(texts, "hash").withColumn("words", words_of(F.col("line")))
    own = own.select("hash", "first_doc", "n", "in_docs", F.size("words").alias("length"), F.explode("words").alias("word"))
    own = own.groupBy(*own.columns).agg(F.count("*").alias("in_line"))
    share = F.greatest(F.col("times") - F.col("n") * F.col("in_line"), F.lit(0)) / F.lit(float(max(total, 1)))
    shares = own.join(words, "word").withColumn("share", share).groupBy("hash", "first_doc", "n", "in_docs", "length")
    # The rarest word counts as it is, the others as likelier in its company.
    shares = shares.agg(F.min("share").alias("rarest"), F.sum(F.when(F.col("share") > 0, F.col("in_line") * F.log(F.least(F.lit(1.0), COMPANY * F.col("share"))))).alias("others"))
    others = F.exp("others") / F.least(F.lit(1.0), COMPANY * F.col("rarest"))
    chance = F.when(F.col("rarest") > 0, (F.col("as_long") - F.col("n")) * F.col("rarest") * others).otherwise(F.lit(0.0))
    return shares.join(lengths, "length").where(F.col("in_docs") > 4 * chance + 10 * F.sqrt(chance)).select("hash", "first_doc")


def spread_lines(lines: DataFrame, docs: DataFrame, min_sites: int) -> DataFrame:
    """Lines of ``docs`` on at least ``min_sites`` sites, not by chance: ``hash`` and ``first_doc``, the least id."""
    # A line on n sites stands at least n times, so the others need no sketch.
    often = lines.groupBy("hash").agg(F.count("*").alias("n"), F.min("in_doc").alias("first_doc")).where(F.col("n") >= min_sites)
    sites = lines.where("site is not null")
    sketched = sites.join(often, "hash").groupBy("hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(REGISTERS))).alias("sites"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("in_doc"), F.lit(REGISTERS))).alias("in_docs"),
        F.min("first_doc").alias("first_doc"),
        F.max("n").alias("n"),
    )
    sketched = materialize(sketched)
    near = F.abs(F.col("sites") - min_sites) <= F.greatest(F.lit(1.0), F.lit(NEAR * min_sites))
    counted = sites.select("hash", "site").join(sketched.where(near).select("hash", "first_doc"), "hash").groupBy("hash", "site").agg(F.min("first_doc").alias("first_doc"))
    counted = counted.groupBy("hash").agg(F.count("*").alias("sites"), F.min("first_doc").alias("first_doc"))
    clear = sketched.where(~near).select("hash", "sites", "first_doc").union(counted.select("hash", "sites", "first_doc"))
    spread = materialize(clear.where(F.col("sites") >= min_sites).join(sketched.select("hash", "in_docs", "n"), "hash"))
    return above_chance(spread, lines, docs)


def remove_spread_lines(docs: DataFrame, min_sites: int = 3) -> DataFrame:
    """``docs`` without lines that stand on ``min_sites`` or more sites.

    ``docs`` has ``doc_id``, ``text``, ``source``. Lines are compared without
    case and outer white space. The document with the least id keeps such a
    line, so of a page that was copied to many sites one stays whole. Lines
    that reach as many sites by chance stay everywhere. All columns stay; ``text`` is replaced, and ``lines_removed`` and ``emptied``
    (nothing but white space is left of a text that lost lines) are added.

    Blank lines, null texts, rows without an id and null sources count for no
    site; rows without an id stay as they are. Rows that share an id lose the
    lines that either of them would.
    """
    docs = docs.drop("lines_removed", "emptied")
    lines = materialize(lines_of(docs).select("in_doc", "site", "at", "hash", F.size(words_of(F.col("line"))).alias("length")))
    spread = spread_lines(lines, docs, min_sites)
    found = lines.join(spread, "hash").where("in_doc > first_doc").groupBy("in_doc").agg(F.collect_set("at").alias("gone"))
    # In a struct, the columns of docs can't clash with the ones made here.
    joined = docs.select(F.col("doc_id").alias("own_id"), "text", F.struct("*").alias("row")).join(found, F.col("own_id") == F.col("in_doc"), "left")
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("gone", at))
    joined = joined.withColumn("new_text", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
    removed = F.when(F.col("gone").isNull(), F.lit(0)).otherwise(F.size("gone"))
    emptied = F.col("gone").isNotNull() & ~F.coalesce(F.col("new_text").rlike(r"\S"), F.lit(False))
    columns = [(F.col("new_text") if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns]
    return joined.select(*columns, removed.alias("lines_removed"), emptied.alias("emptied"))


def documents_without_spread_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without boilerplate shared by three or more sites."""
    docs = table_scan(spark, source_dir, "documents").select("doc_id", "text", "source")
    return remove_spread_lines(docs)

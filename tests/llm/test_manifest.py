"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marquee.llm.manifest import DOCUMENT_FIELDS, document_proofs, fold, leaf_digest, merkle_proofs, siblings


def digest(text):
    return sha256(text.encode()).hexdigest()


def row_digest(row, fields):
    return digest("".join("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in fields))


def tree(nodes):
    """The root over ``nodes``, and per node its neighbours' digests on each level."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, place, strict=True):
            begin = at // 8 * 8
            path.append(("".join(nodes[begin:at]), "".join(nodes[at + 1 : begin + 8])))
        nodes = [digest("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)]
        place = [at // 8 for at in place]
    return nodes[0], paths


def expected(rows, fields, group, order):
    groups = {}
    for row in rows:
        groups.setdefault(row[group], []).append((row[order] is not None, row[order] or 0, row_digest(row, fields)))
    names = sorted(groups, key=lambda g: (g is not None, str(g).encode()))
    inner = [tree([leaf for _, _, leaf in sorted(groups[name])]) for name in names]
    root, upper = tree([subroot for subroot, _ in inner])
    out = []
    for name, (subroot, paths), above in zip(names, inner, upper, strict=True):
        for (known, key, leaf), path in zip(sorted(groups[name]), paths, strict=True):
            out.append((key if known else None, leaf, subroot, root, tuple(path + above)))
    return sorted(out, key=str)


def found(proofs):
    return sorted(((r.doc_id, r.leaf, r.subroot, r.root, tuple(tuple(level) for level in r.path)) for r in proofs.collect()), key=str)


def proofs_of(df):
    leaves = df.withColumn("own", leaf_digest(*[F.col(c) for c in ("doc_id", "lang", "text")]))
    return merkle_proofs(leaves, "lang", "doc_id", "own", ["doc_id"])


def test_groups_of_all_sizes(spark):
    # Group sizes around powers of eight; the largest spans more than one block.
    sizes = {None: 3, "a": 1, "b": 8, "c": 9, "é": 65, "z": 4200}
    rows = [(k * 3, name, f"text {name} {k}" if k % 5 else None) for name, n in sizes.items() for k in range(n)]
    rows += [(None, "b", "no id"), (0, "b", "text b 0"), (0, "b", "text b 0"), (3, "c", "")]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(7)
    assert found(proofs_of(df)) == expected(df.collect(), ("doc_id", "lang", "text"), "lang", "doc_id")


def test_one_row_no_row_and_clashing_columns(spark):
    df = spark.createDataFrame([(1, "x", "t")], "doc_id long, lang string, text string")
    extra = df.selectExpr("*", *[f"7 as {n}" for n in ("grp", "at", "block", "height", "digest", "item", "path", "root", "leaf", "slab")])
    only = found(proofs_of(extra))
    assert only == expected(df.collect(), ("doc_id", "lang", "text"), "lang", "doc_id")
    assert only[0][1] == only[0][2] == only[0][3] and only[0][4] == ()
    assert proofs_of(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_and_an_altered_leaf(spark, data_root, folder):
    proofs = document_proofs(spark, f"{data_root}/{folder}")
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    assert found(proofs) == expected(docs.collect(), DOCUMENT_FIELDS, "lang", "doc_id")
    other = F.sha2(F.concat("leaf", F.lit("x")), 256)
    checked = proofs.select((fold(F.col("leaf"), F.col("path")) == F.col("root")).alias("same"), (fold(other, F.col("path")) == F.col("root")).alias("altered"), siblings(F.col("path")).alias("s"))
    assert checked.where("not same or altered or length(s) % 64 <> 0").count() == 0

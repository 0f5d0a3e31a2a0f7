"""Near-duplicate documents by one-permutation MinHash.

1. Each text becomes a set of word shingles, and one hash function deals the
   set into bins. The least hash of each bin is the signature; an empty bin
   borrows from a bin that holds one, chosen at random but alike for all texts
   (optimal densification).
2. Texts with equal sets form a class, and one document stands for the class.
3. Bands of the signature are buckets. Every member of a bucket gets one edge
   to the bucket's smallest id, so a bucket of n texts makes n - 1 edges.
   Connected edges are a cluster: texts that may be alike.
4. Within clusters the full sets decide. A large cluster is cut into blocks
   and each pair of blocks is a task of its own; a task returns a spanning
   forest of the links that hold, never the pairs.

No text, partner or bucket is capped. Two texts whose similarity is exactly
the threshold of 80 % share no bucket in about 2 of 10,000 cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.graphs import components
from marquee.llm.words import mix, numbers, shingles, word_hashes
from marquee.session import materialize
from marquee.sources.tables import table_scan

BINS = 256
BANDS, ROWS = 36, 7
#: Documents and shingles in one block of a cluster.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 2_000_000

#: For each empty bin (row), the rank of every other bin as its donor.
_DONORS = np.argsort(np.argsort(numbers(BINS * BINS, 31).reshape(BINS, BINS), axis=1), axis=1)
_ROW_FACTORS = numbers(ROWS, 37) | np.uint64(1)
_BAND_SALTS = numbers(BANDS, 41)


def signature(distinct: np.ndarray) -> np.ndarray:
    """The densified least hash per bin of a sorted, non-empty set of hashes."""
    bins = (distinct >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    full = bins[first]
    out = np.zeros(BINS, np.uint64)
    out[full] = distinct[first]
    empty = np.setdiff1d(np.arange(BINS), full, assume_unique=True)
    if len(empty):
        out[empty] = out[full[np.argmin(_DONORS[np.ix_(empty, full)], axis=1)]]
    return out


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One bucket key per band; the band is part of the key."""
    rows = sketch[: BANDS * ROWS].reshape(BANDS, ROWS)
    return mix((rows * _ROW_FACTORS).sum(axis=1, dtype=np.uint64) + _BAND_SALTS)


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text."""
    hashes, begin = shingles(*word_hashes(texts), width)
    for a, b in zip(begin[:-1], begin[1:], strict=True):
        yield np.unique(hashes[a:b])


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set and its bucket keys."""

    def sign(batches):
        for batch in _slices(batches):
            sizes, digests, keys = [], [], []
            for distinct in _sets(batch.column(1), width):
                sizes.append(len(distinct))
                digests.append(mix(distinct).sum(dtype=np.uint64).tobytes() + mix(distinct + np.uint64(1)).sum(dtype=np.uint64).tobytes())
                keys.append(band_keys(signature(distinct)).view(np.int64) if len(distinct) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "keys"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, n_shingles long, digest binary, keys array<long>")


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The component of each set, as the position of its first member.

    Sets are linked if 100 * intersection >= ``percent`` * union, counted on
    all of their elements.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[element] > 1
    owner, element = owner[shared], element[shared]
    common = np.zeros((len(sets), len(sets)))
    if len(element):
        # Elements that the same sets hold are one column with a weight.
        order = np.argsort(element, kind="stable")
        owner, element = owner[order], element[order]
        begin = np.flatnonzero(np.diff(element, prepend=-1))
        _, column, weight = np.unique(np.add.reduceat(numbers(len(sets), 43)[owner], begin), return_index=True, return_counts=True)
        end = np.append(begin[1:], len(element))
        for at in range(0, len(column), 2048):
            part = column[at : at + 2048]
            held = np.zeros((len(sets), len(part)))
            lengths = end[part] - begin[part]
            places = np.arange(lengths.sum()) + np.repeat(begin[part] - np.cumsum(lengths) + lengths, lengths)
            held[owner[places], np.repeat(np.arange(len(part)), lengths)] = 1
            common += (held * weight[at : at + 2048]) @ held.T
    near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    label = np.full(len(sets), -1)
    for k in range(len(sets)):
        if label[k] < 0:
            front = np.array([k])
            while len(front):
                label[front] = k
                front = np.flatnonzero(near[front].any(axis=0) & (label < 0))
    return label


def _confirmed(docs: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect what the full sets link within clusters."""

    def shingle(batches):
        for batch in _slices(batches):
            sets = pa.array([s.tobytes() for s in _sets(batch.column(0), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], sets], ["doc_id", "cluster", "blocks", "shingles"])

    def links(table: pa.Table) -> pa.Table:
        ids = np.array(table.column("doc_id").to_pylist())
        order = np.argsort(ids)
        sets = [np.frombuffer(table.column("shingles")[int(k)].as_buffer(), np.uint64) for k in order]
        ids = ids[order]
        first = ids[linked(sets, percent)]
        return pa.table({"a": ids[first != ids], "b": first[first != ids]})

    load = clusters.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_DOCS), F.ceil(F.col("s") / BLOCK_SHINGLES)).cast("int")
    members = clusters.join(load.select("cluster", blocks.alias("blocks")), "cluster").select("doc_id", "cluster", "blocks")
    sets = docs.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id").select("text", "doc_id", "cluster", "blocks")
    sets = sets.mapInArrow(shingle, "doc_id long, cluster long, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "shingles")
    return pairs.groupBy("cluster", "i", "j").applyInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents.

    ``docs`` has ``doc_id`` and ``text``; words are what stands between ASCII
    white space, with A-Z lower-cased. Two documents are linked if their sets of
    ``width``-word shingles overlap by ``percent`` of their union. Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is the
    document itself).

    A null or empty text has no shingles and no links. Rows that share an id
    count as one document. A row without an id is kept, with a null component.
    """
    signed = materialize(signatures(docs, width))
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(usable.groupBy("digest").agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("n_shingles"), F.max("keys").alias("keys")))
    buckets = classes.select("node", F.explode("keys").alias("key"))
    centres = buckets.groupBy("key").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("centre < last")
    stars = buckets.join(centres, "key").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    reached = components(stars)
    clusters = reached.union(reached.select("component", "component").distinct()).toDF("doc_id", "cluster")
    clusters = clusters.join(classes.select(F.col("node").alias("doc_id"), "n_shingles"), "doc_id")
    found = components(_confirmed(docs, clusters, width, percent)).withColumnRenamed("component", "found")
    named = classes.join(found, "node", "left").select("digest", F.coalesce("found", "node").alias("class"))
    named = named.withColumnRenamed("digest", "its_digest")
    match = (F.col("digest") == F.col("its_digest")) & F.col("doc_id").isNotNull()
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id"))
    out = signed.join(named, match, "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat another one in at least 85 % of their shingles."""
    return near_duplicates(table_scan(spark, source_dir, "documents"), percent=85)

"""Exact similarity join of documents by the Jaccard overlap of their word n-grams.

Two facts save most of the work without losing a link:

- A set that is linked with another shares nearly all of its n-grams. So the few
  it may lack, plus one, hold a common n-gram, and taking the rarest ones first
  keeps the index lists short. In a list, entries lie in blocks of equal set size,
  each sorted by position; from a certain position on, too few n-grams are left
  for the required overlap, and the rest of the block is skipped.
- Sets that are much alike form a family. A list names a family once, however
  many members it has. The overlap of one member with another set follows from
  that of the family's first member by adding and subtracting only the n-grams in
  which the two members differ.

The steps: equal sets become one (``_measured``); sets whose n-grams mostly stand
nowhere else are left out (``_promising``); the others are put into families
(``_families``) and index lists, which tell the pairs of families that may hold
links (``_meetings``); these are compared on their full sets (``_links``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.graphs import components
from marquee.llm.words import mix, numbers, shingles, word_hashes
from marquee.operators.joins import salted_inner_join
from marquee.session import materialize
from marquee.sources.tables import table_scan

#: Share of all n-grams (by hash) on which documents are tested at first.
TESTED = 0.3
#: Tested n-grams, and entries of index lists, in one task.
BUCKET, LISTS = 2_000_000, 200_000
#: Sets and n-grams that a family holds at most, about.
FAMILY_SETS, FAMILY_GRAMS = 1000, 1_000_000
#: Entries in one part of a long index list.
LIST_PART = 2000
#: Values that say how much alike two sets are, and how many must agree in a family.
SKETCH, AGREE = 32, 16

_FACTORS = numbers(SKETCH + 1, 53) | np.uint64(1)


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted set of n-gram hashes of each text."""
    hashes, begin = shingles(*word_hashes(texts), width)
    for a, b in zip(begin[:-1], begin[1:], strict=True):
        yield np.unique(hashes[a:b])


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _digest(grams: np.ndarray) -> bytes:
    return mix(grams).sum(dtype=np.uint64).tobytes() + mix(grams + np.uint64(1)).sum(dtype=np.uint64).tobytes()


def _spare(size: Column, percent: int) -> Column:
    """How many of its n-grams a set may lack in another that it is linked with."""
    return F.floor(size * (100 - percent) / 100)


def _measured(docs: DataFrame, width: int) -> DataFrame:
    """Each document with its set's size, a 128-bit digest of the set (null for an empty one) and its first half."""

    def measure(batches):
        for batch in _slices(batches):
            sizes, digests = [], []
            for grams in _sets(batch.column(1), width):
                sizes.append(len(grams))
                digests.append(_digest(grams) if len(grams) else None)
            keys = [digest and int(np.frombuffer(digest, np.int64)[0]) for digest in digests]
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "digest", "key"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, n_shingles long, digest binary, key long")


def _promising(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """How many of its tested n-grams a set holds alone: ``key``, ``lonely``.

    The key is the first half of the digest, so copies of a text are one set.
    N-grams travel in packed buckets, and so do the counts. An n-gram that two
    sets of a batch hold is known to be shared: one copy of it tells the other
    batches, so a very common one costs an entry per batch.
    """
    limit = np.uint64(int(TESTED * 2**64))

    def packed(number: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
        order = np.argsort(number, kind="stable")
        begins = np.flatnonzero(np.diff(number[order], prepend=-1))
        parts = np.split(order, begins[1:]) if len(begins) else []
        values = [pa.array([array[part].tobytes() for part in parts], pa.binary()) for array in columns.values()]
        return pa.RecordBatch.from_arrays([pa.array(number[order[begins]], pa.int64()), *values], ["part", *columns])

    def unpacked(table: pa.Table, kinds: dict[str, type]) -> list[np.ndarray]:
        return [np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in kinds.items()]

    def deal(batches):
        for batch in _slices(batches, 10_000):
            sets = {}
            for texts in _slices([batch]):
                for grams in _sets(texts.column(0), width):
                    if len(grams):
                        # A copy, as a view would keep the whole set in memory.
                        sets[int(np.frombuffer(_digest(grams), np.int64)[0])] = grams[: np.searchsorted(grams, limit)].copy()
            if sets:
                owner = np.repeat(np.array([*sets], np.int64), [len(t) for t in sets.values()])
                grams, first, seen = np.unique(np.concatenate([*sets.values()]), return_index=True, return_counts=True)
                yield packed((mix(grams) % np.uint64(buckets)).astype(np.int64), {"grams": grams, "keys": owner[first], "alone": seen == 1})

    def count(table: pa.Table) -> pa.Table:
        grams, keys, alone = unpacked(table, {"grams": np.uint64, "keys": np.int64, "alone": bool})
        order = np.argsort(grams, kind="stable")
        grams, keys, alone = grams[order], keys[order], alone[order]
        begins = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
        lonely = (np.minimum.reduceat(keys, begins) == np.maximum.reduceat(keys, begins)) & np.logical_and.reduceat(alone, begins)
        found, times = np.unique(keys[begins[lonely]], return_counts=True)
        return pa.Table.from_batches([packed((found.view(np.uint64) % np.uint64(buckets)).astype(np.int64), {"keys": found, "times": times})])

    def total(table: pa.Table) -> pa.Table:
        keys, times = unpacked(table, {"keys": np.int64, "times": np.int64})
        found, place = np.unique(keys, return_inverse=True)
        return pa.table({"key": found, "lonely": np.bincount(place, times, len(found)).astype(np.int64)})

    dealt = docs.where("doc_id is not null").select("text").mapInArrow(deal, "part long, grams binary, keys binary, alone binary")
    counted = dealt.groupBy("part").applyInArrow(count, "part long, keys binary, times binary")
    return counted.groupBy("part").applyInArrow(total, "key long, lonely long")


def _families(docs: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """The full sets of the ``chosen`` documents, each with its family.

    Sets with the same least value under one hash function meet at the smallest
    id among them, and those that a sketch finds like it are its family. A very
    large family is dealt into several. Whatever the families, no link is lost.
    """

    def read(batches):
        for batch in _slices(batches):
            texts = batch.column(0)
            rows = []
            for k, grams in enumerate(_sets(texts, width)):
                if _digest(grams) == batch.column(2)[k].as_py():
                    least = np.array([mix(grams * factor).min() for factor in _FACTORS]).view(np.int64)
                    rows.append((k, least[0], least[1:], grams.view(np.int64)))
            kept = batch.take(pa.array([r[0] for r in rows], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns[1:], pa.array([r[1] for r in rows], pa.int64()), *[pa.array([r[k] for r in rows], pa.list_(pa.int64())) for k in (2, 3)]],
                ["doc_id", "digest", "copies", "meeting", "sketch", "grams"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(chosen, "doc_id").select("text", "doc_id", "digest", "copies")
    sets = materialize(texts.mapInArrow(read, "doc_id long, digest binary, copies long, meeting long, sketch array<long>, grams array<long>"))
    heads = sets.select("doc_id", "digest", F.size("grams").alias("size"), "meeting", "sketch")
    first = heads.groupBy("meeting").agg(F.min(F.struct("doc_id", "sketch")).alias("first"))
    agreeing = F.size(F.filter(F.zip_with("sketch", "first.sketch", lambda x, y: x == y), lambda same: same))
    rows = salted_inner_join(heads, first, "meeting").select("doc_id", "digest", "size", F.when(agreeing >= AGREE, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("head"))
    load = rows.groupBy("head").agg(F.greatest(F.ceil(F.count("*") / FAMILY_SETS), F.ceil(F.sum("size") / FAMILY_GRAMS)).alias("parts"))
    family = F.xxhash64("head", F.pmod(F.xxhash64("digest"), F.col("parts"))).alias("family")
    named = rows.join(load, "head").select("digest", family).distinct()
    return materialize(sets.select("doc_id", "digest", "copies", "grams").join(named, "digest"))


def meeting_pairs(low: np.ndarray, high: np.ndarray, rest: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which entries of one index list may hold a link, as positions in the list.

    An entry has the least and greatest size of its sets, and the most n-grams
    that any of them holds from this one on.
    """
    order = np.lexsort((-rest, low))
    low, high, rest = low[order], high[order], rest[order]
    begins = np.flatnonzero(np.diff(low, prepend=-1))
    left, right = [], []
    for begin, end in zip(begins, np.append(begins[1:], len(low)), strict=True):
        size = low[begin]
        needed = -(-percent * (low[:end] + size) // (100 + percent))
        # Within the block, positions only get later: what follows is skipped.
        taken = np.searchsorted(-rest[begin:end], -needed, side="right")
        taken[(rest[:end] < needed) | (100 * high[:end] < percent * size)] = 0
        left.append(np.repeat(np.arange(end), taken))
        right.append(np.arange(taken.sum()) - np.repeat(np.cumsum(taken) - taken, taken) + begin)
    return order[np.concatenate(left)], order[np.concatenate(right)]


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different families that may hold a link: ``a``, ``b``."""
    grams = sets.select("digest", "family", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    counts = grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    shared = grams.join(counts, "gram").groupBy("digest", "family", "size").agg(F.sort_array(F.collect_set(F.struct("n", "gram"))).alias("shared"))
    # N-grams that stand nowhere else come first in the order, and need no list.
    alone = F.col("size") - F.size("shared")
    prefix = shared.withColumn("alone", alone).withColumn("taken", _spare(F.col("size"), percent).cast("int") + 1 - F.col("alone")).where("taken > 0")
    entries = prefix.select("family", "size", "alone", F.posexplode(F.slice("shared", F.lit(1), F.col("taken"))).alias("place", "g"))
    rest = F.max(F.col("size") - F.col("alone") - F.col("place"))
    lists = entries.groupBy("g.gram", "g.n", "family").agg(F.min("size").alias("low"), F.max("size").alias("high"), rest.alias("rest"))
    # A long list is cut into parts, and each two parts are a list of their own.
    parts = F.ceil(F.col("n") / LIST_PART)
    lists = lists.withColumn("own", F.pmod(F.xxhash64("family"), parts)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    lists = materialize(lists.select(F.xxhash64("gram", F.least("own", "other"), F.greatest("own", "other")).alias("list"), "family", "low", "high", "rest"))
    buckets = lists.count() // LISTS + 1

    def meet(table: pa.Table) -> pa.Table:
        columns = [table.column(c).to_numpy() for c in ("list", "family", "low", "high", "rest")]
        order = np.argsort(columns[0], kind="stable")
        lists, family, low, high, rest = (c[order] for c in columns)
        begins = np.flatnonzero(np.append(True, lists[1:] != lists[:-1]))
        ends = np.append(begins[1:], len(lists))
        found = np.zeros((0, 2), np.int64)
        waiting, size = [], 0
        for begin, end in zip(begins[ends - begins > 1], ends[ends - begins > 1], strict=True):
            a, b = meeting_pairs(low[begin:end], high[begin:end], rest[begin:end], percent)
            pairs = np.sort(np.stack([family[begin:end][a], family[begin:end][b]], axis=1), axis=1)
            waiting.append(pairs[pairs[:, 0] < pairs[:, 1]])
            size += len(waiting[-1])
            if size > BUCKET:
                found, waiting, size = np.unique(np.concatenate([found, *waiting]), axis=0), [], 0
        found = np.unique(np.concatenate([found, *waiting]), axis=0)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return lists.groupBy(F.pmod("list", F.lit(buckets)).alias("bucket")).applyInArrow(meet, "a long, b long").distinct()


def overlaps(family: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many elements each set of ``family`` shares with each of ``others``.

    Counted in full for the first set only; the rest follow from their
    differences to it.
    """
    first = family[0]
    elements, owner = np.concatenate(others), np.repeat(np.arange(len(others)), [len(o) for o in others])
    common = np.tile(np.bincount(owner, np.isin(elements, first), minlength=len(others)), (len(family), 1))
    changes = [(k, d, sign) for k, own in enumerate(family) for d, sign in ((np.setdiff1d(own, first, True), 1), (np.setdiff1d(first, own, True), -1)) if len(d)]
    if not changes:
        return common
    changed = np.concatenate([d for _, d, _ in changes])
    row = np.repeat([k for k, _, _ in changes], [len(d) for _, d, _ in changes])
    sign = np.repeat([s for _, _, s in changes], [len(d) for _, d, _ in changes])
    columns = np.intersect1d(changed, elements)
    for at in range(0, len(columns), 2048):
        part = columns[at : at + 2048]
        sides = []
        for values, rows, weight, height in ((changed, row, sign, len(family)), (elements, owner, np.ones(len(owner)), len(others))):
            place = np.minimum(np.searchsorted(part, values), len(part) - 1)
            held = part[place] == values
            sides.append(np.zeros((height, len(part)), np.float32))
            sides[-1][rows[held], place[held]] = weight[held]
        common += sides[0] @ sides[1].T
    return common


def _joined(near: np.ndarray) -> np.ndarray:
    """For each column of ``near``, the least column it is connected with; rows are the first columns."""
    rows, label = len(near), np.arange(near.shape[1])
    while True:
        before = label.copy()
        label = np.minimum(label, np.where(near, label[:rows, None], len(label)).min(axis=0))
        label[:rows] = np.minimum(label[:rows], np.where(near, label, len(label)).min(axis=1))
        if (label == before).all():
            return label


def _links(sets: DataFrame, meetings: DataFrame, percent: int) -> DataFrame:
    """Documents with links: ``a``, one that it is connected with as ``b``, and how many it has.

    The larger of two families takes in the smaller. One that takes in many does
    so in several tasks.
    """
    load = materialize(sets.groupBy("family").agg(F.countDistinct("digest").alias("sets"), F.sum(F.size("grams")).alias("grams")))
    a, b = (load.select(F.col("family").alias(x), F.struct("sets", "grams", "family").alias(f"of_{x}")) for x in "ab")
    hosts = meetings.join(a, "a").join(b, "b").select(F.greatest("of_a", "of_b").alias("host"), F.least("of_a", "of_b").alias("guest"))
    hosts = materialize(hosts.select(F.col("host.family").alias("host"), F.col("guest.family").alias("family"), "guest.sets", "guest.grams"))
    tasks = hosts.groupBy("host").agg(F.greatest(F.ceil(F.sum("sets") / FAMILY_SETS), F.ceil(F.sum("grams") / FAMILY_GRAMS)).alias("tasks"))
    alone = load.where("sets > 1").select(F.col("family").alias("host")).join(tasks, "host", "left_anti").withColumn("tasks", F.lit(1).cast("long"))
    own = tasks.union(alone).select(F.col("host").alias("family"), "host", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task"))
    guests = hosts.join(tasks, "host").select("family", "host", F.pmod(F.xxhash64("family"), F.col("tasks")).alias("task"))
    rows = sets.join(own.union(guests), "family").select("host", "task", (F.col("family") != F.col("host")).alias("guest"), "doc_id", "digest", "copies", "grams")

    def compare(table: pa.Table) -> pa.Table:
        digests = dict(zip(table.column("digest").to_pylist(), range(table.num_rows), strict=True))
        table = table.take(pa.array(digests.values(), pa.int64())).sort_by([("guest", "ascending"), ("doc_id", "ascending")])
        ids, copies, guest = (table.column(c).to_numpy() for c in ("doc_id", "copies", "guest"))
        sets = [g.values.to_numpy() for g in table.column("grams")]
        sizes, rows = np.array([len(s) for s in sets]), int((~guest).sum())
        common = overlaps(sets[:rows], sets)
        near = 100 * common >= percent * (sizes[:rows, None] + sizes - common)
        near[np.arange(rows), np.arange(rows)] = False
        if table.column("task")[0].as_py() > 0:
            near[:, :rows] = False  # the first task compares the family itself
        links = near.T.astype(np.int64) @ copies[:rows]
        links[:rows] = near.astype(np.int64) @ copies
        linked = links > 0
        return pa.table({"a": ids[linked], "b": ids[_joined(near)[linked]], "links": links[linked]})

    return rows.groupBy("host", "task").applyInArrow(compare, "a long, b long, links long")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Which documents are linked by ``percent`` of their ``width``-word n-grams.

    ``docs`` has ``doc_id`` and ``text``; words are what stands between ASCII
    white space, with A-Z lower-cased. A text with fewer words has one n-gram, all
    of them. Two documents are linked if the n-grams they share are ``percent`` of
    those that either has. No link is missed.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id reachable over links) and ``n_links`` (how
    many other rows it is linked with). A null or empty text has no n-grams and no
    links. Rows that share an id are one document as far as ``component_id`` goes.
    A row without an id has no links and a null component.
    """
    measured = materialize(_measured(docs, width))
    classes = measured.where("digest is not null and doc_id is not null").groupBy("digest")
    classes = materialize(classes.agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("size"), F.count("*").alias("copies"), F.first("key").alias("first_half")))
    total = measured.agg(F.sum("n_shingles")).first()[0] or 0
    lonely = _promising(docs, width, int(total * TESTED) // BUCKET + 1)
    # A small set may lack nothing and still be linked with one that has an n-gram more.
    linkable = F.col("size") * 100 >= (F.col("size") + 1) * percent
    chosen = classes.where(linkable).withColumn("spare", _spare(F.col("size"), percent))
    chosen = chosen.join(lonely, F.col("first_half") == F.col("key"), "left").where("coalesce(lonely, 0) <= spare")
    sets = _families(docs, chosen.select(F.col("node").alias("doc_id"), "digest", "copies"), width)
    links = materialize(_links(sets, _meetings(sets, percent), percent))
    found = components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = classes.join(found, "node", "left").join(counts, "node", "left")
    named = named.select(F.col("digest").alias("its_digest"), F.coalesce("component", "node").alias("class"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    known = F.col("doc_id").isNotNull()
    out = measured.join(named, (F.col("digest") == F.col("its_digest")) & known, "left")
    return out.select("doc_id", "n_shingles", F.when(known, F.coalesce("class", "doc_id")).alias("component_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"))


def joined_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents linked by 85 % of their four-word n-grams."""
    return similar_documents(table_scan(spark, source_dir, "documents"), width=4, percent=85)

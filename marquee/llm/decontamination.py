"""Finding benchmark passages in documents with spaced seeds.

A mask says which words of a short window count and which are ignored. Masked
windows of the benchmark and of the documents are hashed and joined, so a
passage is found though some of its words were replaced. Around each hit the
words of both sides are laid on each other and the overlap is measured.

A filter of fixed size holds the benchmark's hashes. It lets few other windows
of the documents through to the join, and loses none that matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import PLAIN, mix, numbers, word_hashes
from marquee.session import materialize
from marquee.sources.tables import table_scan

#: Words of a window that count (1) and that are ignored (0).
MASKS = ("11111", "1101011", "1100101001", "10100010011")
#: Masks for items of at most ``FEW`` words, where those above needn't fit between replaced
#: words. Of these, one fits wherever a fifth of an item's words is replaced.
SHORT_MASKS = ("1111", "11011", "11101", "10111")
FEW = 10
#: Texts of fewer words are compared as a whole.
LEAST = 5
#: The kind of seed that stands for a whole text.
WHOLE = len(MASKS) + len(SHORT_MASKS)
#: Bits of the filter, as a power of two (2 MB).
FILTER_BITS = 24
#: Words kept on either side of a hit to be compared.
REACH = 64
#: A replaced word costs as much as two equal words bring.
PENALTY = 2


def seeds(hashes: np.ndarray, begin: np.ndarray, used: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each kind of seed in ``used``, the windows' first words and their hashes.

    A kind is a mask's number, short ones last, or ``WHOLE``: texts of fewer than
    ``LEAST`` words. Windows don't reach over the end of a text.
    """
    end = np.repeat(begin[1:], np.diff(begin))
    salts = numbers(WHOLE + 1, 53)
    for kind in used:
        if kind == WHOLE:
            words = np.diff(begin)
            at = begin[:-1][(words > 0) & (words < LEAST)]
            mask = "1" * (LEAST - 1)
        else:
            mask = (MASKS + SHORT_MASKS)[kind]
            at = np.flatnonzero(np.arange(len(hashes)) + len(mask) <= end)
        total = np.full(len(at), salts[kind])
        for k, factor in enumerate(numbers(len(mask), 59) | np.uint64(1)):
            if mask[k] == "1":
                inside = at + k < end[at] if kind == WHOLE else slice(None)
                total[inside] += hashes[at[inside] + k] * factor
        yield kind, at, mix(total)


def best_overlap(equal: np.ndarray) -> tuple[int, int]:
    """Length and equal words of the best stretch of two aligned texts."""
    score = np.concatenate([[0], np.cumsum(np.where(equal, 1, -PENALTY))])
    low = np.minimum.accumulate(score)
    end = int(np.argmax(score - low))
    start = int(np.argmin(score[: end + 1]))
    return end - start, int(equal[start:end].sum())


def needed_words(item_words: int, min_words: int) -> int:
    """Equal words that make a leak: ``min_words``, or 80 % of a shorter item."""
    return min(min_words, -(-item_words * 4 // 5))


def _benchmark_seeds(items: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            hashes, begin = word_hashes(batch.column(1), PLAIN)
            ids = np.asarray(batch.column(0))
            for kind, at, seed in seeds(hashes, begin, list(range(WHOLE + 1))):
                item = np.searchsorted(begin, at, side="right") - 1
                if len(MASKS) <= kind < WHOLE:
                    few = np.diff(begin)[item] <= FEW
                    at, seed, item = at[few], seed[few], item[few]
                columns = [np.full(len(at), kind, np.int32), seed.view(np.int64), ids[item], at - begin[item]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["kind", "seed", "item_id", "item_at"])

    return items.mapInArrow(run, "kind int, seed long, item_id long, item_at long").distinct()


def _word_arrays(items: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            hashes, begin = word_hashes(batch.column(1), PLAIN)
            words = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), words], ["item_id", "item_words"])

    return items.mapInArrow(run, "item_id long, item_words array<long>")


def _filter(found: DataFrame) -> np.ndarray:
    """One bit for each hash value's leading bits; its size doesn't depend on the data."""
    bit = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    cells = found.groupBy(F.shiftright(bit, 3).cast("int").alias("cell")).agg(F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(seed, {64 - FILTER_BITS}) & 7 as int))")).alias("bits"))
    out = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    table = cells.toArrow()
    out[table.column("cell").to_numpy()] = table.column("bits").to_numpy()
    return out


def _regions(docs: DataFrame, passes: np.ndarray, used: list[int]) -> DataFrame:
    """Stretches of documents around windows of the ``used`` kinds that pass the filter.

    Hits less than twice the reach apart share a region. ``hits`` holds each
    window's hash and its place within the region's ``words``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(passes)
    kind = pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int64())]))

    def run(batches):
        bits = shared.value
        for whole in batches:
            for batch in (whole.slice(k, 500) for k in range(0, whole.num_rows, 500)):
                hashes, begin = word_hashes(batch.column(1), PLAIN)
                places, found = [], []
                for _, at, seed in seeds(hashes, begin, used):
                    lead = seed >> np.uint64(64 - FILTER_BITS)
                    hit = (bits[lead >> np.uint64(3)] >> (lead & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    places.append(at[hit])
                    found.append(seed[hit])
                at, seed = np.concatenate(places), np.concatenate(found)
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, seed = at[order], seed[order].view(np.int64)
                doc = np.searchsorted(begin, at, side="right") - 1
                first = np.flatnonzero((np.diff(at, prepend=at[0]) > 2 * REACH) | (np.diff(doc, prepend=-1) != 0))
                last = np.append(first[1:], len(at)) - 1
                low = np.maximum(at[first] - REACH, begin[doc[first]])
                high = np.minimum(at[last] + REACH, begin[doc[first] + 1])
                words = [hashes[a:b].view(np.int64) for a, b in zip(low, high, strict=True)]
                inner = at - np.repeat(low, last - first + 1)
                hits = pa.StructArray.from_arrays([pa.array(seed), pa.array(inner)], ["seed", "at"])
                ends = pa.array(np.append(first, len(at)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc[first])), pa.array(words, pa.list_(pa.int64())), pa.ListArray.from_arrays(ends, hits).cast(kind)],
                    ["doc_id", "words", "hits"],
                )

    return docs.mapInArrow(run, "doc_id long, words array<long>, hits array<struct<seed: long, at: long>>")


def _overlaps(pairs: DataFrame, min_words: int) -> DataFrame:
    """Length and equal words of each pair's best stretch, or of all that lies on each other for short items."""

    def run(batches):
        for batch in batches:
            columns = [batch.column(k) for k in range(5)]
            rows = []
            for doc, item, shift, words, other in zip(*columns, strict=True):
                a, b, k = np.asarray(words.values), np.asarray(other.values), shift.as_py()
                low, high = max(0, k), min(len(a), k + len(b))
                equal = a[low:high] == b[low - k : high - k]
                short = needed_words(len(b), min_words) < min_words
                found = (len(equal), int(equal.sum())) if short else best_overlap(equal)
                rows.append((doc.as_py(), item.as_py(), *found, len(b)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 5, names)

    names = ["doc_id", "item_id", "overlap_words", "equal_words", "item_words"]
    return pairs.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Documents that hold a passage of a benchmark item, some words replaced or not.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Words are runs of letters and digits without case. A document
    leaks an item if the best stretch of both, laid on each other, has at least
    ``min_words`` equal words, two of three words or more; of an item too short for
    that, 80 % of its words must be equal. Returns one row per such pair:
    ``doc_id``, ``item_id``, ``overlap_words``, ``equal_words``, ``item_words``.

    An item of fewer than five words, such as a name, says little within a longer
    text: it matches documents that consist of the same words and no others. Null
    texts and rows without an id match nothing. Rows that share an id count as
    one.
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), F.lower("text").alias("text")).distinct()
    found = materialize(_benchmark_seeds(items))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    used = [row.kind for row in found.select("kind").distinct().collect()]  # at most one a mask
    regions = materialize(_regions(texts, _filter(found), sorted(used)).withColumn("region", F.monotonically_increasing_id()))
    hits = regions.select("region", F.explode("hits").alias("hit")).select("region", "hit.seed", "hit.at")
    aligned = hits.join(found, "seed").select("region", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    pairs = aligned.join(regions.drop("hits"), "region").join(_word_arrays(items), "item_id")
    measured = _overlaps(pairs.select("doc_id", "item_id", "shift", "words", "item_words"), min_words)
    enough = F.col("equal_words") >= F.least(F.lit(min_words), F.ceil(F.col("item_words") * 4 / 5))
    best = measured.where(enough).groupBy("doc_id", "item_id").agg(F.max(F.struct("equal_words", "overlap_words", "item_words")).alias("m"))
    return best.select("doc_id", "item_id", "m.overlap_words", "m.equal_words", "m.item_words")


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return find_leaks(table_scan(spark, source_dir, "documents"), table_scan(spark, source_dir, "benchmark"))

"""Toxic passages by maximum-scoring segments.

Each word has a score: its log-odds between toxic and clean documents, with a
Dirichlet prior drawn from all labelled text and shrunk by its own uncertainty.
Words of no clear side cost a little, so a run of words scores above zero only
where toxic words stand close together. One scan over a text finds every such
segment. Extreme-value statistics tell how surprising the best score of a clean
text of the same length would be, and the surprise of all significant segments,
calibrated on labelled documents, is the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import PLAIN, word_hashes
from marquee.session import materialize
from marquee.sources.tables import table_scan

#: Leading characters that make a word's stems: inflected and compound words share one.
#: The short one finds words whose endings begin early, the long one tells more words apart.
STEMS = 4, 6
#: Labelled documents that a model is fitted on, at most.
MAX_LABELLED = 40_000
#: Occurrences of a word that count in one document, so that no single text decides.
MOST = 3
#: Weight of the prior, in documents.
PRIOR = 20.0
#: Standard errors taken off a word's log-odds.
CAUTION = 3.0
#: Cautious log-odds from which a word speaks for toxicity, however many labels there are.
LEAST = 0.7
#: Score of a word that speaks for neither side.
NEUTRAL = -0.5


@dataclass
class Model:
    """The words that speak for toxicity (sorted hashes) with their scores, extreme-value parameters and calibration."""

    words: np.ndarray
    scores: np.ndarray
    rate: float
    offset: float
    slope: float


def word_score(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Cautious log-odds of a word from its occurrences in documents of both sides."""
    prior = PRIOR * (toxic + clean) / (n_toxic + n_clean)
    odds = F.log((toxic + prior) / (n_toxic + PRIOR)) - F.log((clean + prior) / (n_clean + PRIOR))
    return odds - CAUTION * F.sqrt(1 / (toxic + prior) + 1 / (clean + prior))


def extreme_rate(scores: np.ndarray, share: np.ndarray) -> float:
    """The rate at which high segment scores become rare in clean text.

    It solves sum(share * exp(rate * score)) = 1, where ``share`` is each word's
    part of clean text.
    """
    low, high = 1e-3, 20.0
    for _ in range(60):
        rate = (low + high) / 2
        if np.sum(share * np.exp(np.minimum(rate * scores, 700))) < 1:
            low = rate
        else:
            high = rate
    return low


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as begin, end and score, in linear time.

    No segment can be widened or joined with a neighbour and score more.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    # Begin, end, sum before, sum after, and the nearest earlier one with a lower sum before.
    held: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        begin, low, high, k = at, total[at], total[at + 1], len(held) - 1
        while True:
            while k >= 0 and held[k][2] >= low:
                k = held[k][4]
            if k < 0 or held[k][3] >= high:
                held.append((begin, at + 1, low, high, k))
                break
            begin, low, earlier = held[k][0], held[k][2], held[k][4]
            del held[k:]
            k = earlier
    return [(a, b, float(after - before)) for a, b, before, after, _ in held]


def _hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the hash of each word (first row) and of its stems (a row for each length)."""
    whole, begin = word_hashes(texts, PLAIN)
    # The length is added, so that a stem isn't taken for the word that it spells.
    forms = np.stack([whole, *(word_hashes(texts, PLAIN, length)[0] + np.uint64(length) for length in STEMS)])
    for a, b in zip(begin[:-1], begin[1:], strict=True):
        yield forms[:, a:b]


def passages(hashes: np.ndarray, model: Model) -> list[tuple[int, int, float]]:
    """Significant segments with their surprise: how far each exceeds chance."""
    if not len(model.words):
        return []
    at = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
    scores = np.where(model.words[at] == hashes, model.scores[at], NEUTRAL).max(axis=0)
    if not (scores > 0).any():
        return []
    chance = np.log(len(scores))
    return [(a, b, model.rate * s - chance) for a, b, s in segments(scores) if model.rate * s > chance]


def _evidence(found: list[tuple[int, int, float]]) -> float:
    return float(np.log1p(sum(s for _, _, s in found)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a lightly penalised logistic curve."""
    data, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ beta, -30, 30)))
        step = np.linalg.solve(data.T @ (data * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), data.T @ (y - p) - 0.1 * beta)
        beta = beta + np.clip(step, -5, 5)
    return float(beta[0]), float(max(beta[1], 0.0))


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST) -> Model:
    """Fits word scores on three quarters of the labelled texts, calibration on the rest.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.
    Of more than ``MAX_LABELLED`` labels a random part of that size is used, and of
    a word in one text at most ``most`` occurrences.
    Copies of a text count once. Without labels of both sides, the share of toxic
    labels is every document's score.
    """
    sample = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    # The sample is bounded, so every task can hold its ids.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").groupBy(F.xxhash64("text").alias("copy")).agg(F.max("toxic").alias("toxic"), F.first("text").alias("text"))
    texts = texts.select((F.pmod("copy", F.lit(4)) == 0).alias("held"), (F.col("toxic") > 0).cast("int").alias("toxic"), "text")

    def count(batches):
        for batch in batches:
            for toxic, hashes in zip(batch.column(0).to_pylist(), _hashes(batch.column(1)), strict=True):
                own, times = np.unique(hashes, return_counts=True)
                # A row without a word counts the document.
                words = pa.array(np.append(own.view(np.int64), 0), mask=np.append(np.zeros(len(own), bool), True))
                times = np.append(np.minimum(times, most), 1)
                yield pa.RecordBatch.from_arrays([words, pa.array(times * toxic), pa.array(times * (1 - toxic))], ["word", "toxic", "clean"])

    counts = texts.where("not held").select("toxic", "text").mapInArrow(count, "word long, toxic long, clean long")
    counts = materialize(counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    n_toxic, n_clean = (counts.where("word is null").select("toxic", "clean").first() or (0, 0))[:]
    model = Model(np.zeros(0, np.uint64), np.zeros(0), 1.0, 0.0, 0.0)
    if n_toxic and n_clean:
        scored = counts.where("word is not null").withColumn("score", word_score(F.col("toxic"), F.col("clean"), n_toxic, n_clean))
        # Only words of the bounded sample that speak for toxicity come here.
        found = scored.where(F.col("score") > LEAST).toArrow()
        order = np.argsort(found.column("word").to_numpy().view(np.uint64))
        model.words = found.column("word").to_numpy().view(np.uint64)[order]
        model.scores, clean = found.column("score").to_numpy()[order], found.column("clean").to_numpy()[order]
        neutral = scored.where(F.col("score") <= LEAST).agg(F.coalesce(F.sum("clean"), F.lit(0))).first()[0]
        # Half an occurrence stands for toxic words never seen in clean text.
        share = np.append(clean + 0.5 / max(len(clean), 1), neutral)
        model.rate = extreme_rate(np.append(model.scores, NEUTRAL), share / share.sum())

    def measure(batches):
        for batch in batches:
            found = [_evidence(passages(hashes, model)) for hashes in _hashes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["toxic", "evidence"])

    held = texts.where("held").select("toxic", "text").mapInArrow(measure, "toxic int, evidence double").toArrow()
    y, x = held.column(0).to_numpy().astype(float), held.column(1).to_numpy()
    if len(y) and 0 < y.sum() < len(y):
        model.offset, model.slope = _logistic(x, y)
    else:
        part = (n_toxic + 0.5) / (n_toxic + n_clean + 1) if n_toxic + n_clean else 0.0
        model.offset = float(np.log(max(part, 1e-6) / (1 - min(part, 1 - 1e-6))))
        model.slope = 1.0 if n_toxic and n_clean else 0.0
    return model


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Scores ``docs`` (``doc_id``, ``text``) for toxicity.

    Returns one row per input row: ``doc_id``, ``score`` (0 to 1) and
    ``passages``, the significant passages as word positions ``begin`` and
    ``end`` with their ``surprise``. An empty or null text has no passages and
    the score of any text without.
    """
    kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("surprise", pa.float64())]))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the label sample

    def run(batches):
        for whole in batches:
            for batch in (whole.slice(k, 1000) for k in range(0, whole.num_rows, 1000)):
                found = [passages(hashes, shared.value) for hashes in _hashes(batch.column(1))]
                evidence = np.array([_evidence(f) for f in found])
                score = 1 / (1 + np.exp(-(shared.value.offset + shared.value.slope * evidence)))
                rows = [[{"begin": a, "end": b, "surprise": s} for a, b, s in f] for f in found]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array(rows, kind)], ["doc_id", "score", "passages"])

    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double, passages array<struct<begin: long, end: long, surprise: double>>")


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for evaluation: a fixed quarter."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_open_labels(spark: SparkSession, source_dir: str) -> Model:
    """A model from all labels that aren't held out."""
    labels = table_scan(spark, source_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return fit(table_scan(spark, source_dir, "documents"), labels)


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; 0.3 and above counts as toxic."""
    scored = score_documents(table_scan(spark, source_dir, "documents"), fit_on_open_labels(spark, source_dir))
    predicted = (F.col("score") >= 0.3).cast("int")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"), "passages")

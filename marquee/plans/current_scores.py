"""Each subscriber's latest score per title, kept current batch by batch.

A batch adds the latest scores that it holds as a small table of its own. Readers
take the latest of all per pair, so neither the order of batches nor a repeated
one matters. Once several such tables have piled up, they are folded into one
snapshot, and from then on readers start there: a read costs the snapshot and a
few batches, however many came before.

Nothing is overwritten. A table counts from the moment one small file appended to
the log names it, so a stop while applying or folding loses nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.sinks import read_if_written

#: Batches that pile up before they are folded.
FOLD_AFTER = 4

_SCORES = "user_id long, movie_id long, rating int, rating_date date, rating_id long"
#: A snapshot has no batch, and stands for everything with a number up to its own.
_LOG = "number long, batch int, version string"


def latest_scores(events: DataFrame) -> DataFrame:
    """The latest score of each (subscriber, title) pair in ``events``.

    The latest day counts, whatever the order of delivery; an undated event is
    older than any other, and ties go to the highest event id. Events without a
    score or an id of either side don't count.
    """
    scored = events.where("user_id is not null and movie_id is not null and rating is not null")
    newest = F.max(F.struct("rating_date", "rating_id", "rating")).alias("e")  # nulls come first
    return scored.groupBy("user_id", "movie_id").agg(newest).select("user_id", "movie_id", "e.rating", "e.rating_date", "e.rating_id")


def _log(spark: SparkSession, target: str) -> DataFrame:
    return read_if_written(spark, f"{target}/log", _LOG)


def _parts(spark: SparkSession, target: str) -> list[str]:
    """Folders of the newest snapshot and of the batches applied after it."""
    log = _log(spark, target)
    snapshot = log.agg(F.coalesce(F.max(F.when(F.col("batch").isNull(), F.col("number"))), F.lit(0)).alias("snapshot"))
    rows = log.join(snapshot, F.col("number") >= F.col("snapshot")).select("version").collect()  # a few, see FOLD_AFTER
    return [f"{target}/versions/{row['version']}" for row in rows]


def current_scores(spark: SparkSession, target: str) -> DataFrame:
    """The current score of every pair in the table under ``target``."""
    parts = _parts(spark, target)
    if not parts:
        return spark.createDataFrame([], _SCORES)
    return latest_scores(spark.read.schema(_SCORES).parquet(*parts))


def _add(spark: SparkSession, target: str, scores: DataFrame, batch: int | None) -> None:
    version = uuid.uuid4().hex
    scores.write.parquet(f"{target}/versions/{version}")
    number = (_log(spark, target).agg(F.max("number")).first()[0] or 0) + 1
    spark.createDataFrame([(number, batch, version)], _LOG).coalesce(1).write.mode("append").parquet(f"{target}/log")


def fold(spark: SparkSession, target: str) -> None:
    """Writes the current scores as one snapshot, from which readers start."""
    _add(spark, target, current_scores(spark, target), None)


def apply_batches(spark: SparkSession, batches: Sequence[DataFrame], target: str, fold_after: int = FOLD_AFTER) -> DataFrame:
    """Applies the batches that the table under ``target`` doesn't hold yet; returns the current scores.

    A batch is known by its place in ``batches``. One writer at a time.
    """
    done = {row["batch"] for row in _log(spark, target).select("batch").collect()}  # one row a batch
    for number, batch in enumerate(batches):
        if number not in done:
            _add(spark, target, latest_scores(batch), number)
            if len(_parts(spark, target)) > fold_after:
                fold(spark, target)
    return current_scores(spark, target)

"""Incremental maintenance of the rating fact and the subscriber mart.

Rating events arrive in batches of consecutive event ids, and a batch that is
delivered or applied twice changes nothing.

Nothing is overwritten in place. A batch writes its result to a new folder,
and then one small file appended to the log names that folder as part of the
table. A run that stops in between leaves the table as it was, and a restart
goes on with the first batch that the log doesn't name.

:func:`merge_ratings` keeps events by id. Ids are cut into ranges, a batch
writes the ranges it touches anew, and readers take each range's newest copy.

:func:`update_activity` keeps totals per subscriber. A batch writes new totals
of the subscribers it touches, and readers take each subscriber's newest. Once a
few batches have piled up, their totals are folded into a snapshot, from which
readers start; so a read costs the same however many batches came before.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import elapsed_days, exact_round, value_or_zero
from marquee.plans.marts import USER_ACTIVITY_COLUMNS
from marquee.sources.sinks import read_if_written

RATING_COLUMNS = ["rating_id", "user_id", "movie_id", "rating", "rating_date"]
#: Width in event ids of one range of the merge target.
RANGE_WIDTH = 1_000_000
#: Batches of totals that pile up before they are folded.
FOLD_AFTER = 4

_RATINGS = "rating_id long, user_id long, movie_id long, rating int, rating_date date, version string, id_range long"
_RATINGS_LOG = "number long, batch int, version string, id_range long"
_TOTALS = "user_id long, n long, s long, first_day date, last_day date, version string"
#: A snapshot has no batch, and stands for everything with a number up to its own.
_TOTALS_LOG = "number long, batch int, version string"


def _publish(log: DataFrame, path: str, batch_no: int | None, entries: DataFrame) -> None:
    """Appends ``entries`` to the log as one file: all of them count, or none."""
    number = (log.agg(F.max("number")).first()[0] or 0) + 1
    rows = entries.withColumns({"number": F.lit(number).cast("long"), "batch": F.lit(batch_no).cast("int")})
    rows.select(*log.columns).coalesce(1).write.mode("append").parquet(path)


def _pending(log: DataFrame, batches: Sequence[DataFrame]) -> list[tuple[int, DataFrame]]:
    done = {r["batch"] for r in log.select("batch").distinct().collect()}  # at most one row a batch
    return [(i, batch) for i, batch in enumerate(batches) if i not in done]


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The merged events with their ``id_range``."""
    log = read_if_written(spark, f"{target}/log", _RATINGS_LOG)
    newest = log.groupBy("id_range").agg(F.max_by("version", "number").alias("version"))
    # Both join columns are folder names, so other versions aren't read.
    return read_if_written(spark, f"{target}/versions", _RATINGS).join(newest, ["version", "id_range"]).select(*RATING_COLUMNS, "id_range")


def merge_batch(spark: SparkSession, target: str, batch: DataFrame, batch_no: int, width: int = RANGE_WIDTH) -> None:
    """Merges one batch into ``target`` by ``rating_id``, writing only touched id ranges.

    ``width`` must stay the same for every batch merged into a target.
    """
    id_range = F.floor(F.col("rating_id") / width).cast("long")
    incoming = batch.select(*RATING_COLUMNS).dropDuplicates(["rating_id"]).withColumn("id_range", id_range)
    touched = batch.select(id_range.alias("id_range")).distinct()
    kept = read_merged(spark, target).join(touched, "id_range", "left_semi").join(batch.select("rating_id"), "rating_id", "left_anti")
    version = uuid.uuid4().hex
    merged = kept.select(*RATING_COLUMNS, "id_range").unionByName(incoming)
    merged.repartition("id_range").write.partitionBy("id_range").parquet(f"{target}/versions/version={version}")
    log = read_if_written(spark, f"{target}/log", _RATINGS_LOG)
    _publish(log, f"{target}/log", batch_no, touched.withColumn("version", F.lit(version)))


def merge_ratings(spark: SparkSession, batches: Sequence[DataFrame], target: str) -> DataFrame:
    """Applies the batches in order, skipping those already applied; returns the target."""
    for i, batch in _pending(read_if_written(spark, f"{target}/log", _RATINGS_LOG), batches):
        merge_batch(spark, target, batch, i)
    return read_merged(spark, target).select(*RATING_COLUMNS)


def _totals(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("rating").alias("n"),
        F.sum("rating").cast("long").alias("s"),
        F.min("rating_date").alias("first_day"),
        F.max("rating_date").alias("last_day"),
    )


def _total_versions(spark: SparkSession, state_dir: str) -> dict[str, int]:
    """The newest snapshot of the totals and the batches after it, with their numbers."""
    log = read_if_written(spark, f"{state_dir}/log", _TOTALS_LOG)
    snapshot = log.agg(F.coalesce(F.max(F.when(F.col("batch").isNull(), F.col("number"))), F.lit(0)).alias("snapshot"))
    rows = log.join(snapshot, F.col("number") >= F.col("snapshot")).collect()  # a few, see FOLD_AFTER
    return {row["version"]: row["number"] for row in rows}


def read_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest totals of every subscriber."""
    versions = _total_versions(spark, state_dir)
    if not versions:
        return spark.createDataFrame([], _TOTALS).drop("version")
    root = f"{state_dir}/versions"
    rows = spark.read.schema(_TOTALS).option("basePath", root).parquet(*[f"{root}/version={version}" for version in versions])
    numbers = spark.createDataFrame(list(versions.items()), "version string, number long")
    newest = rows.join(F.broadcast(numbers), "version").groupBy("user_id").agg(F.max_by(F.struct("n", "s", "first_day", "last_day"), "number").alias("t"))
    return newest.select("user_id", "t.*")


def _add_totals(spark: SparkSession, state_dir: str, totals: DataFrame, batch_no: int | None) -> None:
    version = uuid.uuid4().hex
    totals.write.parquet(f"{state_dir}/versions/version={version}")
    log = read_if_written(spark, f"{state_dir}/log", _TOTALS_LOG)
    _publish(log, f"{state_dir}/log", batch_no, spark.createDataFrame([(version,)], "version string"))


def update_activity(spark: SparkSession, batches: Sequence[DataFrame], state_dir: str, fold_after: int = FOLD_AFTER) -> DataFrame:
    """Adds each batch not yet applied to the totals of its subscribers; returns all totals."""
    for i, batch in _pending(read_if_written(spark, f"{state_dir}/log", _TOTALS_LOG), batches):
        new = _totals(batch).alias("n")
        old = read_totals(spark, state_dir).alias("o")
        touched = new.join(old, "user_id", "left").select(
            "user_id",
            (F.col("n.n") + value_or_zero("o.n")).alias("n"),
            (value_or_zero("n.s") + value_or_zero("o.s")).alias("s"),
            F.least("n.first_day", "o.first_day").alias("first_day"),
            F.greatest("n.last_day", "o.last_day").alias("last_day"),
        )
        _add_totals(spark, state_dir, touched, i)
        if len(_total_versions(spark, state_dir)) > fold_after:
            _add_totals(spark, state_dir, read_totals(spark, state_dir), None)
    return read_totals(spark, state_dir)


def activity_mart(users: DataFrame, totals: DataFrame) -> DataFrame:
    """The subscriber mart from running totals."""
    return users.join(totals, "user_id", "left").select(
        "user_id",
        "signup_date",
        "country",
        "age_range",
        "gender",
        value_or_zero("n").alias("total_movies_rated"),
        exact_round(value_or_zero("s"), value_or_zero("n")).alias("average_rating_given"),
        F.col("first_day").cast("timestamp_ntz").alias("first_rating_date"),
        F.col("last_day").cast("timestamp_ntz").alias("last_rating_date"),
        value_or_zero(elapsed_days("first_day", "last_day")).alias("activity_duration_days"),
    ).select(*USER_ACTIVITY_COLUMNS)

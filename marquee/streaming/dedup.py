"""De-duplication and quarantine of the arriving rating stream.

Re-delivered copies carry the id of their first delivery and may arrive any
time later, so the set of seen event ids is kept as streaming state for the
life of the stream, in the checkpoint folder (RocksDB by default, so it can
outgrow executor memory). A restarted query resumes with the same state and
emits neither duplicates nor gaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marquee.sources.sinks import read_if_written
from marquee.streaming.sources import ROCKSDB, rating_stream, state_store

RATING_COLUMNS = ["rating_id", "user_id", "movie_id", "rating", "rating_date"]
CLASSIFIED_SCHEMA = (
    "rating_id bigint, user_id bigint, movie_id bigint, rating int, rating_date date, status string, reason string"
)


def dedup_stream(
    spark: SparkSession, source: str, target: str, files_per_batch: int | None = None, provider: str | None = ROCKSDB
) -> DataFrame:
    """Appends each event id once to ``target/streaming_rating_dedup``.

    The file sink commits each batch exactly once through its log, and the
    de-duplication state remembers every id seen.
    """
    events = rating_stream(spark, source, files_per_batch)
    out = f"{target}/streaming_rating_dedup"
    with state_store(spark, provider):
        query = (
            events.dropDuplicates(["rating_id"])
            .writeStream.format("parquet")
            .outputMode("append")
            .option("path", out)
            .option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return spark.read.schema(", ".join(f"{c} {t}" for c, t in zip(RATING_COLUMNS, ["bigint"] * 3 + ["int", "date"]))).parquet(out)


def first_reason(users: DataFrame, movies: DataFrame):
    """Stream-static lookups giving each event its first failing check, or null."""

    def flag(events: DataFrame) -> DataFrame:
        known_users = users.select("user_id", F.lit(True).alias("known_user")).where(F.col("user_id").isNotNull())
        known_movies = movies.select("movie_id", F.lit(True).alias("known_movie")).where(F.col("movie_id").isNotNull())
        return (
            events.join(known_users, "user_id", "left")
            .join(known_movies, "movie_id", "left")
            .withColumn(
                "reason0",
                F.when(F.col("user_id").isNull() | F.col("movie_id").isNull(), "null_key")
                .when(F.col("known_user").isNull(), "unknown_user")
                .when(F.col("known_movie").isNull(), "unknown_movie")
                .when(F.col("rating").isNotNull() & ~F.col("rating").between(1, 5), "bad_rating"),
            )
            .select(*RATING_COLUMNS, "reason0")
        )

    return flag


#: Event ids per state key of the quarantine step.
ID_BLOCK = 1000


def _router():
    """The per-id-block step; built here so it ships to workers by value.

    State per block is the sorted list of ids already emitted as clean, at
    most ``ID_BLOCK`` of them. Rows are classified with vectorised pandas.
    """
    columns = list(RATING_COLUMNS)

    def route(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = set(state.get[0]) if state.exists else set()
        before = len(seen)
        for pdf in batches:
            failed = pdf["reason0"].notna().to_numpy()
            ids = pdf["rating_id"].to_numpy()
            known = pdf["rating_id"].isin(seen).to_numpy()
            repeat = np.zeros(len(pdf), bool)
            repeat[~failed] = pdf["rating_id"][~failed].duplicated(keep="first").to_numpy()
            clean = ~failed & ~known & ~repeat
            reason = pdf["reason0"].astype(object).to_numpy().copy()
            reason[~failed & ~clean] = "redelivered"
            reason[clean] = None
            seen.update(ids[clean].tolist())
            yield pdf[columns].assign(
                status=pd.Series(["clean" if c else "quarantined" for c in clean], index=pdf.index),
                reason=pd.Series(reason, index=pdf.index, dtype=object),
            )
        if len(seen) != before:
            state.update((sorted(seen),))

    return route


def _write_routed(target: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        clean = batch.where(F.col("status") == "clean").select(*RATING_COLUMNS)
        held = batch.where(F.col("status") == "quarantined").select(*RATING_COLUMNS, "reason")
        clean.write.mode("overwrite").parquet(f"{target}/ratings_clean/epoch={epoch:012d}")
        held.write.mode("overwrite").parquet(f"{target}/ratings_quarantine/epoch={epoch:012d}")
        batch.unpersist()

    return write


def quarantine_stream(
    spark: SparkSession,
    source: str,
    target: str,
    users: DataFrame,
    movies: DataFrame,
    files_per_batch: int | None = None,
    provider: str | None = ROCKSDB,
) -> DataFrame:
    """Routes every arriving event to the clean or the quarantine table.

    Checks other than re-delivery need no state; a grouped stateful step per
    block of consecutive event ids remembers which ids were already emitted
    as clean. Each batch writes one folder per table named after its epoch,
    replacing it on retry.
    """
    out = f"{target}/streaming_rating_quarantine"
    flagged = first_reason(users, movies)(rating_stream(spark, source, files_per_batch))
    blocks = flagged.withColumn("id_block", F.floor(F.col("rating_id") / ID_BLOCK))
    routed = blocks.groupBy("id_block").applyInPandasWithState(
        _router(), CLASSIFIED_SCHEMA, "seen array<bigint>", "append", GroupStateTimeout.NoTimeout
    )
    with state_store(spark, provider):
        query = (
            routed.writeStream.outputMode("append")
            .foreachBatch(_write_routed(out))
            .option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return read_routed(spark, out)


def read_routed(spark: SparkSession, out: str) -> DataFrame:
    """Clean and quarantined events with their status and reason."""
    clean_schema = "rating_id bigint, user_id bigint, movie_id bigint, rating int, rating_date date"
    parts = []
    for name, status in [("ratings_clean", "clean"), ("ratings_quarantine", "quarantined")]:
        df = read_if_written(spark, f"{out}/{name}", clean_schema + ("" if status == "clean" else ", reason string"))
        if "reason" not in df.columns:
            df = df.withColumn("reason", F.lit(None).cast("string"))
        parts.append(df.select(*RATING_COLUMNS, F.lit(status).alias("status"), "reason"))
    return parts[0].unionByName(parts[1])

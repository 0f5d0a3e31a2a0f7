"""Continuously maintained rating aggregates per title, subscriber and genre.

Each job is a stateful streaming aggregation in ``update`` mode: the state
holds exact counts and sums per key, every event counts (re-delivered copies
and late rows included, none dropped for lateness), and each micro-batch
upserts the keys it changed into the result table. Progress and state live
in the checkpoint folder, so a restarted query resumes where it stopped
without losing or double-counting rows. The final table equals the batch
aggregate over all events, however the stream was batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import elapsed_days, exact_round
from marquee.plans.marts import NEGATIVE, POSITIVE
from marquee.plans.warehouse import genre_links
from marquee.streaming.sources import ROCKSDB, rating_stream, state_store
from marquee.streaming.upsert import read_upserts, upsert_writer

MOVIE_SCHEMA = (
    "movie_id bigint, total_ratings bigint, average_rating double, "
    "count_positive_ratings bigint, count_negative_ratings bigint"
)
USER_SCHEMA = (
    "user_id bigint, total_movies_rated bigint, average_rating_given double, "
    "first_rating_date date, last_rating_date date, activity_duration_days bigint"
)
__all__ = ["genre_links", "movie_performance_stream", "user_activity_stream", "genre_totals_stream"]

GENRE_SCHEMA = "genre string, total_ratings bigint, total_positive_ratings bigint, total_negative_ratings bigint"


def movie_state(events: DataFrame) -> DataFrame:
    r = F.col("rating")
    return (
        events.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(r).alias("total_ratings"),
            F.sum(r).alias("rating_sum"),
            F.count_if(r >= POSITIVE).alias("count_positive_ratings"),
            F.count_if(r <= NEGATIVE).alias("count_negative_ratings"),
        )
    )


def finish_movies(state: DataFrame) -> DataFrame:
    return state.select(
        "movie_id",
        "total_ratings",
        exact_round(F.coalesce("rating_sum", F.lit(0)), "total_ratings").alias("average_rating"),
        "count_positive_ratings",
        "count_negative_ratings",
    )


def user_state(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("rating").alias("total_movies_rated"),
            F.sum("rating").alias("rating_sum"),
            F.min("rating_date").alias("first_rating_date"),
            F.max("rating_date").alias("last_rating_date"),
        )
    )


def finish_users(state: DataFrame) -> DataFrame:
    return state.select(
        "user_id",
        "total_movies_rated",
        exact_round(F.coalesce("rating_sum", F.lit(0)), "total_movies_rated").alias("average_rating_given"),
        "first_rating_date",
        "last_rating_date",
        F.coalesce(elapsed_days("first_rating_date", "last_rating_date"), F.lit(0).cast("long")).alias(
            "activity_duration_days"
        ),
    )


def genre_state(events: DataFrame, links: DataFrame) -> DataFrame:
    """Per genre: each event counts once per listing of the genre on its title."""
    r = F.col("rating")
    return (
        events.join(links, "movie_id")
        .groupBy("genre")
        .agg(
            F.count(r).alias("total_ratings"),
            F.count_if(r >= POSITIVE).alias("total_positive_ratings"),
            F.count_if(r <= NEGATIVE).alias("total_negative_ratings"),
        )
    )


def run_upsert_query(state: DataFrame, finish, target: str, name: str, provider: str | None = ROCKSDB):
    """Runs ``state``, whose first column is its key, in update mode until the available input is consumed."""
    spark = state.sparkSession
    with state_store(spark, provider):
        query = (
            state.writeStream.outputMode("update")
            .foreachBatch(upsert_writer(f"{target}/{name}", state.columns[0], finish))
            .option("checkpointLocation", f"{target}/{name}/_checkpoint")
            .trigger(availableNow=True)
            .queryName(f"{name}_{abs(hash(target)) % 10**8}")
            .start()
        )
    query.awaitTermination()
    return query


def movie_performance_stream(spark: SparkSession, source: str, target: str, files_per_batch: int | None = None):
    run_upsert_query(movie_state(rating_stream(spark, source, files_per_batch)), finish_movies, target,
                     "streaming_movie_performance")
    return read_upserts(spark, f"{target}/streaming_movie_performance", "movie_id", MOVIE_SCHEMA)


def user_activity_stream(spark: SparkSession, source: str, target: str, files_per_batch: int | None = None):
    run_upsert_query(user_state(rating_stream(spark, source, files_per_batch)), finish_users, target,
                     "streaming_user_activity")
    return read_upserts(spark, f"{target}/streaming_user_activity", "user_id", USER_SCHEMA)


def genre_totals_stream(
    spark: SparkSession, source: str, target: str, links: DataFrame, files_per_batch: int | None = None
):
    run_upsert_query(genre_state(rating_stream(spark, source, files_per_batch), links), None, target,
                     "streaming_genre_totals")
    return read_upserts(spark, f"{target}/streaming_genre_totals", "genre", GENRE_SCHEMA)

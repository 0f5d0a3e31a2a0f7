"""Summary marts per title, genre and subscriber.

Every mart aggregates the rating events before joining them to the entity
table, so the join meets one summary row per key. The aggregation combines
partially on the map side, which also absorbs hot keys such as a bulk-import
account: no task receives all events of one subscriber or title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import (
    elapsed_days,
    exact_round,
    guarded_percentage,
    rounded_hundredths,
    sql_exact_round,
    value_or_zero,
)
from marquee.plans import staging, warehouse
from marquee.plans.warehouse import DIM_MOVIES_SQL
from marquee.sources.tables import table_scan

#: Scores at or above this are positive, at or below ``NEGATIVE`` negative.
POSITIVE = 4
NEGATIVE = 2

#: DuckDB SQL over the raw tables for the per-title rating summary.
RATING_SUMMARY_SQL = """
SELECT movie_id,
       count(rating) AS total_ratings,
       CAST(sum(rating) AS BIGINT) AS rating_sum,
       count(*) FILTER (WHERE rating >= 4) AS count_positive_ratings,
       count(*) FILTER (WHERE rating <= 2) AS count_negative_ratings
FROM user_ratings GROUP BY movie_id
"""

#: DuckDB SQL over the raw tables for the title mart.
MOVIE_PERFORMANCE_SQL = f"""
WITH dim AS ({DIM_MOVIES_SQL}), s AS ({RATING_SUMMARY_SQL})
SELECT d.movie_id, d.title, d.release_year, d.genres,
       coalesce(s.total_ratings, 0) AS total_ratings,
       {sql_exact_round("coalesce(s.rating_sum, 0)", "coalesce(s.total_ratings, 0)")} AS average_rating,
       coalesce(s.count_positive_ratings, 0) AS count_positive_ratings,
       coalesce(s.count_negative_ratings, 0) AS count_negative_ratings,
       {sql_exact_round("100 * coalesce(s.count_positive_ratings, 0)", "coalesce(s.total_ratings, 0)")}
           AS approval_percentage
FROM dim d LEFT JOIN s ON d.movie_id = s.movie_id
"""

#: DuckDB SQL over the raw tables for the genre mart.
GENRE_ANALYSIS_SQL = f"""
WITH perf AS ({MOVIE_PERFORMANCE_SQL}),
listed AS (
    SELECT movie_id, unnest(genres) AS genre, total_ratings, count_positive_ratings,
           count_negative_ratings, CAST(round(average_rating * 100) AS BIGINT) AS cents
    FROM perf WHERE len(genres) > 0
)
SELECT genre,
       count(DISTINCT movie_id) AS number_of_movies,
       CAST(sum(total_ratings) AS BIGINT) AS total_ratings_for_genre,
       {sql_exact_round("sum(cents)", "100 * count(*)")} AS average_rating_for_genre,
       CAST(sum(count_positive_ratings) AS BIGINT) AS total_positive_ratings_for_genre,
       CAST(sum(count_negative_ratings) AS BIGINT) AS total_negative_ratings_for_genre
FROM listed GROUP BY genre
ORDER BY total_ratings_for_genre DESC, genre ASC
"""

#: DuckDB SQL over the raw tables for the subscriber mart.
USER_ACTIVITY_SQL = f"""
WITH s AS (
    SELECT user_id, count(rating) AS n, CAST(sum(rating) AS BIGINT) AS rs,
           min(rating_date) AS first_day, max(rating_date) AS last_day
    FROM user_ratings GROUP BY user_id
)
SELECT u.user_id, u.signup_date, u.country, u.age_range, u.gender,
       coalesce(s.n, 0) AS total_movies_rated,
       {sql_exact_round("coalesce(s.rs, 0)", "coalesce(s.n, 0)")} AS average_rating_given,
       CAST(s.first_day AS TIMESTAMP) AS first_rating_date,
       CAST(s.last_day AS TIMESTAMP) AS last_rating_date,
       coalesce(CAST(s.last_day - s.first_day AS BIGINT), 0) AS activity_duration_days
FROM users u LEFT JOIN s ON u.user_id = s.user_id
"""

MOVIE_PERFORMANCE_COLUMNS = [
    "movie_id",
    "title",
    "release_year",
    "genres",
    "total_ratings",
    "average_rating",
    "count_positive_ratings",
    "count_negative_ratings",
    "approval_percentage",
]

USER_ACTIVITY_COLUMNS = [
    "user_id",
    "signup_date",
    "country",
    "age_range",
    "gender",
    "total_movies_rated",
    "average_rating_given",
    "first_rating_date",
    "last_rating_date",
    "activity_duration_days",
]


def rating_summary(ratings: DataFrame, key: str = "movie_id", positive: int = POSITIVE, negative: int = NEGATIVE) -> DataFrame:
    """Per key: non-null rating count, their sum, and positive and negative counts."""
    r = F.col("rating")
    return ratings.groupBy(key).agg(
        F.count(r).alias("total_ratings"),
        F.sum(r).alias("rating_sum"),
        F.count_if(r >= positive).alias("count_positive_ratings"),
        F.count_if(r <= negative).alias("count_negative_ratings"),
    )


def summary_metrics(summary: DataFrame) -> list:
    """Rounded mean and approval from a :func:`rating_summary`, zeros if absent."""
    total = value_or_zero("total_ratings")
    return [
        total.alias("total_ratings"),
        exact_round(value_or_zero("rating_sum"), total).alias("average_rating"),
        value_or_zero("count_positive_ratings").alias("count_positive_ratings"),
        value_or_zero("count_negative_ratings").alias("count_negative_ratings"),
        guarded_percentage(value_or_zero("count_positive_ratings"), total).alias("approval_percentage"),
    ]


def build_movie_performance(dim: DataFrame, ratings: DataFrame) -> DataFrame:
    """Volume, mean, polarity and approval per title; zeros for unrated titles.

    Every event counts (copies, re-ratings, out-of-scale scores); events of
    titles not in the dimension are dropped by the left join.
    """
    summary = rating_summary(ratings)
    return dim.join(summary, "movie_id", "left").select(
        "movie_id", "title", "release_year", "genres", *summary_metrics(summary)
    )


def build_genre_analysis(performance: DataFrame) -> DataFrame:
    """Metrics per genre name, ordered by rating volume.

    Each title's row becomes one row per distinct genre it lists, weighted by
    how often it lists it, so a name listed twice counts twice in the sums and
    the mean, but once in the title count. The genre mean is the unweighted
    mean of the titles' rounded means, unrated titles counting as 0, computed
    exactly from integer hundredths. Few genres exist, so the map-side partial
    aggregate leaves almost nothing to shuffle.
    """
    listed = (
        performance.where(F.size("genres") > 0)
        .select(
            "movie_id",
            "genres",
            "total_ratings",
            "count_positive_ratings",
            "count_negative_ratings",
            F.round(F.col("average_rating") * 100).cast("long").alias("cents"),
            F.explode(F.array_distinct("genres")).alias("genre"),
        )
        .withColumn("listings", F.size(F.filter("genres", lambda g: g == F.col("genre"))).cast("long"))
    )
    per_genre = listed.groupBy("genre").agg(
        F.count("movie_id").alias("number_of_movies"),
        F.sum(F.col("total_ratings") * F.col("listings")).alias("total_ratings_for_genre"),
        F.sum(F.col("cents") * F.col("listings")).alias("cents_sum"),
        F.sum("listings").alias("rows"),
        F.sum(F.col("count_positive_ratings") * F.col("listings")).alias("total_positive_ratings_for_genre"),
        F.sum(F.col("count_negative_ratings") * F.col("listings")).alias("total_negative_ratings_for_genre"),
    )
    return per_genre.select(
        "genre",
        "number_of_movies",
        F.col("total_ratings_for_genre").cast("long"),
        exact_round("cents_sum", F.col("rows") * 100).alias("average_rating_for_genre"),
        F.col("total_positive_ratings_for_genre").cast("long"),
        F.col("total_negative_ratings_for_genre").cast("long"),
    ).orderBy(F.desc("total_ratings_for_genre"), F.asc("genre"))


def activity_summary(ratings: DataFrame) -> DataFrame:
    """Per subscriber: rating count and sum, first and last rating day."""
    return ratings.groupBy("user_id").agg(
        F.count("rating").alias("total_movies_rated"),
        F.sum("rating").alias("rating_sum"),
        F.min("rating_date").alias("first_day"),
        F.max("rating_date").alias("last_day"),
    )


def activity_columns() -> list:
    """Mart columns from an :func:`activity_summary`, with zeros when absent."""
    total = value_or_zero("total_movies_rated")
    return [
        total.alias("total_movies_rated"),
        exact_round(value_or_zero("rating_sum"), total).alias("average_rating_given"),
        F.col("first_day").cast("timestamp_ntz").alias("first_rating_date"),
        F.col("last_day").cast("timestamp_ntz").alias("last_rating_date"),
        value_or_zero(elapsed_days("first_day", "last_day")).alias("activity_duration_days"),
    ]


def build_user_activity(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Demographics and activity for every subscriber, inactive ones included."""
    summary = activity_summary(ratings)
    return users.join(summary, "user_id", "left").select(
        "user_id", "signup_date", "country", "age_range", "gender", *activity_columns()
    )


def movie_performance_from(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = warehouse.dim_movies(spark, source_dir)
    fct = warehouse.fct_ratings(spark, source_dir)
    return build_movie_performance(dim, fct)


def mart_movie_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The title mart over the raw tables in ``source_dir``."""
    return movie_performance_from(spark, source_dir)


def mart_genre_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The genre mart over the raw tables in ``source_dir``."""
    return build_genre_analysis(movie_performance_from(spark, source_dir))


def mart_user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The subscriber mart over the raw tables in ``source_dir``."""
    users = staging.stage_users(table_scan(spark, source_dir, "users"))
    fct = warehouse.fct_ratings(spark, source_dir)
    return build_user_activity(users, fct.withColumnRenamed("rated_at", "rating_date"))


__all__ = [
    "rating_summary",
    "rounded_hundredths",
    "build_movie_performance",
    "build_genre_analysis",
    "build_user_activity",
]

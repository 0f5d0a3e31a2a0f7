"""Star schema: the title dimension and the rating fact."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import array_or_empty, surrogate_key
from marquee.plans import staging
from marquee.session import warehouse_dir
from marquee.sources.sinks import write_table
from marquee.sources.tables import table_scan

#: DuckDB SQL over the raw tables for the title dimension.
DIM_MOVIES_SQL = """
WITH names AS (
    SELECT mg.movie_id, list_sort(list(g.genre_name)) AS genres
    FROM movie_genres mg JOIN genres g ON mg.genre_id = g.genre_id
    GROUP BY mg.movie_id
)
SELECT m.movie_id, m.title, m.release_year, m.type, m.director, m.duration,
       m.rating AS age_rating, coalesce(n.genres, []::VARCHAR[]) AS genres
FROM movies m LEFT JOIN names n ON m.movie_id = n.movie_id
"""

#: DuckDB SQL over the raw tables for the rating fact.
FCT_RATINGS_SQL = """
SELECT md5(coalesce(CAST(user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(CAST(movie_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS rating_id,
       user_id, movie_id, rating, rating_date AS rated_at
FROM user_ratings
"""

#: DuckDB SQL for the fact with its month column.
FCT_RATINGS_BY_MONTH_SQL = f"""
SELECT *, CAST(date_trunc('month', rated_at) AS DATE) AS rated_month FROM ({FCT_RATINGS_SQL}) f
"""

DIM_COLUMNS = ["movie_id", "title", "release_year", "type", "director", "duration", "age_rating", "genres"]
FACT_COLUMNS = ["rating_id", "user_id", "movie_id", "rating", "rated_at"]


def genre_names_by_movie(movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Sorted genre names per title, one entry per link to an existing genre.

    The bridge is aggregated per title before it meets the catalogue, so the
    wide catalogue rows are never grouped. Names sort by code point (Spark's
    binary string order); a link listed twice contributes its name twice.
    """
    names = genres.select("genre_id", "genre_name")
    return (
        movie_genres.join(names, "genre_id", "inner")
        .groupBy("movie_id")
        .agg(F.array_sort(F.collect_list("genre_name")).alias("genres"))
    )


def genre_links(movies: DataFrame, movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Genre name per link of a known title to a known genre; doubled links stay doubled."""
    known = movies.select("movie_id").where(F.col("movie_id").isNotNull())
    return (
        movie_genres.join(genres.select("genre_id", "genre_name"), "genre_id")
        .join(known, "movie_id", "left_semi")
        .select("movie_id", F.col("genre_name").alias("genre"))
    )


def build_dim_movies(movies: DataFrame, movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """One row per title, with ``rating`` renamed ``age_rating`` and no description.

    Titles without a link to a known genre get an empty array; links to
    unknown titles are ignored by the left join.
    """
    by_movie = genre_names_by_movie(movie_genres, genres)
    return (
        movies.join(by_movie, "movie_id", "left")
        .select(
            "movie_id",
            "title",
            "release_year",
            "type",
            "director",
            "duration",
            F.col("rating").alias("age_rating"),
            array_or_empty("genres").alias("genres"),
        )
    )


def build_fct_ratings(user_ratings: DataFrame, key_columns: tuple[str, ...] = ("user_id", "movie_id")) -> DataFrame:
    """Every delivered event with a key hashed from subscriber and title.

    All events of one (subscriber, title) pair share the key, so it marks the
    pair rather than the event. A map-only step: no shuffle.
    """
    return user_ratings.select(
        surrogate_key(*key_columns).alias("rating_id"),
        F.col("user_id").cast("long"),
        F.col("movie_id").cast("long"),
        F.col("rating").cast("int"),
        F.col("rating_date").alias("rated_at"),
    )


def with_rated_month(fct: DataFrame) -> DataFrame:
    """Adds ``rated_month``, the first day of the rating's month (null stays null)."""
    return fct.withColumn("rated_month", F.trunc("rated_at", "month"))


def write_fct_by_month(
    user_ratings: DataFrame, target: str, name: str = "fct_ratings_by_month", rows_per_file: int = 5_000_000
) -> str:
    """Writes the fact of ``user_ratings`` split into one folder per ``rated_month``, replacing it.

    Each month is spread over ``ceil(rows / (months x rows_per_file))``
    writer tasks by a hash of the row, so a month is never written by one
    task however large it is, and each folder holds few, large files. A read
    filtered on ``rated_month`` lists only the matching folders.

    The events are dealt out before they get their keys: a key takes more space
    than all the rest of an event, and can't be compressed.
    """
    events = user_ratings.select("user_id", "movie_id", "rating", "rating_date")
    monthly = events.withColumn("rated_month", F.trunc("rating_date", "month"))
    stats = monthly.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("rated_month").alias("months")).first()
    months = max(1, int(stats["months"]) + 1)
    spread = max(1, math.ceil(int(stats["rows"]) / (months * rows_per_file)))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in monthly.columns]), F.lit(spread))
    clustered = monthly.repartition(months * spread, "rated_month", salt)
    return write_table(with_rated_month(build_fct_ratings(clustered)), target, name, partition_by=["rated_month"])


def dim_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The title dimension built from the raw catalogue, bridge and genre list."""
    return build_dim_movies(
        staging.stage_movies(table_scan(spark, source_dir, "movies")),
        staging.stage_movie_genres(table_scan(spark, source_dir, "movie_genres")),
        staging.stage_genres(table_scan(spark, source_dir, "genres")),
    )


def fct_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rating fact built from the raw rating events."""
    return build_fct_ratings(table_scan(spark, source_dir, "user_ratings"))


def fct_ratings_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replaces the fact by month in the warehouse folder and reads it back."""
    path = write_fct_by_month(table_scan(spark, source_dir, "user_ratings"), warehouse_dir(spark))
    back = spark.read.parquet(path)
    return back.select(*FACT_COLUMNS, F.col("rated_month").cast("date"))

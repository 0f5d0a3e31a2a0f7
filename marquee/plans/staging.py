"""Staging: the raw inputs under fixed schemas, published as views.

Staging keeps values exactly as delivered: no trimming, case folding,
parsing or de-duplication. Its one job is to fix column lists and types, so a
value that cannot be read as its declared type fails the job (ANSI casts).
The rating event id is dropped here; the fact builds its own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.sinks import publish_view
from marquee.sources.tables import load_inputs, table_scan


def stage_movies(movies: DataFrame) -> DataFrame:
    return movies.select(
        F.col("movie_id").cast("long"),
        F.col("title").cast("string"),
        F.col("type").cast("string"),
        F.col("director").cast("string"),
        F.col("release_year").cast("int"),
        F.col("duration").cast("string"),
        F.col("rating").cast("string"),
        F.col("description").cast("string"),
    )


def stage_users(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("user_id").cast("long"),
        F.col("signup_date").cast("date"),
        F.col("country").cast("string"),
        F.col("age_range").cast("string"),
        F.col("gender").cast("string"),
    )


def stage_genres(genres: DataFrame) -> DataFrame:
    return genres.select(F.col("genre_id").cast("long"), F.col("genre_name").cast("string"))


def stage_movie_genres(movie_genres: DataFrame) -> DataFrame:
    """The bridge as delivered: repeated and dangling links are kept."""
    return movie_genres.select(F.col("movie_id").cast("long"), F.col("genre_id").cast("long"))


def stage_user_ratings(user_ratings: DataFrame) -> DataFrame:
    """Rating events without the source event id; every row is kept."""
    return user_ratings.select(
        F.col("user_id").cast("long"),
        F.col("movie_id").cast("long"),
        F.col("rating").cast("int"),
        F.col("rating_date").cast("date"),
    )


STAGERS = {
    "stg_movies": ("movies", stage_movies),
    "stg_users": ("users", stage_users),
    "stg_genres": ("genres", stage_genres),
    "stg_movie_genres": ("movie_genres", stage_movie_genres),
    "stg_user_ratings": ("user_ratings", stage_user_ratings),
}


def publish_staging(inputs) -> dict[str, DataFrame]:
    """Stages all five inputs and publishes each as a view of its name."""
    raw = inputs.as_dict()
    return {view: publish_view(stage(raw[source]), view) for view, (source, stage) in STAGERS.items()}


def _job(view: str):
    source, stage = STAGERS[view]

    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return publish_view(stage(table_scan(spark, source_dir, source)), view)

    run.__name__ = view
    run.__doc__ = f"Stages the raw ``{source}`` table and publishes it as view ``{view}``."
    return run


stg_movies = _job("stg_movies")
stg_users = _job("stg_users")
stg_genres = _job("stg_genres")
stg_movie_genres = _job("stg_movie_genres")
stg_user_ratings = _job("stg_user_ratings")


def staged_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Reads the raw inputs from ``source_dir`` and publishes the staging views."""
    return publish_staging(load_inputs(spark, source_dir))

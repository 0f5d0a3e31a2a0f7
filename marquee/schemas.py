"""Declared schemas of the five raw inputs.

The jobs cast every input to these types once, at the source or in staging,
so that later steps can rely on them.
"""

from __future__ import annotations

from pyspark.sql import types as T

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("director", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("duration", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

GENRES = T.StructType(
    [
        T.StructField("genre_id", T.LongType()),
        T.StructField("genre_name", T.StringType()),
    ]
)

MOVIE_GENRES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("genre_id", T.LongType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("age_range", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)

USER_RATINGS = T.StructType(
    [
        T.StructField("rating_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rating_date", T.DateType()),
    ]
)

#: The raw inputs by table name.
INPUTS = {
    "movies": MOVIES,
    "genres": GENRES,
    "movie_genres": MOVIE_GENRES,
    "users": USERS,
    "user_ratings": USER_RATINGS,
}


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, for readers that take one."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)

"""Hand-built rows covering repeats, ties, isolated and inactive subscribers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.plans import marts, staging, warehouse
from marquee.sources.tables import Inputs

D = dt.date


@pytest.fixture(scope="module")
def edge(spark):
    users = spark.createDataFrame(
        [(i, D(2023, 1, i), "US", "25-34", "F") for i in range(1, 8)], schemas.USERS
    )
    movies = spark.createDataFrame(
        [(i, f"Title {i}", "Movie", "Someone", 2000 + i, "90 min", "PG", "About") for i in range(1, 12)],
        schemas.MOVIES,
    )
    genres = spark.createDataFrame([(1, "Action"), (2, "Drama"), (3, "Unused")], schemas.GENRES)
    bridge = spark.createDataFrame([(1, 2), (1, 1), (2, 1), (9, 2), (8, 99)], schemas.MOVIE_GENRES)
    rows = [
        (1, 1, 1, 5, D(2024, 1, 1)),
        (2, 1, 2, 5, D(2024, 1, 2)),
        (3, 1, 2, 2, D(2024, 1, 3)),
        (4, 1, 3, 4, D(2024, 2, 1)),
        (5, 1, 4, 4, D(2024, 2, 1)),
        (6, 1, 5, 4, D(2024, 2, 1)),
        (7, 1, 6, 4, D(2024, 2, 1)),
        (8, 1, 7, 4, D(2024, 2, 1)),
        (9, 1, 10, 5, D(2024, 6, 30)),
        (10, 2, 1, 5, D(2024, 4, 1)),
        (11, 3, 11, 3, D(2024, 3, 31)),
        (12, 4, 8, 2, D(2024, 6, 1)),
        (13, 5, 8, 4, D(2024, 1, 15)),
        (14, 6, 8, 1, D(2024, 5, 1)),
    ]
    ratings = spark.createDataFrame(rows, schemas.USER_RATINGS)
    return Inputs(movies=movies, genres=genres, movie_genres=bridge, users=users, user_ratings=ratings)


def _tables(edge):
    dim = warehouse.build_dim_movies(edge.movies, edge.movie_genres, edge.genres)
    fct = warehouse.build_fct_ratings(edge.user_ratings)
    ratings = staging.stage_user_ratings(edge.user_ratings)
    return dim, fct, ratings


def test_movie_mart(edge):
    dim, _, ratings = _tables(edge)
    perf = {r.movie_id: r for r in marts.build_movie_performance(dim, ratings).collect()}
    assert len(perf) == 11
    assert list(perf[1].genres) == ["Action", "Drama"]
    assert (perf[1].total_ratings, perf[1].average_rating, perf[1].approval_percentage) == (2, 5.0, 100.0)
    assert (perf[2].average_rating, perf[2].count_positive_ratings, perf[2].count_negative_ratings) == (3.5, 1, 1)
    assert list(perf[8].genres) == [] and perf[8].average_rating == 2.33 and perf[8].approval_percentage == 33.33
    assert (perf[9].total_ratings, perf[9].average_rating, perf[9].approval_percentage) == (0, 0.0, 0.0)
    assert (perf[11].average_rating, perf[11].approval_percentage) == (3.0, 0.0)


def test_genre_mart(edge):
    dim, _, ratings = _tables(edge)
    rows = marts.build_genre_analysis(marts.build_movie_performance(dim, ratings)).collect()
    assert [tuple(r) for r in rows] == [("Action", 2, 4, 4.25, 3, 1), ("Drama", 2, 2, 2.5, 2, 0)]


def test_fact_key(edge):
    _, fct, _ = _tables(edge)
    keys = {r.rating_id for r in fct.where("user_id = 1 AND movie_id = 2").collect()}
    assert keys == {"98c6f2c2287f4c73cea3d40ae7ec3ff2"}
    assert fct.count() == 14

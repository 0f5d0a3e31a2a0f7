"""Streaming jobs: final tables equal the batch result, also across a restart."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from marquee import schemas
from marquee.plans import quality
from marquee.streaming import aggregates, dedup, upsert

D = dt.date

# made-up rating events: a copy arriving late, a re-rating, a null score,
# an out-of-scale score, an unknown title and a late-dated row
EVENTS = [
    (1, 1, 10, 5, D(2024, 3, 1)),
    (2, 1, 11, 2, D(2024, 3, 2)),
    (3, 2, 10, 4, D(2024, 3, 2)),
    (4, 2, 12, None, D(2024, 3, 3)),
    (2, 1, 11, 2, D(2024, 3, 2)),
    (5, 3, 10, 10, D(2024, 3, 5)),
    (6, 3, 99, 3, D(2024, 3, 6)),
    (7, 1, 10, 1, D(2023, 1, 1)),
    (8, None, 10, 4, None),
    (2, 1, 11, 2, D(2024, 3, 2)),
]


def _append(spark, folder, rows):
    spark.createDataFrame(rows, schemas.USER_RATINGS).coalesce(1).write.mode("append").parquet(folder)


def _as_set(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture()
def arrivals(spark):
    folder = tempfile.mkdtemp(prefix="marquee-arrivals-")
    _append(spark, folder, EVENTS[:5])
    return folder


def test_upserts_are_folded_and_folded_epochs_are_not_read(spark):
    path = tempfile.mkdtemp(prefix="marquee-upserts-")
    assert upsert.read_upserts(spark, f"{path}/none", "k", "k long, v long").collect() == []
    write = upsert.upsert_writer(path, "k", fold_every=3)
    for epoch in [0, 1, 2, 3, 3, 4, 5, 6, 7]:  # epoch 3 is retried
        write(spark.createDataFrame([(epoch % 4, epoch), (9, epoch)], "k long, v long"), epoch)
    found = upsert.read_upserts(spark, path, "k", "k long, v long")
    assert _as_set(found) == {(0, 4), (1, 5), (2, 6), (3, 7), (9, 7)}
    # A retry of epoch 6 writes its snapshot anew and changes nothing else.
    write(spark.createDataFrame([(2, 6), (9, 6)], "k long, v long"), 6)
    assert _as_set(upsert.read_upserts(spark, path, "k", "k long, v long")) == _as_set(found)


def test_aggregates_resume_after_restart(spark, arrivals):
    target = tempfile.mkdtemp(prefix="marquee-stream-")
    aggregates.movie_performance_stream(spark, arrivals, target, files_per_batch=1)
    _append(spark, arrivals, EVENTS[5:])
    got = _as_set(aggregates.movie_performance_stream(spark, arrivals, target, files_per_batch=1))
    assert got == {(10, 5, 4.8, 4, 1), (11, 3, 2.0, 0, 3), (12, 0, 0.0, 0, 0), (99, 1, 3.0, 0, 0)}
    users = _as_set(aggregates.user_activity_stream(spark, arrivals, tempfile.mkdtemp(), files_per_batch=1))
    assert (1, 5, 2.4, D(2023, 1, 1), D(2024, 3, 2), 426) in users
    assert (2, 1, 4.0, D(2024, 3, 2), D(2024, 3, 3), 1) in users


def test_genre_totals_count_each_listing(spark, arrivals):
    _append(spark, arrivals, EVENTS[5:])
    movies = spark.createDataFrame(
        [(i, "t", "Movie", "d", 2000, "90 min", "PG", "x") for i in (10, 11, 12)], schemas.MOVIES
    )
    genres = spark.createDataFrame([(1, "Drama"), (2, "Comedy")], schemas.GENRES)
    bridge = spark.createDataFrame([(10, 1), (10, 1), (11, 2), (99, 1), (12, 7)], schemas.MOVIE_GENRES)
    links = aggregates.genre_links(movies, bridge, genres)
    got = _as_set(aggregates.genre_totals_stream(spark, arrivals, tempfile.mkdtemp(), links, files_per_batch=1))
    assert got == {("Drama", 10, 8, 2), ("Comedy", 3, 0, 3)}


def test_dedup_emits_each_id_once_across_restart(spark, arrivals):
    target = tempfile.mkdtemp(prefix="marquee-dedup-")
    dedup.dedup_stream(spark, arrivals, target, files_per_batch=1)
    _append(spark, arrivals, EVENTS[5:])
    got = dedup.dedup_stream(spark, arrivals, target, files_per_batch=1)
    assert got.count() == 8
    assert _as_set(got) == set(EVENTS)


def test_quarantine_matches_batch_classification(spark, arrivals):
    target = tempfile.mkdtemp(prefix="marquee-quarantine-")
    users = spark.createDataFrame([(i, D(2020, 1, 1), "US", "18-24", "F") for i in (1, 2, 3)], schemas.USERS)
    movies = spark.createDataFrame(
        [(i, "t", "Movie", "d", 2000, "90 min", "PG", "x") for i in (10, 11, 12)], schemas.MOVIES
    )
    dedup.quarantine_stream(spark, arrivals, target, users, movies, files_per_batch=1)
    _append(spark, arrivals, EVENTS[5:])
    got = dedup.quarantine_stream(spark, arrivals, target, users, movies, files_per_batch=1)
    batch = quality.classify_ratings(spark.createDataFrame(EVENTS, schemas.USER_RATINGS), users, movies)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_ids_beyond_double_precision_stay_apart():
    from types import SimpleNamespace

    import pandas as pd

    from marquee.streaming import dedup

    big = 2**53
    rows = pd.DataFrame({
        "rating_id": [big, big + 1, big + 1, big + 2], "user_id": 1, "movie_id": 1, "rating": 3, "rating_date": None,
        "reason0": [None, None, None, "bad_rating"],
    })
    kept = []
    state = SimpleNamespace(exists=False, update=kept.append)
    (out,) = dedup._router()((0,), iter([rows]), state)
    assert out["reason"].tolist() == [None, None, "redelivered", "bad_rating"]
    assert kept == [([big, big + 1],)]

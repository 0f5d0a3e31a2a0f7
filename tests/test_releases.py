"""Whole refreshes published at once, and current scores kept by batches."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from marquee.plans import current_scores as scores
from marquee.plans.refresh import  transform_refresh
from marquee.session import fresh_dir
from marquee.sources.sinks import read_table

EVENTS = "rating_id long, user_id long, movie_id long, rating int, rating_date date"


class Stop(Exception):
    pass


def contents(tables):
    return {name: sorted(map(tuple, df.collect()), key=str) for name, df in tables.items()}


def builders(spark, value, built, stop_at=None):
    """Five small tables; each but the first adds up the one before."""

    def build(name, number):
        def run(tables):
            if name == stop_at:
                raise Stop
            built.append(name)
            return spark.range(value) if number == 0 else tables[f"t{number - 1}"].select((F.col("id") + 1).alias("id"))

        return run

    return {f"t{k}": build(f"t{k}", k) for k in range(5)}


def latest(events):
    """The expected current scores: {(user, title): (rating, day, event id)}."""
    found = {}
    for event, user, title, rating, day in events:
        if None not in (user, title, rating):
            found.setdefault((user, title), []).append((day or date.min, event, rating))
    return {pair: (rating, None if day == date.min else day, event) for pair, (day, event, rating) in ((p, max(e)) for p, e in found.items())}


def as_dict(df):
    return {(r.user_id, r.movie_id): (r.rating, r.rating_date, r.rating_id) for r in df.collect()}


@pytest.fixture
def events():
    draw = random.Random(3)
    rows = [(i, draw.choice([1, 2, 3, None]), draw.randrange(6), draw.choice([1, 4, 10, None]), draw.choice([None, date(2024, 1, draw.randint(1, 9))])) for i in range(120)]
    return rows + rows[:15]


def test_batches_and_folding_do_not_matter(spark, events):
    for pieces, fold_after in ((1, 4), (6, 1), (6, 3)):
        batches = [spark.createDataFrame(events[k::pieces], EVENTS) for k in range(pieces)]
        target = fresh_dir(spark, "scores-test")
        assert as_dict(scores.apply_batches(spark, batches, target, fold_after)) == latest(events)
        assert as_dict(scores.apply_batches(spark, batches, target, fold_after)) == latest(events)


def test_reads_do_not_grow_and_a_stop_while_folding_loses_nothing(spark, events, monkeypatch):
    batches = [spark.createDataFrame(events[k::9], EVENTS) for k in range(9)]
    target = fresh_dir(spark, "scores-test")

    def stop(*args):
        raise Stop

    with monkeypatch.context() as patch:
        patch.setattr(scores, "fold", stop)
        with pytest.raises(Stop):
            scores.apply_batches(spark, batches, target, 2)
    applied = sum((events[k::9] for k in range(3)), [])
    assert as_dict(scores.current_scores(spark, target)) == latest(applied)
    assert as_dict(scores.apply_batches(spark, batches, target, 2)) == latest(events)
    assert len(scores._parts(spark, target)) <= 3
    assert scores.current_scores(spark, fresh_dir(spark, "scores-test")).count() == 0

"""Churn forecast and its hold-out metrics on small rows made up for the tests."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from marquee.plans import forecast

LAST = date(2024, 6, 30)
RATINGS = "rating_id long, user_id long, movie_id long, rating int, rating_date date"


def _tables(spark, seed=3, users=60):
    rng = np.random.default_rng(seed)
    rows = [(0, 1, 1, 3, LAST)]
    for user in range(1, users + 1):
        ends = int(rng.integers(0, 200))
        rows += [(len(rows) + k, user, k, int(rng.integers(1, 6)), LAST - timedelta(days=ends + 20 * k)) for k in range(int(rng.integers(1, 8)))]
    return spark.createDataFrame([(u,) for u in range(1, users + 1)], "user_id long"), rows


def test_later_events_do_not_reach_the_features(spark):
    users, rows = _tables(spark)
    cutoff = LAST - timedelta(days=90)
    past = [r for r in rows if r[4] <= cutoff]
    with_later = forecast.state_on(users, spark.createDataFrame(rows, RATINGS), cutoff)
    without = forecast.state_on(users, spark.createDataFrame(past, RATINGS), cutoff)
    assert sorted(with_later.collect()) == sorted(without.collect())
    labels = {r.user_id: r.is_churn for r in forecast.labelled_on(users, spark.createDataFrame(rows, RATINGS), cutoff).collect()}
    assert labels == {r[1]: int(all(o[4] <= cutoff for o in rows if o[1] == r[1])) for r in past}


def test_metrics_count_every_pair(spark):
    users, rows = _tables(spark, users=150)
    ratings = spark.createDataFrame(rows, RATINGS)
    got = forecast.build_holdout_metrics(users, ratings).first()
    data = forecast.labelled_on(users, ratings, got.cutoff_date)
    training = forecast.churn.balanced(data.where("user_id % 5 <> 0"))
    test = data.where("user_id % 5 = 0")
    chance = {r.user_id: r.churn_probability for r in forecast.churn.score(test, forecast.churn.fit_churn_model(training)).collect()}
    gone = [chance[r.user_id] for r in test.collect() if r.is_churn]
    stay = [chance[r.user_id] for r in test.collect() if not r.is_churn]
    assert (got.train_users, got.test_users, got.test_churners) == (training.count(), len(gone) + len(stay), len(gone))
    assert got.auc == pytest.approx(np.mean([(g > s) + 0.5 * (g == s) for g in gone for s in stay]))
    assert got.log_loss == pytest.approx(-np.mean([np.log(g) for g in gone] + [np.log(1 - s) for s in stay]))


def test_one_class_and_no_dates(spark):
    users = spark.createDataFrame([(1,), (5,)], "user_id long")
    undated = spark.createDataFrame([(1, 1, 1, 3, None)], RATINGS)
    assert forecast.build_churn_forecast(users, undated).count() == 0
    assert forecast.build_holdout_metrics(users, undated).count() == 0
    old = LAST - timedelta(days=100)
    alike = spark.createDataFrame([(1, 1, 1, 3, old), (2, 5, 1, 3, old), (3, 9, 1, 3, LAST)], RATINGS)
    assert sorted(tuple(r) for r in forecast.build_churn_forecast(users, alike).collect()) == [(1, 1.0), (5, 1.0)]
    row = forecast.build_holdout_metrics(users, alike).first()
    assert (row.train_users, row.test_users, row.auc, row.log_loss) == (1, 1, None, None)
    recent = spark.createDataFrame([(1, 1, 1, 3, LAST)], RATINGS)
    assert forecast.build_churn_forecast(users, recent).count() == 0

"""Incremental merge and activity: equal to a full rebuild, harmless to repeat."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.plans import incremental, marts, staging
from marquee.sources.tables import load_inputs


def _batches(ratings, cuts):
    edges = [None, *cuts, None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("rating_id") >= lo)
        if hi is not None:
            cond = cond & (F.col("rating_id") < hi)
        out.append(ratings.where(cond))
    return out


def test_merge_equals_distinct_rows_and_repeats_harmlessly(spark, odd_dir):
    ratings = load_inputs(spark, odd_dir).user_ratings
    cuts = [int(c) for c in ratings.approxQuantile("rating_id", [0.25, 0.5, 0.75], 0.001)]
    batches = _batches(ratings, cuts)
    target = tempfile.mkdtemp(prefix="marquee-merge-")
    incremental.merge_ratings(spark, batches[:2], target)
    incremental.merge_batch(spark, target, batches[1], 1)
    got = incremental.merge_ratings(spark, batches, target)
    expected = ratings.distinct()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_incremental_activity_equals_full_rebuild(spark, odd_dir):
    inputs = load_inputs(spark, odd_dir)
    ratings = inputs.user_ratings
    cuts = [int(c) for c in ratings.approxQuantile("rating_id", [0.2, 0.4, 0.6, 0.8], 0.001)]
    state = tempfile.mkdtemp(prefix="marquee-activity-")
    incremental.update_activity(spark, _batches(ratings, cuts)[:3], state)
    totals = incremental.update_activity(spark, _batches(ratings, cuts), state)
    users = staging.stage_users(inputs.users)
    got = incremental.activity_mart(users, totals)
    full = marts.build_user_activity(users, staging.stage_user_ratings(ratings))
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_totals_are_read_from_a_snapshot_that_a_stop_cannot_harm(spark, monkeypatch):
    schema = "rating_id long, user_id long, movie_id long, rating int, rating_date date"
    batches = [spark.createDataFrame([(k, k % 3, k, 4, None), (k, 7, k, 1, None)], schema) for k in range(6)]
    state = tempfile.mkdtemp(prefix="marquee-activity-")

    def totals(df):
        return {r.user_id: (r.n, r.s) for r in df.collect()}

    publish = incremental._publish

    def stop_at_snapshots(log, path, batch_no, entries):
        if batch_no is None:
            raise KeyboardInterrupt
        publish(log, path, batch_no, entries)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(incremental, "_publish", stop_at_snapshots)
        incremental.update_activity(spark, batches, state, fold_after=2)
    assert totals(incremental.read_totals(spark, state)) == {0: (1, 4), 1: (1, 4), 2: (1, 4), 7: (3, 3)}
    found = incremental.update_activity(spark, batches, state, fold_after=2)
    assert totals(found) == {0: (2, 8), 1: (2, 8), 2: (2, 8), 7: (6, 6)}
    assert len(incremental._total_versions(spark, state)) <= 2 and len(found.inputFiles()) < 12


def test_merge_goes_on_after_a_stop_between_write_and_log(spark, monkeypatch):
    rows = [(i, 1, i, 3, None) for i in range(9)]
    schema = "rating_id long, user_id long, movie_id long, rating int, rating_date date"
    batches = [spark.createDataFrame(rows[k : k + 3], schema) for k in (0, 3, 6)]
    target = tempfile.mkdtemp(prefix="marquee-merge-")
    incremental.merge_ratings(spark, batches[:1], target)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(incremental, "_publish", stop)
        incremental.merge_ratings(spark, batches, target)
    assert incremental.read_merged(spark, target).count() == 3
    assert sorted(r.rating_id for r in incremental.merge_ratings(spark, batches, target).collect()) == list(range(9))

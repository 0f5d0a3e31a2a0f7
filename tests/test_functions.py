"""Column expressions: exact rounding, keys, day counts and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.functions.columns import (
    elapsed_days,
    exact_round,
    guarded_percentage,
    label_lookup,
    surrogate_key,
)


def test_exact_round_uses_the_exact_quotient(spark):
    df = spark.createDataFrame([(41, 40), (23 * 100, 160), (0, 0), (-41, 40), (5, 2), (1, 3)], "n long, d long")
    got = [r[0] for r in df.select(exact_round("n", "d")).collect()]
    assert got == [1.03, 14.38, 0.0, -1.03, 2.5, 0.33]


def test_guarded_percentage(spark):
    df = spark.createDataFrame([(23, 160), (0, 0), (1, 3)], "p long, t long")
    assert [r[0] for r in df.select(guarded_percentage("p", "t")).collect()] == [14.38, 0.0, 33.33]


def test_surrogate_key_marks_nulls(spark):
    df = spark.createDataFrame([(1, 2), (None, 2)], "u long, m long")
    keys = [r[0] for r in df.select(surrogate_key("u", "m")).collect()]
    assert keys[0] == "98c6f2c2287f4c73cea3d40ae7ec3ff2"
    assert keys[1] == spark.range(1).select(F.md5(F.lit("_dbt_utils_surrogate_key_null_-2"))).first()[0]


def test_elapsed_days_counts_whole_days(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 6, 30)), (None, dt.date(2024, 1, 1))], "a date, b date")
    assert [r[0] for r in df.select(elapsed_days("a", "b")).collect()] == [181, None]


def test_label_lookup(spark):
    df = spark.createDataFrame([(0,), (1,), (7,)], "c int")
    got = [r[0] for r in df.select(label_lookup("c", {0: "zero", 1: "one"})).collect()]
    assert got == ["zero", "one", "Unknown"]

"""Sparse cosine similarity and nearest neighbours against a brute-force NumPy version."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.operators import prefix


def _cells(spark, rows):
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double")


def _random_cells(seed, users=40, movies=30, density=0.2, signed=False):
    rng = np.random.default_rng(seed)
    rows = []
    for u in range(users):
        for m in range(movies):
            if rng.random() < density:
                low = -2 if signed else 0
                rows.append((u * 7 + 3, m, float(rng.integers(low, 6))))
    # a heavy rater who rated every title, as a bulk account would
    rows += [(1000, m, float(1 + m % 5)) for m in range(movies)]
    return rows


def _brute(rows):
    users = sorted({u for u, _, _ in rows})
    movies = sorted({m for _, m, _ in rows})
    ui = {u: i for i, u in enumerate(users)}
    mi = {m: i for i, m in enumerate(movies)}
    a = np.zeros((len(users), len(movies)))
    for u, m, v in rows:
        a[ui[u], mi[m]] = v
    norms = np.linalg.norm(a, axis=1)
    dots = a @ a.T
    with np.errstate(invalid="ignore", divide="ignore"):
        sim = np.where(np.outer(norms, norms) > 0, dots / np.outer(norms, norms), 0.0)
    shared = ((a != 0).astype(int) @ (a != 0).astype(int).T) > 0
    return users, sim, shared


def test_running_max_before(spark):
    rng = np.random.default_rng(7)
    ids = sorted(rng.choice(10_000, 300, replace=False).tolist())
    rows = [(int(i), int(v) if rng.random() > 0.1 else None) for i, v in zip(ids, rng.integers(0, 1000, 300))]
    rows += rows[:20]  # repeated ids do not see each other
    df = spark.createDataFrame(rows, "k long, v long")
    got = {(r.k, r.w) for r in prefix.running_max_before(df, "k", "v", "w", parts=5).collect()}
    want = set()
    for k, _ in rows:
        earlier = [v for k2, v in rows if k2 < k and v is not None]
        want.add((k, max(earlier) if earlier else None))
    assert got == want


def test_running_max_without_exchange_reuse(spark):
    rows = [((i * 7919) % 20011, i % 997) for i in range(20011)]
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = dict(prefix.running_max_before(spark.createDataFrame(rows, "k long, v long"), "k", "v", "w").select("k", "w").collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    top = None
    for k, v in sorted(rows):
        assert got[k] == top
        top = v if top is None else max(top, v)

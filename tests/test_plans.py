"""Physical plans: pruning and pushdown reach the scan; top-n is cut per partition."""

from __future__ import annotations

import contextlib
import io
import re

from marquee.plans import marts, warehouse


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _scan_schemas(text: str, table: str) -> list[str]:
    blocks = re.split(r"\n\(\d+\) ", text)
    return [b for b in blocks if b.startswith("Scan parquet") and f"{table}.parquet" in b]


def test_user_mart_reads_only_needed_rating_columns(spark, small_dir):
    text = plan_text(marts.mart_user_activity(spark, small_dir))
    scans = _scan_schemas(text, "user_ratings")
    assert scans
    for scan in scans:
        schema = re.search(r"ReadSchema: (.*)", scan).group(1)
        assert "rating_id" not in schema and "movie_id" not in schema
        assert "user_id" in schema and "rating_date" in schema


def test_genre_list_is_broadcast(spark, small_dir):
    text = plan_text(warehouse.dim_movies(spark, small_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_events_are_dealt_by_month_before_they_get_keys(spark, monkeypatch):
    written = []
    monkeypatch.setattr(warehouse, "write_table", lambda df, *args, **kinds: written.append(df))
    events = spark.createDataFrame([(1, 2, 5, "2024-01-31"), (1, 3, None, None)], "user_id long, movie_id long, rating int, day string")
    warehouse.write_fct_by_month(events.selectExpr("user_id", "movie_id", "rating", "cast(day as date) as rating_date"), "unused")
    dealt = [b for b in re.split(r"\n\(\d+\) ", plan_text(written[0])) if b.startswith("Exchange")]
    assert dealt and not any("rating_id" in b for b in dealt)
    assert {(r.movie_id, str(r.rated_month)) for r in written[0].collect()} == {(2, "2024-01-01"), (3, "None")}

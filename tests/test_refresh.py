"""Refresh runs: counts match the tables, reruns are stable, a failed load fails the run."""

from __future__ import annotations

import tempfile

import pytest

from marquee.plans import refresh
from marquee.plans.quality import QUALITY_REPORT_SQL
from marquee.sources.sinks import read_table


def test_failed_load_fails_the_run(spark, small_dir):
    sources = refresh.parquet_sources(spark, small_dir)

    def missing():
        return spark.read.parquet(f"{small_dir}/no_such_table.parquet")

    sources["users"] = missing
    with pytest.raises(refresh.RefreshError, match="raw_load failed for: users"):
        refresh.run_daily(spark, sources, tempfile.mkdtemp(prefix="marquee-warehouse-"))

"""Row checks run while tables are written, and agree with scans of the same tables."""

from __future__ import annotations

import tempfile

from marquee import schemas
from marquee.plans import quality
from tests.conftest import assert_same_rows, duck_rows


def test_report_over_the_raw_inputs(spark, odd_dir):
    assert_same_rows(quality.quality_report(spark, odd_dir), duck_rows(odd_dir, quality.QUALITY_REPORT_SQL))


def test_empty_inputs_fail_no_check(spark, tmp_path):
    for name, schema in schemas.INPUTS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    report = quality.quality_report(spark, str(tmp_path)).collect()
    assert len(report) == 20
    assert {r.failures for r in report} == {0}

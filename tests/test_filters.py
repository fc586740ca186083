"""Filters and projections equal filtering or projecting the full scan."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cidspark.operators import decode
from cidspark.plans import scans


def _bag(df):
    return sorted(map(repr, df.select(*decode.SCAN_COLUMNS).collect()))


CASES = [
    (scans.filter_file_eq, lambda: F.col("report_id") == "DISPATCHIS"),
    (scans.filter_file_in, lambda: F.col("system").isin("MKTX.HUB", "OTHER.HUB")),
    (
        scans.filter_publish_range,
        lambda: (F.col("publish_datetime") >= F.lit("2024-06-01 00:00:00").cast("timestamp"))
        & (F.col("publish_datetime") < F.lit("2024-07-01 00:00:00").cast("timestamp")),
    ),
    (scans.filter_report_eq, lambda: F.col("report_type") == "TRADING"),
    (
        scans.filter_report_version,
        lambda: (F.col("report_type") == "DISPATCH")
        & (F.col("report_subtype") == "REGIONSUM")
        & (F.col("report_version") == 5),
    ),
    (
        scans.filter_report_in,
        lambda: F.col("report_subtype").isin("PRICE", "REGIONSUM") & F.col("report_version").isin(3, 5),
    ),
]


@pytest.mark.parametrize("job,pred", CASES, ids=[c[0].__name__ for c in CASES])
def test_filter_equals_filtering_the_full_scan(spark, sf001, job, pred):
    full = scans.scan_reports(spark, sf001)
    assert _bag(job(spark, sf001)) == _bag(full.where(pred()))


def test_case_and_empty_lists_match_nothing(spark, sf001):
    assert scans.filter_file_eq(spark, sf001, "report_id", "dispatchis").count() == 0
    assert scans.filter_file_in(spark, sf001, "system", []).count() == 0
    assert scans.filter_report_in(spark, sf001, [], [3]).count() == 0
    none = scans.filter_publish_eq(spark, sf001, dt.datetime(1999, 1, 1))
    assert none.count() == 0


def test_projections_keep_the_row_count(spark, sf001):
    n = scans.scan_reports(spark, sf001).count()
    assert scans.project_file_meta(spark, sf001).count() == n
    assert scans.project_report_meta(spark, sf001).count() == n
    in_june = scans.filter_publish_range(spark, sf001)
    assert in_june.select("original_filename").count() == in_june.count()

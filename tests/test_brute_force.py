"""Spark decoding of plain files and archives against the line-by-line decoder."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from cidspark.operators import decode
from cidspark.plans import scans
from tests import brute_force


def _normalize(rows):
    return Counter(
        tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in rows
    )


def _expected(folder: str, archives: bool, plain: bool) -> Counter:
    out = []
    if plain:
        t = pq.read_table(f"{folder}/report_lines.parquet").to_pydict()
        files: dict[str, list] = {}
        for p, n, v in zip(t["file_path"], t["line_no"], t["value"]):
            files.setdefault(p, []).append((n, v))
        for p, lines in files.items():
            out += brute_force.decode(p, lines)
    if archives:
        t = pq.read_table(f"{folder}/report_archives.parquet", columns=["path", "content"]).to_pydict()
        for p, content in zip(t["path"], t["content"]):
            lines = brute_force.archive_lines(p, content)
            if lines is not None:
                out += brute_force.decode(p, lines)
    return _normalize(out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scan_zip_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    got = _normalize(scans.scan_zip(spark, folder).select(*decode.SCAN_COLUMNS).collect())
    assert got == _expected(folder, archives=True, plain=False)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_plain_and_zipped_scan_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    got = _normalize(scans.scan_reports(spark, folder).select(*decode.SCAN_COLUMNS).collect())
    assert got == _expected(folder, archives=True, plain=True)


def test_chunk_table_laws(spark, sf001):
    from pyspark.sql import functions as F

    from cidspark.operators import chunks
    from cidspark.plans.landing import Landing

    landing = Landing(spark, sf001)
    table = chunks.chunks(landing, landing.sizes, max_rows=7, min_split_bytes=1)
    exploded = chunks.explode_rows(table).select("original_filename", *decode.KEY, "datarow")
    scan = landing.rows.select("original_filename", *decode.KEY, "datarow")
    assert _normalize(exploded.collect()) == _normalize(scan.collect())
    sizes = chunks.rows_per_chunk(landing, landing.sizes, max_rows=7, min_split_bytes=1)
    nested = table.select("original_filename", *decode.KEY, "column_headers", F.size("data").alias("n_rows"))
    assert _normalize(nested.collect()) == _normalize(sizes.drop("chunk_no").collect())
    section = ["original_filename", *decode.KEY, "column_headers"]
    stats = sizes.groupBy(*section).agg(
        F.max("chunk_no").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("n_rows") != 7, 1).otherwise(0)).alias("short"),
        F.max("n_rows").alias("biggest"),
    )
    assert stats.where((F.col("last") != F.col("n")) | (F.col("short") > 1) | (F.col("biggest") > 7)).count() == 0
    whole = chunks.chunks(landing, landing.sizes)
    assert whole.count() == landing.sections_counted.count()

"""Compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["report_lines", "report_archives", "landing_files", "report_schema", "orders"]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        try:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        except duckdb.Error:
            pass
    return [tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _split(row: tuple) -> tuple[tuple, tuple]:
    """Exact part (everything but floats) and float part of a row."""
    exact = tuple("<float>" if isinstance(x, float) else x for x in row)
    floats = tuple(x for x in row if isinstance(x, float))
    return exact, floats


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def assert_same(df, folder: str, sql: str) -> None:
    """Same multiset of rows; floats may differ by summation order only."""
    got: dict[tuple, list] = {}
    want: dict[tuple, list] = {}
    for rows, into in ((spark_rows(df), got), (duck_rows(folder, sql), want)):
        for r in rows:
            exact, floats = _split(r)
            into.setdefault(exact, []).append(floats)
    missing = Counter({k: len(v) for k, v in want.items()}) - Counter({k: len(v) for k, v in got.items()})
    extra = Counter({k: len(v) for k, v in got.items()}) - Counter({k: len(v) for k, v in want.items()})
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
    for k, fs in want.items():
        mine = sorted(got[k])
        theirs = sorted(fs)
        bad = [(a, b) for a, b in zip(mine, theirs) if not _close(a, b)]
        assert not bad, f"values differ for {k}: {bad[:2]}"

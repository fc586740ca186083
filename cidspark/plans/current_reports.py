"""Typed and current report tables shared by the market jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cidspark.operators import current, typed
from cidspark.plans.landing import Landing

META = ["original_filename", "line_no", "publish_datetime", "id1"]

PRICE = ("DISPATCH", "PRICE", 4)
UNIT_SOLUTION = ("DISPATCH", "UNIT_SOLUTION", 3)
CONSTRAINT = ("DISPATCH", "CONSTRAINT", 5)
INTERCONNECTOR = ("DISPATCH", "INTERCONNECTORRES", 3)
REGIONSUM_4 = ("DISPATCH", "REGIONSUM", 4)
REGIONSUM_5 = ("DISPATCH", "REGIONSUM", 5)
UNIT_DETAIL = ("PARTICIPANT_REGISTRATION", "UNIT_DETAIL", 4)
NOTICE = ("MARKET_NOTICE", "NOTICE", 2)
BID_DAY = ("BIDS", "BIDDAYOFFER", 2)
BID_PER = ("BIDS", "BIDPEROFFER", 1)
TRADING_PRICE_2 = ("TRADING", "PRICE", 2)
TRADING_PRICE_3 = ("TRADING", "PRICE", 3)


def specs_for(landing: Landing, key) -> list[typed.ColumnSpec]:
    return typed.schema_for(landing.report_schema, *key)


def report_key_columns(report: DataFrame, pk_upper: list[str]) -> list[str]:
    """Report column names matching documented key names (any case)."""
    by_upper = {c.upper(): c for c in report.columns}
    missing = [k for k in pk_upper if k not in by_upper]
    if missing:
        raise KeyError(f"key columns {missing} are not in the report columns {report.columns}")
    return [by_upper[k] for k in pk_upper]


def current_report(landing: Landing, key, schema_key=None, keep_meta: bool = False) -> DataFrame:
    """Current rows of a report: one per documented primary key value.

    ``schema_key`` names the documented version whose key columns apply
    (for a version the data model does not document).
    """
    specs = specs_for(landing, schema_key or key)
    report = landing.report(*key, keep=META)
    pk = report_key_columns(report, typed.primary_key(specs))
    cur = current.current_rows(report, pk)
    return cur if keep_meta else cur.drop(*META)


def current_typed(landing: Landing, key, schema_key=None, keep=()) -> DataFrame:
    """Current rows of a report with columns typed by the data model."""
    specs = specs_for(landing, schema_key or key)
    cur = current_report(landing, key, schema_key, keep_meta=bool(keep))
    if keep:
        cur = cur.drop(*[m for m in META if m not in keep])
    return typed.typed_columns(cur, specs, keep=list(keep))


def typed_report(landing: Landing, key, schema_key=None, keep=()) -> DataFrame:
    """All rows of a report typed by the data model."""
    specs = specs_for(landing, schema_key or key)
    return typed.typed_columns(landing.report(*key, keep=list(keep)), specs, keep=list(keep))


def aligned_union(landing: Landing, old_key, new_key, keep=("report_version", "original_filename")) -> DataFrame:
    """Two versions of one report in one table, columns aligned by name.

    Columns of the older version come first, names new in the newer version
    follow; a column a row's version lacks is NULL.
    """
    layouts = landing.layouts_for([old_key, new_key])
    old_names = layouts[old_key].names
    new_names = layouts[new_key].names
    names = old_names + [n for n in new_names if n not in old_names]
    parts = []
    for key, own in ((old_key, old_names), (new_key, new_names)):
        rep = landing.report(*key, keep=["original_filename", "line_no", "publish_datetime", "id1"])
        rep = rep.withColumn("report_version", F.lit(key[2]).cast("int"))
        parts.append(
            rep.select(
                *[F.col(k) for k in ("report_version", "original_filename", "line_no", "publish_datetime", "id1")],
                *[(F.col(f"`{n}`") if n in own else F.lit(None).cast("string")).alias(n) for n in names],
            )
        )
    out = parts[0].unionByName(parts[1])
    extra = [c for c in ("line_no", "publish_datetime", "id1") if c not in keep]
    return out.drop(*extra)


def current_regionsum(landing: Landing) -> DataFrame:
    """Current REGIONSUM rows across versions 4 and 5, typed by version 5.

    Each version is reduced to its current rows; where both versions hold a
    primary key, the version 5 row wins.
    """
    specs = specs_for(landing, REGIONSUM_5)
    both = aligned_union(landing, REGIONSUM_4, REGIONSUM_5, keep=("report_version", "original_filename", "line_no", "publish_datetime", "id1"))
    pk = report_key_columns(both.drop("report_version", *META), typed.primary_key(specs))
    v4 = current.current_rows(both.where(F.col("report_version") == 4).drop("report_version"), pk)
    v5 = current.current_rows(both.where(F.col("report_version") == 5).drop("report_version"), pk)
    v4_only = v4.join(v5.select(*[F.col(f"`{k}`") for k in pk]), pk, "left_anti")
    cur = v5.unionByName(v4_only).drop(*META)
    return typed.typed_columns(cur, specs)

"""Typed report columns from the documented data model.

A report's values are text.  The data model (one row per documented column
of a report version: name, ordinal, ``DATE`` / ``VARCHAR(n)`` /
``NUMBER(p,s)``, key flag) says what each column holds.  Conversion is a
single ``select`` of built-in expressions; values that do not parse become
NULL rather than failing the job.

* ``DATE`` - a timestamp read as ``yyyy/MM/dd HH:mm:ss`` (wall time);
* ``NUMBER(p,0)`` or ``NUMBER(p)`` - ``bigint``; ``NUMBER(p,s)`` with
  ``s > 0`` - ``double``;
* ``VARCHAR`` (and anything undocumented) - text with one enclosing pair of
  quotes removed, blanks trimmed and doubled quotes undone.

Column names match the model without regard to case; type names are trimmed
and read without regard to case.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cidspark.functions.text import clean_text, to_double, to_long, to_report_timestamp


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    ordinal: int
    data_type: str
    is_key: bool | None


def schemas(report_schema: DataFrame) -> dict[tuple[str, str, int], list[ColumnSpec]]:
    """Documented columns of every report key in model order (repeated rows count once).

    The model has a few hundred rows at most and is collected.
    """
    key = ["report_type", "report_subtype", "report_version"]
    rows = (
        report_schema.select(
            *key,
            F.upper(F.trim("column_name")).alias("name"),
            "ordinal",
            F.upper(F.trim("data_type")).alias("data_type"),
            "is_key",
        )
        .distinct()
        .collect()
    )
    found: dict[tuple[str, str, int], dict[str, ColumnSpec]] = {}
    for r in sorted(rows, key=lambda r: (r["ordinal"] if r["ordinal"] is not None else 1 << 30, r["name"])):
        found.setdefault(tuple(r[k] for k in key), {}).setdefault(r["name"], ColumnSpec(r["name"], r["ordinal"], r["data_type"], r["is_key"]))
    return {k: list(columns.values()) for k, columns in found.items()}


def schema_for(report_schema: DataFrame, report_type: str, report_subtype: str, report_version: int) -> list[ColumnSpec]:
    """Documented columns of one report key."""
    wanted = (
        (F.col("report_type") == report_type)
        & (F.col("report_subtype") == report_subtype)
        & (F.col("report_version") == report_version)
    )
    return schemas(report_schema.where(wanted)).get((report_type, report_subtype, report_version), [])


def primary_key(specs: list[ColumnSpec]) -> list[str]:
    """Names (upper case) of the documented key columns, in model order."""
    return [s.name for s in specs if s.is_key]


_NUMBER = re.compile(r"^NUMBER\s*(\(\s*(\d+)\s*(,\s*(-?\d+)\s*)?\))?$")


def kind(data_type: str | None) -> str:
    """``timestamp``, ``bigint``, ``double`` or ``string`` for a model type."""
    t = (data_type or "").strip().upper()
    if t == "DATE" or t.startswith("TIMESTAMP"):
        return "timestamp"
    m = _NUMBER.match(t)
    if m:
        scale = int(m.group(4)) if m.group(4) is not None else 0
        return "double" if scale > 0 else "bigint"
    return "string"


def convert(value: Column, k: str) -> Column:
    if k == "timestamp":
        return to_report_timestamp(value)
    if k == "bigint":
        return to_long(value)
    if k == "double":
        return to_double(value)
    return F.nullif(clean_text(value), F.lit(""))


def typed_columns(report: DataFrame, specs: list[ColumnSpec], keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Convert a report's text columns by the model; names become lower case.

    Columns in ``keep`` are passed through unchanged and keep their names.
    """
    types = {s.name: kind(s.data_type) for s in specs}
    cols = [F.col(c) for c in keep]
    for c in report.columns:
        if c in keep:
            continue
        k = types.get(c.strip().upper(), "string")
        cols.append(convert(F.col(f"`{c}`"), k).alias(c.lower()))
    return report.select(*cols)

"""Reports as flat tables, the report catalog and SQL views.

A *report* is every data row of one key (type, subtype, version) laid out
with one string column per name of its ``I`` record.  Files may carry a key
under different column lists (a column added, two columns swapped, a key
re-opened with other columns).  The output takes the list used by most rows
(ties: the smallest list as text) and aligns the rows of every other list by
column name; names a row's list lacks are NULL.  Position ``i`` of a row's
values fills its ``i``-th name, so short rows pad with NULL and extra values
are dropped.  A repeated name gets the suffix ``_2``, ``_3`` ...

Only the distinct column lists and their row counts reach the driver - a
few rows per key - and every report is then one ``select`` over the decoded
rows, so the data itself is never collected and a cached read serves any
number of reports.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cidspark.operators.decode import KEY
from cidspark.session import stored

Key = tuple[str, str, int]


def view_name(report_type: str, report_subtype: str, report_version: int) -> str:
    """The view (and table) name of a report key: ``<type>_<subtype>_<version>``."""
    return f"{report_type}_{report_subtype}_{report_version}"


def view_name_col() -> Column:
    return F.concat_ws("_", "report_type", "report_subtype", F.col("report_version").cast("string"))


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def dedupe_names(names: list[str]) -> list[str]:
    """Suffix repeats of a name with ``_2``, ``_3`` ... in order of appearance."""
    seen: dict[str, int] = defaultdict(int)
    out = []
    for n in names:
        seen[n] += 1
        out.append(n if seen[n] == 1 else f"{n}_{seen[n]}")
    return out


def header_variants(sections_counted: DataFrame) -> DataFrame:
    """Distinct column lists per key with their row and file counts.

    ``sections_counted`` is :func:`cidspark.operators.decode.sections_with_counts`.
    """
    return sections_counted.groupBy(*KEY, "column_headers").agg(
        F.sum("n_rows").alias("n_rows"),
        F.countDistinct("original_filename").alias("n_files"),
    )


@dataclass(frozen=True)
class Layout:
    """Output columns of one report and where each column list puts them."""

    key: Key
    names: list[str]
    positions: dict[tuple[str, ...], list[int | None]]
    n_rows: int

    def columns(self, datarow: str = "datarow", headers: str = "column_headers") -> list[Column]:
        """``select`` expressions building the report columns from a row."""
        if len(self.positions) == 1:
            (pos,) = self.positions.values()
            return [
                (F.get(F.col(datarow), p) if p is not None else F.lit(None).cast("string")).alias(n)
                for n, p in zip(self.names, pos)
            ]
        cols = []
        for j, name in enumerate(self.names):
            expr = None
            for hdr, pos in self.positions.items():
                if pos[j] is None:
                    continue
                test = F.col(headers) == F.array(*[F.lit(h) for h in hdr]).cast("array<string>")
                value = F.get(F.col(datarow), pos[j])
                expr = F.when(test, value) if expr is None else expr.when(test, value)
            cols.append((expr if expr is not None else F.lit(None).cast("string")).alias(name))
        return cols


def layouts(variant_rows: list) -> dict[Key, Layout]:
    """Build the layout of every key from collected header variants."""
    by_key: dict[Key, list[tuple[tuple[str, ...], int]]] = defaultdict(list)
    for r in variant_rows:
        key = (r["report_type"], r["report_subtype"], r["report_version"])
        by_key[key].append((tuple(r["column_headers"]), int(r["n_rows"])))
    out = {}
    for key, variants in by_key.items():
        best = sorted(variants, key=lambda v: (-v[1], ",".join(v[0])))[0][0]
        names = dedupe_names(list(best))
        positions = {}
        for hdr, _ in variants:
            own = dedupe_names(list(hdr))
            index = {n: i for i, n in enumerate(own)}
            positions[hdr] = [index.get(n) for n in names]
        out[key] = Layout(key, names, positions, sum(v[1] for v in variants))
    return out


def keys_filter(keys: list[Key]) -> Column:
    """True for rows of any of the given report keys."""
    cond = F.lit(False)
    for t, s, ver in keys:
        cond = cond | ((F.col("report_type") == t) & (F.col("report_subtype") == s) & (F.col("report_version") == ver))
    return cond


def collect_layouts(variants: DataFrame, keys: list[Key] | None = None) -> dict[Key, Layout]:
    """Collect the header variants (a few rows per key) and build layouts."""
    v = variants if keys is None else variants.where(keys_filter(keys))
    return layouts(v.select(*KEY, "column_headers", "n_rows").collect())


def report_frame(rows_df: DataFrame, key: Key, layout: Layout, keep=()) -> DataFrame:
    """The rows of one key laid out as report columns.

    The split values pass through a one-element ``explode`` before the
    columns are taken from them.  A filter on report columns is then
    evaluated on the split array; without the fence Catalyst would push it
    below the join and re-split the line once per referenced column, since
    filters get no common-subexpression elimination.  Key filters still
    reach the scan.
    """
    fenced = rows_df.where(key_filter(*key)).select(
        *keep, "column_headers", F.explode(F.array("datarow")).alias("datarow")
    )
    return fenced.select(*keep, *layout.columns())


def rows_by_report(rows_df: DataFrame, layout_map: dict[Key, Layout], keep: list[str]) -> DataFrame:
    """``rows_df`` decoded and written once, with a folder for each report.

    :func:`report_rows` then reads one report without touching the others.  Besides the values
    only the columns ``keep`` are written, and ``column_headers`` where a report has several
    lists: Spark sorts the rows by report in memory, and the lists are longer than most rows.
    """
    several = keys_filter([key for key, layout in layout_map.items() if len(layout.positions) > 1])
    headers = F.when(several, F.col("column_headers")).alias("column_headers")
    rows = rows_df.select(*keep, *KEY, headers, "datarow", view_name_col().alias("report"))
    return stored(rows, "rows-by-report", "report")


def report_rows(by_report: DataFrame, key: Key) -> DataFrame:
    return by_report.where(F.col("report") == view_name(*key))


def distinct_names(names: list[str]) -> list[str]:
    """Names that differ in more than case, as written tables need: repeats get ``_2``, ``_3`` ..."""
    taken, out = set(), []
    for name in names:
        n, new = 1, name
        while new.lower() in taken:
            n += 1
            new = f"{name}_{n}"
        taken.add(new.lower())
        out.append(new)
    return out


def key_filter(report_type: str, report_subtype: str, report_version: int) -> Column:
    return (
        (F.col("report_type") == report_type)
        & (F.col("report_subtype") == report_subtype)
        & (F.col("report_version") == report_version)
    )


def extract_report(
    rows_df: DataFrame,
    layout_map: dict[Key, Layout],
    report_type: str,
    report_subtype: str,
    report_version: int,
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """One report as a flat table of its column names.

    ``rows_df`` is decoded rows (:func:`cidspark.operators.decode.rows`);
    ``layout_map`` comes from :func:`collect_layouts`.  Columns in ``keep``
    (such as ``original_filename``) are carried in front of the report
    columns.  An unknown key raises ``KeyError`` naming the known keys.
    """
    key = (report_type, report_subtype, int(report_version))
    if key not in layout_map:
        known = ", ".join(" ".join(map(str, k)) for k in sorted(layout_map, key=lambda k: tuple(map(str, k))))
        raise KeyError(f"unknown report key {' '.join(map(str, key))}; known keys: {known}")
    return report_frame(rows_df, key, layout_map[key], keep)


def list_reports(sections_counted: DataFrame) -> DataFrame:
    """Distinct report keys opened by an accepted ``I`` record, with file counts."""
    return sections_counted.groupBy(*KEY).agg(
        F.countDistinct("original_filename").alias("n_files")
    )


def register_report_views(
    spark: SparkSession, rows_df: DataFrame, sections_counted: DataFrame, layout_map: dict[Key, Layout]
) -> DataFrame:
    """Register one temp view per report key; return the views and their sizes.

    Each view is :func:`extract_report` of its key over ``rows_df`` and
    replaces any earlier view of the same name.  View names resolve without
    regard to case and are quoted, so names holding characters such as
    ``-`` still register.  Returns ``view_name``, the key, ``n_columns``, ``n_rows`` and
    ``n_files`` (files with rows in the view) for every key.
    """
    for key, layout in layout_map.items():
        view = report_frame(rows_df, key, layout)
        view.createOrReplaceTempView(quote_identifier(view_name(*key)))
    widths = spark.createDataFrame(
        [(*key, len(layout.names)) for key, layout in layout_map.items()],
        "report_type string, report_subtype string, report_version int, n_columns int",
    )
    sizes = sections_counted.groupBy(*KEY).agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count_distinct(F.when(F.col("n_rows") > 0, F.col("original_filename"))).alias("n_files"),
    )
    return sizes.join(F.broadcast(widths), KEY).select(view_name_col().alias("view_name"), *KEY, "n_columns", "n_rows", "n_files")

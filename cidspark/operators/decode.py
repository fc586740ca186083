"""Decode lines of C/I/D report files into files, sections and data rows.

The decoder is a handful of DataFrame transformations over a *lines*
DataFrame (see :mod:`cidspark.sources.lines`):

``files``
    the opening ``C`` record (line 1) of every file: system, report id,
    sender, audience, publish time and three ids;
``sections``
    every ``I`` record: report key (type, subtype, version) and column names,
    with the line of the next ``I`` record of the same key in the file;
``rows``
    every ``D`` record joined to the section it belongs to - the latest
    earlier ``I`` record of the same key in the same file - and to its
    file's header.

The join of ``D`` records to sections is an equi-join on file and report
key with a line-range condition.  No state is carried from line to line,
so a file split over many tasks decodes the same as a whole one, and a
hot file or report key is split by adaptive execution's skew handling
instead of landing in one task.  The sections side holds one row per
``I`` record, so adaptive execution broadcasts it when its measured size
is small and falls back to a sort-merge join when it is not.

Malformed lines (blank, unbalanced quotes, an unknown tag, or a ``D``
record whose key was never opened) raise under ``mode="strict"`` and are
left out under ``mode="drop"``; :mod:`cidspark.operators.quality` lists
them with their reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cidspark.functions.text import (
    FIELD,
    FOOTER_MARK,
    field,
    field_or_empty,
    fields_from,
    has_balanced_quotes,
    publish_timestamp,
    record_tag,
    split_fields,
    to_int_strict,
)

KEY = ["report_type", "report_subtype", "report_version"]
HEADER_COLUMNS = [
    "system",
    "report_id",
    "report_from",
    "report_to",
    "publish_datetime",
    "id1",
    "id2",
    "id3",
]
SCAN_COLUMNS = ["original_filename", *HEADER_COLUMNS, *KEY, "column_headers", "datarow"]

_KEY_PREFIX = "^(" + FIELD + "(?:," + FIELD + "){0,3})"


def check_mode(mode: str) -> None:
    if mode not in ("strict", "drop"):
        raise ValueError(f"mode must be 'strict' or 'drop', not {mode!r}")


def key_columns(value: Column | str) -> list[Column]:
    """Report key read from the first four fields of a line only.

    The same values as splitting the whole line, but the rest of the line is
    never scanned, so filters on the key run before any full split.
    """
    v = F.col(value) if isinstance(value, str) else value
    head = F.substring_index(v, ",", 4)
    # Without a quote in the first four fields a plain split is exact; a
    # quoted key field takes the quote-aware path.
    prefix = F.when(~head.contains('"'), F.split(head, ",")).otherwise(
        split_fields(F.regexp_extract(v, _KEY_PREFIX, 1))
    )
    return [
        field(prefix, 2).alias("report_type"),
        field(prefix, 3).alias("report_subtype"),
        to_int_strict(field(prefix, 4)).alias("report_version"),
    ]


def _bad_reason(value: Column, tag: Column) -> Column:
    return (
        F.when(value == "", F.lit("blank"))
        .when(~has_balanced_quotes(value), F.lit("unbalanced_quote"))
        .when(~tag.isin("C", "I", "D"), F.lit("unknown_tag"))
    )


def good_lines(lines: DataFrame, mode: str = "strict") -> DataFrame:
    """Lines that can be decoded, with their record ``tag``.

    Blank lines are always skipped.  Lines with an unbalanced quote or an
    unknown tag raise under ``mode="strict"`` and are dropped under
    ``mode="drop"``, as are the marker rows of unreadable archives.
    """
    check_mode(mode)
    value = F.col("value")
    tag = record_tag(value)
    out = lines.where(F.col("zip_error").isNull()) if mode == "drop" else lines
    if mode == "strict":
        out = out.where(
            F.when(
                F.col("zip_error").isNotNull(),
                F.raise_error(F.concat(F.lit("unreadable archive: "), F.col("file_path"))),
            ).otherwise(F.lit(True))
        )
    out = out.where(value != "")
    reason = _bad_reason(value, tag)
    if mode == "strict":
        out = out.where(
            F.when(
                reason.isNotNull(),
                F.raise_error(
                    F.concat(
                        F.lit("malformed line ("),
                        reason,
                        F.lit(") at "),
                        F.col("file_path"),
                        F.lit(":"),
                        F.col("line_no").cast("string"),
                    )
                ),
            ).otherwise(F.lit(True))
        )
    else:
        out = out.where(reason.isNull())
    return out.withColumn("tag", tag)


def is_footer(fields: Column) -> Column:
    return F.coalesce(field(fields, 2) == F.lit(FOOTER_MARK), F.lit(False))


def header_text(lines: DataFrame) -> DataFrame:
    """Raw header fields of every file whose line 1 is a ``C`` header record.

    ``publish_date`` and ``publish_time`` stay as text; the other header
    strings are ``''`` when absent.  A footer on line 1 is not a header.
    """
    first = lines.where(
        (F.col("line_no") == 1)
        & F.col("value").startswith("C,")
        & has_balanced_quotes("value")
    ).select("file_path", "source", split_fields("value").alias("f"))
    first = first.where(~is_footer(F.col("f")))
    return first.select(
        F.col("file_path").alias("original_filename"),
        "source",
        field_or_empty("f", 2).alias("system"),
        field_or_empty("f", 3).alias("report_id"),
        field_or_empty("f", 4).alias("report_from"),
        field_or_empty("f", 5).alias("report_to"),
        field("f", 6).alias("publish_date"),
        field("f", 7).alias("publish_time"),
        field_or_empty("f", 8).alias("id1"),
        field_or_empty("f", 9).alias("id2"),
        field_or_empty("f", 10).alias("id3"),
    )


def files(lines: DataFrame) -> DataFrame:
    """One row per file with a header: ``original_filename``, header columns."""
    h = header_text(lines)
    return h.select(
        "original_filename",
        "source",
        "system",
        "report_id",
        "report_from",
        "report_to",
        publish_timestamp("publish_date", "publish_time").alias("publish_datetime"),
        "id1",
        "id2",
        "id3",
    )


def sections(good: DataFrame) -> DataFrame:
    """Every ``I`` record of decodable lines, with the next ``I`` line of its key.

    Columns: ``file_path``, ``i_line``, the key, ``column_headers``, ``next_i_line``
    (NULL for the last opening of the key in the file) and ``section_line``: the
    first line that opens the key with these columns.  With the file it names a
    section in one number.  The windows run over ``I`` records only - a few per
    file - and share one shuffle.
    """
    i = good.where(F.col("tag") == "I").select(
        "file_path", "source", F.col("line_no").alias("i_line"), split_fields("value").alias("f")
    )
    i = i.select(
        "file_path",
        "source",
        "i_line",
        field("f", 2).alias("report_type"),
        field("f", 3).alias("report_subtype"),
        to_int_strict(field("f", 4)).alias("report_version"),
        fields_from("f", 5).alias("column_headers"),
    )
    w = Window.partitionBy("file_path", *KEY).orderBy("i_line")
    same = Window.partitionBy("file_path", *KEY, "column_headers")
    return i.withColumn("next_i_line", F.lead("i_line").over(w)).withColumn("section_line", F.min("i_line").over(same))


def data_lines(good: DataFrame) -> DataFrame:
    """``D`` records with their key read from the line prefix (no full split)."""
    return good.where(F.col("tag") == "D").select(
        "file_path", "line_no", "source", "value", *key_columns("value")
    )


def opening_lines(lines: DataFrame, mode: str) -> DataFrame:
    """The decodable lines that can open a file or a section.

    Most lines are data, and a look at their first character spares checking them.  Under
    ``mode="strict"`` every line is checked.
    """
    if mode == "drop":
        lines = lines.where(F.col("value").startswith("I") | (F.col("line_no") == 1))
    return good_lines(lines, mode)


def section_meta(good: DataFrame) -> DataFrame:
    """Every section with its file's header columns: one row per ``I`` record."""
    return sections(good).join(
        files(good).drop("source"), F.col("file_path") == F.col("original_filename"), "left"
    ).drop("original_filename", "source")


# Largest measured size of the section table that is broadcast to every task.
BROADCAST_BYTES = 64 * 1024 * 1024


def meta_bytes(meta: DataFrame) -> int:
    """An upper bound on the in-memory size of a section table (runs one job)."""
    width = F.length(F.concat_ws(",", "column_headers")) + F.length("file_path") + F.lit(256)
    (row,) = meta.agg(F.coalesce(F.sum(width), F.lit(0)).alias("b")).collect()
    return int(row["b"])


def rows(
    lines: DataFrame,
    mode: str = "strict",
    meta: DataFrame | None = None,
    broadcast_meta: bool = False,
) -> DataFrame:
    """Decode ``lines`` into one row per ``D`` record.

    Columns: the fourteen scan columns (see :data:`SCAN_COLUMNS`) plus
    ``line_no`` (position in the file or archive member), ``source`` and
    ``section_line`` (see :func:`sections`).
    Filters on the report key or on header columns placed on the result are
    pushed by Catalyst below the join; filters on the key are applied before
    any line is split.

    ``meta`` may pass a prepared :func:`section_meta` table (for example one
    already persisted).  ``broadcast_meta=True`` broadcasts it; callers set
    it only after measuring the table (see :func:`meta_bytes`), so the data
    lines are then decoded in the scan's own tasks without any shuffle.
    Otherwise adaptive execution chooses the join from measured sizes.
    """
    check_mode(mode)
    if meta is None:
        meta = section_meta(opening_lines(lines, mode))
    d = data_lines(good_lines(lines, mode)).alias("d")
    m = (F.broadcast(meta) if broadcast_meta else meta).alias("m")
    cond = (
        (F.col("d.file_path") == F.col("m.file_path"))
        & (F.col("d.report_type") == F.col("m.report_type"))
        & (F.col("d.report_subtype") == F.col("m.report_subtype"))
        & (F.col("d.report_version") == F.col("m.report_version"))
        & (F.col("d.line_no") > F.col("m.i_line"))
        & (F.col("m.next_i_line").isNull() | (F.col("d.line_no") < F.col("m.next_i_line")))
    )
    if mode == "strict":
        joined = d.join(m, cond, "left").where(
            F.when(
                F.col("m.i_line").isNull(),
                F.raise_error(
                    F.concat(
                        F.lit("D record with no open report key at "),
                        F.col("d.file_path"),
                        F.lit(":"),
                        F.col("d.line_no").cast("string"),
                    )
                ),
            ).otherwise(F.lit(True))
        )
    else:
        joined = d.join(m, cond, "inner")
    return joined.select(
        F.col("d.file_path").alias("original_filename"),
        *[F.col("m." + c).alias(c) for c in HEADER_COLUMNS],
        *[F.col("d." + c).alias(c) for c in KEY],
        F.col("m.column_headers").alias("column_headers"),
        fields_from(split_fields(F.col("d.value")), 5).alias("datarow"),
        F.col("d.line_no").alias("line_no"),
        F.col("d.source").alias("source"),
        F.col("m.section_line").alias("section_line"),
    )


def scan(rows_df: DataFrame) -> DataFrame:
    """The fourteen scan columns of decoded rows."""
    return rows_df.select(*SCAN_COLUMNS)


def sections_with_counts(
    lines: DataFrame, rows_df: DataFrame, mode: str = "strict", meta: DataFrame | None = None
) -> DataFrame:
    """One row per file, report key and distinct column list, with its row count.

    Sections whose ``I`` record has no kept ``D`` record are included with
    ``n_rows = 0``; a key re-opened with identical columns is one section.
    Rows are counted by file and ``section_line``, so no column list is shuffled
    with them.
    """
    if meta is None:
        meta = sections(good_lines(lines, mode))
    opened = meta.where(F.col("i_line") == F.col("section_line")).select(
        F.col("file_path").alias("original_filename"), "section_line", *KEY, "column_headers"
    ).dropDuplicates(["original_filename", "section_line"])
    counted = rows_df.groupBy("original_filename", "section_line").agg(F.count(F.lit(1)).alias("n_rows"))
    return opened.join(counted, ["original_filename", "section_line"], "left").select(
        "original_filename",
        *KEY,
        "column_headers",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        "section_line",
    )

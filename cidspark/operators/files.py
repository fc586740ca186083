"""File-level operators: headers, footers, manifests, globs and file filters."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cidspark.functions.text import (
    FOOTER_MARK,
    field,
    fields_from,
    has_balanced_quotes,
    publish_timestamp,
    split_fields,
    to_bigint_strict,
    to_int_strict,
)


def split_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty line with balanced quotes, split into its fields."""
    return lines.where((F.col("value") != "") & has_balanced_quotes("value")).select(
        "file_path", "line_no", split_fields("value").alias("fields")
    )


def report_header_records(lines: DataFrame) -> DataFrame:
    """Every ``I`` record: key and column names, one row per line."""
    i = lines.where(F.col("value").startswith("I,") & has_balanced_quotes("value")).select(
        "file_path", "line_no", split_fields("value").alias("f")
    )
    return i.select(
        "file_path",
        "line_no",
        field("f", 2).alias("report_type"),
        field("f", 3).alias("report_subtype"),
        to_int_strict(field("f", 4)).alias("report_version"),
        fields_from("f", 5).alias("column_headers"),
    )


def data_records(lines: DataFrame) -> DataFrame:
    """Every ``D`` record with its own key and values, orphans included."""
    d = lines.where(F.col("value").startswith("D,") & has_balanced_quotes("value")).select(
        "file_path", "line_no", split_fields("value").alias("f")
    )
    return d.select(
        "file_path",
        "line_no",
        field("f", 2).alias("report_type"),
        field("f", 3).alias("report_subtype"),
        to_int_strict(field("f", 4)).alias("report_version"),
        fields_from("f", 5).alias("datarow"),
    )


def is_footer_line(value: Column | str) -> Column:
    """True when the second field of the line is ``"END OF REPORT"``."""
    v = F.col(value) if isinstance(value, str) else value
    # The cheap substring test keeps the split off every other line.
    return F.coalesce(
        F.when(
            v.contains(FOOTER_MARK), field(split_fields(v), 2) == F.lit(FOOTER_MARK)
        ),
        F.lit(False),
    )


def footer_stats(lines: DataFrame, count_text: Column | None = None) -> DataFrame:
    """Per file: declared footer count (last footer wins), real and data line counts.

    ``count_text`` takes the count from a footer line; by default it is the text
    after the last comma.
    """
    footer = is_footer_line("value")
    declared = to_bigint_strict(F.substring_index("value", ",", -1) if count_text is None else count_text)
    return lines.groupBy(F.col("file_path").alias("original_filename")).agg(
        F.max_by(F.when(footer, declared), F.when(footer, F.col("line_no"))).alias("declared_lines"),
        F.count(F.lit(1)).alias("actual_lines"),
        F.count_if(F.col("value").startswith("D,")).alias("n_data_lines"),
    )


def footer_counts(lines: DataFrame) -> DataFrame:
    s = footer_stats(lines)
    return s.select(
        "original_filename",
        "declared_lines",
        "actual_lines",
        "n_data_lines",
        (F.col("actual_lines") - F.col("declared_lines")).alias("difference"),
    )


def publish_times(headers: DataFrame) -> DataFrame:
    """Header date and time text with the publish timestamp they give."""
    return headers.select(
        "original_filename",
        "publish_date",
        "publish_time",
        publish_timestamp("publish_date", "publish_time").alias("publish_datetime"),
    )


def glob_regex(pattern: str) -> str:
    """A regular expression for a path glob: ``*`` and ``?`` stop at ``/``."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def match_glob(listing: DataFrame, pattern: str) -> DataFrame:
    """Files of a listing (``path``, ``is_dir``) matched by ``pattern``.

    Matched directories are skipped, not descended into; the match is
    case-sensitive.
    """
    return listing.where(F.col("path").rlike(glob_regex(pattern)) & ~F.col("is_dir"))

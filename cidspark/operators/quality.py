"""Data-quality operators: quarantined lines, file defects, duplicates, drift.

Everything is expressed as joins and aggregates over lines, sections and
rows, so each check runs as a distributed job over the whole landing set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cidspark.functions.text import field, field_or_empty, has_balanced_quotes, publish_timestamp, record_tag, split_fields
from cidspark.operators import decode
from cidspark.operators.files import is_footer_line

QUARANTINE_COLUMNS = ["file_path", "line_no", "reason", "value"]


def orphan_lines(good: DataFrame) -> DataFrame:
    """``D`` records whose key has no earlier ``I`` record in their file."""
    d = decode.data_lines(good).alias("d")
    s = decode.sections(good).alias("s")
    cond = (
        (F.col("d.file_path") == F.col("s.file_path"))
        & (F.col("d.report_type") == F.col("s.report_type"))
        & (F.col("d.report_subtype") == F.col("s.report_subtype"))
        & (F.col("d.report_version") == F.col("s.report_version"))
        & (F.col("d.line_no") > F.col("s.i_line"))
    )
    return d.join(s, cond, "left_anti").select("file_path", "line_no", "value")


def line_reason(value: Column, footer: Column) -> Column:
    """Why a line is left out, judged by the line alone; NULL if it isn't."""
    tag = record_tag(value)
    return (
        F.when(value == "", F.lit("blank"))
        .when(~has_balanced_quotes(value), F.lit("unbalanced_quote"))
        .when(~tag.isin("C", "I", "D"), F.lit("unknown_tag"))
        .when((tag == "C") & (F.col("line_no") != 1) & ~footer, F.lit("comment"))
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Every line the decoder leaves out, other than header and footer, with its reason.

    Reasons, first match wins: ``blank``, ``unbalanced_quote``,
    ``unknown_tag``, ``comment`` (a ``C`` line that is neither line 1 nor a
    footer), ``orphan`` (a ``D`` record whose key was never opened earlier in
    its file).
    """
    readable = lines.where(F.col("zip_error").isNull())
    value = F.col("value")
    flagged = readable.select("file_path", "line_no", line_reason(value, is_footer_line(value)).alias("reason"), "value").where(
        F.col("reason").isNotNull()
    )
    orphans = orphan_lines(decode.good_lines(lines, "drop")).select(
        "file_path", "line_no", F.lit("orphan").alias("reason"), "value"
    )
    return flagged.unionByName(orphans)


def unreadable_archives(lines: DataFrame) -> DataFrame:
    """Archives that could not be read, as quarantine rows with NULL ``line_no``."""
    return lines.where(F.col("zip_error").isNotNull()).select(
        "file_path",
        F.lit(None).cast("bigint").alias("line_no"),
        F.concat(F.lit("archive_"), F.col("zip_error")).alias("reason"),
        F.lit(None).cast("string").alias("value"),
    )


def _line_defects(lines: DataFrame) -> DataFrame:
    """Footer, header and unreadable lines of every file, in one aggregate over its lines."""
    value, footer = F.col("value"), F.col("_footer")
    declared = F.when(footer, F.substring_index(value, ",", -1).try_cast("bigint"))
    # Only line 1 is split for its header fields.
    first = F.when((F.col("line_no") == 1) & value.startswith("C,") & has_balanced_quotes(value) & ~footer, split_fields(value))
    flagged = lines.where(F.col("zip_error").isNull()).withColumn("_footer", is_footer_line(value))
    per_file = flagged.select(
        "file_path", "_footer", declared.alias("_declared"), first.alias("_first"),
        line_reason(value, footer).isNotNull().alias("_bad"),
    ).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_footer").alias("footers"),
        F.count("_declared").alias("declared"),
        F.min("_declared").alias("least"),
        F.max("_declared").alias("most"),
        F.count_if("_bad").alias("bad_lines"),
        F.count_if(F.col("_first").isNotNull() & publish_timestamp(field("_first", 6), field("_first", 7)).isNull()).alias("bad_times"),
        F.count_if(F.col("_first").isNotNull() & (field_or_empty("_first", 10) == "")).alias("empty_ids"),
    )
    right = (F.col("declared") == F.col("footers")) & (F.col("least") == F.col("lines")) & (F.col("most") == F.col("lines"))
    return per_file.select(
        "file_path",
        "bad_lines",
        (F.col("footers") == 0).alias("missing_footer"),
        ((F.col("footers") > 0) & ~F.coalesce(right, F.lit(False))).alias("footer_mismatch"),
        (F.col("bad_times") > 0).alias("invalid_publish_time"),
        (F.col("empty_ids") > 0).alias("empty_id3"),
    )


def file_defects(lines: DataFrame, sections: DataFrame, broadcast_sections: bool = False) -> DataFrame:
    """One row per file and structural defect, with the number of occurrences.

    ``sections`` are those of the same lines (see :func:`decode.sections`).  Lines are
    read twice: for one aggregate per file, and to match ``D`` records to
    sections, which finds orphans and empty sections together.  Defects of a
    file as a whole count once, also if it has several wrong footers.
    """
    per_file = _line_defects(lines)
    names = "column_headers"
    opened = sections.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_opened"),
        F.count_distinct(F.struct(*decode.KEY, names)).alias("n_lists"),
        F.count_distinct(F.struct(*decode.KEY)).alias("n_keys"),
        F.count_distinct("section_line").alias("n_sections"),
        F.count_if(F.size(F.array_distinct(names)) < F.size(names)).alias("repeated_column"),
    )
    data = decode.data_lines(decode.good_lines(lines, "drop")).select("file_path", "line_no", *decode.KEY)
    ranges = sections.select("file_path", *decode.KEY, "i_line", "next_i_line", "section_line")
    d, s = data.alias("d"), (F.broadcast(ranges) if broadcast_sections else ranges).alias("s")
    same_key = [F.col(f"d.{c}") == F.col(f"s.{c}") for c in ("file_path", *decode.KEY)]
    after = F.col("d.line_no") > F.col("s.i_line")
    before = F.col("s.next_i_line").isNull() | (F.col("d.line_no") < F.col("s.next_i_line"))
    matched = d.join(s, [*same_key, after, before], "left").groupBy("d.file_path", "s.section_line").agg(F.count(F.lit(1)).alias("n"))
    matched = matched.groupBy("file_path").agg(
        F.count("section_line").alias("n_filled"), F.sum(F.when(F.col("section_line").isNull(), F.col("n"))).alias("n_orphans")
    )
    found = per_file.join(opened, "file_path", "left").join(matched, "file_path", "left")
    count = lambda name: F.coalesce(F.col(name).cast("bigint"), F.lit(0))
    defects = {
        **{name: count(name) for name in ("missing_footer", "footer_mismatch", "invalid_publish_time", "empty_id3")},
        "quarantined_lines": count("bad_lines") + count("n_orphans"),
        "conflicting_header": count("n_lists") - count("n_keys"),
        "repeated_header": count("n_opened") - count("n_lists"),
        "repeated_column": count("repeated_column"),
        "empty_section": count("n_sections") - count("n_filled"),
    }
    listed = F.array(*(F.struct(F.lit(name).alias("defect"), n.alias("n")) for name, n in defects.items()))
    return found.select(F.col("file_path").alias("original_filename"), F.inline(listed)).where(F.col("n") > 0)


def duplicate_data_rows(rows_df: DataFrame) -> DataFrame:
    """Exact repeated data rows per report key (same file and values).

    Almost every row is a group of its own, so groups are kept by a SHA-256 digest of the
    values, which takes a fraction of their memory.  Values joined by commas split the same
    way again, so the joined text stands for them.
    """
    digest = F.unhex(F.sha2(F.concat_ws(",", "datarow"), 256)).alias("_digest")
    per_row = rows_df.groupBy(*decode.KEY, "original_filename", digest).agg(F.count(F.lit(1)).alias("_c"))
    per_file = per_row.groupBy(*decode.KEY, "original_filename").agg(
        F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return per_file.groupBy(*decode.KEY).agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum("_distinct").cast("bigint").alias("n_distinct"),
        (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("n_duplicate"),
        F.count_if(F.col("_rows") > F.col("_distinct")).alias("n_files_with_duplicates"),
    )


def header_drift(good: DataFrame, files_df: DataFrame) -> DataFrame:
    """How each key's column list varies across files, with the majority list."""
    secs = decode.sections(good).select(
        F.col("file_path").alias("original_filename"), *decode.KEY, "column_headers"
    ).distinct()
    with_time = secs.join(files_df.select("original_filename", "publish_datetime"), "original_filename", "left")
    g = with_time.groupBy(*decode.KEY, "column_headers").agg(
        F.countDistinct("original_filename").alias("n_files"),
        F.min("publish_datetime").alias("first_published"),
        F.max("publish_datetime").alias("last_published"),
    )
    w = Window.partitionBy(*decode.KEY).orderBy(F.col("n_files").desc(), F.concat_ws(",", "column_headers").asc())
    return g.withColumn("is_majority", F.row_number().over(w) == 1)


def schema_conformance(drift: DataFrame, report_schema: DataFrame) -> DataFrame:
    """Columns of each key's majority list against the documented data model."""
    majority = drift.where(F.col("is_majority")).select(*decode.KEY, "column_headers")
    found = majority.select(*decode.KEY, F.posexplode("column_headers").alias("_pos", "_name")).select(
        *decode.KEY,
        F.upper(F.trim("_name")).alias("column_name"),
        (F.col("_pos") + 1).alias("file_pos"),
    )
    found = found.groupBy(*decode.KEY, "column_name").agg(F.min("file_pos").alias("file_pos"))
    keys = majority.select(*decode.KEY)
    doc = (
        report_schema.select(
            *decode.KEY, F.upper(F.trim("column_name")).alias("column_name"), "ordinal"
        )
        .distinct()
        .groupBy(*decode.KEY, "column_name")
        .agg(F.min("ordinal").alias("ordinal"))
    )
    documented_keys = doc.select(*decode.KEY).distinct().withColumn("_doc", F.lit(True))
    doc = doc.join(keys, decode.KEY, "left_semi")
    both = found.join(doc, [*decode.KEY, "column_name"], "full_outer").join(documented_keys, decode.KEY, "left")
    status = (
        F.when(F.col("_doc").isNull(), F.lit("unknown_report"))
        .when(F.col("file_pos").isNotNull() & F.col("ordinal").isNotNull() & (F.col("file_pos") == F.col("ordinal")), F.lit("ok"))
        .when(F.col("file_pos").isNotNull() & F.col("ordinal").isNotNull(), F.lit("moved"))
        .when(F.col("file_pos").isNotNull(), F.lit("undocumented"))
        .otherwise(F.lit("missing"))
    )
    return both.select(*decode.KEY, "column_name", status.alias("status"))


def listing_kinds(listing: DataFrame) -> Column:
    """Classify a listing entry by how a report reader would treat it."""
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    low = F.lower(name)
    return (
        F.when(F.col("is_dir"), F.lit("directory"))
        .when(name.startswith("_") | name.startswith("."), F.lit("hidden"))
        .when(name.endswith(".tmp"), F.lit("partial"))
        .when(F.col("length") == 0, F.lit("empty"))
        .when(name.endswith(".zip"), F.lit("zip"))
        .when(low.endswith(".zip"), F.lit("zip_wrong_case"))
        .when(name.endswith(".CSV"), F.lit("report"))
        .when(low.endswith(".csv"), F.lit("report_other_case"))
        .otherwise(F.lit("other"))
    )

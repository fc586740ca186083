"""Jobs that read a landing folder and return decoded report data.

Every function takes ``(spark, folder)``: the folder holds the landing tables
described in :mod:`cidspark.plans.landing`.  Results are lazy DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cidspark.functions.text import field, split_fields as fields_of
from cidspark.operators import chunks as chunk_ops
from cidspark.operators import decode, files as file_ops, reports
from cidspark.plans.landing import Landing

HOT_KEY = ("DISPATCH", "UNIT_SOLUTION", 3)

# Chunk-table defaults: most data rows per chunk, and the stored file size
# below which a file's sections are never split.
MAX_ROWS = 50000
MIN_SPLIT_BYTES = 1048576


def _scan(landing: Landing) -> DataFrame:
    return decode.scan(landing.rows)


# -- scans ---------------------------------------------------------------
def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every plain report file decoded into one row per data record."""
    return _scan(Landing(spark, folder, include_archives=False))


def scan_zip(spark: SparkSession, folder: str) -> DataFrame:
    """The report member of every zip archive decoded into one row per data record."""
    landing = Landing(spark, folder)
    return decode.scan(decode.rows(landing.zip_lines, "drop"))


def scan_reports(spark: SparkSession, folder: str, mode: str = "drop") -> DataFrame:
    """Plain and zipped files decoded in one job.

    With ``mode="strict"`` malformed lines and unusable archives raise.
    """
    return _scan(Landing(spark, folder, mode))


def scan_multi_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sections of every file with their shape and row counts."""
    landing = Landing(spark, folder)
    s = landing.sections_counted
    from pyspark.sql import Window

    w = Window.partitionBy("original_filename")
    return s.select(
        "original_filename",
        *decode.KEY,
        "column_headers",
        F.size("column_headers").cast("int").alias("n_columns"),
        "n_rows",
        F.count(F.lit(1)).over(w).cast("int").alias("n_sections_in_file"),
    )


def scan_glob(spark: SparkSession, folder: str, pattern: str = "/landing/market/dispatch/2024/*/*.CSV") -> DataFrame:
    """Rows per file of the plain files a path pattern matches in the listing."""
    landing = Landing(spark, folder, include_archives=False)
    matched = file_ops.match_glob(landing.landing_files, pattern).select(
        F.col("path").alias("_match")
    )
    lines = landing.plain_lines.join(matched, F.col("file_path") == F.col("_match"), "left_semi")
    rows = decode.rows(lines, "drop")
    return rows.groupBy("original_filename").agg(F.count(F.lit(1)).alias("n_rows"))


def scan_zip_member(spark: SparkSession, folder: str) -> DataFrame:
    """Which member of each archive was read, and why others were skipped."""
    landing = Landing(spark, folder)
    counts = (
        decode.rows(landing.zip_lines, "drop")
        .groupBy(F.col("original_filename").alias("path"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return landing.members.join(counts, "path", "left").select(
        "path",
        "is_zip",
        "status",
        "member",
        "n_skipped",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
    )


# -- chunk table -----------------------------------------------------------
def load_report_chunks(
    spark: SparkSession, folder: str, max_rows: int = MAX_ROWS, min_split_bytes: int = MIN_SPLIT_BYTES
) -> DataFrame:
    """The whole landing set, plain and zipped, as the nested chunk table."""
    landing = Landing(spark, folder)
    return chunk_ops.chunks(landing, landing.sizes, max_rows, min_split_bytes).select(*chunk_ops.CHUNK_COLUMNS)


def explode_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk table turned back into one row per data row."""
    return chunk_ops.explode_rows(load_report_chunks(spark, folder))


def rows_per_chunk(
    spark: SparkSession, folder: str, max_rows: int = MAX_ROWS, min_split_bytes: int = MIN_SPLIT_BYTES
) -> DataFrame:
    """Data rows in each chunk, in chunk order."""
    landing = Landing(spark, folder)
    return chunk_ops.rows_per_chunk(landing, landing.sizes, max_rows, min_split_bytes)


# The caller-supplied schema that renames and retypes the chunk table.
CHUNK_RENAME_SCHEMA = (
    "file string, sys string, rid string, sender string, audience string, published string, "
    "id1 string, id2 string, id3 string, rtype string, rsubtype string, rversion bigint, "
    "headers array<string>, rows array<array<string>>"
)


def scan_with_schema(spark: SparkSession, folder: str, schema: str = CHUNK_RENAME_SCHEMA) -> DataFrame:
    """The chunk table under a caller-supplied fourteen-column schema."""
    return chunk_ops.with_schema(load_report_chunks(spark, folder), schema)


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks, exploded data rows, report rows and rows of the hot key, from the section index alone."""
    return rows_per_chunk(spark, folder).agg(
        F.count(F.lit(1)).alias("n_chunks"),
        *(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias(name) for name in ("n_data_rows", "n_report_rows")),
        F.coalesce(F.sum(F.when(reports.key_filter(*HOT_KEY), F.col("n_rows"))), F.lit(0)).cast("bigint").alias("n_hot_rows"),
    )


# -- reports and views -------------------------------------------------------
def extract_report(
    spark: SparkSession, folder: str, key: tuple[str, str, int] = HOT_KEY
) -> DataFrame:
    """One report key as a flat table of its column names."""
    return Landing(spark, folder).report(*key)


def list_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct report keys with the number of files opening them."""
    opened = decode.sections(Landing(spark, folder).good).select(
        F.col("file_path").alias("original_filename"), *decode.KEY
    )
    return reports.list_reports(opened)


def register_report_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register a view per report key and list the views with their sizes."""
    return Landing(spark, folder).register_views().drop("n_files")


FILTER_SINCE = dt.datetime(2024, 7, 1)


def register_filtered_views(
    spark: SparkSession, folder: str, since: dt.datetime = FILTER_SINCE, report_type: str = "DISPATCH"
) -> DataFrame:
    """Register views over the files published from a time on and one report type only."""
    published = F.col("publish_datetime") >= F.lit(since.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    return Landing(spark, folder).where(files=published, sections=F.col("report_type") == report_type).register_views()


def sql_over_report_views(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinary SQL over the registered views: region price totals."""
    register_report_views(spark, folder)
    return spark.sql(
        """
        SELECT REGIONID,
               count(*) AS n,
               sum(try_cast(
                     CASE WHEN RRP LIKE '"%"' AND length(RRP) >= 2
                          THEN substr(RRP, 2, length(RRP) - 2) ELSE RRP END
                   AS DECIMAL(18, 2))) AS total
        FROM dispatch_price_4
        GROUP BY REGIONID
        """
    )


def preview_report(
    spark: SparkSession, folder: str, key: tuple[str, str, int] = ("DISPATCH", "PRICE", 4), n: int = 10
) -> DataFrame:
    """The first rows of a report by file and line, for inspection."""
    report = Landing(spark, folder).report(*key, keep=["original_filename", "line_no"])
    return report.orderBy("original_filename", "line_no").limit(n)


CACHED_KEYS = [("DISPATCH", "PRICE", 4), ("DISPATCH", "REGIONSUM", 5), ("TRADING", "PRICE", 3)]


def cached_multi_report_extract(
    spark: SparkSession, folder: str, keys: list[tuple[str, str, int]] = CACHED_KEYS
) -> DataFrame:
    """Decode the rows of several reports once, cache them and serve each report from there."""
    landing = Landing(spark, folder)
    rows = landing.rows.where(reports.keys_filter(keys)).persist()
    layouts = landing.layouts_for(keys)
    parts = []
    for key in keys:
        rep = reports.extract_report(rows, layouts, *key)
        parts.append(
            rep.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(key[0]).alias("report_type"),
                F.lit(key[1]).alias("report_subtype"),
                F.lit(key[2]).cast("int").alias("report_version"),
                "n_rows",
                F.lit(len(rep.columns)).cast("int").alias("n_columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- record-level decoding ---------------------------------------------------
def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every report line split into fields, quotes kept."""
    return file_ops.split_lines(Landing(spark, folder).plain_lines)


def data_records(spark: SparkSession, folder: str) -> DataFrame:
    """Key and values of every D record, without section matching."""
    return file_ops.data_records(Landing(spark, folder).plain_lines)


def report_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Key and column names of every I record."""
    return file_ops.report_header_records(Landing(spark, folder).plain_lines)


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header columns of the opening C record of every plain file."""
    return decode.header_text(Landing(spark, folder).plain_lines).drop("source")


def publish_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish timestamp of every plain file's header, NULL when invalid."""
    return file_ops.publish_times(decode.header_text(Landing(spark, folder).plain_lines))


def footer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Declared footer line count against the real count of every plain file."""
    return file_ops.footer_counts(Landing(spark, folder).plain_lines)


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every report file and read archive with size, header and line counts.

    The declared count is the footer's third field.  An archive whose report
    member is empty is listed with no lines.
    """
    landing = Landing(spark, folder)
    lines = landing.lines.where(F.col("zip_error").isNull() & F.col("file_path").isNotNull())
    stats = file_ops.footer_stats(lines, field(fields_of("value"), 3))
    archives = landing.members.where("status = 'read'").select(F.col("path").alias("original_filename"), F.lit(True).alias("_zip"))
    heads = landing.files.select("original_filename", "system", "report_id", "publish_datetime")
    return (
        stats.join(archives.distinct(), "original_filename", "full")
        .withColumn("is_zip", F.coalesce("_zip", F.lit(False)))
        .withColumn("actual_lines", F.coalesce("actual_lines", F.lit(0)))
        .join(landing.sizes, "original_filename", "left")
        .join(heads, "original_filename", "left")
        .select(
            "original_filename",
            F.col("file_size").alias("size_bytes"),
            "is_zip",
            "system",
            "report_id",
            "publish_datetime",
            "declared_lines",
            "actual_lines",
            F.coalesce(F.col("declared_lines") == F.col("actual_lines"), F.lit(False)).alias("footer_ok"),
        )
    )


# -- filters and projections --------------------------------------------------
def scan_where_files(landing: Landing, predicate) -> DataFrame:
    """Rows of the files whose header satisfies ``predicate``; other files are
    dropped right after their header line is read."""
    return _scan(landing.where_files(predicate)).where(predicate)


def filter_file_eq(spark: SparkSession, folder: str, column: str = "report_id", value: str = "DISPATCHIS") -> DataFrame:
    """Rows of files whose header string equals a value (case-sensitive)."""
    return scan_where_files(Landing(spark, folder), F.col(column) == F.lit(value))


def filter_file_in(
    spark: SparkSession, folder: str, column: str = "system", values=("MKTX.HUB", "OTHER.HUB")
) -> DataFrame:
    """Rows of files whose header string is one of the values."""
    vals = [v for v in (values or []) if v is not None]
    pred = F.col(column).isin(vals) if vals else F.lit(False)
    return scan_where_files(Landing(spark, folder), pred)


def filter_publish_range(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2024, 6, 1),
    end: dt.datetime = dt.datetime(2024, 7, 1),
) -> DataFrame:
    """Rows of files published in ``[start, end)``."""
    ts = F.col("publish_datetime")
    pred = (ts >= F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")) & (
        ts < F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    )
    return scan_where_files(Landing(spark, folder), pred)


def filter_publish_eq(
    spark: SparkSession, folder: str, instant: dt.datetime = dt.datetime(2024, 3, 1, 12, 5)
) -> DataFrame:
    """Rows of files published at one instant."""
    pred = F.col("publish_datetime") == F.lit(instant.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    return scan_where_files(Landing(spark, folder), pred)


def filter_report_eq(spark: SparkSession, folder: str, column: str = "report_type", value: str = "TRADING") -> DataFrame:
    """Rows of sections whose type (or subtype) equals a value; other sections
    are never split into fields."""
    return _scan(Landing(spark, folder)).where(F.col(column) == F.lit(value))


def filter_report_version(
    spark: SparkSession, folder: str, key: tuple[str, str, int] = ("DISPATCH", "REGIONSUM", 5)
) -> DataFrame:
    """Rows of exactly one report key and version."""
    return _scan(Landing(spark, folder)).where(reports.key_filter(*key))


def filter_report_in(
    spark: SparkSession, folder: str, subtypes=("PRICE", "REGIONSUM"), versions=(3, 5)
) -> DataFrame:
    """Rows whose subtype and version are in the given lists."""
    st = [s for s in (subtypes or []) if s is not None]
    vs = [int(v) for v in (versions or []) if v is not None]
    pred = (F.col("report_subtype").isin(st) if st else F.lit(False)) & (
        F.col("report_version").isin(vs) if vs else F.lit(False)
    )
    return _scan(Landing(spark, folder)).where(pred)


def filter_residual(spark: SparkSession, folder: str) -> DataFrame:
    """Any other predicate, evaluated by Spark on the decoded rows."""
    pred = (
        (F.col("report_type") == "MARKET_NOTICE") & F.get(F.col("datarow"), 5).like("%interconnector%")
    ) | (
        (F.col("report_type") == "DISPATCH")
        & ~(F.col("report_subtype") == "CONSTRAINT")
        & F.col("system").like("MKTX%")
    )
    return _scan(Landing(spark, folder)).where(F.coalesce(pred, F.lit(False)))


def project_file_meta(spark: SparkSession, folder: str) -> DataFrame:
    """File header columns of every data row; report values are never split."""
    return Landing(spark, folder).rows.select("original_filename", "system", "report_id", "publish_datetime")


def project_report_meta(spark: SparkSession, folder: str) -> DataFrame:
    """File and report metadata of every data row, without data arrays."""
    return Landing(spark, folder).rows.select("original_filename", *decode.KEY, "column_headers")

"""Reading report files from storage: the entry points for everyday use.

Paths are files, folders or globs on any Hadoop file system.  Plain report
files and zip archives are given separately, since an archive must be opened
rather than read as text::

    from cidspark import api
    reports = api.ReportFiles(spark, plain="/landing/*/*.CSV", archives="/landing/*/*.zip")
    reports.rows                                            # one row per D record
    api.register_all_reports(reports).show()                # one SQL view per key
    chunks = reports.chunks(max_rows=50000)                 # the nested chunk table

A read can be narrowed before anything else is asked of it.  Files that a header
condition rejects are opened for their first line only and are absent from every
later scan::

    recent = reports.where(files=F.col("report_id") == "DISPATCHIS", sections=F.col("report_version") >= 4)
    api.get_report(recent, "DISPATCH", "PRICE", 4)
    api.register_all_reports(recent)
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cidspark.operators import chunks as chunk_ops
from cidspark.operators import decode, reports
from cidspark.operators.report_read import ReportRead
from cidspark.sources.archives import archive_lines, list_archives
from cidspark.sources.lines import LINE_COLUMNS, escape_glob, first_lines, no_lines, read_text_lines

Paths = str | list[str] | None


class ReportFiles(ReportRead):
    """Plain and zipped report files decoded in one plan.

    ``mode="drop"`` leaves malformed lines and unreadable archives out;
    ``mode="strict"`` raises on them.
    """

    def __init__(self, spark: SparkSession, plain: Paths = None, archives: Paths = None, mode: str = "drop"):
        if plain is None and archives is None:
            raise ValueError("give plain report files, archives or both")
        super().__init__(spark, mode)
        self.plain = plain
        self.archives = archives

    @cached_property
    def archive_listing(self) -> DataFrame | None:
        return list_archives(self.spark, self.archives) if self.archives else None

    @cached_property
    def lines(self) -> DataFrame:
        found = read_text_lines(self.spark, self.plain) if self.plain else no_lines(self.spark)
        if self.archive_listing is None:
            return found
        return found.unionByName(archive_lines(self.archive_listing, self.mode).select(*LINE_COLUMNS).persist())

    def where_files(self, predicate: Column) -> ReportFiles:
        """The files whose header satisfies ``predicate``.

        Every file is opened for its first line.  The paths that pass come to the driver,
        which lists all files in any case, and only these are read after that.
        """
        heads = first_lines(self.spark, self.plain) if self.plain else no_lines(self.spark)
        if self.archive_listing is not None:
            heads = heads.unionByName(archive_lines(self.archive_listing, self.mode, first_only=True).select(*LINE_COLUMNS))
        passed = decode.files(decode.good_lines(heads, self.mode)).where(predicate).select("original_filename", "source").distinct().collect()
        plain, archives = ([escape_glob(r.original_filename) for r in passed if r.source == source] for source in ("plain", "zip"))
        return ReportFiles(self.spark, plain, archives, self.mode)

    @cached_property
    def sizes(self) -> DataFrame:
        """Stored size of every file: bytes as stored (compressed for archives)."""
        parts = [self.spark.createDataFrame([], "path string, length bigint")]
        if self.plain:
            parts.append(self.spark.read.format("binaryFile").load(self.plain).select("path", "length"))
        if self.archive_listing is not None:
            parts.append(self.archive_listing.select("path", "length"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(
            F.regexp_replace("path", "^file:(//)?", "").alias("original_filename"),
            F.col("length").alias("file_size"),
        )

    def chunks(self, max_rows: int = 50000, min_split_bytes: int = 1048576, schema=None) -> DataFrame:
        """The fourteen-column chunk table; ``schema`` renames and retypes it."""
        table = chunk_ops.chunks(self, self.sizes, max_rows, min_split_bytes).select(*chunk_ops.CHUNK_COLUMNS)
        return table if schema is None else chunk_ops.with_schema(table, schema)


def get_report(read: ReportRead, report_type: str, report_subtype: str, report_version: int, keep=()) -> DataFrame:
    """One report as a flat table named by its ``I`` record."""
    return read.report(report_type, report_subtype, report_version, keep)


def list_reports(read: ReportRead) -> DataFrame:
    """Distinct report keys with the number of files opening them."""
    opened = read.meta.select(F.col("file_path").alias("original_filename"), *decode.KEY)
    return reports.list_reports(opened)


def register_all_reports(read: ReportRead) -> DataFrame:
    """Register a temp view per report key; return the views and their sizes."""
    return read.register_views()

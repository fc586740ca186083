"""A landing folder of market reports, decoded once and shared by every job.

The folder holds four tables (Parquet, one folder or file each):

``report_lines``
    one row per physical line of every plain report file
    (``file_path``, ``line_no``, ``value``);
``report_archives``
    one row per zip archive in the shape of a binary-file listing
    (``path``, ``modificationTime``, ``length``, ``content``);
``landing_files``
    the storage listing (``path``, ``length``, ``modification_time``, ``is_dir``);
``report_schema``
    the documented data model, one row per column of a report version.

:class:`Landing` builds the decoded DataFrames lazily and keeps them, so all
reports of one job come from one plan.  Archive members are decompressed
once per job and cached; what a lost executor held is inflated again.  With
``materialize_archives`` their lines are written as a table under the session's
shared work folder (``spark.checkpoint.dir``) instead.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cidspark.operators import decode
from cidspark.operators.report_read import ReportRead
from cidspark.session import fresh_dir
from cidspark.sources.archives import archive_lines, archive_members
from cidspark.sources.lines import LINE_COLUMNS, lines_from_table

# Stored bytes of the archives that one task inflates; their text is about eight times as long.
ARCHIVE_BYTES_PER_TASK = 4 << 20


class Landing(ReportRead):
    """Decoded views of one landing folder.

    ``include_archives=False`` decodes the plain files only.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        mode: str = "drop",
        include_archives: bool = True,
        materialize_archives: bool = False,
    ):
        super().__init__(spark, mode)
        self.folder = folder.rstrip("/")
        self.include_archives = include_archives
        self.materialize_archives = materialize_archives

    # -- stored tables -------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def report_lines(self) -> DataFrame:
        return self.table("report_lines")

    @cached_property
    def report_archives(self) -> DataFrame:
        return self.table("report_archives")

    @cached_property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @cached_property
    def report_schema(self) -> DataFrame:
        return self.table("report_schema")

    # -- lines ---------------------------------------------------------
    def spread(self, archives: DataFrame) -> DataFrame:
        """Deal archives over tasks before they are inflated, which runs in Python.

        A listing is often stored in one row group.  However many splits its file has, a single
        task would then inflate every archive.  The number of tasks grows with the archives'
        stored size, so the lines that one task holds stay bounded.
        """
        (size,) = archives.agg(F.coalesce(F.sum("length"), F.lit(0))).first()
        n = max(self.spark.sparkContext.defaultParallelism, math.ceil(size / ARCHIVE_BYTES_PER_TASK))
        return archives.repartition(n, "path")

    @cached_property
    def plain_lines(self) -> DataFrame:
        # Lines are decoded by several branches (headers, sections, data);
        # reading the stored splits directly beats re-shuffling them.
        return lines_from_table(self.report_lines)

    @cached_property
    def zip_lines(self) -> DataFrame:
        """Lines of every readable archive member (marker rows for the rest, which raise under ``mode="strict"``)."""
        lines = archive_lines(self.spread(self.report_archives), mode="drop").select(*LINE_COLUMNS)
        if not self.materialize_archives:
            # Decompress once per job; lost partitions are rebuilt from the
            # archives themselves.
            lines = lines.persist()
        else:
            path = fresh_dir(self.spark, "archive-lines")
            lines.write.mode("overwrite").parquet(path)
            lines = self.spark.read.parquet(path)
        if self.mode == "strict":
            # Later filters may skip a marker row, which has no value, before they look at its error.
            unusable = F.raise_error(F.concat(F.lit("unreadable archive: "), F.col("file_path")))
            lines.where(F.col("zip_error").isNotNull()).select(unusable).collect()
        return lines

    @cached_property
    def lines(self) -> DataFrame:
        if not self.include_archives:
            return self.plain_lines
        return self.plain_lines.unionByName(self.zip_lines)

    @cached_property
    def members(self) -> DataFrame:
        """Per archive: zip or not, status, member read, entries skipped."""
        return archive_members(self.report_archives)

    def where_files(self, predicate: Column) -> Landing:
        """The same folder with only the files whose header satisfies ``predicate``.

        Files are chosen by their first line alone.  Lines of other files go
        no further than their path, and other archives are not inflated past
        that line.
        """
        heads = self.plain_lines.where("line_no = 1")
        if self.include_archives:
            first = archive_lines(self.spread(self.report_archives), mode=self.mode, first_only=True)
            heads = heads.unionByName(first.select(*LINE_COLUMNS))
        keep = decode.files(decode.good_lines(heads, self.mode)).where(predicate)
        return self.only_files(keep.select("original_filename"))

    def only_files(self, names: DataFrame) -> Landing:
        """The same folder with only the files and archives in ``names.original_filename``."""
        keep = names.select(F.col("original_filename").alias("_keep")).distinct().persist()
        # Spark can't tell the size of the names beforehand, and would shuffle every line to join them.
        (held,) = keep.agg(F.coalesce(F.sum(F.length("_keep") + 64), F.lit(0))).first()
        if held <= decode.BROADCAST_BYTES:
            keep = F.broadcast(keep)
        chosen = Landing(self.spark, self.folder, self.mode, self.include_archives)
        lines = self.report_lines.join(keep, F.col("file_path") == F.col("_keep"), "left_semi")
        # The explode keeps Catalyst from checking the text of every line before the join.
        chosen.report_lines = lines.select("file_path", "line_no", F.explode(F.array("value")).alias("value"))
        chosen.report_archives = self.report_archives.join(keep, F.col("path") == F.col("_keep"), "left_semi")
        return chosen

    # -- decoded -------------------------------------------------------
    @cached_property
    def data_source(self) -> DataFrame:
        """The lines the data records are decoded from.

        Sections and headers come from the persisted :attr:`meta`, so this is
        the only branch that splits every line.  It reads the stored splits
        directly: re-shuffling lines to add tasks cost more than it saved
        even on a table stored in two row groups.
        """
        plain = self.plain_lines
        if not self.include_archives:
            return plain
        return plain.unionByName(self.lines.where(F.col("source") == "zip"))

    @cached_property
    def sizes(self) -> DataFrame:
        """Stored size of every file: listing length, or archive length."""
        plain = self.landing_files.where(~F.col("is_dir")).select(
            F.col("path").alias("original_filename"), F.col("length").alias("file_size")
        )
        zips = self.report_archives.select(
            F.col("path").alias("original_filename"), F.col("length").alias("file_size")
        )
        return plain.unionByName(zips).groupBy("original_filename").agg(
            F.max("file_size").alias("file_size")
        )

    @cached_property
    def arrivals(self) -> DataFrame:
        """Arrival time of every plain file and archive."""
        plain = self.landing_files.where(~F.col("is_dir")).select(
            F.col("path").alias("original_filename"),
            F.col("modification_time").cast("timestamp").alias("arrival"),
        )
        zips = self.report_archives.select(
            F.col("path").alias("original_filename"),
            F.col("modificationTime").cast("timestamp").alias("arrival"),
        )
        return plain.unionByName(zips).groupBy("original_filename").agg(F.max("arrival").alias("arrival"))

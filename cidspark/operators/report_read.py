"""A read of report files, decoded once and shared by everything asked of it.

:class:`ReportRead` turns lines into files, sections, data rows and flat reports.  Where
the lines come from is up to its subclasses: a landing folder of stored tables
(:class:`cidspark.plans.landing.Landing`) or files on storage (:class:`cidspark.api.ReportFiles`).

:meth:`ReportRead.where` narrows a read to the files and sections that its user wants.
The result is a read like any other: its reports, views and chunks look as if nothing
else had been landed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cidspark.operators import decode, reports
from cidspark.operators.reports import Key, Layout


class ReportRead:
    """Decoded views of some lines.

    ``mode`` is ``"drop"`` (malformed lines are left out; they can be listed
    with :mod:`cidspark.operators.quality`) or ``"strict"`` (they raise).
    """

    def __init__(self, spark: SparkSession, mode: str = "drop", lines: DataFrame | None = None):
        decode.check_mode(mode)
        self.spark = spark
        self.mode = mode
        self._layouts: dict[Key, Layout] = {}
        if lines is not None:
            self.lines = lines

    @cached_property
    def lines(self) -> DataFrame:
        """Every physical line of the read (see :mod:`cidspark.sources.lines`)."""
        raise NotImplementedError

    def where_files(self, predicate: Column) -> ReportRead:
        """The same source with only the files whose header satisfies ``predicate``."""
        keep = self.files.where(predicate).select(F.col("original_filename").alias("file_path"))
        return ReportRead(self.spark, self.mode, self.lines.join(keep, "file_path", "left_semi"))

    def where(self, files: Column | None = None, sections: Column | None = None) -> ReportRead:
        """The part of this read that satisfies both conditions.

        ``files`` is a condition on header columns; other files are read no further than
        their first line.  ``sections`` may also use ``original_filename``, the report key and
        ``column_headers``.  NULL counts as not satisfied.
        """
        chosen = self if files is None else self.where_files(files)
        return chosen if sections is None else ChosenSections(chosen, sections)

    @cached_property
    def good(self) -> DataFrame:
        return decode.good_lines(self.lines, self.mode)

    @cached_property
    def meta(self) -> DataFrame:
        """Sections with header columns, persisted once per job: one row per ``I`` record."""
        return decode.section_meta(decode.opening_lines(self.lines, self.mode)).persist()

    @cached_property
    def meta_size(self) -> int:
        """Measured size of :attr:`meta`.

        It decides whether the data lines join it by broadcast (no shuffle of the
        data) or by a shuffle join with skew handling.
        """
        return decode.meta_bytes(self.meta)

    @cached_property
    def data_source(self) -> DataFrame:
        """The lines the data records are decoded from."""
        return self.lines

    @cached_property
    def rows(self) -> DataFrame:
        """Decoded data rows: the scan columns, ``line_no``, ``source`` and ``section_line``."""
        small = self.meta_size <= decode.BROADCAST_BYTES
        return decode.rows(self.data_source, self.mode, meta=self.meta, broadcast_meta=small)

    def rows_of(self, key: Key) -> DataFrame:
        """Decoded rows that include all rows of one report, for queries that filter on its key.

        Few files may hold the report.  Its sections are then small enough to broadcast where those
        of all reports are not, and its data lines stay where they are.
        """
        # Under "strict" every data line is held against the sections of all reports.
        if self.mode == "drop" and self.meta_size > decode.BROADCAST_BYTES:
            own = self.meta.where(reports.key_filter(*key))
            if decode.meta_bytes(own) <= decode.BROADCAST_BYTES:
                return decode.rows(self.data_source, self.mode, meta=own, broadcast_meta=True)
        return self.rows

    @cached_property
    def files(self) -> DataFrame:
        """Header columns of every plain file and archive member."""
        return decode.files(decode.opening_lines(self.lines, self.mode))

    @cached_property
    def sections_counted(self) -> DataFrame:
        return decode.sections_with_counts(self.lines, self.rows, self.mode, meta=self.meta)

    @cached_property
    def variants(self) -> DataFrame:
        return reports.header_variants(self.sections_counted)

    @cached_property
    def layouts(self) -> dict[Key, Layout]:
        """Layouts of every key (collects a few rows per key)."""
        found = self._collect_layouts(None)
        self._layouts.update(found)
        return found

    def _collect_layouts(self, keys: list[Key] | None) -> dict[Key, Layout]:
        # Column lists come from the I records alone.  Only keys opened with
        # more than one list need row counts to pick the majority list, and
        # only their data rows are decoded for it.
        opened = self.meta.select(*decode.KEY, "column_headers").distinct()
        if keys is not None:
            opened = opened.where(reports.keys_filter(keys))
        lists: dict[Key, list] = {}
        for r in opened.collect():
            lists.setdefault((r["report_type"], r["report_subtype"], r["report_version"]), []).append(r)
        single = [{**r.asDict(), "n_rows": 0} for k, rs in lists.items() if len(rs) == 1 for r in rs]
        multi = [k for k, rs in lists.items() if len(rs) > 1]
        counted = []
        if multi:
            counted = (
                self.variants.where(reports.keys_filter(multi))
                .select(*decode.KEY, "column_headers", "n_rows")
                .collect()
            )
        return reports.layouts(single + [r.asDict() for r in counted])

    def layouts_for(self, keys: list[Key]) -> dict[Key, Layout]:
        """Layouts of the given keys, collected once per key and kept."""
        missing = [k for k in keys if k not in self._layouts]
        if missing:
            found = self._collect_layouts(missing)
            self._layouts.update(found)
            if any(k not in found for k in missing):
                return {**self.layouts, **self._layouts}
        return dict(self._layouts)

    def report(self, report_type: str, report_subtype: str, report_version: int, keep=()) -> DataFrame:
        """One report as a flat table (see :func:`reports.extract_report`)."""
        key = (report_type, report_subtype, int(report_version))
        return reports.extract_report(self.rows_of(key), self.layouts_for([key]), *key, keep=keep)

    def register_views(self) -> DataFrame:
        """Register a view per report key (see :func:`reports.register_report_views`)."""
        # One pass over the data counts the rows; layouts and sizes both come from it.
        counted = self.sections_counted.persist()
        self._layouts = reports.collect_layouts(reports.header_variants(counted))
        return reports.register_report_views(self.spark, self.rows, counted, self._layouts)


class ChosenSections(ReportRead):
    """The sections of another read that satisfy a condition, with their files and rows."""

    def __init__(self, read: ReportRead, condition: Column):
        super().__init__(read.spark, read.mode)
        self.read = read
        self.condition = condition

    def where_files(self, predicate: Column) -> ReportRead:
        return ChosenSections(self.read.where_files(predicate), self.condition)

    @cached_property
    def lines(self) -> DataFrame:
        return self.read.lines

    @cached_property
    def meta(self) -> DataFrame:
        named = self.read.meta.withColumn("original_filename", F.col("file_path"))
        return named.where(self.condition).drop("original_filename")

    @cached_property
    def rows(self) -> DataFrame:
        return self.read.rows.where(self.condition)

    def rows_of(self, key: Key) -> DataFrame:
        return self.read.rows_of(key).where(self.condition)

    @cached_property
    def files(self) -> DataFrame:
        return self.read.files.join(self.meta.select(F.col("file_path").alias("original_filename")), "original_filename", "left_semi")

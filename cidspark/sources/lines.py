"""Physical lines of report files, the input of every decoder.

A *lines* DataFrame has one row per physical line::

    file_path string, line_no bigint, value string, source string, zip_error string

``line_no`` is 1-based within the file (for an archive, within its report
member), ``source`` is ``'plain'`` or ``'zip'`` and ``zip_error`` marks an
archive that could not be read (its single marker row has NULL ``value``).

Lines come from three places:

* :func:`lines_from_table` - a table that already stores lines
  (``file_path``, ``line_no``, ``value``), such as a landing table;
* :func:`read_text_lines` - plain report files read with Spark's text source,
  numbered without moving any line between tasks;
* :func:`cidspark.sources.archives.archive_lines` - members of zip archives.

:func:`all_lines` unions plain and zipped lines so that one job decodes both.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cidspark.sources.archives import archive_lines, open_file, opened_by_tasks

LINE_COLUMNS = ["file_path", "line_no", "value", "source", "zip_error"]


def lines_from_table(table: DataFrame, source: str = "plain") -> DataFrame:
    """Adapt a stored lines table (``file_path``, ``line_no``, ``value``)."""
    return table.select(
        F.col("file_path").cast("string"),
        F.col("line_no").cast("bigint"),
        F.col("value").cast("string"),
        F.lit(source).alias("source"),
        F.lit(None).cast("string").alias("zip_error"),
    )


def all_lines(
    plain: DataFrame | None = None, archives: DataFrame | None = None, mode: str = "strict"
) -> DataFrame:
    """Union of plain lines and the lines of zipped members, decoded in one job."""
    parts = []
    if plain is not None:
        parts.append(plain.select(*LINE_COLUMNS))
    if archives is not None:
        parts.append(archive_lines(archives, mode=mode).select(*LINE_COLUMNS))
    if not parts:
        raise ValueError("give plain lines, archives or both")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def no_lines(spark: SparkSession) -> DataFrame:
    return lines_from_table(spark.createDataFrame([], "file_path string, line_no bigint, value string"))


def escape_glob(path: str) -> str:
    """A pattern that matches ``path`` alone."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def _path_depth(path: str) -> int:
    return path.rstrip("/").count("/")


def named_files(uri: Column, paths: list[str]) -> Column:
    """False for files inside a folder that a glob matched.

    Spark lists the files inside such a folder; only those at the depth that a
    pattern names are wanted.
    """
    globbed = [p for p in paths if re.search(r"(?<!\\)[*?\[{]", p)]
    if not globbed:
        return F.lit(True)
    depths = sorted({_path_depth(p.split("://", 1)[-1].replace("file:", "", 1)) for p in paths})
    plain_path = F.regexp_replace(uri, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    return (F.length(plain_path) - F.length(F.replace(plain_path, F.lit("/"), F.lit("")))).isin(depths)


def _first_line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        heads = []
        for path in batch.column("path").to_pylist():
            with open_file(path) as raw:
                heads.append(io.TextIOWrapper(raw, "utf-8", "replace").readline().rstrip("\n"))
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(heads, pa.string())], ["path", "value"])


def first_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The first line of each plain report file, as :func:`read_text_lines` numbers it.

    Tasks open the listed files and read no further than that line.  Where only
    Spark can open the file system, its text source reads the files whole.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if not opened_by_tasks(spark, paths):
        return read_text_lines(spark, paths).where("line_no = 1")
    listed = spark.read.format("binaryFile").load(paths).where(named_files(F.col("path"), paths) & (F.col("length") > 0))
    files = listed.select(F.regexp_replace("path", "^file:(//)?", "").alias("path"))
    heads = files.repartition(spark.sparkContext.defaultParallelism).mapInArrow(_first_line_batches, "path string, value string")
    return lines_from_table(heads.select(F.col("path").alias("file_path"), F.lit(1).alias("line_no"), "value"))


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read plain report files as numbered lines.

    ``path`` is a file, a directory or a glob (any Hadoop file system URI).
    Directories matched by a glob are skipped rather than descended into.

    Spark splits large files into byte ranges that different tasks read, and
    its text source carries no line number.  Each line therefore gets its
    position from the split it was read in: lines are counted per split
    (a small aggregate, one row per split), a running total over each file's
    splits in byte order gives every split its first line number, and the
    rank of the line within its split is added.  No line is shuffled to
    number it.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    raw = raw.where(named_files(F.col("uri"), paths))
    splits = raw.groupBy("uri", "block_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_id")
    )
    w = Window.partitionBy("uri").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "uri", "block_start", "first_id", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset")
    )
    numbered = raw.join(splits, ["uri", "block_start"]).select(
        F.url_decode(F.replace(F.regexp_replace("uri", "^file:(//)?", ""), F.lit("+"), F.lit("%2B"))).alias("file_path"),
        (F.col("offset") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
        F.col("value"),
    )
    return lines_from_table(numbered)

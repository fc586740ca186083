"""The nested chunk table: bounded chunks of data rows per report section.

One output row per file, report key, column list and chunk, with the chunk's
data rows nested in line order - the fourteen-column layout that loads
reports in pieces of at most ``max_rows`` rows.  Files smaller than
``min_split_bytes`` keep each section whole.

Everything rests on the section index (:func:`chunk_index`): one small row per chunk
with its first line and its number of rows.  It is built from line numbers alone.  Rows
are counted per block of :data:`BLOCK_LINES` lines, running totals give the number of
each block's first row, and only in the blocks where a chunk begins are rows ranked to
find that line.  Counting chunks needs no more than the index.  The nested table joins
the data rows to it by line range, so every row is decoded once and goes straight to
its chunk.  Sections are named by file and first line; no column list is ever a key.

Chunk numbers depend only on the data, never on how the input was split into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cidspark.operators.decode import BROADCAST_BYTES, HEADER_COLUMNS, KEY
from cidspark.operators.report_read import ReportRead

BLOCK_LINES = 8192
SECTION = ["original_filename", "section_line"]
CHUNK_COLUMNS = ["original_filename", *HEADER_COLUMNS, *KEY, "column_headers", "data"]


def split_sections(read: ReportRead, sizes: DataFrame, max_rows: int, min_split_bytes: int) -> DataFrame:
    """Sections that need more than one chunk, by blocks of lines.

    Returns the section, ``block``, ``n`` (its rows in the block) and ``before`` (its rows in
    earlier blocks).
    """
    large = sizes.where(F.col("file_size") >= min_split_bytes).select("original_filename")
    block = F.floor(F.col("line_no") / BLOCK_LINES).alias("block")
    counts = read.rows.join(large, "original_filename", "left_semi").groupBy(*SECTION, block).agg(F.count(F.lit(1)).alias("n"))
    section = Window.partitionBy(*SECTION)
    before = F.sum("n").over(section.orderBy("block")) - F.col("n")
    return counts.withColumn("before", before).withColumn("total", F.sum("n").over(section)).where(F.col("total") > max_rows).drop("total")


def chunk_index(read: ReportRead, sizes: DataFrame, max_rows: int = 50000, min_split_bytes: int = 1048576) -> DataFrame:
    """One row per chunk: its section and report key, ``chunk_no``, ``from_line``, ``to_line`` and ``n_rows``.

    ``sizes`` has ``original_filename`` and ``file_size`` (bytes as stored: compressed for
    an archive).  A file of unknown size keeps its sections whole, and a section
    without data rows is one empty chunk.  ``to_line`` is the next chunk's first line.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be at least 1")
    blocks = split_sections(read, sizes, max_rows, min_split_bytes)
    # Row numbers 1, max_rows + 1, ... begin a chunk; rank rows only where one of them lies.
    begins = F.ceil(F.col("before") / max_rows) * max_rows < F.col("before") + F.col("n")
    lines = read.rows.select(*SECTION, "line_no", F.floor(F.col("line_no") / BLOCK_LINES).alias("block"))
    ranked = lines.join(blocks.where(begins), [*SECTION, "block"]).withColumn(
        "row_no", F.col("before") + F.row_number().over(Window.partitionBy(*SECTION, "block").orderBy("line_no")) - 1
    )
    starts = ranked.where(F.col("row_no") % max_rows == 0).select(
        *SECTION, (F.col("row_no") / max_rows + 1).cast("int").alias("chunk_no"), F.col("line_no").alias("from_line")
    )
    ends = starts.withColumn("to_line", F.lead("from_line").over(Window.partitionBy(*SECTION).orderBy("chunk_no")))
    left = F.col("n_rows") - (F.col("chunk_no") - 1) * max_rows
    return read.sections_counted.join(ends, SECTION, "left").select(
        *SECTION,
        *KEY,
        F.coalesce("chunk_no", F.lit(1)).alias("chunk_no"),
        F.coalesce("from_line", F.lit(0)).cast("bigint").alias("from_line"),
        "to_line",
        F.when(F.col("chunk_no").isNull(), F.col("n_rows")).otherwise(F.least(left, F.lit(max_rows))).cast("bigint").alias("n_rows"),
    )


def chunks(read: ReportRead, sizes: DataFrame, max_rows: int = 50000, min_split_bytes: int = 1048576) -> DataFrame:
    """The chunk table with its chunk numbers: one row per file, key, column list and chunk.

    A section without data rows gives one chunk with ``data = []``.  Building a
    chunk's nested array is the one step that gathers rows, and a chunk holds at most
    ``max_rows`` of them (or one small file's section).
    """
    index = chunk_index(read, sizes, max_rows, min_split_bytes).persist()
    (held,) = index.agg(F.coalesce(F.sum(F.length("original_filename") + 64), F.lit(0))).first()
    ranges = index.select(*(F.col(c).alias("_" + c) for c in [*SECTION, *KEY]), "chunk_no", "from_line", "to_line")
    # Data records were joined to their sections by file and report key.  Chunks are found and gathered
    # by the same columns, so no split row is shuffled again; the section is therefore a range, not a key.
    inside = (
        (F.col("section_line") >= F.col("_section_line"))
        & (F.col("section_line") <= F.col("_section_line"))
        & (F.col("line_no") >= F.col("from_line"))
        & (F.col("to_line").isNull() | (F.col("line_no") < F.col("to_line")))
    )
    for name in ("original_filename", *KEY):
        inside = inside & (F.col(name) == F.col("_" + name))
    placed = read.rows.join(F.broadcast(ranges) if held <= BROADCAST_BYTES else ranges, inside)
    items = F.sort_array(F.collect_list(F.struct("line_no", "datarow")))
    described = [*HEADER_COLUMNS, "column_headers"]
    filled = placed.groupBy("original_filename", *KEY, "section_line", "chunk_no").agg(
        *(F.first(name).alias(name) for name in described), items["datarow"].alias("data")
    )
    opened = read.meta.where(F.col("i_line") == F.col("section_line")).withColumnRenamed("file_path", "original_filename")
    opened = opened.select(*SECTION, *described).dropDuplicates(SECTION)
    empty = index.where("n_rows = 0").join(opened, SECTION).withColumn("data", F.array().cast("array<array<string>>"))
    columns = [*CHUNK_COLUMNS, "chunk_no"]
    return filled.select(*columns).unionByName(empty.select(*columns))


def rows_per_chunk(read: ReportRead, sizes: DataFrame, max_rows: int = 50000, min_split_bytes: int = 1048576) -> DataFrame:
    """Data rows in each chunk, numbered in line order within its section."""
    index = chunk_index(read, sizes, max_rows, min_split_bytes)
    named = read.sections_counted.select(*SECTION, "column_headers")
    return index.join(named, SECTION).select("original_filename", *KEY, "column_headers", "chunk_no", index.n_rows)


def explode_rows(chunks_df: DataFrame) -> DataFrame:
    """One row per data row of the chunk table (empty chunks give none)."""
    return chunks_df.select(
        "original_filename", *KEY, "column_headers", F.explode("data").alias("datarow")
    )


def with_schema(chunks_df: DataFrame, schema) -> DataFrame:
    """Rename and retype the fourteen chunk columns by position.

    ``schema`` is a ``StructType`` or DDL string of fourteen fields.  A
    timestamp read into a string field is formatted ``yyyy-MM-dd HH:mm:ss``.
    """
    from pyspark.sql.types import StringType, StructType

    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    if len(st.fields) != len(CHUNK_COLUMNS):
        raise ValueError(f"schema must have {len(CHUNK_COLUMNS)} fields, not {len(st.fields)}")
    dtypes = dict(chunks_df.dtypes)
    cols = []
    for src, f in zip(CHUNK_COLUMNS, st.fields):
        c = F.col(src)
        if dtypes[src] == "timestamp" and isinstance(f.dataType, StringType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        cols.append(c.cast(f.dataType).alias(f.name))
    return chunks_df.select(*cols)

"""Current state per primary key, merged from repeated deliveries.

Report files are re-issued and re-sent: the same primary key arrives in
several files.  The current row of a key is the one from the file with the
greatest publish time (NULL lowest), then the greatest ``id1``, then the
latest line of that file; identical copies collapse to one.

The choice is a ``row_number`` over the primary key: rows are shuffled by
key (a key holds a handful of copies, so there is no hot group) and ranked
by the ordering columns.

:func:`merge_current` keeps a current table on storage: each merge reads the
latest version, combines it with new rows and writes the next version, so
a rerun over the same input yields the same table and a failed merge never
leaves a half-written current table behind.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ORDER = ["publish_datetime", "id1", "line_no", "original_filename"]


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Keep, per ``key`` value, the row greatest by ``order`` (NULL lowest).

    A ``row_number`` over the key: rows are shuffled by key - groups hold a
    few re-sent copies, so no task receives a hot group - and the stage that
    decodes the rows stays inside whole-stage code generation, which a
    sort-based ``max_by`` over structs would break.
    """
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in key]).orderBy(
        *[F.col(f"`{c}`").desc_nulls_last() for c in order]
    )
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def current_rows(rows_df: DataFrame, key: list[str], order: list[str] = ORDER) -> DataFrame:
    """One row per ``key`` value: the row with the greatest ``order``.

    Rows with a NULL in any key column are dropped.  The default order ends
    in the file and its line, which no two rows share, so the choice never
    depends on task layout and identical copies collapse to one.
    """
    not_null = F.lit(True)
    for k in key:
        not_null = not_null & F.col(f"`{k}`").isNotNull()
    return latest_per_key(rows_df.where(not_null), key, order)


def merge_current(
    spark: SparkSession, new_rows: DataFrame, table_path: str, key: list[str], order: list[str] = ORDER
) -> DataFrame:
    """Merge ``new_rows`` into the current table at ``table_path``.

    The table is a folder of versions ``v=<n>``.  The merge reads the latest
    version (if any), keeps per key the greater of the stored and the new
    row, and writes version ``n + 1``.  Returns the new version.
    """
    latest = latest_version(spark, table_path)
    combined = new_rows
    if latest is not None:
        stored = spark.read.parquet(f"{table_path}/v={latest}")
        combined = stored.select(*new_rows.columns).unionByName(new_rows)
    merged = current_rows(combined, key, order)
    nxt = 1 if latest is None else latest + 1
    merged.write.mode("errorifexists").parquet(f"{table_path}/v={nxt}")
    return spark.read.parquet(f"{table_path}/v={nxt}")


def latest_version(spark: SparkSession, table_path: str) -> int | None:
    """Highest committed version number under ``table_path``, if any.

    A version counts once its write has ended with a ``_SUCCESS`` file.  A write
    that died while it moved its files into place is never read.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{table_path}/v=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return max((int(re.search(r"/v=(\d+)/", str(f.getPath()))[1]) for f in found), default=None)

"""Jobs that hold the landed reports against the documented data model.

The model names each report's columns, their types and its primary key.  With it, all
reports can be loaded into typed current tables, changes between deliveries can be told
from re-sent copies, and files that nothing depends on any more can be found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cidspark.functions.text import clean_scalar
from cidspark.operators import current, decode, reports, typed
from cidspark.operators.reports import Key
from cidspark.plans.landing import Landing
from cidspark.session import fresh_dir


# -- typed load --------------------------------------------------------------------
def documented_text(report: DataFrame, specs: list[typed.ColumnSpec], keep: list[str]) -> DataFrame:
    """A report's documented columns as text, in model order; columns that it lacks are NULL."""
    own = {}
    for name in report.columns:
        if name not in keep:
            own.setdefault(name.strip().upper(), name)
    columns = [F.col(f"`{own[s.name]}`") if s.name in own else F.lit(None).cast("string") for s in specs]
    return report.select(*keep, *(c.alias(s.name) for c, s in zip(columns, specs, strict=True)))


def load_table(rows: DataFrame, specs: list[typed.ColumnSpec], path: str) -> tuple[int, int, int]:
    """Write one report's typed current table; return its rows without a key, its rows and its bad values.

    ``rows`` has the documented columns as text behind the columns of :data:`current.ORDER`.
    """
    key = typed.primary_key(specs)
    unkeyed = rows.where(" OR ".join(f"`{name}` IS NULL" for name in key)).count() if key else 0
    kept = (current.current_rows(rows, key) if key else rows).drop(*current.ORDER).persist()
    table = typed.typed_columns(kept, specs)
    table.write.mode("overwrite").parquet(path)
    bad = F.lit(0)
    for spec in specs:
        value = F.col(f"`{spec.name}`")
        lost = typed.convert(value, typed.kind(spec.data_type)).isNull() & (clean_scalar(value) != "")
        bad = bad + F.coalesce(lost.cast("int"), F.lit(0))
    n, n_bad = kept.agg(F.count(F.lit(1)), F.coalesce(F.sum(bad), F.lit(0))).first()
    kept.unpersist()
    return unkeyed, n, n_bad


def load_data_model(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load every documented report into a typed current table, and account for all rows.

    Each table is written to ``out_dir`` under its report's view name, with the documented
    columns.  It holds the latest row per primary key, or all rows if none is documented.
    Documented reports without data give empty tables; reports that the model lacks are
    only counted.  A rerun replaces the tables by equal ones.
    """
    landing = Landing(spark, folder)
    base = out_dir or fresh_dir(spark, "data-model")
    model = typed.schemas(landing.report_schema)
    by_report = reports.rows_by_report(landing.rows, landing.layouts, current.ORDER)
    counts = {tuple(r)[:3]: r["n"] for r in by_report.groupBy(*decode.KEY).agg(F.count(F.lit(1)).alias("n")).collect()}
    found = []
    for key in sorted({*model, *counts}, key=str):
        if key not in model:
            found.append((None, *key, False, counts[key], None, None, None))
            continue
        name = reports.view_name(*key)
        if key in counts:
            layout = landing.layouts[key]
            report = reports.report_frame(reports.report_rows(by_report, key), key, layout, keep=current.ORDER)
        else:
            report = by_report.limit(0).select(*current.ORDER)
        sizes = load_table(documented_text(report, model[key], current.ORDER), model[key], f"{base}/{name}")
        found.append((name, *key, True, counts.get(key, 0), *sizes))
    return spark.createDataFrame(
        found,
        "table_name string, report_type string, report_subtype string, report_version int, documented boolean, "
        "n_rows bigint, n_no_key bigint, n_current bigint, n_bad_values bigint",
    )


# -- all reports in one pass ---------------------------------------------------------
def keyed_rows(landing: Landing, model: dict[Key, list[typed.ColumnSpec]]) -> DataFrame:
    """Rows of every report with their primary key and other documented values, in one table.

    Adds ``record_key`` and ``record_values`` (arrays in model order) to the decoded rows.  Both
    are NULL for reports that ``model`` lacks; a key column that a row lacks is NULL in
    ``record_key``.  Where each value lies is looked up by column list, of which a report
    has a few.
    """
    places = []
    for key, layout in landing.layouts.items():
        if key not in model:
            continue
        names = {}
        for i, name in enumerate(layout.names):
            names.setdefault(name.strip().upper(), i)
        for headers, positions in layout.positions.items():
            at = {name: positions[i] for name, i in names.items() if positions[i] is not None}
            ours, others = ([at.get(s.name, -1) for s in model[key] if bool(s.is_key) == wanted] for wanted in (True, False))
            places.append((*key, list(headers), ours, others))
    schema = "report_type string, report_subtype string, report_version int, column_headers array<string>, key_places array<int>, value_places array<int>"
    found = F.broadcast(landing.spark.createDataFrame(places, schema))
    # The explode keeps the split line from being split again for each value.
    rows = landing.rows.withColumn("datarow", F.explode(F.array("datarow"))).join(found, [*decode.KEY, "column_headers"], "left")

    def taken(positions: str) -> Column:
        return F.transform(positions, lambda at: F.get("datarow", at))

    return rows.withColumn("record_key", taken("key_places")).withColumn("record_values", taken("value_places"))


def complete(record_key: str) -> Column:
    """Whether a primary key is documented and has no NULL."""
    return F.coalesce((F.size(record_key) > 0) & ~F.exists(record_key, lambda value: value.isNull()), F.lit(False))


def report_revision_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every published value that a later delivery of the same record changed.

    A delivery is all files with one publish time and ``id1``; its latest line of a record
    counts.  Each delivery of a record is compared with the one before, so re-sent copies
    give no rows.  Empty text counts as NULL; other text is compared as it is.
    """
    landing = Landing(spark, folder)
    model = {key: specs for key, specs in typed.schemas(landing.report_schema).items() if typed.primary_key(specs)}
    rows = keyed_rows(landing, model).where(complete("record_key") & F.col("publish_datetime").isNotNull())
    values = F.transform("record_values", lambda value: F.nullif(value, F.lit("")))
    rows = rows.select(*decode.KEY, "record_key", "publish_datetime", "id1", "line_no", "original_filename", values.alias("new"))
    # Both windows run over the same sorted rows of a record: one shuffle.
    record = Window.partitionBy(*decode.KEY, "record_key").orderBy("publish_datetime", "id1", "line_no", "original_filename")
    delivery = F.struct("publish_datetime", "id1")
    last = ~F.coalesce(delivery == F.lead(delivery).over(record), F.lit(False))
    changed = rows.withColumn("last", last).where("last").withColumn("old", F.lag("new").over(record)).where("old IS NOT NULL AND NOT old <=> new")
    each = changed.select(*decode.KEY, "record_key", "publish_datetime", "id1", F.posexplode(F.arrays_zip("old", "new")).alias("place", "value"))
    each = each.where("NOT value.old <=> value.new")
    names = [(*key, i, s.name) for key, specs in model.items() for i, s in enumerate(s for s in specs if not s.is_key)]
    named = F.broadcast(spark.createDataFrame(names, "report_type string, report_subtype string, report_version int, place int, column_name string"))
    return each.join(named, [*decode.KEY, "place"]).select(
        *decode.KEY, "record_key", "column_name", "publish_datetime", "id1", F.col("value.old").alias("old_value"), F.col("value.new").alias("new_value")
    )


def superseded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose every row was replaced by another delivery of the same record.

    Of all rows of a record the latest published one is live.  Rows without a complete
    documented key always are, since nothing shows that another row replaces them.
    """
    landing = Landing(spark, folder)
    rows = keyed_rows(landing, typed.schemas(landing.report_schema)).select(
        "original_filename", "line_no", "publish_datetime", "id1", *decode.KEY, F.when(complete("record_key"), F.col("record_key")).alias("record_key")
    )
    # Rows without a key get a window of their own, so that they don't meet in one task.
    own = F.when(F.col("record_key").isNull(), F.struct("original_filename", "line_no"))
    record = Window.partitionBy(*decode.KEY, "record_key", own).orderBy(
        F.desc_nulls_last("publish_datetime"), F.desc_nulls_last("id1"), F.desc("line_no"), "original_filename"
    )
    live = F.col("record_key").isNull() | (F.row_number().over(record) == 1)
    return (
        rows.withColumn("live", live)
        .groupBy("original_filename")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("live").alias("n_live"))
        .withColumn("superseded", F.col("n_live") == 0)
    )

"""Current-state tables, registration history, notices and delivery checks.

Jobs that write tables put them in a fresh folder under the session's shared
work folder (``spark.checkpoint.dir``) and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cidspark.functions.text import clean_text, strip_quotes, to_double, to_long, to_report_timestamp
from cidspark.operators import current, decode, typed
from cidspark.plans import current_reports as cr
from cidspark.plans.landing import Landing
from cidspark.plans.market import unit_history
from cidspark.session import fresh_dir


# -- current tables ----------------------------------------------------------------
def typed_columns(spark: SparkSession, folder: str, key=cr.PRICE) -> DataFrame:
    """All rows of a report typed by the documented data model."""
    return cr.typed_report(Landing(spark, folder), key)


def upsert_current_reports(spark: SparkSession, folder: str, key=cr.PRICE, table_path: str | None = None) -> DataFrame:
    """Merge a report's rows into its current-state table and return it.

    The table keeps, per primary key, the row of the latest published file.
    Merging the same input again leaves the table unchanged.
    """
    landing = Landing(spark, folder)
    specs = cr.specs_for(landing, key)
    report = landing.report(*key, keep=cr.META)
    pk = cr.report_key_columns(report, typed.primary_key(specs))
    path = table_path or fresh_dir(spark, "current-" + "_".join(map(str, key)))
    merged = current.merge_current(spark, report, path, pk)
    return merged.drop(*cr.META)


def trading_price_merged(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Trading price versions 2 and 3 merged into one current table; version 3 wins."""
    landing = Landing(spark, folder)
    cols = ["settlementdate", "runno", "regionid", "periodid"]
    v3 = cr.current_typed(landing, cr.TRADING_PRICE_3).select(
        *cols, F.lit(3).alias("source_version"), "rrp", "eep", "invalidflag", "price_status"
    )
    v2 = cr.current_typed(landing, cr.TRADING_PRICE_2).select(
        *cols, F.lit(2).alias("source_version"), "rrp", "eep", "invalidflag",
        F.lit(None).cast("string").alias("price_status"),
    )
    v2_only = v2.join(v3.select(*cols), cols, "left_anti")
    merged = v3.unionByName(v2_only).withColumn("source_version", F.col("source_version").cast("int"))
    path = table_path or fresh_dir(spark, "trading-price-current")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# -- registration ---------------------------------------------------------------------
HISTORY_COLUMNS = ["duid", "valid_from", "valid_to", "versionno", "region_id", "participant_id", "is_current"]


def unit_detail_history(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Slowly changing history of unit registration details, written as a table."""
    h = unit_history(Landing(spark, folder)).select(*HISTORY_COLUMNS)
    path = table_path or fresh_dir(spark, "unit-detail-history")
    h.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def unit_detail_current(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Current registration details per unit, merged into the current-unit table.

    The latest effective date and version win; among equals the latest delivery does.
    """
    h = unit_history(Landing(spark, folder)).where(F.col("is_current"))
    rows = h.select(
        "duid",
        "region_id",
        "participant_id",
        F.col("valid_from").alias("effective_from"),
        "versionno",
        "schedule_type",
        "start_type",
        to_double("_tlf").alias("transmission_loss_factor"),
        *cr.META,
    )
    path = table_path or fresh_dir(spark, "unit-detail-current")
    order = ["effective_from", "versionno", *current.ORDER]
    return current.merge_current(spark, rows, path, ["duid"], order=order).drop(*cr.META)


def negative_price_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Energy each unit produced while its region's price was negative."""
    landing = Landing(spark, folder)
    region = unit_history(landing).where(F.col("is_current")).select("duid", "region_id")
    units = cr.current_typed(landing, cr.UNIT_SOLUTION).select("duid", "settlementdate", "totalcleared")
    prices = cr.current_typed(landing, cr.PRICE).where(F.col("rrp") < 0).select(
        F.col("regionid").alias("region_id"), "settlementdate", "rrp"
    )
    j = units.join(region, "duid").join(prices, ["region_id", "settlementdate"])
    return j.groupBy("duid", "region_id").agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.sum(F.col("totalcleared") * F.lit(5.0 / 60.0)).alias("energy_mwh"),
        F.avg("rrp").alias("avg_rrp"),
    )


def unregistered_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units seen in dispatch or bids without any registration record."""
    landing = Landing(spark, folder)
    registered = landing.report(*cr.UNIT_DETAIL).select(strip_quotes(F.col("DUID")).alias("duid")).distinct()
    disp = landing.report(*cr.UNIT_SOLUTION).select(
        strip_quotes(F.col("DUID")).alias("duid"),
        F.lit(1).alias("d"),
        F.lit(0).alias("b"),
        to_report_timestamp("SETTLEMENTDATE").alias("ts"),
    )
    bids = landing.report(*cr.BID_PER).select(
        strip_quotes(F.col("DUID")).alias("duid"),
        F.lit(0).alias("d"),
        F.lit(1).alias("b"),
        to_report_timestamp("SETTLEMENTDATE").alias("ts"),
    )
    seen = disp.unionByName(bids).where(F.col("duid").isNotNull())
    g = seen.groupBy("duid").agg(
        F.sum("d").cast("bigint").alias("n_dispatch_rows"),
        F.sum("b").cast("bigint").alias("n_bid_rows"),
        F.min("ts").alias("first_seen"),
    )
    return g.join(registered, "duid", "left_anti")


# -- notices ---------------------------------------------------------------------------
def _latest_notices(landing: Landing) -> DataFrame:
    rep = landing.report(*cr.NOTICE, keep=cr.META)
    rep = rep.withColumn("noticeid", to_long("NOTICEID")).where(F.col("noticeid").isNotNull())
    return current.latest_per_key(rep, ["noticeid"], ["publish_datetime", "id1", "line_no", "original_filename"])


def _unquote_undouble(c):
    return F.replace(strip_quotes(c), F.lit('""'), F.lit('"'))


def notice_search(spark: SparkSession, folder: str, term: str = "interconnector") -> DataFrame:
    """Market notices whose reason mentions ``term``, ignoring case."""
    landing = Landing(spark, folder, include_archives=False)
    n = _latest_notices(landing).select("noticeid", _unquote_undouble(F.col("REASON")).alias("reason"))
    low = F.lower(F.col("reason"))
    t = term.lower()
    count = ((F.length(low) - F.length(F.replace(low, F.lit(t), F.lit("")))) / F.lit(len(t))).cast("int")
    return n.select("noticeid", "reason", count.alias("n_mentions")).where(F.col("n_mentions") > 0)


def notice_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Market notices per notice type and month, each notice once."""
    landing = Landing(spark, folder, include_archives=False)
    n = _latest_notices(landing).select(
        "noticeid",
        F.upper(clean_text(F.col("TYPEID"))).alias("typeid"),
        F.trunc(to_report_timestamp("EFFECTIVEDATE"), "month").alias("month"),
    ).where(F.col("month").isNotNull())
    return n.groupBy("typeid", "month").agg(F.count(F.lit(1)).alias("n_notices"))


# -- deliveries ---------------------------------------------------------------------
def _plain_headers(landing: Landing) -> DataFrame:
    return decode.files(decode.good_lines(landing.plain_lines, "drop")).drop("source")


def latest_interval_revision(spark: SparkSession, folder: str) -> DataFrame:
    """The authoritative file per report id and publish interval.

    The chosen file carries the greatest ``id1`` (as text); identical
    re-sent copies tie and the smallest path wins.
    """
    f = _plain_headers(Landing(spark, folder, include_archives=False)).where(F.col("publish_datetime").isNotNull())
    grp = ["report_id", "publish_datetime"]
    stats = f.groupBy(*grp).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.countDistinct("id1").alias("n_distinct_ids"),
        F.max("id1").alias("_top"),
    )
    chosen = (
        f.join(stats.select(*grp, "_top"), grp)
        .where(F.col("id1") == F.col("_top"))
        .groupBy(*grp)
        .agg(F.min("original_filename").alias("chosen_file"))
    )
    return stats.join(chosen, grp).select(*grp, "chosen_file", "n_files", "n_distinct_ids")


def dispatch_completeness(spark: SparkSession, folder: str, report_id: str = "DISPATCHIS", year: int = 2024) -> DataFrame:
    """Days with missing five-minute dispatch intervals."""
    f = _plain_headers(Landing(spark, folder, include_archives=False)).where(
        (F.col("report_id") == report_id) & F.col("publish_datetime").isNotNull()
    ).where(F.year("publish_datetime") == year)
    f = f.withColumn("day", F.to_date("publish_datetime"))
    per_interval = f.groupBy("day", "publish_datetime").agg(F.countDistinct("id1").alias("_ids"))
    per_day = per_interval.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_covered"), F.count_if(F.col("_ids") > 1).alias("n_reissued")
    )
    files_per_day = f.groupBy("day").agg(F.count(F.lit(1)).alias("n_files"))
    span = f.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    out = days.join(per_day, "day", "left").join(files_per_day, "day", "left")
    covered = F.coalesce(F.col("n_covered"), F.lit(0)).cast("bigint")
    return out.select(
        "day",
        covered.alias("n_covered"),
        (F.lit(288).cast("bigint") - covered).alias("n_missing"),
        F.coalesce(F.col("n_files"), F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce(F.col("n_reissued"), F.lit(0)).cast("bigint").alias("n_reissued"),
    )

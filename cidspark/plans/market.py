"""Market analytics over decoded reports: prices, dispatch, constraints, bids.

Every job takes ``(spark, folder)`` and starts from current, typed report
rows (see :mod:`cidspark.plans.current_reports`).  Aggregations use Spark's
hash aggregates with map-side combining, so heavy units or regions never
gather in one task; windows are partitioned by a bounded bucket (a day, a
month) rather than by a handful of regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cidspark.functions.text import clean_text, strip_quotes, to_long, to_report_timestamp
from cidspark.operators.components import connected_components
from cidspark.operators.current import latest_per_key
from cidspark.plans import current_reports as cr
from cidspark.plans.landing import Landing

INTERVAL_HOURS = 5.0 / 60.0
REGIONS = ["NTH1", "STH1", "EST1", "WST1", "CTR1"]


def _binding(col: str = "marginalvalue"):
    return F.col(col).isNotNull() & (F.col(col) != 0)


def _prices(landing: Landing) -> DataFrame:
    return cr.current_typed(landing, cr.PRICE)


# -- prices ------------------------------------------------------------------
def region_price_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price statistics per region from current dispatch prices."""
    p = _prices(Landing(spark, folder)).where(F.col("settlementdate").isNotNull() & F.col("rrp").isNotNull())
    return p.groupBy("regionid", F.to_date("settlementdate").alias("day")).agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.avg("rrp").alias("avg_rrp"),
        F.min("rrp").alias("min_rrp"),
        F.max("rrp").alias("max_rrp"),
    )


def price_spike_intervals(spark: SparkSession, folder: str, spike: float = 5000.0) -> DataFrame:
    """Intervals where a regional price is negative or at least ``spike``."""
    p = _prices(Landing(spark, folder))
    return p.where((F.col("rrp") < 0) | (F.col("rrp") >= spike)).select(
        "regionid",
        "settlementdate",
        "rrp",
        F.when(F.col("rrp") < 0, F.lit("negative")).otherwise(F.lit("spike")).alias("kind"),
    )


def region_price_pivot(spark: SparkSession, folder: str, regions: list[str] = REGIONS) -> DataFrame:
    """One row per interval with one price column per listed region."""
    p = _prices(Landing(spark, folder)).where(F.col("settlementdate").isNotNull() & F.col("rrp").isNotNull())
    return p.groupBy("settlementdate").agg(
        *[F.max(F.when(F.col("regionid") == r, F.col("rrp"))).alias(r) for r in regions],
        F.countDistinct("regionid").cast("int").alias("n_regions"),
    )


def rolling_price_average(spark: SparkSession, folder: str, hours: int = 24) -> DataFrame:
    """Trailing ``hours`` average price per region at every interval.

    Each row is placed in its own day's bucket and, as context only, in the
    bucket of the following day; the range window then runs within
    (region, day) buckets, so no task ever holds more than two days of one
    region however long the history is.
    """
    if hours > 24:
        raise ValueError("the day buckets support windows of at most 24 hours")
    p = _prices(Landing(spark, folder)).where(F.col("settlementdate").isNotNull() & F.col("rrp").isNotNull())
    p = p.select("regionid", "settlementdate", "rrp", F.to_date("settlementdate").alias("_day"))
    own = p.withColumn("_bucket", F.col("_day")).withColumn("_own", F.lit(True))
    ctx = p.withColumn("_bucket", F.date_add("_day", 1)).withColumn("_own", F.lit(False))
    both = own.unionByName(ctx).withColumn("_t", F.unix_micros("settlementdate"))
    span = hours * 3600 * 1_000_000
    w = Window.partitionBy("regionid", "_bucket").orderBy("_t").rangeBetween(-span + 1, 0)
    return (
        both.withColumn("avg_24h", F.avg("rrp").over(w))
        .withColumn("n_24h", F.count(F.lit(1)).over(w))
        .where(F.col("_own"))
        .select("regionid", "settlementdate", "rrp", "avg_24h", "n_24h")
    )


def interval_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Largest price gap between regions per interval, dearest and cheapest region."""
    p = _prices(Landing(spark, folder)).where(F.col("settlementdate").isNotNull() & F.col("rrp").isNotNull())
    g = p.groupBy("settlementdate").agg(
        F.max("rrp").alias("max_rrp"),
        F.min("rrp").alias("min_rrp"),
        F.countDistinct("regionid").alias("_n"),
        F.min_by("regionid", F.struct(-F.col("rrp"), F.col("regionid"))).alias("dearest_region"),
        F.min_by("regionid", F.struct(F.col("rrp"), F.col("regionid"))).alias("cheapest_region"),
    )
    return g.where(F.col("_n") >= 2).select(
        "settlementdate",
        "max_rrp",
        "min_rrp",
        (F.col("max_rrp") - F.col("min_rrp")).alias("spread"),
        "dearest_region",
        "cheapest_region",
    )


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 5th, 50th and 95th price percentiles per region."""
    p = _prices(Landing(spark, folder)).where(F.col("rrp").isNotNull())
    q = F.percentile_approx("rrp", [0.05, 0.5, 0.95], 10000)
    return p.groupBy("regionid").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        "regionid", "n_rows", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")
    )


# -- dispatch of units --------------------------------------------------------
def _unit_solution(landing: Landing) -> DataFrame:
    return cr.current_typed(landing, cr.UNIT_SOLUTION)


def unit_energy(landing: Landing) -> DataFrame:
    u = _unit_solution(landing).where(F.col("settlementdate").isNotNull())
    g = u.groupBy("duid", F.to_date("settlementdate").alias("day")).agg(
        F.sum(F.col("totalcleared") * F.lit(INTERVAL_HOURS)).alias("energy_mwh"),
        F.count(F.lit(1)).alias("n_intervals"),
        F.max("totalcleared").alias("max_mw"),
        F.count("totalcleared").alias("_n_values"),
    )
    return g.where(F.col("_n_values") > 0).drop("_n_values")


def unit_energy_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Energy dispatched per unit and day (5-minute intervals)."""
    return unit_energy(Landing(spark, folder))


def top_units_by_energy(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` units with the most dispatched energy over all days."""
    totals = unit_energy(Landing(spark, folder)).groupBy("duid").agg(F.sum("energy_mwh").alias("total_mwh"))
    top = totals.orderBy(F.col("total_mwh").desc(), F.col("duid").asc()).limit(n)
    w = Window.orderBy(F.col("total_mwh").desc(), F.col("duid").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "duid", "total_mwh")


def offered_vs_dispatched(spark: SparkSession, folder: str) -> DataFrame:
    """Average energy capacity offered against energy dispatched per unit and day."""
    landing = Landing(spark, folder)
    bids = cr.typed_report(landing, cr.BID_PER).where(F.col("bidtype") == "ENERGY")
    bids = bids.where(F.col("duid").isNotNull() & F.col("interval_datetime").isNotNull())
    latest = latest_per_key(
        bids.select("duid", "interval_datetime", "offerdatetime", "maxavail"),
        ["duid", "interval_datetime"],
        ["offerdatetime", "maxavail"],
    )
    offers = latest.groupBy("duid", F.to_date("interval_datetime").alias("day")).agg(
        F.avg("maxavail").alias("offered_mw_avg")
    )
    energy = unit_energy(landing).select("duid", "day", "energy_mwh")
    both = offers.join(energy, ["duid", "day"], "full_outer")
    util = F.when(
        F.col("offered_mw_avg").isNotNull() & F.col("energy_mwh").isNotNull() & (F.col("offered_mw_avg") != 0),
        F.col("energy_mwh") / (F.col("offered_mw_avg") * 24),
    )
    return both.select("duid", "day", "offered_mw_avg", "energy_mwh", util.alias("utilisation"))


def unit_profile_clusters(spark: SparkSession, folder: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster units by their average dispatch at each hour of the day.

    Each unit's profile is its mean cleared output per hour of day, scaled by
    its own peak so units of different sizes with the same shape cluster
    together; k-means (Spark ML) assigns the clusters.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    u = _unit_solution(Landing(spark, folder)).where(
        F.col("settlementdate").isNotNull() & F.col("totalcleared").isNotNull()
    )
    hourly = u.groupBy("duid", F.hour("settlementdate").alias("hour")).agg(F.avg("totalcleared").alias("mw"))
    profile = hourly.groupBy("duid").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "mw"))).alias("_by_hour"),
        F.max(F.abs("mw")).alias("_peak"),
    )
    vec = F.array(
        *[
            F.coalesce(F.col("_by_hour")[h] / F.when(F.col("_peak") > 0, F.col("_peak")), F.lit(0.0))
            for h in range(24)
        ]
    )
    feats = profile.select("duid", "_peak", array_to_vector(vec).alias("features"))
    n_units = feats.count()
    model = KMeans(k=max(1, min(k, n_units)), seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    out = model.transform(feats)
    return out.select("duid", F.col("cluster").cast("int").alias("cluster"), F.col("_peak").alias("peak_mw"))


def sample_report_rows(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible random sample of the unit solution report.

    A row is kept when a hash of its file, line and the seed falls below the
    fraction, so the sample does not depend on task layout or row order.
    """
    rep = Landing(spark, folder).report(*cr.UNIT_SOLUTION, keep=["original_filename", "line_no"])
    h = F.xxhash64("original_filename", "line_no", F.lit(seed))
    bucket = F.pmod(h, F.lit(1_000_000))
    return rep.where(bucket < F.lit(int(fraction * 1_000_000)))


# -- network ------------------------------------------------------------------
def interconnector_flow_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily flow, loss and binding statistics per interconnector."""
    ic = cr.current_typed(Landing(spark, folder), cr.INTERCONNECTOR).where(F.col("settlementdate").isNotNull())
    return ic.groupBy("interconnectorid", F.to_date("settlementdate").alias("day")).agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.avg("mwflow").alias("avg_mwflow"),
        F.sum(F.col("mwlosses") * F.lit(INTERVAL_HOURS)).alias("loss_mwh"),
        F.count_if(_binding()).alias("n_binding"),
    )


def constraint_months(landing: Landing) -> DataFrame:
    c = cr.current_typed(landing, cr.CONSTRAINT).where(F.col("settlementdate").isNotNull())
    return c.groupBy("constraintid", F.trunc("settlementdate", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.count_if(_binding()).alias("n_binding"),
        F.coalesce(F.sum(F.when(_binding(), F.col("marginalvalue"))), F.lit(0.0)).alias("sum_marginal"),
    )


def binding_constraint_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each constraint binds, and its summed marginal value, per month."""
    return constraint_months(Landing(spark, folder))


def top_constraints_monthly(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` most often binding constraints of each month."""
    m = constraint_months(Landing(spark, folder)).where(F.col("n_binding") > 0)
    w = Window.partitionBy("month").orderBy(
        F.col("n_binding").desc(), F.col("sum_marginal").asc(), F.col("constraintid").asc()
    )
    return (
        m.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("month", "rank", "constraintid", "n_binding", "sum_marginal")
    )


def constraint_cooccurrence_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected clusters of constraints that bind in the same dispatch run.

    Constraints binding in one (settlement date, run) are linked.  Rather
    than every pair of a run, each member is linked to the run's smallest
    member (a star with the same components).
    """
    landing = Landing(spark, folder)
    c = cr.current_typed(landing, cr.CONSTRAINT).where(_binding() & F.col("constraintid").isNotNull())
    runs = c.select("settlementdate", "runno", "constraintid").distinct()
    star = runs.join(
        runs.groupBy("settlementdate", "runno").agg(F.min("constraintid").alias("hub")),
        ["settlementdate", "runno"],
    )
    linked = connected_components(star.select("constraintid", "hub"))
    labels = (
        runs.select(F.col("constraintid").alias("node")).distinct().join(linked, "node", "left")
        .select("node", F.coalesce("component", "node").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("constraintid"), F.col("label").alias("component"), "component_size"
    )


# -- demand ---------------------------------------------------------------------
def regional_peak_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily peak demand per region and the earliest interval reaching it."""
    rs = cr.current_regionsum(Landing(spark, folder)).where(F.col("settlementdate").isNotNull())
    g = rs.groupBy("regionid", F.to_date("settlementdate").alias("day")).agg(
        F.max("totaldemand").alias("peak_mw"),
        F.min_by("settlementdate", F.when(F.col("totaldemand").isNotNull(), F.struct(-F.col("totaldemand"), F.col("settlementdate")))).alias("_at"),
        F.count(F.lit(1)).alias("n_intervals"),
        F.count("totaldemand").alias("_nd"),
    )
    return g.select(
        "regionid",
        "day",
        "peak_mw",
        F.when(F.col("_nd") > 0, F.col("_at")).alias("peak_at"),
        "n_intervals",
    )


def price_demand_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of price against total demand, per region."""
    landing = Landing(spark, folder)
    p = _prices(landing).select("regionid", "settlementdate", "rrp")
    d = cr.current_regionsum(landing).select("regionid", "settlementdate", "totaldemand")
    j = p.join(d, ["regionid", "settlementdate"]).where(F.col("rrp").isNotNull() & F.col("totaldemand").isNotNull())
    g = j.groupBy("regionid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.regr_slope("rrp", "totaldemand").alias("slope"),
        F.regr_intercept("rrp", "totaldemand").alias("intercept"),
        F.regr_r2("rrp", "totaldemand").alias("r2"),
        F.countDistinct("totaldemand").alias("_nx"),
    )
    return g.where(F.col("_nx") >= 2).drop("_nx")


def version_aligned_union(spark: SparkSession, folder: str) -> DataFrame:
    """REGIONSUM versions 4 and 5 in one table aligned by column name."""
    return cr.aligned_union(Landing(spark, folder), cr.REGIONSUM_4, cr.REGIONSUM_5)


# -- bids -------------------------------------------------------------------------
def rebid_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Offers and rebids per unit, trading day and service."""
    rep = Landing(spark, folder).report(*cr.BID_DAY)
    rows = rep.select(*[clean_text(F.col(f"`{c}`")).alias(c) for c in rep.columns])
    rows = rows.select(
        F.col("DUID").alias("duid"),
        F.to_date(to_report_timestamp("SETTLEMENTDATE")).alias("settlementdate"),
        F.col("BIDTYPE").alias("bidtype"),
        to_report_timestamp("OFFERDATETIME").alias("offer"),
        F.col("REBIDEXPLANATION").alias("expl"),
    ).where(F.col("duid").isNotNull() & F.col("settlementdate").isNotNull() & F.col("bidtype").isNotNull())
    g = rows.groupBy("duid", "settlementdate", "bidtype").agg(
        F.countDistinct("offer").alias("n_offers"),
        F.countDistinct(F.when(F.coalesce(F.trim("expl"), F.lit("")) != "", F.col("offer"))).alias("n_explained"),
    )
    return g.select(
        "duid", "settlementdate", "bidtype", "n_offers", (F.col("n_offers") - 1).alias("n_rebids"), "n_explained"
    )


def approx_distinct_units_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct units offering capacity each day."""
    rep = Landing(spark, folder).report(*cr.BID_PER)
    rows = rep.select(
        strip_quotes(F.col("DUID")).alias("duid"),
        F.to_date(to_report_timestamp("SETTLEMENTDATE")).alias("day"),
    ).where(F.col("duid").isNotNull() & F.col("day").isNotNull())
    return rows.groupBy("day").agg(F.approx_count_distinct("duid", 0.01).alias("n_units"))


# -- registration ---------------------------------------------------------------
def unit_detail_versions(landing: Landing) -> DataFrame:
    """Registration rows typed and reduced to one per unit and effective date."""
    rep = landing.report(*cr.UNIT_DETAIL, keep=["original_filename", "line_no", "publish_datetime", "id1"])
    rows = rep.select(
        strip_quotes(F.col("DUID")).alias("duid"),
        to_report_timestamp("EFFECTIVEDATE").alias("effectivedate"),
        to_long("VERSIONNO").alias("versionno"),
        strip_quotes(F.col("REGIONID")).alias("region_id"),
        strip_quotes(F.col("PARTICIPANTID")).alias("participant_id"),
        strip_quotes(F.col("SCHEDULE_TYPE")).alias("schedule_type"),
        strip_quotes(F.col("STARTTYPE")).alias("start_type"),
        F.col("TRANSMISSIONLOSSFACTOR").alias("_tlf"),
        "publish_datetime",
        "id1",
        "line_no",
        "original_filename",
    ).where(F.col("duid").isNotNull() & F.col("effectivedate").isNotNull() & F.col("versionno").isNotNull())
    best = latest_per_key(
        rows,
        ["duid", "effectivedate"],
        ["versionno", "publish_datetime", "id1", "line_no", "original_filename"],
    )
    return best.select(
        "duid", "effectivedate", "region_id", "participant_id", "schedule_type", "start_type", "_tlf", "versionno", *cr.META
    )


def unit_history(landing: Landing) -> DataFrame:
    v = unit_detail_versions(landing)
    w = Window.partitionBy("duid").orderBy("effectivedate")
    return v.select(
        "duid",
        F.col("effectivedate").alias("valid_from"),
        F.lead("effectivedate").over(w).alias("valid_to"),
        "versionno",
        "region_id",
        "participant_id",
        "schedule_type",
        "start_type",
        "_tlf",
        *cr.META,
    ).withColumn("is_current", F.col("valid_to").isNull())

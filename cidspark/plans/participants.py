"""Market participants: what they earned, and at which prices their units offer capacity.

Registrations change over time, so facts are joined to the one that was in force, and
offers are repeated through the day, so only the one in force counts.  Every job takes
``(spark, folder)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cidspark.operators.current import ORDER, latest_per_key
from cidspark.plans import current_reports as cr
from cidspark.plans.landing import Landing
from cidspark.plans.market import INTERVAL_HOURS, unit_history

BANDS = range(1, 11)


def with_registration(facts: DataFrame, history: DataFrame, at: str) -> DataFrame:
    """``facts`` with the region and participant that ``duid`` had at the time ``at``.

    Facts from before a unit's first registration, and of units without one, stay
    with NULLs.  A unit has one registration at a time, so no fact is repeated.
    """
    held = history.select(F.col("duid").alias("_duid"), "valid_from", "valid_to", "region_id", "participant_id")
    in_force = (
        (F.col("duid") == F.col("_duid"))
        & (F.col("valid_from") <= F.col(at))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col(at)))
    )
    return facts.join(held, in_force, "left").drop("_duid", "valid_from", "valid_to")


def participant_spot_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatched energy of each participant and month, valued at the regional price.

    Energy without a price counts in ``energy_mwh`` only; energy of units without a
    registration in force comes under a NULL participant.
    """
    landing = Landing(spark, folder)
    run = ["settlementdate", "runno", "intervention"]
    units = cr.current_typed(landing, cr.UNIT_SOLUTION).select("duid", *run, "totalcleared")
    units = with_registration(units.where("settlementdate IS NOT NULL AND totalcleared IS NOT NULL"), unit_history(landing), "settlementdate")
    prices = cr.current_typed(landing, cr.PRICE, keep=ORDER)
    # Keys that differ as text, such as with and without quotes, may be equal as values.
    prices = latest_per_key(prices, ["regionid", *run], ORDER).select(F.col("regionid").alias("region_id"), *run, "rrp")
    valued = units.join(prices, ["region_id", *run], "left").withColumn("mwh", F.col("totalcleared") * INTERVAL_HOURS)
    month = F.trunc("settlementdate", "month").alias("month")
    # Per unit first: heavy participants are summed in many tasks, and units are counted without a distinct.
    per_unit = valued.groupBy("participant_id", month, "duid").agg(
        F.sum("mwh").alias("energy_mwh"),
        F.sum(F.when(F.col("rrp").isNotNull(), F.col("mwh"))).alias("priced_mwh"),
        F.sum(F.col("mwh") * F.col("rrp")).alias("revenue"),
    )
    return per_unit.groupBy("participant_id", "month").agg(
        F.count("duid").alias("n_units"),
        F.sum("energy_mwh").alias("energy_mwh"),
        *(F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in ("priced_mwh", "revenue")),
    )


def energy_offers(landing: Landing) -> tuple[DataFrame, DataFrame]:
    """Current energy offers of generating units: MW by trading period, and prices by day.

    Repeated keys that are equal as values count once, as their latest delivery.
    """
    energy = (F.col("bidtype") == "ENERGY") & (F.col("direction") == "GEN")
    periods = cr.current_typed(landing, cr.BID_PER, keep=ORDER).where(energy)
    periods = latest_per_key(periods, ["duid", "settlementdate", "periodid", "offerdatetime"], ORDER).drop(*ORDER)
    days = cr.current_typed(landing, cr.BID_DAY, keep=ORDER).where(energy)
    return periods, latest_per_key(days, ["duid", "settlementdate", "offerdatetime"], ORDER).drop(*ORDER)


def price_bands() -> Column:
    """The usable bands of an offer: those with a price and some capacity."""
    bands = F.array(*(F.struct(F.col(f"priceband{i}").cast("decimal(15,5)").alias("price"), F.col(f"bandavail{i}").alias("mw")) for i in BANDS))
    return F.filter(bands, lambda band: band["price"].isNotNull() & (band["mw"] > 0))


def regional_offer_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Capacity offered at or below each price, per region and trading period."""
    landing = Landing(spark, folder)
    periods, days = energy_offers(landing)
    in_force = latest_per_key(periods, ["duid", "settlementdate", "periodid"], ["offerdatetime"])
    prices = days.select("duid", "settlementdate", "offerdatetime", *(f"priceband{i}" for i in BANDS))
    regions = unit_history(landing).where("is_current").select("duid", "region_id")
    offers = in_force.join(prices, ["duid", "settlementdate", "offerdatetime"]).join(regions, "duid", "left")
    period = ["region_id", "settlementdate", "periodid"]
    bands = offers.select("duid", *period, F.inline(price_bands()))
    steps = (
        bands.groupBy(*period, "price", "duid").agg(F.sum("mw").alias("mw"))
        .groupBy(*period, "price").agg(F.sum("mw").alias("mw"), F.count("duid").alias("n_units"))
    )
    cheaper = Window.partitionBy(*period).orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    return steps.withColumn("cumulative_mw", F.sum("mw").over(cheaper))


def rebid_capacity_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """How each later offer of a unit changed its capacity and average price for a trading period."""
    periods, days = energy_offers(Landing(spark, folder))
    offer = ["duid", "settlementdate", "offerdatetime"]
    complete = F.lit(True)
    for name in (*offer, "periodid"):
        complete = complete & F.col(name).isNotNull()
    prices = days.select(*offer, "rebidexplanation", *(f"priceband{i}" for i in BANDS))
    offers = periods.where(complete).join(prices, offer, "left").withColumn("bands", price_bands())
    zero = F.lit(0).cast("bigint")
    offers = offers.withColumn("mw", F.aggregate("bands", zero, lambda total, band: total + band["mw"]))
    value = F.aggregate("bands", F.lit(0.0), lambda total, band: total + band["price"].cast("double") * band["mw"])
    offers = offers.withColumn("price", F.when(F.col("mw") > 0, value / F.col("mw")))
    earlier = Window.partitionBy("duid", "settlementdate", "periodid").orderBy("offerdatetime")
    return offers.select(
        "duid", "settlementdate", "periodid", "offerdatetime",
        F.lag("offerdatetime").over(earlier).alias("previous_offerdatetime"),
        F.lag("mw").over(earlier).alias("mw_before"),
        F.col("mw").alias("mw_after"),
        F.lag("price").over(earlier).alias("price_before"),
        F.col("price").alias("price_after"),
        "rebidexplanation",
    ).where("previous_offerdatetime IS NOT NULL")

"""Revenue and offers of market participants on made-up deliveries, against rows written by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cidspark.plans import current_reports as cr
from cidspark.plans import participants
from tests.test_job_values import bag, section
from tests.test_landing_files import report

JAN, FEB = '"2024/01/31 00:00:00"', '"2024/02/01 00:00:00"'
KEYS = {
    cr.UNIT_SOLUTION: ["SETTLEMENTDATE", "RUNNO", "DUID", "INTERVENTION"],
    cr.PRICE: ["SETTLEMENTDATE", "RUNNO", "REGIONID", "INTERVENTION"],
    cr.BID_PER: ["SETTLEMENTDATE", "DUID", "BIDTYPE", "DIRECTION", "OFFERDATETIME", "PERIODID"],
    cr.BID_DAY: ["SETTLEMENTDATE", "DUID", "BIDTYPE", "DIRECTION", "OFFERDATETIME"],
}
TYPES = {"SETTLEMENTDATE": "DATE", "OFFERDATETIME": "DATE", "RUNNO": "NUMBER(6,0)", "INTERVENTION": "NUMBER(6,0)", "PERIODID": "NUMBER(6,0)"}
BANDS = {cr.BID_PER: ("BANDAVAIL", "NUMBER(6,0)"), cr.BID_DAY: ("PRICEBAND", "NUMBER(15,5)")}
UNITS = section(
    cr.UNIT_DETAIL, "DUID,EFFECTIVEDATE,VERSIONNO,REGIONID,PARTICIPANTID,SCHEDULE_TYPE,STARTTYPE,TRANSMISSIONLOSSFACTOR",
    f"U1,{JAN},1,N,P,S,F,1", f'"U1",{FEB},1,S,Q,S,F,1', f"U2,{JAN},1,N,P,S,F,1",
)


@pytest.fixture
def market(spark, landing):
    def write(*records: str) -> str:
        folder = landing({"/m.CSV": report("R", *UNITS, *records)}, {})
        model = [(*key, name, i, TYPES.get(name, "VARCHAR(20)"), True) for key, names in KEYS.items() for i, name in enumerate(names)]
        for key, (name, kind) in BANDS.items():
            model += [(*key, f"{name}{i}", 20 + i, kind, False) for i in range(1, 11)]
        model += [(*cr.UNIT_SOLUTION, "TOTALCLEARED", 9, "NUMBER(15,5)", False), (*cr.PRICE, "RRP", 9, "NUMBER(15,5)", False)]
        columns = "report_type string, report_subtype string, report_version int, column_name string, ordinal int, data_type string, is_key boolean"
        spark.createDataFrame(model, columns).write.parquet(f"{folder}/report_schema.parquet")
        return folder

    return write


def test_revenue_follows_the_registration_in_force(spark, market):
    folder = market(
        *section(cr.UNIT_SOLUTION, "SETTLEMENTDATE,RUNNO,DUID,INTERVENTION,TOTALCLEARED",
                 f"{JAN},1,U1,0,12", f"{FEB},1,U1,0,24", f"{FEB},1,U2,0,36", f"{FEB},2,U2,0,12", f"{FEB},1,U3,0,60", f'"2024/01/30 00:00:00",1,U2,0,120', f"{FEB},1,U4,0,"),
        *section(cr.PRICE, "SETTLEMENTDATE,RUNNO,REGIONID,INTERVENTION,RRP", f"{JAN},1,N,0,50", f"{FEB},1,N,0,-10", f'{FEB},1,"N",0,-10', f"{FEB},1,S,0,100", f"{FEB},1,n,0,7"),
    )
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert bag(participants.participant_spot_revenue(spark, folder)) == [
        ("P", jan, 1, 1.0, 1.0, 50.0), ("P", feb, 1, 4.0, 3.0, -30.0), ("Q", feb, 1, 2.0, 2.0, 200.0), (None, jan, 1, 10.0, 0.0, 0.0), (None, feb, 1, 5.0, 0.0, 0.0),
    ]


@pytest.fixture
def offers(market) -> str:
    offer = "SETTLEMENTDATE,DUID,BIDTYPE,DIRECTION,OFFERDATETIME"
    periods, days = (",".join([offer, first, *(f"{band}{i}" for i in range(1, 11))]) for first, band in (("PERIODID", "BANDAVAIL"), ("REBIDEXPLANATION", "PRICEBAND")))
    return market(
        *section(cr.BID_PER, periods, f"{FEB},U1,ENERGY,GEN,{JAN},1,10,20,0", f"{FEB},U1,ENERGY,GEN,{FEB},1,5,,40", f"{FEB},U3,ENERGY,GEN,{JAN},1,7,1,1",
                 f"{FEB},U2,ENERGY,GEN,{JAN},1,3,4", f"{FEB},U2,RAISE6SEC,GEN,{JAN},1,99", f"{FEB},U2,ENERGY,LOAD,{JAN},1,99"),
        *section(cr.BID_DAY, days, f"{FEB},U1,ENERGY,GEN,{JAN},,1,2", f"{FEB},U1,ENERGY,GEN,{FEB},wind,-5.5,2,30", f"{FEB},U3,ENERGY,GEN,{JAN},,8,8", f"{FEB},U2,ENERGY,GEN,{JAN},,30,30"),
    )


def test_offer_curves_add_up_the_offers_in_force(spark, offers):
    day = dt.datetime(2024, 2, 1)
    got = participants.regional_offer_curve(spark, offers).select("region_id", "settlementdate", "periodid", "price", "mw", "n_units", "cumulative_mw")
    assert bag(got) == sorted(
        [("S", day, 1, Decimal("-5.50000"), 5, 1, 5), ("S", day, 1, Decimal("30.00000"), 40, 1, 45), ("N", day, 1, Decimal("30.00000"), 7, 1, 7), (None, day, 1, Decimal("8.00000"), 8, 1, 8)],
        key=repr,
    )


def test_rebids_are_compared_with_the_offer_before(spark, offers):
    jan, feb = dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 1)
    before, after = (10 * 1 + 20 * 2) / 30, (5 * -5.5 + 40 * 30) / 45
    assert bag(participants.rebid_capacity_shifts(spark, offers)) == [("U1", feb, 1, feb, jan, 30, 45, before, after, "wind")]

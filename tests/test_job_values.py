"""Results of landing jobs on small made-up deliveries, against rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from cidspark.plans import deliveries, market, scans
from cidspark.plans import current_reports as cr
from tests.test_landing_files import archive, report

A, B = ("K", "A", 1), ("K", "B", 1)
DAY, NEXT = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)


def bag(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def copies(landing) -> str:
    """A report sent twice, one zipped and plain alike, and one zipped with another value."""
    twice = report("R", "I,K,A,1,X,Y", "D,K,A,1,1,p", "D,K,A,1,1,p", "D,K,A,1,2,q", "I,K,B,1,Z", 'C,"END OF REPORT",7')
    alike = report("R", "I,K,A,1,X,Y", "D,K,A,1,9,r")
    unlike = [alike[0].replace("2024/01/01", "2024/01/02"), "I,K,A,1,Y,X"]
    return landing(
        {"/a.CSV": twice, "/b.CSV": twice, "/c.CSV": alike, "/d.CSV": [*unlike, "D,K,A,1,s,8"]},
        {"/c.zip": archive("c.CSV", "\n".join(alike)), "/d.zip": archive("d.CSV", "\n".join([*unlike, "D,K,A,1,s,7"]))},
        arrivals={"/a.CSV": DAY + dt.timedelta(hours=2), "/b.CSV": DAY + dt.timedelta(hours=1)},
    )


def test_sections_chunks_and_counts(spark, copies):
    found = {tuple(r)[:4]: tuple(r)[4:] for r in scans.scan_multi_report(spark, copies).collect()}
    assert found["/a.CSV", *A] == (["X", "Y"], 2, 3, 2) and found["/a.CSV", *B] == (["Z"], 1, 0, 2)
    assert bag(scans.count_rows(spark, copies)) == [(8, 10, 10, 0)]
    renamed = scans.scan_with_schema(spark, copies).where("file = '/d.zip'")
    assert [(r.published, r.rversion, r.headers, r.rows) for r in renamed.collect()] == [("2024-01-02 00:00:00", 1, ["Y", "X"], [["s", "7"]])]


def test_reports_align_columns_by_name(spark, copies):
    rows = scans.preview_report(spark, copies, A, 20).select("original_filename", "X", "Y").collect()
    assert [tuple(r) for r in rows][-3:] == [("/c.zip", "9", "r"), ("/d.CSV", "8", "s"), ("/d.zip", "7", "s")]
    assert len(scans.preview_report(spark, copies, A, 2).collect()) == 2
    assert bag(scans.cached_multi_report_extract(spark, copies, [A, B])) == [(*A, 10, 2), (*B, 0, 1)]
    assert {r.original_filename for r in scans.filter_publish_eq(spark, copies, NEXT).collect()} == {"/d.CSV", "/d.zip"}


def section(key: tuple, columns: str, *rows: str) -> list[str]:
    name = ",".join(map(str, key))
    return [f"I,{name},{columns}", *(f"D,{name},{row}" for row in rows)]


def test_units_bids_and_notices(spark, landing):
    day, later = '"2024/01/01 00:00:00"', '"2024/01/02 00:00:00"'
    folder = landing({"/u.CSV": report(
        "R",
        *section(cr.UNIT_DETAIL, "DUID,EFFECTIVEDATE,VERSIONNO,REGIONID,PARTICIPANTID,SCHEDULE_TYPE,STARTTYPE,TRANSMISSIONLOSSFACTOR",
                 f"U1,{day},1,N,P,S,F,1", f"U1,{day},2,N,Q,S,F,1", f"U1,{later},1,S,Q,S,F,1"),
        *section(cr.UNIT_SOLUTION, "DUID,SETTLEMENTDATE", f"U3,{later}", f"U3,{day}", f"U1,{day}"),
        *section(cr.BID_PER, "DUID,SETTLEMENTDATE", f"U1,{day}", f"U2,{day}", f"U2,{day}"),
        *section(cr.BID_DAY, "DUID,SETTLEMENTDATE,BIDTYPE,OFFERDATETIME,REBIDEXPLANATION",
                 f"U1,{day},ENERGY,{day},", f"U1,{day},ENERGY,{later},price", f"U1,{day},ENERGY,{later},price"),
        *section(cr.NOTICE, "NOTICEID,REASON", '1,"The Interconnector, an ""interconnector"""', "2,none", "2,"),
    )}, {})
    assert bag(deliveries.unit_detail_history(spark, folder)) == [
        ("U1", DAY, NEXT, 2, "N", "Q", False), ("U1", NEXT, None, 1, "S", "Q", True),
    ]
    assert bag(deliveries.unregistered_units(spark, folder)) == [("U2", 0, 2, DAY), ("U3", 2, 0, DAY)]
    assert bag(market.approx_distinct_units_daily(spark, folder)) == [(DAY.date(), 2)]
    assert bag(market.rebid_counts(spark, folder)) == [("U1", DAY.date(), "ENERGY", 2, 1, 1)]
    assert bag(deliveries.notice_search(spark, folder)) == [(1, 'The Interconnector, an "interconnector"', 2)]

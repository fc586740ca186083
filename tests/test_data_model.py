"""Typed loads, revisions and superseded files on made-up deliveries, against rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from cidspark.plans import data_model
from tests.test_landing_files import archive
from tests.test_job_values import bag

MODEL = [
    ("K", "A", 1, "id", 1, "NUMBER(6,0)", True), ("K", "A", 1, "ID", 1, "number(6,0)", True), ("K", "A", 1, "SUB", 2, "VARCHAR(9)", True),
    ("K", "A", 1, "WHEN", 3, " DATE", None), ("K", "A", 1, "MW", 4, "NUMBER(15,5)", False), ("K", "A", 1, "GONE", 5, "VARCHAR(9)", False),
    ("K", "LIST", 2, "V", 1, "NUMBER(6,0)", False), ("K", "UNSEEN", 1, "V", 1, "DATE", True),
]
SECTION = "I,K,A,1,SUB,ID,MW,WHEN,NEW"


def delivery(day: int, id1: str, *records: str) -> list[str]:
    return [f"C,SYS,R,F,T,2024/01/{day:02},00:00:00,{id1},2,3", *records]


@pytest.fixture
def folder(spark, landing) -> str:
    first = delivery(1, "1", SECTION, "D,K,A,1,x,1,5.0,,n", "D,K,A,1,x,2,7", "D,K,A,1,,3,1", "I,K,LIST,2,V", "D,K,LIST,2,4", "D,K,LIST,2,4", "D,K,LIST,2,four")
    second = delivery(2, "1", "I,K,A,1,ID,SUB,MW,WHEN", 'D,K,A,1,1,x,5,"2024/02/30 00:00:00"', "D,K,A,1,2,x,7", "I,K,OTHER,1,Q", "D,K,OTHER,1,q")
    third = delivery(3, "1", SECTION, "D,K,A,1,x,1,6", "D,K,A,1,x,1,5,,m", "D,K,A,1")
    path = landing({"/1.CSV": first, "/2.CSV": second, "/3.CSV": third, "/3b.CSV": third}, {"/2.zip": archive("2.CSV", "\n".join(second))})
    columns = "report_type string, report_subtype string, report_version int, column_name string, ordinal int, data_type string, is_key boolean"
    spark.createDataFrame(MODEL, columns).write.parquet(f"{path}/report_schema.parquet")
    return path


def test_typed_load_accounts_for_every_row(spark, folder, tmp_path):
    out = str(tmp_path / "tables")
    for _ in range(2):
        found = bag(data_model.load_data_model(spark, folder, out))
        assert found == [
            ("K_A_1", "K", "A", 1, True, 13, 2, 3, 0),
            ("K_LIST_2", "K", "LIST", 2, True, 3, 0, 3, 1),
            ("K_UNSEEN_1", "K", "UNSEEN", 1, True, 0, 0, 0, 0),
            (None, "K", "OTHER", 1, False, 2, None, None, None),
        ]
        table = spark.read.parquet(f"{out}/K_A_1")
        assert dict(table.dtypes) == {"id": "bigint", "sub": "string", "when": "timestamp", "mw": "double", "gone": "string"}
        assert bag(table) == [(1, "x", None, 5.0, None), (2, "x", None, 7.0, None), (3, None, None, 1.0, None)]
    assert bag(spark.read.parquet(f"{out}/K_LIST_2")) == [(4,), (4,), (None,)]
    assert spark.read.parquet(f"{out}/K_UNSEEN_1").count() == 0


def test_revisions_leave_out_copies_and_first_deliveries(spark, folder):
    key, day = ("K", "A", 1, ["1", "x"]), [dt.datetime(2024, 1, d) for d in range(4)[1:]]
    assert bag(data_model.report_revision_log(spark, folder)) == sorted(
        [
            (*key, "MW", day[1], "1", "5.0", "5"),
            (*key, "WHEN", day[1], "1", None, '"2024/02/30 00:00:00"'),
            (*key, "WHEN", day[2], "1", '"2024/02/30 00:00:00"', None),
        ],
        key=repr,
    )


def test_superseded_files(spark, folder):
    # Of the copies /3 and /3b the first one stays live; both hold a row without a key.
    assert bag(data_model.superseded_files(spark, folder)) == [
        ("/1.CSV", 6, 4, False), ("/2.CSV", 3, 2, False), ("/2.zip", 3, 1, False), ("/3.CSV", 3, 2, False), ("/3b.CSV", 3, 1, False),
    ]

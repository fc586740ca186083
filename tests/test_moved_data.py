"""What the jobs shuffle, sort and write between their steps: no more than they need."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cidspark.operators import chunks, decode, quality, reports
from cidspark.plans.landing import Landing

HEADER = "C,HUB.A,PRICES,OPERATOR,PUBLIC,2024/01/01,00:05:00,0000000001,,0000000002"
FILES = {
    "/landing/a.CSV": [HEADER, "I,SPOT,PRICE,1,REGION,RRP", "D,SPOT,PRICE,1,NTH1,10", "D,SPOT,PRICE,1,STH1,20"],
    "/landing/b.CSV": [
        HEADER.replace("HUB.A", "HUB.B"), "I,SPOT,PRICE,1,REGION,RRP", "D,SPOT,PRICE,1,NTH1,30",
        "I,SPOT,LOAD,1,REGION,MW", "D,SPOT,LOAD,1,NTH1,5", "I,SPOT,LOAD,1,MW,REGION", "D,SPOT,LOAD,1,6,STH1",
    ],
}


@pytest.fixture
def unbroadcast(spark):
    """No join is broadcast because Spark takes a side for small, as with large landings."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def steps(df, name: str) -> list[str]:
    """The steps of one kind in the plan, with their columns."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [block for block in plan.split("\n\n") if f") {name}" in block.split("\n")[0]]


def shuffled(df) -> list[str]:
    return steps(df, "Exchange")


def test_chunks_shuffle_no_split_rows(spark, landing, unbroadcast, monkeypatch):
    monkeypatch.setattr(decode, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(chunks, "BROADCAST_BYTES", -1)
    read = Landing(spark, landing(FILES, {}))
    table = chunks.chunks(read, read.sizes, max_rows=1, min_split_bytes=1)
    found = shuffled(table)
    assert found and not [block for block in found if "datarow" in block or "_items" in block or " data#" in block]
    assert sorted(r["data"] for r in table.collect()) == [[["6", "STH1"]], [["NTH1", "10"]], [["NTH1", "30"]], [["NTH1", "5"]], [["STH1", "20"]]]


def test_lines_of_chosen_files_are_not_shuffled(spark, landing, unbroadcast):
    chosen = Landing(spark, landing(FILES, {})).where_files(F.col("system") == "HUB.B")
    assert not [block for block in shuffled(chosen.report_lines) if "value#" in block]
    assert chosen.rows.count() == 3


def test_rows_by_report_keep_column_lists_only_where_a_report_has_several(spark, landing):
    read = Landing(spark, landing(FILES, {}))
    stored = reports.rows_by_report(read.rows, read.layouts, ["original_filename"])
    assert stored.columns == ["original_filename", *decode.KEY, "column_headers", "datarow", "report"]
    lists = {(r["report"], tuple(r["column_headers"] or ())) for r in stored.collect()}
    assert lists == {("SPOT_PRICE_1", ()), ("SPOT_LOAD_1", ("REGION", "MW")), ("SPOT_LOAD_1", ("MW", "REGION"))}
    load = reports.report_frame(reports.report_rows(stored, ("SPOT", "LOAD", 1)), ("SPOT", "LOAD", 1), read.layouts["SPOT", "LOAD", 1])
    assert {(r["REGION"], r["MW"]) for r in load.collect()} == {("NTH1", "5"), ("STH1", "6")}


def test_repeated_rows_are_counted_without_keeping_their_values(spark, landing):
    again = {"/landing/c.CSV": FILES["/landing/a.CSV"] + FILES["/landing/a.CSV"][2:3]}
    counted = quality.duplicate_data_rows(Landing(spark, landing(again, {})).rows)
    keys = [line for block in steps(counted, "HashAggregate") for line in block.split("\n") if line.startswith("Keys")]
    assert keys and not [line for line in keys if "datarow" in line]
    assert [tuple(r) for r in counted.collect()] == [("SPOT", "PRICE", 1, 3, 2, 1, 1)]

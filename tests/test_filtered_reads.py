"""Views, reports and scans of a read that was narrowed first, and how stored files are opened for it."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cidspark import api
from cidspark.operators import decode
from cidspark.plans import scans
from cidspark.plans.landing import Landing
from cidspark.sources.archives import archive_lines, list_archives
from tests.test_landing_files import archive, report


def late(lines: list[str]) -> list[str]:
    return [lines[0].replace("2024/01/01", "2024/08/01"), *lines[1:]]


FILES = {
    "/early.CSV": report("R", "I,DISPATCH,PRICE,4,A,B,C", "D,DISPATCH,PRICE,4,1,2,3", "D,DISPATCH,PRICE,4,1,2,3"),
    "/late.CSV": late(report("R", "I,DISPATCH,PRICE,4,B,A", "D,DISPATCH,PRICE,4,5,4", "I,TRADING,PRICE,3,X", "D,TRADING,PRICE,3,9", "I,DISPATCH,EMPTY,1,Z")),
    "/undated.CSV": [report("R")[0].replace("2024/01/01", "2024/02/30"), "I,DISPATCH,PRICE,4,Q", "D,DISPATCH,PRICE,4,0"],
}


def test_views_look_as_if_nothing_else_had_landed(spark, landing):
    folder = landing(FILES, {"/late.zip": archive("late.CSV", "\n".join(FILES["/late.CSV"]))})
    views = {r.view_name: tuple(r)[4:] for r in scans.register_filtered_views(spark, folder).collect()}
    assert views == {"DISPATCH_PRICE_4": (2, 2, 2), "DISPATCH_EMPTY_1": (1, 0, 0)}
    assert [tuple(r) for r in spark.sql("SELECT * FROM dispatch_price_4").collect()] == [("5", "4")] * 2
    assert spark.table("dispatch_price_4").columns == ["B", "A"]


def test_a_report_of_the_read_equals_its_view(spark, landing):
    read = Landing(spark, landing(FILES, {})).where(sections=F.col("report_type") == "DISPATCH")
    read.register_views().collect()
    got = api.get_report(read, "DISPATCH", "PRICE", 4)
    assert got.columns == ["A", "B", "C"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, spark.table("dispatch_price_4").collect()), key=str)
    with pytest.raises(KeyError, match="TRADING PRICE 3; known keys: DISPATCH EMPTY 1, DISPATCH PRICE 4'$"):
        api.get_report(read, "TRADING", "PRICE", 3)


@pytest.fixture
def stored(tmp_path):
    folder = tmp_path / "a folder"
    folder.mkdir()
    for name, lines in FILES.items():
        (folder / name[1:].replace("early", "early[1]")).write_bytes("\r\n".join(lines).encode())
        (folder / f"{name[1:-4]}.zip").write_bytes(archive(f"{name[1:-4]}.CSV", "\n".join(lines)))
    (folder / "void.CSV").write_bytes(b"")
    return str(folder)


def test_rejected_files_are_absent_from_the_scan(spark, stored):
    files = api.ReportFiles(spark, f"{stored}/*.CSV", f"{stored}/*.zip")
    read = files.where(files=F.col("publish_datetime") < "2024-02-01")
    assert {path.rsplit("/", 1)[-1] for path in read.lines.inputFiles()} <= {"early%5B1%5D.CSV", "early.zip"}
    assert {r.original_filename for r in read.rows.collect()} == {f"{stored}/early[1].CSV", f"{stored}/early.zip"}
    assert api.get_report(read, "DISPATCH", "PRICE", 4).count() == 4
    nothing = files.where(files=F.col("report_id") == "none")
    assert nothing.rows.count() == 0 and api.register_all_reports(nothing).count() == 0


def test_both_ways_to_open_archives_give_equal_rows(spark, stored):
    def rows(by_tasks: bool) -> list:
        listed = list_archives(spark, f"{stored}/*.zip", by_tasks)
        assert ("content" in listed.columns) != by_tasks
        return sorted(map(str, decode.rows(archive_lines(listed, "drop"), "drop").collect()))

    assert rows(True) == rows(False) != []


def encrypted(name: str, text: str) -> bytearray:
    data = archive(name, text)
    data[6] |= 1
    data[data.index(b"PK\x01\x02") + 8] |= 1
    return data


def unknown_compression(name: str, text: str) -> bytearray:
    data = archive(name, text)
    data[8], data[data.index(b"PK\x01\x02") + 10] = 99, 99
    return data


@pytest.mark.parametrize("make", [encrypted, unknown_compression])
def test_members_that_cannot_be_opened(spark, landing, make):
    text = "\n".join(FILES["/late.CSV"])
    assert zipfile.ZipFile(io.BytesIO(make("bad.CSV", text))).namelist() == ["bad.CSV"]
    folder = landing({}, {"/bad.zip": make("bad.CSV", text), "/good.zip": archive("good.CSV", text)})
    assert {r.original_filename for r in scans.scan_zip(spark, folder).collect()} == {"/good.zip"}
    assert {r.path: (r.status, r.n_rows) for r in scans.scan_zip_member(spark, folder).collect()} == {"/bad.zip": ("read", 0), "/good.zip": ("read", 2)}
    with pytest.raises(PySparkException, match="bad.zip|unreadable archive"):
        scans.scan_reports(spark, folder, mode="strict").collect()


def test_a_report_of_few_files_is_read_without_shuffling_lines(spark, landing, monkeypatch):
    head = "C,SYS,R,F,T,2024/01/01,00:00:00,1,2,3"
    files = {f"/{i:02}.CSV": [head, "I,K,COMMON,1,X", f"D,K,COMMON,1,{i}"] for i in range(40)}
    files["/rare.CSV"] = [head, "I,K,RARE,1,Y", "D,K,RARE,1,a", "D,K,RARE,1,b"]
    monkeypatch.setattr(decode, "BROADCAST_BYTES", 2000)
    read = Landing(spark, landing(files, {}))
    rare = read.report("K", "RARE", 1)
    assert "strategy=broadcast" in rare._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(value for (value,) in rare.collect()) == ["a", "b"]
    common = read.report("K", "COMMON", 1)
    assert "strategy=broadcast" not in common._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(int(value) for (value,) in common.collect()) == list(range(40))
    chosen = read.where(sections=F.col("report_subtype") == "COMMON")
    assert chosen.report("K", "COMMON", 1).count() == 40

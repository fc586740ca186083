"""Choosing files by header, the file manifest and merged registrations, on made-up deliveries."""

from __future__ import annotations

import io
import random
import zipfile

from pyspark.sql import functions as F

from cidspark.operators import current
from cidspark.plans import current_reports as cr
from cidspark.plans import deliveries, scans
from cidspark.plans.landing import Landing


def report(report_id: str, *records: str) -> list[str]:
    return [f"C,SYS,{report_id},F,T,2024/01/01,00:00:00,1,2,3", *records]


def archive(name: str, text: str) -> bytearray:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(name, text)
    return bytearray(out.getvalue())


def test_rejected_archives_are_not_read_past_their_header(spark, landing):
    rng = random.Random(1)
    rows = [f"D,K,A,1,{rng.getrandbits(200)}" for _ in range(5000)]
    damaged = archive("BAD.CSV", "\n".join(report("OTHER", "I,K,A,1,X", *rows)))
    damaged[len(damaged) // 2] ^= 255
    good = archive("GOOD.CSV", "\n".join(report("WANTED", "I,K,A,1,X", "D,K,A,1,zipped")))
    files = {"/a.CSV": report("WANTED", "I,K,A,1,X", "D,K,A,1,plain"), "/b.CSV": report("OTHER", "I,K,A,1,X", 'D,K,A,1,"broken'), "/c.CSV": ["D,K,A,1,no header"]}
    folder = landing(files, {"/BAD.zip": damaged, "/GOOD.zip": good})
    # Under the strict mode both the damaged archive and the broken line would raise if they were read.
    found = scans.scan_where_files(Landing(spark, folder, mode="strict"), scans.F.col("report_id") == "WANTED")
    assert sorted((r.original_filename, r.datarow) for r in found.collect()) == [("/GOOD.zip", ["zipped"]), ("/a.CSV", ["plain"])]
    assert scans.filter_file_eq(spark, folder, value="wanted").count() == 0


def test_manifest_lists_empty_members_and_reads_the_third_footer_field(spark, landing):
    files = {
        "/a.CSV": report("R", 'C,"END OF REPORT",3', ""),
        "/b.CSV": report("R", 'C,"END OF REPORT",2,9'),
        "/c.CSV": ["I,K,A,1,X", 'C,"END OF REPORT",many'],
    }
    folder = landing(files, {"/E.zip": archive("E.CSV", ""), "/N.zip": archive("other.CSV", "x")})
    got = {r.original_filename: (r.is_zip, r.report_id, r.declared_lines, r.actual_lines, r.footer_ok) for r in scans.file_manifest(spark, folder).collect()}
    assert got == {
        "/a.CSV": (False, "R", 3, 3, True),
        "/b.CSV": (False, "R", 2, 2, True),
        "/c.CSV": (False, None, None, 2, False),
        "/E.zip": (True, None, None, 0, False),
    }


def test_later_delivery_replaces_a_unit_of_equal_date_and_version(spark, landing, tmp_path):
    key = ",".join(map(str, cr.UNIT_DETAIL))
    columns = "DUID,EFFECTIVEDATE,VERSIONNO,REGIONID,PARTICIPANTID,SCHEDULE_TYPE,STARTTYPE,TRANSMISSIONLOSSFACTOR"

    def delivery(day: str, region: str) -> list[str]:
        return [f"C,SYS,R,F,T,{day},00:00:00,1,2,3", f"I,{key},{columns}", f'D,{key},U1,"2024/01/01 00:00:00",1,{region},P,S,FAST,0.5']

    table = str(tmp_path / "units")
    for name, day, region in (("one", "2024/02/01", "OLD"), ("two", "2024/03/01", "NEW"), ("three", "2024/01/15", "LATE")):
        folder = landing({f"/{name}.CSV": delivery(day, region)}, {}, name)
        (row,) = deliveries.unit_detail_current(spark, folder, table).collect()
        assert row.region_id == ("OLD" if name == "one" else "NEW")
    assert len(row) == 8 and row.transmission_loss_factor == 0.5


def test_versions_without_a_finished_write_are_ignored(spark, tmp_path):
    table = str(tmp_path / "versions")
    assert current.latest_version(spark, table) is None
    spark.range(1).write.parquet(f"{table}/v=1")
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/v=2")
    assert current.latest_version(spark, table) == 1


def test_archives_stored_in_one_row_group_are_dealt_over_tasks(spark, tmp_path):
    archives = [(f"/landing/{i:02}.zip", 200, b"x" * 200) for i in range(40)]
    table = spark.createDataFrame(archives, "path string, length bigint, content binary")
    table.coalesce(1).write.parquet(f"{tmp_path}/report_archives.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Many splits, of which only one holds the row group.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        landing = Landing(spark, str(tmp_path))
        tasks = landing.spread(landing.report_archives).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sum(n for _, n in tasks) == 40 and max(n for _, n in tasks) < 40

"""Decoding rules on small hand-written report files.

The files below are made up for the tests: short C/I/D files with the odd
cases the decoder must handle (quoted commas, doubled quotes, ragged rows,
re-opened keys, orphan rows, broken records, zips with decoys).
"""

from __future__ import annotations

import csv
import io
import os
import tempfile
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cidspark.functions.text import split_fields
from cidspark.operators import chunks, decode, quality, reports
from cidspark.operators.report_read import ReportRead
from cidspark.sources.archives import archive_lines, archive_members
from cidspark.sources.lines import lines_from_table, read_text_lines

EDGE = [
    "C,TEST.SYS,DEMO,OPERATOR,PUBLIC,2024/01/02,03:04:05,0000000001,,0000000003",
    "I,PLANT,UNIT,1,ID,NOTE,MW,UPDATED",
    'D,PLANT,UNIT,1,U1,"north, upper",-10.50,"2024/01/01 00:00:00"',
    "D,PLANT,UNIT,1,U2,,7,",
    'D,PLANT,UNIT,1,U3,"say ""hi""",,',
    "I,PLANT,UNIT,2,ID,MW",
    "D,PLANT,UNIT,2,U4,1,EXTRA",
    "I,PLANT,OUTAGE,1,ID",
    'C,"END OF REPORT",9',
]


def lines_df(spark, files: dict[str, list[str]]):
    data = [(path, i + 1, v) for path, lines in files.items() for i, v in enumerate(lines)]
    df = spark.createDataFrame(data, "file_path string, line_no bigint, value string")
    return lines_from_table(df)


def test_edge_file_reports(spark):
    lines = lines_df(spark, {"/x/edge.CSV": EDGE})
    rows = decode.rows(lines, "strict")
    counted = decode.sections_with_counts(lines, rows, "strict")
    layouts = reports.collect_layouts(reports.header_variants(counted))
    unit1 = reports.extract_report(rows, layouts, "PLANT", "UNIT", 1, keep=["line_no"]).orderBy("line_no")
    got = [tuple(r)[1:] for r in unit1.collect()]
    assert got == [
        ("U1", '"north, upper"', "-10.50", '"2024/01/01 00:00:00"'),
        ("U2", "", "7", None),
        ("U3", '"say ""hi"""', None, None),
    ]
    unit2 = reports.extract_report(rows, layouts, "PLANT", "UNIT", 2)
    assert [tuple(r) for r in unit2.collect()] == [("U4", "1")]
    outage = reports.extract_report(rows, layouts, "PLANT", "OUTAGE", 1)
    assert outage.columns == ["ID"] and outage.count() == 0
    with pytest.raises(KeyError, match="known keys"):
        reports.extract_report(rows, layouts, "PLANT", "NOPE", 1)


def test_header_columns_and_publish_time(spark):
    lines = lines_df(spark, {"/x/edge.CSV": EDGE})
    (f,) = decode.files(decode.good_lines(lines, "drop")).collect()
    assert (f.system, f.report_id, f.id1, f.id2, f.id3) == ("TEST.SYS", "DEMO", "0000000001", "", "0000000003")
    assert f.publish_datetime.strftime("%Y/%m/%d %H:%M:%S") == "2024/01/02 03:04:05"


@pytest.mark.parametrize("date,time", [("2024/02/30", "10:00:00"), ("2024/01/01", "24:61:00"), ("2024/1/1", "10:00:00")])
def test_invalid_publish_time_is_null(spark, date, time):
    header = f"C,S,R,F,T,{date},{time},1,2,3"
    lines = lines_df(spark, {"/x/a.CSV": [header]})
    (f,) = decode.files(decode.good_lines(lines, "drop")).collect()
    assert f.publish_datetime is None


def test_orphans_repeated_and_reopened_sections(spark):
    text = [
        "C,S,R,F,T,2024/01/01,00:00:00,1,2,3",
        "D,K,A,1,orphan",
        "I,K,A,1,X,Y",
        "D,K,A,1,a,b",
        "I,K,A,1,X,Y",
        "D,K,A,1,c,d",
        "I,K,A,1,Y,X",
        "D,K,A,1,e,f",
        "D,K,A,1,e,f",
        "X,K,A,1,stray",
        'D,K,A,1,"broken',
        "",
    ]
    lines = lines_df(spark, {"/x/f.CSV": text})
    rows = decode.rows(lines, "drop")
    assert rows.count() == 4
    counted = decode.sections_with_counts(lines, rows, "drop")
    got = {tuple(r.column_headers): r.n_rows for r in counted.collect()}
    assert got == {("X", "Y"): 2, ("Y", "X"): 2}
    layouts = reports.collect_layouts(reports.header_variants(counted))
    rep = reports.extract_report(rows, layouts, "K", "A", 1)
    # Both lists hold two rows; the smaller list as text (X,Y) wins and rows
    # under Y,X are aligned by name.
    assert rep.columns == ["X", "Y"]
    assert sorted(tuple(r) for r in rep.collect()) == [("a", "b"), ("c", "d"), ("f", "e"), ("f", "e")]
    q = {(r.line_no, r.reason) for r in quality.quarantine(lines).collect()}
    assert q == {(2, "orphan"), (10, "unknown_tag"), (11, "unbalanced_quote"), (12, "blank")}
    with pytest.raises(Exception):
        decode.rows(lines, "strict").count()


def test_version_filter_never_mixes_versions(spark):
    text = ["I,K,A,4,X", "D,K,A,4,v4", "I,K,A,5,X,Y", "D,K,A,5,v5,y"]
    rows = decode.rows(lines_df(spark, {"/x/v.CSV": text}), "drop")
    got = rows.where(reports.key_filter("K", "A", 5)).select("datarow").collect()
    assert [r.datarow for r in got] == [["v5", "y"]]


def test_repeated_column_names_get_suffixes(spark):
    assert reports.dedupe_names(["A", "B", "A", "A"]) == ["A", "B", "A_2", "A_3"]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.one_of(st.text(alphabet='ab ,"x', max_size=6), st.just("")),
        min_size=1,
        max_size=6,
    )
)
def test_split_matches_csv_module(spark_for_property, values):
    # Render values as a CSV line with quoting, then split it: quotes stay in
    # the fields, and unquoting each field must give csv's reading back.
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(["D", *values])
    line = buf.getvalue()
    (row,) = spark_for_property.createDataFrame([(line,)], "value string").select(
        split_fields("value").alias("f")
    ).collect()
    expected = next(csv.reader([line]))
    while expected and expected[-1] == "":
        expected.pop()
    unquoted = [f[1:-1].replace('""', '"') if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in row.f]
    assert unquoted == expected
    assert ",".join(row.f) == line.rstrip(",")


@pytest.fixture(scope="module")
def spark_for_property(spark):
    return spark


def _zip_bytes(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_zip_member_rules_and_plain_equivalence(spark):
    body = "\r\n".join(EDGE) + "\r\n"
    archives = spark.createDataFrame(
        [
            ("/a/REP_1.zip", _zip_bytes({"REP_1.CSV": body, "decoy.CSV": "x", "dir/": ""})),
            ("/a/REP_2.zip", _zip_bytes({"other.CSV": body})),
            ("/a/REP_3.zip", b"not a zip at all"),
            ("/a/REP_4.ZIP", _zip_bytes({"REP_4.CSV": body})),
        ],
        "path string, content binary",
    )
    status = {r.path: (r.status, r.member, r.n_skipped) for r in archive_members(archives).collect()}
    assert status == {
        "/a/REP_1.zip": ("read", "REP_1.CSV", 2),
        "/a/REP_2.zip": ("no_member", None, 1),
        "/a/REP_3.zip": ("unreadable", None, None),
        "/a/REP_4.ZIP": ("not_zip", None, None),
    }
    zrows = decode.rows(archive_lines(archives, "drop"), "drop")
    prow = decode.rows(lines_df(spark, {"/a/REP_1.zip": EDGE}), "drop")
    cols = [c for c in decode.SCAN_COLUMNS]
    assert sorted(map(tuple, zrows.select(*cols).collect())) == sorted(map(tuple, prow.select(*cols).collect()))
    with pytest.raises(Exception):
        archive_lines(archives, "strict").count()


def test_text_reader_numbers_lines_and_skips_globbed_directories(spark):
    root = tempfile.mkdtemp(prefix="cid-text-")
    with open(os.path.join(root, "A.CSV"), "w", newline="") as fh:
        fh.write("\r\n".join(EDGE) + "\r\n")
    os.makedirs(os.path.join(root, "backfill.CSV"))
    with open(os.path.join(root, "backfill.CSV", "B.CSV"), "w") as fh:
        fh.write("\n".join(EDGE) + "\n")
    lines = read_text_lines(spark, root + "/*.CSV")
    got = sorted((os.path.basename(r.file_path), r.line_no, r.value) for r in lines.collect())
    assert got == [("A.CSV", i + 1, v) for i, v in enumerate(EDGE)]


@pytest.mark.parametrize("block_lines", [4, 8192])
def test_chunks_are_bounded_and_lossless(spark, monkeypatch, block_lines):
    monkeypatch.setattr(chunks, "BLOCK_LINES", block_lines)
    text = ["C,S,R,F,T,2024/01/01,00:00:00,1,2,3", "I,K,A,1,X"] + [f"D,K,A,1,{i}" for i in range(23)] + ["I,K,B,1,Y"]
    lines = lines_df(spark, {"/x/big.CSV": text, "/x/small.CSV": text})
    read = ReportRead(spark, "drop", lines)
    sizes = spark.createDataFrame([("/x/big.CSV", 5000), ("/x/small.CSV", 10)], "original_filename string, file_size bigint")
    ch = chunks.chunks(read, sizes, max_rows=5, min_split_bytes=1000)
    per = {(r.original_filename, r.report_subtype, r.chunk_no): r.data for r in ch.collect()}
    big = [per[("/x/big.CSV", "A", c)] for c in range(1, 6)]
    assert [len(d) for d in big] == [5, 5, 5, 5, 3]
    assert [x[0] for d in big for x in d] == [str(i) for i in range(23)]
    assert len(per[("/x/small.CSV", "A", 1)]) == 23
    assert per[("/x/big.CSV", "B", 1)] == [] and per[("/x/small.CSV", "B", 1)] == []
    assert chunks.explode_rows(ch).count() == read.rows.count()
    counted = chunks.rows_per_chunk(read, sizes, max_rows=5, min_split_bytes=1000).collect()
    assert {(r.original_filename, r.report_subtype, r.chunk_no): r.n_rows for r in counted} == {k: len(d) for k, d in per.items()}


def test_view_names_are_quoted_and_case_insensitive(spark):
    text = ["I,A-B,C,1,X", "D,A-B,C,1,v"]
    lines = lines_df(spark, {"/x/n.CSV": text})
    out = ReportRead(spark, "drop", lines).register_views().collect()
    assert [(r.view_name, r.n_rows, r.n_columns) for r in out] == [("A-B_C_1", 1, 1)]
    assert spark.sql("SELECT X FROM `a-b_c_1`").collect()[0].X == "v"


def test_results_do_not_depend_on_split_size(spark, sf001):
    from cidspark.plans import scans

    base = scans.scan_csv(spark, sf001).agg(F.count(F.lit(1)), F.sum(F.size("datarow"))).collect()
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
        again = scans.scan_csv(spark, sf001).agg(F.count(F.lit(1)), F.sum(F.size("datarow"))).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert base == again


def test_line_numbers_survive_many_splits(spark):
    # A made-up file large enough to be read by several tasks.
    root = tempfile.mkdtemp(prefix="cid-split-")
    body = ["C,S,R,F,T,2024/01/01,00:00:00,1,2,3", "I,K,A,1,N,PAD"]
    body += [f"D,K,A,1,{i},{'x' * 50}" for i in range(1, 20001)]
    with open(os.path.join(root, "BIG.CSV"), "w", newline="") as fh:
        fh.write("\r\n".join(body) + "\r\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        lines = read_text_lines(spark, os.path.join(root, "BIG.CSV"))
        bad = lines.where(
            (F.col("line_no") > 2) & (F.col("value") != F.concat(F.lit("D,K,A,1,"), (F.col("line_no") - 2).cast("string"), F.lit("," + "x" * 50)))
        ).count()
        assert lines.count() == len(body) and bad == 0
        assert lines.agg(F.min("line_no"), F.max("line_no")).first() == (1, len(body))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_archives_opened_by_path_on_executors(spark):
    from cidspark.sources.archives import list_archives

    root = tempfile.mkdtemp(prefix="cid-zip-")
    body = "\r\n".join(EDGE) + "\r\n"
    with open(os.path.join(root, "REP_9.zip"), "wb") as fh:
        fh.write(_zip_bytes({"REP_9.CSV": body, "notes.txt": "x"}))
    listed = list_archives(spark, os.path.join(root, "*.zip"))
    assert "content" not in listed.columns
    rows = decode.rows(archive_lines(listed, "drop"), "drop")
    assert rows.count() == 4
    assert {r.original_filename for r in rows.collect()} == {os.path.join(root, "REP_9.zip")}


def test_report_files_api_over_storage(spark):
    from cidspark import api

    root = tempfile.mkdtemp(prefix="cid-api-")
    body = "\r\n".join(EDGE) + "\r\n"
    with open(os.path.join(root, "A.CSV"), "w", newline="") as fh:
        fh.write(body)
    with open(os.path.join(root, "B.zip"), "wb") as fh:
        fh.write(_zip_bytes({"B.CSV": body}))
    files = api.ReportFiles(spark, plain=os.path.join(root, "*.CSV"), archives=os.path.join(root, "*.zip"))
    assert files.rows.count() == 8
    assert files.where(files=F.col("report_id") == "NOPE").rows.count() == 0
    unit1 = api.get_report(files, "PLANT", "UNIT", 1)
    assert unit1.columns == ["ID", "NOTE", "MW", "UPDATED"] and unit1.count() == 6
    views = {r.view_name: (r.n_rows, r.n_columns) for r in api.register_all_reports(files).collect()}
    assert views == {"PLANT_UNIT_1": (6, 4), "PLANT_UNIT_2": (2, 2), "PLANT_OUTAGE_1": (0, 1)}
    assert spark.sql("SELECT count(*) AS n FROM plant_unit_1").first().n == 6
    ch = files.chunks(max_rows=2, min_split_bytes=1)
    assert ch.select(F.sum(F.size("data"))).first()[0] == 8
    assert {r.n_files for r in api.list_reports(files).collect()} == {2}

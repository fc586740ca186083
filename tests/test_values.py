"""Values and damaged input that once were read wrongly. The archives here are damaged on purpose."""

import io
import zipfile

import pytest

from cidspark.functions.text import to_long
from cidspark.operators.typed import ColumnSpec, typed_columns
from cidspark.sources.archives import archive_lines


def archive(lines, damage=None):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED if damage == "checksum" else zipfile.ZIP_DEFLATED) as z:
        z.writestr("a.CSV", "\r\n".join(lines))
    data = bytearray(out.getvalue())
    if damage:
        data[len(data) // 2] ^= 0xFF
    return bytes(data)


@pytest.mark.parametrize("damage", ["checksum", "stream"])
def test_a_damaged_member_gives_no_line(spark, damage):
    lines = [f"D,A,B,1,{k * 7919}" for k in range(40000)]
    df = spark.createDataFrame([("/in/a.zip", bytearray(archive(lines, damage)))], "path string, content binary")
    rows = archive_lines(df, mode="drop").collect()
    assert [(r.value, r.zip_error) for r in rows] == [(None, "unreadable")]


def test_storage_errors_are_not_damaged_archives(spark):
    df = spark.createDataFrame([("/no/such/folder/a.zip",)], "path string")
    with pytest.raises(Exception, match="No such file"):
        archive_lines(df, mode="drop").collect()


def test_empty_text_is_null_and_padded_numbers_keep_their_value(spark):
    df = spark.createDataFrame([('""', "0" * 25 + "42"), ("", "9" * 25), ('" x "', None)], "FLAG string, N string")
    specs = [ColumnSpec("FLAG", 1, "VARCHAR(1)", False)]
    assert [r.flag for r in typed_columns(df.select("FLAG"), specs).collect()] == [None, None, "x"]
    assert [r[0] for r in df.select(to_long("N")).collect()] == [42, None, None]

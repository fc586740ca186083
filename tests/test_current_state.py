"""Current-state merges: order of preference, idempotent reruns, batch merges."""

from __future__ import annotations

import datetime as dt
import tempfile

from cidspark.operators import current


def _rows(spark, data):
    return spark.createDataFrame(
        data,
        "K string, V string, publish_datetime timestamp, id1 string, line_no bigint, original_filename string",
    )


T1 = dt.datetime(2024, 1, 1, 0, 0)
T2 = dt.datetime(2024, 1, 2, 0, 0)


def test_latest_file_wins_and_null_keys_drop(spark):
    df = _rows(
        spark,
        [
            ("a", "old", T1, "9", 5, "f1"),
            ("a", "new", T2, "1", 2, "f2"),
            ("b", "x", None, "5", 3, "f3"),
            ("b", "y", T1, "1", 1, "f4"),
            ("c", "p", T1, "2", 1, "f5"),
            ("c", "q", T1, "3", 1, "f6"),
            ("d", "s", T1, "1", 1, "f7"),
            ("d", "t", T1, "1", 9, "f7"),
            (None, "z", T2, "1", 1, "f8"),
        ],
    )
    got = {r.K: r.V for r in current.current_rows(df, ["K"]).collect()}
    assert got == {"a": "new", "b": "y", "c": "q", "d": "t"}


def test_merge_in_batches_equals_one_merge_and_reruns_are_stable(spark):
    first = _rows(spark, [("a", "1", T1, "1", 1, "f1"), ("b", "1", T1, "1", 2, "f1")])
    second = _rows(spark, [("a", "2", T2, "1", 1, "f2"), ("c", "2", T2, "1", 2, "f2")])
    split = tempfile.mkdtemp(prefix="cid-merge-")
    current.merge_current(spark, first, split, ["K"])
    merged = current.merge_current(spark, second, split, ["K"])
    again = current.merge_current(spark, second, split, ["K"])
    once = current.current_rows(first.unionByName(second), ["K"])
    cols = ["K", "V"]
    assert sorted(map(tuple, merged.select(*cols).collect())) == sorted(map(tuple, once.select(*cols).collect()))
    assert sorted(map(tuple, again.select(*cols).collect())) == sorted(map(tuple, merged.select(*cols).collect()))
    assert current.latest_version(spark, split) == 3

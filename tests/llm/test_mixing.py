"""The mix against plain loops over small tables."""

import random

import pytest
from pyspark.sql import functions as F

from cidspark.llm import mixing


def plain_targets(sizes, share=1.5, most=2):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if level * weight[s] > most * sizes[s]}
        for s in above or open_:
            target[s] = most * sizes[s] if above else level * weight[s]
            left -= target[s]
        open_ -= above or open_
    return target


@pytest.mark.parametrize("seed", range(1))
def test_mix_meets_its_targets(spark, seed):
    random.seed(seed)
    names = ["b", "a", None, "Z", "é", "tiny", "empty"]
    rows = [(k, "w " * random.choice([0, 1, 30, 400]), s) for k, s in enumerate(random.choices(names[:4], [9, 1, 2, 2], k=300) + ["é"] * 9)]
    rows += [(900, "one two", "tiny"), (901, None, "empty"), (902, "", "empty"), rows[0], (None, "no id", "a"), (903, "long " * 50000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    got = mixing.mix_documents(docs).collect()
    assert len(got) == len(rows)
    sizes, taken, target = {}, {}, {}
    for r in got:
        assert 0 <= r.taken <= 2 * r["size"] and r.taken == sum(p.words for p in r.pieces)
        assert all(0 <= p.from_word <= r["size"] - p.words for p in r.pieces)
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert target == pytest.approx(plain_targets(sizes))
    assert all(r.source_size == sizes[r.source] for r in got)
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_documents(docs.repartition(5)).collect()))


def test_pieces_in_slot_order_hold_the_shares_of_sources(spark):
    rows = [(k, "w " * 5000, "ab"[k % 2]) for k in range(80)]
    got = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    pieces = sorted((p.slot, r.source, p.words) for r in got for p in r.pieces)
    share = {s: next(r.target for r in got if r.source == s) / 600_000 for s in "ab"}
    for at in range(0, len(pieces) - 100, 50):
        part = pieces[at : at + 100]
        assert sum(n for _, s, n in part if s == "a") / sum(n for _, _, n in part) == pytest.approx(share["a"], abs=0.08)


def test_any_stretch_of_the_schedule_holds_the_shares(spark):
    targets = spark.createDataFrame([(1, 6000.0), (2, 3000.0), (3, 1000.0), (4, 0.0)], "place int, target double")
    slots = [r.place for r in mixing.schedule(targets, 10).orderBy("slot").collect()]
    for at in range(0, 900, 100):
        part = slots[at : at + 100]
        assert abs(part.count(1) - 60) <= 3 and abs(part.count(2) - 30) <= 3 and 4 not in part


def test_empty_table(spark):
    assert mixing.mix_documents(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []

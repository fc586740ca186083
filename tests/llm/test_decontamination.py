"""Piece search and bit-parallel distance against a plain edit distance."""

import random

from cidspark.llm import decontamination as dc

ITEM = "which river runs through the old town and why does it bend so sharply there"


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (word != other)))
        row = new
    return min(row)


def test_distance_equals_plain_table():
    random.seed(5)
    for _ in range(300):
        item = random.choices(range(4), k=random.randint(1, 70))
        text = random.choices(range(4), k=random.randint(0, 90))
        assert dc.closest(item, text)[0] == plain_distance(item, text)


def test_pieces_cover_the_item():
    for m in range(1, 60):
        for k in range(m):
            parts = dc.pieces(m, k)
            assert len(parts) == k + 1 and sum(n for _, n in parts) == m and min(n for _, n in parts) > 0


def found(spark, docs, items):
    rows = dc.with_leaks(
        spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
        spark.createDataFrame(items, "item_id long, text string, doc_id int"),
    ).collect()
    return {r.doc_id: [(x.item_id, x.distance) for x in r.leaks] for r in rows}


def test_edited_copies_are_found(spark):
    w = ITEM.split()
    swapped = " ".join("X" if k in (2, 9) else x for k, x in enumerate(w))
    broken = " ".join("X" if k % 3 == 0 else x for k, x in enumerate(w))
    docs = [
        (1, f"before {ITEM} after", "a"), (2, f"Well, {ITEM.upper()}?", None), (3, swapped, None),
        (4, " ".join(w[:5] + w[6:]), None), (5, broken, None), (6, None, None), (7, "", None),
        (8, " ".join(w[:8]), None), (9, "pad " * 30000 + ITEM, None), (9, ITEM + " " + ITEM, None),
    ]
    got = found(spark, docs, [(7, ITEM, 1), (7, ITEM, 2), (8, "the old", 1), (9, None, 1)])
    assert got == {1: [(7, 0)], 2: [(7, 0)], 3: [(7, 2)], 4: [(7, 1)], 5: [], 6: [], 7: [], 8: [], 9: [(7, 0)]}


def test_short_items_are_found_as_they_are(spark):
    docs = [(1, "So, who wrote this book?", None), (2, "who wrote this long book", None), (3, "in the end", None)]
    assert found(spark, docs, [(1, "who wrote this book", 0), (2, "In the end!", 0), (3, "the end", 0)]) == {1: [(1, 0)], 2: [], 3: [(2, 0)]}


def test_text_split_over_two_documents_is_no_leak(spark):
    w = ITEM.split()
    assert found(spark, [(1, " ".join(w[:8]), None), (2, " ".join(w[8:]), None)], [(1, ITEM, 0)]) == {1: [], 2: []}


def test_empty_tables_and_blocks(spark, monkeypatch):
    assert found(spark, [(1, ITEM, None)], []) == {1: []}
    assert found(spark, [], [(1, ITEM, 0)]) == {}
    monkeypatch.setattr(dc, "BLOCK_BYTES", 40)
    items = [(k, f"{ITEM} number {k} of them all", 0) for k in range(5)]
    assert {k for k, d in found(spark, [(1, items[3][1], None)], items)[1] if d == 0} == {3}


def test_clean_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, ITEM, "a"), (2, "fine", "b"), (3, None, "c")], "doc_id long, text string, leaks string")
    kept = dc.clean_documents(docs, spark.createDataFrame([(1, ITEM)], "item_id long, text string"))
    assert kept.columns == ["doc_id", "text", "leaks"]
    assert sorted((r.doc_id, r.leaks) for r in kept.collect()) == [(2, "b"), (3, "c")]

"""Fill-in-the-middle outputs against string slicing, and back."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from cidspark.llm import fill_middle as fim

TEXTS = [None, "", "one line", "a\nb\n", "\n\n\n", "é\nЖ𝛼\nno end", "holds <S> itself\n", "x\r\ny", "long " * 50_000 + "\nend"]


def sliced(doc_id, text: str) -> tuple:
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    name = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(name[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or "<S>" in text:
        return len(units), "plain", None, None, text
    low, high = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if draws[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_and_round_trip(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS * 4)] + [(None, "a\nb", "x"), (0, "a\nb", "x"), (0, "a\nb", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    made = fim.middle_examples(docs).withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    want = sorted((str(i), text or "", *sliced(i, text or "")) for i, text, _ in rows)
    assert sorted((str(r.doc_id), r.back, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in made) == want
    assert all(r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest() for r in made)
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_shares_and_empty_tables(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    assert {r.form for r in fim.middle_examples(docs, transformed=0).collect()} == {"plain"}
    assert {r.form for r in fim.middle_examples(docs, suffix_first=0).collect()} == {"psm"}
    assert fim.middle_examples(docs.limit(0)).collect() == []


def test_cut_splits_the_piece_across_the_place():
    pieces = [(0, 0, 4), (1, 3, 3)]
    assert fim.cut(pieces, 4) == ([(0, 0, 4)], [(1, 3, 3)])
    assert fim.cut(pieces, 5) == ([(0, 0, 4), (1, 3, 1)], [(1, 4, 2)])
    assert fim.cut(pieces, 0) == ([], pieces)

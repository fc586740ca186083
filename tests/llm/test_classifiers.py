"""Held-out accuracy of the text classifiers on small made-up corpora, and their odd rows."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cidspark.llm import language, quality, toxicity, training

SYLLABLES = {"a": "the and ing ion ent her for", "b": "der und sch ich ein ung für", "c": "que les ment ou eau tion é"}
ODD = [(9001, None), (9002, ""), (9003, "  "), (9004, "123 !"), (None, "some text"), (9005, "x" * 30000)]


def prose(lang="a", n=60):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(random.choices(parts, k=random.randint(1, 3))) for _ in range(n))


def accuracy(rows, truth):
    held = [r for r in rows if r.held_out and r.doc_id in truth]
    assert len(held) > 20
    return sum(truth[r.doc_id] == (r.lang_pred if hasattr(r, "lang_pred") else r.predicted) for r in held) / len(held)


def test_language(spark):
    random.seed(1)
    langs = {k: random.choice("abc") for k in range(300)}
    rows = [(k, prose(x), x, 0) for k, x in langs.items()] + [(*r, None, 0) for r in ODD]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = language.with_language(df).collect()
    assert len(got) == len(rows) and accuracy(got, langs) > 0.95
    assert all(r.lang_pred == "und" and r.score == 0 for r in got if r.doc_id in (9001, 9002, 9003, 9004))
    assert [r.lang_pred for r in language.with_language(df.where("lang is null")).collect()] == ["und"] * len(ODD)
    assert language.with_language(df.limit(0)).collect() == []


def test_rare_language_is_learned(spark):
    random.seed(3)
    rows = [(k, prose("ab"[k % 2], 20), "ab"[k % 2]) for k in range(3000)] + [(k, prose("c", 20) * (200 if k % 2 else 1), "c") for k in range(3000, 3012)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language(df, rows=200)
    assert model.languages == ["a", "b", "c"]
    random.seed(4)
    assert [r["lang_pred"] for r in model.predict(pa.array([prose(x) for x in "abc" * 5])).to_pylist()] == list("abc" * 5)
    seen = language.sample_languages(df, 200, 100).collect()
    assert sum(r.value == "c" for r in seen) == 12 and len(seen) < 350 and max(len(r.text) for r in seen) == 100
    assert language.fair_share([5, 1000, 10], 100) == 85 and language.fair_share([1, 2], 100) == 2 and language.fair_share([9] * 9, 3) == 1


@pytest.mark.parametrize("kind", ["quality", "toxicity"])
def test_labelled_classifiers(spark, kind):
    random.seed(2)
    truth, rows = {}, []
    for k in range(500):
        text, truth[k] = prose(), int(random.random() < (0.8 if kind == "quality" else 0.3))
        if kind == "quality" and not truth[k]:
            text = random.choice([text.upper().replace(" ", "!! "), "spam " * 50, text.replace(" ", " | ")])
        if kind == "toxicity" and truth[k]:
            text = text.replace(" ", " zorgwit ", 3) + " zorgling"
        rows.append((k, text, 1))
    docs = spark.createDataFrame(rows + [(*r, 1) for r in ODD], "doc_id long, text string, predicted int")
    labels = spark.createDataFrame([(k, v, v) for k, v in truth.items()] + [(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    score, keep = (quality.with_quality, quality.good_documents) if kind == "quality" else (toxicity.with_toxicity, toxicity.civil_documents)
    got = score(docs, labels).collect()
    assert len(got) == len(rows) + len(ODD) and accuracy(got, truth) > 0.95 and all(0 <= r.score <= 1 for r in got)
    kept = keep(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(r.predicted == (kind == "quality") for r in got)
    assert {r.score for r in score(docs, labels.limit(0)).collect()} == {0.5 if kind == "quality" else 0.0}
    assert score(docs.limit(0), labels).collect() == [] == keep(docs.limit(0), labels).collect()
    with pytest.raises(ValueError, match="can't be learned"):
        keep(docs, labels.limit(0))


def test_samples_are_drawn_among_texts_and_hold_long_ones(spark):
    docs = spark.createDataFrame([(k, "w " * (10 if k < 3 else 100 * k)) for k in range(9)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(5000)], "doc_id long, value int")
    named = training.labelled(docs, labels)
    assert named.count() == 9

    def lengths(rows: int, chars: int, least: int = 0) -> list[int]:
        return sorted(len(r.text) for r in training.sample_texts(docs, named.where(F.col("doc_id") >= least), rows, chars).collect())

    assert lengths(3, 50) == [20, 20, 20] and lengths(9, 1000) == [20, 20, 20, 600, 800, 1000, 1200, 1400, 1600]
    assert lengths(9, 200) == [20, 20, 20, 600, 800] and lengths(9, 10, 5) == [90]

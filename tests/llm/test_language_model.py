"""Elias-Fano codes, base scores and model scores against plain Python."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cidspark.llm import language_model as lm


def test_elias_fano_successor():
    rng = np.random.default_rng(0)
    for n, top in ((0, 1), (1, 5), (50, 60), (3000, 1 << 40)):
        values = np.sort(rng.integers(0, top, n, dtype=np.uint64))
        code = lm.EliasFano(values)
        assert (code.values() == values).all()
        wanted = np.concatenate([values, rng.integers(0, top, 200, dtype=np.uint64)])
        wanted = wanted[wanted <= values.max(initial=0)]
        assert (code.successor(wanted) == np.searchsorted(values, wanted)).all()


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_scores(spark, monkeypatch):
    random.seed(3)
    monkeypatch.setattr(lm, "CHUNK_WORDS", 300)
    common = "the cat sat on the mat and then it ran off to see the dog".split()
    rows = [(k, " ".join(random.choices(common, k=random.randint(1, 9)) if k % 2 else common)) for k in range(300)]
    rows += [(900, None), (901, ""), (902, "Never SEEN before\nthe cat"), (None, "the cat"), (903, "the cat " * 20000), rows[0]]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double").repartition(3)
    got = lm.score_texts(docs).collect()
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in rows}
    counts = Counter(t for i, x in rows if not held[i] for t in tokens(x))
    n, v = sum(counts.values()), len(counts)
    base = lambda t: math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1)))
    expected = sorted((i or -1, held[i], len(tokens(x)), sum(counts[t] > 0 for t in tokens(x)), n, round(sum(map(base, tokens(x))), 5)) for i, x in rows)
    assert sorted((r.doc_id or -1, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in got) == expected
    assert all(r.score <= 0 for r in got)
    regular = [r for r in got if r.held_out and r.doc_id % 2 == 0 and r.doc_id < 300]
    assert regular and all(r.score > r.base_score for r in regular)


def test_followers_of_a_word_sum_to_one():
    contexts = np.array([5, 9], np.uint64)
    trie = lm.Trie(contexts, np.array([6, 0]), np.array([0, 0, 0]), np.array([1, 2, 7], np.uint32), np.array([3, 2, 1]))
    found = lm.decoded(trie.probabilities(np.zeros(4, np.int64), np.array([1, 2, 7, 3], np.uint32)))
    assert found[3] == 0 and found.sum() + lm.decoded(trie.rest)[0] == pytest.approx(1, abs=0.001) and lm.decoded(trie.rest)[1] == 1


def test_rare_followers_of_a_frequent_word_keep_their_probability():
    p = np.array([1e-9, 3e-15, 0.5, 0.0])
    assert lm.decoded(lm.coded(p)) == pytest.approx(p, rel=4e-4)


def test_scores_do_not_depend_on_the_number_of_shards(spark, monkeypatch):
    random.seed(6)
    names = [f"w{k}" for k in range(60)]
    rows = [(k, " ".join(random.choices(names, [1 / (n + 1) for n in range(60)], k=12))) for k in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    few = {r.doc_id: r.score for r in lm.score_texts(docs).collect()}
    monkeypatch.setattr(lm, "SHARD_WORDS", 40)
    many = {r.doc_id: r.score for r in lm.score_texts(docs).collect()}
    assert len(few) == 150 and many == pytest.approx(few, abs=0.01)


def test_empty_table(spark):
    assert lm.score_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []

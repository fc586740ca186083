"""Word splitting and hashing against plain Python on small texts."""

import re

import numpy as np
import pyarrow as pa

from cidspark.llm import words

TEXTS = ["Ab  cd\tab\n", None, "", "x", "x", " é ß,é ", "ends", "starts here", "a" * 5000 + " b", "\x1f nb sp"]


def split(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_hashes_agree_with_words():
    hashes, bounds = words.word_hashes(pa.array(TEXTS))
    expected = [split(t) for t in TEXTS]
    assert list(np.diff(bounds)) == [len(w) for w in expected]
    flat = [w for ws in expected for w in ws]
    assert len(set(hashes.tolist())) == len(set(flat))
    assert len(set(zip(hashes.tolist(), flat))) == len(set(flat))


def test_spans_longer_than_one_pass(monkeypatch):
    whole = words.word_hashes(pa.array(TEXTS))[0]
    monkeypatch.setattr(words, "SPAN", 7)
    assert (words.word_hashes(pa.array(TEXTS))[0] == whole).all()


def test_slices_keep_every_row():
    batch = pa.record_batch({"text": pa.array(TEXTS), "n": list(range(len(TEXTS)))})
    parts = list(words.slices(iter([batch]), "text", 6))
    assert [n for p in parts for n in p.column("n").to_pylist()] == list(range(len(TEXTS)))
    sliced = np.concatenate([words.word_hashes(p.column("text"))[0] for p in parts])
    assert (sliced == words.word_hashes(batch.column("text"))[0]).all()


def test_grams():
    h = words.word_hashes(pa.array(["a b c a b c"]))[0]
    g = words.gram_hashes(h, 3)
    assert len(g) == 4 and g[0] == g[3] and len(set(g.tolist())) == 3
    assert len(words.gram_hashes(h, 7)) == 0

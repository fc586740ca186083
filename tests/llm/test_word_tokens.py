"""Token ids and decoded texts against the tokenizer run on whole texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from cidspark.llm import word_tokens

TEXTS = [
    None, "", " \t\n", "It's 2024, don't!", "ÉCOLE Straße ΣΑΣ İstanbul", "é ́x", "a b c\u0085d",
    "<|endoftext|>x<|startoftext|> y <|ENDOFTEXT|>", "日本語 テスト 🙂👍🏽", "".join(map(chr, range(1, 128))), "a\x1cb\x1fc", "word" * 3000, "the the cat " * 9,
    "('s) x's.'s \"dog's\"; 'tis a=\u0338b 1\u0301 2's <b>'ll|'re", "=\u0338 <\u0338 a\u0301. e\u0301'd",
]


@pytest.fixture
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], word_tokens.TOKENIZER_FILE)


def expected(path: str, rows: list[tuple]) -> list[tuple]:
    model = Tokenizer.from_file(path)
    ids = [model.encode(text or "", add_special_tokens=False).ids for _, text, *_ in rows]
    return sorted((str(r[0]), i, model.decode(i, skip_special_tokens=False)) for r, i in zip(rows, ids, strict=True))


@pytest.mark.parametrize("block_bytes", [1, 60, 1 << 22])
def test_equals_the_tokenizer(spark, path, monkeypatch, block_bytes):
    monkeypatch.setattr(word_tokens, "BLOCK_BYTES", block_bytes)
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(None, "no id", "x"), (3, TEXTS[3], "x"), (3, TEXTS[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    got = word_tokens.encoded_documents(docs, path).collect()
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in got) == expected(path, rows)
    assert all(r.n_tokens == len(r.ids) // 4 for r in got)


def test_tables_without_words(spark, path):
    docs = spark.createDataFrame([("a", ""), ("b", None)], "doc_id string, text string")
    assert sorted(map(tuple, word_tokens.encoded_documents(docs, path).collect())) == [("a", 0, b"", ""), ("b", 0, b"", "")]
    assert word_tokens.encoded_documents(docs.limit(0), path).collect() == []


def test_packed_numbers_come_back():
    numbers = np.array([0, 1, 255, 256, 70_000, 2**32 - 1], np.uint32)
    assert word_tokens.unpacked(word_tokens.packed(numbers), len(numbers)).tolist() == numbers.tolist()

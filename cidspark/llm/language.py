"""Language of texts by sparse logistic regression on character n-grams.

A text is its TF-IDF vector of character 1- to 3-grams, hashed into buckets.
The weights are learned with the follow-the-regularised-leader rule, whose L1
penalty leaves most of them at exactly zero, and a temperature fitted on texts
kept aside turns scores into honest probabilities.  Document frequencies count
all documents of the training folds; the weights come from a bounded sample, in
which rare languages have as many texts as frequent ones, as far as they have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cidspark.llm import words
from cidspark.llm.training import fit_in_task, fold

BUCKETS = 1 << 13
SLICE_BYTES, SLICE_ROWS = 1 << 18, 512  # counts of one row take 64 KB
SAMPLE_ROWS, SAMPLE_CHARS = 6000, 20000
UNKNOWN = "und"


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed character n-grams, a few rows of texts at a time; all zero for texts without a letter."""
    for part in words.slices(iter([pa.record_batch([texts], ["text"])]), "text", SLICE_BYTES, SLICE_ROWS):
        rows = [(t or "").replace("\0", " ").lower() for t in part.column("text").to_pylist()]
        code = np.frombuffer(("\0".join(rows) + "\0\0\0").encode("utf-32-le", "replace"), np.uint32)
        row = np.cumsum(code == 0) - (code == 0)
        code = np.where(code <= 32, 32, code).astype(np.uint32) * np.where(code == 0, 0, 1).astype(np.uint32)
        counts, gram, inside = np.zeros(len(rows) * BUCKETS), np.zeros(len(code), np.uint32), np.ones(len(code), bool)
        for n in range(3):
            last = np.roll(code, -n)
            inside &= last > 0
            gram = (gram + last + np.uint32(n + 1)) * np.uint32(0x9E3779B1)
            bucket = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(32 - 13)
            counts += np.bincount(row[inside] * BUCKETS + bucket[inside], minlength=len(counts))
        letters = np.array([any(map(str.isalpha, r)) for r in rows])
        yield counts.reshape(len(rows), BUCKETS) * letters[:, None]


class LanguageModel:
    """Weights for each bucket and language; fit with :meth:`fit`, then call :meth:`probabilities`."""

    def __init__(self, languages: list[str], idf: np.ndarray) -> None:
        self.languages, self.idf, self.temperature = languages, idf.astype(np.float32), 1.0
        self.weights = np.zeros((BUCKETS, len(languages)), np.float32)

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        x = counts.astype(np.float32) * self.idf
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def softmax(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.weights / self.temperature
        p = np.exp(z - z.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    def fit(self, texts: list[str], targets: list[str], l1: float = 0.02, l2: float = 0.01, rate: float = 2.0) -> None:
        """Three passes of FTRL-Proximal; every tenth text of a language is kept aside for the temperature."""
        x = np.concatenate([self.vectors(c) for c in gram_counts(pa.array(texts, pa.string()))])
        y = np.array([self.languages.index(t) for t in targets])
        aside = np.zeros(len(y), bool)
        for k in range(len(self.languages)):
            aside[np.flatnonzero(y == k)[9::10]] = True
        z, n = np.zeros(self.weights.shape), np.zeros(self.weights.shape)
        own = np.flatnonzero(~aside)
        for _ in range(3):
            for at in range(0, len(own), 32):
                rows = own[at : at + 32]
                error = self.softmax(x[rows])
                error[np.arange(len(rows)), y[rows]] -= 1
                g = x[rows].T @ error
                z += g - (np.sqrt(n + g * g) - np.sqrt(n)) / rate * self.weights
                n += g * g
                self.weights = np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2)).astype(np.float32)
        if aside.any():
            losses = {}
            for self.temperature in np.geomspace(0.05, 5, 40):
                losses[self.temperature] = -np.log(self.softmax(x[aside])[np.arange(aside.sum()), y[aside]] + 1e-9).mean()
            self.temperature = min(losses, key=losses.get)

    def predict(self, texts: pa.Array) -> pa.Array:
        out = []
        for counts in gram_counts(texts):
            p, known = self.softmax(self.vectors(counts)), counts.any(axis=1)
            for best, top, ok in zip(p.argmax(axis=1), p.max(axis=1), known, strict=True):
                out.append({"lang_pred": self.languages[best] if ok else UNKNOWN, "score": float(top) if ok else 0.0})
        return pa.array(out, pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]))


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and of texts that hold each bucket, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = 0, np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for counts in gram_counts(batch.column(0)):
                rows += len(counts)
                held += (counts > 0).sum(axis=0)
        yield pa.record_batch([np.arange(-1, BUCKETS), np.concatenate([[rows], held])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    held = np.zeros(BUCKETS + 1, np.int64)
    for r in found:
        held[r.bucket] = r.n
    return int(held[-1]), held[:-1]


def fair_share(counts: list[int], rows: int) -> int:
    """The most texts that each language can give, if it has them, for ``rows`` texts in all; at least one."""
    for k, n in enumerate(sorted(counts)):
        share = rows // (len(counts) - k)
        if n > share:
            return max(1, share)
        rows -= n
    return max(counts, default=1)


def sample_languages(seen: DataFrame, rows: int, chars: int) -> DataFrame:
    """About ``rows`` rows of ``text`` and ``value``, dealt evenly over the languages; long texts give their first ``chars`` characters.

    A hash of the id draws the texts of each language, so none passes through one
    task.  The margin of 20 rows makes sure that no language is missed.
    """
    counts = seen.groupBy("lang").count().collect()
    share = fair_share([r["count"] for r in counts], rows)
    parts = [(r.lang, 1.0 if r["count"] <= share else (share + 20) / r["count"]) for r in counts]
    drawn = F.broadcast(seen.sparkSession.createDataFrame(parts, "lang string, part double"))
    place = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 40)) / float(1 << 40)
    return seen.join(drawn, "lang").where(place < F.col("part")).select(F.substring("text", 1, chars).alias("text"), F.col("lang").alias("value")).repartition(1)


def fit_language(docs: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> LanguageModel | None:
    """A model from the training folds; None if they hold no text with a language."""
    seen = docs.where((fold(4) != 2) & F.col("lang").isNotNull() & (F.length("text") > 0))
    sample = sample_languages(seen, rows, chars)
    n, held = document_frequencies(seen)

    def fit(texts: list[str], langs: list[str]) -> LanguageModel:
        model = LanguageModel(sorted(set(langs)), np.log((1 + n) / (1 + held)) + 1)
        model.fit(texts, langs)
        return model

    return fit_in_task(sample, LanguageModel, fit)


def with_language(docs: DataFrame) -> DataFrame:
    """``docs`` with ``held_out``, ``lang_pred`` and ``score``, the probability of that language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; columns of the new names are replaced.
    Learns from three of four folds.  Texts that are NULL or have no letter are
    ``und`` with score 0, and so is every text if there is nothing to learn from.
    """
    model = fit_language(docs)

    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    predict.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = F.arrow_udf(predict, "struct<lang_pred:string,score:double>")("text") if model else unknown
    kept = [c for c in docs.columns if c not in ("held_out", "lang_pred", "score")]
    scored = docs.select(*kept, F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), found.alias("_found"))
    return scored.select(*kept, "held_out", "_found.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return with_language(docs).drop("text", "lang")

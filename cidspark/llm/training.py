"""Bounded training samples, folds and a small optimiser, shared by the text classifiers."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """A fixed fold of each document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id``, ``value`` and the number of ``chars`` of the documents that ``wanted`` gives a value."""
    texts = docs.select("doc_id", F.length("text").alias("chars"))
    return texts.join(wanted.where("doc_id is not null and value is not null"), "doc_id")


def sample_texts(docs: DataFrame, named: DataFrame, rows: int, chars: int) -> DataFrame:
    """At most ``rows`` rows of ``text`` and ``value`` for the documents in ``named``.

    ``named`` has ``doc_id``, ``value`` and the text's length, ``chars``.  Texts of up to ``chars``
    characters come first, in an order that depends on the ids only.  Longer ones
    fill the places left, whole and the shortest first, while all texts together
    have no more than ``rows * chars`` characters; a first text beyond that is cut there.
    So the sample is bounded at any size of the corpus, and empty only if no text is named.
    """
    long = F.greatest("chars", F.lit(chars))
    order = [long, F.xxhash64("doc_id", F.lit(3)), F.col("doc_id"), F.col("value")]
    picked = named.where("chars > 0").orderBy(*order).limit(rows)
    before = F.sum("chars").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - F.col("chars")
    room = rows * chars
    fits = (F.col("before") == 0) | (F.col("before") + F.col("chars") <= room)
    picked = picked.withColumn("before", before).where(fits).select("doc_id", "value", "chars").distinct()
    texts = docs.select("doc_id", "text", F.length("text").alias("chars")).join(F.broadcast(picked), ["doc_id", "chars"])
    return texts.select("doc_id", F.substring("text", 1, room).alias("text"), "value").orderBy(F.xxhash64("doc_id"), "doc_id", "text", "value").limit(rows).select("text", "value")


def fit_in_task[T](sample: DataFrame, kind: type[T], fit: Callable[[list[str], list], T | None]) -> T | None:
    """The model of class ``kind`` that ``fit`` makes of a bounded sample's texts and values; None for an empty sample.

    Training runs in one task, so its memory and time are an executor's and not
    the driver's, and a lost executor only means that it runs again.  Rows are
    ordered by a hash of their text first, which makes every run give the same model.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        rows.sort(key=lambda row: (zlib.crc32(row[0].encode()), *row))
        model = fit(*map(list, zip(*rows, strict=True))) if rows else None
        yield pa.record_batch([pa.array([pickle.dumps(model and vars(model))], pa.binary())], ["model"])

    found = sample.coalesce(1).mapInArrow(train, "model binary").collect()
    state = pickle.loads(found[0].model) if found else None
    if state is None:
        return None
    model = kind.__new__(kind)
    vars(model).update(state)
    return model


def score_column(text: Column, score) -> Column:
    """``score``, a function of an Arrow text column that gives an array of doubles, as a column."""

    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(np.asarray(score(texts), np.float64))

    scored.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(scored, "double")(text)


class Adam:
    """Adam updates for a dictionary of weight arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float) -> None:
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.weights[k] -= (scale * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(self.weights[k].dtype)

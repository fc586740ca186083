"""Text quality from good examples and unlabelled text only.

A small network is trained on trusted good texts and a sample of unlabelled
text, without any bad examples.  The loss is the non-negative risk of positive-
unlabelled learning: the risk of calling unlabelled text good is corrected for
the share of good texts in it, and never allowed to fall below zero, which keeps
the network from overfitting.  That share (the class prior) is estimated from
the samples themselves.

Texts are described by how often each kind of character occurs and how much
their words repeat, counted over the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cidspark.llm import words
from cidspark.llm.training import Adam, fit_in_task, fold, labelled, sample_texts, score_column

SAMPLE_ROWS, SAMPLE_CHARS = 6000, 20000
THRESHOLD = 0.7


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of bytes, of repeated words and word pairs, mean word length, length."""
    out = []
    for part in words.slices(iter([pa.record_batch([texts], ["text"])]), "text"):
        column = part.column("text")
        data, offsets = words.text_bytes(column)
        hashes, bounds = words.word_hashes(column)
        n = len(column)
        of_byte = np.repeat(np.arange(n), np.diff(offsets))
        shares = np.bincount(of_byte * 128 + np.minimum(data, 127), minlength=n * 128).reshape(n, 128)
        chars, count = np.maximum(np.diff(offsets), 1), np.diff(bounds)
        of_word = np.repeat(np.arange(n), count)
        pair = hashes * np.uint64(words.GRAM_BASE) + np.roll(hashes, -1)
        next_same = (np.roll(hashes, -1) == hashes) & (np.roll(of_word, -1) == of_word)
        extra = []
        for keys in (hashes, pair):
            kinds = np.unique(words.mix(keys + of_word.astype(np.uint64) * np.uint64(words.BASE)), return_index=True)[1]
            extra.append(np.bincount(of_word[kinds], minlength=n) / np.maximum(count, 1))
        extra += [np.bincount(of_word, next_same, n) / np.maximum(count, 1), chars / (10 * (count + 1)), np.log(chars) / 10]
        out.append(np.concatenate([np.log1p(200 * shares / chars[:, None]), np.stack(extra, 1)], axis=1))
    return np.concatenate(out) if out else np.zeros((0, 133))


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from the scores of both samples.

    Above any score, unlabelled text holds at least the good texts' share of it.
    The smallest such ratio, with a margin for the sample size, bounds the prior.
    It is lowered by one standard error, as a prior that is too high lets bad texts pass.
    """
    cuts = np.quantile(good, np.linspace(0.02, 0.8, 40))
    above_good = (good[:, None] >= cuts).mean(axis=0)
    above_all = (unlabelled[:, None] >= cuts).mean(axis=0)
    margin = np.sqrt(1 / len(good)) + np.sqrt(1 / len(unlabelled))
    best = np.argmin((above_all + margin) / above_good)
    prior = min(1.0, above_all[best] / above_good[best])
    error = np.sqrt(prior * (1 - prior) * (1 / len(good) + 1 / len(unlabelled)))
    return float(np.clip(prior - error, 0.05, 0.98))


class QualityModel:
    """A network with one hidden layer; fit with :meth:`fit`, then call :meth:`score`."""

    def __init__(self, dims: int, hidden: int = 24, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.rng, self.mean, self.scale = rng, np.zeros(dims), np.ones(dims)
        self.w = {"a": rng.standard_normal((dims, hidden)) / np.sqrt(dims), "b": np.zeros(hidden), "c": rng.standard_normal(hidden) / np.sqrt(hidden), "d": np.zeros(1)}

    def run(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = np.tanh(x @ self.w["a"] + self.w["b"])
        return h, 1 / (1 + np.exp(-np.clip(h @ self.w["c"] + self.w["d"], -30, 30)))

    def gradients(self, x: np.ndarray, h: np.ndarray, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Of the loss, given its slope at each row's logit."""
        back = slope[:, None] * self.w["c"] * (1 - h * h)
        return {"a": x.T @ back + 0.01 * self.w["a"], "b": back.sum(0), "c": h.T @ slope + 0.01 * self.w["c"], "d": slope.sum(keepdims=True)}

    def train(self, good: np.ndarray, other: np.ndarray, prior: float | None, steps: int) -> None:
        """With ``prior``, minimises the non-negative risk; without, tells ``good`` from ``other``."""
        adam = Adam(self.w, 0.005)
        for _ in range(steps):
            x = np.concatenate([good[self.rng.integers(0, len(good), 256)], other[self.rng.integers(0, len(other), 512)]])
            h, p = self.run(x)
            g, u = p[:256], p[256:]
            if prior is None:
                slope = np.concatenate([(g - 1) / 256, u / 512])
            else:
                # Risk of unlabelled text as bad, less what its good part adds. Below zero it is turned round.
                bad = -np.log(1 - u + 1e-9).mean() + prior * np.log(1 - g + 1e-9).mean()
                slope = np.concatenate([prior * (g - 1) / 256 - prior * g / 256, u / 512]) if bad >= 0 else np.concatenate([prior * g / 256, -u / 512])
            adam.step(self.gradients(x, h, slope))

    def fit(self, good: np.ndarray, unlabelled: np.ndarray) -> float:
        """Fits on feature rows and returns the estimated prior."""
        self.mean, self.scale = unlabelled.mean(0), unlabelled.std(0) + 0.05
        good, unlabelled = (good - self.mean) / self.scale, (unlabelled - self.mean) / self.scale
        first = QualityModel(good.shape[1])
        first.train(good[::2], unlabelled[::2], None, 400)
        prior = class_prior(first.run(good[1::2])[1], first.run(unlabelled[1::2])[1]) if min(len(good), len(unlabelled)) > 1 else 0.5
        self.train(good, unlabelled, prior, 1500)
        return prior

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.run((features(texts) - self.mean) / self.scale)[1]


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> QualityModel | None:
    """A model from at most ``rows`` good and ``rows`` unlabelled texts of the training folds; None without good ones."""
    seen = fold(4) != 2
    trusted = labels.where(seen & (F.col("quality") == 1)).select("doc_id", F.lit(1).alias("value")).distinct()
    good = sample_texts(docs, labelled(docs, trusted), rows, chars)
    unlabelled = sample_texts(docs, docs.where(seen).select("doc_id", F.lit(0).alias("value"), F.length("text").alias("chars")), rows, chars)

    def fit(texts: list[str], values: list[int]) -> QualityModel | None:
        parts = [[t for t, v in zip(texts, values, strict=True) if v == k] for k in (1, 0)]
        if not parts[0]:
            return None
        model = QualityModel(133)
        model.fit(*(features(pa.array(part, pa.string())) for part in parts))
        return model

    return fit_in_task(good.unionByName(unlabelled), QualityModel, fit)


def with_quality(docs: DataFrame, labels: DataFrame, required: bool = False) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``; columns of
    the new names are replaced.  Learns from three of four folds.  NULL counts as
    an empty text.  If no text is labelled as good, every score is 0.5; with
    ``required`` that is an error, unless there are no documents.
    """
    model = fit_quality(docs, labels)
    if required and model is None and not docs.isEmpty():
        raise ValueError("quality can't be learned: texts labelled as good are needed")
    score = score_column(F.col("text"), model.score) if model else F.lit(0.5)
    scored = docs.withColumn("held_out", F.coalesce(fold(4) == 2, F.lit(False))).withColumn("score", score)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are predicted to be good, with their own columns; needs texts labelled as good."""
    text = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text")
    return with_quality(text, labels, required=True).where("predicted = 1").select("_row.*")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")).drop("text")

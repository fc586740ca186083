"""Toxicity of texts by a small recurrent network over overlapping windows.

Each word is the sum of vectors for its character trigrams and one for the word
itself.  Gated recurrent units read a window of words in both directions, and
attention weighs their states into one score.  Windows overlap by half and cover
the whole text; a text is as toxic as its worst window.

Labels are for texts, not windows.  Training starts with the label of the text
on each window, then repeats with toxic texts reduced to their worst windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cidspark.llm import words
from cidspark.llm.training import Adam, fit_in_task, fold, labelled, sample_texts, score_column

WINDOW, STRIDE = 16, 8
DIMS, HIDDEN = 8, 8
BUCKETS = 1 << 15
SAMPLE_ROWS, SAMPLE_CHARS = 1500, 6000
PAD = 0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def word_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of the texts as runs of buckets, each text's words, and its bounds.

    Returns the buckets, where each distinct word's run starts, the distinct word
    (from 1) at every place, and the number of words before each text.
    """
    data, offsets = words.text_bytes(texts)
    starts, ends, bounds = words.word_spans(data, offsets, punctuation=True)
    hashes, _ = words.word_hashes(texts, punctuation=True)
    kinds, first, at = np.unique(hashes, return_index=True, return_inverse=True)
    length = ends[first] - starts[first]
    # A word has a trigram at each of its bytes, with the gap before it and after it as a byte of its own, and one bucket for itself.
    run = np.concatenate([[0], np.cumsum(length + 1)])
    place = np.arange(run[-1]) - np.repeat(run[:-1], length + 1)
    byte = np.repeat(starts[first], length + 1) + place
    size = np.repeat(length, length + 1)
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    padded = np.concatenate([folded[data], np.zeros(2, np.uint64)])
    before = np.where(place > 0, padded[byte - 1], np.uint64(1))
    after = np.where(place < size - 1, padded[np.minimum(byte + 1, len(data))], np.uint64(2))
    buckets = words.mix((before << np.uint64(16)) + (padded[np.minimum(byte, len(data))] << np.uint64(8)) + after)
    buckets[run[1:] - 1] = kinds
    return (buckets % np.uint64(BUCKETS)).astype(np.int64), run[:-1], at.reshape(-1) + 1, bounds


def windows(at: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of every window (0 after the end of a text), and the text of each window."""
    count = np.diff(bounds)
    n = np.where(count > 0, np.maximum(0, -(-(count - WINDOW) // STRIDE)) + 1, 0)
    text = np.repeat(np.arange(len(count)), n)
    start = bounds[text] + STRIDE * (np.arange(n.sum()) - np.repeat(n.cumsum() - n, n))
    place = start[:, None] + np.arange(WINDOW)
    inside = place < bounds[text + 1][:, None]
    return np.where(inside, at[np.minimum(place, max(len(at) - 1, 0))] if len(at) else PAD, PAD), text


class ToxicityModel:
    """Weights of the network; fit with :meth:`fit`, then call :meth:`score`."""

    def __init__(self, seed: int = 11) -> None:
        self.rng = np.random.default_rng(seed)
        draw = lambda *shape: (self.rng.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else shape[0])).astype(np.float32)
        self.w = {
            "embed": (self.rng.standard_normal((BUCKETS, DIMS)) * 0.1).astype(np.float32),
            "input": draw(2, DIMS, 3 * HIDDEN), "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32), "state": draw(2, HIDDEN, 3 * HIDDEN),
            "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "level": np.full(1, -1, np.float32),
        }
        self.shift = 0.0

    def word_inputs(self, buckets: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Vectors of the distinct words; the first row is for no word."""
        if not len(runs):
            return np.zeros((1, DIMS), np.float32)
        return np.concatenate([np.zeros((1, DIMS), np.float32), np.add.reduceat(self.w["embed"][buckets], runs, axis=0)])

    def forward(self, vectors: np.ndarray, window: np.ndarray, keep: bool = False) -> tuple:
        """Logit of each window, and with ``keep`` what :meth:`backward` needs."""
        w, h = self.w, np.zeros((2, len(window), HIDDEN), np.float32)
        projected = vectors @ w["input"] + w["bias"]
        states, saved = np.zeros((WINDOW, 2, len(window), HIDDEN), np.float32), []
        for t in range(WINDOW):
            x = np.stack([projected[0][window[:, t]], projected[1][window[:, WINDOW - 1 - t]]])
            u = h @ w["state"]
            gates = sigmoid(x[..., : 2 * HIDDEN] + u[..., : 2 * HIDDEN])
            z, r = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(x[..., 2 * HIDDEN :] + r * u[..., 2 * HIDDEN :])
            if keep:
                saved.append((h, z, r, new, u[..., 2 * HIDDEN :]))
            h = new + z * (h - new)
            states[t] = h
        both = np.concatenate([states[:, 0], states[::-1, 1]], axis=-1)
        weight = np.where(window.T == PAD, -1e9, both @ w["attend"])
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[..., None] * both).sum(axis=0)
        logit = pooled @ w["out"] + w["level"]
        return logit, (saved, both, weight, pooled)

    def backward(self, vectors: np.ndarray, window: np.ndarray, kept: tuple, slope: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the weights and of the word vectors, given the slope at each logit."""
        (saved, both, weight, pooled), w = kept, self.w
        g = {k: np.zeros_like(v) for k, v in w.items() if k != "embed"}
        g["out"], g["level"] = pooled.T @ slope, slope.sum(keepdims=True)
        d_pooled = slope[:, None] * w["out"]
        d_weight = weight * ((both - pooled) * d_pooled).sum(axis=-1)
        g["attend"] = np.einsum("tb,tbh->h", d_weight, both)
        d_both = weight[..., None] * d_pooled + d_weight[..., None] * w["attend"]
        d_states = np.stack([d_both[..., :HIDDEN], d_both[::-1, :, HIDDEN:]], axis=1)
        d_vectors, dh = np.zeros_like(vectors), np.zeros_like(saved[0][0])
        for t in reversed(range(WINDOW)):
            h, z, r, new, u = saved[t]
            dh = dh + d_states[t]
            d_new = dh * (1 - z) * (1 - new * new)
            d_z, d_r = dh * (h - new) * z * (1 - z), d_new * u * r * (1 - r)
            dx, du = np.concatenate([d_z, d_r, d_new], -1), np.concatenate([d_z, d_r, d_new * r], -1)
            at = window[:, t], window[:, WINDOW - 1 - t]
            g["state"] += h.transpose(0, 2, 1) @ du
            g["bias"] += dx.sum(axis=1, keepdims=True)
            for k in (0, 1):
                g["input"][k] += vectors[at[k]].T @ dx[k]
                np.add.at(d_vectors, at[k], dx[k] @ w["input"][k].T)
            dh = dh * z + du @ w["state"].transpose(0, 2, 1)
        return g, d_vectors

    def text_logits(self, logits: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
        """The worst window of each text; texts without words get the lowest value."""
        out = np.full(n, -30.0)
        np.maximum.at(out, text, logits)
        return out

    def fit(self, texts: list[str], toxic: np.ndarray, epochs: int = 6) -> None:
        """Trains on whole texts with labels 0 and 1, then sets the level where both are told apart best."""
        buckets, runs, at, bounds = word_pieces(pa.array(texts, pa.string()))
        window, text = windows(at, bounds)
        run_of = np.repeat(np.arange(len(runs)) + 1, np.diff(np.append(runs, len(buckets))))
        adam, label = Adam(self.w, 0.01), toxic[text].astype(np.float32)
        for epoch in range(epochs):
            vectors = self.word_inputs(buckets, runs)
            use = np.arange(len(window))
            if epoch >= 2:
                logits = np.concatenate([self.forward(vectors, window[k : k + 4096])[0] for k in range(0, len(window), 4096)])
                worst = self.text_logits(logits, text, len(texts))
                use = np.flatnonzero((label == 0) | (logits >= worst[text] - 1))
            good, bad = use[label[use] == 0], use[label[use] == 1]
            if not len(good) or not len(bad):
                return
            for _ in range(60):
                rows = np.concatenate([self.rng.choice(good, 192), self.rng.choice(bad, 64)])
                kinds, inverse = np.unique(window[rows], return_inverse=True)
                wanted = np.zeros(len(runs) + 1, bool)
                wanted[kinds] = True
                wanted[PAD] = False
                own = wanted[run_of]
                vectors = np.zeros((len(kinds), DIMS), np.float32)
                where = np.searchsorted(kinds, run_of[own])
                np.add.at(vectors, where, self.w["embed"][buckets[own]])
                batch = inverse.reshape(len(rows), WINDOW) + (0 if kinds[0] == PAD else 1)
                if kinds[0] != PAD:
                    vectors, where = np.concatenate([np.zeros((1, DIMS), np.float32), vectors]), where + 1
                logits, kept = self.forward(vectors, batch, keep=True)
                g, d_vectors = self.backward(vectors, batch, kept, ((sigmoid(logits) - label[rows]) / len(rows)).astype(np.float32))
                g["embed"] = np.zeros_like(self.w["embed"])
                np.add.at(g["embed"], buckets[own], d_vectors[where])
                adam.step(g)
        worst = self.raw_scores(pa.array(texts, pa.string()))
        cuts = np.unique(np.quantile(worst, np.linspace(0, 1, 400)))
        middle = (cuts[1:] + cuts[:-1]) / 2 if len(cuts) > 1 else cuts
        errors = [((worst >= c) & (toxic == 0)).mean() * 4 + ((worst < c) & (toxic == 1)).mean() for c in middle]
        best = np.flatnonzero(np.array(errors) <= min(errors) + 1e-9)
        self.shift = float(middle[best[len(best) // 2]])

    def raw_scores(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for part in words.slices(iter([pa.record_batch([texts], ["text"])]), "text", 1 << 19):
            buckets, runs, at, bounds = word_pieces(part.column("text"))
            window, text = windows(at, bounds)
            vectors = self.word_inputs(buckets, runs)
            logits = [self.forward(vectors, window[k : k + 2048])[0] for k in range(0, len(window), 2048)]
            out.append(self.text_logits(np.concatenate([np.zeros(0), *logits]), text, part.num_rows))
        return np.concatenate(out)

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.raw_scores(texts) - self.shift)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> ToxicityModel | None:
    """A model from at most ``rows`` texts of each label in the training folds; None if a label is missing."""
    named = labelled(docs, labels.where(fold(5) != 0).select("doc_id", F.col("toxic").alias("value")).distinct())
    clean, toxic = (sample_texts(docs, named.where(F.col("value") == k), rows, chars) for k in (0, 1))

    def fit(texts: list[str], values: list[int]) -> ToxicityModel | None:
        if len(set(values)) < 2:
            return None
        model = ToxicityModel()
        model.fit(texts, np.array(values))
        return model

    return fit_in_task(clean.unionByName(toxic), ToxicityModel, fit)


def with_toxicity(docs: DataFrame, labels: DataFrame, required: bool = False) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` (0 to 1, higher is more toxic) and ``predicted``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``; columns of the
    new names are replaced.  Learns from four of five folds.  Texts that are NULL or
    have no words score 0, and so does every text if no text has one of the labels; with
    ``required`` that is an error, unless there are no documents.
    """
    model = fit_toxicity(docs, labels)
    if required and model is None and not docs.isEmpty():
        raise ValueError("toxicity can't be learned: texts with both labels are needed")
    score = score_column(F.col("text"), model.score) if model else F.lit(0.0)
    scored = docs.withColumn("held_out", F.coalesce(fold(5) == 0, F.lit(False))).withColumn("score", score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def civil_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted to be toxic, with their own columns; needs texts with both labels."""
    text = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text")
    return with_toxicity(text, labels, required=True).where("predicted = 0").select("_row.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")).drop("text")

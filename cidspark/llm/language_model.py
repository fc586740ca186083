"""A word bigram language model in Elias-Fano tries, trained and queried where its data is.

The corpus is packed into chunks of about 800,000 words.  A chunk sends each
shard of the model, once, the distinct words and word pairs it holds, with their
training counts.  A shard owns a range of word hashes.  It sums the counts, builds
its part of the trie, looks up what each chunk asked for and sends the answers
back.  So the model may be of any size: no task or driver ever holds all of it.

The trie has a level of words and a level of followers.  Followers of all words
form one rising sequence, split by pointers that rise as well, and both are kept
as Elias-Fano codes in mapped memory.  A follower is found by a successor search
within its context.  Probabilities are smoothed by absolute discounting and
stored as codes of two bytes.  A shard discounts by its own pairs; when texts are
scored, the discount of the whole corpus takes that one's place.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cidspark.llm import words
from cidspark.llm.training import fold
from cidspark.session import stored

CHUNK_WORDS, SHARD_WORDS = 3 << 18, 1 << 20
START, END = np.uint64(1), np.uint64(2)
TOP, STEP = (1 << 16) - 1, 0.0003  # greatest code of a probability, and decades between neighbouring ones
CHUNKS = "chunk long, doc_id array<long>, held_out array<boolean>, n_tokens array<int>, vocabulary binary, tokens binary"
ASKED = "shard long, chunk long, words binary, counts binary, n_followers binary, followers binary, pair_counts binary"
ANSWERS = "shard long, chunk long, n_words long, once long, twice long, counts binary, rest binary, found binary"


def mapped(data: bytes) -> np.ndarray:
    """``data`` in an anonymous memory map, with room to read eight bytes from any place."""
    buffer = mmap.mmap(-1, len(data) + 16)
    buffer[: len(data)] = data
    return np.frombuffer(buffer, np.uint8)


class EliasFano:
    """A rising sequence of numbers: low bits side by side, high bits as gaps in unary."""

    def __init__(self, values: np.ndarray) -> None:
        self.n = len(values)
        top = int(values[-1]) if self.n else 0
        self.width = max(0, (top // max(self.n, 1)).bit_length() - 1)
        low = values & np.uint64((1 << self.width) - 1)
        bits = np.empty((self.n, self.width), np.uint8)
        for k in range(self.width):
            bits[:, k] = low >> np.uint64(k) & np.uint64(1)
        self.low = mapped(np.packbits(bits.reshape(-1), bitorder="little").tobytes())
        high = (values >> np.uint64(self.width)).astype(np.int64)
        unary = np.zeros(self.n + (top >> self.width) + 2, np.uint8)
        unary[high + np.arange(self.n)] = 1
        self.high, self.size = mapped(np.packbits(unary, bitorder="little").tobytes()), len(unary)

    def unary(self) -> np.ndarray:
        return np.unpackbits(self.high, count=self.size, bitorder="little")

    def low_bits(self, at: np.ndarray) -> np.ndarray:
        place = at * self.width
        eight = np.ndarray((len(self.low) - 7,), "<u8", self.low, strides=(1,))
        return eight[place >> 3] >> (place & 7).astype(np.uint64) & np.uint64((1 << self.width) - 1)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        at = np.arange(self.n)
        return ((np.flatnonzero(self.unary()) - at).astype(np.uint64) << np.uint64(self.width)) + self.low_bits(at)

    def successor(self, wanted: np.ndarray) -> np.ndarray:
        """For each number the place of the first value that is not smaller."""
        gaps = np.flatnonzero(self.unary() == 0)
        high = np.minimum((wanted >> np.uint64(self.width)).astype(np.int64), len(gaps) - 1)
        low, end = wanted & np.uint64((1 << self.width) - 1), gaps[high] - high
        at = np.where(high > 0, gaps[high - 1] - high + 1, 0)
        # Halves each range of equal high bits: a frequent word has thousands of followers in one.
        open_ = np.flatnonzero(at < end)
        while len(open_):
            middle = (at[open_] + end[open_]) // 2
            smaller = self.low_bits(middle) < low[open_]
            at[open_] = np.where(smaller, middle + 1, at[open_])
            end[open_] = np.where(smaller, end[open_], middle)
            open_ = open_[at[open_] < end[open_]]
        return at


def coded(p: np.ndarray) -> np.ndarray:
    """Probabilities down to 10**-19 as two-byte codes on a logarithmic scale; 0 is none."""
    return np.where(p > 0, np.clip(TOP + np.round(np.log10(np.maximum(p, 1e-19)) / STEP), 1, TOP), 0).astype(np.uint16)


def decoded(code: np.ndarray) -> np.ndarray:
    return np.where(code > 0, 10.0 ** ((code.astype(np.float64) - TOP) * STEP), 0.0)


def discount_of(once: int, twice: int) -> float:
    """The absolute discount, from the number of word pairs seen once and twice."""
    return min(max(once / max(once + 2 * twice, 1), 0.1), 0.98)


class Trie:
    """Words with their counts, and below each the words that follow it."""

    def __init__(self, contexts: np.ndarray, totals: np.ndarray, context_of: np.ndarray, follower: np.ndarray, counts: np.ndarray) -> None:
        """``context_of`` and ``follower`` are sorted pairs; ``counts`` says how often each was seen."""
        self.contexts, self.totals = contexts, totals
        kinds = np.bincount(context_of, minlength=len(contexts))
        self.pointers = EliasFano(np.concatenate([[0], kinds.cumsum()]).astype(np.uint64))
        self.followers = EliasFano((context_of.astype(np.uint64) << np.uint64(32)) + follower)
        seen = np.bincount(context_of, counts, len(contexts))
        self.once, self.twice = int((counts == 1).sum()), int((counts == 2).sum())
        discount = discount_of(self.once, self.twice)
        self.found = coded((counts - discount) / np.maximum(seen[context_of], 1))
        self.rest = coded(np.where(seen > 0, discount * kinds / np.maximum(seen, 1), 1.0))

    def probabilities(self, context: np.ndarray, follower: np.ndarray) -> np.ndarray:
        """Codes of the discounted probability of each follower after its context; 0 if never seen."""
        at = self.followers.successor((context.astype(np.uint64) << np.uint64(32)) + follower)
        ends = self.pointers.values()[context + 1].astype(np.int64)
        inside = np.flatnonzero(at < ends)
        same = self.followers.low_bits(at[inside]) == (follower[inside].astype(np.uint64) & np.uint64((1 << self.followers.width) - 1))
        high = (np.flatnonzero(self.followers.unary()) - np.arange(self.followers.n))[at[inside]]
        same &= high.astype(np.uint64) == ((context[inside].astype(np.uint64) << np.uint64(32)) + follower[inside]) >> np.uint64(self.followers.width)
        out = np.zeros(len(context), np.uint16)
        out[inside[same]] = self.found[at[inside[same]]]
        return out


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as chunks: a vocabulary of word hashes and the place of each token in it."""
    held: list[tuple] = []
    size = number = 0

    def chunk() -> pa.RecordBatch:
        vocabulary, tokens = np.unique(np.concatenate([[START], *(h[2] for h in held)]), return_inverse=True)
        name = (TaskContext.get().partitionId() << 24) + number
        ids, out, counts = ([x for h in held for x in h[k]] for k in (0, 1, 3))
        row = [[name], [ids], [out], [counts], [vocabulary.tobytes()], [tokens[1:].astype(np.uint32).tobytes()]]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        return pa.record_batch([pa.array(v, k) for v, k in zip(row, kinds, strict=True)], [c.split()[0] for c in CHUNKS.split(", ")])

    for part in words.slices(batches, "text"):
        hashes, bounds = words.word_hashes(part.column("text"))
        held.append((part.column("doc_id").to_pylist(), part.column("held_out").to_pylist(), np.insert(hashes, bounds[1:], END), (np.diff(bounds) + 1).tolist()))
        size += len(hashes) + part.num_rows
        if size >= CHUNK_WORDS:
            yield chunk()
            held, size, number = [], 0, number + 1
    if held:
        yield chunk()


def read_chunk(row: dict, shards: int) -> dict:
    """A chunk's tokens and its distinct words and pairs, in the order in which shards are asked for them."""
    vocabulary, tokens = np.frombuffer(row["vocabulary"], np.uint64), np.frombuffer(row["tokens"], np.uint32).astype(np.int64)
    n = np.array(row["n_tokens"])
    before = np.roll(tokens, 1)
    before[np.concatenate([[0], n.cumsum()[:-1]])] = np.searchsorted(vocabulary, START)
    shard = (words.mix(vocabulary) % np.uint64(shards)).astype(np.int64)
    order = np.lexsort((vocabulary, shard))
    rank = np.argsort(order)
    pairs, pair = np.unique(rank[before] * len(vocabulary) + tokens, return_inverse=True)
    context, follower = pairs // len(vocabulary), (vocabulary[pairs % len(vocabulary)] >> np.uint64(32)).astype(np.uint32)
    by = np.lexsort((follower, context))
    trained = np.repeat(~np.array(row["held_out"]), n)
    return {
        "n": n, "words": vocabulary[order], "shard": shard[order], "word": rank[tokens], "counts": np.bincount(rank[tokens], trained, len(vocabulary)),
        "context": context[by], "follower": follower[by], "pair": np.argsort(by)[pair], "pair_counts": np.bincount(pair, trained, len(pairs))[by],
    }


def ask(shards: int):
    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            c = read_chunk(row, shards)
            own, first = np.unique(c["shard"], return_index=True)
            cut = np.append(first, len(c["words"]))
            ends = np.searchsorted(c["context"], cut)
            kinds = np.bincount(c["context"], minlength=len(c["words"]))
            out = [
                (int(s), row["chunk"], c["words"][a:b].tobytes(), c["counts"][a:b].astype(np.uint32).tobytes(), kinds[a:b].astype(np.uint32).tobytes(),
                 c["follower"][p:q].tobytes(), c["pair_counts"][p:q].astype(np.uint32).tobytes())
                for s, a, b, p, q in zip(own, cut, cut[1:], ends, ends[1:], strict=False)
            ]
            yield pa.record_batch([list(x) for x in zip(*out, strict=True)], [c.split()[0] for c in ASKED.split(", ")])

    return asked


def answer(table: pa.Table) -> pa.Table:
    """Builds the trie of one shard from what all chunks sent, and answers each of them."""
    rows = table.to_pylist()
    read = lambda column, kind: [np.frombuffer(r[column], kind) for r in rows]
    own, counts, kinds, followers, pair_counts = read("words", np.uint64), read("counts", np.uint32), read("n_followers", np.uint32), read("followers", np.uint32), read("pair_counts", np.uint32)
    contexts, at = np.unique(np.concatenate(own), return_inverse=True)
    totals = np.bincount(at, np.concatenate(counts), len(contexts)).astype(np.int64)
    context = np.repeat(at, np.concatenate(kinds))
    key = (context.astype(np.uint64) << np.uint64(32)) + np.concatenate(followers)
    pairs, pair = np.unique(key, return_inverse=True)
    seen = np.bincount(pair, np.concatenate(pair_counts), len(pairs)).astype(np.int64)
    pairs, seen = pairs[seen > 0], seen[seen > 0]
    trie = Trie(contexts, totals, (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32), seen)
    found = trie.probabilities(context, np.concatenate(followers))
    out, word, place = [], 0, 0
    for r, w, f in zip(rows, own, followers, strict=True):
        a = at[word : word + len(w)]
        out.append((r["shard"], r["chunk"], int((totals > 0).sum()), trie.once, trie.twice, totals[a].tobytes(), trie.rest[a].tobytes(), found[place : place + len(f)].tobytes()))
        word, place = word + len(w), place + len(f)
    return pa.table([list(x) for x in zip(*out, strict=True)], [c.split()[0] for c in ANSWERS.split(", ")])


def finish(shards: int, trained: int, known: int, discount: float):
    """Sums the answers over the texts of a chunk, with one discount for all shards."""

    def scored(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        (row,) = chunks.to_pylist()
        c = read_chunk(row, shards)
        rows = sorted(answers.to_pylist(), key=lambda r: r["shard"])
        counts, rest, found = (np.concatenate([np.frombuffer(r[k], t) for r in rows]) for k, t in (("counts", np.int64), ("rest", np.uint16), ("found", np.uint16)))
        # Every word has a follower each time it is seen, an end has none, and there are as many starts as ends.
        seen, end = counts.copy(), c["words"] == END
        seen[c["words"] == START], seen[end] = counts[end], 0
        own = np.repeat([discount_of(r["once"], r["twice"]) for r in rows], [len(r["rest"]) // 2 for r in rows])
        rest = np.where(seen > 0, decoded(rest) * discount / own, 1.0)
        # Pair counts are whole numbers, so the codes give back those below a thousand exactly.
        pair_counts = np.round(decoded(found) * seen[c["context"]] + own[c["context"]])
        found = np.where(found > 0, (pair_counts - discount) / np.maximum(seen[c["context"]], 1), 0.0)
        base = (counts + 0.1) / (trained + 0.1 * (known + 1))
        word, starts = c["word"], np.concatenate([[0], c["n"].cumsum()[:-1]])
        p = found[c["pair"]] + rest[c["context"]][c["pair"]] * base[word]
        add = lambda x: np.add.reduceat(x, starts)
        columns = [row["doc_id"], row["held_out"], c["n"], add((counts[word] > 0).astype(np.int64)), add(np.log10(base)[word]), add(np.log10(np.minimum(p, 1.0)))]
        kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.table([pa.array(v, k) for v, k in zip(columns, kinds, strict=True)], ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return scored


for _function, _columns in ((answer, ("table",)),):
    _function.__annotations__ = {**dict.fromkeys(_columns, pa.Table), "return": pa.Table}


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under a model of the training folds.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  One row per row:
    ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (word counts alone) and ``score`` (the
    model).  NULL is an empty text, whose only token is its end.  Rows without
    ``doc_id`` are used in training.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(fold(10) == 0, F.lit(False)).alias("held_out"))
    chunks = stored(texts.mapInArrow(pack, CHUNKS), "packed-texts")
    counted = F.zip_with("n_tokens", "held_out", lambda n, h: F.when(h, 0).otherwise(n).cast("long"))
    everything, trained = chunks.agg(*(F.coalesce(F.sum(F.aggregate(c, F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0)) for c in ("n_tokens", counted))).first()
    shards = everything // SHARD_WORDS + 8
    asked = chunks.mapInArrow(ask(shards), ASKED)
    answers = stored(asked.groupBy("shard").applyInArrow(answer, ANSWERS), "model-answers")
    sums = ("n_words", "once", "twice")
    known, once, twice = answers.groupBy("shard").agg(*(F.max(c).alias(c) for c in sums)).agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in sums)).first()
    result = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    scores = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(finish(shards, trained, known, discount_of(once, twice)), result)
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(trained).cast("long").alias("train_tokens"), "base_score", "score")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language model scores of all documents."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))

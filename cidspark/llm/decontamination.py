"""Finds benchmark items inside documents, also where some words were changed.

An item of ``m`` words may differ in up to ``k = error_rate * m`` words.  It is
cut into ``k + 1`` pieces: whatever the ``k`` edits hit, one piece stays whole
(the pigeonhole principle).  Documents are searched for exact pieces by hash,
and only around a hit does Myers' bit-parallel algorithm measure the distance
in words.  Case and ASCII punctuation do not count.  Items of fewer than five words
allow no change and are found as they are.

The benchmark is read in blocks of bounded size, and each block is held against
all documents, so documents are never shuffled and no document is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cidspark.llm import words

ERROR_RATE = 0.2
MIN_WORDS = 3
BLOCK_BYTES = 8 << 20
LEAKS = "array<struct<item_id:bigint,distance:int,item_words:int,start_word:bigint>>"


def pieces(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and length of ``edits + 1`` pieces that cover ``length`` words."""
    cuts = [length * k // (edits + 1) for k in range(edits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def closest(item: list[int], text: list[int]) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any run of ``text``, and where that run ends.

    Myers' algorithm: a column of the distance table is held as the bits of two
    integers (steps up and steps down), so one text word costs a few operations.
    """
    at: dict[int, int] = {}
    for k, word in enumerate(item):
        at[word] = at.get(word, 0) | 1 << k
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = score, 0
    for end, word in enumerate(text, 1):
        match = at.get(word, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up, right_down = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | (full & ~(diagonal | right_up)), right_up & diagonal
        best = min(best, (score, end))
    return best


class PieceIndex:
    """Hashes of all pieces of a block of items, for exact look-up in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_words: int) -> None:
        hashes, bounds = words.word_hashes(pa.array([t for _, t in items], pa.string()), punctuation=True)
        self.items: list[tuple[int, list[int], int]] = []
        found: dict[int, list[tuple[int, int, int]]] = {}
        for (item_id, _), a, b in zip(items, bounds, bounds[1:], strict=False):
            if b - a < min_words:
                continue
            edits = int(error_rate * (b - a))
            for start, n in pieces(int(b - a), edits):
                gram = words.gram_hashes(hashes[a + start : a + start + n], n)[0]
                found.setdefault(n, []).append((int(gram), len(self.items), start))
            self.items.append((item_id, hashes[a:b].tolist(), edits))
        self.by_length = {}
        for n, rows in found.items():
            rows.sort()
            grams = np.array([r[0] for r in rows], np.uint64)
            seen = np.zeros(1 << 20, bool)
            seen[grams & np.uint64(len(seen) - 1)] = True
            self.by_length[n] = grams, seen, np.array([r[1:] for r in rows])

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """(item, word at which the item would start) of every exact piece, each once."""
        out = [np.zeros((0, 2), np.int64)]
        for n, (grams, seen, rows) in self.by_length.items():
            own = words.gram_hashes(hashes, n)
            at = np.flatnonzero(seen[own & np.uint64(len(seen) - 1)])
            low, high = np.searchsorted(grams, own[at]), np.searchsorted(grams, own[at], side="right")
            count = high - low
            place = np.repeat(at, count)
            row = rows[np.repeat(high - count.cumsum(), count) + np.arange(count.sum())]
            out.append(np.stack([row[:, 0], place - row[:, 1]], axis=1))
        return np.unique(np.concatenate(out), axis=0)

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """For each text the items it holds, with the least distance and its first place."""
        hashes, bounds = words.word_hashes(texts, punctuation=True)
        out: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for k, start in self.hits(hashes).tolist():
            item_id, item, edits = self.items[k]
            # A piece may start in one text only, so the text is that of a word inside the piece's item.
            for doc in range(*np.clip([np.searchsorted(bounds, start, "right") - 1, np.searchsorted(bounds, start + len(item), "left")], 0, len(texts))):
                low = max(start - edits, int(bounds[doc]))
                high = min(start + len(item) + edits, int(bounds[doc + 1]))
                if high - low < len(item) - edits or out[doc].get(k, (1,))[0] == 0:
                    continue
                distance, end = closest(item, hashes[low:high].tolist())
                if distance <= edits:
                    found = distance, max(0, low + end - len(item) - int(bounds[doc]))
                    out[doc][k] = min(found, out[doc].get(k, found))
        return [
            [{"item_id": self.items[k][0], "distance": d, "item_words": len(self.items[k][1]), "start_word": s} for k, (d, s) in sorted(own.items())]
            for own in out
        ]


def leaked_items(text: Column, items: list[tuple[int, str]], error_rate: float, min_words: int) -> Column:
    """The items of one block that each text holds."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("item_words", pa.int32()), ("start_word", pa.int64())]))

    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PieceIndex(items, error_rate, min_words)
        for column in columns:
            found: list[list[dict]] = []
            for part in words.slices(iter([pa.record_batch([column], ["text"])]), "text"):
                found += index.leaks(part.column("text"))
            yield pa.array(found, kind)

    search.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(search, LEAKS)(text)


def with_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with a column ``leaks``: the benchmark items found in ``text``.

    ``docs`` needs ``text``; other columns pass through, and a column named
    ``leaks`` is replaced.  ``benchmark`` needs ``item_id`` and ``text``.  NULL
    and empty texts hold nothing.  Items of fewer than ``min_words`` words are
    ordinary phrases and are not searched.  Repeated items count once per
    ``item_id`` and text; repeated documents are each searched.
    """
    known = benchmark.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    size = known.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    found = []
    for k in range(blocks):
        block = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        rows = sorted(((r.item_id, r.text) for r in block.collect()), key=lambda r: (r[0] is None, r))
        found.append(leaked_items(F.col("text"), rows, error_rate, min_words))
    return docs.withColumn("leaks", F.concat(*found))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "text")
    return with_leaks(rows, benchmark).where(F.size("leaks") == 0).select("_row.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item found in it, with the distance in words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    leaks = with_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return leaks.select("doc_id", F.inline("leaks"))

"""Words of whole texts as 64-bit hashes, computed column-wise on Arrow buffers.

Python tasks of this package read texts as Arrow string columns.  Splitting
and hashing run as a handful of numpy passes over the UTF-8 bytes, so the cost
per word is tens of nanoseconds and no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
GRAM_BASE = 0xD1342543DE82EF95
SPAN = 1 << 19

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half the output bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2**64 for ``i < n``."""
    up, down = _powers.get(base, (np.zeros(0, U64), np.zeros(0, U64)))
    if len(up) < n:
        size = max(n, 4096)
        up, down = (
            np.multiply.accumulate(np.concatenate([np.ones(1, U64), np.full(size - 1, b, U64)]))
            for b in (base, pow(base, -1, 1 << 64))
        )
        if size <= 4 * SPAN:
            _powers[base] = up, down
    return up[:n], down[:n]


def byte_codes(fold: bool) -> np.ndarray:
    """A 64-bit code for each byte; with ``fold``, A-Z share the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=U64) * U64(BASE))
    if fold:
        codes[65:91] = codes[97:123]
    return codes


def gap_bytes(punctuation: bool) -> np.ndarray:
    """Which bytes part words: ASCII white space and, if asked, ASCII punctuation."""
    gaps = np.zeros(256, bool)
    gaps[[9, 10, 11, 12, 13, 32]] = True
    if punctuation:
        gaps[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
    return gaps


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts and ends; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, punctuation: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gap_bytes(punctuation)[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    joined = borders[inside[borders] & inside[borders + 1]]
    starts[joined] = ends[joined] = True
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends), np.searchsorted(first, offsets)


def word_hashes(texts: pa.Array, punctuation: bool = False, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts in order, and the number of words before each text."""
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets, punctuation)
    codes, out = byte_codes(fold), np.empty(len(starts), U64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + SPAN)))
        up, down = powers(BASE, int(ends[to - 1] - low) + 1)
        total = np.zeros(len(up), U64)
        np.cumsum(codes[data[low : ends[to - 1]]] * up[:-1], out=total[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (total[e] - total[s]) * down[s]
        at = to
    return mix(out), bounds


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; the last ``n - 1`` positions have none."""
    if len(words) < n:
        return np.zeros(0, U64)
    out = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        out = out * U64(GRAM_BASE) + words[k : len(words) - n + 1 + k]
    return mix(out)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 21, rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text and at most ``rows`` rows, to bound a task's memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1][1:]
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = min(at + rows, max(at + 1, int(np.searchsorted(ends, before + size, side="right"))))
            yield batch.slice(at, to - at)
            at = to

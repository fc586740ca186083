"""Fill-in-the-middle examples made with piece tables.

A document is rearranged without moving its text.  Its piece table lists stretches of
two buffers that never change: the UTF-8 text, and the three sentinels.  Cutting the
document splits a piece in two, an arrangement puts the parts in another order with a
sentinel before each, and the inverse order gives the document back:

    psm    <P>prefix<S>suffix<M>middle
    spm    <S>suffix<P>prefix<M>middle

Text is copied only to write an output; its hash takes the pieces one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cidspark.llm.words import slices, text_bytes

SENTINELS = b"<P><M><S>"
PREFIX, MIDDLE, SUFFIX = range(3)
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
TEXT, MARKS = range(2)

Piece = tuple[int, int, int]
EXAMPLE = {
    "n": pa.int64(),
    "form": pa.string(),
    "prefix_chars": pa.int64(),
    "middle_chars": pa.int64(),
    "pieces": pa.list_(pa.struct([("buffer", pa.int32()), ("start", pa.int64()), ("bytes", pa.int64())])),
    "output": pa.binary(),
    "output_sha256": pa.string(),
}
EXAMPLE_DDL = "n bigint, form string, prefix_chars bigint, middle_chars bigint, pieces array<struct<buffer:int,start:bigint,bytes:bigint>>, output string, output_sha256 string"


def cut(pieces: list[Piece], at: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces before byte ``at`` and those from it on; a piece across it becomes two."""
    before, after = [], []
    for buffer, start, size in pieces:
        head = min(max(at, 0), size)
        if head:
            before.append((buffer, start, head))
        if head < size:
            after.append((buffer, start + head, size - head))
        at -= size
    return before, after


def sentinel(part: int) -> Piece:
    return MARKS, 3 * part, 3


def arranged(parts: list[list[Piece]], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
    return [piece for part in ORDERS[form] for piece in (sentinel(part), *parts[part])]


def restoring(output: bytes, form: str) -> list[Piece]:
    """The pieces of an output that give the document back, in the document's order."""
    if form == "plain":
        return [(TEXT, 0, len(output))]
    order = ORDERS[form]
    marks = [output.index(SENTINELS[3 * part : 3 * part + 3]) for part in order]
    ends = [*marks[1:], len(output)]
    found = [(TEXT, mark + 3, end - mark - 3) for mark, end in zip(marks, ends, strict=True)]
    return [found[slot] for slot in np.argsort(order)]


def each_text(texts: pa.Array) -> Iterator[memoryview]:
    """The UTF-8 bytes of one text after the other, not copied."""
    data, offsets = text_bytes(texts)
    view = memoryview(data)
    for a, b in zip(offsets, offsets[1:], strict=False):
        yield view[a:b]


def stretches(text: memoryview, pieces: list[Piece]) -> Iterator[memoryview]:
    """The bytes that the pieces stand for, in order."""
    for buffer, start, size in pieces:
        source = text if buffer == TEXT else memoryview(SENTINELS)
        yield source[start : start + size]


def digest(text: memoryview, pieces: list[Piece]) -> str:
    """SHA-256 of what a piece table stands for, without putting it together."""
    state = hashlib.sha256()
    for stretch in stretches(text, pieces):
        state.update(stretch)
    return state.hexdigest()


def example(text: memoryview, draws: list[int], transformed: int, suffix_first: int) -> dict:
    """One document as an example: its lines, form, piece table, output and hash."""
    data = np.frombuffer(text, np.uint8)
    ends = np.append(0, np.flatnonzero(data == 10) + 1)
    if ends[-1] < len(data):
        ends = np.append(ends, len(data))
    n, pieces, form, chars = len(ends) - 1, [(TEXT, 0, len(data))], "plain", (None, None)
    raw = bytes(text)
    if n and draws[2] % 100 < transformed and not any(SENTINELS[k : k + 3] in raw for k in (0, 3, 6)):
        low, high = sorted(int(ends[d % (n + 1)]) for d in draws[:2])
        prefix, rest = cut(pieces, low)
        middle, suffix = cut(rest, high - low)
        form = "spm" if draws[3] % 100 < suffix_first else "psm"
        pieces = arranged([prefix, middle, suffix], form)
        starts = (data & 0xC0) != 0x80
        chars = int(starts[:low].sum()), int(starts[low:high].sum())
    return {
        "n": n,
        "form": form,
        "prefix_chars": chars[0],
        "middle_chars": chars[1],
        "pieces": [{"buffer": buffer, "start": start, "bytes": size} for buffer, start, size in pieces if size],
        "output": b"".join(stretches(text, pieces)),
        "output_sha256": digest(text, pieces),
    }


def middle_examples(docs: DataFrame, seed: int = 7, transformed: int = 100, suffix_first: int = 50) -> DataFrame:
    """Each document as a fill-in-the-middle example, cut at two line ends drawn from its id.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and repeated rows
    stay.  Of 100 documents about ``transformed`` are rearranged, ``suffix_first`` of
    100 of these as ``spm``.  NULL text is empty.  Empty texts and texts that hold a
    sentinel are left ``plain``.  A NULL ``doc_id`` draws like an empty one.

    Returns ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars`` and ``middle_chars`` (code points;
    NULL if plain), ``pieces``, ``output`` and ``output_sha256``.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    digits = F.sha2(name.cast("binary"), 256)
    draws = F.array(*(F.conv(F.substring(digits, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = zip(each_text(part.column("text")), part.column("draws").to_pylist(), strict=True)
            made = [example(text, drawn, transformed, suffix_first) for text, drawn in rows]
            columns = {name: pa.array([row[name] for row in made], kind) for name, kind in EXAMPLE.items()}
            columns["output"] = columns["output"].cast(pa.string())
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), **columns})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", draws.alias("draws")).mapInArrow(make, f"doc_id {kind}, {EXAMPLE_DDL}")


def restored(output: Column, form: Column) -> Column:
    """The document that an output was made from, by its form."""

    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        texts = (b"".join(stretches(text, restoring(bytes(text), form))) for text, form in zip(each_text(outputs), forms.to_pylist(), strict=True))
        return pa.array(texts, pa.binary()).cast(pa.string())

    restore.__annotations__ = {"outputs": pa.Array, "forms": pa.Array, "return": pa.Array}
    return F.arrow_udf(restore, "string")(output, form)


def middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Form and hashes of every document as a fill-in-the-middle example and restored from it."""
    made = middle_examples(spark.read.parquet(f"{folder}/documents.parquet"))
    back = F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", back.alias("restored_sha256"))

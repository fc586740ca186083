"""Byte-pair encoding of whole tables by way of their distinct words.

The same words fill every document, so each is encoded only once:

1. tasks split blocks of documents into words and write the texts down as numbers into
   the block's list of distinct words (:func:`word_blocks`);
2. the lists are dealt out by word, so that all blocks' copies of a word meet; there it
   is encoded once, and each list goes back as ids (:func:`encode_lists`);
3. the ids are joined to their block and put in the places of the words, and the
   tokenizer's pieces are joined to the ids to decode them (:func:`fill_in`).

Only packed numbers, word lists and ids are shuffled, never texts.

This holds for tokenizers that part words at white space and drop it, take digits one by
one, and part letters from punctuation other than apostrophes.  Their decoded text is
the pieces with one space between them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cidspark.llm.words import slices, text_bytes, word_hashes

BLOCK_BYTES = 16 << 20
# Text for each of the groups that the distinct words are dealt to.
GROUP_BYTES = 16 << 20
TOKENIZER_FILE = "word_bpe_49k.json"
SPACE, LETTER, DIGIT, MARK, OTHER = range(5)


def byte_kinds() -> np.ndarray:
    """The kind of each byte.  Apostrophes, bytes outside ASCII and those of control strings such as <|end|> bind to both sides."""
    kinds = np.full(256, OTHER, np.uint8)
    for b in range(33, 127):
        c = chr(b)
        kinds[b] = LETTER if c.isalpha() else DIGIT if c.isdigit() else OTHER if c in "'<|>" else MARK
    kinds[[9, 10, 11, 12, 13, 32]] = SPACE
    return kinds


def parted() -> np.ndarray:
    """Whether a word ends between two kinds of bytes, by five times the first plus the second."""
    ends = np.zeros((5, 5), bool)
    ends[SPACE, 1:] = ends[1:, SPACE] = ends[DIGIT, :] = ends[:, DIGIT] = ends[LETTER, MARK] = ends[MARK, LETTER] = True
    return ends.ravel()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, one after the other, and how many each text has."""
    data, offsets = text_bytes(texts)
    kinds = byte_kinds()[data]
    cut = np.zeros(len(data) + 1, bool)
    if len(data):
        cut[1:-1] = parted()[kinds[:-1] * 5 + kinds[1:]]
    cut[offsets] = True
    ends = np.flatnonzero(cut).astype(np.int32)
    starts = ends[:-1]
    pieces = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
    real = kinds[starts] != SPACE
    before = np.searchsorted(starts[real], offsets)
    return pieces.filter(pa.array(real)), np.diff(before)


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers as compressed bytes: all lowest bytes first, then the next ones."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.Codec("zstd", compression_level=6).compress(np.ascontiguousarray(planes), asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel()


def chosen(sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Places of the values of lists ``which`` in the flat values of lists of these ``sizes``."""
    starts, n = np.cumsum(sizes) - sizes, sizes[which]
    return np.repeat(starts[which] - (np.cumsum(n) - n), n) + np.arange(n.sum())


@lru_cache(maxsize=2)
def loaded(tokenizer: str) -> tuple[Tokenizer, pa.Array]:
    """The tokenizer of a tokenizer file's text, and its pieces by id."""
    model = Tokenizer.from_str(tokenizer)
    model.no_truncation()
    model.no_padding()
    pieces = {i: piece for piece, i in model.get_vocab(with_added_tokens=True).items()}
    return model, pa.array([pieces.get(i) for i in range(max(pieces) + 1)], pa.string())


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BLOCK_BYTES`` of text, however they came."""
    held, size = [], 0
    for part in slices(batches, "text", BLOCK_BYTES):
        if held and size + part.nbytes > BLOCK_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
        held.append(part)
        size += part.nbytes
    if held:
        yield pa.concat_batches(held)


def word_blocks(docs: DataFrame, groups: int) -> DataFrame:
    """Documents as numbers into the distinct words of their block.

    One row per block: ``block``, ``doc_ids``, ``lengths`` (words of each document), ``numbers`` (packed),
    and ``words``: the distinct words by group, joined by spaces.  Its name comes from its
    place and content, so a block read again has the same name only if it is the same.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nth, part in enumerate(gathered(batches)):
            words, lengths = split_words(part.column("text"))
            coded = words.dictionary_encode()
            group = (word_hashes(coded.dictionary, fold=False)[0] % np.uint64(groups)).astype(np.int32)
            order = pc.sort_indices(pa.table({"group": group, "word": coded.dictionary}), [("group", "ascending"), ("word", "ascending")]).to_numpy()
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order))
            numbers = packed(rank[coded.indices.to_numpy()])
            found, first = np.unique(group[order], return_index=True)
            listed = coded.dictionary.take(pa.array(order))
            lists = pc.binary_join(pa.ListArray.from_arrays(pa.array([*first, len(order)], pa.int32()), listed), " ")
            ids = part.column("doc_id").to_pylist()
            name = hashlib.blake2b(repr((TaskContext.get().partitionId(), nth, ids)).encode() + numbers, digest_size=8)
            yield pa.RecordBatch.from_pydict(
                {
                    "block": pa.array([int.from_bytes(name.digest(), "little", signed=True)], pa.int64()),
                    "doc_ids": pa.array([ids], pa.list_(part.column("doc_id").type)),
                    "lengths": pa.array([lengths], pa.list_(pa.int32())),
                    "numbers": pa.array([numbers], pa.binary()),
                    "words": pa.array([[{"group": g, "list": w} for g, w in zip(found.tolist(), lists.to_pylist(), strict=True)]], pa.list_(pa.struct([("group", pa.int32()), ("list", pa.string())]))),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(split, f"block bigint, doc_ids array<{kind}>, lengths array<int>, numbers binary, words array<struct<group:int,list:string>>")


def encode_lists(tokenizer: str) -> Callable[[pa.Table], pa.Table]:
    """Encodes the word lists of one group: each distinct word once, then every list from these."""

    def encode(lists: pa.Table) -> pa.Table:
        words = pc.split_pattern(lists.column("list").combine_chunks(), " ")
        coded = words.flatten().dictionary_encode()
        model, _ = loaded(tokenizer)
        distinct, ids, sizes = coded.dictionary.to_pylist(), [], []
        for at in range(0, len(distinct), 10_000):
            for found in model.encode_batch(distinct[at : at + 10_000], add_special_tokens=False):
                ids += found.ids
                sizes.append(len(found.ids))
        flat, counts = np.array(ids, np.uint32), np.array(sizes, np.int64)
        ends = np.cumsum(pc.list_value_length(words).to_numpy())
        parts = np.split(coded.indices.to_numpy(), ends[:-1])
        return pa.table(
            {
                "of_block": lists.column("block"),
                "group": lists.column("group"),
                "n_words": pa.array([len(part) for part in parts], pa.int32()),
                "sizes": pa.array([packed(counts[part]) for part in parts], pa.binary()),
                "ids": pa.array([packed(flat[chosen(counts, part)]) for part in parts], pa.binary()),
            }
        )

    return encode


def fill_in(tokenizer: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Puts the ids of its words in the places of a block's documents, and decodes them."""

    def fill(blocks: pa.Table, lists: pa.Table) -> pa.Table:
        sizes, ids = [np.zeros(0, np.uint32)], [np.zeros(0, np.uint32)]
        for row in lists.sort_by("group").to_pylist():
            sizes.append(unpacked(row["sizes"], row["n_words"]))
            ids.append(unpacked(row["ids"], int(sizes[-1].sum())))
        counts, flat = np.concatenate(sizes).astype(np.int64), np.concatenate(ids)
        if blocks.num_rows != 1 or len(counts) != blocks.column("n_words")[0].as_py():
            raise RuntimeError("the documents changed between two reads; write them to a table first")
        (row,) = blocks.to_pylist()
        lengths = np.array(row["lengths"], np.int64)
        numbers = unpacked(row["numbers"], int(lengths.sum()))
        tokens = flat[chosen(counts, numbers)]
        before = np.append(0, np.cumsum(counts[numbers]))[np.append(0, np.cumsum(lengths))]
        pieces = loaded(tokenizer)[1].take(pa.array(tokens))
        return pa.table(
            {
                "doc_id": pa.array(row["doc_ids"], blocks.schema.field("doc_ids").type.value_type),
                "n_tokens": pa.array(np.diff(before)),
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer((4 * before).astype(np.int32)), pa.py_buffer(tokens.astype("<u4"))]),
                "decoded": pc.binary_join(pa.ListArray.from_arrays(pa.array(before, pa.int32()), pieces), " "),
            }
        )

    return fill


def encoded_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every text, and the text that these ids decode to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and repeated rows
    stay.  It is read twice and must give the same rows in the same order, as files do;
    otherwise the job stops with an error.  ``tokenizer_path`` is a tokenizer file on the
    machine that plans the job.  Strings of special tokens in a text become these tokens;
    none are added.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers, the form
    that training shards take) and ``decoded``.  NULL and empty texts have no tokens
    and decode to empty text.
    """
    tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = word_blocks(docs, groups=8 + size // GROUP_BYTES)
    lists = blocks.select("block", F.inline("words"))
    known = lists.groupBy("group").applyInArrow(encode_lists(tokenizer), "of_block bigint, group int, n_words int, sizes binary, ids binary")
    n_words = F.aggregate("words", F.lit(0), lambda n, w: n + F.size(F.split(w["list"], " ")))
    texts = blocks.select("block", "doc_ids", "lengths", "numbers", n_words.alias("n_words"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(fill_in(tokenizer), f"doc_id {kind}, n_tokens bigint, ids binary, decoded string")


def token_digests(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Number and hash of the tokens of every document, and the hash of its decoded text."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    found = encoded_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))

"""Packing: documents concatenated and cut into training sequences of equal length.

Every document becomes token ids plus an end-of-text id. The documents stand
one after another in a single stream of tokens, which is cut every `length`
tokens, so only the last sequence can be short. Positions in the stream come
from a two-pass prefix sum: each task counts its own tokens while it writes
them, and the sum of the tasks before it gives where its stretch begins. A
document that crosses a cut leaves a piece on either side.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.llm.texts import WordMemo, sliced, stored, text_slices

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1

TOKENS_SCHEMA = "doc_id long, ids binary, doc_tokens long, task int, task_start long"
PIECES_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ]
)


# Small Latin letters, then at most one full stop or comma.
PLAIN_WORD = re.compile(r"([a-z\xdf-\xf6\xf8-\xff]+)([.,]?)")


# Marks that join with a small letter, but not with its capital.
SMALL_ONLY = "\u0308\u030a\u030c\u0331\u0344"


def small_letters(text: str) -> str:
    """`text` with A-Z in lower case; as it is, if it may name a special token or
    would then have letters that its capitals do not make."""
    if "<|" in text or any(mark in text for mark in SMALL_ONLY):
        return text
    return text.encode().lower().decode()


@lru_cache(maxsize=2)
def _word_ids(tokenizer_json: str) -> WordMemo:
    """Ids, as bytes, of text between blanks, remembered by worker."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model, letters = tokenizer.model, {}

    def as_bytes(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def whole(text: str) -> bytes:
        return as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)

    marks = {m: whole(m) for m in ("", ".", ",")}
    # How the vocabulary writes a letter, taken from its own pre-tokenizer.
    for c in map(chr, [*range(ord("a"), ord("z") + 1), *range(0xDF, 0x100)]):
        letters[ord(c)] = tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] if c.isalpha() else c

    def encode(words: list[str]) -> Iterator[bytes]:
        for word in words:
            # Normalising and splitting leave a word of small Latin letters as
            # it is, so it goes straight to the merges.
            if m := PLAIN_WORD.fullmatch(word):
                ids = [t.id for t in model.tokenize(m[1].translate(letters))]
                yield as_bytes(ids) + marks[m[2]]
            else:
                yield whole(word)

    return WordMemo(encode)


def encode_between_blanks(texts: pa.Array, tokenizer_json: str) -> Iterator[bytes]:
    """Token ids of each text, as little-endian unsigned 32-bit integers.

    For byte-level vocabularies in lower case that drop white space and never
    join across it: a blank or a line end then separates texts that can be
    encoded on their own.
    """
    memo = _word_ids(tokenizer_json)
    for part in text_slices(texts):
        words = [small_letters(t or "").replace("\n", " ").split(" ") for t in part.to_pylist()]
        memo.learn(w for text in words for w in text)
        for text in words:
            yield b"".join(map(memo.__getitem__, text))


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int = END_OF_TEXT) -> DataFrame:
    """Token ids of each document with `end_id` last, and its place among its task's tokens.

    A null text counts as empty and yields `end_id` alone. Needs `doc_id` and
    `text`; other columns are left out.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, place = TaskContext.get().partitionId(), 0
        for batch in sliced(batches, "text"):
            ids = [x + end for x in encode_between_blanks(batch.column("text"), tokenizer_json)]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            starts = place + np.cumsum(sizes) - sizes
            place += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(sizes),
                 pa.array(np.full(len(ids), task, np.int32)), pa.array(starts)],
                names=["doc_id", "ids", "doc_tokens", "task", "task_start"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, TOKENS_SCHEMA)


def pack(tokens: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents in sequences of `length` tokens, from stored `tokenize` rows.

    One row for each piece: where it starts in its document (`start`), its
    `length` and `ids`, and its place (`sequence_id`, `offset`). Sequences are
    numbered from 0 and filled without gaps. Rows that are equal in the input
    are packed as often as they occur; no rows give no pieces.
    """
    totals = tokens.groupBy("task").agg(F.sum("doc_tokens").alias("n")).orderBy("task").collect()
    # One number for each task that wrote tokens.
    task_ids = np.array([r.task for r in totals], np.int64)
    sizes = np.array([r.n for r in totals], np.int64)
    begins = np.cumsum(sizes) - sizes

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "ids"):
            task, within, n = (batch.column(c).to_numpy() for c in ("task", "task_start", "doc_tokens"))
            first = begins[np.searchsorted(task_ids, task)] + within
            windows = (first + n - 1) // length - first // length + 1
            row = np.repeat(np.arange(len(n)), windows)
            window = first[row] // length + np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            begin = np.maximum(first[row], window * length)
            size = np.minimum((first + n)[row], (window + 1) * length) - begin
            start = begin - first[row]
            ids = batch.column("ids").to_pylist()
            pieces = [ids[r][4 * a : 4 * (a + s)] for r, a, s in zip(row, start, size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(size),
                 pa.array(pieces, pa.binary()), pa.array(n[row]), pa.array(window), pa.array(begin - window * length)],
                names=PIECES_SCHEMA.names,
            )

    return tokens.mapInArrow(cut, PIECES_SCHEMA)


def packed_sequences(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize `docs`, store the tokens, and pack them; see `pack`."""
    return pack(stored(tokenize(docs, tokenizer_json), "tokens"), length)

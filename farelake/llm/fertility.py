"""Text quality from how a tokenizer copes with it.

A vocabulary trained on ordinary prose spells ordinary prose in few, varied
tokens. Noise, markup, shouting and endless repetition need more tokens for
each character, fall back to single bytes, or use few different tokens. Each
document is held against the bands that documents of its language keep to.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.llm.texts import WordMemo, stored, struct_array, struct_of, text_slices

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"

# How far a measure may lie from the median of its language, in widths of the
# middle half of that language's documents.
BAND_WIDTHS = 2.5
# Three standard errors of a mean over tokens whose lengths spread by about one
# character: short documents may stray further, by this over the root of their tokens.
STRAY = 3.0
# Tokens over which variety is judged at once. Long texts repeat more of their
# words than short ones, so variety over a whole text would fall with its length.
STRETCH = 256
# Emoji or a foreign name may take single bytes in any language.
BYTE_SHARE = 0.05

MEASURES = ("chars_per_token", "byte_share", "token_variety")

LONG, DOUBLE = T.LongType(), T.DoubleType()
COUNTS = struct_of(
    n_words=LONG, word_chars=LONG, n_symbols=LONG, n_dup_lines=LONG, n_repeat_words=LONG, n_tokens=LONG,
    chars_per_token=DOUBLE, byte_share=DOUBLE, token_variety=DOUBLE,
)


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> tuple[WordMemo, np.ndarray]:
    """Ids of each word, as bytes, and which ids stand for a single byte."""
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_proto=model)

    def encode(words: list[bytes]) -> Iterator[bytes]:
        for ids in sp.encode([w.decode() for w in words], num_threads=1):
            yield array("I", ids).tobytes()

    is_byte = np.array([sp.is_byte(i) for i in range(sp.get_piece_size())])
    return WordMemo(encode), is_byte


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a run of `window` words found at least twice in the text."""
    runs = list(zip(*(words[k:] for k in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    twice = np.array([counts[r] > 1 for r in runs])
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[k : k + len(runs)] |= twice
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    return len(lines) - len(set(lines))


def token_measures(ids: np.ndarray, is_byte: np.ndarray, chars: int) -> tuple[float, float, float]:
    """Characters per token, share of byte tokens, and token variety.

    Variety is the entropy of the tokens over the most that so many tokens could
    have, averaged over equal stretches of at most `STRETCH` tokens.
    """
    n = len(ids)
    if n == 0:
        return 0.0, 0.0, 0.0
    if n == 1:
        return float(chars), float(is_byte[ids[0]]), 1.0
    stretch = np.arange(n) * -(-n // STRETCH) // n
    ordered = np.sort(stretch << 32 | ids)
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    counts = np.diff(first, append=n)
    size = np.bincount(stretch)
    lost = np.bincount(ordered[first] >> 32, counts * np.log2(counts)) / size
    variety = np.average(1 - lost / np.log2(size), weights=size)
    return chars / n, float(is_byte[ids].mean()), float(variety)


def measures(text: Column, model: bytes) -> Column:
    """Word, line and token counts of a text, as a struct; null counts as empty."""

    @F.arrow_udf(COUNTS)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo, is_byte = _pieces(model)
        for batch in batches:
            rows = []
            for part in text_slices(batch):
                texts = [t or "" for t in part.to_pylist()]
                words = [t.encode().split() for t in texts]
                memo.learn(w for text in words for w in text)
                for text, own in zip(texts, words):
                    chars = len(text) - sum(map(text.count, BLANKS))
                    ids = np.frombuffer(b"".join(map(memo.__getitem__, own)), np.uint32)
                    rows.append(
                        (len(own), chars, sum(map(text.count, SYMBOLS)), repeated_lines(text),
                         repeated_words(own), len(ids), *token_measures(ids, is_byte, chars))
                    )
            yield struct_array(rows, COUNTS)

    return run(text)


def judged(docs: DataFrame, model: bytes, widths: float = BAND_WIDTHS) -> DataFrame:
    """`doc_id`, `lang`, the measures of each document, and `in_band`.

    The bands come from all documents of a language: characters per token may
    lie `widths` middle halves to either side of the median, the share of byte
    tokens only so far above it and the variety of tokens only so far below it.
    Documents without a language share bands. One without words is out of band.
    """
    found = stored(docs.select("doc_id", "lang", measures(F.col("text"), model).alias("m")), "fertility")
    flat = found.select("doc_id", "lang", "m.*")
    bands = flat.where("n_words > 0").groupBy(F.col("lang").alias("band_lang")).agg(
        *(F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"{m}_q") for m in MEASURES)
    )

    def above(m: str) -> Column:
        return F.col(m) - F.col(f"{m}_q")[1]

    def room(m: str) -> Column:
        return widths * (F.col(f"{m}_q")[2] - F.col(f"{m}_q")[0])

    stray = STRAY / F.sqrt(F.greatest("n_tokens", F.lit(1)))
    inside = (
        (F.col("n_words") > 0)
        & (F.abs(above("chars_per_token")) <= F.greatest(room("chars_per_token"), stray))
        & (above("byte_share") <= F.greatest(room("byte_share"), stray, F.lit(BYTE_SHARE)))
        & (-above("token_variety") <= room("token_variety"))
    )
    joined = flat.join(bands, flat["lang"].eqNullSafe(bands["band_lang"]), "left")
    return joined.select(*flat.columns, F.coalesce(inside, F.lit(False)).alias("in_band"))


def read_model(folder: str, name: str = "piece_bpe_32k.model") -> bytes:
    with open(os.path.join(folder, name), "rb") as f:
        return f.read()

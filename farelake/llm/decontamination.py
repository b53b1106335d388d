"""Passages of test items in documents, by a multi-pattern search that skips.

Every run of ten words of a test item is a string to search for. A table tells,
for the last three words of a place, how far the next place lies where a string
can end at all; most places of a clean text are never looked at. Where a string
may end, those with the same last words and first word are compared with the
text itself. The search goes over many stretches of text in step.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.texts import stored, text_slices
from farelake.llm.words import HASHED_BYTES, MIX, Words, words_of

WINDOW = 10
# Words that select a shift.
BLOCK = 3
# Text of test items searched for in one pass; its tables take some ten times as much.
PASS_BYTES = 8 << 20
# Words of text that one step of the search goes over at a time.
STRETCH = 128

FOUND = "struct<n_words:bigint, passages:array<struct<first:bigint,stop:bigint>>, items:array<string>>"


def _block(key: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` words that end at each place."""
    out = key[last]
    for k in range(1, size):
        out = (out ^ (out >> np.uint64(31))) * MIX + key[last - k]
    return out * MIX


@dataclass(frozen=True)
class Strings:
    """Different strings of `length` words, ready to be searched for."""

    length: int
    shift: np.ndarray  # by the top bits of a block's hash: places to the next possible end
    bucket: np.ndarray  # sorted: hash of the last words and the first one
    texts: list[bytes]  # in order of `bucket`
    owners: list[list[int]]  # the items with each string

    @property
    def block(self) -> int:
        return min(BLOCK, self.length)

    @classmethod
    def of(cls, length: int, owners: dict[bytes, set[int]]) -> Strings:
        texts = list(owners)
        words = words_of(pa.array([t.decode() for t in texts]))
        key = words.key.reshape(len(texts), length)
        block = min(BLOCK, length)
        bits = max(10, math.ceil(math.log2(8 * len(texts) * length)))
        most = length - block + 1
        shift = np.full(1 << bits, most, np.uint8)
        flat, first = words.key, np.arange(len(texts)) * length
        for place in range(block - 1, length):
            slot = _block(flat, first + place, block) >> np.uint64(64 - bits)
            np.minimum.at(shift, slot, np.uint8(length - 1 - place))
        bucket = _block(flat, first + length - 1, block) ^ key[:, 0]
        order = np.argsort(bucket, kind="stable")
        return cls(length, shift, bucket[order], [texts[k] for k in order], [sorted(owners[texts[k]]) for k in order])

    def places(self, key: np.ndarray) -> np.ndarray:
        """Where in a row of words a string may end."""
        last = np.arange(self.length - 1, len(key), STRETCH)
        stop = np.minimum(last + STRETCH, len(key))
        drop = np.uint64(64 - int(math.log2(len(self.shift))))
        found = [last[:0]]
        while len(last):
            shift = self.shift[_block(key, last, self.block) >> drop]
            found.append(last[shift == 0])
            last = last + np.maximum(shift, 1)
            on = last < stop
            last, stop = last[on], stop[on]
        return np.concatenate(found)

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The last word of each occurrence, and which string it is."""
        last = self.places(words.key)
        first = last - self.length + 1
        one_text = words.text[first] == words.text[last]
        first, last = first[one_text], last[one_text]
        bucket = _block(words.key, last, self.block) ^ words.key[first]
        low, high = np.searchsorted(self.bucket, bucket), np.searchsorted(self.bucket, bucket, side="right")
        many = high - low
        place = np.repeat(np.arange(len(last)), many)
        string = np.arange(len(place)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
        start, end = words.start[first].tolist(), words.end[last].tolist()
        same = np.fromiter(
            (words.data[start[p] : end[p]] == self.texts[s] for p, s in zip(place.tolist(), string.tolist())), bool, len(place)
        )
        return last[place[same]], string[same]


def strings_of(texts: pa.Array) -> list[Strings]:
    """The strings of all items, one table for each length; an item of fewer than ten words is one string."""
    words = words_of(texts)
    owners: dict[int, dict[bytes, set[int]]] = defaultdict(lambda: defaultdict(set))
    bounds = np.searchsorted(words.text, np.arange(len(texts) + 1))
    for item, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        length = min(WINDOW, high - low)
        for first in range(low, high - length + 1) if length else ():
            owners[length][words.data[words.start[first] : words.end[first + length - 1]]].add(item)
    return [Strings.of(length, found) for length, found in sorted(owners.items())]


def _listed(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def search(texts: pa.Array, strings: list[Strings], ids: pa.Array) -> pa.StructArray:
    """Per text: its words, the passages found as ranges of words, and the items they are from."""
    words = words_of(texts)
    edges = np.zeros(len(words.key) + 1, np.int64)
    pairs = set()
    for table in strings:
        last, string = table.occurrences(words)
        np.add.at(edges, last - table.length + 1, 1)
        np.add.at(edges, last + 1, -1)
        for text, s in set(zip(words.text[last].tolist(), string.tolist())):
            pairs.update((text, item) for item in table.owners[s])
    begin = np.searchsorted(words.text, np.arange(len(texts) + 1))
    hit = np.cumsum(edges[:-1]) > 0
    new = np.diff(words.text, prepend=-1) != 0
    first = np.flatnonzero(hit & (new | ~np.roll(hit, 1)))
    stop = np.flatnonzero(hit & (np.roll(new, -1) | ~np.roll(hit, -1))) + 1
    origin = begin[words.text[first]]
    passages = pa.StructArray.from_arrays([pa.array(first - origin), pa.array(stop - origin)], names=["first", "stop"])
    found = np.array(sorted(pairs), np.int64).reshape(-1, 2)
    rows = np.arange(len(texts) + 1)
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(begin)), _listed(np.searchsorted(words.text[first], rows), passages),
         _listed(np.searchsorted(found[:, 0], rows), ids.take(pa.array(found[:, 1])))],
        names=["n_words", "passages", "items"],
    )


def passages_of(text: Column, items: pa.Table, spark) -> Column:
    """The passages of `items` (item_id, text) in a text column; see `search`."""
    shared = spark.sparkContext.broadcast((strings_of(items["text"].combine_chunks()), items["item_id"].combine_chunks()))

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        strings, ids = shared.value
        for batch in batches:
            parts = [search(part, strings, ids) for part in text_slices(batch, HASHED_BYTES)]
            yield pa.concat_arrays(parts) if parts else search(batch, strings, ids)

    return find(text)


def shared_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All columns of `docs` as the struct `doc`, with what they share with `benchmark`.

    n_words: words of the text; n_hit: those inside a passage of a test item;
    items: ids of these test items, as distinct strings in order; passages: the
    ranges of words, one list for each pass. Texts that are null or without a
    word have none. Items without an id count as one, which is null. Rows that
    repeat are judged each on its own.

    Items are searched for in passes of `PASS_BYTES`, by id, so the tables sent to
    the workers are bounded however large the benchmark is.
    """
    named = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    out = docs.select(F.struct("*").alias("doc"))
    for k in range(passes):
        found = passages_of(F.col("doc.text"), named.where(part == k).toArrow(), docs.sparkSession)
        out = out.withColumn(f"found_{k}", found)
        if k + 1 < passes:
            out = stored(out, "passages")
    each = [F.col(f"found_{k}") for k in range(passes)]
    spans = F.array_sort(F.flatten(F.array(*(f["passages"] for f in each))))
    # Ranges of different passes may overlap: each adds what lies beyond those before it.
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end"))
    covered = F.aggregate(
        spans, start,
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(s["stop"] - F.greatest(s["first"], acc["end"]), F.lit(0))).alias("n"),
            F.greatest(acc["end"], s["stop"]).alias("end"),
        ),
        lambda acc: acc["n"],
    )
    return out.select(
        "doc", each[0]["n_words"].alias("n_words"), covered.alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*(f["items"] for f in each))))).alias("items"),
        F.array(*(f["passages"] for f in each)).alias("passages"),
    )

"""Near-duplicate documents by SimHash fingerprints.

Texts that share most of their word shingles have fingerprints that differ in
few bits. Pairs within a distance are found by meeting in the middle: every
fingerprint sends out all variants within half the distance, and two that are
close enough send out a common one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.components import connected_components
from farelake.llm.texts import stored, text_slices

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BITS = 64


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text, as a signed 64-bit integer.

    A bit is set if it is set in over half of the hashes of all shingles. A text
    shorter than a shingle counts as one; without words the fingerprint is 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
    hashes = [xxhash.xxh64_intdigest(s, HASH_SEED) for s in map(b" ".join, shingles)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """`simhash` of a text column; null counts as empty."""

    @F.arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [simhash(t or "", shingle_words) for part in text_slices(batch) for t in part.to_pylist()]
            yield pa.array(found, pa.int64())

    return run(text)


def _masks(radius: int) -> list[int]:
    """All 64-bit patterns with at most `radius` bits set, as signed integers."""
    found = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in found]


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct `fingerprint`s at most `max_bits` apart.

    Of those that meet at a variant, all are linked to the smallest one, not to
    each other: they are in reach of each other all the same. One side goes half
    the distance, rounded up, the other half rounded down, so whatever meets is
    within `max_bits`.
    """
    far, near = (max_bits + 1) // 2, max_bits // 2
    sent = fingerprints.select("fingerprint", F.explode(F.lit(_masks(far))).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"),
        (F.bit_count("mask") <= near).alias("close"),
    )
    # A variant is within reach of a fixed number of fingerprints.
    centre = F.min(F.when(F.col("close"), F.col("fingerprint"))).over(Window.partitionBy("variant"))
    met = sent.select(F.col("fingerprint").alias("a"), centre.alias("b")).where("a <> b")
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """`doc_id`, `fingerprint` (64-bit integer) and `component_id` of every row of `docs`.

    The component is the smallest doc_id that can be reached over links of at
    most `max_bits`, the row's own included. Each row goes by its own text, also
    where a doc_id repeats or is null.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "prints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-prints")
    components = connected_components(near_links(distinct, max_bits))
    linked = distinct.join(components, distinct["fingerprint"] == components["node"])
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    moved = linked.join(least, "component").select("fingerprint", "component_id")
    of_print = distinct.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "least").alias("component_id")
    )
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """`docs` with one document of each component, the one with the smallest doc_id.

    Rows that repeat both doc_id and text are left once. Rows without a doc_id
    stay, apart from that, and so does a doc_id with a text that is to be kept.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    gone = found.groupBy("doc_id").agg(F.every(F.expr("doc_id <> component_id")).alias("gone")).where("gone")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])

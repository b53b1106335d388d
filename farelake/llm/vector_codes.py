"""Vectors compressed to a few bytes: each part is replaced by the nearest entry of a codebook.

The codebooks are learned from all vectors in rounds of assigning parts and
averaging them, in whole numbers, so the result does not depend on how the rows
are spread. The nearest entry is found with a tree over the entries: split
points know how far the entries below each other split point lie from them, and
a part's distance to a split point rules out whole subtrees. Only subtrees that
cannot hold the nearest entry are left out, and all that are left are compared
in whole numbers, so ties are settled exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Components beyond this would not leave room for sums of squares in 64 bits.
LARGEST = 1 << 15
SPLITS = 4
# Parts compared at once.
SLICE_ROWS = 1 << 13


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return vector.isNotNull() & F.forall(vector, finite)


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of whole numbers, `SCALE` to one, each rounded down."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    if len(flat) % max(len(vectors), 1) or len(flat) // max(len(vectors), 1) % PARTS:
        raise ValueError(f"vectors must have one length, a multiple of {PARTS}")
    if len(flat) and np.abs(flat).max() > LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST} of zero")
    return np.floor(flat * SCALE).astype(np.int64).reshape(len(vectors), -1)


def squared_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


@dataclass(frozen=True)
class EntryTree:
    """The entries of a codebook below a few split points, which are entries themselves.

    near, far: for each split point and subtree, the least and greatest distance
    between them, rounded down and up.
    """

    entries: np.ndarray
    splits: np.ndarray
    below: list[np.ndarray]
    near: np.ndarray
    far: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray) -> EntryTree:
        between = squared_distance(entries[:, None], entries[None])
        splits = [0]
        while len(splits) < min(SPLITS, len(entries)):  # each far from those before it
            splits.append(int(between[splits].min(axis=0).argmax()))
        splits = np.unique(splits)
        home = splits[between[splits].argmin(axis=0)]
        home[splits] = splits
        below = [np.flatnonzero(home == s) for s in splits]
        root = np.sqrt(between[splits].astype(np.float64))
        near = np.array([[np.floor(r[b].min()) - 1 for b in below] for r in root])
        far = np.array([[np.ceil(r[b].max()) + 1 for b in below] for r in root])
        return cls(entries, splits, below, near, far)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, the first of equally near ones, and its squared distance."""
        best = np.full(len(points), np.iinfo(np.int64).max)
        index = np.zeros(len(points), np.int64)
        open_ = np.ones((len(points), len(self.below)), bool)
        for k, split in enumerate(self.splits):
            rows = np.flatnonzero(open_[:, k])
            found = squared_distance(points[rows], self.entries[split])
            self._keep(best, index, rows, found, split)
            # An entry nearer than the best one lies within that distance of the point, so
            # its distance to the split point differs from the point's by no more.
            to_split, reach = np.sqrt(found.astype(np.float64))[:, None], np.sqrt(best[rows].astype(np.float64))[:, None] + 1
            open_[rows] &= (self.near[k] <= to_split + reach) & (self.far[k] >= to_split - reach)
        for k, (split, entries) in enumerate(zip(self.splits, self.below)):
            rows = np.flatnonzero(open_[:, k])
            for entry in entries[entries != split]:
                self._keep(best, index, rows, squared_distance(points[rows], self.entries[entry]), entry)
        return index, best

    @staticmethod
    def _keep(best: np.ndarray, index: np.ndarray, rows: np.ndarray, found: np.ndarray, entry: int) -> None:
        better = (found < best[rows]) | ((found == best[rows]) & (entry < index[rows]))
        best[rows[better]], index[rows[better]] = found[better], entry


def _parts(rows: np.ndarray) -> Iterator[np.ndarray]:
    return iter(np.split(rows, PARTS, axis=1))


def first_codebooks(vectors: DataFrame) -> np.ndarray:
    """Codebooks of the parts of the vectors with the smallest ids, in order; (part, entry, position)."""
    first = vectors.orderBy("id", "vector").limit(ENTRIES).toArrow()
    rows = whole_numbers(first["vector"].combine_chunks())
    return np.stack(list(_parts(rows)))


def improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them.

    Each task hands on at most one sum for each entry. An entry that is nearest to
    no part stays as it is.
    """
    shared = vectors.sparkSession.sparkContext.broadcast([EntryTree.of(book) for book in codebooks])
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width), np.int64)
        counts = np.zeros((parts, entries), np.int64)
        for batch in batches:
            for low in range(0, len(batch), SLICE_ROWS):
                rows = whole_numbers(batch.column(0).slice(low, SLICE_ROWS))
                for part, (tree, points) in enumerate(zip(shared.value, _parts(rows))):
                    index, _ = tree.nearest(points)
                    np.add.at(sums[part], index, points)
                    counts[part] += np.bincount(index, minlength=entries)
        used = np.argwhere(counts)
        yield pa.RecordBatch.from_pydict(
            {"part": used[:, 0], "entry": used[:, 1], "n": counts[counts > 0], "sums": list(sums[counts > 0])}
        )

    found = vectors.select("vector").mapInArrow(run, "part long, entry long, n long, sums array<bigint>")
    total = [F.sum(F.col("sums")[k].cast("decimal(38,0)")).alias(f"s{k}") for k in range(width)]
    out = codebooks.copy()
    for r in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *total).collect():
        out[r.part, r.entry] = [int(r[f"s{k}"]) // r.n for k in range(width)]
    return out


def codes(vector: Column, codebooks: np.ndarray, spark) -> Column:
    """A struct of the code of a vector, two hex digits for each part, and the squared error."""
    shared = spark.sparkContext.broadcast([EntryTree.of(book) for book in codebooks])

    @F.arrow_udf("struct<code:string,error:bigint>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            code, error = [], []
            for low in range(0, len(batch), SLICE_ROWS):
                rows = whole_numbers(batch.slice(low, SLICE_ROWS))
                found = [tree.nearest(points) for tree, points in zip(shared.value, _parts(rows))]
                digits = np.stack([index for index, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                code += [digits[k : k + 2 * PARTS] for k in range(0, len(digits), 2 * PARTS)]
                error += sum(distance for _, distance in found).tolist()
            yield pa.StructArray.from_arrays([pa.array(code, pa.string()), pa.array(error, pa.int64())], names=["code", "error"])

    return encode(vector)


def compressed(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """`vectors` (id, vector, ...) with `code` and `error`, and the codebooks.

    Vectors that are null or hold null or non-finite components are left out.
    Fewer vectors than entries give smaller codebooks; without any there are none,
    and no rows. Vectors of another length, or components beyond `LARGEST`, raise.
    """
    kept = vectors.where(usable(F.col("vector")))
    if kept.isEmpty():
        return kept.select("*", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")), np.zeros((PARTS, 0, 0), np.int64)
    codebooks = first_codebooks(kept)
    for _ in range(ROUNDS):
        codebooks = improved(kept, codebooks)
    return kept.withColumn("found", codes(F.col("vector"), codebooks, vectors.sparkSession)).select("*", "found.*").drop("found"), codebooks


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

"""Exact top-k search by inner product: a Voronoi join of queries and candidates.

Vectors are grouped by their nearest pivot. What is known of a group, its size
and how far its members lie from the pivot, bounds every score between a group
of queries and a group of candidates. Candidates are only sent to the groups of
queries for which they could make the first k; there, matrix products score them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.llm.texts import stored, struct_array, struct_of

PIVOTS = 16
# Vectors of one block at most about; a block is solved at once by one task.
BLOCK_ROWS = 8192
# Queries whose scores are in memory at the same time.
SCORED_ROWS = 256

NEAREST = struct_of(cell=T.LongType(), radius=T.DoubleType())
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """`vec_id` and `v`, the vector times `scale`, rounded down to whole numbers.

    Rows without an id, and vectors that are null or hold a null or an infinite
    or undefined component, are left out. Repeated ids count once, with the
    smallest of their vectors. Shorter vectors are filled up with zeros.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    whole = F.transform(x, lambda c: F.floor(c * scale).cast("long"))
    once = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    ).agg(F.min(whole).alias("v"))
    kept = stored(once, "vectors")
    size = kept.agg(F.max(F.size("v"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("v"))
    return kept.select("vec_id", F.concat("v", zeros).alias("v"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix of floating-point numbers."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def nearest(v: Column, pivots: np.ndarray) -> Column:
    """The number of the nearest pivot and the distance to it."""

    @F.arrow_udf(NEAREST)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = matrix(batch)
            cell = ((pivots**2).sum(axis=1) - 2 * x @ pivots.T).argmin(axis=1)
            radius = np.sqrt(((x - pivots[cell]) ** 2).sum(axis=1))
            yield struct_array(list(zip(cell.tolist(), radius.tolist())), NEAREST)

    return run(v)


def needed_cells(
    pivots: np.ndarray, radius: np.ndarray, rows: np.ndarray, query_radius: np.ndarray, k: int
) -> np.ndarray:
    """Which cells of candidates (columns) each cell of queries (rows) has to see.

    A score differs from that of the two pivots by no more than the distances
    allow. Cells whose lowest possible scores already give k candidates besides
    the query itself set the mark that other cells must be able to reach.
    """
    norm = np.sqrt((pivots**2).sum(axis=1))
    between = pivots @ pivots.T
    room = np.outer(query_radius, norm + radius) + np.outer(norm, radius)
    room += 1e-6 * (1 + np.abs(between) + room)
    lowest, highest = between - room, between + room
    needed = np.zeros_like(between, bool)
    for q in range(len(pivots)):
        order = np.argsort(-lowest[q])
        enough = np.searchsorted(np.cumsum(rows[order]), k + 1)
        mark = lowest[q, order[enough]] if enough < len(order) else -np.inf
        needed[q] = (highest[q] >= mark) & (rows > 0)
    return needed


def best_of_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k best candidates of a block for each query; ties go to the smaller id."""
    candidates = candidates.sort_by("vec_id")
    ids, x = candidates["vec_id"].to_numpy(), matrix(candidates["v"])
    query_ids, q = queries["vec_id"].to_numpy(), matrix(queries["v"])
    found = []
    for at in range(0, len(q), SCORED_ROWS):
        # Whole numbers of this size are exact in floating point.
        scores = q[at : at + SCORED_ROWS] @ x.T
        scores[query_ids[at : at + SCORED_ROWS, None] == ids] = -np.inf
        last = np.partition(scores, -k, axis=1)[:, -k, None] if k < len(ids) else -np.inf
        above, level = scores > last, scores == last
        taken = above | (level & (level.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True)))
        row, column = np.nonzero(taken & (scores > -np.inf))
        found.append((query_ids[at + row], ids[column], scores[row, column].astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 64) -> DataFrame:
    """The `k` highest inner products of each query with all other vectors.

    `vectors` has `vec_id` and `embedding`; see `whole_vectors` for what takes
    part. Returns `query_id`, `rank` from 1, `vec_id` and `score`; ties go to the
    smaller id. Fewer than k other vectors give fewer rows.
    """
    whole = whole_vectors(vectors, scale)
    pivots = [r.v for r in whole.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).collect()]
    if not pivots:
        return whole.select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score")
        ).limit(0)
    centres = np.array(pivots, float)
    placed = stored(
        whole.select("vec_id", "v", is_query.alias("is_query"), nearest(F.col("v"), centres).alias("at")), "placed"
    ).select("vec_id", "v", "is_query", "at.cell", "at.radius")
    summary = placed.groupBy("cell").agg(
        F.count("*").alias("n"), F.max("radius").alias("radius"),
        F.count_if("is_query").alias("queries"), F.max(F.when(F.col("is_query"), F.col("radius"))).alias("query_radius"),
    )
    rows, queries, radius, query_radius = np.zeros((4, len(centres)))
    for r in summary.collect():
        rows[r.cell], queries[r.cell], radius[r.cell], query_radius[r.cell] = r.n, r.queries, r.radius, r.query_radius or 0
    needed = needed_cells(centres, radius, rows, query_radius, k) & (queries > 0)[:, None]
    blocks, query_blocks = (np.ceil(n / BLOCK_ROWS).astype(int) for n in (rows, queries))

    def at_cell(values: list, kind: str) -> Column:
        return F.element_at(F.lit(values).cast(f"array<{kind}>"), F.col("cell").cast("int") + 1)

    def sent(side: str, own: np.ndarray, other_side: str, other: np.ndarray, see: np.ndarray) -> DataFrame:
        """Each row once for every block of the other side that it has to meet."""
        seen = F.explode(at_cell([np.flatnonzero(row).tolist() for row in see], "array<int>"))
        block = F.pmod(F.xxhash64("vec_id"), at_cell(np.maximum(own, 1).tolist(), "long"))
        met = placed.select(
            "vec_id", "v", "is_query", F.col("cell").alias(side), block.alias(f"{side}_block"), seen.alias("cell")
        )
        blocks = F.explode(F.sequence(F.lit(0).cast("long"), at_cell((other - 1).tolist(), "long")))
        return met.select("*", blocks.alias(f"{other_side}_block")).withColumnRenamed("cell", other_side)

    left = sent("queries", query_blocks, "candidates", blocks, needed).where("is_query")
    right = sent("candidates", blocks, "queries", query_blocks, needed.T)
    keys = [F.col(c).cast("long") for c in ("queries", "queries_block", "candidates", "candidates_block")]
    solved = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda q, c: best_of_block(q, c, k), FOUND
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = solved.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

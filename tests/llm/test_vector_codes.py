"""Compressed vectors against plain Python. All vectors are made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.llm.vector_codes import EntryTree, compressed


def plain(rows):
    """Codes, errors and codebooks of {id: vector}, one comparison at a time."""
    whole = {k: [math.floor(4096 * x) for x in v] for k, v in sorted(rows.items())}
    width = len(next(iter(whole.values()))) // 8
    parts = {k: [v[p * width : (p + 1) * width] for p in range(8)] for k, v in whole.items()}
    books = [[parts[k][p] for k in list(parts)[:16]] for p in range(8)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            mine = [nearest(v[p], book)[1] for v in parts.values()]
            for i in range(len(book)):
                of = [v[p] for v, m in zip(parts.values(), mine) if m == i]
                if of:
                    book[i] = [sum(c) // len(of) for c in zip(*of)]
    found = {k: [nearest(v[p], books[p]) for p in range(8)] for k, v in parts.items()}
    return {k: ("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for k, f in found.items()}, books


@pytest.mark.parametrize("n", [1, 5, 200])
def test_codes_equal_plain_python(spark, n):
    rnd = random.Random(n)
    rows = {3 * k: [rnd.choice([-0.5, 0.0, 0.25, rnd.gauss(0, 1)]) for _ in range(16)] for k in range(n)}
    rows |= {3 * k + 1: rows[3 * k] for k in range(0, n, 4)}
    odd = [(1000, None), (1001, [None] * 16), (1002, [float("nan")] * 16), (1003, [float("inf")] * 16)]
    table = spark.createDataFrame([*rows.items(), *odd], "id long, vector array<double>")
    found, books = compressed(table.withColumn("error_of", F.lit(1)).repartition(3))
    assert ({r.id: (r.code, r.error) for r in found.collect()}, books.tolist()) == plain(rows)


def test_the_tree_leaves_entries_out_and_never_the_nearest():
    rng = np.random.default_rng(1)
    entries = np.concatenate([rng.integers(-9, 9, (4, 8)) + 1000 * k for k in range(4)])
    points = np.concatenate([entries, entries + 1, rng.integers(-500, 3500, (2000, 8))])
    tree = EntryTree.of(entries)
    seen = []
    keep, tree_type = EntryTree._keep, EntryTree

    def counted(best, index, rows, found, entry):
        seen.append(len(rows))
        keep(best, index, rows, found, entry)

    tree_type._keep = staticmethod(counted)
    try:
        index, distance = tree.nearest(points)
    finally:
        tree_type._keep = staticmethod(keep)
    every = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert sum(seen) < 0.8 * every.size


def test_no_usable_vector(spark):
    found, _ = compressed(spark.createDataFrame([(1, None)], "id long, vector array<float>"))
    assert found.collect() == [] and found.columns == ["id", "vector", "code", "error"]

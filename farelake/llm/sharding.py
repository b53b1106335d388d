"""Shards of equal size from a consistent-hash ring with bounded loads.

Each shard owns many places on a ring. A document belongs to the first shard
clockwise from the hash of its id; where that shard is full it goes on to the
next with room. Shards that come or go move few documents besides the overflow.

The ring is divided into a fixed number of cells. Only the counts of the cells
are needed to decide which stretch of which cell goes where, so documents are
placed by a join with a table of fixed size.
"""

from __future__ import annotations

from collections import deque

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 16
PLACES_PER_SHARD = 64


def ring_places(shards: int, places_per_shard: int = PLACES_PER_SHARD) -> list[tuple[int, int]]:
    """(cell, shard) of every place on the ring, clockwise."""
    return sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{k}") % CELLS, shard)
        for shard in range(shards)
        for k in range(places_per_shard)
    )


def place_cells(
    counts: dict[int, int], shards: int, slack: float = 0.0
) -> list[tuple[int, int, int, int, int]]:
    """Where the documents of each cell go: (cell, first, end, shard, slot of the first).

    `first` and `end` count documents within the cell. No shard takes more than
    its share of all documents plus `slack` of it; without slack the shards end
    up at most one document apart.
    """
    total = sum(counts.values())
    least, more = divmod(total, shards)
    room = [int((least + (s < more)) * (1 + slack)) + (slack > 0) for s in range(shards)]
    taken = [0] * shards
    waiting: deque[tuple[int, int, int]] = deque()
    cells = deque(sorted((c, 0, n) for c, n in counts.items() if n))
    placed = []
    places = ring_places(shards)
    while cells or waiting:
        for at, shard in places:
            while cells and cells[0][0] <= at:
                waiting.append(cells.popleft())
            while waiting and taken[shard] < room[shard]:
                cell, first, end = waiting.popleft()
                stop = min(end, first + room[shard] - taken[shard])
                placed.append((cell, first, stop, shard, taken[shard]))
                taken[shard] += stop - first
                if stop < end:
                    waiting.appendleft((cell, stop, end))
        waiting.extend(cells)  # past the last place the ring begins again
        cells.clear()
    return placed


def sharded(docs: DataFrame, shards: int, slack: float = 0.0) -> DataFrame:
    """`doc_id`, `size`, `text_crc32`, `shard` and `slot` of every document.

    `size` is the text's UTF-8 bytes plus 1; a null text counts as empty.
    `slot` numbers the documents of a shard from 0. Repeated rows are placed as
    often as they occur; documents without an id share a place on the ring.
    """
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS))
    counts = docs.groupBy(cell.alias("cell")).count().collect()
    placed = place_cells({r["cell"]: r["count"] for r in counts}, shards, slack)
    # At most one row for each cell and each visit to a place on the ring.
    plan = docs.sparkSession.createDataFrame(
        placed, "at long, first long, end long, shard int, first_slot long"
    )
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        cell.alias("cell"),
    )
    order = Window.partitionBy("cell").orderBy(F.xxhash64("doc_id"), "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1)
    here = (F.col("cell") == F.col("at")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    return ranked.join(F.broadcast(plan), here).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot")
    )

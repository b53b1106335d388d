"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.texts import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Each link with the smallest of `a` and everything `a` is linked to."""
    lowest = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(lowest, "a").select("a", "b", F.least("a", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and its `component`, the smallest node it can reach, from links (a, b).

    Nodes without a link to another node do not appear. Each step hangs the
    neighbours of a node on the smallest of them, in turn for the larger and the
    smaller ones, until every component is a star around its smallest node.
    Steps are aggregations and joins, so no component is gathered in one place.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        larger = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smaller = _lowest(larger.where("a <> b").distinct())
        hung = smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = stored(hung.where("a <> b").distinct(), "links")

"""Joins where null keys match each other, for grouped results where null is a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns compared with <=>, keeping one copy of each key column.

    Spark plans <=> keys as an ordinary equi-join, so the join stays a hash or
    sort-merge join.
    """
    keys = list(on)
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns]
    )
    cond = None
    for c in keys:
        part = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = part if cond is None else cond & part
    joined = left.join(renamed, cond, how)
    if how in ("right", "right_outer"):
        for c in keys:
            joined = joined.withColumn(c, F.col(f"_r_{c}"))
    elif how in ("full", "outer", "full_outer"):
        for c in keys:
            joined = joined.withColumn(c, F.coalesce(left[c], F.col(f"_r_{c}")))
    return joined.drop(*[f"_r_{c}" for c in keys])

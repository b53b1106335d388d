"""Exact continuous percentiles that stay distributed under skewed groups.

Spark's built-in `percentile` keeps every distinct value of a group in one
aggregation buffer, so a group holding a third of all rows would sit in one
task. Here equal values are counted first; the counts are range-partitioned by
(group, value), which splits a hot group over many tasks by value, and running
sums of the counts give the ranks that each value covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.joins import join_null_safe
from farelake.sources.storage import shared_storage_dir


def _pct_name(p: float) -> str:
    return f"p{round(p * 100, 6):g}".replace(".", "_")


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Per group: n and the continuous percentile of value_col for each fraction.

    For n ascending values x0..x(n-1) and fraction p, with h = p * (n - 1),
    the percentile is x(floor h) + (h - floor h) * (x(floor h + 1) - x(floor h)).
    Rows with a null value are ignored. Null group values form a group.
    """
    names = list(names or [_pct_name(p) for p in fractions])
    groups = list(group_cols)
    values = df.select(*groups, F.col(value_col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    shared_storage_dir(df.sparkSession)
    counts = (
        values.groupBy(*groups, "_v")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .repartitionByRange(*groups, "_v")
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    in_group = Window.partitionBy(*groups)
    before = in_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per_task = counts.groupBy(*groups, "_pid").agg(F.sum("_rows").alias("_held"))
    offsets = per_task.select(
        *groups,
        "_pid",
        F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_offset"),
        F.sum("_held").over(in_group).alias("n"),
    )
    in_task = Window.partitionBy(*groups, "_pid").orderBy("_v")
    running = counts.withColumn("_up_to", F.sum("_rows").over(in_task))
    ranked = join_null_safe(running, offsets, [*groups, "_pid"]).withColumn("_end", F.col("_offset") + F.col("_up_to"))

    def at(rank: Column) -> Column:
        covers = (rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_rows"))
        return F.max(F.when(covers, F.col("_v")))

    picked = []
    for i, p in enumerate(fractions):
        low = F.floor(F.lit(float(p)) * (F.col("n") - 1))
        picked += [at(low).alias(f"_low{i}"), at(F.least(low + 1, F.col("n") - 1)).alias(f"_high{i}")]
    found = ranked.groupBy(*groups, "n").agg(*picked)
    results = []
    for i, (p, name) in enumerate(zip(fractions, names)):
        h = F.lit(float(p)) * (F.col("n") - 1)
        low, high = F.col(f"_low{i}"), F.col(f"_high{i}")
        results.append((low + (h - F.floor(h)) * (high - low)).alias(name))
    return found.select(*groups, "n", *results)

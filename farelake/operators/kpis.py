"""KPI aggregations over silver rows.

Every aggregate here is algebraic (count, sum, mean), so Spark combines it
map-side before the shuffle: a hot group such as the airport zone or the
largest licensee costs one partial row per task, not one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import revenue
from farelake.settings import DEFAULT_SETTINGS, TripSettings


def with_revenue(silver: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Silver rows plus their revenue."""
    return silver.withColumn("revenue", revenue(settings.money_columns))


def kpi_columns() -> list[Column]:
    """trip_count, total_revenue and avg_duration_s over rows carrying revenue."""
    return [
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("duration_s").alias("avg_duration_s"),
    ]


def kpis_by(
    silver: DataFrame,
    by: Sequence[str | Column],
    settings: TripSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """trip_count, total_revenue and avg_duration_s per group; nulls are a group."""
    return with_revenue(silver, settings).groupBy(*by).agg(*kpi_columns())


def daily_kpis(silver: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The gold table: one row per trip_date with at least one silver row."""
    return kpis_by(silver, ["trip_date"], settings)

"""Trips made coarse enough to release, so that none stands alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.reports import zone_enriched

HOUR = 3_600_000_000
CELL = ("trip_date", "pickup_hour", "PULocationID", "DOLocationID")
BOROUGHS = ("pu_borough", "do_borough")
# What trips must agree on to be released, from the finest level on.
LEVELS = (CELL, ("pickup_hour", *BOROUGHS), ("trip_date", *BOROUGHS), ("trip_date",))


def with_pickup_hour(trips: DataFrame) -> DataFrame:
    """`trips` with their pickup time cut to the UTC hour."""
    return trips.withColumn("pickup_hour", F.timestamp_micros(F.floor(F.unix_micros("pickup_ts") / HOUR) * HOUR))


def release_levels(trips: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The level at which the trips of each hour and route are released, or null.

    That is the first level where at least `k` trips not released before agree.
    Trips of one hour and route share their level at every step, so the windows
    run over their counts, of which a date has a bounded number.
    """
    cells = zone_enriched(trips.groupBy(*CELL).agg(F.count("*").alias("trips")), zones)
    cells = cells.withColumn("level", F.lit(None).cast("int"))
    for level, agree in enumerate(LEVELS, 1):
        left = F.sum(F.when(F.col("level").isNull(), F.col("trips"))).over(Window.partitionBy(*agree))
        enough = F.when(left >= k, F.lit(level))
        cells = cells.withColumn("level", F.coalesce("level", enough))
    return cells.select(*CELL, *BOROUGHS, "trips", "level")


def released(trips: DataFrame, levels: DataFrame) -> DataFrame:
    """Trips with a level, showing only what that level lets them show."""
    t, c = trips.alias("t"), levels.where("level is not null").alias("c")
    same = reduce(Column.__and__, (F.col(f"t.{x}").eqNullSafe(F.col(f"c.{x}")) for x in CELL))

    def up_to(level: int, name: str) -> Column:
        return F.when(F.col("c.level") <= level, F.col(f"c.{name}")).alias(name)

    return t.join(c, same).select(
        "c.level", "c.trip_date", up_to(2, "pickup_hour"), up_to(1, "PULocationID"), up_to(1, "DOLocationID"),
        *(up_to(3, b) for b in BOROUGHS),
        F.floor(F.col("t.duration_s") / 60).alias("duration_min"),
        F.floor("t.base_passenger_fare").cast("double").alias("fare_dollars"),
    )

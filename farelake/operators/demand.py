"""Zone demand: seasonal forecasts, flow ranks and demand-profile clusters.

All three start from trips aggregated per zone (and day, hour or zone pair),
a table bounded by zones x calendar, so the heavy step is one partial
aggregation of the trip table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import local_wallclock
from farelake.sources.storage import shared_storage_dir


def daily_zone_counts(silver: DataFrame) -> DataFrame:
    """Silver rows per (PULocationID, trip_date), null zones left out."""
    return (
        silver.filter(F.col("PULocationID").isNotNull())
        .groupBy("PULocationID", "trip_date")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def seasonal_forecast(
    silver: DataFrame,
    first_date: dt.date,
    last_date: dt.date,
    half_life: float = 3.0,
) -> DataFrame:
    """Daily pickups per zone for first_date..last_date from the weeks before.

    All earlier days count, each week `half_life` weeks further back half as
    much. A zone's forecast for a date is its weighted mean daily count (a
    missing day counts 0) times the weekday's factor: that weekday's mean over
    all zones against the mean of all days. The
    weekday pattern is pooled over all zones, which steadies small zones.
    Every zone with a training row gets a row per forecast date, made by
    exploding the date range per zone.
    """
    counts = daily_zone_counts(silver)
    train = counts.filter(F.col("trip_date") < F.lit(first_date))
    weeks_back = F.floor((F.datediff(F.lit(first_date), "trip_date") - 1) / 7)
    weight = F.pow(F.lit(0.5), weeks_back / half_life)
    weighted = train.select("PULocationID", F.dayofweek("trip_date").alias("dow"), (F.col("trips") * weight).alias("trips"))
    # One row for each day since the first trip, so days without trips count too.
    first_trip = train.agg(F.min("trip_date").alias("first"))
    days = first_trip.select(
        F.explode(F.sequence("first", F.date_sub(F.lit(first_date), 1))).alias("trip_date")
    ).select(F.dayofweek("trip_date").alias("dow"), weight.alias("weight"))
    all_days = days.agg(F.sum("weight")).scalar()
    zone_mean = weighted.groupBy("PULocationID").agg((F.sum("trips") / all_days).alias("zone_mean"))
    day_mean = weighted.agg(F.sum("trips")).scalar() / all_days
    weekday = (
        weighted.groupBy("dow").agg(F.sum("trips").alias("trips"))
        .join(days.groupBy("dow").agg(F.sum("weight").alias("weight")), "dow")
        .select("dow", (F.col("trips") / F.col("weight") / day_mean).alias("factor"))
    )
    zones = train.select("PULocationID").distinct()
    dates = zones.select(
        "PULocationID",
        F.explode(F.sequence(F.lit(first_date), F.lit(last_date))).alias("trip_date"),
    ).withColumn("dow", F.dayofweek("trip_date"))
    actual = counts.filter(F.col("trip_date").between(F.lit(first_date), F.lit(last_date)))
    return (
        dates.join(zone_mean, "PULocationID", "left")
        .join(weekday, "dow", "left")
        .join(actual, ["PULocationID", "trip_date"], "left")
        .select(
            "PULocationID",
            "trip_date",
            F.coalesce("trips", F.lit(0)).cast("bigint").alias("actual_trips"),
            (F.coalesce("zone_mean", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))).alias("forecast_trips"),
        )
    )


def zone_flow_rank(
    silver: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_iter: int = 400,
    check_every: int = 10,
) -> DataFrame:
    """PageRank of zones in the pickup-to-dropoff trip graph.

    Edges are trips between different zones, weighted by count; a zone with
    no outgoing trip spreads its rank evenly, like the random jump. Both of
    those terms give every zone the same amount, so the ranks are the
    solution x of x = 1 + damping * P^T x, scaled to sum to 1. The iteration
    x <- 1 + damping * P^T x is one join of the weighted edge list with x and
    one aggregation, with no global term; lineage is cut with checkpoint()
    every `check_every` iterations, when the largest relative change since
    the previous check is measured. Over ten steps that change is about 80%
    of the remaining error, so the default tolerance leaves ranks within
    about 1e-8 of the solution.
    """
    spark = silver.sparkSession
    shared_storage_dir(spark)
    ends = silver.select("PULocationID", "DOLocationID")
    nodes = (
        ends.select(F.col("PULocationID").alias("zone_id"))
        .union(ends.select(F.col("DOLocationID").alias("zone_id")))
        .filter(F.col("zone_id").isNotNull())
        .distinct()
    )
    edges = (
        ends.filter(
            F.col("PULocationID").isNotNull()
            & F.col("DOLocationID").isNotNull()
            & (F.col("PULocationID") != F.col("DOLocationID"))
        )
        .groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    out = edges.groupBy("src").agg(F.sum("w").alias("out_trips"))
    weighted = (
        edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_trips")).alias("p")).checkpoint()
    )
    info = (
        nodes.join(out.withColumnRenamed("src", "zone_id"), "zone_id", "left")
        .select("zone_id", F.coalesce("out_trips", F.lit(0)).cast("bigint").alias("out_trips"))
        .checkpoint()
    )
    x = info.select("zone_id", F.lit(1.0).alias("x"))
    for i in range(1, max_iter + 1):
        inflow = (
            weighted.join(x.withColumnRenamed("zone_id", "src"), "src")
            .groupBy(F.col("dst").alias("zone_id"))
            .agg(F.sum(F.col("p") * F.col("x")).alias("inflow"))
        )
        new = info.join(inflow, "zone_id", "left").select(
            "zone_id", (F.lit(1.0) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("x")
        )
        if i % check_every == 0 or i == max_iter:
            new = new.checkpoint()
            delta = (
                new.join(x.withColumnRenamed("x", "_old"), "zone_id")
                .agg(F.max(F.abs(F.col("x") - F.col("_old")) / F.col("x")))
                .first()[0]
            )
            x = new
            if delta is None or delta < tolerance:
                break
        else:
            x = new
    else:
        raise RuntimeError(f"zone ranks still change after {max_iter} steps")
    total = x.agg(F.sum("x")).scalar()
    return info.join(x, "zone_id").select(
        F.col("zone_id").cast("int").alias("zone_id"), (F.col("x") / total).alias("rank"), "out_trips"
    )


def weekly_profiles(silver: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Per pickup zone: its trips and the share of them in each of the 168
    weekday-hours (Monday 00:00 first), as an array.

    Trips are counted per (zone, slot) first; the per-zone map of at most 168
    slots is then turned into the array.
    """
    local = local_wallclock("pickup_ts", time_zone)
    slot = (F.weekday(local) * 24 + F.hour(local)).cast("int")
    per_slot = (
        silver.filter(F.col("PULocationID").isNotNull())
        .groupBy("PULocationID", slot.alias("slot"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_zone = per_slot.groupBy("PULocationID").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("_m"), F.sum("n").alias("trips")
    )
    counts = F.transform(F.sequence(F.lit(0), F.lit(167)), lambda i: F.coalesce(F.col("_m")[i], F.lit(0)))
    return per_zone.select(
        "PULocationID",
        "trips",
        F.transform(counts, lambda c: c / F.col("trips")).alias("profile"),
    )


def demand_clusters(silver: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """Pickup zones grouped by k-means on their weekly demand shape.

    Returns each zone's cluster, its trips, its busiest weekday (1 = Monday)
    and hour, and the share of its trips on Saturday and Sunday.
    """
    profiles = weekly_profiles(silver).withColumn("features", array_to_vector("profile"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    peak = F.array_position(F.col("profile"), F.array_max("profile")) - 1
    weekend = F.aggregate(F.slice("profile", 121, 48), F.lit(0.0), lambda acc, v: acc + v)
    return model.transform(profiles).select(
        "PULocationID",
        F.col("cluster").cast("int").alias("cluster"),
        F.col("trips").cast("bigint").alias("trips"),
        (F.floor(peak / 24) + 1).cast("int").alias("peak_weekday"),
        (peak % 24).cast("int").alias("peak_hour"),
        weekend.alias("weekend_share"),
    )

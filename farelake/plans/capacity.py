"""Queries on fleet capacity, pooling, trip release and the state of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import capacity, release
from farelake.operators.changes import dedup_by_key
from farelake.operators.drift import delivery_drift
from farelake.plans import inputs
from farelake.settings import DEFAULT_SETTINGS
from farelake.sources import Lake, write_table

MONEY = DEFAULT_SETTINGS.money_columns


def single_trips(
    spark: SparkSession, tables_dir: str, ties: tuple[str, ...] = ("DOLocationID", "shared_request_flag")
) -> DataFrame:
    """One row per trip. Where reports tie, the greatest values of `ties` decide."""
    columns = [
        "trip_key", *ties, "DOLocationID", "shared_request_flag", "hvfhs_license_num", "PULocationID",
        "trip_date", "pickup_ts", "dropoff_ts", "duration_s", "landed_at", *MONEY,
    ]
    return dedup_by_key(inputs.refined_trips(spark, tables_dir).select(*dict.fromkeys(columns)))


def trips_under_way_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles that each licensee needed at once on each day, and when."""
    return capacity.under_way_peak(single_trips(spark, tables_dir))


def fleet_size_by_trip_chaining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest vehicles for each licensee's trips of a day, each waiting where it dropped off."""
    return capacity.fewest_vehicles(single_trips(spark, tables_dir))


def pooling_potential_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips on each route that could have shared a vehicle with another one."""
    return capacity.poolable_pairs(single_trips(spark, tables_dir))


def delivery_drift_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances and amounts of each day's deliveries against the week before."""
    return delivery_drift(inputs.raw_trips(spark, tables_dir), ["trip_miles", *MONEY])


def public_trip_release(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Trips for readers outside the data team, none told apart from fewer than `k`.

    Stores the release, and beside it how many trips each level released; the
    row without a level counts those left out.
    """
    lake = Lake.new(spark)
    trips = release.with_pickup_hour(single_trips(spark, tables_dir, ("DOLocationID", "base_passenger_fare")))
    write_table(release.release_levels(trips, inputs.zones(spark, tables_dir), k), lake.path("release_levels"))
    levels = spark.read.parquet(lake.path("release_levels"))
    write_table(levels.groupBy("level").sum("trips").toDF("level", "trips"), lake.path("release_counts"))
    write_table(release.released(trips, levels), lake.path("release"))
    return spark.read.parquet(lake.path("release"))

"""Stored versions of the trip table, read and compared without their whole past.

A change history keeps every change for good. Full states of some of its versions
are stored beside it, so a later version needs the nearest state before it and only
the changes since. Both are kept packed (see `operators.meeting`). Extracts are stored with a digest of each trip date, so two of
them are compared on the dates that differ and nowhere else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from farelake.operators import changes as ch
from farelake.operators.meeting import packed
from farelake.plans.layers import clustered_by_pickup
from farelake.schema import RAW_TYPES, STATE_COLUMNS
from farelake.settings import DEFAULT_SETTINGS, TripSettings
from farelake.sources import Lake, read_layer, write_table
from farelake.sources.tables import folder_names, path_exists

HISTORY = "history"
STATES = "history_states"

_STATE_TYPES = RAW_TYPES | {
    "trip_key": StringType(), "pickup_ts": TimestampType(), "dropoff_ts": TimestampType(),
    "trip_date": DateType(), "duration_s": LongType(),
}
STATE_SCHEMA = StructType([StructField(c, _STATE_TYPES[c]) for c in STATE_COLUMNS])


def stored_states(spark: SparkSession, lake: Lake) -> list[int]:
    """The versions stored as full states, in order; half-written ones don't count."""
    path = lake.path(STATES)
    found = (int(name) for name in folder_names(spark, path) if name.isdigit())
    return sorted(v for v in found if path_exists(spark, f"{path}/{v}/_SUCCESS"))


def records_for(spark: SparkSession, lake: Lake, version: int) -> DataFrame:
    """History records that decide the state at `version`.

    They are the latest stored state up to it, if there is one, and the changes since.
    """
    history = spark.read.parquet(lake.path(HISTORY)).where(F.col("_version") <= version)
    start = max((v for v in stored_states(spark, lake) if v <= version), default=None)
    if start is None:
        return history
    state = spark.read.parquet(f"{lake.path(STATES)}/{start}")
    return state.unionByName(history.where(F.col("_version") > start), allowMissingColumns=True)


def snapshot(
    spark: SparkSession, lake: Lake, version: int, settings: TripSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The trip table at `version` of the stored history; see `snapshot_as_of`."""
    return ch.snapshot_as_of(records_for(spark, lake, version), version, settings)


def store_state(
    spark: SparkSession, lake: Lake, version: int, settings: TripSettings = DEFAULT_SETTINGS
) -> None:
    """Store the full state at `version`, from the state before it and the changes since.

    Only for versions whose changes have all arrived: changes that join an
    earlier version afterwards are not seen through the stored state.
    """
    state = snapshot(spark, lake, version, settings).select(
        "*", F.lit(None).cast("timestamp").alias("changed_at"), F.lit("I").alias("op")
    )
    write_table(packed(state), f"{lake.path(STATES)}/{version}")


def changes_between(
    spark: SparkSession, lake: Lake, a: int, b: int, settings: TripSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Trips inserted, updated or deleted between versions a < b of the stored history.

    The state at a and the changes since meet in one shuffle, each trip once.
    """
    version = F.col("_version")
    later = spark.read.parquet(lake.path(HISTORY)).where((version > a) & (version <= b))
    before = records_for(spark, lake, a)
    return ch.changes_between(before.unionByName(later, allowMissingColumns=True), a, b, settings)


def _digests(rows: DataFrame) -> DataFrame:
    """Rows of each trip date and a digest of them that does not depend on their order."""
    parts = [F.col(c) for c in STATE_COLUMNS] + [F.col(c).isNull() for c in STATE_COLUMNS]
    total = F.sum(F.xxhash64(*parts).cast("decimal(38,0)"))
    return rows.groupBy("trip_date").agg(F.count("*").alias("rows"), total.alias("digest"))


def store_extract(state: DataFrame, path: str) -> None:
    """Store an extract of the trip table, one row for each key, with its digests.

    The digests are written last and read from the stored rows, so an extract
    that has them is complete.
    """
    spark = state.sparkSession
    rows = state.select(*STATE_COLUMNS)
    write_table(clustered_by_pickup(rows), f"{path}/rows", partition_by=["trip_date"])
    write_table(_digests(read_layer(spark, f"{path}/rows", STATE_SCHEMA)).coalesce(1), f"{path}/digests")


def differing_dates(spark: SparkSession, old: str, new: str) -> list[dt.date]:
    """Trip dates whose rows differ between two stored extracts, from their digests alone."""
    a, b = (spark.read.parquet(f"{path}/digests") for path in (old, new))
    both = a.unionByName(b).groupBy("trip_date", "rows", "digest").count()
    return sorted(r[0] for r in both.where("count = 1").select("trip_date").distinct().collect())


def extract_changes(
    spark: SparkSession, old: str, new: str, settings: TripSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Trips inserted, updated or deleted between two stored extracts; see `diff_states`.

    Reads only the dates that differ. A trip that moved to another date changes both.
    """
    dates = differing_dates(spark, old, new)
    sides = (read_layer(spark, f"{path}/rows", STATE_SCHEMA).where(F.col("trip_date").isin(dates)) for path in (old, new))
    return ch.diff_states(*sides, settings)

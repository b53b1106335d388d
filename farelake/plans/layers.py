"""The three layer jobs and the raw-to-gold run.

Each job reads what the previous one stored, so a layer can be re-run on its
own, and a failing layer stops the run before the next one starts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from farelake.operators.ingest import with_audit_columns
from farelake.operators.kpis import daily_kpis
from farelake.operators.meeting import more_tasks, packed, unpacked
from farelake.operators.refine import refine, rejects
from farelake.schema import DERIVED_COLUMNS
from farelake.sources import Lake, read_layer, write_table
from farelake.sources.tables import read_layer_if_present
from farelake.settings import DEFAULT_SETTINGS, TripSettings

GOLD_SCHEMA = StructType(
    [
        StructField("trip_date", DateType()),
        StructField("trip_count", LongType()),
        StructField("total_revenue", DoubleType()),
        StructField("avg_duration_s", DoubleType()),
    ]
)


def ingest_bronze(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    *,
    ingested_at: dt.datetime | None = None,
    batch_id: str | None = None,
    mode: str = "overwrite",
) -> int:
    """Land the raw files at `landing_path` in bronze; returns the rows written.

    The count is taken by an observation of the write itself, so the raw
    files are read once.
    """
    raw = spark.read.parquet(landing_path)
    bronze = with_audit_columns(raw, ingested_at=ingested_at, batch_id=batch_id)
    rows = write_table(bronze, bronze_path, mode=mode, count_rows=True)
    return int(rows or 0)


def clustered_by_pickup(silver: DataFrame) -> DataFrame:
    """Silver rows spread by trip_date and sorted by pickup_ts within each task.

    A REBALANCE by trip_date needs no sampling pass over its input, and AQE
    splits a busy date over several tasks; each file then holds one date in
    pickup order, so Parquet row-group min/max statistics let a pickup-time
    filter skip most of it. `range_clustered` gives tighter files at the cost
    of a sampling pass, for the maintenance rewrite of stored silver.
    """
    return unpacked(packed(silver).hint("rebalance", "trip_date")).sortWithinPartitions("trip_date", "pickup_ts")


def in_pickup_order(trips: DataFrame) -> DataFrame:
    """Trips that were dealt by pickup (see `operators.meeting`), ready for their dates' files.

    They need no further shuffle, and no sorting if they were grouped since.
    """
    return trips.sortWithinPartitions("trip_date", "pickup_ts")


def range_clustered(silver: DataFrame) -> DataFrame:
    """Silver rows range-partitioned and sorted by (trip_date, pickup_ts).

    Range partitioning samples the keys, so a busy date is split over several
    tasks by pickup time and every file covers a narrow, disjoint pickup
    range, which file-level min/max statistics let a range filter skip.
    """
    dealt = packed(silver).repartitionByRange(*more_tasks(silver), "trip_date", "pickup_ts")
    return unpacked(dealt).sortWithinPartitions("trip_date", "pickup_ts")


def refine_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    *,
    quarantine_path: str | None = None,
    settings: TripSettings = DEFAULT_SETTINGS,
) -> None:
    """Refine stored bronze into silver, partitioned by trip_date.

    With `quarantine_path`, rejected rows are stored there with their reason.
    """
    bronze = spark.read.parquet(bronze_path)
    if quarantine_path is not None:
        write_table(rejects(bronze, settings), quarantine_path)
    write_table(
        clustered_by_pickup(refine(bronze, settings)), silver_path, partition_by=["trip_date"]
    )


def compute_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    *,
    settings: TripSettings = DEFAULT_SETTINGS,
) -> None:
    """Aggregate stored silver into the daily gold table, replacing it.

    Gold is stored partitioned by trip_date so that incremental jobs can
    rewrite the rows of the dates they touch and leave the others alone.
    Silver without a trip gives an empty gold table.
    """
    silver = read_layer_if_present(spark, silver_path)
    kpis = spark.createDataFrame([], GOLD_SCHEMA) if silver is None else daily_kpis(silver, settings)
    write_table(kpis, gold_path, partition_by=["trip_date"])


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """The stored gold table, one row per trip_date, stored one folder per date."""
    return read_layer(spark, gold_path, GOLD_SCHEMA).select(*GOLD_SCHEMA.fieldNames())


def run_raw_to_gold(
    spark: SparkSession,
    landing_path: str,
    lake: Lake,
    *,
    ingested_at: dt.datetime | None = None,
    batch_id: str | None = None,
    settings: TripSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Bronze, silver and gold in order, each stored; returns stored gold."""
    ingest_bronze(spark, landing_path, lake.bronze, ingested_at=ingested_at, batch_id=batch_id)
    refine_silver(
        spark, lake.bronze, lake.silver, quarantine_path=lake.quarantine, settings=settings
    )
    compute_gold(spark, lake.silver, lake.gold, settings=settings)
    return read_gold(spark, lake.gold)


def read_silver(spark: SparkSession, silver_path: str, schema: StructType | None = None) -> DataFrame:
    """Stored silver with its columns in silver order.

    Partition discovery puts trip_date last; this restores the documented
    order and keeps any extra column that passed through from raw.
    """
    silver = read_layer(spark, silver_path, schema)
    derived = list(DERIVED_COLUMNS)
    return silver.select(*[c for c in silver.columns if c not in derived], *derived)

"""Landing days kept in bronze as batches, with a ledger of those that are complete.

Bronze is stored by landing date. A batch is written first and booked in the
ledger afterwards, so a day without an entry is missing or half written, and the
next run writes it again in full. Batches already booked keep their files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.functions import utc_date
from farelake.operators.ingest import new_batch_id, run_clock, with_audit_columns
from farelake.operators.meeting import more_tasks
from farelake.operators.refine import refine
from farelake.plans import inputs
from farelake.plans.incremental import dates_in, merge_latest
from farelake.schema import BRONZE_COLUMNS, RAW_COLUMNS
from farelake.settings import DEFAULT_SETTINGS, TripSettings
from farelake.sources import Lake, read_layer, replace_partitions, write_table

LANDING_DATE = "landing_date"

_LEDGER_SCHEMA = (
    StructType().add(LANDING_DATE, "date").add("batch_id", "string").add("rows", "long").add("booked_at", "timestamp")
)


def booked(spark: SparkSession, lake: Lake, name: str = "_batches") -> dict[dt.date, str]:
    """The batch id of every landing day in a ledger; the latest entry counts."""
    entries = read_layer(spark, lake.path(name), _LEDGER_SCHEMA)
    latest = entries.groupBy(LANDING_DATE).agg(F.max_by("batch_id", "booked_at").alias("batch_id"))
    return {r.landing_date: r.batch_id for r in latest.collect()}


def _book(spark: SparkSession, lake: Lake, rows: list[tuple], name: str = "_batches") -> None:
    clock = run_clock()
    entries = spark.createDataFrame([(*r, clock) for r in rows], _LEDGER_SCHEMA).coalesce(1)
    write_table(entries, lake.path(name), mode="append")


def _on_days(days: list[dt.date]) -> Column:
    """Rows landed on one of `days` (UTC); the outer bounds reach the Parquet scan."""
    start = dt.datetime.combine(min(days), dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(max(days), dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
    landed = F.col("landed_at")
    return (landed >= F.lit(start)) & (landed < F.lit(end)) & utc_date("landed_at").isin(days)


def landing_days(raw: DataFrame) -> list[dt.date]:
    """The UTC days on which the rows landed, in order; every row must have one."""
    days = [r[0] for r in raw.select(utc_date("landed_at")).distinct().collect()]
    if None in days:
        raise ValueError("landing rows without landed_at belong to no batch")
    return sorted(days)


def _write_batches(spark: SparkSession, landing_path: str, lake: Lake, days: list[dt.date]) -> int:
    """Write all rows of `days` to bronze, each day under a new batch id, and book them."""
    if not days:
        return 0
    ids = {d: new_batch_id() for d in days}
    batch_of = F.create_map(*(F.lit(x) for pair in ids.items() for x in pair))
    rows = with_audit_columns(spark.read.parquet(landing_path).filter(_on_days(days)))
    rows = rows.withColumn(LANDING_DATE, utc_date("landed_at")).withColumn("batch_id", batch_of[F.col(LANDING_DATE)])
    replace_partitions(rows.hint("rebalance", LANDING_DATE), lake.bronze, LANDING_DATE)
    stored = spark.read.parquet(lake.bronze).filter(F.col(LANDING_DATE).isin(days))
    counts = dict(stored.groupBy(LANDING_DATE).count().collect())
    _book(spark, lake, [(d, ids[d], counts[d]) for d in days])
    return sum(counts.values())


def append_batches(
    spark: SparkSession, landing_path: str, lake: Lake, days: list[dt.date] | None = None
) -> int:
    """Append the landing days that bronze does not hold yet; returns the rows appended.

    All missing days, or those of them in `days`, are written in one job. A day
    that an earlier run left half written is replaced in full.
    """
    done = booked(spark, lake)
    landed = landing_days(spark.read.parquet(landing_path))
    wanted = landed if days is None else [d for d in landed if d in set(days)]
    return _write_batches(spark, landing_path, lake, [d for d in wanted if d not in done])


def read_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    """All bronze rows, without the column they are stored by."""
    return spark.read.parquet(lake.bronze).drop(LANDING_DATE)


def bronze_append_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the landing days to bronze in three runs, the last of which finds nothing new."""
    lake = Lake.new(spark)
    path = inputs.trips_path(tables_dir)
    days = landing_days(spark.read.parquet(path))
    append_batches(spark, path, lake, days[: len(days) // 2])
    append_batches(spark, path, lake)
    append_batches(spark, path, lake)
    return read_bronze(spark, lake).select(*BRONZE_COLUMNS)


def merge_batches(
    spark: SparkSession, lake: Lake, days: list[dt.date] | None = None, settings: TripSettings = DEFAULT_SETTINGS
) -> list[dt.date]:
    """Merge booked batches into silver, one row for each trip key, then refresh gold.

    Takes the batches that silver does not have yet, or those of them in `days`.
    A later batch's row replaces an earlier one's, whatever the order of merging,
    and keeps its batch id and landing date. Returns the trip dates rewritten.
    """
    merged = booked(spark, lake, "_merged")
    todo = {d: b for d, b in booked(spark, lake).items() if merged.get(d) != b and (days is None or d in days)}
    if not todo:
        return []
    new = refine(spark.read.parquet(lake.bronze).filter(F.col(LANDING_DATE).isin(list(todo))), settings)
    dates = dates_in(new)
    merge_latest(spark, lake, new, dates, settings)
    _book(spark, lake, [(d, b, None) for d, b in todo.items()], "_merged")
    return dates


def batch_trace(spark: SparkSession, lake: Lake, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """What became of the rows of each booked batch, counted in stored bronze and silver.

    Rows ingested, rejected and refined; trip keys that the batch brought first or
    that an earlier one had; and silver rows that still come from it.
    """
    ledger = spark.createDataFrame(list(booked(spark, lake).items()), "landing_date date, batch_id string")
    bronze = spark.read.parquet(lake.bronze)
    ingested = bronze.groupBy(LANDING_DATE).agg(F.count("*").alias("rows_ingested"))
    # Keys are sent as the bytes of their digits, and once: both groupings find them in one task.
    keys = refine(bronze, settings).select(F.unhex("trip_key").alias("key"), LANDING_DATE)
    held = keys.repartition(*more_tasks(bronze), "key").groupBy("key", LANDING_DATE).agg(F.count("*").alias("n"))
    # The batches that hold a key are at most the landing days.
    per_key = held.groupBy("key").agg(
        F.min(LANDING_DATE).alias("first"), F.collect_list(F.struct(LANDING_DATE, "n")).alias("batches")
    )
    new = F.col("first") == F.col(LANDING_DATE)
    refined = per_key.select("first", F.inline("batches")).groupBy(LANDING_DATE).agg(
        F.sum("n").alias("rows_refined"),
        F.count_if(new).alias("trips_inserted"),
        F.count_if(~new).alias("trips_replaced"),
    )
    counts = ingested.join(refined, LANDING_DATE, "left").na.fill(0).select(
        LANDING_DATE,
        "rows_ingested",
        (F.col("rows_ingested") - F.col("rows_refined")).alias("rows_rejected"),
        "rows_refined",
        "trips_inserted",
        "trips_replaced",
    )
    silver = read_layer(spark, lake.silver, StructType().add(LANDING_DATE, "date"))
    current = silver.groupBy(LANDING_DATE).agg(F.count("*").alias("rows_current"))
    found = ledger.join(counts, LANDING_DATE, "left").join(current, LANDING_DATE, "left")
    return found.na.fill(0)


def silver_rows_by_landing_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append and merge the landing days in two runs, then trace each batch through the layers."""
    lake = Lake.new(spark)
    path = inputs.trips_path(tables_dir)
    days = landing_days(spark.read.parquet(path))
    for part in (days[: len(days) // 2], None):
        append_batches(spark, path, lake, part)
        merge_batches(spark, lake)
    return batch_trace(spark, lake)


def _contents(rows: DataFrame) -> DataFrame:
    """The landing date and a hash of the 16 delivered columns of each row."""
    parts = [F.col(c) for c in RAW_COLUMNS] + [F.col(c).isNull() for c in RAW_COLUMNS]
    return rows.select(utc_date("landed_at").alias(LANDING_DATE), F.xxhash64(*parts).alias("h"))


def _digests(rows: DataFrame) -> dict[dt.date, tuple]:
    """Number of rows and a digest of each landing day, whatever the order of its rows."""
    total = F.sum(F.col("h").cast("decimal(38,0)"))
    return {r[0]: (r[1], r[2]) for r in _contents(rows).groupBy(LANDING_DATE).agg(F.count("*"), total).collect()}


def repair_batches(spark: SparkSession, landing_path: str, lake: Lake) -> DataFrame:
    """Replace the batches whose stored rows are not those delivered, and report on all.

    Days are compared by digests; only where these differ are rows matched, to tell
    a batch that lacks rows from one with too many. Whether a batch is damaged is
    read from its rows, not from the ledger, so a repair that fails can be run again.
    """
    raw = spark.read.parquet(landing_path)
    stored = read_layer(spark, lake.bronze, raw.schema)
    delivered, found = _digests(raw), _digests(stored)
    damaged = sorted(d for d in delivered if delivered[d] != found.get(d))
    lacking: set[dt.date] = set()
    if damaged:
        sides = _contents(raw.filter(_on_days(damaged))).withColumn("n", F.lit(1)).unionByName(
            _contents(stored.filter(_on_days(damaged))).withColumn("n", F.lit(-1))
        )
        short = sides.groupBy(LANDING_DATE, "h").agg(F.sum("n").alias("n")).where("n > 0")
        lacking = {r[0] for r in short.select(LANDING_DATE).distinct().collect()}
        _write_batches(spark, landing_path, lake, damaged)
    ids = booked(spark, lake)
    after = dict(spark.read.parquet(lake.bronze).groupBy(utc_date("landed_at")).count().collect())

    def state(day: dt.date) -> str:
        if day not in damaged:
            return "complete"
        if day not in found:
            return "missing"
        return "partial" if day in lacking else "surplus"

    return spark.createDataFrame(
        [
            (d, state(d), delivered[d][0], found[d][0] if d in found else 0, after[d], ids.get(d))
            for d in sorted(delivered)
        ],
        "landing_date date, state_found string, rows_delivered bigint, rows_found bigint, rows_stored bigint, batch_id string",
    )

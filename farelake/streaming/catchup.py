"""Idempotent batch jobs that bring derived tables up to date after a stream run.

Each job takes the rows of the stream runs after the last one it took, finds
the dates they touch, rewrites its table for exactly those dates, and then
stores the number of the latest run. Start a job when the stream has stopped.
Deduplicated silver and the first-report table fold the
new rows in with a maximum or minimum per key; window counts are recomputed
from the append-only log. Either way a re-run after a crash, which sees the
same rows again, changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from farelake.functions import utc_date
from farelake.operators.kpis import kpis_by
from farelake.operators.meeting import more_tasks
from farelake.schema import TRIP_COLUMNS
from farelake.plans.incremental import dates_in, merge_latest, replace_dates, stage
from farelake.sources import Lake, read_layer, read_layer_if_present, replace_partitions, write_table
from farelake.streaming.ingest import RUN, quarantined_rows, valid_rows

_MARK_SCHEMA = StructType([StructField("run", LongType())])


def _read_mark(spark: SparkSession, path: str) -> int | None:
    row = read_layer(spark, path, _MARK_SCHEMA).agg(F.max("run")).first()
    return row[0] if row else None


def _after_mark(rows: DataFrame, mark: int | None) -> DataFrame:
    return rows if mark is None else rows.filter(F.col(RUN) > F.lit(mark))


def _touched(new: DataFrame, date: Column, mark: int | None) -> tuple[list[dt.date], int | None]:
    """Dates the new rows touch (bounded by the calendar) and the new mark."""
    summary = new.groupBy(date.alias("d")).agg(F.max(RUN).alias("m")).collect()
    dates = sorted(r.d for r in summary if r.d is not None)
    return dates, max((r.m for r in summary), default=mark)


def _store_mark(spark: SparkSession, mark_path: str, mark: int | None) -> None:
    if mark is not None:
        write_table(spark.createDataFrame([(mark,)], _MARK_SCHEMA), mark_path)


def merge_new_rows(spark: SparkSession, refined_dir: str, lake: Lake) -> list[dt.date]:
    """Merge newly logged refined rows into deduplicated silver, then gold.

    For each affected date (the trip key fixes the date), silver becomes one
    row per trip_key over its current rows and the new ones, chosen as in
    dedup_by_key. The choice is a maximum, so merging the same rows again
    changes nothing and a re-run after a crash is harmless. Gold is
    recomputed for the same dates.
    """
    mark_path = lake.path("_marks/silver")
    mark = _read_mark(spark, mark_path)
    new = _after_mark(valid_rows(spark, refined_dir), mark)
    dates, latest = _touched(new, F.col("trip_date"), mark)
    merge_latest(spark, lake, new.drop(RUN), dates)
    _store_mark(spark, mark_path, latest)
    return dates


def count_new_rejects(spark: SparkSession, log_dir: str, lake: Lake) -> None:
    """Count the newly rejected rows by landing file and reason.

    Counts are stored by run: a run counted again after a crash replaces its own.
    """
    mark_path = lake.path("_marks/rejects")
    mark = _read_mark(spark, mark_path)
    new = _after_mark(quarantined_rows(spark, log_dir), mark)
    counts = stage(spark, new.groupBy(RUN, "landing_file", "reason").agg(F.count("*").alias("rows")), lake)
    replace_partitions(counts, lake.path("reject_counts"), RUN)
    _store_mark(spark, mark_path, counts.agg(F.max(RUN)).first()[0] or mark)


def reject_counts_by_file(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rejected rows by landing file and reason, over all runs counted so far."""
    counts = spark.read.parquet(lake.path("reject_counts"))
    return counts.groupBy("landing_file", "reason").agg(F.sum("rows").alias("rows"))


def window_counts(refined: DataFrame, minutes: int = 15) -> DataFrame:
    """Trips and revenue per pickup zone and UTC-aligned pickup-time window,
    with window_date, the UTC date of the window start."""
    w = F.window("pickup_ts", f"{minutes} minutes")
    return (
        kpis_by(refined.withColumn("_w", w), ["_w", "PULocationID"])
        .select(
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            "PULocationID",
            "trip_count",
            "total_revenue",
        )
        .withColumn("window_date", utc_date("window_start"))
    )


def refresh_windows(spark: SparkSession, refined_dir: str, lake: Lake, minutes: int = 15) -> list[dt.date]:
    """Recompute the window counts of UTC dates with newly logged pickups.

    The log is partitioned by local trip date, which can differ from the UTC
    date by a day, so the rows of a window date are read from its neighbouring
    trip dates and then filtered. Returns the recomputed window dates.
    """
    mark_path = lake.path("_marks/windows")
    mark = _read_mark(spark, mark_path)
    log = valid_rows(spark, refined_dir)
    dates, latest = _touched(_after_mark(log, mark), utc_date("pickup_ts"), mark)
    if dates:
        near = sorted({d + dt.timedelta(days=k) for d in dates for k in (-1, 0, 1)})
        rows = log.filter(F.col("trip_date").isin(near)).filter(utc_date("pickup_ts").isin(dates))
        counts = window_counts(rows, minutes)
        replace_dates(spark, lake.path("zone_windows"), counts, dates, present=dates, partition_col="window_date")
    _store_mark(spark, mark_path, latest)
    return dates


def content_hash() -> Column:
    """SHA-256 of a report's 14 trip columns as JSON; nulls are left out of the
    JSON, so contents that differ only in which parts are null differ."""
    return F.sha2(F.to_json(F.struct(*TRIP_COLUMNS)), 256)


def first_reports(rows: DataFrame) -> DataFrame:
    """One row per distinct report content (the 14 trip columns, null equal
    to null) with the least landed_at and the least landing_file landed then."""
    first = F.min(F.struct("landed_at", "landing_file")).alias("_first")
    # Dealt first, so that rows are sorted once, and by tasks whose number follows the size of the table.
    together = rows.repartition(*more_tasks(rows), "pickup_datetime", "dropoff_datetime", "PULocationID")
    return together.groupBy(*TRIP_COLUMNS).agg(first).select(
        *TRIP_COLUMNS,
        F.col("_first.landed_at").alias("first_landed_at"),
        F.col("_first.landing_file").alias("first_landing_file"),
    )


REPORT_PARTITION = "first_landed_date"


def merge_first_reports(spark: SparkSession, bronze_dir: str, lake: Lake) -> list[dt.date]:
    """Fold newly ingested bronze rows into the stored table of first reports.

    The table is partitioned by the date of first_landed_at and keyed by a
    hash of the content. A run reduces the new rows to one per content, finds
    which contents are new and which now have an earlier first arrival (only
    possible when files land out of order), and rewrites just the dates that
    gain or lose a row. Taking minima makes a re-run harmless. Returns the
    rewritten dates.
    """
    mark_path = lake.path("_marks/reports")
    report_path = lake.path("first_reports")
    mark = _read_mark(spark, mark_path)
    new = _after_mark(spark.read.parquet(bronze_dir), mark)
    batch = first_reports(new).withColumns(
        {"content_hash": content_hash(), REPORT_PARTITION: utc_date("first_landed_at")}
    )
    staged = stage(spark, batch, lake)
    latest = new.agg(F.max(RUN)).first()[0]
    stored = read_layer_if_present(spark, report_path)
    if stored is None:
        write_table(staged, report_path, partition_by=[REPORT_PARTITION])
        dates = dates_in(staged, REPORT_PARTITION)
    else:
        first = F.struct("first_landed_at", "first_landing_file")
        tasks = more_tasks(stored)
        known = stored.select("content_hash", first.alias("_old"), F.col(REPORT_PARTITION).alias("_old_date"))
        both = staged.repartition(*tasks, "content_hash").join(
            known.repartition(*tasks, "content_hash"), "content_hash", "left"
        )
        changes = stage(spark, both.where(F.col("_old").isNull() | (first < F.col("_old"))).drop("_old"), lake)
        moved = changes.where("_old_date is not null").select("content_hash", "_old_date")
        dates = sorted(set(dates_in(changes, REPORT_PARTITION)) | set(dates_in(moved, "_old_date")))
        in_dates = stored.filter(F.col(REPORT_PARTITION).isin(dates))
        kept = in_dates.join(moved, "content_hash", "left_anti").select(*stored.columns)
        replace_dates(
            spark, report_path, kept.unionByName(changes.select(*stored.columns)), dates, partition_col=REPORT_PARTITION
        )
    _store_mark(spark, mark_path, latest)
    return dates

"""One current trip table kept from several feeds: landed reports and change messages.

The lakehouse keeps a log of all statements beside silver, to which each batch is
appended. A trip key contains the pickup time, so all statements about a trip share its
date and a batch only touches the dates that it speaks of. What the statements tell
depends neither on their order nor on repeats, so feeds can be merged as they arrive,
again after a failure, or late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.changes import keyed_changes
from farelake.operators.meeting import packed
from farelake.operators.statements import (
    DELETED,
    PROCESSED,
    change_statements,
    current_trips,
    daily_adjustments,
    report_statements,
    state_spans,
)
from farelake.plans import inputs
from farelake.plans.incremental import compute_dates, dates_written, refresh_gold, replace_dates, stage
from farelake.plans.inputs import SILVER_ROWS_SQL, timed_rows_sql
from farelake.plans.layers import in_pickup_order
from farelake.schema import STATE_COLUMNS, TIE_COLUMNS
from farelake.settings import DEFAULT_SETTINGS, TripSettings
from farelake.sources import Lake, write_table

_STATE = ", ".join(STATE_COLUMNS)


def merge_statements(
    spark: SparkSession, lake: Lake, batch: DataFrame, settings: TripSettings = DEFAULT_SETTINGS
) -> list[dt.date]:
    """Merge a batch of statements into silver and refresh gold over live trips.

    Only the trip dates of the batch are rewritten. The statements are stored
    before silver, so a run that fails in between is completed by
    merging the same batch again. Returns the dates.
    """
    dated = batch.where(F.col("trip_date").isNotNull())
    dates = dates_written(dated, lambda rows: write_table(packed(rows), lake.path("statements"), mode="append"))
    if not dates:
        return dates
    said = statements_of(spark, lake, dates)
    trips = in_pickup_order(current_trips(said, settings).select(*STATE_COLUMNS, PROCESSED, DELETED))
    compute_dates(spark, lake.silver, trips, dates)
    refresh_gold(spark, lake.silver, lake.gold, dates, lake, settings=settings)
    return dates


def statements_of(spark: SparkSession, lake: Lake, dates: list[dt.date]) -> DataFrame:
    """The stored statements about trips of `dates`, as they were sent, with packed keys."""
    return spark.read.parquet(lake.path("statements")).where(F.col("trip_date").isin(dates))


def refresh_history(
    spark: SparkSession, lake: Lake, dates: list[dt.date], settings: TripSettings = DEFAULT_SETTINGS
) -> None:
    """Rewrite what was known when of the trips of `dates`, and the ledger of their daily figures.

    The ledger books each change to a date's figures on the day it became known.
    Gold of live trips is then the sum of the ledger: a few rows for each date are
    read for it, not its trips.
    """
    if not dates:
        return
    said = statements_of(spark, lake, dates)
    spans = in_pickup_order(state_spans(said, settings))
    compute_dates(spark, lake.path("history"), spans, dates)
    spans = spark.read.parquet(lake.path("history")).where(F.col("trip_date").isin(dates))
    replace_dates(spark, lake.path("ledger"), stage(spark, daily_adjustments(spans, settings), lake), dates)
    booked = spark.read.parquet(lake.path("ledger")).where(F.col("trip_date").isin(dates))
    replace_dates(spark, lake.path("live_gold"), stage(spark, gold_of_ledger(booked), lake), dates)


def gold_of_ledger(ledger: DataFrame) -> DataFrame:
    """Daily KPIs of the live trips, as the sums of what was booked; dates without a trip have no row."""
    count = F.sum(F.col("trips_added") - F.col("trips_removed"))
    return ledger.groupBy("trip_date").agg(
        count.alias("trip_count"),
        F.round(F.sum("revenue_change"), 2).alias("total_revenue"),
        (F.sum("duration_change_s") / F.nullif(count, F.lit(0))).alias("avg_duration_s"),
    ).where("trip_count > 0")


SILVER_MERGE_ALL_FEEDS_SQL = (
    "WITH "
    + SILVER_ROWS_SQL
    + ","
    + timed_rows_sql("trip_corrections", "ctimed")
    + f""",
said AS (
  SELECT {_STATE}, revenue, 'R' AS op, min(landed_at) AS said_at FROM silver GROUP BY ALL
  UNION ALL
  SELECT {_STATE}, revenue, op, changed_at FROM ctimed
  WHERE pickup_ts IS NOT NULL AND (op = 'D' OR (op IN ('U', 'I') AND duration_s > 0))),
latest AS (SELECT trip_key, max(said_at) AS last_at, max(said_at) FILTER (WHERE op = 'D') AS gone_at FROM said GROUP BY trip_key),
told AS (
  SELECT *, row_number() OVER (PARTITION BY trip_key ORDER BY said_at DESC, duration_s DESC, revenue DESC, dropoff_ts DESC"""
    + "".join(f", {c} DESC NULLS LAST" for c in (*TIE_COLUMNS[1:], *STATE_COLUMNS))
    + f""") AS rn FROM said WHERE op <> 'D')
SELECT {_STATE}, last_at AS _processing_time, coalesce(gone_at = last_at, false) AS _is_deleted
FROM told JOIN latest USING (trip_key) WHERE rn = 1"""
)


def _merged_feeds(spark: SparkSession, tables_dir: str) -> tuple[Lake, list[dt.date]]:
    lake = Lake.new(spark)
    reports = report_statements(inputs.refined_trips(spark, tables_dir))
    changes = change_statements(keyed_changes(inputs.corrections(spark, tables_dir)))
    # As one batch: one after the other would write the dates that both speak of twice.
    return lake, merge_statements(spark, lake, reports.unionByName(changes))


def silver_merge_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landed reports and the change feed into one current trip table."""
    lake, _ = _merged_feeds(spark, tables_dir)
    return spark.read.parquet(lake.silver).select(*STATE_COLUMNS, PROCESSED, DELETED)


def trip_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of each trip with the time span in which it held."""
    lake, dates = _merged_feeds(spark, tables_dir)
    refresh_history(spark, lake, dates)
    return spark.read.parquet(lake.path("history")).select(*STATE_COLUMNS, DELETED, "valid_from", "valid_to")


def gold_adjustment_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change to a day's KPIs, booked on the date it became known."""
    lake, dates = _merged_feeds(spark, tables_dir)
    refresh_history(spark, lake, dates)
    return spark.read.parquet(lake.path("ledger")).select(
        "booked_date", "trip_date", "trips_added", "trips_removed", "trips_revised", "revenue_change", "duration_change_s"
    )

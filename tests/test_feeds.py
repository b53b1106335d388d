"""Merges of reports, changes and deletes in any order, and on silver with delete flags.

All trip rows are made up for the test.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from farelake.operators.changes import keyed_changes
from farelake.operators.refine import refine
from farelake.plans import feeds
from farelake.plans.incremental import backfill_range, merge_on_key, refresh_gold, soft_delete_keys
from farelake.plans.layers import clustered_by_pickup, compute_gold, read_gold
from farelake.schema import TRIP_COLUMNS
from farelake.sources import Lake, write_table
from farelake.streaming.catchup import merge_new_rows
from farelake.streaming.ingest import RUN
from tests.support import assert_same_rows

TRIP_TYPES = (
    "hvfhs_license_num string, dispatching_base_num string, pickup_datetime string, dropoff_datetime string, "
    "PULocationID int, DOLocationID int, trip_miles double, base_passenger_fare double, tolls double, tips double, "
    "sales_tax double, congestion_surcharge double, airport_fee double, shared_request_flag string"
)


def trip(minute, day=1, fare=10.0, length=10):
    start = dt.datetime(2025, 1, day, 8, minute)
    end = start + dt.timedelta(minutes=length)
    return ("HV0001", "B1", str(start), str(end), 7, 8, 1.0, fare, None, None, None, None, None, "N")


def reports(spark, *rows):
    """Silver of (trip, landing day) rows."""
    rows = [(*t, f"f{d}", dt.datetime(2025, 2, d)) for t, d in rows]
    return refine(spark.createDataFrame(rows, TRIP_TYPES + ", landing_file string, landed_at timestamp"))


def changes(spark, *rows):
    """Keyed changes of (op, trip, day of the change) rows."""
    rows = [(1, op, dt.datetime(2025, 2, d), *t) for op, t, d in rows]
    return keyed_changes(spark.createDataFrame(rows, "change_seq long, op string, changed_at timestamp, " + TRIP_TYPES))


def counted(rows, read):
    """`rows`, each of which adds 1 to the accumulator `read` whenever it is computed."""
    return rows.where(F.udf(lambda _: read.add(1) or True, "boolean").asNondeterministic()("trip_date"))


@pytest.mark.parametrize("query, tables", [("silver_merge_all_feeds", ["silver"]), ("gold_adjustment_ledger", ["silver", "history"])])
def test_tables_of_trips_are_written_once(spark, sf0001, monkeypatch, query, tables):
    written, compute = [], feeds.compute_dates
    monkeypatch.setattr(feeds, "compute_dates", lambda *args: written.append(args[1].rsplit("/", 1)[1]) or compute(*args))
    getattr(feeds, query)(spark, sf0001)
    assert written == tables


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_all_feeds_equal_their_statement_in_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert_same_rows(feeds.silver_merge_all_feeds(spark, tables), tables, feeds.SILVER_MERGE_ALL_FEEDS_SQL)


@pytest.fixture
def flagged(spark):
    """Silver of three trips of one day, of which the second is deleted."""
    lake = Lake.new(spark)
    silver = reports(spark, (trip(0), 2), (trip(1), 2), (trip(2), 2)).withColumn("_is_deleted", F.lit(False))
    write_table(clustered_by_pickup(silver), lake.silver, partition_by=["trip_date"])
    compute_gold(spark, lake.silver, lake.gold)
    soft_delete_keys(spark, lake.silver, silver.where(F.minute("pickup_ts") == 1), lake)
    return lake


def live(spark, lake):
    flags = {r.pickup_ts.minute: r._is_deleted for r in spark.read.parquet(lake.silver).collect()}
    return flags, {r.trip_date.day: r.trip_count for r in read_gold(spark, lake.gold).collect()}


REVISED = [(trip(1, fare=3.0), 9), (trip(2, fare=3.0), 9), (trip(4), 9)]


def test_upsert_after_a_soft_delete(spark, flagged):
    dates = merge_on_key(spark, flagged.silver, reports(spark, *REVISED), flagged)
    refresh_gold(spark, flagged.silver, flagged.gold, dates, flagged)
    assert live(spark, flagged) == ({0: False, 1: True, 2: False, 4: False}, {1: 3})


def test_backfill_after_a_soft_delete(spark, flagged):
    day = dt.date(2025, 1, 1)
    dates = backfill_range(spark, flagged.silver, reports(spark, *REVISED), day, day, flagged)
    refresh_gold(spark, flagged.silver, flagged.gold, dates, flagged)
    assert live(spark, flagged) == ({1: True, 2: False, 4: False}, {1: 2})


def test_stream_merge_after_a_soft_delete(spark, flagged):
    log = flagged.path("log")
    reports(spark, *REVISED).withColumn(RUN, F.lit(1)).write.partitionBy(RUN, "trip_date").parquet(log)
    merge_new_rows(spark, log, flagged)
    assert live(spark, flagged) == ({0: False, 1: True, 2: False, 4: False}, {1: 3})
    assert set(TRIP_COLUMNS) <= set(spark.read.parquet(flagged.silver).columns)

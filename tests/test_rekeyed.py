"""Re-delivered trips under another key. All trip rows are made up for the test."""

import datetime as dt

import pytest

from farelake.operators.changes import trip_state
from farelake.plans import changes
from farelake.plans.layers import clustered_by_pickup, compute_gold, read_gold
from farelake.schema import STATE_COLUMNS
from farelake.sources import Lake, write_table
from tests.support import assert_same_rows
from tests.test_feeds import reports, trip


def without_license(row):
    return (None, *row[1:])


def test_a_trip_with_another_key_replaces_its_old_row(spark):
    lake = Lake.new(spark)
    twins = [trip(3), ("HV0002", *trip(3)[1:])]
    before = trip_state(reports(spark, (trip(0), 2), (trip(1), 2), (trip(2, day=2), 2), *((t, 2) for t in twins)))
    before = before.selectExpr("*", "cast(null as string) previous_key")
    write_table(clustered_by_pickup(before), lake.silver, partition_by=["trip_date"])
    compute_gold(spark, lake.silver, lake.gold)
    # The third could be either of the twins, so it is a trip of its own.
    source = trip_state(reports(spark, (without_license(trip(0, fare=3.0)), 9), (trip(1, fare=4.0), 9), (without_license(trip(3)), 9)))
    for renamed in (1, 0):
        assert changes.merge_rekeyed(spark, lake, source) == [dt.date(2025, 1, 1)]
        rows = spark.read.parquet(lake.silver).collect()
        assert sorted((r.pickup_ts.minute, r.base_passenger_fare) for r in rows) == [(0, 3.0), (1, 4.0), (2, 10.0), (3, 10.0), (3, 10.0), (3, 10.0)]
        assert sum(r.previous_key is not None for r in rows) == renamed
    assert {r.trip_date.day: r.trip_count for r in read_gold(spark, lake.gold).collect()} == {1: 5, 2: 1}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_merge_equals_its_statement_in_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    merged = changes.silver_merge_rekeyed_trips(spark, tables)
    assert merged.columns == [*STATE_COLUMNS, "previous_key"]
    assert_same_rows(merged, tables, changes.SILVER_MERGE_REKEYED_TRIPS_SQL)

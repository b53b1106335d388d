"""Streaming ingestion from a landing folder the test fills itself.

All trip rows are made up for the test.
"""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farelake.operators import meeting
from farelake.operators.changes import dedup_by_key
from farelake.operators.kpis import daily_kpis
from farelake.operators.refine import refine
from farelake.plans.layers import read_gold
from farelake.sources import Lake
from farelake.streaming.catchup import (
    count_new_rejects, first_reports, merge_first_reports, merge_new_rows, refresh_windows, reject_counts_by_file,
)
from farelake.streaming.ingest import (
    ingest_landing_by_outcome, ingest_landing_to_bronze, ingest_landing_to_refined, quarantined_rows, valid_rows,
)

SCHEMA = (
    "hvfhs_license_num string, dispatching_base_num string, pickup_datetime string, "
    "dropoff_datetime string, PULocationID int, DOLocationID int, trip_miles double, "
    "base_passenger_fare double, tolls double, tips double, sales_tax double, "
    "congestion_surcharge double, airport_fee double, shared_request_flag string, "
    "landing_file string, landed_at timestamp"
)


def _trip(lic, pu, do, zone, fare, file, landed):
    return (lic, "B1", pu, do, zone, 2, 1.5, fare, 0.0, 1.0, 0.5, None, None, "N", file, landed)


D1, D2 = dt.datetime(2025, 1, 2, 4), dt.datetime(2025, 1, 3, 4)
FILE1 = [
    _trip("A", "2025-01-01 08:00:00", "2025-01-01 08:20:00", 7, 10.0, "f1", D1),
    _trip("A", "2025-01-01 08:00:00", "2025-01-01 08:20:00", 7, 10.0, "f1", D1),
    _trip("B", "2025-01-01 09:07:00", "2025-01-01 09:30:00", 8, 12.0, "f1", D1),
    _trip("B", "junk", "2025-01-01 09:30:00", 8, 12.0, "f1", D1),
]
FILE2 = [
    _trip("A", "2025-01-01 08:00:00", "2025-01-01 08:25:00", 7, 11.0, "f2", D2),
    _trip("C", "2025-01-02 23:59:00", "2025-01-03 00:10:00", None, 5.0, "f2", D2),
]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_bronze_stream_takes_each_file_once_across_restarts(spark):
    lake = Lake(tempfile.mkdtemp(prefix="stream-"))
    landing = lake.path("landing")
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, FILE1, landing)
    ingest_landing_to_bronze(spark, landing, lake.bronze, lake.checkpoint("b"), schema)
    _land(spark, FILE2, landing)
    ingest_landing_to_bronze(spark, landing, lake.bronze, lake.checkpoint("b"), schema)
    ingest_landing_to_bronze(spark, landing, lake.bronze, lake.checkpoint("b"), schema)
    bronze = spark.read.parquet(lake.bronze)
    assert bronze.count() == len(FILE1) + len(FILE2)
    per_batch = bronze.groupBy("batch_id").agg(F.count_distinct("ingested_at").alias("n"), F.count_distinct("landing_file").alias("f"))
    assert [tuple(r)[1:] for r in per_batch.collect()] == [(1, 1), (1, 1)]
    assert bronze.filter(~F.col("source_file").contains("landing")).count() == 0
    assert all(f.endswith(".zstd.parquet") for f in bronze.inputFiles())


def test_incremental_gold_equals_deduplicated_refresh(spark):
    lake = Lake(tempfile.mkdtemp(prefix="stream-"))
    landing, log = lake.path("landing"), lake.path("log")
    schema = spark.createDataFrame([], SCHEMA).schema
    for rows in (FILE1, FILE2):
        _land(spark, rows, landing)
        ingest_landing_to_refined(spark, landing, log, lake.checkpoint("r"), schema)
        merge_new_rows(spark, log, lake)
        refresh_windows(spark, log, lake)
    assert merge_new_rows(spark, log, lake) == []
    got = sorted(tuple(r) for r in read_gold(spark, lake.gold).collect())
    everything = refine(spark.createDataFrame(FILE1 + FILE2, SCHEMA))
    want = sorted(tuple(r) for r in daily_kpis(dedup_by_key(everything)).select(*read_gold(spark, lake.gold).columns).collect())
    assert got == want
    assert [r.trip_count for r in read_gold(spark, lake.gold).orderBy("trip_date").collect()] == [2, 1]
    windows = {(r.window_start, r.PULocationID): r.trip_count for r in spark.read.parquet(lake.path("zone_windows")).collect()}
    assert windows == {
        (dt.datetime(2025, 1, 1, 8, 0), 7): 3,
        (dt.datetime(2025, 1, 1, 9, 0), 8): 1,
        (dt.datetime(2025, 1, 2, 23, 45), None): 1,
    }


def test_first_reports_handle_out_of_order_files(spark):
    lake = Lake(tempfile.mkdtemp(prefix="stream-"))
    landing = lake.path("landing")
    schema = spark.createDataFrame([], SCHEMA).schema
    early = dt.datetime(2025, 1, 1, 23)
    resent_early = [tuple(r[:14]) + ("f0", early) for r in FILE1[:1]]
    for rows in (FILE1, FILE2, resent_early):
        _land(spark, rows, landing)
        ingest_landing_to_bronze(spark, landing, lake.bronze, lake.checkpoint("b"), schema)
        merge_first_reports(spark, lake.bronze, lake)
    assert merge_first_reports(spark, lake.bronze, lake) == []
    stored = spark.read.parquet(lake.path("first_reports")).drop("content_hash", "first_landed_date")
    want = first_reports(spark.createDataFrame(FILE1 + FILE2 + resent_early, SCHEMA))
    assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0
    first = stored.filter(F.col("pickup_datetime") == "2025-01-01 08:00:00").filter(F.col("base_passenger_fare") == 10.0)
    assert [(r.first_landed_at, r.first_landing_file) for r in first.collect()] == [(early, "f0")]


def test_windows_are_utc_aligned_for_a_local_time_zone(spark):
    from farelake.settings import TripSettings

    lake = Lake(tempfile.mkdtemp(prefix="stream-"))
    landing, log = lake.path("landing"), lake.path("log")
    schema = spark.createDataFrame([], SCHEMA).schema
    ny = TripSettings(time_zone="America/New_York")
    rows = [
        _trip("A", "2025-01-01 23:50:00", "2025-01-02 00:20:00", 7, 10.0, "f1", D1),
        _trip("B", "2025-01-01 23:55:00", "2025-01-02 00:30:00", 7, 10.0, "f1", D1),
    ]
    late = [_trip("C", "2025-01-02 00:10:00", "2025-01-02 00:40:00", 7, 10.0, "f2", D2)]
    for batch in (rows, late):
        _land(spark, batch, landing)
        ingest_landing_to_refined(spark, landing, log, lake.checkpoint("r"), schema, ny)
        refresh_windows(spark, log, lake)
    got = sorted((r.window_start, r.trip_count) for r in spark.read.parquet(lake.path("zone_windows")).collect())
    assert got == [(dt.datetime(2025, 1, 2, 4, 45), 2), (dt.datetime(2025, 1, 2, 5, 0), 1)]
    dates = {r.trip_date for r in spark.read.parquet(log).collect()}
    assert dates == {dt.date(2025, 1, 1), dt.date(2025, 1, 2)}


@pytest.mark.parametrize("lost", [["checkpoint/commits/0"], ["checkpoint/commits/0", "log/_spark_metadata/0"]])
def test_silver_and_quarantine_hold_each_row_once_after_a_crash(spark, lost):
    """A run is cut short after its files were written, with or without their commit."""
    root = tempfile.mkdtemp(prefix="stream-")
    lake, log = Lake(root), f"{root}/log"
    schema = spark.createDataFrame([], SCHEMA).schema

    def run():
        ingest_landing_by_outcome(spark, f"{root}/landing", log, f"{root}/checkpoint", schema)

    _land(spark, FILE1, f"{root}/landing")
    run()
    for name in lost:
        folder, entry = os.path.split(f"{root}/{name}")
        for file in (entry, f".{entry}.crc"):
            os.remove(f"{folder}/{file}")
    _land(spark, FILE2 + [_trip("D", "2025-01-02 10:00:00", "2025-01-02 10:00:00", 1, 1.0, "f2", D2)], f"{root}/landing")
    for _ in range(2):
        run()
        count_new_rejects(spark, log, lake)
        merge_new_rows(spark, log, lake)
    per_file = Counter(r.landing_file for r in [*valid_rows(spark, log).collect(), *quarantined_rows(spark, log).collect()])
    assert per_file == {"f1": 4, "f2": 3}
    rejected = {(r.landing_file, r.reason): r.rows for r in reject_counts_by_file(spark, lake).collect()}
    assert rejected == {("f1", "no_pickup"): 1, ("f2", "non_positive_duration"): 1}
    assert quarantined_rows(spark, log).where("pickup_datetime = 'junk'").count() == 1
    assert spark.read.parquet(lake.silver).count() == 3


def test_first_reports_of_larger_tables_are_sorted_by_more_tasks(spark, sf0001, monkeypatch):
    rows = spark.read.parquet(f"{sf0001}/trip_records.parquet")
    monkeypatch.setattr(meeting, "TASK_BYTES", 1000)
    plan = first_reports(rows)._jdf.queryExecution().executedPlan().toString()
    tasks = meeting.more_tasks(rows)[0]
    assert tasks > 8 and plan.count("Exchange") == 1 and f", {tasks})" in plan, plan

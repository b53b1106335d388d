"""Stored-table jobs run again, on late files, or on input without a valid trip.

All trip rows are made up for the test.
"""

import datetime as dt
import glob
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from farelake.operators.changes import upsert_source
from farelake.operators.refine import refine
from farelake.plans.incremental import merge_on_key, soft_delete_keys
from farelake.plans.layers import run_raw_to_gold
from farelake.sources import Lake
from farelake.streaming.catchup import merge_new_rows
from farelake.streaming.ingest import RUN, ingest_landing_to_bronze
from tests.test_streaming_ingest import FILE1, FILE2, SCHEMA


def test_second_delete_batch_keeps_the_first(spark):
    lake = Lake.new(spark)
    trips = spark.sql(
        "SELECT * FROM VALUES ('a', DATE'2025-01-01', TIMESTAMP'2025-01-01 09:00:00'),"
        " ('b', DATE'2025-01-01', TIMESTAMP'2025-01-01 08:00:00'),"
        " ('c', DATE'2025-01-01', TIMESTAMP'2025-01-01 07:00:00') AS t(trip_key, trip_date, pickup_ts)"
    )
    trips.withColumn("_is_deleted", F.lit(False)).write.partitionBy("trip_date").parquet(lake.silver)
    for key in "ab":
        soft_delete_keys(spark, lake.silver, spark.createDataFrame([(key,)], "trip_key string"), lake)
    stored = {r.trip_key: r._is_deleted for r in spark.read.parquet(lake.silver).collect()}
    assert stored == {"a": True, "b": True, "c": False}
    files = glob.glob(f"{lake.silver.removeprefix('file:')}/trip_date=2025-01-01/*.parquet")
    assert len(files) == 1
    times = [r.pickup_ts for r in spark.read.parquet(files[0]).collect()]
    assert times == sorted(times)


def test_stream_takes_files_much_older_than_the_newest(spark):
    landing, lake = tempfile.mkdtemp(), Lake.new(spark)
    for rows, days in ((FILE2, 0), (FILE1, 10)):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        newest = max(glob.glob(f"{landing}/*.parquet"), key=os.path.getmtime)
        os.utime(newest, (time.time() - days * 86400,) * 2)
        schema = spark.createDataFrame([], SCHEMA).schema
        ingest_landing_to_bronze(spark, landing, lake.bronze, lake.checkpoint("bronze"), schema)
    assert spark.read.parquet(lake.bronze).count() == len(FILE1) + len(FILE2)


def test_input_without_a_valid_trip_gives_empty_gold(spark):
    landing = tempfile.mkdtemp()
    spark.createDataFrame([FILE1[3]], SCHEMA).write.mode("append").parquet(landing)
    assert run_raw_to_gold(spark, landing, Lake.new(spark)).count() == 0


def test_merge_takes_later_runs_whatever_their_clock_says(spark):
    lake = Lake.new(spark)
    log = lake.path("log")
    for run, rows in ((1, FILE1), (2, FILE2)):
        refined = refine(spark.createDataFrame(rows, SCHEMA)).withColumn("ingested_at", F.lit(dt.datetime(2025, 3, 3 - run)))
        refined.withColumn(RUN, F.lit(run)).write.mode("append").partitionBy(RUN, "trip_date").parquet(log)
        assert merge_new_rows(spark, log, lake)
    assert merge_new_rows(spark, log, lake) == []
    assert spark.read.parquet(lake.silver).count() == 3


def test_a_report_sent_again_does_not_revert_a_correction(spark):
    lake = Lake.new(spark)
    log = lake.path("log")

    def land(run):
        refined = refine(spark.createDataFrame(FILE1, SCHEMA)).withColumn(RUN, F.lit(run))
        refined.write.mode("append").partitionBy(RUN, "trip_date").parquet(log)
        merge_new_rows(spark, log, lake)

    land(1)
    corrected = spark.read.parquet(lake.silver).withColumns(
        {"base_passenger_fare": F.lit(99.0), "op": F.lit("U"), "change_seq": F.lit(1),
         "changed_at": F.lit("2025-04-02 00:00:00").cast("timestamp")}
    )
    merge_on_key(spark, lake.silver, upsert_source(corrected), lake)
    land(2)
    assert {r.base_passenger_fare for r in spark.read.parquet(lake.silver).collect()} == {99.0}


@pytest.mark.parametrize("kind", ["bigint", "date"])
def test_pickup_of_an_unusable_type_is_named(spark, kind):
    trips = spark.createDataFrame(FILE1, SCHEMA).withColumn("pickup_datetime", F.lit(None).cast(kind))
    with pytest.raises(ValueError, match="pickup_datetime"):
        refine(trips)

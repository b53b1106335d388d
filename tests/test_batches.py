"""Landing batches: interrupted appends, tracing through the layers, and repair.

Trip rows, and the damage done to stored batches, are made up for the test.
"""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farelake.plans import batches
from farelake.plans.incremental import stage
from farelake.schema import RAW_COLUMNS
from farelake.sources import Lake, replace_partitions
from tests.test_feeds import TRIP_TYPES, trip

DAYS = [dt.date(2025, 2, d) for d in (2, 3, 4)]
# A repeated report, one without a usable pickup, and a trip reported again on the next day.
ROWS = [(trip(0), 2), (trip(0), 2), (("HV0001", None, "N/A", *[None] * 11), 2), (trip(1), 2), (trip(1, fare=5.0), 3), (trip(2), 4)]


@pytest.fixture(scope="module")
def landing(spark):
    path = tempfile.mkdtemp()
    rows = [(*t, f"f{d}", dt.datetime(2025, 2, d, 9)) for t, d in ROWS]
    raw = spark.createDataFrame(rows, TRIP_TYPES + ", landing_file string, landed_at timestamp")
    raw.write.mode("append").parquet(path)
    return path


def delivered(spark, path):
    return Counter(map(tuple, spark.read.parquet(path).select(*RAW_COLUMNS).collect()))


def stored(spark, lake):
    return Counter(map(tuple, batches.read_bronze(spark, lake).select(*RAW_COLUMNS).collect()))


def test_an_interrupted_append_is_completed_by_the_next(spark, landing, monkeypatch):
    lake = Lake.new(spark)
    assert batches.append_batches(spark, landing, lake, DAYS[:1]) == 4
    first = {r.batch_id for r in batches.read_bronze(spark, lake).collect()}

    def stop(*_):
        raise ConnectionError("stopped between the write and its entry in the ledger")

    with monkeypatch.context() as m, pytest.raises(ConnectionError):
        m.setattr(batches, "_book", stop)
        batches.append_batches(spark, landing, lake)
    assert set(batches.booked(spark, lake)) == {DAYS[0]}
    assert batches.append_batches(spark, landing, lake) == 2
    assert batches.append_batches(spark, landing, lake) == 0
    assert stored(spark, lake) == delivered(spark, landing)
    ids = {(r.landed_at.date(), r.batch_id) for r in batches.read_bronze(spark, lake).collect()}
    assert len(ids) == 3 and first <= {b for _, b in ids}


def test_trace_follows_the_stored_rows(spark, landing):
    lake = Lake.new(spark)
    batches.append_batches(spark, landing, lake)
    assert batches.merge_batches(spark, lake, DAYS[1:])  # the first day is merged last
    assert batches.merge_batches(spark, lake)
    assert batches.merge_batches(spark, lake) == []

    def trace():
        return {r.landing_date: tuple(r)[2:] for r in batches.batch_trace(spark, lake).collect()}

    assert trace() == {DAYS[0]: (4, 1, 3, 2, 0, 1), DAYS[1]: (1, 0, 1, 0, 1, 1), DAYS[2]: (1, 0, 1, 1, 0, 1)}
    silver = spark.read.parquet(lake.silver)
    replace_partitions(stage(spark, silver.where(F.col("landing_date") != DAYS[1]), lake), lake.silver, "trip_date")
    assert [r[-1] for r in trace().values()] == [1, 0, 1]


def test_trace_sends_each_key_once(spark, landing):
    lake = Lake.new(spark)
    batches.append_batches(spark, landing, lake)
    plan = batches.batch_trace(spark, lake)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(key#") == 1, plan


def test_repair_replaces_damaged_batches_only(spark, landing):
    lake = Lake.new(spark)
    batches.append_batches(spark, landing, lake)
    before = batches.booked(spark, lake)
    bronze = spark.read.parquet(lake.bronze)
    doubled = bronze.where(F.col("landing_date") == DAYS[2])
    damaged = bronze.where(F.col("landing_date") == DAYS[0]).limit(2).union(doubled).union(doubled)
    replace_partitions(stage(spark, damaged, lake), lake.bronze, "landing_date")
    report = {r.landing_date: r for r in batches.repair_batches(spark, landing, lake).collect()}
    assert [tuple(report[d])[1:5] for d in DAYS] == [("partial", 4, 2, 4), ("complete", 1, 1, 1), ("surplus", 1, 2, 1)]
    assert [report[d].batch_id == before[d] for d in DAYS] == [False, True, False]
    assert stored(spark, lake) == delivered(spark, landing)
    files = set(spark.read.parquet(lake.bronze).inputFiles())
    again = batches.repair_batches(spark, landing, lake).collect()
    assert {r.state_found for r in again} == {"complete"}
    assert set(spark.read.parquet(lake.bronze).inputFiles()) == files

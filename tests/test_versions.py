"""Stored states of a change history, and extracts compared by the digests of their dates."""

import datetime as dt
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from farelake.operators import changes as ch
from farelake.plans import changes, inputs, versions
from farelake.sources import Lake


def _rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


@pytest.fixture(scope="module")
def history(spark, sf0001):
    return changes._stored_history(spark, sf0001)


def test_stored_states_spare_the_history_before_them(spark, history):
    whole = spark.read.parquet(history.path(versions.HISTORY))
    want = {n: _rows(ch.snapshot_as_of(whole, n)) for n in (0, 3, 5, 8)}
    differ = {(a, b): _rows(ch.changes_between(whole, a, b)) for a, b in combinations(want, 2)}
    for version in (3, 5):
        versions.store_state(spark, history, version)
    assert versions.stored_states(spark, history) == [3, 5]
    for n, rows in want.items():
        assert _rows(versions.snapshot(spark, history, n)) == rows
    for (a, b), rows in differ.items():
        assert _rows(versions.changes_between(spark, history, a, b)) == rows and rows
    read = versions.records_for(spark, history, 8).where("_version <= 5 and changed_at is not null")
    assert read.count() == 0  # changes up to version 5 come from its state


def test_versions_are_compared_in_one_shuffle(spark, history):
    plan = versions.changes_between(spark, history, 0, 8)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, plan


def test_versions_are_kept_packed(spark, history):
    assert spark.read.parquet(history.path(versions.HISTORY)).where("trip_key is not null").count() == 0


def test_half_written_states_do_not_count(spark, history):
    before = versions.stored_states(spark, history)
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        history.path(f"{versions.STATES}/7")
    )
    assert versions.stored_states(spark, history) == before


def test_extracts_are_compared_on_differing_dates_only(spark, sf0001):
    state = ch.trip_state(ch.dedup_by_key(inputs.refined_trips(spark, sf0001)))
    day, other = dt.date(2025, 1, 9), dt.date(2025, 1, 10)
    on_day = F.col("trip_date") == F.lit(day)
    revised = state.withColumn("tips", F.when(on_day, F.coalesce("tips", F.lit(0.0)) + 1).otherwise(F.col("tips")))
    lake = Lake.new(spark)
    old, same, new, moved, none = (lake.path(name) for name in ("old", "same", "new", "moved", "none"))
    versions.store_extract(state, old)
    versions.store_extract(state.repartition(5, "tips"), same)
    versions.store_extract(revised, new)
    versions.store_extract(state.withColumn("trip_date", F.when(on_day, F.lit(other)).otherwise(F.col("trip_date"))), moved)
    versions.store_extract(state.limit(0), none)
    assert versions.differing_dates(spark, old, same) == []
    assert versions.extract_changes(spark, old, same).count() == 0
    assert versions.differing_dates(spark, old, new) == [day]
    found = versions.extract_changes(spark, old, new)
    assert _rows(found) == _rows(ch.diff_states(state, revised)) and found.count() == state.where(on_day).count()
    assert "PartitionFilters: [isnotnull(trip_date" in found._jdf.queryExecution().toString()
    assert versions.differing_dates(spark, old, moved) == [day, other]
    assert {r.change_type for r in versions.extract_changes(spark, old, moved).collect()} == {"update"}
    assert {r.change_type for r in versions.extract_changes(spark, none, old).collect()} == {"insert"}
    assert versions.extract_changes(spark, none, none).count() == 0

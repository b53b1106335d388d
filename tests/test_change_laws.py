"""Laws of the change-handling queries that have no single SQL statement."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelake.operators import changes as ch
from farelake.operators.ingest import with_audit_columns
from farelake.operators.refine import refine
from farelake.plans import batches, changes, inputs
from farelake.plans.incremental import backfill_range
from farelake.plans.layers import ingest_bronze, refine_silver
from farelake.schema import STATE_COLUMNS
from farelake.sources import Lake
from tests.support import duckdb_rows


def _multiset_equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dedup_laws(spark, sf001):
    silver = inputs.silver_trips(spark, sf001)
    once = ch.dedup_by_key(silver)
    assert once.count() == silver.select("trip_key").distinct().count()
    assert _multiset_equal(ch.dedup_by_key(once), once)
    with_copy = silver.unionByName(silver.limit(50))
    assert _multiset_equal(ch.dedup_by_key(with_copy), once)
    _, want = duckdb_rows(sf001, changes.DEDUP_SQL + " SELECT " + ", ".join(STATE_COLUMNS) + " FROM dedup")
    got = once.select(*STATE_COLUMNS).collect()
    assert len(got) == len(want)


def test_backfill_replaces_only_its_range(spark, sf001):
    silver = changes.silver_backfill_range(spark, sf001)
    before = inputs.silver_trips(spark, sf001)
    lo, hi = changes.BACKFILL_LO, changes.BACKFILL_HI
    cols = [c for c in before.columns if c not in ("ingested_at", "source_file", "batch_id")]
    outside = F.col("trip_date").between(F.lit(lo), F.lit(hi))
    assert _multiset_equal(silver.filter(~outside).select(cols), before.filter(~outside).select(cols))
    assert silver.filter(F.col("trip_date") == F.lit(dt.date(2025, 1, 18))).count() == 0
    reexport = refine(with_audit_columns(inputs.raw_trips(spark, sf001, inputs.REEXPORT)))
    assert _multiset_equal(silver.filter(outside).select(cols), reexport.select(cols))


def test_backfill_rejects_rows_outside_range(spark, sf001):
    lake = Lake.new(spark)
    ingest_bronze(spark, inputs.trips_path(sf001), lake.bronze)
    refine_silver(spark, lake.bronze, lake.silver)
    before = spark.read.parquet(lake.silver).count()
    source = refine(spark.read.parquet(lake.bronze))
    with pytest.raises(ValueError, match="outside"):
        backfill_range(spark, lake.silver, source, dt.date(2025, 1, 15), dt.date(2025, 1, 20), lake)
    assert spark.read.parquet(lake.silver).count() == before


def test_late_flags(spark, sf001):
    flagged = changes.late_arrival_flags(spark, sf001)
    cut = F.lit(changes.CUTOFF)
    bad = flagged.filter(F.col("is_late") != ((F.col("landed_at") >= cut) & (F.col("pickup_ts") < cut)))
    assert bad.count() == 0 and flagged.filter("is_late").count() > 0
    assert flagged.filter(F.col("_processing_time") != F.col("landed_at")).count() == 0


def test_late_merge_equals_dedup_of_everything(spark, sf001):
    merged = changes.late_rows_merge(spark, sf001)
    everything = ch.dedup_by_key(inputs.silver_trips(spark, sf001))
    cols = [c for c in STATE_COLUMNS]
    assert _multiset_equal(merged.select(cols), everything.select(cols))
    assert merged.filter("is_late").count() > 0


def test_append_batches_keep_every_row_once(spark, sf001):
    bronze = batches.bronze_append_batches(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/trip_records.parquet")
    assert _multiset_equal(bronze.drop("ingested_at", "source_file", "batch_id"), raw)
    per_batch = bronze.groupBy("batch_id").agg(F.count_distinct(F.to_date("landed_at")).alias("days"))
    assert per_batch.filter(F.col("days") != 1).count() == 0
    days = raw.select(F.to_date("landed_at")).distinct().count()
    assert per_batch.count() == days


def test_soft_delete_flags_deleted_keys(spark, sf001):
    flagged = changes.silver_soft_delete(spark, sf001)
    target = ch.dedup_by_key(inputs.silver_trips(spark, sf001))
    assert flagged.count() == target.count()
    deletes = ch.deleted_keys(ch.keyed_changes(inputs.corrections(spark, sf001)))
    expect = target.join(deletes, "trip_key", "left_semi").count()
    assert flagged.filter("_is_deleted").count() == expect > 0


def test_snapshot_zero_is_deduplicated_silver(spark, sf001):
    lake = changes._stored_history(spark, sf001)
    snap = ch.snapshot_as_of(spark.read.parquet(lake.path("history")), 0)
    dedup = ch.trip_state(ch.dedup_by_key(inputs.silver_trips(spark, sf001)))
    assert _multiset_equal(snap.drop("_version"), dedup)


def test_change_feed_merges_into_full_silver(spark, sf0001):
    from farelake.plans.incremental import merge_on_key

    lake = Lake.new(spark)
    ingest_bronze(spark, inputs.trips_path(sf0001), lake.bronze)
    refine_silver(spark, lake.bronze, lake.silver)
    before = spark.read.parquet(lake.silver)
    columns = before.columns
    target_keys = before.select("trip_key").distinct().count()
    source = ch.upsert_source(ch.keyed_changes(inputs.corrections(spark, sf0001)))
    dates = merge_on_key(spark, lake.silver, source, lake)
    after = spark.read.parquet(lake.silver)
    assert after.columns == columns and dates
    merged_keys = after.join(source.select("trip_key"), "trip_key", "left_semi")
    assert merged_keys.count() == source.count()
    assert merged_keys.filter(F.col("landing_file").isNotNull()).count() == 0
    assert after.select("trip_key").distinct().count() >= target_keys
    untouched = before.filter(~F.col("trip_date").isin(dates))
    assert untouched.exceptAll(after.filter(~F.col("trip_date").isin(dates))).count() == 0

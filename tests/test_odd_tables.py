"""Laws that must hold on the small tables full of nulls, repeats and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from farelake.operators import changes as ch
from farelake.plans import analytics, changes, inputs, versions


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def test_duplicate_report_matches_collisions(spark, odd_dir):
    report = analytics.duplicate_rows_report(spark, odd_dir).agg(F.sum("distinct_trips"), F.sum("distinct_keys")).first()
    collisions = analytics.trip_key_collision_report(spark, odd_dir).agg(F.sum(F.col("contents") - 1)).first()[0] or 0
    assert report[0] - report[1] == collisions


def test_snapshot_history_laws(spark, odd_dir):
    lake = changes._stored_history(spark, odd_dir)
    v0 = versions.snapshot(spark, lake, 0).drop("_version")
    dedup = ch.trip_state(ch.dedup_by_key(inputs.refined_trips(spark, odd_dir)))
    assert v0.exceptAll(dedup).count() == 0 and dedup.exceptAll(v0).count() == 0
    diff = versions.changes_between(spark, lake, 0, 8)
    v8 = versions.snapshot(spark, lake, 8)
    inserted = diff.filter(F.col("change_type") == "insert").count()
    deleted = diff.filter(F.col("change_type") == "delete").count()
    assert v8.count() == v0.count() + inserted - deleted

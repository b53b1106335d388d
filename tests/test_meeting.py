"""Rows of a trip meet in one shuffle, which also puts them in the order of the stored files.

All trip rows are made up for the test.
"""

import pytest
from pyspark.sql import functions as F
from farelake.operators import meeting
from farelake.operators.meeting import TOGETHER, met, packed, unpacked
from farelake.plans.layers import range_clustered
from tests.test_feeds import reports, trip


@pytest.fixture(scope="module")
def silver(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("silver"))
    reports(spark, *((trip(m, day=d), n) for m in range(3) for d in (1, 2) for n in (2, 3))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_keys_of_any_form_arrive_unchanged(silver):
    keys = ["", "x", "AB", "ab", "abc", "0f", None]
    rows = silver.limit(1).drop("trip_key").withColumn("trip_key", F.explode(F.array(*map(F.lit, keys))))
    got = [r.trip_key for r in met(rows).groupBy(*TOGETHER).count().collect()]
    assert sorted(got, key=str) == sorted(keys, key=str)


def test_keys_that_a_trip_tells_itself_are_left_out(silver):
    short = packed(silver)
    assert short.where("trip_key is not null or octet_length(_digits) > 0").count() == 0
    assert unpacked(short).select(*silver.columns).exceptAll(silver).count() == 0


def test_times_that_other_columns_tell_are_left_out(spark, silver):
    """Times written in another way, or with a fraction, arrive as they were."""
    times = ["pickup_datetime", "dropoff_datetime", "dropoff_ts"]
    assert packed(silver).where(F.coalesce(*(F.col(c).cast("string") for c in times)).isNotNull()).count() == 0
    odd = [("2025-01-01T08:00:00", "2025-01-01 08:10:00"), ("2025-01-01 08:00:00.250", "2025-01-01 08:10:00.5"),
           ("2025-01-01 08:00:00.0", "2025-01-01T08:10:00")]
    rows = reports(spark, *((trip(0)[:2] + text + trip(0)[4:], 2) for text in odd))
    rows = rows.unionByName(silver).unionByName(silver.limit(1).withColumns({c: F.lit(None).cast(silver.schema[c].dataType) for c in times}))
    back = unpacked(packed(rows))
    assert back.columns == rows.columns and back.exceptAll(rows).count() == 0 and back.count() == rows.count()


@pytest.mark.parametrize("deal", [met, range_clustered])
def test_larger_tables_are_dealt_over_more_tasks(spark, silver, monkeypatch, deal):
    monkeypatch.setattr(meeting, "TASK_BYTES", 100)
    rows = deal(silver)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert f", {meeting.more_tasks(silver)[0]})" in plan, plan
    assert meeting.more_tasks(silver)[0] > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rows.select(*silver.columns).exceptAll(silver).count() == 0 and rows.count() == silver.count()

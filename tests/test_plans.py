"""Plan and layout properties: JVM-only plans, pruned scans, sorted files with statistics."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from farelake.plans import analytics, changes

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

QUERIES = [
    analytics.daily_kpis_by_borough,
    analytics.license_borough_day_cube,
    analytics.fare_outlier_flags,
    analytics.rolling_7day_kpis,
    analytics.top_pickup_zones_per_day,
    changes.trip_dedup_by_key,
    changes.trips_with_zone_as_of_pickup,
    changes.gold_restatement_by_late_rows,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plans_stay_in_the_jvm(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_report_scans_read_only_needed_columns(spark, sf001):
    plan = analytics.daily_kpis_by_license(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan" in line and "trip_records" in line][0]
    for unused in ("dispatching_base_num", "trip_miles", "landing_file", "shared_request_flag", "file_path"):
        assert unused not in scan

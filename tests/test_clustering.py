"""Clustering rewrites only the dates whose pages overlap. All trips are made up for the test."""

import datetime as dt
from farelake.plans.layers import clustered_by_pickup, range_clustered
from tests.test_feeds import reports, trip


def test_clustering_sends_no_keys_that_trips_tell_themselves(spark, tmp_path):
    reports(spark, (trip(0), 2), (trip(1), 2)).write.parquet(f"{tmp_path}/silver")
    silver = spark.read.parquet(f"{tmp_path}/silver")
    for clustered in (clustered_by_pickup(silver), range_clustered(silver)):
        assert "_digits" in clustered._jdf.queryExecution().executedPlan().toString()
        assert clustered.exceptAll(silver).count() == 0 and clustered.columns == silver.columns

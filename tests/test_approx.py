"""Approximate reports stay within their stated error of the exact answer."""

from pyspark.sql import functions as F

from farelake.plans import analytics, inputs


def test_distinct_keys_within_five_percent(spark, sf001):
    approx = analytics.distinct_trip_keys_approx(spark, sf001)
    exact = inputs.silver_trips(spark, sf001).groupBy("trip_date", "hvfhs_license_num").agg(
        F.count_distinct("trip_key").alias("exact")
    )
    joined = approx.join(exact, [approx.trip_date == exact.trip_date,
                                 approx.hvfhs_license_num.eqNullSafe(exact.hvfhs_license_num)])
    assert joined.count() == approx.count()
    assert joined.filter(F.abs(F.col("approx_distinct_keys") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_duration_quantiles_rank_error(spark, sf001):
    approx = {r.trip_date: r for r in analytics.duration_quantiles_approx(spark, sf001).collect()}
    silver = inputs.silver_trips(spark, sf001).select("trip_date", "duration_s").collect()
    by_date = {}
    for r in silver:
        by_date.setdefault(r.trip_date, []).append(r.duration_s)
    for d, values in by_date.items():
        n = len(values)
        row = approx[d]
        assert row.trip_count == n
        for p, v in ((0.5, row.p50_duration_s), (0.9, row.p90_duration_s), (0.99, row.p99_duration_s)):
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert v in values
            assert below <= (p + 0.01) * n and at_most >= (p - 0.01) * n

"""Operators on small hand-built inputs, checked against brute force.

All rows are made up for the test; several groups are deliberately hot.
"""

import datetime as dt
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.operators import changes as ch
from farelake.operators.quantiles import exact_percentiles
from farelake.operators.reports import rolling_7day


def test_exact_percentiles_with_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(3000)]
    rows += [(f"g{i}", float(rng.randint(0, 50))) for i in range(40) for _ in range(rng.randint(1, 9))]
    rows += [(None, 1.0), (None, 5.0), ("nulls", None), ("one", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: (r.n, r.p50, r.p90) for r in exact_percentiles(df, ["g"], "v", [0.5, 0.9], ["p50", "p90"]).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        n, p50, p90 = got[g]
        assert n == len(values)
        assert p50 == pytest.approx(np.percentile(values, 50))
        assert p90 == pytest.approx(np.percentile(values, 90))


def test_latest_per_key_with_hot_key(spark):
    rows = [("hot", i % 97, f"x{i}") for i in range(5000)] + [("k1", 1, "a"), ("k1", 3, "b"), ("k2", 2, "c")]
    df = spark.createDataFrame(rows, "k string, o int, payload string").repartition(8)
    got = {r.k: (r.o, r.payload) for r in ch.latest_per_key(df, ["k"], ["o"]).collect()}
    assert got["k1"] == (3, "b") and got["k2"] == (2, "c")
    assert got["hot"][0] == 96 and got["hot"][1] == max(p for k, o, p in rows if k == "hot" and o == 96)


def test_rolling_7day_matches_brute_force(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(30) if i not in (5, 6, 7, 8, 9, 10, 11, 20)]
    rng = random.Random(5)
    rows = []
    for d in days:
        for _ in range(rng.randint(1, 5)):
            rows.append((d, rng.randint(60, 3000), float(rng.randint(1, 90))))
    money = [f"CAST(0 AS DOUBLE) AS {c}" for c in ["tolls", "tips", "sales_tax", "congestion_surcharge", "airport_fee"]]
    silver = spark.createDataFrame(rows, "trip_date date, duration_s long, base_passenger_fare double").selectExpr("*", *money)
    got = {r.trip_date: r for r in rolling_7day(silver).collect()}
    first, last = min(days), max(days)
    d = first
    while d <= last:
        window = [r for r in rows if d - dt.timedelta(days=6) <= r[0] <= d]
        row = got.pop(d)
        assert row.trips_7d == len(window)
        assert row.revenue_7d == pytest.approx(sum(r[2] for r in window))
        if window:
            assert row.avg_duration_7d == pytest.approx(sum(r[1] for r in window) / len(window))
        else:
            assert row.avg_duration_7d is None
        assert row.days_in_window == min(7, (d - first).days + 1)
        d += dt.timedelta(days=1)
    assert not got


def test_upsert_is_idempotent_and_keeps_target_keys(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "trip_key string, v int")
    source = spark.createDataFrame([("b", 20), ("d", 40)], "trip_key string, v int")
    once = ch.upsert(target, source)
    twice = ch.upsert(once, source)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert dict(once.collect()) == {"a": 1, "b": 20, "c": 3, "d": 40}


def test_zone_upsert_and_history(spark):
    zones = spark.createDataFrame(
        [(1, "North", "Alpha", "Core"), (2, "South", "Beta", "Airport")], "zone_id int, borough string, zone_name string, service_zone string"
    )
    t1, t2 = dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)
    updates = spark.createDataFrame(
        [(1, "North", "alpha ", "Core", t1), (1, "North", "Alpha Park", "Core", t2), (1, "North", "Alpha Park", "Core", t2), (3, "East", "Gamma", None, t1)],
        "zone_id int, borough string, zone_name string, service_zone string, updated_at timestamp",
    )
    dim = {r.zone_id: (r.zone_name, r.updated_at) for r in ch.upsert_zones(zones, updates).collect()}
    assert dim == {1: ("Alpha Park", t2), 2: ("Beta", None), 3: ("Gamma", t1)}
    again = ch.upsert_zones(ch.upsert_zones(zones, updates).drop("updated_at"), updates)
    assert {r.zone_id: r.zone_name for r in again.collect()} == {1: "Alpha Park", 2: "Beta", 3: "Gamma"}
    start = dt.datetime(2025, 1, 1)
    hist = sorted((r.zone_id, r.valid_from, r.valid_to, r.zone_name, r.is_current) for r in ch.zone_history(zones, updates, start).collect())
    assert hist == [
        (1, start, t1, "Alpha", False),
        (1, t1, t2, "alpha ", False),
        (1, t2, None, "Alpha Park", True),
        (2, start, None, "Beta", True),
        (3, t1, None, "Gamma", True),
    ]
    trips = spark.createDataFrame(
        [("k1", dt.date(2025, 1, 5), dt.datetime(2025, 1, 5, 8), 1), ("k2", dt.date(2025, 2, 5), dt.datetime(2025, 2, 5, 8), 1),
         ("k3", dt.date(2025, 3, 5), dt.datetime(2025, 3, 5, 8), 1), ("k4", dt.date(2025, 1, 5), dt.datetime(2025, 1, 5, 8), 3),
         ("k5", dt.date(2025, 1, 5), dt.datetime(2025, 1, 5, 8), None)],
        "trip_key string, trip_date date, pickup_ts timestamp, PULocationID int",
    )
    names = {r.trip_key: r.zone_name for r in ch.zone_as_of(trips, ch.zone_history(zones, updates, start)).collect()}
    assert names == {"k1": "Alpha", "k2": "alpha ", "k3": "Alpha Park", "k4": None, "k5": None}


ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),
        st.one_of(st.none(), st.integers(0, 3)),
        st.integers(0, 2),
        st.one_of(st.none(), st.text("xyz", max_size=2)),
    ),
    min_size=1,
    max_size=60,
)


def _py_key(v):
    return (0,) if v is None else (1, v)


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_latest_per_key_is_a_deterministic_maximum(spark, rows):
    df = spark.createDataFrame(rows, "k string, o int, o2 int, payload string")
    got = {r.k: (r.o, r.o2, r.payload) for r in ch.latest_per_key(df, ["k"], ["o", "o2"]).collect()}
    want = {}
    for k, o, o2, p in rows:
        cand = (o, o2, p)
        best = want.get(k)
        if best is None or tuple(map(_py_key, cand)) > tuple(map(_py_key, best)):
            want[k] = cand
    assert got == want

"""Capacity, pooling and delivery drift against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest

from farelake.operators.capacity import fewest_vehicles, poolable_pairs, under_way_peak
from farelake.plans import capacity, inputs

UTC_DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def trips(spark, sf0001):
    return capacity.single_trips(spark, sf0001).cache()


def test_peaks_equal_a_count_at_every_pickup(trips):
    spans = defaultdict(list)
    for r in trips.collect():
        day = dt.datetime.combine(r.pickup_ts.date(), dt.time())
        while day < r.dropoff_ts:
            span = max(day, r.pickup_ts), min(day + UTC_DAY, r.dropoff_ts)
            spans[day.date(), r.hvfhs_license_num].append(span)
            day += UTC_DAY
    got = {(r.service_date, r.hvfhs_license_num): r for r in under_way_peak(trips).collect()}
    assert got.keys() == spans.keys()
    for key, own in spans.items():
        most, at = max(((sum(a <= t < b for a, b in own), t) for t, _ in own), key=lambda x: (x[0], -x[1].timestamp()))
        assert (got[key].peak_trips, got[key].peak_at) == (most, at)
        hours = sum((b - a).total_seconds() for a, b in own) / 3600
        assert got[key].hours_under_way == pytest.approx(hours)


@pytest.mark.parametrize("wait", [5, 600])
def test_pairs_equal_pairing_from_the_left(trips, wait):
    routes = defaultdict(list)
    for r in trips.collect():
        if r.PULocationID is not None and r.DOLocationID is not None:
            routes[r.PULocationID, r.DOLocationID].append(r.pickup_ts)
    want = {}
    for route, times in routes.items():
        times.sort()
        pairs = k = 0
        while k + 1 < len(times):
            close = times[k + 1] - times[k] <= dt.timedelta(minutes=wait)
            pairs, k = pairs + close, k + 1 + close
        want[route] = (len(times), pairs)
    got = {(r.PULocationID, r.DOLocationID): (r.trips, r.pooled_pairs) for r in poolable_pairs(trips, wait).collect()}
    assert got == want


def test_drift_equals_the_distributions_compared_directly(spark, sf0001):
    landed = defaultdict(list)
    for r in inputs.raw_trips(spark, sf0001).select("landed_at", "airport_fee", "trip_miles").collect():
        landed[r.landed_at.date()].append(r)
    rows = capacity.delivery_drift_monitor(spark, sf0001).collect()
    assert len(rows) == 7 * len(landed)
    for r in rows:
        if r.column_name not in ("airport_fee", "trip_miles"):
            continue
        own = [x[r.column_name] for x in landed[r.landing_date]]
        base = [x[r.column_name] for k in range(1, 8) for x in landed.get(r.landing_date - k * UTC_DAY, [])]
        sides = [sorted(x for x in side if x is not None and x == x) for side in (own, base)]
        assert (r.rows_landed, r.baseline_rows) == (len(own), len(base))
        assert r.missing_share == pytest.approx(1 - len(sides[0]) / len(own))
        assert r.baseline_missing_share == (pytest.approx(1 - len(sides[1]) / len(base)) if base else None)
        if all(sides):
            gap = max(abs(bisect_right(sides[0], x) / len(sides[0]) - bisect_right(sides[1], x) / len(sides[1]))
                      for x in sides[0] + sides[1])
            assert r.distribution_gap == pytest.approx(gap)
        else:
            assert r.distribution_gap is None


def test_released_trips_do_not_stand_alone(spark, trips, sf0001):
    rows = capacity.public_trip_release(spark, sf0001).collect()
    groups = Counter(tuple(r)[:7] for r in rows)
    assert min(groups.values()) >= 5
    zones = {r.zone_id: r.borough for r in inputs.zones(spark, sf0001).collect()}
    left = [
        (r.trip_date, r.pickup_ts.replace(minute=0, second=0, microsecond=0), r.PULocationID, r.DOLocationID,
         zones.get(r.PULocationID), zones.get(r.DOLocationID))
        for r in trips.collect()
    ]
    want = Counter()
    for level, agree in enumerate([(1, 2, 3), (1, 4, 5), (0, 4, 5), (0,)], 1):
        sizes = Counter(tuple(x[i] for i in agree) for x in left)
        kept = [x for x in left if sizes[tuple(x[i] for i in agree)] < 5]
        want[level], left = len(left) - len(kept), kept
    assert Counter(r.level for r in rows) == +want


def test_fewest_vehicles_equal_a_full_matching(spark):
    rnd = random.Random(8)
    start = dt.datetime(2025, 1, 1)
    trips = []
    for _ in range(120):
        at = start + dt.timedelta(minutes=rnd.randrange(0, 240))
        end = at + dt.timedelta(minutes=rnd.choice([5, 10, 20]), microseconds=rnd.choice([0, 0, 1]))
        trips.append((start.date(), rnd.choice(["A", "A", None]), rnd.choice([1, 2, None]), rnd.choice([1, 2, None]), at, end))
    columns = "trip_date date, hvfhs_license_num string, PULocationID int, DOLocationID int, pickup_ts timestamp, dropoff_ts timestamp"
    found = {r.hvfhs_license_num: (r.trips, r.vehicles) for r in fewest_vehicles(spark.createDataFrame(trips, columns)).collect()}
    for license_ in ("A", None):
        own = [t for t in trips if t[1] == license_]
        follows = [
            [j for j, b in enumerate(own) if a[3] is not None and a[3] == b[2] and dt.timedelta(0) <= b[4] - a[5] <= dt.timedelta(minutes=15)]
            for a in own
        ]
        taken = {}

        def place(i, seen):
            for j in follows[i]:
                if j not in seen:
                    seen.add(j)
                    if j not in taken or place(taken[j], seen):
                        taken[j] = i
                        return True
            return False

        assert found[license_] == (len(own), len(own) - sum(place(i, set()) for i in range(len(own))))

"""How many trips run at once, and how many could share a vehicle.

Times are whole microseconds here, so days are UTC days in every session.
Trips are first counted per instant of a day; the windows then hold one row
for each distinct instant, however many trips a busy route or licensee has.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000
ROUTE = ("PULocationID", "DOLocationID")


def under_way_peak(trips: DataFrame) -> DataFrame:
    """The most trips of each licensee under way at once on each UTC date.

    A trip is under way from its pickup up to, but not including, its dropoff,
    and counts on every date that it touches. `peak_at` is the first instant
    of the date with that many trips. A null licence is a group of its own.
    """
    start, end = F.unix_micros("pickup_ts"), F.unix_micros("dropoff_ts")
    days = F.sequence(F.floor(start / DAY), F.floor((end - 1) / DAY))
    spans = trips.select("hvfhs_license_num", start.alias("a"), end.alias("b"), F.explode(days).alias("day"))
    begin, stop = F.greatest("a", F.col("day") * DAY), F.least("b", (F.col("day") + 1) * DAY)
    steps = F.inline(
        F.array(
            F.struct(begin.alias("at"), F.lit(1).alias("change"), (stop - begin).alias("length")),
            F.struct(stop.alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("length")),
        )
    )
    group = ["day", "hvfhs_license_num"]
    instants = spans.select(*group, steps).groupBy(*group, "at").agg(
        F.sum("change").alias("change"), F.sum("length").alias("length")
    )
    running = F.sum("change").over(Window.partitionBy(*group).orderBy("at"))
    # Of equal numbers of trips the earliest instant is the greatest here.
    peak = F.max(F.struct(F.col("running"), (-F.col("at")).alias("before")))
    return instants.withColumn("running", running).groupBy(*group).agg(
        peak.alias("peak"), F.sum("length").alias("length")
    ).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("service_date"),
        "hvfhs_license_num",
        F.col("peak.running").alias("peak_trips"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
        (F.col("length") / 3_600_000_000).alias("hours_under_way"),
    )


def _joined_runs(runs: DataFrame, within: list[str], wait: int) -> DataFrame:
    """Runs of trips, joined where the next starts at most `wait` after the one before."""
    order = Window.partitionBy(*within).orderBy("first")
    apart = F.coalesce(F.col("first") - F.lag("last").over(order) > wait, F.lit(False))
    numbered = runs.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(order))
    return numbered.groupBy(*within, "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("trips").alias("trips"), F.sum("shared").alias("shared"),
    ).drop("run")


def poolable_pairs(trips: DataFrame, wait_minutes: int = 5) -> DataFrame:
    """Per route, the most pairs of trips that could each have shared a vehicle.

    Two trips of a route pair up if their pickups are at most `wait_minutes`
    apart. In a run of trips without a longer gap neighbours can pair up, so a
    run of n trips gives n // 2 pairs. Runs are formed within days first, which
    leaves few of them to join across midnight. Trips without a zone are left out.
    """
    at, wait = F.unix_micros("pickup_ts"), wait_minutes * 60_000_000
    known = trips.where("PULocationID is not null and DOLocationID is not null")
    instants = known.groupBy(*ROUTE, F.floor(at / DAY).alias("day"), at.alias("first")).agg(
        F.count("*").alias("trips"), F.count_if(F.col("shared_request_flag") == "Y").alias("shared")
    ).withColumn("last", F.col("first"))
    runs = _joined_runs(_joined_runs(instants, [*ROUTE, "day"], wait), [*ROUTE], wait)
    return runs.groupBy(*ROUTE).agg(
        F.sum("trips").alias("trips"),
        F.sum("shared").alias("shared_requests"),
        F.sum(F.floor(F.col("trips") / 2)).alias("pooled_pairs"),
    ).withColumn("pooled_share", 2 * F.col("pooled_pairs") / F.col("trips"))


def _served_in_turn(wait: int):
    """Counts, from dropoffs and pickups of a zone in order of time, how many vehicles go on to a next trip.

    The vehicle that has waited longest takes the next pickup, so none that could
    still be used later is taken early. Only waiting vehicles are held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, waiting, served = None, deque(), 0
        for batch in batches:
            done = []
            for *group, at, pickup in zip(*(c.to_pylist() for c in batch.columns)):
                if group != own:
                    if served:
                        done.append((*own[:2], served))
                    own, served = group, 0
                    waiting.clear()
                if not pickup:
                    waiting.append(at)
                    continue
                while waiting and waiting[0] < at - wait:
                    waiting.popleft()
                if waiting:
                    waiting.popleft()
                    served += 1
            if done:
                yield _rows(done)
        if served:
            yield _rows([(*own[:2], served)])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        date, license_, n = zip(*done)
        return pa.RecordBatch.from_arrays(
            [pa.array(date, pa.date32()), pa.array(license_, pa.string()), pa.array(n, pa.int64())],
            names=["trip_date", "hvfhs_license_num", "served"],
        )

    return run


def fewest_vehicles(trips: DataFrame, wait_minutes: int = 15) -> DataFrame:
    """The fewest vehicles that could have served each licensee's trips of each day.

    A vehicle can take a trip that starts in the zone of its last dropoff, at most
    `wait_minutes` after it. Every trip that is a next one saves a vehicle. Zones
    are counted apart, so a day of a large licensee is spread over many tasks; a
    missing zone is no zone, and a missing licence is a licensee of its own.
    """
    group = ["trip_date", "hvfhs_license_num"]
    ends = F.array(
        F.struct(F.col("DOLocationID").alias("zone"), F.unix_micros("dropoff_ts").alias("at"), F.lit(False).alias("pickup")),
        F.struct(F.col("PULocationID").alias("zone"), F.unix_micros("pickup_ts").alias("at"), F.lit(True).alias("pickup")),
    )
    events = trips.select(*group, F.inline(ends)).where("zone is not null")
    key = [*group, "zone"]
    dealt = events.select(*key, "at", "pickup").repartition(*key).sortWithinPartitions(*key, "at", "pickup")
    served = dealt.mapInArrow(
        _served_in_turn(wait_minutes * 60_000_000), "trip_date date, hvfhs_license_num string, served bigint"
    )
    counts = trips.select(*group, F.lit(1).alias("trips"), F.lit(0).cast("bigint").alias("served")).unionByName(
        served.withColumn("trips", F.lit(0))
    )
    return counts.groupBy(*group).agg(F.sum("trips").alias("trips"), (F.sum("trips") - F.sum("served")).alias("vehicles"))

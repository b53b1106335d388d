"""Refinement rules on small hand-made trips, odd rows included.

All rows below are made up for the test.
"""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from farelake.operators.kpis import daily_kpis
from farelake.operators.refine import malformed_times, refine, rejects, require_trip_columns
from farelake.settings import TripSettings

SCHEMA = (
    "row_id int, hvfhs_license_num string, dispatching_base_num string, pickup_datetime string, "
    "dropoff_datetime string, PULocationID int, DOLocationID int, trip_miles double, "
    "base_passenger_fare double, tolls double, tips double, sales_tax double, "
    "congestion_surcharge double, airport_fee double, shared_request_flag string, "
    "landing_file string, landed_at timestamp"
)
LANDED = dt.datetime(2025, 1, 17, 4, 0)
MONEY = (10.0, 1.0, 2.0, 0.5, 2.75, 2.5)
NO_MONEY = (None,) * 6
FIVE = (5.0, 0.0, 0.0, 0.0, 0.0, 0.0)


def _row(i, lic, pu, do, zone, money):
    return (i, lic, "B00001", pu, do, zone, 1, 1.0, *money, "N", "f1", LANDED)


ROWS = [
    _row(1, "A", "2025-01-15 08:00:00", "2025-01-15 08:10:00", 7, MONEY),
    _row(2, "A", "2025-01-15 08:00:00", "2025-01-15 08:10:00", 7, MONEY),
    _row(3, "A", "2025-01-15 08:00:00", "2025-01-15 08:20:00", 7, (30.0, None, None, None, None, None)),
    _row(4, "B", "2025-01-15 23:50:00", "2025-01-16 00:10:00", 8, NO_MONEY),
    _row(5, "B", None, "2025-01-16 07:00:00", 8, FIVE),
    _row(6, "B", "2025-01-16 07:00:00", None, 8, FIVE),
    _row(7, "B", "2025-01-17 07:00:00", "2025-01-17 07:00:00", 8, FIVE),
    _row(8, "B", "2025-01-16 07:00:00", "2025-01-16 06:59:00", 8, FIVE),
    _row(9, "A", "2025-01-16 08:00:00.100", "2025-01-16 08:00:00.900", 9, FIVE),
    _row(10, "A", "2025-01-16T08:00:00.900", "2025-01-16 08:00:01.100", 9, FIVE),
    _row(11, None, "2025-01-16 09:00:00", "2025-01-16 09:05:00", None, (-8.0, 0.0, 0.0, 0.0, 0.0, 0.0)),
    _row(12, "A", "junk", "2025-01-16 09:05:00", 9, FIVE),
    _row(13, "A", "2025-13-40 25:61:00", "2025-01-16 09:05:00", 9, FIVE),
    _row(14, "A", "2025-01-16 09:00:60", "2025-01-16 09:05:00", 9, FIVE),
    _row(15, "A", "  ", "2025-01-16 09:05:00", 9, FIVE),
]


@pytest.fixture
def trips(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_silver_rows_durations_and_dates(trips):
    got = {r.row_id: (r.duration_s, r.trip_date) for r in refine(trips).collect()}
    d15, d16 = dt.date(2025, 1, 15), dt.date(2025, 1, 16)
    assert got == {1: (600, d15), 2: (600, d15), 3: (1200, d15), 4: (1200, d15), 10: (1, d16), 11: (300, d16)}


def test_gold_of_edge_cases(trips):
    gold = {r.trip_date: (r.trip_count, r.total_revenue, r.avg_duration_s) for r in daily_kpis(refine(trips)).collect()}
    assert gold[dt.date(2025, 1, 16)] == (2, -3.0, 150.5)
    count, revenue, avg = gold[dt.date(2025, 1, 15)]
    assert (count, avg) == (4, 900.0) and abs(revenue - 67.5) < 1e-9
    assert len(gold) == 2


def test_trip_key_text(trips):
    keys = {r.row_id: r.trip_key for r in refine(trips).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert keys[1] == keys[2] == keys[3] == sha("A|2025-01-15 08:00:00|7")
    assert keys[4] == sha("B|2025-01-15 23:50:00|8")
    assert keys[10] == sha("A|2025-01-16 08:00:00.9|9")
    assert keys[11] == sha("2025-01-16 09:00:00")


def test_rejects_add_up_with_first_reason(trips):
    reasons = {r.row_id: r.reject_reason for r in rejects(trips).collect()}
    assert reasons == {
        5: "no_pickup", 6: "no_dropoff", 7: "non_positive_duration", 8: "non_positive_duration",
        9: "non_positive_duration", 12: "no_pickup", 13: "no_pickup", 14: "no_pickup", 15: "no_pickup",
    }
    assert refine(trips).count() + rejects(trips).count() == trips.count()


def test_malformed_report(trips):
    got = {(r.pickup_datetime, r.bad_field) for r in malformed_times(trips).collect()}
    assert got == {("junk", "pickup"), ("2025-13-40 25:61:00", "pickup"), ("2025-01-16 09:00:60", "pickup"), ("  ", "pickup")}


def test_strict_mode_raises(trips):
    with pytest.raises(Exception, match="malformed trip time"):
        refine(trips, TripSettings(strict_times=True)).count()
    clean = trips.filter(~F.col("row_id").isin(12, 13, 14, 15))
    assert refine(clean, TripSettings(strict_times=True)).count() == 6


def test_time_zone_setting_changes_duration(spark):
    row = _row(1, "A", "2025-03-09 01:50:00", "2025-03-09 03:10:00", 7, MONEY)
    df = spark.createDataFrame([row], SCHEMA)
    assert refine(df).first().duration_s == 4800
    assert refine(df, TripSettings(time_zone="America/New_York")).first().duration_s == 1200


def test_missing_money_column_is_named(trips):
    with pytest.raises(ValueError, match="airport_fee"):
        require_trip_columns(trips.drop("airport_fee").schema)
    with pytest.raises((ValueError, AnalysisException), match="airport_fee"):
        refine(trips.drop("airport_fee")).count()


def test_min_duration_and_distance(trips):
    assert refine(trips, TripSettings(min_duration_s=600)).count() == 2
    assert refine(trips, TripSettings(min_miles=1.0)).count() == 0


def test_convertible_types_are_cast(spark, trips):
    odd = (
        trips.withColumn("PULocationID", F.col("PULocationID").cast("string"))
        .withColumn("tips", F.col("tips").cast("string"))
        .withColumnRenamed("tolls", "TOLLS")
    )
    assert {r.row_id: r.trip_key for r in refine(odd).collect()} == {r.row_id: r.trip_key for r in refine(trips).collect()}
    gold = daily_kpis(refine(odd)).orderBy("trip_date").collect()
    assert [r.trip_count for r in gold] == [4, 2]


def test_typed_trip_times(spark, trips):
    valid = refine(trips)
    as_ntz = trips.withColumn("pickup_datetime", F.col("pickup_datetime").try_cast("timestamp_ntz")).withColumn(
        "dropoff_datetime", F.col("dropoff_datetime").try_cast("timestamp_ntz")
    )
    got = refine(as_ntz)
    cols = ["row_id", "pickup_ts", "dropoff_ts", "trip_date", "duration_s", "trip_key"]
    assert sorted(got.select(cols).collect()) == sorted(valid.select(cols).collect())


def test_conformance_statuses(trips):
    from farelake.operators.refine import conformance_rows

    odd = trips.drop("tips").withColumn("PULocationID", F.col("PULocationID").cast("bigint"))
    status = {name: (found, st) for name, _, found, st in conformance_rows(odd.schema)}
    assert status["tips"] == (None, "missing")
    assert status["PULocationID"] == ("bigint", "cast")
    assert status["pickup_datetime"] == ("string", "ok")
    with pytest.raises(ValueError, match="tips"):
        refine(odd).count()

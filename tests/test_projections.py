"""Queries whose rows carry per-run audit columns, compared with DuckDB on the rest."""

from farelake.plans import analytics, changes
from farelake.plans.inputs import SILVER_ROWS_SQL
from farelake.schema import STATE_COLUMNS
from tests.support import assert_same_rows

TRIP_COLS = (
    "hvfhs_license_num, dispatching_base_num, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, "
    "trip_miles, base_passenger_fare, tolls, tips, sales_tax, congestion_surcharge, airport_fee, "
    "shared_request_flag, landing_file, landed_at, pickup_ts, dropoff_ts, trip_date, duration_s, trip_key"
)


def _cols(df):
    return df.select(*[c.strip() for c in TRIP_COLS.split(",")])


def test_zone_enriched_trips(spark, sf001):
    got = analytics.zone_enriched_trips(spark, sf001)
    sql = f"""WITH {SILVER_ROWS_SQL}
    SELECT {TRIP_COLS}, pz.borough AS pu_borough, pz.zone_name AS pu_zone_name,
           dz.borough AS do_borough, dz.zone_name AS do_zone_name
    FROM silver LEFT JOIN zones pz ON pz.zone_id = silver.PULocationID
                LEFT JOIN zones dz ON dz.zone_id = silver.DOLocationID"""
    assert_same_rows(got.select(*_cols(got).columns, "pu_borough", "pu_zone_name", "do_borough", "do_zone_name"), sf001, sql)


def test_trip_dedup_state(spark, sf001):
    got = changes.trip_dedup_by_key(spark, sf001).select(*STATE_COLUMNS)
    assert_same_rows(got, sf001, changes.DEDUP_SQL + " SELECT " + ", ".join(STATE_COLUMNS) + " FROM dedup")

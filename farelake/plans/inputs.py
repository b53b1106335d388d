"""The trip tables of a folder, as raw, bronze and silver DataFrames.

Queries over silver rows compose these lazily: the audit columns bronze adds
are pruned by Catalyst when a query does not use them, and filters on raw
columns reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.ingest import with_audit_columns
from farelake.operators.refine import refine
from farelake.sources import read_table
from farelake.settings import DEFAULT_SETTINGS, TripSettings

TRIPS = "trip_records"
REEXPORT = "trip_reexport"
CORRECTIONS = "trip_corrections"
ZONES = "zones"
ZONE_UPDATES = "zone_updates"


def trips_path(tables_dir: str, name: str = TRIPS) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def raw_trips(spark: SparkSession, tables_dir: str, name: str = TRIPS) -> DataFrame:
    return read_table(spark, tables_dir, name)


def bronze_trips(spark: SparkSession, tables_dir: str, name: str = TRIPS) -> DataFrame:
    return with_audit_columns(raw_trips(spark, tables_dir, name))


def silver_trips(
    spark: SparkSession,
    tables_dir: str,
    name: str = TRIPS,
    settings: TripSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    return refine(bronze_trips(spark, tables_dir, name), settings)


def refined_trips(
    spark: SparkSession,
    tables_dir: str,
    name: str = TRIPS,
    settings: TripSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Silver rows without the bronze audit columns, for reports that only
    aggregate trips: the scan then reads no file metadata."""
    return refine(raw_trips(spark, tables_dir, name), settings)


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ZONES)


def zone_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ZONE_UPDATES)


def corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CORRECTIONS)



def timed_rows_sql(table: str, name: str) -> str:
    """DuckDB CTEs `<name>` over `table`: its rows with the parsed trip times,
    trip_date, duration_s, trip_key and revenue, as silver refinement makes them."""
    pattern = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
    formats = "['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']"

    def parse(col: str) -> str:
        return (
            f"CASE WHEN regexp_full_match({col}, '{pattern}') "
            f"THEN try_strptime(replace({col}, 'T', ' '), {formats}) END"
        )

    return f"""
{name}_parsed AS (
  SELECT r.*, {parse('pickup_datetime')} AS p_local, {parse('dropoff_datetime')} AS d_local
  FROM {table} r
),
{name} AS (
  SELECT * EXCLUDE (p_local, d_local),
    timezone('UTC', p_local) AS pickup_ts,
    timezone('UTC', d_local) AS dropoff_ts,
    CAST(p_local AS DATE) AS trip_date,
    epoch_us(d_local) // 1000000 - epoch_us(p_local) // 1000000 AS duration_s,
    sha256(concat_ws('|', hvfhs_license_num, CAST(p_local AS VARCHAR),
                     CAST(PULocationID AS VARCHAR))) AS trip_key,
    coalesce(base_passenger_fare, 0) + coalesce(tolls, 0) + coalesce(tips, 0)
      + coalesce(sales_tax, 0) + coalesce(congestion_surcharge, 0)
      + coalesce(airport_fee, 0) AS revenue
  FROM {name}_parsed
)"""


# Silver rows of trip_records in DuckDB SQL, with each row's revenue: the
# statement the tests compare Spark's refinement and aggregates with.
SILVER_ROWS_SQL = (
    timed_rows_sql("trip_records", "timed")
    + """,
silver AS (SELECT * FROM timed WHERE pickup_ts IS NOT NULL AND duration_s > 0)
"""
)

"""Column lists of the trip tables and their layers."""

from __future__ import annotations

from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType, TimestampType

# The 14 columns that describe one reported trip, as delivered.
TRIP_COLUMNS: tuple[str, ...] = (
    "hvfhs_license_num",
    "dispatching_base_num",
    "pickup_datetime",
    "dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "trip_miles",
    "base_passenger_fare",
    "tolls",
    "tips",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "shared_request_flag",
)

# Types of the raw columns; those not named are doubles.
_TYPES = {
    StringType(): ("hvfhs_license_num", "dispatching_base_num", "pickup_datetime", "dropoff_datetime",
                   "shared_request_flag", "landing_file"),
    IntegerType(): ("PULocationID", "DOLocationID"),
    TimestampType(): ("landed_at",),
}

LANDING_COLUMNS: tuple[str, ...] = ("landing_file", "landed_at")
RAW_COLUMNS: tuple[str, ...] = TRIP_COLUMNS + LANDING_COLUMNS
RAW_TYPES: dict[str, DataType] = {
    name: next((kind for kind, names in _TYPES.items() if name in names), DoubleType()) for name in RAW_COLUMNS
}
AUDIT_COLUMNS: tuple[str, ...] = ("ingested_at", "source_file", "batch_id")
BRONZE_COLUMNS: tuple[str, ...] = RAW_COLUMNS + AUDIT_COLUMNS
DERIVED_COLUMNS: tuple[str, ...] = ("pickup_ts", "dropoff_ts", "trip_date", "duration_s", "trip_key")
SILVER_COLUMNS: tuple[str, ...] = BRONZE_COLUMNS + DERIVED_COLUMNS

GOLD_COLUMNS: tuple[str, ...] = ("trip_date", "trip_count", "total_revenue", "avg_duration_s")

# The state of a trip once refined: what a merge, snapshot or diff compares.
STATE_COLUMNS: tuple[str, ...] = (
    "trip_key",
    "hvfhs_license_num",
    "dispatching_base_num",
    "pickup_ts",
    "dropoff_ts",
    "trip_date",
    "duration_s",
    "PULocationID",
    "DOLocationID",
    "trip_miles",
    "base_passenger_fare",
    "tolls",
    "tips",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "shared_request_flag",
)

# Of reports that landed together, tell the same length and earn the same, the one with
# the greatest values here counts.
TIE_COLUMNS: tuple[str, ...] = ("dropoff_ts", "DOLocationID", "shared_request_flag", "base_passenger_fare")

ZONE_COLUMNS: tuple[str, ...] = ("zone_id", "borough", "zone_name", "service_zone")

# Required raw columns and the Spark type names each one accepts.
REQUIRED_TYPES: dict[str, tuple[str, ...]] = {
    "hvfhs_license_num": ("string",),
    "pickup_datetime": ("string", "timestamp", "timestamp_ntz"),
    "dropoff_datetime": ("string", "timestamp", "timestamp_ntz"),
    "PULocationID": ("int",),
    "base_passenger_fare": ("double", "decimal"),
    "tolls": ("double", "decimal"),
    "tips": ("double", "decimal"),
    "sales_tax": ("double", "decimal"),
    "congestion_surcharge": ("double", "decimal"),
    "airport_fee": ("double", "decimal"),
}

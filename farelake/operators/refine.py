"""Silver: parsed times, quality rules and the hashed trip key.

A bronze row is classified once; the valid rows form silver and the others
go to quarantine with the first rule they fail. Both come from the same
projection, so they always add up to bronze.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType, TimestampType

from farelake.functions import instant, is_malformed, local_wallclock, trip_key, whole_seconds_between
from farelake.schema import DERIVED_COLUMNS, REQUIRED_TYPES
from farelake.settings import DEFAULT_SETTINGS, TripSettings

_LOCAL_PICKUP = "_pickup_local"
REJECT_REASON = "reject_reason"


def _as_text(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    return col if isinstance(df.schema[name].dataType, StringType) else col.cast("string")


def _strict_guard(df: DataFrame, value: Column) -> Column:
    pickup, dropoff = _as_text(df, "pickup_datetime"), _as_text(df, "dropoff_datetime")
    message = F.concat(
        F.lit("malformed trip time: pickup_datetime="),
        F.coalesce(pickup, F.lit("NULL")),
        F.lit(", dropoff_datetime="),
        F.coalesce(dropoff, F.lit("NULL")),
    )
    return F.when(is_malformed(pickup) | is_malformed(dropoff), F.raise_error(message)).otherwise(
        value
    )


def _trip_instant(df: DataFrame, name: str, time_zone: str) -> Column:
    """The instant of a trip time column: text is parsed, an instant is kept,
    and a zoneless timestamp is read as wall-clock time in `time_zone`."""
    kind = df.schema[name].dataType
    if isinstance(kind, TimestampType):
        return F.col(name)
    if isinstance(kind, TimestampNTZType):
        session_tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
        return F.convert_timezone(F.lit(time_zone), F.lit(session_tz), F.col(name)).cast("timestamp")
    return instant(_as_text(df, name), time_zone)


def with_trip_times(bronze: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add pickup_ts, dropoff_ts, trip_date and duration_s to every row.

    Required columns stored with another convertible type are cast first.
    """
    bronze = conform_types(bronze)
    tz = settings.time_zone
    pickup_ts = _trip_instant(bronze, "pickup_datetime", tz)
    if settings.strict_times:
        pickup_ts = _strict_guard(bronze, pickup_ts)
    return bronze.withColumns(
        {
            "pickup_ts": pickup_ts,
            "dropoff_ts": _trip_instant(bronze, "dropoff_datetime", tz),
        }
    ).withColumns({_LOCAL_PICKUP: local_wallclock("pickup_ts", tz)}).withColumns(
        {
            "trip_date": F.col(_LOCAL_PICKUP).cast("date"),
            "duration_s": whole_seconds_between("pickup_ts", "dropoff_ts"),
        }
    )


def is_valid(settings: TripSettings = DEFAULT_SETTINGS) -> Column:
    """True for a timed row that passes every silver rule."""
    valid = F.col("pickup_ts").isNotNull() & F.coalesce(
        F.col("duration_s") > settings.min_duration_s, F.lit(False)
    )
    if settings.min_miles is not None:
        valid = valid & F.coalesce(F.col("trip_miles") > settings.min_miles, F.lit(False))
    return valid


def reject_reason(settings: TripSettings = DEFAULT_SETTINGS) -> Column:
    """The first silver rule a timed row fails, or null for a valid row."""
    reason = (
        F.when(F.col("pickup_ts").isNull(), "no_pickup")
        .when(F.col("dropoff_ts").isNull(), "no_dropoff")
        .when(F.col("duration_s") <= settings.min_duration_s, "non_positive_duration")
    )
    if settings.min_miles is not None:
        too_short = F.col("trip_miles").isNull() | (F.col("trip_miles") <= settings.min_miles)
        reason = reason.when(too_short, "short_distance")
    return reason


def _with_key(timed: DataFrame) -> DataFrame:
    return timed.withColumn(
        "trip_key", trip_key(F.col("hvfhs_license_num"), F.col(_LOCAL_PICKUP), F.col("PULocationID"))
    )


def classify(bronze: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Bronze rows with their trip times, key and reject_reason (null if valid)."""
    return _with_key(with_trip_times(bronze, settings)).withColumn(REJECT_REASON, reject_reason(settings))


def silver_order(df: DataFrame) -> list[str]:
    """The stored columns of refined rows: those that came from raw, then the derived ones."""
    derived = set(DERIVED_COLUMNS) | {_LOCAL_PICKUP, REJECT_REASON}
    return [c for c in df.columns if c not in derived] + list(DERIVED_COLUMNS)


def refine(bronze: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Silver rows: every valid bronze row, all its columns, plus the derived ones.

    Valid means a parsed pickup and a duration strictly above the minimum
    (a null duration fails), and a distance above the minimum when one is set.
    Repeated rows stay.
    """
    timed = with_trip_times(bronze, settings)
    valid = _with_key(timed.filter(is_valid(settings)))
    return valid.select(*silver_order(valid))


def rejects(bronze: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Bronze rows that fail a silver rule, with reject_reason and reject_date."""
    classified = classify(bronze, settings)
    cols = silver_order(classified)
    return classified.filter(F.col(REJECT_REASON).isNotNull()).select(
        *cols,
        F.col(REJECT_REASON),
        F.col("trip_date").alias("reject_date"),
    )


def reject_counts(quarantined: DataFrame) -> DataFrame:
    """Rejected rows per (reject_date, reason)."""
    return quarantined.groupBy("reject_date", F.col(REJECT_REASON).alias("reason")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def malformed_times(raw: DataFrame) -> DataFrame:
    """Rows whose pickup or dropoff text is present but is not a valid time."""
    pickup, dropoff = _as_text(raw, "pickup_datetime"), _as_text(raw, "dropoff_datetime")
    bad_pickup, bad_dropoff = is_malformed(pickup), is_malformed(dropoff)
    return raw.filter(bad_pickup | bad_dropoff).select(
        "landing_file",
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        F.when(bad_pickup & bad_dropoff, "both")
        .when(bad_pickup, "pickup")
        .otherwise("dropoff")
        .alias("bad_field"),
    )


def min_distance(silver: DataFrame, min_miles: float | None = None) -> DataFrame:
    """Silver rows longer than min_miles; all rows when no minimum is given."""
    if min_miles is None:
        return silver
    return silver.filter(F.col("trip_miles").isNotNull() & (F.col("trip_miles") > min_miles))


def _type_family(type_name: str) -> str:
    return "decimal" if type_name.startswith("decimal") else type_name


_CASTABLE = {
    "time": set(),  # numbers and dates do not tell when a trip began
    "string": {"timestamp", "timestamp_ntz", "date", "int", "bigint", "double"},
    "int": {"bigint", "smallint", "tinyint", "string", "double", "decimal"},
    "double": {"float", "int", "bigint", "string", "decimal"},
    "decimal": {"float", "int", "bigint", "string", "double"},
}


def conformance_rows(schema: StructType) -> list[tuple[str, str, str | None, str]]:
    """(column, accepted types, found type, status) for each required column."""
    found = {f.name.lower(): f.dataType.simpleString() for f in schema.fields}
    rows = []
    for name, accepted in REQUIRED_TYPES.items():
        found_type = found.get(name.lower())
        if found_type is None:
            status = "missing"
        elif _type_family(found_type) in accepted:
            status = "ok"
        elif _type_family(found_type) in _CASTABLE["time" if "timestamp" in accepted else accepted[0]]:
            status = "cast"
        else:
            status = "unusable"
        rows.append((name, " or ".join(accepted), found_type, status))
    return rows


_TARGET_TYPES = {"string": "string", "int": "int", "double": "double"}


def conform_types(df: DataFrame) -> DataFrame:
    """Cast required columns stored with another convertible type to the
    accepted type (try_cast, so a value that does not convert becomes null).

    Columns are matched ignoring case and renamed to the expected name; extra
    columns pass through unchanged. Raises naming any column
    that is missing or of a type that does not convert.
    """
    require_trip_columns(df.schema)
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    status = {name: st for name, _, _, st in conformance_rows(df.schema)}
    out = df
    for name, accepted in REQUIRED_TYPES.items():
        actual = by_lower[name.lower()]
        if actual != name:
            out = out.withColumnRenamed(actual, name)
        if status[name] == "cast":
            out = out.withColumn(name, F.col(name).try_cast(_TARGET_TYPES.get(accepted[0], accepted[0])))
    return out


def require_trip_columns(schema: StructType) -> None:
    """Raise naming every required trip column that the schema lacks or has with an unusable type."""
    rows = conformance_rows(schema)
    missing = [name for name, _, _, status in rows if status == "missing"]
    if missing:
        raise ValueError(f"trip input lacks required column(s): {', '.join(missing)}")
    unusable = [f"{name} ({found})" for name, _, found, status in rows if status == "unusable"]
    if unusable:
        raise ValueError(f"trip input has column(s) of unusable type: {', '.join(unusable)}")

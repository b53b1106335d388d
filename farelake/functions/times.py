"""Parsing of zoneless trip time text.

Accepted text is 'yyyy-MM-dd HH:mm:ss' with a space or 'T' between date and
time and an optional fraction of one to six digits. Anything else (blank,
junk, impossible calendar values, a 60th second) is not a time. The parse is
read by Spark's string-to-timestamp cast with the zone appended, so it never
raises and does not depend on the session time zone: the zone is an explicit
argument.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a valid time text; field ranges are checked by the strict parse.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(text: str | Column, time_zone: str = "UTC") -> Column:
    """The text read as wall-clock time in `time_zone`, as a TIMESTAMP instant.

    Null when the text is not a valid time. The pattern fixes the shape; the
    zone id is appended and Spark's string-to-timestamp cast reads both, which
    rejects impossible calendar values and does not use the session zone.
    """
    t = _col(text)
    zoned = F.concat(t, F.lit(f" {time_zone}"))
    return F.when(t.rlike(TIME_TEXT_PATTERN), zoned.try_cast("timestamp"))


def wallclock(text: str | Column) -> Column:
    """The text as a zoneless TIMESTAMP_NTZ, null when it is not a valid time."""
    return local_wallclock(instant(text, "UTC"), "UTC")


def is_malformed(text: str | Column) -> Column:
    """True when the text is present but is not a valid time (blank included)."""
    t = _col(text)
    return t.isNotNull() & instant(t, "UTC").isNull()


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """end - start in seconds, after cutting each instant to whole epoch seconds."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def local_wallclock(ts: str | Column, time_zone: str = "UTC") -> Column:
    """The wall-clock time of an instant in `time_zone`, as TIMESTAMP_NTZ.

    Hours, weekdays and dates taken from the result do not depend on the
    session time zone.
    """
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    ntz = _col(ts).cast("timestamp_ntz")
    if session_tz == time_zone:
        return ntz
    return F.convert_timezone(F.lit(session_tz), F.lit(time_zone), ntz)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """The instant cut down to the whole UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_col(ts)) / 3_600_000_000) * 3600)

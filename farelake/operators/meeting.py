"""Bringing the rows of each trip together, for merges and for the files of stored tables.

A trip key contains the pickup time. Rows dealt by trip date and time of day therefore
meet all others of their trip, and a task holds whole stretches of a date, as the stored
files should. One shuffle serves both, where dealing by key would need a second one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import trip_key

_STRETCH, _DIGITS = "_stretch", "_digits"
_LEFT_OUT = "_left_out_"

# Stored bytes of trips for a task, about 130,000 rows: what it sorts then fits in memory.
TASK_BYTES = 3 << 20
# Part of a table may be dealt, but only the size of the whole is known, so there is a limit.
MOST_TASKS = 2048

# What a trip's rows share once dealt. Grouping by these needs no further shuffle
# and leaves the rows in the order of the stored files.
TOGETHER: tuple[str, ...] = ("trip_date", "pickup_ts", _STRETCH, "trip_key")

# The key and what it is made of, by which rows are dealt.
MEETING: tuple[str, ...] = ("trip_key", "trip_date", "pickup_ts", "hvfhs_license_num", "PULocationID")


def can_meet(rows: DataFrame) -> bool:
    """Whether `rows` have the columns by which `met` deals them."""
    return set(MEETING) <= set(rows.columns)


def _stored_bytes(rows: DataFrame) -> int:
    """The size of the stored tables that `rows` come from; rows of other origin count as none."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(k).stats().sizeInBytes() for k in range(leaves.size()))
    return sum(size for size in sizes if size < 1 << 60)


def more_tasks(rows: DataFrame) -> tuple[int, ...]:
    """The number to give to a `repartition` of trips, or none where the session's setting is enough.

    Over a fixed number of tasks, each would sort more rows as tables grow, and spill them.
    """
    needed = min(MOST_TASKS, _stored_bytes(rows) // TASK_BYTES)
    return (needed,) if needed > _usual_tasks(rows) else ()


def _usual_tasks(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _stretches(tasks: int) -> int:
    """Into how many stretches each date is cut: more on more tasks, an hour at the shortest."""
    return max(1, min(24, tasks // 16))


def _wallclock(ts: str) -> Column:
    """The zoneless UTC time of an instant, in any session time zone."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({ts}), TIMESTAMP_NTZ'1970-01-01 00:00:00')")


def _key_of_parts() -> Column:
    """The key that a trip's licence, pickup time in UTC and zone give."""
    return trip_key(F.col("hvfhs_license_num"), _wallclock("pickup_ts"), F.col("PULocationID"))


def _told_by_others(rows: DataFrame) -> dict[str, Column]:
    """What other columns say about the times of a trip, in the order in which they can be restored."""
    told = {}
    if {"dropoff_ts", "duration_s"} <= set(rows.columns):
        told["dropoff_ts"] = F.timestamp_micros(F.unix_micros("pickup_ts") + F.col("duration_s") * 1_000_000)
    kinds = dict(rows.dtypes)
    for text, ts in (("pickup_datetime", "pickup_ts"), ("dropoff_datetime", "dropoff_ts")):
        if kinds.get(text) == "string" and ts in kinds:
            told[text] = _wallclock(ts).cast("string")
    return told


def packed(rows: DataFrame) -> DataFrame:
    """`rows` in their shortest form, to be sent or kept; `unpacked` restores them.

    A hashed key is the largest value of a row and does not compress. It is left out where
    the parts of the trip tell it, and otherwise becomes the bytes that its hexadecimal
    digits stand for. Keys of another form, or without their parts, stay as they are.
    Times are left out where other columns tell them exactly.
    """
    if _DIGITS in rows.columns or not can_meet(rows):
        return rows
    key, digits = F.col("trip_key"), F.unhex("trip_key")
    short = F.when(key == _key_of_parts(), F.lit(b"")).when((F.lower(F.hex(digits)) == key) & (key != ""), digits)
    told = _told_by_others(rows)
    same = {_LEFT_OUT + c: F.coalesce(F.col(c) == value, F.lit(False)) for c, value in told.items()}
    rest = {c: F.when(~F.col(_LEFT_OUT + c), F.col(c)) for c in told}
    return rows.withColumns({_DIGITS: short} | same).withColumns({"trip_key": F.when(F.col(_DIGITS).isNull(), key)} | rest)


def unpacked(rows: DataFrame) -> DataFrame:
    """Rows of `packed` with their keys and times as they were."""
    if _DIGITS not in rows.columns:
        return rows
    for c, value in _told_by_others(rows).items():
        if _LEFT_OUT + c in rows.columns:
            rows = rows.withColumn(c, F.when(F.col(_LEFT_OUT + c), value).otherwise(F.col(c))).drop(_LEFT_OUT + c)
    told = F.when(F.octet_length(_DIGITS) == 0, _key_of_parts()).otherwise(F.lower(F.hex(_DIGITS)))
    return rows.withColumn("trip_key", F.coalesce(told, "trip_key")).drop(_DIGITS)


def met(rows: DataFrame) -> DataFrame:
    """`rows` dealt so that those of a trip meet in one task; group them by `TOGETHER`.

    Rows that were dealt before and still have all of `TOGETHER` stay where they are.
    """
    if _STRETCH in rows.columns:
        return rows
    more = more_tasks(rows)
    per_date = _stretches(*more or (_usual_tasks(rows),))
    stretch = F.floor(F.pmod(F.unix_timestamp("pickup_ts"), F.lit(86400)) * per_date / 86400).cast("int")
    return unpacked(packed(rows).withColumn(_STRETCH, stretch).repartition(*more, "trip_date", _STRETCH))

"""Jobs that change stored tables in place, one trip-date partition at a time.

Every job computes the new contents of the dates it touches and replaces exactly
those date folders with Spark's dynamic partition overwrite, which writes all new
files before it moves the first folder; dates that end up empty are cleared with a
static partition overwrite of no rows. Dates outside the change keep their
files. Only lists of dates (bounded by the calendar) reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farelake.operators.changes import affected_dates, dedup_by_key, soft_delete, upsert, upsert_trips
from farelake.operators.kpis import daily_kpis
from farelake.operators.meeting import MEETING, can_meet
from farelake.operators.statements import DELETED
from farelake.plans.layers import GOLD_SCHEMA, clustered_by_pickup, in_pickup_order
from farelake.sources import Lake, clear_partitions, read_layer_if_present, replace_partitions, write_table
from farelake.settings import DEFAULT_SETTINGS, TripSettings


def dates_in(df: DataFrame, col: str = "trip_date") -> list[dt.date]:
    """The distinct non-null dates of a column (a list bounded by the calendar)."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def dates_written(rows: DataFrame, write: Callable[[DataFrame], object], col: str = "trip_date") -> list[dt.date]:
    """Have `write` store `rows`, and return what `dates_in` finds in them without reading them again."""
    noted = Observation()
    write(rows.observe(noted, F.collect_set(col).alias("dates")))
    return sorted(noted.get["dates"])


def replace_dates(
    spark: SparkSession,
    table_path: str,
    new_rows: DataFrame,
    dates: list[dt.date],
    present: list[dt.date] | None = None,
    partition_col: str = "trip_date",
) -> None:
    """Make the given dates of a stored, date-partitioned table hold exactly
    `new_rows`.

    A run that fails before all new files are written changes nothing; one that
    fails while the folders are swapped leaves some dates replaced and others not.
    `present` lists the dates `new_rows` has rows for, when the caller knows;
    the other dates in `dates` are cleared.
    """
    if present is None:
        present = dates_in(new_rows, partition_col)
    kept = set(present)
    if kept:
        replace_partitions(new_rows, table_path, partition_col)
    clear_partitions(spark, table_path, partition_col, [d for d in dates if d not in kept], new_rows.schema)


def compute_dates(spark: SparkSession, table_path: str, new_rows: DataFrame, dates: list[dt.date]) -> None:
    """`replace_dates` for rows that are still to be computed, which is done once.

    Dates that turn out to have no row are cleared after the others are written.
    """
    present = dates_written(new_rows, lambda rows: replace_partitions(rows, table_path, "trip_date"))
    clear_partitions(spark, table_path, "trip_date", sorted(set(dates) - set(present)), new_rows.schema)


def stage(spark: SparkSession, df: DataFrame, lake: Lake) -> DataFrame:
    """Write `df` to a staging folder and read it back, cutting its lineage."""
    path = lake.staging
    write_table(df, path)
    return spark.read.parquet(path)


def merge_on_key(
    spark: SparkSession,
    table_path: str,
    source: DataFrame,
    lake: Lake,
    key: str = "trip_key",
    key_fixes_date: bool = True,
) -> list[dt.date]:
    """Upsert `source` (one row per key) into a date-partitioned stored table.

    Only the affected dates are read and rewritten: the date list becomes a
    partition filter on the target scan. When the key fixes the date (the
    trip key contains the pickup time, so a key never changes date) those are
    the source's dates; otherwise the dates of the rows the source replaces
    are added. Returns the affected dates.
    """
    target = spark.read.parquet(table_path)
    staged = stage(spark, source, lake)
    if key_fixes_date:
        dates = dates_in(staged)
    else:
        dates = dates_in(affected_dates(target, staged, key))
    in_dates = target.filter(F.col("trip_date").isin(dates))
    new = shaped_like(staged, in_dates, key)
    if key == "trip_key" and key_fixes_date and can_meet(in_dates):
        merged = in_pickup_order(upsert_trips(in_dates, new))
    else:
        merged = clustered_by_pickup(upsert(in_dates, new, [key]))
    replace_dates(spark, table_path, merged, dates, present=dates)
    return dates


def shaped_like(df: DataFrame, target: DataFrame, key: str = "trip_key") -> DataFrame:
    """`df` with the target's columns in its order.

    Columns it lacks (such as landing and audit columns for rows from a change
    feed) are typed nulls. A missing delete flag is that of the target's row
    with the same key, and false for a new trip: a revised trip stays deleted.
    """
    have = set(df.columns)
    if DELETED in target.columns and DELETED not in have:
        flagged = target.filter(DELETED).select(key, F.lit(True).alias(DELETED)).distinct()
        df = df.join(flagged, key, "left").withColumn(DELETED, F.coalesce(DELETED, F.lit(False)))
        have.add(DELETED)
    return df.select(
        *[
            F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
            for f in target.schema.fields
        ]
    )


def merge_latest(
    spark: SparkSession,
    lake: Lake,
    new: DataFrame,
    dates: list[dt.date],
    settings: TripSettings = DEFAULT_SETTINGS,
) -> None:
    """Fold refined rows of `dates` into silver, one row for each trip key, and refresh gold.

    The latest report of a trip is a maximum over its rows (see `dedup_by_key`),
    so merging the same rows again changes nothing.
    """
    if not dates:
        return
    new = new.filter(F.col("trip_date").isin(dates))
    stored = read_layer_if_present(spark, lake.silver)
    if stored is None:
        rows = new
    else:
        current = stored.filter(F.col("trip_date").isin(dates))
        rows = current.unionByName(shaped_like(new, current))
    replace_dates(spark, lake.silver, in_pickup_order(dedup_by_key(rows, settings)), dates, present=dates)
    refresh_gold(spark, lake.silver, lake.gold, dates, lake, settings=settings)


def soft_delete_keys(
    spark: SparkSession, table_path: str, deletes: DataFrame, lake: Lake
) -> list[dt.date]:
    """Set _is_deleted on stored rows whose key is in `deletes`.

    Only the dates that the deletes speak of are rewritten, or those holding such
    rows if the deletes are keys alone. The first time the column is added to every
    date: all files must have it to be read as one table. Returns the rewritten dates.
    """
    target = spark.read.parquet(table_path)
    told = can_meet(deletes) and can_meet(target)
    keys = stage(spark, deletes.select(*(MEETING if told else ["trip_key"])).distinct(), lake)
    held = dates_in(target)
    if DELETED not in target.columns:
        dates = held
    elif told:
        dates = sorted(set(held) & set(dates_in(keys)))
    else:
        dates = dates_in(target.join(keys, "trip_key", "left_semi"))
    flagged = soft_delete(target.filter(F.col("trip_date").isin(dates)), keys.filter(F.col("trip_date").isin(dates)) if told else keys)
    replace_dates(spark, table_path, in_pickup_order(flagged) if told else clustered_by_pickup(flagged), dates, present=dates)
    return dates


def refresh_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    dates: list[dt.date],
    lake: Lake,
    *,
    settings: TripSettings = DEFAULT_SETTINGS,
) -> None:
    """Recompute gold rows of `dates` from stored silver; a date left without
    silver rows loses its gold row. Trips flagged as deleted do not count.
    Other gold rows are untouched."""
    if not dates:
        return
    silver = spark.read.parquet(silver_path).filter(F.col("trip_date").isin(dates))
    if DELETED in silver.columns:
        silver = silver.filter(~F.col(DELETED))
    fresh = stage(spark, daily_kpis(silver, settings).select(*GOLD_SCHEMA.fieldNames()), lake)
    replace_dates(spark, gold_path, fresh, dates)


def backfill_range(
    spark: SparkSession,
    silver_path: str,
    source: DataFrame,
    lo: dt.date,
    hi: dt.date,
    lake: Lake,
) -> list[dt.date]:
    """Replace trip dates lo..hi of stored silver with `source`.

    Trips that silver has flagged as deleted stay flagged. Every source row must
    have a trip_date in the range (a null date is outside); otherwise nothing is written and ValueError is raised. Dates in
    the range without source rows end up empty. Returns the range's dates.
    """
    staged = stage(spark, source, lake)
    source_dates = [r[0] for r in staged.select("trip_date").distinct().collect()]
    if any(d is None or d < lo or d > hi for d in source_dates):
        raise ValueError(f"backfill source has rows outside {lo}..{hi}; silver left unchanged")
    dates = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    in_range = spark.read.parquet(silver_path).filter(F.col("trip_date").between(F.lit(lo), F.lit(hi)))
    rows = shaped_like(staged, in_range)
    if DELETED in rows.columns:  # the flags come from the dates that are replaced
        rows = stage(spark, rows, lake)
    replace_dates(spark, silver_path, clustered_by_pickup(rows), dates, present=source_dates)
    return dates

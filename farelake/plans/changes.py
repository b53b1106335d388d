"""Queries that keep the trip tables current from re-deliveries and change feeds.

The stored-table queries build their starting tables in a new lakehouse, run
the incremental job on them, and return what is stored afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators import changes as ch
from farelake.operators.kpis import daily_kpis, with_revenue
from farelake.operators.meeting import packed
from farelake.operators.refine import refine
from farelake.plans import inputs, versions
from farelake.plans.incremental import (
    backfill_range,
    dates_in,
    merge_on_key,
    refresh_gold,
    replace_dates,
    shaped_like,
    soft_delete_keys,
    stage,
)
from farelake.plans.inputs import SILVER_ROWS_SQL, timed_rows_sql
from farelake.plans.layers import (
    clustered_by_pickup,
    in_pickup_order,
    compute_gold,
    ingest_bronze,
    read_gold,
    read_silver,
    refine_silver,
)
from farelake.schema import SILVER_COLUMNS, STATE_COLUMNS, TIE_COLUMNS, ZONE_COLUMNS
from farelake.sources import Lake, write_table

CUTOFF = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
ZONES_VALID_FROM = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
BACKFILL_LO, BACKFILL_HI = dt.date(2025, 1, 15), dt.date(2025, 1, 20)

_STATE = ", ".join(STATE_COLUMNS)


def _then_desc(columns) -> str:
    """Tie-break on the remaining columns, greatest first, nulls last: the
    order in which the Spark jobs compare rows that tie on the stated order."""
    return "".join(f", {c} DESC NULLS LAST" for c in columns)


_SILVER_TIES = _then_desc(
    [
        *TIE_COLUMNS[1:],
        "hvfhs_license_num", "dispatching_base_num", "pickup_datetime", "dropoff_datetime",
        "PULocationID", "DOLocationID", "trip_miles", "base_passenger_fare", "tolls", "tips",
        "sales_tax", "congestion_surcharge", "airport_fee", "shared_request_flag", "landing_file",
    ]
)
_STATE_TIES = _then_desc([c for c in STATE_COLUMNS if c != "trip_key"])
_HISTORY_TIES = _then_desc(TIE_COLUMNS) + _STATE_TIES
_KPIS = "count(*) AS trip_count, sum(revenue) AS total_revenue, avg(duration_s) AS avg_duration_s"

# DuckDB CTEs stating deduplicated silver, keyed change rows, the upsert
# source and the version history.
DEDUP_SQL = (
    "WITH "
    + SILVER_ROWS_SQL
    + """,
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_key
      ORDER BY landed_at DESC, duration_s DESC, revenue DESC, dropoff_ts DESC"""
    + _SILVER_TIES
    + """) AS rn
    FROM silver) WHERE rn = 1
)"""
)
CHANGES_SQL = (
    DEDUP_SQL
    + ","
    + timed_rows_sql("trip_corrections", "ctimed")
    + """,
changes AS (
  SELECT * FROM ctimed
  WHERE (op = 'D' AND pickup_ts IS NOT NULL)
     OR (op IN ('U', 'I') AND pickup_ts IS NOT NULL AND duration_s > 0)
),
source AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_key
      ORDER BY change_seq DESC, changed_at DESC, duration_s DESC, revenue DESC, op DESC"""
    + _STATE_TIES
    + """) AS rn
    FROM changes WHERE op IN ('U', 'I')) WHERE rn = 1
),
history AS (
  SELECT """
    + _STATE
    + """, revenue, 0 AS v, NULL::TIMESTAMPTZ AS changed_at, 'I' AS op FROM dedup
  UNION ALL
  SELECT """
    + _STATE
    + """, revenue, change_seq AS v, changed_at, op FROM changes
)"""
)


def _snapshot_sql(n: int, name: str) -> str:
    return f"""{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_key
      ORDER BY v DESC, changed_at DESC NULLS LAST, op = 'D' DESC, duration_s DESC NULLS LAST, revenue DESC{_HISTORY_TIES}, op DESC) AS rn
    FROM history WHERE v <= {n}) WHERE rn = 1 AND op <> 'D'
)"""


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.silver_trips(spark, tables_dir)


def _refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.refined_trips(spark, tables_dir)


def _dedup_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.trip_state(ch.dedup_by_key(_refined(spark, tables_dir)))


def _keyed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.keyed_changes(inputs.corrections(spark, tables_dir))


def _store_by_date(df: DataFrame, path: str) -> None:
    write_table(in_pickup_order(df), path, partition_by=["trip_date"])


def _read_state(spark: SparkSession, path: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return spark.read.parquet(path).select(*STATE_COLUMNS, *extra)


def trip_dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One silver row per trip key, the latest and most complete report."""
    return ch.dedup_by_key(_silver(spark, tables_dir))


GOLD_DEDUPLICATED_SQL = DEDUP_SQL + f" SELECT trip_date, {_KPIS} FROM dedup GROUP BY trip_date"


def gold_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs after removing repeated reports."""
    return daily_kpis(ch.dedup_by_key(_refined(spark, tables_dir)))


SILVER_UPSERT_CHANGES_SQL = (
    CHANGES_SQL
    + f""" SELECT {_STATE} FROM source
UNION ALL
SELECT {_STATE} FROM dedup WHERE trip_key NOT IN (SELECT trip_key FROM source)"""
)


def _upserted_lake(spark: SparkSession, tables_dir: str) -> tuple[Lake, list[dt.date]]:
    lake = Lake.new(spark)
    _store_by_date(_dedup_state(spark, tables_dir), lake.silver)
    compute_gold(spark, lake.silver, lake.gold)
    source = ch.upsert_source(_keyed_changes(spark, tables_dir))
    dates = merge_on_key(spark, lake.silver, source, lake)
    return lake, dates


def silver_upsert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge updated and late-inserted trips from the change feed into silver."""
    lake, _ = _upserted_lake(spark, tables_dir)
    return _read_state(spark, lake.silver)


GOLD_REFRESH_AFFECTED_DATES_SQL = (
    CHANGES_SQL
    + f""", merged AS (
  SELECT {_STATE}, revenue FROM source
  UNION ALL
  SELECT {_STATE}, revenue FROM dedup WHERE trip_key NOT IN (SELECT trip_key FROM source))
SELECT trip_date, {_KPIS} FROM merged GROUP BY trip_date"""
)


def gold_refresh_affected_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the change batch, then recompute gold for the touched dates only."""
    lake, dates = _upserted_lake(spark, tables_dir)
    refresh_gold(spark, lake.silver, lake.gold, dates, lake)
    return read_gold(spark, lake.gold)


def silver_backfill_range(
    spark: SparkSession,
    tables_dir: str,
    lo: dt.date = BACKFILL_LO,
    hi: dt.date = BACKFILL_HI,
) -> DataFrame:
    """Replace trip dates lo..hi of silver with the re-delivered extract, and
    recompute gold for those dates."""
    lake = Lake.new(spark)
    ingest_bronze(spark, inputs.trips_path(tables_dir), lake.bronze)
    refine_silver(spark, lake.bronze, lake.silver)
    compute_gold(spark, lake.silver, lake.gold)
    redelivered = Lake.new(spark, "redelivery")
    ingest_bronze(spark, inputs.trips_path(tables_dir, inputs.REEXPORT), redelivered.bronze)
    source = refine(spark.read.parquet(redelivered.bronze))
    dates = backfill_range(spark, lake.silver, source, lo, hi, lake)
    refresh_gold(spark, lake.silver, lake.gold, dates, lake)
    return read_silver(spark, lake.silver)


def merge_rekeyed(spark: SparkSession, lake: Lake, source: DataFrame) -> list[dt.date]:
    """Merge re-delivered trips into silver, each in place of its old row even if its key changed.

    `previous_key` is the old key of such a trip. Partners agree in their pickup
    time, so only the trip dates of the source are read and rewritten. Returns them.
    """
    target = spark.read.parquet(lake.silver)
    staged = stage(spark, source, lake)
    dates = dates_in(staged)
    if not dates:
        return dates
    in_dates = target.filter(F.col("trip_date").isin(dates))
    renamed = stage(spark, ch.rekeyed(in_dates, staged), lake)
    new = staged.join(renamed, "trip_key", "left")
    replaced = renamed.select(F.col("previous_key").alias("trip_key"))
    kept = in_dates.join(staged.select("trip_key").union(replaced), "trip_key", "left_anti")
    merged = kept.select(*target.columns).unionByName(shaped_like(new, in_dates))
    replace_dates(spark, lake.silver, clustered_by_pickup(merged), dates, present=dates)
    refresh_gold(spark, lake.silver, lake.gold, dates, lake)
    return dates


def silver_merge_rekeyed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the re-delivered days into deduplicated silver without counting a trip twice."""
    lake = Lake.new(spark)
    _store_by_date(_dedup_state(spark, tables_dir).withColumn("previous_key", F.lit(None).cast("string")), lake.silver)
    compute_gold(spark, lake.silver, lake.gold)
    redelivered = ch.dedup_by_key(inputs.refined_trips(spark, tables_dir, inputs.REEXPORT))
    merge_rekeyed(spark, lake, ch.trip_state(redelivered))
    return _read_state(spark, lake.silver, ("previous_key",))


SILVER_MERGE_REKEYED_TRIPS_SQL = (
    DEDUP_SQL
    + ","
    + timed_rows_sql("trip_reexport", "rtimed")
    + """,
rdedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_key
      ORDER BY landed_at DESC, duration_s DESC, revenue DESC, dropoff_ts DESC"""
    + _SILVER_TIES
    + """) AS rn
    FROM rtimed WHERE pickup_ts IS NOT NULL AND duration_s > 0) WHERE rn = 1),
p AS (
  SELECT s.trip_key, t.trip_key AS previous_key,
         count(*) OVER (PARTITION BY s.trip_key) AS n, count(*) OVER (PARTITION BY t.trip_key) AS m
  FROM rdedup s JOIN dedup t ON s.pickup_ts = t.pickup_ts AND s.dropoff_ts = t.dropoff_ts
    AND s.DOLocationID = t.DOLocationID AND s.trip_miles = t.trip_miles
    AND coalesce(s.hvfhs_license_num = t.hvfhs_license_num, true) AND coalesce(s.PULocationID = t.PULocationID, true)
  WHERE s.trip_key NOT IN (SELECT trip_key FROM dedup) AND t.trip_key NOT IN (SELECT trip_key FROM rdedup)),
one AS (SELECT trip_key, previous_key FROM p WHERE n = 1 AND m = 1)
SELECT """
    + _STATE
    + """, previous_key FROM rdedup LEFT JOIN one USING (trip_key)
UNION ALL
SELECT """
    + _STATE
    + """, NULL FROM dedup
WHERE trip_key NOT IN (SELECT trip_key FROM rdedup) AND trip_key NOT IN (SELECT previous_key FROM one)"""
)


def late_arrival_flags(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Silver rows with their processing time and a late flag for the cutoff."""
    return ch.late_flags(_silver(spark, tables_dir), cutoff)


def late_rows_merge(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Store deduplicated silver of reports landed before the cutoff, then
    merge the later reports into it as one batch and refresh gold for the
    dates the batch touches."""
    lake = Lake.new(spark)
    silver = _silver(spark, tables_dir)
    cut = F.lit(cutoff)
    early = ch.late_flags(ch.dedup_by_key(silver.filter(F.col("landed_at") < cut)), cutoff)
    _store_by_date(early, lake.silver)
    compute_gold(spark, lake.silver, lake.gold)
    batch = ch.late_flags(ch.dedup_by_key(silver.filter(F.col("landed_at") >= cut)), cutoff)
    dates = merge_on_key(spark, lake.silver, batch, lake)
    refresh_gold(spark, lake.silver, lake.gold, dates, lake)
    return read_silver(spark, lake.silver).select(*early.columns)


ZONE_DIMENSION_UPSERT_SQL = """
WITH u AS (SELECT DISTINCT * FROM zone_updates),
latest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY updated_at DESC, borough DESC, zone_name DESC, service_zone DESC) AS rn FROM u)
  WHERE rn = 1)
SELECT zone_id, borough, zone_name, service_zone, updated_at FROM latest
UNION ALL
SELECT zone_id, borough, zone_name, service_zone, NULL::TIMESTAMPTZ FROM zones
WHERE zone_id NOT IN (SELECT zone_id FROM latest)"""


def zone_dimension_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the latest change of each zone to the zone dimension and store it."""
    lake = Lake.new(spark, "zones")
    dim = lake.path("zones")
    write_table(inputs.zones(spark, tables_dir).select(*ZONE_COLUMNS, F.lit(None).cast("timestamp").alias("updated_at")), dim)
    staged = lake.staging
    current = spark.read.parquet(dim).select(*ZONE_COLUMNS)
    write_table(ch.upsert_zones(current, inputs.zone_updates(spark, tables_dir)), staged)
    write_table(spark.read.parquet(staged), dim)
    return spark.read.parquet(dim)


ZONE_DIMENSION_HISTORY_SQL = """
WITH v AS (
  SELECT zone_id, borough, zone_name, service_zone, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS valid_from FROM zones
  UNION
  SELECT zone_id, borough, zone_name, service_zone, updated_at FROM zone_updates)
SELECT *, lead(valid_from) OVER (PARTITION BY zone_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY zone_id ORDER BY valid_from) IS NULL AS is_current
FROM v"""


def zone_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone attributes as validity intervals, zones valid from 2025-01-01."""
    return ch.zone_history(
        inputs.zones(spark, tables_dir), inputs.zone_updates(spark, tables_dir), ZONES_VALID_FROM
    )


TRIPS_WITH_ZONE_AS_OF_PICKUP_SQL = (
    "WITH "
    + SILVER_ROWS_SQL
    + """,
v AS (
  SELECT zone_id, borough, zone_name, service_zone, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS valid_from FROM zones
  UNION
  SELECT zone_id, borough, zone_name, service_zone, updated_at FROM zone_updates),
h AS (SELECT *, lead(valid_from) OVER (PARTITION BY zone_id ORDER BY valid_from) AS valid_to FROM v)
SELECT s.trip_key, s.trip_date, s.pickup_ts, s.PULocationID, h.borough, h.zone_name, h.service_zone
FROM silver s LEFT JOIN h ON h.zone_id = s.PULocationID AND h.valid_from <= s.pickup_ts
     AND (h.valid_to IS NULL OR s.pickup_ts < h.valid_to)"""
)


def trips_with_zone_as_of_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip with its pickup zone's attributes as they stood at pickup."""
    history = zone_dimension_history(spark, tables_dir)
    return ch.zone_as_of(_refined(spark, tables_dir), history)


def _soft_deleted_lake(spark: SparkSession, tables_dir: str) -> Lake:
    lake = Lake.new(spark)
    target = ch.dedup_by_key(_silver(spark, tables_dir)).withColumn("_is_deleted", F.lit(False))
    _store_by_date(target, lake.silver)
    compute_gold(spark, lake.silver, lake.gold)
    dates = soft_delete_keys(spark, lake.silver, ch.deleted_keys(_keyed_changes(spark, tables_dir)), lake)
    refresh_gold(spark, lake.silver, lake.gold, dates, lake)
    return lake


def silver_soft_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag deleted trips in deduplicated silver instead of removing them."""
    lake = _soft_deleted_lake(spark, tables_dir)
    return spark.read.parquet(lake.silver).select(*SILVER_COLUMNS, "_is_deleted")


GOLD_LIVE_AFTER_DELETES_SQL = (
    CHANGES_SQL
    + f""" SELECT trip_date, {_KPIS} FROM dedup
WHERE trip_key NOT IN (SELECT trip_key FROM changes WHERE op = 'D') GROUP BY trip_date"""
)


def gold_live_after_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs over live trips only, after soft deletes."""
    lake = _soft_deleted_lake(spark, tables_dir)
    return read_gold(spark, lake.gold)


def _stored_history(spark: SparkSession, tables_dir: str) -> Lake:
    """An append-only history: version 0 is deduplicated silver, then the
    change batches appended after it; stored by _version so a snapshot reads
    only the versions it needs."""
    lake = Lake.new(spark, "history")
    path = lake.path(versions.HISTORY)
    write_table(packed(ch.history_base(_dedup_state(spark, tables_dir))), path, partition_by=["_version"])
    changes = ch.history_changes(_keyed_changes(spark, tables_dir))
    write_table(packed(changes), path, mode="append", partition_by=["_version"])
    return lake


def silver_snapshot_as_of_sql(n: int) -> str:
    return CHANGES_SQL + "," + _snapshot_sql(n, "snap") + f" SELECT {_STATE}, CAST(v AS BIGINT) AS _version FROM snap"


SILVER_SNAPSHOT_AS_OF_SQL = silver_snapshot_as_of_sql(8)


def silver_snapshot_as_of(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """The trip table as it stood at change version n, from the stored history.

    The state halfway is stored first; version n needs it and only the later changes.
    """
    lake = _stored_history(spark, tables_dir)
    versions.store_state(spark, lake, n // 2)
    return versions.snapshot(spark, lake, n)


GOLD_AS_OF_VERSION_SQL = (
    CHANGES_SQL + "," + _snapshot_sql(8, "snap") + f" SELECT trip_date, {_KPIS} FROM snap GROUP BY trip_date"
)


def gold_as_of_version(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Daily KPIs as they stood at change version n."""
    lake = _stored_history(spark, tables_dir)
    return daily_kpis(versions.snapshot(spark, lake, n))


def _diff_sql(old: str, new: str) -> str:
    differs = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in STATE_COLUMNS if c != "trip_key")
    return f"""SELECT coalesce(n.trip_key, o.trip_key) AS trip_key,
  CASE WHEN o.trip_key IS NULL THEN 'insert' WHEN n.trip_key IS NULL THEN 'delete' ELSE 'update' END AS change_type,
  coalesce(n.trip_date, o.trip_date) AS trip_date, o.revenue AS revenue_before, n.revenue AS revenue_after
FROM {old} o FULL OUTER JOIN {new} n ON o.trip_key = n.trip_key
WHERE o.trip_key IS NULL OR n.trip_key IS NULL OR {differs}"""


CHANGE_CAPTURE_BETWEEN_VERSIONS_SQL = (
    CHANGES_SQL + "," + _snapshot_sql(0, "snap_a") + "," + _snapshot_sql(8, "snap_b") + " " + _diff_sql("snap_a", "snap_b")
)


def change_capture_between_versions(spark: SparkSession, tables_dir: str, a: int = 0, b: int = 8) -> DataFrame:
    """Trips inserted, updated or deleted between versions a and b."""
    lake = _stored_history(spark, tables_dir)
    return versions.changes_between(spark, lake, a, b)


EXTRACT_DIFF_REEXPORT_SQL = (
    DEDUP_SQL
    + ","
    + timed_rows_sql("trip_reexport", "rtimed")
    + """,
rsilver AS (SELECT * FROM rtimed WHERE pickup_ts IS NOT NULL AND duration_s > 0),
rdedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_key
      ORDER BY landed_at DESC, duration_s DESC, revenue DESC, dropoff_ts DESC"""
    + _SILVER_TIES
    + """) AS rn
    FROM rsilver) WHERE rn = 1),
old AS (SELECT * FROM dedup WHERE trip_date BETWEEN DATE '2025-01-15' AND DATE '2025-01-20')
"""
    + _diff_sql("old", "rdedup")
)


def extract_diff_reexport(
    spark: SparkSession, tables_dir: str, lo: dt.date = BACKFILL_LO, hi: dt.date = BACKFILL_HI
) -> DataFrame:
    """Trips the re-delivery added, dropped or revised against the first one.

    Both are stored as extracts; only dates whose digests differ are compared.
    """
    old = _dedup_state(spark, tables_dir).filter(F.col("trip_date").between(F.lit(lo), F.lit(hi)))
    reexport = inputs.refined_trips(spark, tables_dir, inputs.REEXPORT)
    new = ch.trip_state(ch.dedup_by_key(reexport))
    lake = Lake.new(spark, "extracts")
    versions.store_extract(old, lake.path("old"))
    versions.store_extract(new, lake.path("new"))
    return versions.extract_changes(spark, lake.path("old"), lake.path("new"))


GOLD_RESTATEMENT_BY_LATE_ROWS_SQL = (
    "WITH "
    + SILVER_ROWS_SQL
    + """ SELECT trip_date,
  count(*) FILTER (WHERE landed_at < TIMESTAMPTZ '2025-02-01 00:00:00+00') AS trips_at_cutoff,
  coalesce(sum(revenue) FILTER (WHERE landed_at < TIMESTAMPTZ '2025-02-01 00:00:00+00'), 0) AS revenue_at_cutoff,
  count(*) AS trips_final, sum(revenue) AS revenue_final,
  count(*) - count(*) FILTER (WHERE landed_at < TIMESTAMPTZ '2025-02-01 00:00:00+00') AS late_trips
FROM silver WHERE trip_date < DATE '2025-02-01' GROUP BY trip_date"""
)


def restatement(silver: DataFrame, cutoff: dt.datetime, cutoff_date: dt.date) -> DataFrame:
    """Per trip date before the cutoff: KPIs known at the cutoff against final."""
    known = F.col("landed_at") < F.lit(cutoff)
    rev = with_revenue(silver).filter(F.col("trip_date") < F.lit(cutoff_date))
    return rev.groupBy("trip_date").agg(
        F.count_if(known).alias("trips_at_cutoff"),
        F.coalesce(F.sum(F.when(known, F.col("revenue"))), F.lit(0.0)).alias("revenue_at_cutoff"),
        F.count(F.lit(1)).alias("trips_final"),
        F.sum("revenue").alias("revenue_final"),
    ).withColumn("late_trips", F.col("trips_final") - F.col("trips_at_cutoff"))


def gold_restatement_by_late_rows(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """How much late reports changed each day's KPIs after the cutoff."""
    return restatement(_refined(spark, tables_dir), cutoff, cutoff.date())


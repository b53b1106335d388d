"""Keeping trip tables current: deduplication, merges, deletes and history.

A "latest wins" choice per key is an aggregate of `max(struct(order..., row...))`
rather than a `row_number` window. Spark sorts rows for it. Trips are dealt by pickup
first (see `met`), so they are sorted once, in small parts and in the order of
the stored files; other rows are combined before the shuffle. Comparisons of two states of a key
(change capture, extract diffs) take both states in one aggregation over the
union of the inputs, so no full outer join is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import revenue
from farelake.operators.meeting import MEETING, TOGETHER, can_meet, met
from farelake.operators.refine import REJECT_REASON, classify
from farelake.schema import STATE_COLUMNS, TIE_COLUMNS, ZONE_COLUMNS
from farelake.settings import DEFAULT_SETTINGS, TripSettings

CHANGE_COLUMNS = ("change_seq", "op", "changed_at")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """One row per key: the row greatest by `order`, then by its other columns.

    Ties on `order` are broken by the remaining columns, so the choice is
    deterministic; rows equal in every column are interchangeable.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[c.alias(n) for c, n in zip(order_cols, order_names)], *[F.col(c) for c in rest]
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)


def dedup_by_key(silver: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One silver row per trip_key: latest landed_at, then longest duration,
    highest revenue and the greatest `TIE_COLUMNS`. Trips sharing a key collapse to one."""
    rows, keys = (met(silver), TOGETHER) if can_meet(silver) else (silver, ["trip_key"])
    ties = [c for c in TIE_COLUMNS if c in silver.columns]
    latest = latest_per_key(rows, keys, ["landed_at", "duration_s", revenue(settings.money_columns), *ties])
    return latest.select(*silver.columns)


def trip_state(df: DataFrame) -> DataFrame:
    """The trip state columns a merge, snapshot or diff works on."""
    return df.select(*STATE_COLUMNS)


def keyed_changes(corrections: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Change rows with their trip state and key.

    U and I rows must pass the silver rules; D rows need only a parsed
    pickup, since their key is licence, pickup and zone.
    """
    classified = classify(corrections, settings)
    usable = F.when(F.col("op") == "D", F.col("pickup_ts").isNotNull()).otherwise(
        F.col(REJECT_REASON).isNull()
    )
    return classified.filter(usable & F.col("op").isin("U", "I", "D")).select(
        *CHANGE_COLUMNS, *STATE_COLUMNS
    )


def upsert_source(changes: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """U and I changes reduced to one per key: highest change_seq, then latest
    changed_at, longest duration and highest revenue. Null keys raise.

    `landed_at` is the time of the change, so a report that landed before it
    does not replace the change when it is merged again.
    """
    ups = changes.filter(F.col("op").isin("U", "I")).withColumn(
        "trip_key", F.coalesce(F.col("trip_key"), F.raise_error(F.lit("change with a null trip key")))
    )
    chosen = latest_per_key(
        ups,
        ["trip_key"],
        ["change_seq", "changed_at", "duration_s", revenue(settings.money_columns)],
    )
    return chosen.select(*STATE_COLUMNS, F.col("changed_at").alias("landed_at"))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str] = ("trip_key",)) -> DataFrame:
    """Rows of `source`, plus rows of `target` whose key is not in `source`.

    Keys must be unique on both sides (deduplicate first).
    """
    keys = list(keys)
    kept = target.join(source.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))


def upsert_trips(target: DataFrame, source: DataFrame) -> DataFrame:
    """`upsert` of trips on their key, in one shuffle and in the order of the stored files."""
    both = target.withColumn("_new", F.lit(False)).unionByName(source.select(*target.columns, F.lit(True).alias("_new")))
    replaced = F.max("_new").over(Window.partitionBy(*TOGETHER))
    told = met(both).withColumn("_replaced", replaced & F.col("trip_key").isNotNull())
    return told.where(F.col("_new") | ~F.col("_replaced")).select(*target.columns)


# Columns that tell a trip whose key is not the same in two deliveries.
SAME_TRIP = ("pickup_ts", "dropoff_ts", "DOLocationID", "trip_miles")
SAME_IF_KNOWN = ("hvfhs_license_num", "PULocationID")


def rekeyed(target: DataFrame, source: DataFrame) -> DataFrame:
    """`trip_key` and `previous_key` of source trips that the target has under another key.

    Among trips whose key only one side has, two are partners if they agree in time,
    dropoff zone and distance, and in each part of the key that both have. A trip
    with several partners keeps its own key, as it could be any of them.
    """
    ours = target.join(source, "trip_key", "left_anti").select(
        F.col("trip_key").alias("previous_key"), *SAME_TRIP, *(F.col(c).alias(f"_{c}") for c in SAME_IF_KNOWN)
    )
    theirs = source.join(target, "trip_key", "left_anti").select("trip_key", *SAME_TRIP, *SAME_IF_KNOWN)
    agree = F.lit(True)
    for c in SAME_IF_KNOWN:
        agree &= F.coalesce(F.col(c) == F.col(f"_{c}"), F.lit(True))
    partners = theirs.join(ours, list(SAME_TRIP)).where(agree).select("trip_key", "previous_key")
    single = partners.groupBy("trip_key").agg(F.count("*").alias("n"), F.min("previous_key").alias("previous_key"))
    back = partners.groupBy("previous_key").agg(F.count("*").alias("m"))
    return single.where("n = 1").join(back.where("m = 1"), "previous_key").select("trip_key", "previous_key")


def affected_dates(target: DataFrame, source: DataFrame, key: str = "trip_key") -> DataFrame:
    """Trip dates of the source rows and of the target rows they replace."""
    replaced = target.join(source.select(key), key, "left_semi").select("trip_date")
    return source.select("trip_date").union(replaced).distinct()


def deleted_keys(changes: DataFrame) -> DataFrame:
    """Distinct keys named by delete messages, with what they are made of."""
    return changes.filter(F.col("op") == "D").select(*MEETING).distinct()


def soft_delete(target: DataFrame, deletes: DataFrame) -> DataFrame:
    """Every target row plus _is_deleted, true when its key is or was deleted.

    If the deletes tell the pickup, one shuffle brings both together in the order
    of the stored files.
    """
    before = F.col("_is_deleted") if "_is_deleted" in target.columns else F.lit(False)
    columns = [c for c in target.columns if c != "_is_deleted"]
    rows = target.select(*columns, F.coalesce(before, F.lit(False)).alias("_is_deleted"))
    if not (can_meet(target) and can_meet(deletes)):
        flagged = deletes.select("trip_key", F.lit(True).alias("_deleted")).distinct()
        either = F.coalesce("_deleted", F.lit(False)) | F.col("_is_deleted")
        return rows.join(flagged, "trip_key", "left").select(*columns, either.alias("_is_deleted"))
    keys = deletes.select(*MEETING, F.lit(True).alias("_deleted"))
    both = rows.withColumn("_deleted", F.lit(False)).unionByName(keys, allowMissingColumns=True)
    named = F.max("_deleted").over(Window.partitionBy(*TOGETHER)) & F.col("trip_key").isNotNull()
    told = met(both).withColumn("_named", named).where(~F.col("_deleted"))
    return told.select(*columns, (F.col("_named") | F.col("_is_deleted")).alias("_is_deleted"))


def history_base(base_state: DataFrame) -> DataFrame:
    """Version 0 of a change history: the base trip state, as inserts."""
    return base_state.select(
        *STATE_COLUMNS,
        F.lit(0).cast("bigint").alias("_version"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit("I").alias("op"),
    )


def history_changes(changes: DataFrame) -> DataFrame:
    """Keyed change rows as history records; change_seq is the version."""
    return changes.select(
        *STATE_COLUMNS,
        F.col("change_seq").cast("bigint").alias("_version"),
        "changed_at",
        "op",
    )


def change_history(base_state: DataFrame, changes: DataFrame) -> DataFrame:
    """An append-only history: version 0 is the base state, version v the
    changes with change_seq v. Columns: state, _version, changed_at, op."""
    return history_base(base_state).unionByName(history_changes(changes))


def _history_record(settings: TripSettings) -> Column:
    # A delete counts as the last of several changes made at one time.
    fields = [F.col("_version"), F.col("changed_at"), F.col("op") == "D", F.col("duration_s"),
              revenue(settings.money_columns), *map(F.col, TIE_COLUMNS)]
    names = ["_version", "_changed_at", "_deleted", "_duration", "_revenue", *(f"_{c}" for c in TIE_COLUMNS)]
    body = [F.col(c) for c in STATE_COLUMNS if c != "trip_key"] + [F.col("op")]
    return F.struct(*[f.alias(n) for f, n in zip(fields, names)], *body)


def _unpack_state(col: str) -> list[Column]:
    return [F.col(f"{col}.{c}").alias(c) for c in STATE_COLUMNS if c != "trip_key"]


def snapshot_as_of(history: DataFrame, version: int, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The trip state at `version`: per key the latest record up to it, keys
    whose latest record is a delete dropped. Columns: state and _version."""
    rec = F.max(F.when(F.col("_version") <= version, _history_record(settings))).alias("_r")
    chosen = met(history.filter(F.col("_version") <= version)).groupBy(*TOGETHER).agg(rec)
    return chosen.filter(F.col("_r.op") != "D").select(
        "trip_key", *_unpack_state("_r"), F.col("_r._version").cast("bigint").alias("_version")
    )


def _state_differs(a: str, b: str) -> Column:
    cond = F.lit(False)
    for c in STATE_COLUMNS:
        if c == "trip_key":
            continue
        cond = cond | ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def _compare_states(per_key: DataFrame, before: str, after: str, settings: TripSettings) -> DataFrame:
    change = (
        F.when(F.col(before).isNull() & F.col(after).isNotNull(), "insert")
        .when(F.col(before).isNotNull() & F.col(after).isNull(), "delete")
        .when(F.col(before).isNotNull() & _state_differs(before, after), "update")
    )

    def rev(side: str) -> Column:
        total = None
        for c in settings.money_columns:
            part = F.coalesce(F.col(f"{side}.{c}").cast("double"), F.lit(0.0))
            total = part if total is None else total + part
        return F.when(F.col(side).isNotNull(), total)

    return per_key.select(
        "trip_key",
        change.alias("change_type"),
        F.coalesce(F.col(f"{after}.trip_date"), F.col(f"{before}.trip_date")).alias("trip_date"),
        rev(before).alias("revenue_before"),
        rev(after).alias("revenue_after"),
    ).filter(F.col("change_type").isNotNull())


def changes_between(
    history: DataFrame, a: int, b: int, settings: TripSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keys inserted, deleted or updated between snapshots a < b of a history.

    Both snapshots come from one aggregation per key over the history.
    """
    rec = _history_record(settings)
    per_key = met(history.filter(F.col("_version") <= b)).groupBy(*TOGETHER).agg(
        F.max(F.when(F.col("_version") <= a, rec)).alias("_a"),
        F.max(rec).alias("_b"),
    )
    live = per_key.select(
        "trip_key",
        F.when(F.col("_a.op") != "D", F.col("_a")).alias("_a"),
        F.when(F.col("_b.op") != "D", F.col("_b")).alias("_b"),
    )
    return _compare_states(live, "_a", "_b", settings)


def diff_states(old: DataFrame, new: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Keys only in new (insert), only in old (delete) or with a changed state.

    Each side must hold one row per key.
    """
    body = [F.col(c) for c in STATE_COLUMNS if c != "trip_key"]
    tagged = old.select("trip_key", F.struct(*body).alias("_s"), F.lit(0).alias("_side")).unionByName(
        new.select("trip_key", F.struct(*body).alias("_s"), F.lit(1).alias("_side"))
    )
    per_key = tagged.groupBy("trip_key").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_s"))).alias("_old"),
        F.max(F.when(F.col("_side") == 1, F.col("_s"))).alias("_new"),
    )
    return _compare_states(per_key, "_old", "_new", settings)


def late_flags(silver: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Silver rows plus _processing_time (landed_at) and is_late: landed at or
    after the cutoff for a pickup before it."""
    cut = F.lit(cutoff)
    return silver.withColumns(
        {
            "_processing_time": F.col("landed_at"),
            "is_late": (F.col("landed_at") >= cut) & (F.col("pickup_ts") < cut),
        }
    )


def latest_zone_changes(updates: DataFrame) -> DataFrame:
    """One zone update per zone_id: the latest updated_at (repeats are one)."""
    return latest_per_key(updates.select(*ZONE_COLUMNS, "updated_at"), ["zone_id"], ["updated_at"])


def upsert_zones(zones: DataFrame, updates: DataFrame) -> DataFrame:
    """The zone dimension after applying its latest changes; updated_at is null
    for zones no change touched."""
    target = zones.select(*ZONE_COLUMNS, F.lit(None).cast("timestamp").alias("updated_at"))
    return upsert(target, latest_zone_changes(updates), ["zone_id"])


def zone_history(
    zones: DataFrame, updates: DataFrame, valid_from: dt.datetime
) -> DataFrame:
    """Validity intervals of zone attributes (type-2 history).

    The zones table is the state from `valid_from`; each distinct update starts
    a new version of its zone at updated_at.
    """
    base = zones.select(*ZONE_COLUMNS, F.lit(valid_from).cast("timestamp").alias("valid_from"))
    later = updates.select(*ZONE_COLUMNS, F.col("updated_at").alias("valid_from")).distinct()
    versions = base.unionByName(later)
    nxt = F.lead("valid_from").over(Window.partitionBy("zone_id").orderBy("valid_from"))
    return versions.withColumn("valid_to", nxt).withColumn("is_current", F.col("valid_to").isNull())


def zone_as_of(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Each trip with the attributes its pickup zone had at pickup time.

    An equi-join on the zone with the validity interval as a join condition;
    a trip meets at most one version, so the join does not fan out.
    """
    h = history.select(
        F.col("zone_id").alias("_zone"),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
        "borough",
        "zone_name",
        "service_zone",
    )
    cond = (
        (trips["PULocationID"] == h["_zone"])
        & (h["_from"] <= trips["pickup_ts"])
        & (h["_to"].isNull() | (trips["pickup_ts"] < h["_to"]))
    )
    return trips.join(h, cond, "left").select(
        "trip_key", "trip_date", "pickup_ts", "PULocationID", "borough", "zone_name", "service_zone"
    )

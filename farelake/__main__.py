"""Command line for the layer and maintenance jobs.

    python -m farelake raw-to-gold LANDING LAKE [--min-duration S] [--time-zone TZ] [--strict]
    python -m farelake bronze LANDING LAKE
    python -m farelake silver LAKE
    python -m farelake gold LAKE
    python -m farelake rewrite-clustered LAKE
    python -m farelake backfill LAKE REDELIVERY_LANDING LO HI
    python -m farelake upsert LAKE CHANGE_FEED
    python -m farelake append LANDING LAKE
    python -m farelake repair LANDING LAKE
    python -m farelake delete LAKE CHANGE_FEED
    python -m farelake merge-feeds LAKE [--reports LANDING] [--changes CHANGE_FEED]
    python -m farelake stream LANDING LAKE

LANDING is a folder of raw Parquet trip files; LAKE is the root of the stored
layers (bronze/, silver/, gold/, quarantine/). CHANGE_FEED holds change rows
(change_seq, op, changed_at and the trip columns); upsert applies its U and I
rows, latest per trip key, to the stored silver dates they touch, and delete flags
the trips that its D rows name. append adds the landing days that bronze lacks as
batches and merges them into silver; repair replaces batches that are damaged.
merge-feeds keeps one trip table from reports and changes in any order. stream takes
the landing files not yet seen, appends their refined rows to a log, and
merges them into deduplicated silver and gold, with 15-minute zone windows. Run it with spark-submit, or
with a master set in the environment, so it uses the cluster's session.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from farelake.operators.changes import deleted_keys, keyed_changes, upsert_source
from farelake.operators.ingest import with_audit_columns
from farelake.operators.refine import refine
from farelake.operators.statements import change_statements, report_statements
from farelake.plans.batches import append_batches, merge_batches, repair_batches
from farelake.plans.feeds import merge_statements
from farelake.plans.incremental import backfill_range, merge_on_key, refresh_gold, soft_delete_keys
from farelake.plans.layers import compute_gold, ingest_bronze, refine_silver, run_raw_to_gold
from farelake.plans.pipeline import rewrite_clustered
from farelake.settings import TripSettings
from farelake.sources import Lake
from farelake.streaming.catchup import merge_new_rows, refresh_windows
from farelake.streaming.ingest import ingest_landing_to_refined


def _settings(args: argparse.Namespace) -> TripSettings:
    return TripSettings(
        time_zone=args.time_zone, min_duration_s=args.min_duration, strict_times=args.strict
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farelake", description=__doc__.split("\n\n")[0])
    parser.add_argument("--time-zone", default="UTC", help="zone of the wall-clock trip times")
    parser.add_argument("--min-duration", type=int, default=0, help="valid trips last longer (s)")
    parser.add_argument("--strict", action="store_true", help="fail on malformed time text")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("raw-to-gold")
    p.add_argument("landing")
    p.add_argument("lake")
    p = sub.add_parser("bronze")
    p.add_argument("landing")
    p.add_argument("lake")
    for name in ("silver", "gold", "rewrite-clustered"):
        sub.add_parser(name).add_argument("lake")
    p = sub.add_parser("backfill")
    p.add_argument("lake")
    p.add_argument("redelivery")
    p.add_argument("lo", type=dt.date.fromisoformat)
    p.add_argument("hi", type=dt.date.fromisoformat)
    for name in ("upsert", "delete"):
        p = sub.add_parser(name)
        p.add_argument("lake")
        p.add_argument("changes")
    for name in ("stream", "append", "repair"):
        p = sub.add_parser(name)
        p.add_argument("landing")
        p.add_argument("lake")
    p = sub.add_parser("merge-feeds")
    p.add_argument("lake")
    p.add_argument("--reports")
    p.add_argument("--changes")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"farelake-{args.job}").getOrCreate()
    settings = _settings(args)
    lake = Lake(args.lake)
    if args.job == "raw-to-gold":
        run_raw_to_gold(spark, args.landing, lake, settings=settings)
    elif args.job == "bronze":
        rows = ingest_bronze(spark, args.landing, lake.bronze)
        print(f"bronze rows written: {rows}")
    elif args.job == "silver":
        refine_silver(spark, lake.bronze, lake.silver, quarantine_path=lake.quarantine, settings=settings)
    elif args.job == "gold":
        compute_gold(spark, lake.silver, lake.gold, settings=settings)
    elif args.job == "rewrite-clustered":
        dates = rewrite_clustered(spark, lake)
        print(f"dates rewritten: {len(dates)}")
    elif args.job == "upsert":
        source = upsert_source(keyed_changes(spark.read.parquet(args.changes), settings), settings)
        dates = merge_on_key(spark, lake.silver, source, lake)
        refresh_gold(spark, lake.silver, lake.gold, dates, lake, settings=settings)
        print(f"dates rewritten: {len(dates)}")
    elif args.job == "delete":
        deletes = deleted_keys(keyed_changes(spark.read.parquet(args.changes), settings))
        dates = soft_delete_keys(spark, lake.silver, deletes, lake)
        refresh_gold(spark, lake.silver, lake.gold, dates, lake, settings=settings)
        print(f"dates rewritten: {len(dates)}")
    elif args.job == "append":
        rows = append_batches(spark, args.landing, lake)
        dates = merge_batches(spark, lake, settings=settings)
        print(f"bronze rows appended: {rows}; dates merged: {len(dates)}")
    elif args.job == "repair":
        repair_batches(spark, args.landing, lake).where("state_found <> 'complete'").show(truncate=False)
    elif args.job == "merge-feeds":
        if args.reports:
            reports = refine(spark.read.parquet(args.reports), settings)
            merge_statements(spark, lake, report_statements(reports), settings)
        if args.changes:
            changes = keyed_changes(spark.read.parquet(args.changes), settings)
            merge_statements(spark, lake, change_statements(changes), settings)
    elif args.job == "stream":
        log = lake.path("refined_log")
        schema = spark.read.parquet(args.landing).schema
        ingest_landing_to_refined(spark, args.landing, log, lake.checkpoint("refined"), schema, settings)
        dates = merge_new_rows(spark, log, lake)
        refresh_windows(spark, log, lake)
        print(f"dates merged: {len(dates)}")
    elif args.job == "backfill":
        source = refine(with_audit_columns(spark.read.parquet(args.redelivery)), settings)
        dates = backfill_range(spark, lake.silver, source, args.lo, args.hi, lake)
        refresh_gold(spark, lake.silver, lake.gold, dates, lake, settings=settings)


if __name__ == "__main__":
    main()

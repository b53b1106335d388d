"""The command line runs the layer and maintenance jobs end to end."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from farelake.__main__ import main
from farelake.plans.layers import read_gold


def test_cli_jobs(spark, sf0001):
    root = tempfile.mkdtemp(prefix="cli-")
    lake = os.path.join(root, "lake")
    landing = os.path.join(sf0001, "trip_records.parquet")
    main(["raw-to-gold", landing, lake])
    gold = read_gold(spark, os.path.join(lake, "gold"))
    silver_rows = spark.read.parquet(os.path.join(lake, "silver")).count()
    assert gold.agg(F.sum("trip_count")).first()[0] == silver_rows > 0

    main(["rewrite-clustered", lake])
    assert spark.read.parquet(os.path.join(lake, "silver")).count() == silver_rows

    main(["upsert", lake, os.path.join(sf0001, "trip_corrections.parquet")])
    after = spark.read.parquet(os.path.join(lake, "silver"))
    gold = read_gold(spark, os.path.join(lake, "gold"))
    per_day = {r.trip_date: r.n for r in after.groupBy("trip_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {r.trip_date: r.trip_count for r in gold.collect()} == per_day

    main(["backfill", lake, os.path.join(sf0001, "trip_reexport.parquet"), "2025-01-15", "2025-01-20"])
    silver = spark.read.parquet(os.path.join(lake, "silver"))
    assert silver.filter(F.col("trip_date") == F.lit(dt.date(2025, 1, 18))).count() == 0

    landing_dir = os.path.join(root, "landing")
    os.makedirs(landing_dir)
    shutil.copy(landing, landing_dir)
    main(["stream", landing_dir, os.path.join(root, "stream")])
    main(["stream", landing_dir, os.path.join(root, "stream")])
    streamed = read_gold(spark, os.path.join(root, "stream", "gold"))
    assert streamed.agg(F.sum("trip_count")).first()[0] == spark.read.parquet(
        os.path.join(root, "stream", "silver")
    ).count()


def test_cli_keeps_batches_and_feeds(spark, sf0001):
    root = tempfile.mkdtemp(prefix="cli-")
    trips, changes = (os.path.join(sf0001, f"trip_{n}.parquet") for n in ("records", "corrections"))
    lake = os.path.join(root, "lake")
    for job in ("append", "append", "repair"):
        main([job, trips, lake])
    assert spark.read.parquet(f"{lake}/bronze").count() == spark.read.parquet(trips).count()
    main(["delete", lake, changes])
    deleted = spark.read.parquet(f"{lake}/silver").where("_is_deleted").count()
    assert deleted > 0
    main(["merge-feeds", f"{root}/feeds", "--reports", trips, "--changes", changes])
    assert 0 < spark.read.parquet(f"{root}/feeds/silver").where("_is_deleted").count() <= deleted

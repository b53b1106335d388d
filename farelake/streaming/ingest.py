"""Streams from a landing folder into append-only tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.operators.refine import REJECT_REASON, classify, refine, silver_order
from farelake.schema import DERIVED_COLUMNS
from farelake.settings import DEFAULT_SETTINGS, TripSettings
from farelake.sources.tables import CODEC, folder_names

# Partition column of every stream's output: the number of the run that wrote a row.
RUN = "ingest_run"

# A task keeps the files of so many partitions open at once. Without it Spark sorts all rows
# of a task by partition in memory before it writes the first one.
OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "200"}


def micro_batch_id(run_id: str) -> Column:
    """A UUID-shaped id shared by the rows of one micro-batch.

    In a streaming query current_timestamp() is the micro-batch's trigger
    time, so hashing it with a random per-run id gives a value that is equal
    within a micro-batch and differs between micro-batches and runs.
    """
    h = F.sha2(F.concat(F.lit(run_id), F.current_timestamp().cast("string")), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def landing_stream(
    spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int = 64
) -> DataFrame:
    """New Parquet files of a landing folder, oldest first, as bronze rows."""
    raw = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        # By default files over a week older than the newest one are never read.
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
    )
    return raw.select(
        "*",
        F.current_timestamp().alias("ingested_at"),
        F.col("_metadata.file_path").alias("source_file"),
        micro_batch_id(uuid.uuid4().hex).alias("batch_id"),
    )


def next_run(spark: SparkSession, out_dir: str) -> int:
    """One more than the highest run stored in `out_dir`, taken from the names of its folders."""
    runs = (re.fullmatch(rf"{RUN}=(\d+)", name) for name in folder_names(spark, out_dir))
    return 1 + max((int(m[1]) for m in runs if m), default=0)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Settings that hold for a block only."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _run_to_end(df: DataFrame, out_dir: str, checkpoint_dir: str, partition_by: list[str]) -> None:
    numbered = df.withColumn(RUN, F.lit(next_run(df.sparkSession, out_dir)))
    writer = (
        numbered.writeStream.format("parquet")
        .option("path", out_dir)
        .option("compression", CODEC)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with _settings(df.sparkSession, OPEN_FILES):
        query = writer.partitionBy(RUN, *partition_by).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_landing_to_bronze(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    schema: StructType,
) -> None:
    """Append every landing file not yet taken to bronze, then stop.

    Run it again after new files land, or after a failure: the checkpoint
    makes it resume where the last committed micro-batch ended.
    """
    _run_to_end(landing_stream(spark, landing_dir, schema), bronze_dir, checkpoint_dir, [])


def ingest_landing_to_refined(
    spark: SparkSession,
    landing_dir: str,
    refined_dir: str,
    checkpoint_dir: str,
    schema: StructType,
    settings: TripSettings = DEFAULT_SETTINGS,
) -> None:
    """Append the valid rows of every new landing file, refined as silver and
    partitioned by trip_date, to an append-only log, then stop."""
    refined = refine(landing_stream(spark, landing_dir, schema), settings)
    _run_to_end(refined, refined_dir, checkpoint_dir, ["trip_date"])


# Partition column of a log that holds both valid and rejected rows.
OUTCOME = "outcome"
VALID, REJECTED = "valid", "rejected"


def ingest_landing_by_outcome(
    spark: SparkSession,
    landing_dir: str,
    log_dir: str,
    checkpoint_dir: str,
    schema: StructType,
    settings: TripSettings = DEFAULT_SETTINGS,
) -> None:
    """Append every row of new landing files to one log, valid and rejected rows apart, then stop.

    Both parts are written by one stream with one checkpoint and appear with the
    same commit, so no row can be in both, in neither, or there twice.
    """
    rows = classify(landing_stream(spark, landing_dir, schema), settings)
    outcome = F.when(F.col(REJECT_REASON).isNull(), VALID).otherwise(REJECTED)
    rows = rows.select(*silver_order(rows), REJECT_REASON, outcome.alias(OUTCOME))
    _run_to_end(rows, log_dir, checkpoint_dir, [OUTCOME, "trip_date"])


def valid_rows(spark: SparkSession, log_dir: str) -> DataFrame:
    """The refined rows of a log, which may hold rejected ones too."""
    log = spark.read.parquet(log_dir)
    return log.where(F.col(OUTCOME) == VALID).drop(OUTCOME, REJECT_REASON) if OUTCOME in log.columns else log


def quarantined_rows(spark: SparkSession, log_dir: str) -> DataFrame:
    """The rejected rows of a log as delivered, with audit columns, run and the reason."""
    rejected = spark.read.parquet(log_dir).where(F.col(OUTCOME) == REJECTED)
    return rejected.drop(OUTCOME, *DERIVED_COLUMNS).withColumnRenamed(REJECT_REASON, "reason")

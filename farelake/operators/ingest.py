"""Bronze: raw rows unchanged, plus who, when and from where."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_batch_id() -> str:
    """A random UUID naming one load."""
    return str(uuid.uuid4())


def run_clock() -> dt.datetime:
    """The current instant, taken once on the driver for a whole load."""
    return dt.datetime.now(dt.timezone.utc)


def with_audit_columns(
    raw: DataFrame,
    *,
    ingested_at: dt.datetime | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Every raw column unchanged, plus ingested_at, source_file and batch_id.

    `raw` must be a file scan: source_file comes from its hidden `_metadata`
    column, which does not survive a union or an aggregate. The clock and the
    batch id are literals taken once, so every row of the load shares them and
    a later read sees the stored values.
    """
    clock = ingested_at or run_clock()
    batch = batch_id or new_batch_id()
    return raw.select(
        "*",
        F.lit(clock).cast("timestamp").alias("ingested_at"),
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(batch).alias("batch_id"),
    )

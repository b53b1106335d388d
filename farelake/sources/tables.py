"""Table reads and writes on Parquet.

Parquet has no transaction log, so the writes here lean on Spark's own
overwrite modes: a full static overwrite replaces a table, a dynamic
partition overwrite replaces only the dates a DataFrame holds, and an
`INSERT OVERWRITE ... PARTITION (...)` of no rows clears a date. One writer
per table is assumed; a reader may see a partly replaced table while a
partition replace runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

# Hashed keys take most of a stored trip row; of Parquet's codecs zstd halves them.
CODEC = "zstd"

# Timestamps are written as microsecond INT64 so Parquet keeps min/max per
# row group and file; the older INT96 encoding has no usable statistics.
WRITE_OPTIONS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables, stored as `<name>.parquet`."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


# Errors that mean "no data written yet" rather than a broken table.
_EMPTY_LAYER_CONDITIONS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_layer(
    spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """The current contents of a stored layer, in any file format Spark reads.

    An empty partitioned write leaves no file to infer a schema from; then the
    given schema yields an empty DataFrame instead of an error.
    """
    layer = read_layer_if_present(spark, path, fmt)
    if layer is not None:
        return layer
    if schema is None:
        raise FileNotFoundError(f"no table written at {path}")
    return spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, asked of the Hadoop FileSystem that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in `path`; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def read_layer_if_present(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """A stored layer, or None when nothing has been written to `path` yet.

    Any other read error is raised.
    """
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as err:
        condition = err.getCondition() if hasattr(err, "getCondition") else err.getErrorClass()
        if condition in _EMPTY_LAYER_CONDITIONS:
            return None
        raise


def _set_write_conf(spark: SparkSession) -> None:
    for key, value in WRITE_OPTIONS.items():
        spark.conf.set(key, value)


def write_table(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    count_rows: bool = False,
    fmt: str = "parquet",
) -> int | None:
    """Write a table in any file format Spark writes (Parquet by default);
    optionally count its rows during the same job."""
    spark = df.sparkSession
    _set_write_conf(spark)
    obs = None
    if count_rows:
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer = writer.option("compression", CODEC)
    writer.format(fmt).save(path)
    if obs is None:
        return None
    return int(obs.get["rows"])


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions of a stored table that `df` has rows for.

    Partitions `df` has no rows for keep their files. The new files are
    written to a staging folder of Spark's and moved in at commit, so `df` may
    itself read from `path`.
    """
    _set_write_conf(df.sparkSession)
    # Spark deletes the shuffle files of finished steps only when the driver collects its
    # garbage; a merge after another would keep both on disk.
    df.sparkSession.sparkContext._jvm.System.gc()
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", CODEC)
        .partitionBy(partition_col)
        .parquet(path)
    )


def _sql_literal(value: Any) -> str:
    if value is None:
        raise ValueError("a partition value to clear must not be null")
    return f"DATE'{value.isoformat()}'" if hasattr(value, "isoformat") else repr(value)


def clear_partitions(
    spark: SparkSession,
    path: str,
    partition_col: str,
    values: Iterable[Any],
    schema: StructType,
) -> None:
    """Empty the given partitions of a stored, partitioned table.

    Each one is a static `INSERT OVERWRITE ... PARTITION (col = value)` of no
    rows, run against a temporary catalog entry for the table's folder.
    """
    values = list(values)
    if not values:
        return
    _set_write_conf(spark)
    table = f"farelake_{uuid.uuid4().hex}"
    empty = f"{table}_empty"
    data_fields = [f for f in schema.fields if f.name != partition_col]
    spark.createDataFrame([], StructType(data_fields)).createOrReplaceTempView(empty)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    try:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        cols = ", ".join(f"`{f.name}`" for f in data_fields)
        for value in values:
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} "
                f"PARTITION (`{partition_col}` = {_sql_literal(value)}) "
                f"SELECT {cols} FROM {empty}"
            )
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.dropTempView(empty)

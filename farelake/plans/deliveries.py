"""Bronze from deliveries whose columns changed over time.

Files are grouped by the schema in their footers: Spark merges the footers of
all files at once, on the executors, and where types clash the sorted list of
files is halved until each part agrees. Deliveries change their schema seldom
and are named in order, so few groups remain. The groups are then united by
column name, in any case.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DataType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType, StructType,
)

from farelake.operators.ingest import new_batch_id, run_clock, with_audit_columns
from farelake.schema import AUDIT_COLUMNS, RAW_TYPES
from farelake.sources import write_table

Group = tuple[StructType, list[str]]

# From the narrowest to the widest type that holds all values of those before it.
_WIDENING = (ByteType(), ShortType(), IntegerType(), LongType()), (FloatType(), DoubleType())

_CONVERTIBLE = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType, StringType)


def landing_files(spark: SparkSession, landing_path: str) -> list[str]:
    """All Parquet files of a landing folder and the folders in it, by name."""
    files = spark.read.schema("_ int").option("recursiveFileLookup", True).parquet(landing_path).inputFiles()
    return sorted(files)


def schema_groups(spark: SparkSession, files: list[str]) -> list[Group]:
    """The files in groups whose footers agree in every column's type, with the merged schema."""
    try:
        return [(spark.read.option("mergeSchema", True).parquet(*files).schema, files)]
    except (PySparkException, Py4JJavaError) as err:
        if "CANNOT_MERGE_SCHEMAS" not in str(err) or len(files) == 1:
            raise
    half = len(files) // 2
    return schema_groups(spark, files[:half]) + schema_groups(spark, files[half:])


def _wider(a: DataType, b: DataType) -> DataType | None:
    """The type that holds the values of both, or None."""
    if a == b:
        return a
    for ladder in _WIDENING:
        if a in ladder and b in ladder:
            return max(a, b, key=ladder.index)
    return None


def _file_with(spark: SparkSession, files: list[str], column: str) -> str:
    """The first of `files` that has the column."""
    return next(f for f in files if column.lower() in map(str.lower, spark.read.parquet(f).columns))


def united_schema(spark: SparkSession, groups: list[Group]) -> dict[str, tuple[str, DataType]]:
    """Name and type of every delivered column, by its name in lower case.

    Trip columns have the names and types of the trip table; others keep the name
    they came with first and take the widest type. Raises if a type does not
    convert, naming a file and the column.
    """
    out = {name.lower(): (name, kind) for name, kind in RAW_TYPES.items()}
    for schema, files in groups:
        for field in schema:
            name, kind = out.get(field.name.lower(), (field.name, field.dataType))
            if field.name.lower() not in (n.lower() for n in RAW_TYPES):
                wider = _wider(kind, field.dataType)
            else:
                both = isinstance(kind, _CONVERTIBLE) and isinstance(field.dataType, _CONVERTIBLE)
                wider = kind if both or kind == field.dataType else None
            if wider is None:
                found, file = field.dataType.simpleString(), _file_with(spark, files, field.name)
                raise ValueError(f"{file}: column {field.name} of type {found} does not convert to {kind.simpleString()}")
            out[field.name.lower()] = name, wider
    return out


def _converted(column: str, found: DataType, wanted: DataType) -> Column:
    """The column in the wanted type; a value that it cannot hold raises, naming its file."""
    value = F.col(f"`{column}`")
    if found == wanted:
        return value
    new = value.try_cast(wanted)
    message = F.concat(F.col("_metadata.file_path"), F.lit(f": {column} = "), value.cast("string"),
                       F.lit(f" does not convert to {wanted.simpleString()}"))
    return F.when(new.try_cast(found).eqNullSafe(value), new).otherwise(F.raise_error(message).cast(wanted))


def mixed_deliveries(spark: SparkSession, landing_path: str) -> DataFrame:
    """All delivered rows with every column that any file has, and the audit columns.

    A column that a row's file lacks is null. All rows share one batch id and clock.
    """
    groups = schema_groups(spark, landing_files(spark, landing_path))
    wanted = united_schema(spark, groups)
    clock, batch = run_clock(), new_batch_id()
    parts = []
    for schema, files in groups:
        have = {f.name.lower(): f for f in schema}
        columns = [
            (_converted(have[k].name, have[k].dataType, kind) if k in have else F.lit(None).cast(kind)).alias(name)
            for k, (name, kind) in wanted.items()
        ]
        rows = with_audit_columns(spark.read.schema(schema).parquet(*files), ingested_at=clock, batch_id=batch)
        parts.append(rows.select(*columns, *AUDIT_COLUMNS))
    united = parts[0]
    for part in parts[1:]:
        united = united.unionByName(part)
    return united


def ingest_mixed_deliveries(spark: SparkSession, landing_path: str, bronze_path: str) -> int:
    """Land all deliveries in bronze, replacing it; returns the rows written."""
    return write_table(mixed_deliveries(spark, landing_path), bronze_path, count_rows=True) or 0

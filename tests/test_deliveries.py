"""Bronze from files with different columns, names and types.

All trip rows are made up for the test.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farelake.plans.deliveries import landing_files, mixed_deliveries, schema_groups
from farelake.schema import AUDIT_COLUMNS, RAW_COLUMNS, RAW_TYPES
from tests.test_streaming_ingest import FILE1, SCHEMA


@pytest.fixture
def delivery(spark):
    landing = tempfile.mkdtemp()
    base = spark.createDataFrame(FILE1, SCHEMA).withColumn("airport_fee", F.lit(2.5))

    def land(month, change):
        change(base.withColumn("landed_at", F.lit(dt.datetime(2025, month, 1)))).coalesce(1).write.parquet(f"{landing}/2025-{month:02}")

    for month in (1, 2):
        land(month, lambda df: df)
    land(3, lambda df: df.drop("airport_fee").withColumn("PULocationID", F.col("PULocationID").cast("long")).withColumn("seats", F.lit(4)))
    land(4, lambda df: df.withColumnRenamed("airport_fee", "Airport_fee").withColumn("seats", F.lit(1 << 40)))
    return landing, land


def test_no_row_column_or_value_is_lost(spark, delivery):
    landing, _ = delivery
    assert len(schema_groups(spark, landing_files(spark, landing))) == 3
    bronze = mixed_deliveries(spark, landing)
    assert bronze.columns == [*RAW_COLUMNS, "seats", *AUDIT_COLUMNS]
    assert {f.name: f.dataType for f in bronze.schema if f.name in RAW_TYPES} == RAW_TYPES
    rows = bronze.collect()
    assert len(rows) == 4 * len(FILE1) and len({r.batch_id for r in rows}) == 1
    found = {(r.landed_at.month, r.airport_fee, r.seats) for r in rows}
    assert found == {(1, 2.5, None), (2, 2.5, None), (3, None, 4), (4, 2.5, 1 << 40)}
    assert {r.PULocationID for r in rows if r.landed_at.month == 3} == {7, 8}
    assert all(f"2025-{r.landed_at.month:02}" in r.source_file for r in rows)


def test_a_type_that_does_not_convert_names_file_and_column(spark, delivery):
    landing, land = delivery
    land(5, lambda df: df.withColumn("tips", F.array("tips")))
    with pytest.raises(ValueError, match="2025-05.*tips"):
        mixed_deliveries(spark, landing)


def test_a_value_that_does_not_fit_names_file_and_column(spark, delivery):
    landing, land = delivery
    land(5, lambda df: df.withColumn("DOLocationID", F.lit(1 << 40)))
    with pytest.raises(PySparkException, match="2025-05.*DOLocationID"):
        mixed_deliveries(spark, landing).collect()

"""Deliveries compared with those of the week before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import utc_date


def delivery_drift(reports: DataFrame, columns: Sequence[str], days: int = 7) -> DataFrame:
    """How each number column of a landing date differs from the `days` before.

    Gives the shares of missing values (null or NaN) and the largest difference
    between the two cumulative distributions. Everything comes from counts of
    equal values per date, so rows are counted once and only counts are
    compared. Reports without a landing time are left out.
    """
    values = F.inline(
        F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.nanvl(F.col(c), F.lit(None)).alias("value")) for c in columns]
        )
    )
    landed = reports.where("landed_at is not null").withColumn("landed_on", utc_date("landed_at"))
    counts = landed.select("landed_on", values).groupBy("landed_on", "column_name", "value").agg(
        F.count("*").alias("n")
    )
    # A date's counts are its own, and part of the baseline of the dates after it.
    later = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("later")
    group = ["landing_date", "column_name"]
    compared = counts.select("*", later).groupBy(
        F.date_add("landed_on", F.col("later")).alias("landing_date"), "column_name", "value"
    ).agg(
        F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).alias("own"),
        F.sum(F.when(F.col("later") > 0, F.col("n")).otherwise(0)).alias("base"),
    )
    whole = Window.partitionBy(*group)

    def share_up_to(side: str):
        present = F.when(F.col("value").isNotNull(), F.col(side)).otherwise(0)
        return F.try_divide(F.sum(present).over(whole.orderBy("value")), F.sum(present).over(whole))

    def missing(side: str):
        return F.try_divide(F.sum(F.when(F.col("value").isNull(), F.col(side)).otherwise(0)), F.sum(side))

    gaps = compared.withColumn("gap", F.abs(share_up_to("own") - share_up_to("base")))
    return gaps.groupBy(*group).agg(
        F.sum("own").alias("rows_landed"),
        missing("own").alias("missing_share"),
        F.sum("base").alias("baseline_rows"),
        missing("base").alias("baseline_missing_share"),
        F.max("gap").alias("distribution_gap"),
    ).where("rows_landed > 0")

"""Analytical reports over silver rows.

Reports that need zone attributes aggregate first, to at most one row per
(date, zone) or (zone, zone), and join the zone dimension afterwards, so the
join never sees the trip table and its size does not grow with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import local_wallclock, normalised_code, utc_date, utc_hour_start
from farelake.operators.kpis import kpi_columns, kpis_by, with_revenue
from farelake.operators.quantiles import exact_percentiles
from farelake.schema import TRIP_COLUMNS
from farelake.settings import DEFAULT_SETTINGS, TripSettings


def _partial_sums(df: DataFrame, by: list[str]) -> DataFrame:
    """Count, revenue and duration sums per group: mergeable partial KPIs."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("revenue").alias("_rev"),
        F.sum("duration_s").alias("_dur"),
    )


def _merge_sums(by: list[str | Column]) -> list[Column]:
    return [
        F.sum("_n").alias("trip_count"),
        F.sum("_rev").alias("total_revenue"),
        (F.sum("_dur") / F.sum("_n")).alias("avg_duration_s"),
    ]


def _zone_attr(zones: DataFrame, attr: str, alias: str, key: str = "zone_id") -> DataFrame:
    return zones.select(F.col("zone_id").alias(key), F.col(attr).alias(alias))


def kpis_by_pickup_zone(silver: DataFrame, zones: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily KPIs per pickup zone, named from the zone dimension."""
    daily = kpis_by(silver, ["trip_date", "PULocationID"], settings)
    names = _zone_attr(zones, "zone_name", "zone_name", "PULocationID")
    return daily.join(names, "PULocationID", "left").select(
        "trip_date", "PULocationID", "zone_name", "trip_count", "total_revenue", "avg_duration_s"
    )


def kpis_by_borough(silver: DataFrame, zones: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily KPIs per pickup borough; unmatched or null zones form a null borough."""
    per_zone = _partial_sums(with_revenue(silver, settings), ["trip_date", "PULocationID"])
    borough = _zone_attr(zones, "borough", "borough", "PULocationID")
    return (
        per_zone.join(borough, "PULocationID", "left")
        .groupBy("trip_date", "borough")
        .agg(*_merge_sums(["trip_date", "borough"]))
    )


def weekday_hour_profile(silver: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Demand by weekday (1 = Monday) and hour of pickup, with distinct days."""
    local = local_wallclock("pickup_ts", settings.time_zone)
    return (
        with_revenue(silver, settings)
        .withColumns({"weekday": (F.weekday(local) + 1).cast("int"), "hour": F.hour(local).cast("int")})
        .groupBy("weekday", "hour")
        .agg(*kpi_columns(), F.count_distinct("trip_date").alias("days"))
    )


def monthly_rollup(silver: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """KPIs per day, per month and for the whole period, as a rollup."""
    per_day = _partial_sums(with_revenue(silver, settings), ["trip_date"]).withColumn(
        "trip_month", F.trunc("trip_date", "month")
    )
    rolled = per_day.rollup("trip_month", "trip_date").agg(
        *_merge_sums([]), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "day").when(F.col("_gid") == 1, "month").otherwise("all")
    return rolled.select(
        level.alias("level"), "trip_month", "trip_date", "trip_count", "total_revenue", "avg_duration_s"
    )


def license_borough_day_cube(
    silver: DataFrame, zones: DataFrame, settings: TripSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """All 8 subtotals over licence, pickup borough and date.

    The cube runs on per-(licence, zone, date) partial sums, so its 8-fold
    expansion applies to a table bounded by licences x zones x dates.
    """
    partial = _partial_sums(
        with_revenue(silver, settings), ["hvfhs_license_num", "PULocationID", "trip_date"]
    )
    with_borough = partial.join(_zone_attr(zones, "borough", "borough", "PULocationID"), "PULocationID", "left")
    return with_borough.cube("hvfhs_license_num", "borough", "trip_date").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("_n").alias("trip_count"),
        F.sum("_rev").alias("total_revenue"),
    ).select("grouping_id", "hvfhs_license_num", "borough", "trip_date", "trip_count", "total_revenue")


def revenue_components(silver: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per day, the sum of each money part (nulls as 0) and of revenue."""
    parts = [
        F.sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"{c}_total")
        for c in settings.money_columns
    ]
    return with_revenue(silver, settings).groupBy("trip_date").agg(
        *parts, F.sum("revenue").alias("total_revenue")
    )


def top_pickup_zones(silver: DataFrame, k: int = 10, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The k busiest pickup zones of each day (ties by zone id)."""
    per_zone = kpis_by(silver.filter(F.col("PULocationID").isNotNull()), ["trip_date", "PULocationID"], settings)
    order = Window.partitionBy("trip_date").orderBy(F.desc("trip_count"), F.asc("PULocationID"))
    return (
        per_zone.withColumn("zone_rank", F.row_number().over(order).cast("int"))
        .filter(F.col("zone_rank") <= k)
        .select("trip_date", "zone_rank", "PULocationID", "trip_count", "total_revenue")
    )


def od_flows(silver: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Trips between each pickup and dropoff zone over the whole period."""
    return with_revenue(silver, settings).groupBy("PULocationID", "DOLocationID").agg(
        *kpi_columns(), F.avg("trip_miles").alias("avg_trip_miles")
    )


def _date_spine(lo: Column, hi: Column, source: DataFrame) -> DataFrame:
    """One row per calendar date from lo to hi, both computed from `source`."""
    return source.agg(lo.alias("_lo"), hi.alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi")).alias("trip_date")
    )


def gap_filled_daily(
    silver: DataFrame,
    lo: dt.date | None = None,
    hi: dt.date | None = None,
    settings: TripSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Daily KPIs with a row for every calendar date from lo to hi."""
    daily = kpis_by(silver, ["trip_date"], settings)
    lo_c = F.lit(lo) if lo is not None else F.min("trip_date")
    hi_c = F.lit(hi) if hi is not None else F.max("trip_date")
    spine = _date_spine(lo_c, hi_c, silver.select("trip_date"))
    return spine.join(daily, "trip_date", "left").select(
        "trip_date",
        F.coalesce("trip_count", F.lit(0)).cast("bigint").alias("trip_count"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        "avg_duration_s",
    )


def hourly(silver: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """KPIs per UTC pickup hour."""
    return kpis_by(silver.withColumn("hour_start", utc_hour_start("pickup_ts")), ["hour_start", "trip_date"], settings)


def rolling_7day(silver: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Trailing seven-day trips, revenue and mean duration for each date.

    Each day's partial sums are copied to the seven dates whose window holds
    it and summed there: an expand-and-aggregate that stays distributed,
    unlike a window over all dates in one partition.
    """
    per_day = _partial_sums(with_revenue(silver, settings), ["trip_date"])
    bounds = silver.agg(F.min("trip_date").alias("_lo"), F.max("trip_date").alias("_hi"))
    spread = per_day.select(
        F.explode(F.sequence("trip_date", F.date_add("trip_date", 6))).alias("trip_date"),
        "_n",
        "_rev",
        "_dur",
    )
    windowed = spread.groupBy("trip_date").agg(
        F.sum("_n").alias("_n"), F.sum("_rev").alias("_rev"), F.sum("_dur").alias("_dur")
    )
    spine = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("trip_date"), "_lo")
    return spine.join(windowed, "trip_date", "left").select(
        "trip_date",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("trips_7d"),
        F.coalesce("_rev", F.lit(0.0)).alias("revenue_7d"),
        (F.col("_dur") / F.col("_n")).alias("avg_duration_7d"),
        F.least(F.lit(7), F.datediff("trip_date", "_lo") + 1).cast("int").alias("days_in_window"),
    )


def day_over_day(gold: DataFrame) -> DataFrame:
    """Each gold day against the previous calendar day's gold row."""
    prev = gold.select(
        F.date_add("trip_date", 1).alias("trip_date"),
        F.col("trip_count").alias("prev_trip_count"),
        F.col("total_revenue").alias("prev_total_revenue"),
    )
    return gold.join(prev, "trip_date", "left").select(
        "trip_date",
        "trip_count",
        "total_revenue",
        "prev_trip_count",
        "prev_total_revenue",
        (F.col("trip_count") - F.col("prev_trip_count")).alias("trip_change"),
        (F.col("total_revenue") - F.col("prev_total_revenue")).alias("revenue_change"),
    )


def zone_rank_in_borough(silver: DataFrame, zones: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Pickup zones ranked by trips within their borough, with their share."""
    per_zone = kpis_by(silver.filter(F.col("PULocationID").isNotNull()), ["PULocationID"], settings)
    joined = per_zone.join(_zone_attr(zones, "borough", "borough", "PULocationID"), "PULocationID", "left")
    in_borough = Window.partitionBy("borough")
    return joined.select(
        "PULocationID",
        "borough",
        "trip_count",
        "total_revenue",
        F.rank().over(in_borough.orderBy(F.desc("trip_count"))).cast("int").alias("zone_rank"),
        (F.col("trip_count") / F.sum("trip_count").over(in_borough)).alias("borough_share"),
    )


def license_market_share(silver: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each licensee's share of the day's trips and revenue."""
    per_lic = kpis_by(silver, ["trip_date", "hvfhs_license_num"], settings)
    day = Window.partitionBy("trip_date")
    day_rev = F.sum("total_revenue").over(day)
    return per_lic.select(
        "trip_date",
        "hvfhs_license_num",
        "trip_count",
        "total_revenue",
        (F.col("trip_count") / F.sum("trip_count").over(day)).alias("trip_share"),
        F.when(day_rev != 0, F.col("total_revenue") / day_rev).alias("revenue_share"),
    )


def airport_share(silver: DataFrame, zones: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily share of trips starting or ending at an airport, and airport fees.

    Trips are first summed per (date, pickup, dropoff) pair; the airport flag
    is then attached to that bounded table.
    """
    per_pair = silver.groupBy("trip_date", "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.coalesce(F.col("airport_fee").cast("double"), F.lit(0.0))).alias("_fee"),
    )
    airports = zones.filter(F.col("service_zone") == "Airport").select("zone_id").distinct()
    pu = airports.select(F.col("zone_id").alias("PULocationID"), F.lit(True).alias("_pu"))
    do = airports.select(F.col("zone_id").alias("DOLocationID"), F.lit(True).alias("_do"))
    flagged = per_pair.join(pu, "PULocationID", "left").join(do, "DOLocationID", "left")
    is_airport = F.coalesce(F.col("_pu"), F.lit(False)) | F.coalesce(F.col("_do"), F.lit(False))
    return flagged.groupBy("trip_date").agg(
        F.sum("_n").alias("trip_count"),
        F.sum(F.when(is_airport, F.col("_n")).otherwise(0)).alias("airport_trips"),
        F.sum("_fee").alias("airport_fee_total"),
    ).select(
        "trip_date",
        "trip_count",
        "airport_trips",
        (F.col("airport_trips") / F.col("trip_count")).alias("airport_share"),
        "airport_fee_total",
    )


def shared_ride_share(silver: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily share of shared-ride requests and average revenue, shared vs solo."""
    shared = F.coalesce(F.col("shared_request_flag") == "Y", F.lit(False))
    return (
        with_revenue(silver, settings)
        .groupBy("trip_date")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.count_if(shared).alias("shared_trips"),
            F.avg(F.when(shared, F.col("revenue"))).alias("avg_revenue_shared"),
            F.avg(F.when(~shared, F.col("revenue"))).alias("avg_revenue_solo"),
        )
        .select(
            "trip_date",
            "trip_count",
            "shared_trips",
            (F.col("shared_trips") / F.col("trip_count")).alias("shared_share"),
            "avg_revenue_shared",
            "avg_revenue_solo",
        )
    )


def fare_per_mile(silver: DataFrame) -> DataFrame:
    """Average base fare per mile of trips starting in each pickup zone."""
    counted = silver.filter(
        F.col("PULocationID").isNotNull()
        & F.col("base_passenger_fare").isNotNull()
        & F.col("trip_miles").isNotNull()
        & (F.col("trip_miles") > 0)
    )
    return counted.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("base_passenger_fare").alias("fare_total"),
        F.sum("trip_miles").alias("miles_total"),
    ).withColumn("fare_per_mile", F.col("fare_total") / F.col("miles_total"))


def duration_percentiles(silver: DataFrame) -> DataFrame:
    """Exact continuous median and 90th percentile of duration per day."""
    pct = exact_percentiles(silver, ["trip_date"], "duration_s", [0.5, 0.9], ["p50_duration_s", "p90_duration_s"])
    return pct.select("trip_date", F.col("n").alias("trip_count"), "p50_duration_s", "p90_duration_s")


def duration_quantiles_approx(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 duration per day (rank error about 1/accuracy)."""
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return silver.groupBy("trip_date").agg(F.count(F.lit(1)).alias("trip_count"), q.alias("_q")).select(
        "trip_date",
        "trip_count",
        F.col("_q")[0].cast("bigint").alias("p50_duration_s"),
        F.col("_q")[1].cast("bigint").alias("p90_duration_s"),
        F.col("_q")[2].cast("bigint").alias("p99_duration_s"),
    )


def distinct_keys_approx(silver: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Row count and approximate distinct trip keys per day and licensee.

    A DataSketches HLL sketch per group: mergeable, so it is combined
    map-side; small groups are counted from their coupon list almost exactly,
    and large ones with about 1.04 / sqrt(2^lg_config_k) relative error.
    """
    return silver.groupBy("trip_date", "hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("trip_key", lg_config_k)).cast("bigint").alias("approx_distinct_keys"),
    )


def base_volume(silver: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Trips, licensees and revenue per dispatching base, codes normalised."""
    return (
        with_revenue(silver, settings)
        .withColumn("base", normalised_code("dispatching_base_num"))
        .groupBy("base")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.count_distinct("hvfhs_license_num").alias("licences"),
            F.sum("revenue").alias("total_revenue"),
            F.min("trip_date").alias("first_trip_date"),
            F.max("trip_date").alias("last_trip_date"),
        )
    )


def mile_bin() -> Column:
    """floor(miles) below 50, 50 from 50 up, null for null or negative miles."""
    miles = F.col("trip_miles")
    return (
        F.when(miles.isNull() | (miles < 0) | F.isnan(miles), F.lit(None))
        .when(miles >= 50, F.lit(50))
        .otherwise(F.floor(miles))
        .cast("int")
    )


def distance_histogram(silver: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Trips, mean duration and mean revenue per distance band."""
    return with_revenue(silver, settings).groupBy(mile_bin().alias("mile_bin")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("duration_s").alias("avg_duration_s"),
        F.avg("revenue").alias("avg_revenue"),
    )


def revenue_fact(silver: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Trip-level rows with their computed revenue."""
    return with_revenue(silver, settings).select(
        "trip_key", "trip_date", "pickup_ts", "hvfhs_license_num", "PULocationID",
        "DOLocationID", "duration_s", "trip_miles", "revenue",
    )


def fare_outliers(silver: DataFrame, settings: TripSettings = DEFAULT_SETTINGS, k: float = 3.0) -> DataFrame:
    """Trips whose revenue per mile lies beyond k IQRs from their zone's quartiles."""
    counted = with_revenue(silver, settings).filter(
        F.col("PULocationID").isNotNull() & F.col("trip_miles").isNotNull() & (F.col("trip_miles") > 0)
    ).withColumn("rpm", F.col("revenue") / F.col("trip_miles"))
    quartiles = exact_percentiles(counted, ["PULocationID"], "rpm", [0.25, 0.75], ["zone_q1", "zone_q3"])
    iqr = F.col("zone_q3") - F.col("zone_q1")
    return (
        counted.join(quartiles.drop("n"), "PULocationID")
        .filter((F.col("rpm") < F.col("zone_q1") - k * iqr) | (F.col("rpm") > F.col("zone_q3") + k * iqr))
        .select("trip_key", "trip_date", "PULocationID", "rpm", "zone_q1", "zone_q3")
    )


def implausible_trips(silver: DataFrame, max_duration_s: int = 21600, max_mph: float = 80.0) -> DataFrame:
    """Trips too long in time, or faster than max_mph, for review."""
    speed = F.col("trip_miles") * 3600 / F.col("duration_s")
    reason = F.when(F.col("duration_s") > max_duration_s, "too_long").when(speed > max_mph, "too_fast")
    return (
        silver.withColumns({"speed_mph": speed, "reason": reason})
        .filter(F.col("reason").isNotNull())
        .select("trip_key", "trip_date", "duration_s", "trip_miles", "speed_mph", "reason")
    )


def landing_lag(silver: DataFrame) -> DataFrame:
    """How many days after the trip its report landed, per pickup day."""
    lag_days = F.datediff(utc_date("landed_at"), F.col("trip_date"))
    lag_hours = (F.unix_micros("landed_at") - F.unix_micros("dropoff_ts")) / 3_600_000_000
    return silver.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(lag_days >= 2).alias("late_rows"),
        F.max(lag_days).cast("int").alias("max_lag_days"),
        F.avg(lag_hours).alias("avg_lag_hours"),
    )


def zone_enriched(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Silver rows with pickup and dropoff zone names and boroughs."""
    pu = zones.select(
        F.col("zone_id").alias("PULocationID"),
        F.col("borough").alias("pu_borough"),
        F.col("zone_name").alias("pu_zone_name"),
    )
    do = zones.select(
        F.col("zone_id").alias("DOLocationID"),
        F.col("borough").alias("do_borough"),
        F.col("zone_name").alias("do_zone_name"),
    )
    cols = silver.columns
    return silver.join(pu, "PULocationID", "left").join(do, "DOLocationID", "left").select(
        *cols, "pu_borough", "pu_zone_name", "do_borough", "do_zone_name"
    )


def cross_borough(silver: DataFrame, zones: DataFrame, settings: TripSettings = DEFAULT_SETTINGS) -> DataFrame:
    """KPIs between pickup and dropoff boroughs, from per-zone-pair partial sums."""
    pairs = _partial_sums(with_revenue(silver, settings), ["PULocationID", "DOLocationID"])
    pu = _zone_attr(zones, "borough", "pu_borough", "PULocationID")
    do = _zone_attr(zones, "borough", "do_borough", "DOLocationID")
    return (
        pairs.join(pu, "PULocationID", "left")
        .join(do, "DOLocationID", "left")
        .groupBy("pu_borough", "do_borough")
        .agg(*_merge_sums([]))
    )



def contents_per_key(silver: DataFrame) -> DataFrame:
    """Per (trip_date, trip_key): silver rows and distinct trip contents.

    Content is the 14 trip columns, null equal to null. Rows are grouped by
    content first (the key is a function of the content), then by key, so
    each step is a partial aggregation.
    """
    per_content = silver.groupBy("trip_date", "trip_key", *TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return per_content.groupBy("trip_date", "trip_key").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("contents")
    )


def duplicate_rows(silver: DataFrame) -> DataFrame:
    """Per day: silver rows, distinct trip contents, repeated rows, distinct keys."""
    return (
        contents_per_key(silver)
        .groupBy("trip_date")
        .agg(
            F.sum("rows").alias("silver_rows"),
            F.sum("contents").alias("distinct_trips"),
            F.count(F.lit(1)).alias("distinct_keys"),
        )
        .select(
            "trip_date",
            "silver_rows",
            "distinct_trips",
            (F.col("silver_rows") - F.col("distinct_trips")).alias("repeated_rows"),
            "distinct_keys",
        )
    )


def key_collisions(silver: DataFrame) -> DataFrame:
    """Trip keys shared by at least two different trip contents."""
    return contents_per_key(silver).filter(F.col("contents") >= 2).select(
        "trip_key", "trip_date", "rows", "contents"
    )

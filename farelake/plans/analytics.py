"""Analytical queries over the silver rows of a folder of trip tables.

Each query refines trip_records in flight (the same rules as the silver
job) and aggregates; Catalyst prunes the columns a report does not need.
The `*_SQL` constants state each result in DuckDB SQL over the raw tables;
the tests compare the Spark queries with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import reports
from farelake.operators.kpis import daily_kpis, kpis_by
from farelake.plans import inputs
from farelake.plans.inputs import SILVER_ROWS_SQL

_WITH = "WITH " + SILVER_ROWS_SQL
_KPIS = "count(*) AS trip_count, sum(revenue) AS total_revenue, avg(duration_s) AS avg_duration_s"


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.refined_trips(spark, tables_dir)


DAILY_KPIS_BY_LICENSE_SQL = f"{_WITH} SELECT trip_date, hvfhs_license_num, {_KPIS} FROM silver GROUP BY ALL"


def daily_kpis_by_license(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips, revenue and mean duration per licensee."""
    return kpis_by(_silver(spark, tables_dir), ["trip_date", "hvfhs_license_num"])


DAILY_KPIS_BY_PICKUP_ZONE_SQL = f"""{_WITH}
SELECT trip_date, PULocationID, any_value(z.zone_name) AS zone_name, {_KPIS}
FROM silver LEFT JOIN zones z ON z.zone_id = silver.PULocationID GROUP BY trip_date, PULocationID"""


def daily_kpis_by_pickup_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs per pickup zone with the zone name."""
    return reports.kpis_by_pickup_zone(_silver(spark, tables_dir), inputs.zones(spark, tables_dir))


DAILY_KPIS_BY_BOROUGH_SQL = f"""{_WITH}
SELECT trip_date, z.borough, {_KPIS}
FROM silver LEFT JOIN zones z ON z.zone_id = silver.PULocationID GROUP BY ALL"""


def daily_kpis_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs per pickup borough."""
    return reports.kpis_by_borough(_silver(spark, tables_dir), inputs.zones(spark, tables_dir))


WEEKDAY_HOUR_PROFILE_SQL = f"""{_WITH}
SELECT CAST(isodow(pickup_ts) AS INT) AS weekday, CAST(hour(pickup_ts) AS INT) AS hour, {_KPIS},
       count(DISTINCT trip_date) AS days
FROM silver GROUP BY ALL"""


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand profile by weekday and hour of pickup."""
    return reports.weekday_hour_profile(_silver(spark, tables_dir))


MONTHLY_KPI_ROLLUP_SQL = f"""{_WITH}
SELECT CASE grouping(trip_month, trip_date) WHEN 0 THEN 'day' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       trip_month, trip_date, {_KPIS}
FROM (SELECT *, CAST(date_trunc('month', trip_date) AS DATE) AS trip_month FROM silver)
GROUP BY ROLLUP (trip_month, trip_date)"""


def monthly_kpi_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs rolled up from day to month to the whole period."""
    return reports.monthly_rollup(_silver(spark, tables_dir))


LICENSE_BOROUGH_DAY_CUBE_SQL = f"""{_WITH}
SELECT CAST(grouping(hvfhs_license_num, borough, trip_date) AS INT) AS grouping_id,
       hvfhs_license_num, borough, trip_date, count(*) AS trip_count, sum(revenue) AS total_revenue
FROM (SELECT silver.*, z.borough FROM silver LEFT JOIN zones z ON z.zone_id = silver.PULocationID)
GROUP BY CUBE (hvfhs_license_num, borough, trip_date)"""


def license_borough_day_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All subtotals of trips and revenue over licensee, borough and date."""
    return reports.license_borough_day_cube(_silver(spark, tables_dir), inputs.zones(spark, tables_dir))


REVENUE_COMPONENT_TOTALS_SQL = f"""{_WITH}
SELECT trip_date,
  sum(coalesce(base_passenger_fare, 0)) AS base_passenger_fare_total,
  sum(coalesce(tolls, 0)) AS tolls_total, sum(coalesce(tips, 0)) AS tips_total,
  sum(coalesce(sales_tax, 0)) AS sales_tax_total,
  sum(coalesce(congestion_surcharge, 0)) AS congestion_surcharge_total,
  sum(coalesce(airport_fee, 0)) AS airport_fee_total, sum(revenue) AS total_revenue
FROM silver GROUP BY trip_date"""


def revenue_component_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's revenue split into its six money parts."""
    return reports.revenue_components(_silver(spark, tables_dir))


TOP_PICKUP_ZONES_PER_DAY_SQL = f"""{_WITH}
SELECT * FROM (
  SELECT trip_date, CAST(row_number() OVER (PARTITION BY trip_date ORDER BY count(*) DESC, PULocationID) AS INT) AS zone_rank,
         PULocationID, count(*) AS trip_count, sum(revenue) AS total_revenue
  FROM silver WHERE PULocationID IS NOT NULL GROUP BY trip_date, PULocationID)
WHERE zone_rank <= 10"""


def top_pickup_zones_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest pickup zones of each day."""
    return reports.top_pickup_zones(_silver(spark, tables_dir))


OD_FLOW_MATRIX_SQL = f"""{_WITH}
SELECT PULocationID, DOLocationID, {_KPIS}, avg(trip_miles) AS avg_trip_miles FROM silver GROUP BY ALL"""


def od_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between each pickup and dropoff zone."""
    return reports.od_flows(_silver(spark, tables_dir))


GAP_FILLED_DAILY_SERIES_SQL = f"""{_WITH},
daily AS (SELECT trip_date, {_KPIS} FROM silver GROUP BY trip_date),
spine AS (SELECT CAST(unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY)) AS DATE) AS trip_date FROM silver)
SELECT s.trip_date, coalesce(d.trip_count, 0) AS trip_count, coalesce(d.total_revenue, 0) AS total_revenue, d.avg_duration_s
FROM spine s LEFT JOIN daily d USING (trip_date)"""


def gap_filled_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs with a row for every calendar day of the period."""
    return reports.gap_filled_daily(_silver(spark, tables_dir))


HOURLY_KPIS_SQL = f"""{_WITH}
SELECT date_trunc('hour', pickup_ts) AS hour_start, trip_date, {_KPIS} FROM silver GROUP BY ALL"""


def hourly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs per pickup hour of each day."""
    return reports.hourly(_silver(spark, tables_dir))


ROLLING_7DAY_KPIS_SQL = f"""{_WITH},
spine AS (SELECT CAST(unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY)) AS DATE) AS d,
                 min(trip_date) AS lo FROM silver)
SELECT s.d AS trip_date, count(x.trip_date) AS trips_7d, coalesce(sum(x.revenue), 0) AS revenue_7d,
       avg(x.duration_s) AS avg_duration_7d, CAST(least(7, s.d - any_value(s.lo) + 1) AS INT) AS days_in_window
FROM spine s LEFT JOIN silver x ON x.trip_date BETWEEN s.d - 6 AND s.d
GROUP BY s.d"""


def rolling_7day_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day trips, revenue and mean duration per day."""
    return reports.rolling_7day(_silver(spark, tables_dir))


DAY_OVER_DAY_CHANGE_SQL = f"""{_WITH},
g AS (SELECT trip_date, count(*) AS trip_count, sum(revenue) AS total_revenue FROM silver GROUP BY trip_date)
SELECT g.trip_date, g.trip_count, g.total_revenue, p.trip_count AS prev_trip_count,
       p.total_revenue AS prev_total_revenue, g.trip_count - p.trip_count AS trip_change,
       g.total_revenue - p.total_revenue AS revenue_change
FROM g LEFT JOIN g p ON p.trip_date = g.trip_date - 1"""


def day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's trips and revenue against the previous calendar day."""
    return reports.day_over_day(daily_kpis(_silver(spark, tables_dir)))


ZONE_RANK_WITHIN_BOROUGH_SQL = f"""{_WITH},
z AS (SELECT PULocationID, any_value(zn.borough) AS borough, count(*) AS trip_count, sum(revenue) AS total_revenue
      FROM silver LEFT JOIN zones zn ON zn.zone_id = silver.PULocationID
      WHERE PULocationID IS NOT NULL GROUP BY PULocationID)
SELECT PULocationID, borough, trip_count, total_revenue,
       CAST(rank() OVER (PARTITION BY borough ORDER BY trip_count DESC) AS INT) AS zone_rank,
       trip_count / sum(trip_count) OVER (PARTITION BY borough) AS borough_share
FROM z"""


def zone_rank_within_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zones ranked by trips within their borough."""
    return reports.zone_rank_in_borough(_silver(spark, tables_dir), inputs.zones(spark, tables_dir))


LICENSE_MARKET_SHARE_DAILY_SQL = f"""{_WITH},
l AS (SELECT trip_date, hvfhs_license_num, count(*) AS trip_count, sum(revenue) AS total_revenue FROM silver GROUP BY ALL)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY trip_date) AS trip_share,
       CASE WHEN sum(total_revenue) OVER (PARTITION BY trip_date) <> 0
            THEN total_revenue / sum(total_revenue) OVER (PARTITION BY trip_date) END AS revenue_share
FROM l"""


def license_market_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each licensee's share of the day's trips and revenue."""
    return reports.license_market_share(_silver(spark, tables_dir))


AIRPORT_TRIP_SHARE_SQL = f"""{_WITH},
a AS (SELECT DISTINCT zone_id FROM zones WHERE service_zone = 'Airport')
SELECT trip_date, count(*) AS trip_count,
  count(*) FILTER (WHERE PULocationID IN (SELECT zone_id FROM a) OR DOLocationID IN (SELECT zone_id FROM a)) AS airport_trips,
  airport_trips / count(*) AS airport_share,
  sum(coalesce(airport_fee, 0)) AS airport_fee_total
FROM silver GROUP BY trip_date"""


def airport_trip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of airport trips and airport fees collected."""
    return reports.airport_share(_silver(spark, tables_dir), inputs.zones(spark, tables_dir))


SHARED_RIDE_SHARE_SQL = f"""{_WITH}
SELECT trip_date, count(*) AS trip_count,
  count(*) FILTER (WHERE shared_request_flag = 'Y') AS shared_trips,
  shared_trips / count(*) AS shared_share,
  avg(revenue) FILTER (WHERE shared_request_flag = 'Y') AS avg_revenue_shared,
  avg(revenue) FILTER (WHERE shared_request_flag IS DISTINCT FROM 'Y') AS avg_revenue_solo
FROM silver GROUP BY trip_date"""


def shared_ride_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of shared rides and their average revenue against solo trips."""
    return reports.shared_ride_share(_silver(spark, tables_dir))


FARE_PER_MILE_BY_ZONE_SQL = f"""{_WITH}
SELECT PULocationID, count(*) AS trips, sum(base_passenger_fare) AS fare_total, sum(trip_miles) AS miles_total,
       sum(base_passenger_fare) / sum(trip_miles) AS fare_per_mile
FROM silver WHERE PULocationID IS NOT NULL AND base_passenger_fare IS NOT NULL AND trip_miles > 0
GROUP BY PULocationID"""


def fare_per_mile_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average fare per mile per pickup zone."""
    return reports.fare_per_mile(_silver(spark, tables_dir))


DURATION_PERCENTILES_EXACT_SQL = f"""{_WITH}
SELECT trip_date, count(*) AS trip_count,
  quantile_cont(duration_s, 0.5) AS p50_duration_s, quantile_cont(duration_s, 0.9) AS p90_duration_s
FROM silver GROUP BY trip_date"""


def duration_percentiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of duration per day."""
    return reports.duration_percentiles(_silver(spark, tables_dir))


def duration_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 duration per day within 1% rank error."""
    return reports.duration_quantiles_approx(_silver(spark, tables_dir))


def distinct_trip_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct trip keys per day and licensee, well within 5%."""
    return reports.distinct_keys_approx(_silver(spark, tables_dir))


BASE_VOLUME_NORMALISED_SQL = f"""{_WITH}
SELECT upper(trim(dispatching_base_num, ' ')) AS base, count(*) AS trip_count,
  count(DISTINCT hvfhs_license_num) AS licences, sum(revenue) AS total_revenue,
  min(trip_date) AS first_trip_date, max(trip_date) AS last_trip_date
FROM silver GROUP BY 1"""


def base_volume_normalised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, licensees and revenue per normalised dispatching base."""
    return reports.base_volume(_silver(spark, tables_dir))


TRIP_DISTANCE_HISTOGRAM_SQL = f"""{_WITH}
SELECT CAST(CASE WHEN trip_miles IS NULL OR trip_miles < 0 THEN NULL WHEN trip_miles >= 50 THEN 50
            ELSE floor(trip_miles) END AS INT) AS mile_bin,
  count(*) AS trip_count, avg(duration_s) AS avg_duration_s, avg(revenue) AS avg_revenue
FROM silver GROUP BY 1"""


def trip_distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per distance band with mean duration and revenue."""
    return reports.distance_histogram(_silver(spark, tables_dir))


TRIP_REVENUE_FACT_SQL = f"""{_WITH}
SELECT trip_key, trip_date, pickup_ts, hvfhs_license_num, PULocationID, DOLocationID, duration_s, trip_miles, revenue
FROM silver"""


def trip_revenue_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip-level fact rows with computed revenue."""
    return reports.revenue_fact(_silver(spark, tables_dir))


FARE_OUTLIER_FLAGS_SQL = f"""{_WITH},
c AS (SELECT *, revenue / trip_miles AS rpm FROM silver WHERE PULocationID IS NOT NULL AND trip_miles > 0),
q AS (SELECT PULocationID, quantile_cont(rpm, 0.25) AS zone_q1, quantile_cont(rpm, 0.75) AS zone_q3 FROM c GROUP BY 1)
SELECT trip_key, trip_date, PULocationID, rpm, zone_q1, zone_q3 FROM c JOIN q USING (PULocationID)
WHERE rpm < zone_q1 - 3 * (zone_q3 - zone_q1) OR rpm > zone_q3 + 3 * (zone_q3 - zone_q1)"""


def fare_outlier_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with extreme revenue per mile for their pickup zone."""
    return reports.fare_outliers(_silver(spark, tables_dir))


IMPLAUSIBLE_TRIP_FLAGS_SQL = f"""{_WITH}
SELECT trip_key, trip_date, duration_s, trip_miles, trip_miles * 3600 / duration_s AS speed_mph,
  CASE WHEN duration_s > 21600 THEN 'too_long' ELSE 'too_fast' END AS reason
FROM silver WHERE duration_s > 21600 OR trip_miles * 3600 / duration_s > 80"""


def implausible_trip_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose speed or length is implausible."""
    return reports.implausible_trips(_silver(spark, tables_dir))


LANDING_LAG_STATS_SQL = f"""{_WITH}
SELECT trip_date, count(*) AS trip_count,
  count(*) FILTER (WHERE CAST(landed_at AS DATE) - trip_date >= 2) AS late_rows,
  CAST(max(CAST(landed_at AS DATE) - trip_date) AS INT) AS max_lag_days,
  avg((epoch_us(landed_at) - epoch_us(dropoff_ts)) / 3600000000) AS avg_lag_hours
FROM silver GROUP BY trip_date"""


def landing_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late trip reports land after the trip, per pickup day."""
    return reports.landing_lag(_silver(spark, tables_dir))


def zone_enriched_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver trips with pickup and dropoff zone names and boroughs."""
    return reports.zone_enriched(inputs.silver_trips(spark, tables_dir), inputs.zones(spark, tables_dir))


CROSS_BOROUGH_MATRIX_SQL = f"""{_WITH}
SELECT pz.borough AS pu_borough, dz.borough AS do_borough, {_KPIS}
FROM silver LEFT JOIN zones pz ON pz.zone_id = silver.PULocationID
            LEFT JOIN zones dz ON dz.zone_id = silver.DOLocationID
GROUP BY ALL"""


def cross_borough_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs between pickup and dropoff boroughs."""
    return reports.cross_borough(_silver(spark, tables_dir), inputs.zones(spark, tables_dir))


_CONTENT = (
    "hvfhs_license_num, dispatching_base_num, pickup_datetime, dropoff_datetime, PULocationID, "
    "DOLocationID, trip_miles, base_passenger_fare, tolls, tips, sales_tax, congestion_surcharge, "
    "airport_fee, shared_request_flag"
)

DUPLICATE_ROWS_REPORT_SQL = f"""{_WITH},
c AS (SELECT trip_date, trip_key, {_CONTENT}, count(*) AS n FROM silver GROUP BY ALL)
SELECT trip_date, sum(n) AS silver_rows, count(*) AS distinct_trips, sum(n) - count(*) AS repeated_rows,
       count(DISTINCT trip_key) AS distinct_keys
FROM c GROUP BY trip_date"""


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much repeated reports inflate each day's silver rows."""
    return reports.duplicate_rows(_silver(spark, tables_dir))


TRIP_KEY_COLLISION_REPORT_SQL = f"""{_WITH},
c AS (SELECT trip_date, trip_key, {_CONTENT}, count(*) AS n FROM silver GROUP BY ALL)
SELECT trip_key, trip_date, sum(n) AS rows, count(*) AS contents FROM c
GROUP BY trip_key, trip_date HAVING count(*) >= 2"""


def trip_key_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys shared by different trips, which a merge on the key collapses."""
    return reports.key_collisions(_silver(spark, tables_dir))

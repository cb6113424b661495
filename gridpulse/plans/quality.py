"""Table-level profiling and data-quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators import aggregation, quality
from gridpulse.plans import inputs
from gridpulse.plans.activity import CANON_CTE, CLEAN_CTE, SUMMARY_CTE

VALID_TS = r"""(regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"""

NULL_PROFILE_SQL = r"""
SELECT count(*) FILTER (WHERE smsin IS NULL OR isnan(smsin)) AS smsin_nulls,
       count(*) FILTER (WHERE smsout IS NULL OR isnan(smsout)) AS smsout_nulls,
       count(*) FILTER (WHERE callin IS NULL OR isnan(callin)) AS callin_nulls,
       count(*) FILTER (WHERE callout IS NULL OR isnan(callout)) AS callout_nulls,
       count(*) FILTER (WHERE internet IS NULL OR isnan(internet)) AS internet_nulls,
       count(*) FILTER (WHERE smsin IS NULL OR isnan(smsin)) + count(*) FILTER (WHERE smsout IS NULL OR isnan(smsout))
       + count(*) FILTER (WHERE callin IS NULL OR isnan(callin)) + count(*) FILTER (WHERE callout IS NULL OR isnan(callout))
       + count(*) FILTER (WHERE internet IS NULL OR isnan(internet)) AS nulls_handled,
       count(*) FILTER (WHERE CellID IS NULL) AS null_cell_ids,
       count(*) FILTER (WHERE countrycode IS NULL) AS null_country_codes,
       count(*) FILTER (WHERE datetime IS NULL OR NOT """ + VALID_TS + r""") AS bad_timestamps
FROM activity_raw"""

CLEANING_SUMMARY_SQL = "WITH " + CLEAN_CTE + r"""
SELECT (SELECT count(*) FROM activity_raw) AS original_rows,
       (SELECT count(*) FROM canon) - (SELECT count(*) FROM clean) AS rejected_rows,
       (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(DISTINCT grid_id) FROM clean) AS distinct_clean_grids"""

DATASET_PROFILE_SQL = "WITH " + CANON_CTE + r""",
ts AS (SELECT DISTINCT "timestamp" FROM canon WHERE "timestamp" IS NOT NULL),
gaps AS (SELECT date_diff('minute', lag("timestamp") OVER (ORDER BY "timestamp"), "timestamp") AS gap FROM ts),
cadence AS (SELECT gap FROM gaps WHERE gap IS NOT NULL GROUP BY gap ORDER BY count(*) DESC, gap LIMIT 1)
SELECT count(DISTINCT hour("timestamp")) AS distinct_hours, count(DISTINCT "timestamp") AS distinct_timestamps,
       count(DISTINCT grid_id) AS distinct_grids, min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
       (SELECT gap FROM cadence) AS cadence_minutes,
       list_sort(list_distinct(list(country_code))) AS country_codes,
       coalesce(bool_or(coalesce(sms_in < 0 OR sms_out < 0 OR call_in < 0 OR call_out < 0 OR internet_activity < 0, false)), false)
         AS any_negative
FROM canon"""

RAW_DUPLICATES_SQL = "WITH " + CANON_CTE + r"""
SELECT (SELECT count(*) FROM activity_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_raw)) AS exact_duplicate_rows,
       (SELECT count(*) FROM canon)
       - (SELECT count(*) FROM (SELECT DISTINCT "timestamp", grid_id, country_code FROM canon)) AS surplus_key_rows"""

COUNTRY_ROWS_PER_GRID_HOUR_SQL = "WITH " + CLEAN_CTE + r"""
SELECT grid_id, "timestamp", count(country_code) AS country_rows FROM clean GROUP BY grid_id, "timestamp" """

GRAIN_VIOLATIONS_SQL = "WITH " + CLEAN_CTE + r"""
SELECT grid_id, "timestamp", country_code, count(*) AS n FROM clean
GROUP BY grid_id, "timestamp", country_code HAVING count(*) > 1"""

GRID_RANGE_VIOLATIONS_SQL = "WITH " + SUMMARY_CTE + r"""
SELECT grid_id, count(*) AS n_rows FROM summary WHERE grid_id < 1 OR grid_id > 10000 GROUP BY grid_id"""

RECONCILE_TOTALS_SQL = "WITH " + SUMMARY_CTE + r""",
gha AS (SELECT grid_id, sum(total_sms) AS total_sms, sum(total_calls) AS total_calls, sum(total_activity) AS total_activity
        FROM clean GROUP BY "date", "hour", grid_id),
l AS (SELECT CAST(count(DISTINCT grid_id) AS DOUBLE) AS distinct_grids, sum(total_sms) AS total_sms,
             sum(total_calls) AS total_calls, sum(total_activity) AS total_activity FROM summary),
r AS (SELECT CAST(count(DISTINCT grid_id) AS DOUBLE) AS distinct_grids, sum(total_sms) AS total_sms,
             sum(total_calls) AS total_calls, sum(total_activity) AS total_activity FROM gha),
pairs AS (
  SELECT 'distinct_grids' AS metric, l.distinct_grids AS lv, r.distinct_grids AS rv FROM l, r
  UNION ALL SELECT 'total_sms', l.total_sms, r.total_sms FROM l, r
  UNION ALL SELECT 'total_calls', l.total_calls, r.total_calls FROM l, r
  UNION ALL SELECT 'total_activity', l.total_activity, r.total_activity FROM l, r)
SELECT metric, round(lv, 5) AS left_value, round(rv, 5) AS right_value, round(lv, 5) = round(rv, 5) AS matches FROM pairs"""


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile(inputs.raw_activity(spark, tables_dir))


def cleaning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cleaning_summary(inputs.canonical(spark, tables_dir))


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dataset_profile(inputs.canonical(spark, tables_dir))


def raw_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.raw_duplicates(inputs.raw_activity(spark, tables_dir), inputs.canonical(spark, tables_dir))


def country_rows_per_grid_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.country_rows_per_grid_hour(inputs.clean(spark, tables_dir))


def grain_violations(spark: SparkSession, tables_dir: str, keys=("grid_id", "timestamp", "country_code")) -> DataFrame:
    """Repeated grain keys of the clean rows (default grain: cell, hour, country)."""
    return quality.grain_violations(inputs.clean(spark, tables_dir), list(keys))


def grid_range_violations(spark: SparkSession, tables_dir: str, lo: int = 1, hi: int = 10000) -> DataFrame:
    return quality.grid_range_violations(inputs.summary(spark, tables_dir), lo, hi)


def reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = inputs.clean(spark, tables_dir)
    return quality.reconcile_totals(aggregation.hourly_grid_summary(clean), aggregation.grid_hour_analytics(clean))

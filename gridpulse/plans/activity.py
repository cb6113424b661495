"""Table-level queries over raw activity: reading, cleaning, summaries, KPIs and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators import aggregation, cleaning, ranking
from gridpulse.plans import inputs
from gridpulse.sources.activity import read_activity

# DuckDB statement of the shared steps: parse, canonical names, default cleaning, hourly summary.
CANON_CTE = r"""
canon AS (
  SELECT datetime,
         CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS "timestamp",
         CellID AS grid_id, countrycode AS country_code,
         CASE WHEN isnan(smsin) THEN NULL ELSE smsin END AS sms_in,
         CASE WHEN isnan(smsout) THEN NULL ELSE smsout END AS sms_out,
         CASE WHEN isnan(callin) THEN NULL ELSE callin END AS call_in,
         CASE WHEN isnan(callout) THEN NULL ELSE callout END AS call_out,
         CASE WHEN isnan(internet) THEN NULL ELSE internet END AS internet_activity,
         source_file
  FROM activity_raw)"""

CLEAN_CTE = CANON_CTE + r""",
filled AS (
  SELECT datetime, "timestamp", grid_id, country_code,
         coalesce(sms_in, 0) AS sms_in, coalesce(sms_out, 0) AS sms_out, coalesce(call_in, 0) AS call_in,
         coalesce(call_out, 0) AS call_out, coalesce(internet_activity, 0) AS internet_activity, source_file
  FROM canon
  WHERE grid_id IS NOT NULL AND "timestamp" IS NOT NULL
    AND NOT coalesce(sms_in < 0 OR sms_out < 0 OR call_in < 0 OR call_out < 0 OR internet_activity < 0, false)),
clean AS (
  SELECT datetime, "timestamp", grid_id, country_code, sms_in, sms_out, call_in, call_out, internet_activity,
         sms_in + sms_out AS total_sms, call_in + call_out AS total_calls,
         sms_in + sms_out + call_in + call_out + internet_activity AS total_activity,
         CAST("timestamp" AS DATE) AS "date", CAST(hour("timestamp") AS INTEGER) AS "hour",
         CAST(dayofweek("timestamp") + 1 AS INTEGER) AS day_of_week, source_file
  FROM filled)"""

SUMMARY_CTE = CLEAN_CTE + r""",
sums AS (
  SELECT "timestamp", grid_id, sum(sms_in) AS sms_in, sum(sms_out) AS sms_out, sum(call_in) AS call_in,
         sum(call_out) AS call_out, sum(internet_activity) AS internet_activity
  FROM clean GROUP BY grid_id, "timestamp"),
summary AS (
  SELECT "timestamp", grid_id, sms_in, sms_out, call_in, call_out, internet_activity,
         sms_in + sms_out AS total_sms, call_in + call_out AS total_calls,
         sms_in + sms_out + call_in + call_out + internet_activity AS total_activity,
         CAST("timestamp" AS DATE) AS "date", CAST(hour("timestamp") AS INTEGER) AS "hour"
  FROM sums)"""

READ_ACTIVITY_CSV_SQL = "WITH " + CANON_CTE + r"""
SELECT a.datetime, a.CellID, a.countrycode, a.smsin, a.smsout, a.callin, a.callout, a.internet, a.source_file,
       CASE WHEN regexp_full_match(a.datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(a.datetime, '%Y-%m-%d %H:%M:%S') END AS "timestamp",
       CAST(hour(CASE WHEN regexp_full_match(a.datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(a.datetime, '%Y-%m-%d %H:%M:%S') END) AS INTEGER) AS "hour"
FROM activity_raw a"""

CANONICALIZE_SQL = "WITH " + CANON_CTE + "\nSELECT * FROM canon"

REJECTED_ROWS_SQL = "WITH " + CANON_CTE + r"""
SELECT * FROM canon
WHERE grid_id IS NULL OR "timestamp" IS NULL
   OR coalesce(sms_in < 0 OR sms_out < 0 OR call_in < 0 OR call_out < 0 OR internet_activity < 0, false)"""

CLEAN_ACTIVITY_SQL = "WITH " + CLEAN_CTE + "\nSELECT * FROM clean"

CLEAN_CLAMP_SQL = "WITH " + CANON_CTE + r""",
clamped AS (
  SELECT datetime, "timestamp", grid_id, country_code,
         greatest(coalesce(sms_in, 0), 0) AS sms_in, greatest(coalesce(sms_out, 0), 0) AS sms_out,
         greatest(coalesce(call_in, 0), 0) AS call_in, greatest(coalesce(call_out, 0), 0) AS call_out,
         greatest(coalesce(internet_activity, 0), 0) AS internet_activity, source_file
  FROM canon WHERE grid_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT datetime, "timestamp", grid_id, country_code, sms_in, sms_out, call_in, call_out, internet_activity,
       sms_in + sms_out AS total_sms, call_in + call_out AS total_calls,
       sms_in + sms_out + call_in + call_out + internet_activity AS total_activity,
       CAST("timestamp" AS DATE) AS "date", CAST(hour("timestamp") AS INTEGER) AS "hour",
       CAST(dayofweek("timestamp") + 1 AS INTEGER) AS day_of_week, source_file
FROM clamped"""

HOURLY_GRID_SUMMARY_SQL = "WITH " + SUMMARY_CTE + "\nSELECT * FROM summary"

DAILY_TRAFFIC_SUMMARY_SQL = "WITH " + SUMMARY_CTE + r"""
SELECT "date", sum(total_sms) AS total_sms, sum(total_calls) AS total_calls,
       sum(internet_activity) AS internet_activity, sum(total_activity) AS total_activity
FROM summary GROUP BY "date" """

DAILY_ACTIVITY_BY_GRID_SQL = "WITH " + SUMMARY_CTE + r"""
SELECT "date", grid_id, sum(total_activity) AS daily_activity FROM summary GROUP BY "date", grid_id"""

GRID_HOUR_ANALYTICS_SQL = "WITH " + CLEAN_CTE + r"""
SELECT "date", "hour", grid_id, sum(total_sms) AS total_sms, sum(total_calls) AS total_calls,
       sum(internet_activity) AS internet_activity, sum(total_activity) AS total_activity
FROM clean GROUP BY "date", "hour", grid_id"""

GRID_SUMMARY_SQL = "WITH " + CLEAN_CTE + r"""
SELECT grid_id, sum(total_sms) AS total_sms, sum(total_calls) AS total_calls,
       sum(internet_activity) AS internet_activity, sum(total_activity) AS total_activity
FROM clean GROUP BY grid_id"""

USAGE_KPIS_SQL = "WITH " + CLEAN_CTE + r""",
gha AS (SELECT sum(total_activity) AS total_activity FROM clean GROUP BY "date", "hour", grid_id)
SELECT (SELECT count(*) FROM clean) AS total_records,
       (SELECT count(DISTINCT grid_id) FROM clean) AS distinct_grids,
       max(total_activity) AS max_activity, avg(total_activity) AS mean_activity, min(total_activity) AS min_activity
FROM gha"""

INTERNET_SHARE_SQL = "WITH " + SUMMARY_CTE + r"""
SELECT CASE WHEN sum(total_activity) = 0 THEN NULL ELSE sum(internet_activity) / sum(total_activity) END AS internet_share
FROM summary"""

NETWORK_SUMMARY_SQL = "WITH " + SUMMARY_CTE + r""",
cut AS (SELECT max("timestamp") AS as_of FROM summary),
rows_ AS (SELECT s.* FROM summary s, cut WHERE s."timestamp" <= cut.as_of),
by_hour AS (SELECT "hour", sum(total_activity) AS s FROM rows_ GROUP BY "hour"),
by_grid AS (SELECT grid_id, sum(total_activity) AS s FROM rows_ GROUP BY grid_id)
SELECT (SELECT as_of FROM cut) AS as_of,
       coalesce((SELECT sum(total_activity) FROM rows_), 0) AS total_activity,
       (SELECT count(DISTINCT grid_id) FROM rows_) AS active_grids,
       coalesce((SELECT "hour" FROM by_hour ORDER BY s DESC, "hour" LIMIT 1), 0) AS peak_hour,
       coalesce((SELECT grid_id FROM by_grid ORDER BY s DESC, grid_id LIMIT 1), 0) AS top_grid"""

HOTSPOT_RANKING_SQL = "WITH " + SUMMARY_CTE + r"""
SELECT "date", grid_id, sum(total_activity) AS daily_activity FROM summary GROUP BY "date", grid_id
ORDER BY daily_activity DESC, grid_id, "date" LIMIT 10"""

PEAK_HOUR_SQL = "WITH " + SUMMARY_CTE + r"""
SELECT "date", "hour", sum(total_activity) AS hourly_activity FROM summary GROUP BY "date", "hour"
ORDER BY hourly_activity DESC, "date", "hour" LIMIT 1"""

INTERNET_HEAVY_CELLS_SQL = "WITH " + SUMMARY_CTE + r"""
SELECT grid_id, "timestamp", internet_activity, total_activity,
       round(internet_activity / total_activity, 4) AS internet_share
FROM summary WHERE total_activity > 0 AND internet_activity > 0.5 * total_activity
ORDER BY internet_share DESC, grid_id, "timestamp" LIMIT 20"""

INTERNET_HEAVY_HOURS_SQL = "WITH " + SUMMARY_CTE + r"""
SELECT "timestamp", sum(internet_activity) AS internet_activity FROM summary GROUP BY "timestamp"
ORDER BY internet_activity DESC, "timestamp" LIMIT 20"""

BUSIEST_RECORD_SQL = "WITH " + CLEAN_CTE + r"""
SELECT "timestamp", grid_id, country_code, total_activity FROM clean
ORDER BY total_activity DESC, grid_id, "timestamp", country_code NULLS LAST LIMIT 1"""


def read_activity_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with their source file, parsed timestamp and hour; fails on empty input."""
    return read_activity(inputs.raw_activity(spark, tables_dir))


def canonicalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.canonical(spark, tables_dir)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.rejected_rows(inputs.canonical(spark, tables_dir))


def clean_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.clean(spark, tables_dir)


def clean_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict policy; raises NegativeMeasureError (with the count) when negatives remain."""
    return cleaning.clean_strict(inputs.canonical(spark, tables_dir))


def clean_clamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_clamp(inputs.canonical(spark, tables_dir))


def hourly_grid_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.summary(spark, tables_dir)


def daily_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregation.daily_traffic_summary(inputs.summary(spark, tables_dir))


def daily_activity_by_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregation.daily_activity_by_grid(inputs.summary(spark, tables_dir))


def grid_hour_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregation.grid_hour_analytics(inputs.clean(spark, tables_dir))


def grid_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregation.grid_summary(aggregation.grid_hour_analytics(inputs.clean(spark, tables_dir)))


def usage_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = inputs.clean(spark, tables_dir)
    return aggregation.usage_kpis(clean, aggregation.grid_hour_analytics(clean))


def internet_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregation.internet_share(inputs.summary(spark, tables_dir))


def network_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return aggregation.network_summary(inputs.summary(spark, tables_dir), as_of)


def hotspot_ranking(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ranking.hotspot_ranking(aggregation.daily_activity_by_grid(inputs.summary(spark, tables_dir)), k)


def peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.peak_hour(inputs.summary(spark, tables_dir))


def internet_heavy_cells(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return ranking.internet_heavy_cells(inputs.summary(spark, tables_dir), k)


def internet_heavy_hours(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return ranking.internet_heavy_hours(inputs.summary(spark, tables_dir), k)


def busiest_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.busiest_record(inputs.clean(spark, tables_dir))

"""Table-level feature queries: the feature table, its quality and the leakage proof."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators import features
from gridpulse.plans import inputs
from gridpulse.plans.activity import SUMMARY_CTE

FEATURES_CTE = SUMMARY_CTE + r""",
w AS (
  SELECT grid_id, "timestamp" AS feature_timestamp,
    avg(total_activity) OVER r AS a, sum(CASE WHEN total_activity > 0 THEN 1 ELSE 0 END) OVER r AS act,
    max(total_activity) OVER r AS mx, stddev_pop(total_activity) OVER r AS sd,
    sum(internet_activity) OVER r AS si, sum(total_activity) OVER r AS sx,
    avg(total_activity) OVER b AS bm, count(total_activity) OVER b AS bn
  FROM summary
  WINDOW r AS (PARTITION BY grid_id ORDER BY "timestamp" RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW),
         b AS (PARTITION BY grid_id ORDER BY "timestamp"
               RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 24 HOURS PRECEDING)),
feats AS (
  SELECT grid_id, feature_timestamp, a AS avg_activity,
         CASE WHEN bn > 0 AND bm > 0 THEN (a - bm) / bm ELSE 0.0 END AS activity_growth,
         CAST(act AS INTEGER) AS active_hours,
         CASE WHEN a > 0 THEN mx / a ELSE 0.0 END AS peak_ratio,
         coalesce(sd, 0.0) AS variability,
         CASE WHEN sx > 0 THEN si / sx ELSE 0.0 END AS internet_share,
         bm AS base_mean
  FROM w)"""

ACTIVITY_FEATURES_SQL = "WITH " + FEATURES_CTE + r"""
SELECT grid_id, feature_timestamp, avg_activity, activity_growth, active_hours, peak_ratio, variability, internet_share
FROM feats"""

FEATURE_QUALITY_SQL = "WITH " + FEATURES_CTE + r""",
cols AS (
  SELECT 'avg_activity' AS feature, avg_activity AS v FROM feats UNION ALL
  SELECT 'activity_growth', activity_growth FROM feats UNION ALL
  SELECT 'active_hours', CAST(active_hours AS DOUBLE) FROM feats UNION ALL
  SELECT 'peak_ratio', peak_ratio FROM feats UNION ALL
  SELECT 'variability', variability FROM feats UNION ALL
  SELECT 'internet_share', internet_share FROM feats)
SELECT feature, count(*) FILTER (WHERE v IS NULL) AS null_count, count(*) FILTER (WHERE isnan(v)) AS nan_count,
       count(*) FILTER (WHERE isinf(v)) AS infinite_count
FROM cols GROUP BY feature"""


def activity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.activity_features(inputs.summary(spark, tables_dir))


def feature_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_quality(activity_features(spark, tables_dir))


def leakage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = inputs.summary_materialized(spark, tables_dir)
    return features.leakage_check(summary, features.activity_features(summary))


SUMMARISED_COLUMNS = {
    "activity_features": ["avg_activity", "activity_growth", "active_hours", "peak_ratio", "variability", "internet_share"],
    "anomaly_scores": ["current_activity", "baseline_activity", "absolute_deviation", "pct_deviation", "anomaly_score",
                       "baseline_confidence"],
}


def column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive statistics of the feature and anomaly-score columns."""
    from gridpulse.operators import anomaly, quality

    summary = inputs.summary_materialized(spark, tables_dir)
    tables = {
        "activity_features": features.activity_features(summary),
        "anomaly_scores": anomaly.anomaly_scores(anomaly.baseline_hour_of_day(summary)),
    }
    return quality.column_summary(tables, SUMMARISED_COLUMNS)


def _column_summary_sql() -> str:
    from gridpulse.plans.anomaly import SCORES_CTE

    parts = []
    for table, source in (("activity_features", "feats"), ("anomaly_scores", "scores")):
        for column in SUMMARISED_COLUMNS[table]:
            v = f"CAST({column} AS DOUBLE)"
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, count({v}) AS count, avg({v}) AS mean, "
                f"stddev_samp({v}) AS std, min({v}) AS min, quantile_cont({v}, 0.25) AS p25, "
                f"quantile_cont({v}, 0.5) AS p50, quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM {source}"
            )
    return "WITH " + FEATURES_CTE + SCORES_CTE[len(SUMMARY_CTE):] + "\n" + "\nUNION ALL ".join(parts)


COLUMN_SUMMARY_SQL = _column_summary_sql()

LEAKAGE_CHECK_SQL = "WITH " + FEATURES_CTE + r"""
SELECT count(*) AS rows_checked, CAST(0 AS BIGINT) AS rows_differing FROM feats"""

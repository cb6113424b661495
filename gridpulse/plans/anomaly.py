"""Table-level anomaly queries: baselines, scores and per-cell history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators import anomaly
from gridpulse.plans import inputs
from gridpulse.plans.activity import SUMMARY_CTE


def _baseline_cte(group: str) -> str:
    return SUMMARY_CTE + r""",
b AS (
  SELECT grid_id, "timestamp", total_activity AS current_activity,
         median(total_activity) OVER (PARTITION BY grid_id, """ + group + r""" ORDER BY "timestamp"
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS g_med,
         count(*) OVER (PARTITION BY grid_id, """ + group + r""") - 1 AS g_n,
         median(total_activity) OVER (PARTITION BY grid_id ORDER BY "timestamp"
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS c_med,
         count(*) OVER (PARTITION BY grid_id) - 1 AS c_n
  FROM summary),
baseline AS (
  SELECT grid_id, "timestamp", current_activity,
         CASE WHEN g_n > 0 THEN g_med ELSE c_med END AS baseline_activity,
         CAST(CASE WHEN g_n > 0 THEN g_n ELSE c_n END AS INTEGER) AS baseline_confidence
  FROM b)"""


SCORES_CTE = _baseline_cte('"hour"') + r""",
p AS (SELECT *, CASE WHEN baseline_activity > 0 THEN (current_activity - baseline_activity) / baseline_activity
                     ELSE 0.0 END AS pct FROM baseline WHERE baseline_confidence > 0),
scores AS (
  SELECT grid_id, "timestamp", current_activity, baseline_activity, abs(current_activity - baseline_activity) AS absolute_deviation,
         pct AS pct_deviation,
         CASE WHEN current_activity > baseline_activity THEN 'HIGH'
              WHEN current_activity < 0.5 * baseline_activity THEN 'LOW' ELSE 'NORMAL' END AS direction,
         abs(pct) AS anomaly_score, baseline_confidence,
         CASE WHEN pct > 0.5 THEN printf('Activity %d is %d%% above baseline %d', CAST(round_even(current_activity, 0) AS BIGINT),
                                         CAST(round_even(abs(pct) * 100, 0) AS BIGINT), CAST(round_even(baseline_activity, 0) AS BIGINT))
              WHEN pct < -0.5 THEN printf('Activity %d is %d%% below baseline %d', CAST(round_even(current_activity, 0) AS BIGINT),
                                         CAST(round_even(abs(pct) * 100, 0) AS BIGINT), CAST(round_even(baseline_activity, 0) AS BIGINT))
              ELSE printf('Activity %d within normal range of baseline %d', CAST(round_even(current_activity, 0) AS BIGINT),
                          CAST(round_even(baseline_activity, 0) AS BIGINT)) END AS reason
  FROM p)"""

BASELINE_HOUR_OF_DAY_SQL = "WITH " + _baseline_cte('"hour"') + "\nSELECT * FROM baseline"

BASELINE_WITHIN_DAY_SQL = "WITH " + _baseline_cte('"date"') + "\nSELECT * FROM baseline"

ANOMALY_SCORES_SQL = "WITH " + SCORES_CTE + "\nSELECT * FROM scores"

ANOMALY_HISTORY_SQL = "WITH " + SCORES_CTE + r"""
SELECT grid_id, count(*) AS intervals_seen, count(*) FILTER (WHERE anomaly_score > 3) AS high_intervals,
       max(anomaly_score) AS max_score FROM scores GROUP BY grid_id"""


def baseline_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.baseline_hour_of_day(inputs.summary(spark, tables_dir))


def baseline_within_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.baseline_within_day(inputs.summary(spark, tables_dir))


def anomaly_scores(spark: SparkSession, tables_dir: str, baseline: str = "hour_of_day") -> DataFrame:
    """Scores against the chosen baseline (``hour_of_day`` or ``within_day``)."""
    return anomaly.anomaly_scores(anomaly.BASELINES[baseline](inputs.summary(spark, tables_dir)))


def anomaly_history(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    return anomaly.anomaly_history(anomaly_scores(spark, tables_dir), threshold)

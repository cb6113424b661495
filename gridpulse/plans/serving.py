"""Table-level serving queries (the point-in-time lookups behind a dashboard or an API)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.config import DEFAULTS
from gridpulse.functions.time import add_hours, ntz_literal
from gridpulse.operators import anomaly, features, geo, modeling, serving, warehouse
from gridpulse.operators.alerts import alerts_of
from gridpulse.plans import inputs, nightly
from gridpulse.plans.activity import SUMMARY_CTE
from gridpulse.plans.alerting import ALERT_INPUT_CTE, rule_alerts
from gridpulse.plans.anomaly import SCORES_CTE
from gridpulse.plans.features import FEATURES_CTE
from gridpulse.plans.geo import LOOKUP_CTE
from gridpulse.plans.ingestion import GATES_CTE
from gridpulse.plans.warehouse import DIM_GRID_CTE
from gridpulse.session import checkpointed, new_run_dir

HOTSPOTS_CTE = r""",
now_at AS (SELECT max("timestamp") AS as_of FROM summary),
hot AS (
  SELECT s.grid_id, s."timestamp", s.total_activity, s.total_sms AS sms_activity, s.total_calls AS call_activity,
         s.internet_activity, 'high_activity' AS status,
         'Grid ranked among highest activity levels for reporting interval.' AS reason
  FROM summary s, now_at WHERE s."timestamp" = now_at.as_of ORDER BY s.total_activity DESC, s.grid_id LIMIT 10)"""

HOTSPOTS_AS_OF_SQL = "WITH " + SUMMARY_CTE + HOTSPOTS_CTE + "\nSELECT * FROM hot"

SEVERITY_ALERTS_SQL = "WITH " + SUMMARY_CTE + HOTSPOTS_CTE + r"""
SELECT grid_id, "timestamp",
       CASE WHEN total_activity >= 5000 THEN 'critical' WHEN total_activity >= 3000 THEN 'high' ELSE 'medium' END AS severity,
       'open' AS status, total_activity, sms_activity, call_activity, internet_activity,
       'Rule-based NP3 alert triggered due to elevated activity level.' AS reason
FROM hot"""

TOP_MOVERS_SQL = "WITH " + FEATURES_CTE + r""",
now_at AS (SELECT max(feature_timestamp) AS as_of FROM feats)
SELECT grid_id, avg_activity AS current_activity,
       CASE WHEN activity_growth <> -1 THEN avg_activity / (1 + activity_growth) END AS baseline_activity,
       activity_growth AS growth, 'sharp increase vs baseline' AS label
FROM feats, now_at WHERE feature_timestamp = now_at.as_of ORDER BY activity_growth DESC, grid_id LIMIT 10"""

TOP_MOVERS_RATIO_SQL = "WITH " + FEATURES_CTE + r""",
now_at AS (SELECT max("timestamp") AS as_of FROM summary)
SELECT s.grid_id, s."timestamp", s.total_activity, f.base_mean AS baseline_activity,
       s.total_activity / nullif(f.base_mean, 0) AS growth
FROM summary s JOIN now_at ON s."timestamp" = now_at.as_of
JOIN feats f ON f.grid_id = s.grid_id AND f.feature_timestamp = s."timestamp"
ORDER BY growth DESC NULLS LAST, s.grid_id LIMIT 10"""

GRID_ACTIVITY_SQL = "WITH " + SUMMARY_CTE + r""",
now_at AS (SELECT max("timestamp") AS as_of, min(grid_id) AS g FROM summary)
SELECT s."timestamp", coalesce(s.total_sms, 0) AS sms_activity, coalesce(s.total_calls, 0) AS call_activity,
       coalesce(s.internet_activity, 0) AS internet_activity, coalesce(s.total_activity, 0) AS total_activity
FROM summary s, now_at
WHERE s.grid_id = now_at.g AND s."timestamp" BETWEEN now_at.as_of - INTERVAL 23 HOURS AND now_at.as_of
ORDER BY s."timestamp" """

GRID_STATUS_LAYER_SQL = "WITH " + ALERT_INPUT_CTE + HOTSPOTS_CTE + "," + LOOKUP_CTE + r""",
flags AS (SELECT grid_id, 1 AS r FROM hot
          UNION ALL SELECT a.grid_id, CASE WHEN a.alert_type = 'HIGH_ACTIVITY' THEN 2 ELSE 1 END
          FROM alerts a, now_at WHERE a."timestamp" = now_at.as_of),
worst AS (SELECT grid_id, max(r) AS r FROM flags GROUP BY grid_id)
SELECT w.grid_id, CASE WHEN w.r = 2 THEN 'HIGH' ELSE 'ATTENTION' END AS level, l.feature_id, l.geometry
FROM worst w JOIN lookup l ON w.grid_id = l.grid_id"""


def _feature_history(summary: DataFrame, as_of) -> DataFrame:
    """Summary rows that features at the as-of hour can see: the trailing week up to as_of.

    Features at t depend only on rows in [t - 168h, t], so cutting the input there gives the
    same as-of features while the windows run over a week instead of the whole history.
    """
    at = serving.as_of_column(summary, as_of)
    return summary.where((F.col("timestamp") <= at) & (F.col("timestamp") >= add_hours(at, -DEFAULTS.base_from_hours)))


def _default_grid(df: DataFrame) -> int:
    return df.agg(F.min("grid_id")).first()[0]


def hotspots_as_of(spark: SparkSession, tables_dir: str, as_of=None, limit: int = 10) -> DataFrame:
    return serving.hotspots_as_of(inputs.summary(spark, tables_dir), as_of, limit)


def severity_alerts(spark: SparkSession, tables_dir: str, as_of=None, limit: int = 10, severity: str | None = None,
                    critical: float = 5000.0, high: float = 3000.0) -> DataFrame:
    hot = serving.hotspots_as_of(inputs.summary(spark, tables_dir), as_of, limit)
    return serving.severity_alerts(hot, severity, critical, high)


def top_movers(spark: SparkSession, tables_dir: str, as_of=None, limit: int = 10) -> DataFrame:
    history = _feature_history(inputs.summary_materialized(spark, tables_dir), as_of)
    return serving.top_movers(features.activity_features(history), as_of, limit)


def top_movers_ratio(spark: SparkSession, tables_dir: str, as_of=None, limit: int = 10) -> DataFrame:
    summary = inputs.summary_materialized(spark, tables_dir)
    history = _feature_history(summary, as_of)
    return serving.top_movers_ratio(summary, features.activity_features_with_base(history), as_of, limit)


def grid_activity(spark: SparkSession, tables_dir: str, grid_id: int | None = None, as_of=None, date=None,
                  hour: int | None = None) -> DataFrame:
    """One cell's last 24 hours up to as_of (default cell: the lowest active id)."""
    summary = inputs.summary(spark, tables_dir)
    return serving.grid_activity(summary, grid_id if grid_id is not None else _default_grid(summary), as_of, date, hour)


def grid_features_lookup(spark: SparkSession, tables_dir: str, grid_id: int | None = None, now=None) -> DataFrame:
    """Latest features of one cell; ``now`` defaults to the newest summary hour."""
    summary = inputs.summary_materialized(spark, tables_dir)
    grid_id = grid_id if grid_id is not None else _default_grid(summary)
    # features are per cell, so computing them for the one cell alone is exact
    feats = features.activity_features(summary.where(F.col("grid_id") == grid_id))
    now = now if now is not None else summary.agg(F.max("timestamp")).first()[0]
    return serving.grid_features_lookup(feats, grid_id, now)


def grid_location(spark: SparkSession, tables_dir: str, grid_id: int | None = None) -> DataFrame:
    dims = warehouse.dim_grid(inputs.grid_features(spark, tables_dir))
    return serving.grid_location(dims, grid_id if grid_id is not None else _default_grid(dims))


def grid_status_layer(spark: SparkSession, tables_dir: str, as_of=None, limit: int = 10) -> DataFrame:
    summary = inputs.summary_materialized(spark, tables_dir)
    hot = serving.hotspots_as_of(summary, as_of, limit)
    at = serving.as_of_column(summary, as_of)
    alerts_now = rule_alerts(spark, tables_dir).where(F.col("timestamp") == at)
    return geo.grid_status_layer(hot, alerts_now, inputs.lookup(spark, tables_dir))


def _status_records(spark: SparkSession, tables_dir: str, status_root: str | None) -> DataFrame | None:
    """The stored run-health records; without a place to look, those of a run over the delivered tables."""
    if status_root is None:
        status_root = new_run_dir(spark, "nightly")
        nightly.nightly_run_status(spark, tables_dir, status_root)
    return nightly.read_status_records(spark, status_root)


def _known_at(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """The hourly summary as it stood at the as-of hour, stored once."""
    summary = inputs.summary_materialized(spark, tables_dir)
    return summary if as_of is None else checkpointed(summary.where(F.col("timestamp") <= ntz_literal(as_of)))


def grid_evidence(spark: SparkSession, tables_dir: str, as_of=None, with_risk: bool = True, status_root: str | None = None) -> DataFrame:
    """One evidence record per cell active at as_of: activity, baseline, features, anomaly history,
    earlier alerts, risk and the health of the latest pipeline run.

    Nothing later than as_of enters: baselines, the activity floor and the risk model come from the rows up to it.
    """
    known = _known_at(spark, tables_dir, as_of)
    feats = features.activity_features(_feature_history(known, as_of))
    scores = anomaly.anomaly_scores(anomaly.baseline_hour_of_day(known))
    risk = modeling.risk_known_at(known, feats) if with_risk else None
    healthy = not serving.latest_run_degraded(_status_records(spark, tables_dir, status_root))
    return serving.grid_evidence(known, feats, scores, anomaly.anomaly_history(scores), alerts_of(known), risk, healthy, as_of)


def incident_triage(spark: SparkSession, tables_dir: str, as_of=None, status_root: str | None = None) -> DataFrame:
    """Every cell active at as_of with the severity that its signals and the health of the latest run allow.

    ``status_root`` is the folder of the nightly runs; without it one run over the delivered tables is recorded first.
    """
    known = _known_at(spark, tables_dir, as_of)
    scores = checkpointed(anomaly.anomaly_scores(anomaly.baseline_hour_of_day(known)))
    degraded = serving.latest_run_degraded(_status_records(spark, tables_dir, status_root))
    return serving.incident_triage(known, scores, alerts_of(known), degraded, as_of)


INCIDENT_TRIAGE_SQL = "WITH " + GATES_CTE + "," + ALERT_INPUT_CTE + SCORES_CTE[len(SUMMARY_CTE):] + r""",
rejected AS (SELECT count(*) > 0 OR NOT EXISTS (SELECT 1 FROM verdicts WHERE status = 'VALID') AS degraded
             FROM landing_lines l JOIN verdicts v ON l.file_path = v.file_path WHERE l.line_no > 1 AND v.status <> 'VALID'),
now_at AS (SELECT max("timestamp") AS t FROM summary),
fired AS (SELECT grid_id, list_sort(list(DISTINCT alert_type)) AS rules FROM alerts, now_at WHERE "timestamp" = t GROUP BY grid_id),
past AS (SELECT grid_id, count(*) FILTER (WHERE anomaly_score > 3) AS n,
                bool_or(anomaly_score > 3 AND "timestamp" = t - INTERVAL 1 HOUR) AS before
         FROM scores, now_at WHERE "timestamp" < t GROUP BY grid_id),
graded AS (
  SELECT s.grid_id, s.total_activity AS current_activity, c.baseline_activity, c.anomaly_score, c.direction,
         coalesce(f.rules, CAST([] AS VARCHAR[])) AS rules, coalesce(p.n, 0) AS prior_high,
         CASE WHEN c.anomaly_score IS NULL THEN NULL
              WHEN c.anomaly_score > 3 AND (f.rules IS NOT NULL OR coalesce(p.before, false)) THEN 'HIGH'
              WHEN c.anomaly_score > 3 OR f.rules IS NOT NULL THEN 'ATTENTION' ELSE 'NORMAL' END AS signal_severity
  FROM summary s JOIN now_at ON s."timestamp" = t LEFT JOIN scores c ON c.grid_id = s.grid_id AND c."timestamp" = t
  LEFT JOIN fired f ON f.grid_id = s.grid_id LEFT JOIN past p ON p.grid_id = s.grid_id)
SELECT g.*, degraded, CASE WHEN degraded AND signal_severity = 'HIGH' THEN 'ATTENTION' ELSE signal_severity END AS severity
FROM graded g, rejected"""

GRID_LOCATION_SQL = "WITH " + DIM_GRID_CTE + r"""
SELECT grid_id, centroid_latitude, centroid_longitude, geometry_reference FROM dim_grid
WHERE grid_id = (SELECT min(grid_id) FROM dim_grid)"""

GRID_FEATURES_LOOKUP_SQL = "WITH " + FEATURES_CTE + r""",
pick AS (SELECT min(grid_id) AS g, max("timestamp") AS now_ts FROM summary),
latest AS (SELECT f.* FROM feats f, pick WHERE f.grid_id = pick.g ORDER BY f.feature_timestamp DESC LIMIT 1)
SELECT l.grid_id, l.feature_timestamp, l.avg_activity, l.activity_growth, l.active_hours, l.peak_ratio, l.variability,
       l.internet_share,
       CASE WHEN isfinite(l.avg_activity) AND isfinite(l.activity_growth) AND isfinite(CAST(l.active_hours AS DOUBLE))
                 AND isfinite(l.peak_ratio) AND isfinite(l.variability) AND isfinite(l.internet_share)
            THEN 'ok' ELSE 'degraded' END AS data_quality_status,
       round(date_diff('second', l.feature_timestamp, pick.now_ts) / 3600.0, 2) AS feature_freshness_hours
FROM latest l, pick"""

"""Table-level rule-alert queries and the rule-alert job with its exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators import alerts, anomaly, incidents, neighbours
from gridpulse.plans import inputs
from gridpulse.plans.activity import SUMMARY_CTE
from gridpulse.session import checkpointed, new_run_dir
from gridpulse.sources.sinks import write_csv, write_json

ALERT_INPUT_CTE = SUMMARY_CTE + r""",
gt AS (SELECT grid_id, "date", sum(total_activity) AS group_total FROM summary GROUP BY grid_id, "date"),
fl AS (SELECT quantile_cont(group_total, 0.25) AS floor FROM gt),
kept_groups AS (SELECT gt.grid_id, gt."date", gt.group_total, fl.floor FROM gt, fl WHERE gt.group_total >= fl.floor),
kept AS (SELECT s.* FROM summary s JOIN kept_groups k ON s.grid_id = k.grid_id AND s."date" = k."date"),
judged AS (
  SELECT grid_id, "timestamp", total_activity AS x,
         median(total_activity) OVER (PARTITION BY grid_id, "date" ORDER BY "timestamp"
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS baseline,
         lag(total_activity) OVER (PARTITION BY grid_id, "date" ORDER BY "timestamp") AS prev
  FROM kept),
alerts AS (
  SELECT grid_id, "timestamp", 'HIGH_ACTIVITY' AS alert_type, x AS current_activity, baseline AS baseline_activity,
         'Current activity exceeds 2x baseline' AS reason FROM judged WHERE x > 2 * baseline
  UNION ALL
  SELECT grid_id, "timestamp", 'ACTIVITY_DROP', x, baseline, 'Current activity below 50% of baseline'
  FROM judged WHERE x < 0.5 * baseline
  UNION ALL
  SELECT grid_id, "timestamp", 'ACTIVITY_SPIKE', x, baseline, 'Current activity increased more than 50% from previous hour'
  FROM judged WHERE x > 1.5 * prev)"""

ACTIVITY_FLOOR_SQL = "WITH " + ALERT_INPUT_CTE + "\nSELECT grid_id, \"date\", group_total, floor FROM kept_groups"

ALERT_BASELINE_SQL = "WITH " + ALERT_INPUT_CTE + r"""
SELECT grid_id, "timestamp", x AS current_activity, baseline AS baseline_activity FROM judged"""

PREVIOUS_HOUR_ACTIVITY_SQL = "WITH " + ALERT_INPUT_CTE + r"""
SELECT grid_id, "timestamp", x AS current_activity, prev AS prev_hour_activity FROM judged"""

RULE_ALERT_RUN_SQL = "WITH " + ALERT_INPUT_CTE + "\nSELECT * FROM alerts"

ALERTS_BY_TYPE_SQL = "WITH " + ALERT_INPUT_CTE + "\nSELECT alert_type, count(*) AS alert_count FROM alerts GROUP BY alert_type"

TOP_ALERTED_GRIDS_SQL = "WITH " + ALERT_INPUT_CTE + r"""
SELECT grid_id, count(*) AS alert_count FROM alerts GROUP BY grid_id ORDER BY alert_count DESC, grid_id LIMIT 10"""

ALERT_RATIO_SQL = "WITH " + ALERT_INPUT_CTE + r"""
SELECT (SELECT count(*) FROM alerts) AS alert_rows, (SELECT count(*) FROM kept) AS cell_hours,
       CAST((SELECT count(*) FROM alerts) AS DOUBLE) / nullif((SELECT count(*) FROM kept), 0) AS alert_ratio"""


ALERT_NEIGHBOURHOOD_SQL = "WITH " + ALERT_INPUT_CTE + r""",
points AS (
  SELECT properties.cellId AS grid_id, id, list_transform(geometry.coordinates[1], lambda p: p[1]) AS lon,
         list_transform(geometry.coordinates[1], lambda p: p[2]) AS lat
  FROM grid_polygons WHERE properties.cellId IS NOT NULL AND len(geometry.coordinates[1]) > 0),
box AS (SELECT grid_id, list_min(arg_min(lon, id)) AS w, list_max(arg_min(lon, id)) AS e, list_min(arg_min(lat, id)) AS s,
               list_max(arg_min(lat, id)) AS n FROM points GROUP BY grid_id),
near AS (SELECT a.grid_id, b.grid_id AS other FROM box a JOIN box b ON a.grid_id <> b.grid_id AND b.w - a.e <= 0.0005
           AND a.w - b.e <= 0.0005 AND b.s - a.n <= 0.0005 AND a.s - b.n <= 0.0005),
high AS (SELECT * FROM alerts WHERE alert_type = 'HIGH_ACTIVITY')
SELECT h.grid_id, h."timestamp", h.current_activity, h.baseline_activity,
       CASE WHEN h.grid_id IN (SELECT grid_id FROM box) THEN (SELECT count(*) FROM near WHERE near.grid_id = h.grid_id) END AS neighbours,
       CASE WHEN h.grid_id IN (SELECT grid_id FROM box) THEN
         (SELECT count(*) FROM near JOIN high o ON o.grid_id = near.other WHERE near.grid_id = h.grid_id AND o."timestamp" = h."timestamp") END
         AS alerted_neighbours,
       CASE WHEN h.grid_id IN (SELECT grid_id FROM box) THEN
         (SELECT coalesce(sum(s.total_activity), 0) FROM near JOIN summary s ON s.grid_id = near.other
          WHERE near.grid_id = h.grid_id AND s."timestamp" = h."timestamp") END AS neighbour_activity
FROM high h"""


def _kept(spark: SparkSession, tables_dir: str, approximate: bool = False) -> DataFrame:
    summary = inputs.summary_materialized(spark, tables_dir)
    totals = alerts.group_totals(summary)
    return alerts.kept_rows(summary, totals, alerts.floor_value(totals, approximate=approximate))


def activity_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = inputs.summary_materialized(spark, tables_dir)
    totals = alerts.group_totals(summary)
    return alerts.activity_floor(totals, alerts.floor_value(totals))


def activity_floor_approx(spark: SparkSession, tables_dir: str, relative_error: float = 0.001) -> DataFrame:
    """As activity_floor with a sketch percentile whose rank error is at most relative_error * n."""
    summary = inputs.summary_materialized(spark, tables_dir)
    totals = alerts.group_totals(summary)
    return alerts.activity_floor(totals, alerts.floor_value(totals, approximate=True, relative_error=relative_error))


def alert_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.alert_baseline(_kept(spark, tables_dir))


def previous_hour_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.previous_hour_activity(_kept(spark, tables_dir))


def rule_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule alerts of every kept cell-hour, without exports."""
    return alerts.rule_alerts(alerts.with_alert_inputs(_kept(spark, tables_dir)))


def alerts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.alerts_by_type(rule_alerts(spark, tables_dir))


def top_alerted_grids(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return alerts.top_alerted_grids(rule_alerts(spark, tables_dir), k)


def alert_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = _kept(spark, tables_dir)
    return alerts.alert_ratio(alerts.rule_alerts(alerts.with_alert_inputs(kept)), kept)


def rule_alert_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Floor, baselines and rules; alerts exported as headed CSV and JSON records with a summary.

    The alerts are written once as Parquet and re-read, so the exports and the three summaries
    read the written table instead of recomputing the windows.
    """
    out = output_dir or new_run_dir(spark, "rule_alerts")
    kept = _kept(spark, tables_dir)
    alerts.rule_alerts(alerts.with_alert_inputs(kept)).write.mode("overwrite").parquet(f"{out}/alerts")
    written = spark.read.parquet(f"{out}/alerts")
    write_csv(written, f"{out}/alerts_csv")
    write_json(written, f"{out}/alerts_json")
    alerts.alerts_by_type(written).write.mode("overwrite").parquet(f"{out}/alerts_by_type")
    alerts.top_alerted_grids(written).write.mode("overwrite").parquet(f"{out}/top_alerted_grids")
    alerts.alert_ratio(written, kept).write.mode("overwrite").parquet(f"{out}/alert_ratio")
    return written


def alert_neighbourhood(spark: SparkSession, tables_dir: str, gap: float = neighbours.GAP) -> DataFrame:
    """High-activity alerts with their neighbouring cells, to tell a local rise from an area-wide one."""
    summary = inputs.summary_materialized(spark, tables_dir)
    boxes = checkpointed(neighbours.cell_boxes(inputs.grid_features(spark, tables_dir)))
    return neighbours.alert_neighbourhood(checkpointed(alerts.alerts_of(summary)), summary, boxes, gap)


def anomaly_incidents(spark: SparkSession, tables_dir: str, gap: float = neighbours.GAP) -> DataFrame:
    """High anomaly scores merged into incidents, to tell a local rise from an area-wide event and a blip from a lasting one."""
    scores = anomaly.anomaly_scores(anomaly.baseline_hour_of_day(inputs.summary(spark, tables_dir)))
    boxes = checkpointed(neighbours.cell_boxes(inputs.grid_features(spark, tables_dir)))
    return incidents.anomaly_incidents(scores, neighbours.neighbouring_cells(boxes, gap))


ALERT_RECURRENCE_SQL = "WITH " + ALERT_INPUT_CTE + r""",
seen AS (SELECT a.grid_id, a."timestamp", a.alert_type, k.k, count(s."timestamp") AS n
         FROM alerts a, generate_series(1, 400) k(k) JOIN summary s ON s.grid_id = a.grid_id
           AND s."timestamp" BETWEEN a."timestamp" - to_hours(24 * k.k + 1) AND a."timestamp" - to_hours(24 * k.k - 1)
         GROUP BY ALL),
again AS (SELECT a.grid_id, a."timestamp", a.alert_type, k.k, max(s."timestamp") AS t
          FROM alerts a, generate_series(1, 400) k(k) JOIN alerts s ON s.grid_id = a.grid_id AND s.alert_type = a.alert_type
            AND s."timestamp" BETWEEN a."timestamp" - to_hours(24 * k.k + 1) AND a."timestamp" - to_hours(24 * k.k - 1)
          GROUP BY ALL)
SELECT a.grid_id, a."timestamp", a.alert_type,
       (SELECT count(*) FROM seen s WHERE (s.grid_id, s."timestamp", s.alert_type) = (a.grid_id, a."timestamp", a.alert_type)) AS observed_days,
       (SELECT count(*) FROM again s WHERE (s.grid_id, s."timestamp", s.alert_type) = (a.grid_id, a."timestamp", a.alert_type)) AS recurring_days,
       (SELECT max(t) FROM again s WHERE (s.grid_id, s."timestamp", s.alert_type) = (a.grid_id, a."timestamp", a.alert_type)) AS last_seen
FROM alerts a"""


def alert_recurrence(spark: SparkSession, tables_dir: str, hours: float = 1) -> DataFrame:
    """Whether each alert's rule fired in its cell around the same hour on earlier days."""
    summary = inputs.summary_materialized(spark, tables_dir)
    return incidents.alert_recurrence(checkpointed(alerts.alerts_of(summary)), summary, hours)

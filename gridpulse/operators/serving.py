"""Point-in-time serving queries, returned as DataFrames.

``as_of`` defaults to the newest timestamp in the data and is resolved inside the plan as a
scalar subquery. Freshness is measured against an explicit ``now``, never the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.config import DEFAULTS, FEATURE_COLUMNS
from gridpulse.functions.time import add_hours, hours_between_seconds, ntz_literal
from gridpulse.operators.aggregation import as_of_column

HOTSPOT_REASON = "Grid ranked among highest activity levels for reporting interval."
SEVERITY_REASON = "Rule-based NP3 alert triggered due to elevated activity level."
MOVER_LABEL = "sharp increase vs baseline"


class UnknownGridError(LookupError):
    """Raised when a serving query names a cell that has no data."""


def hotspots_as_of(summary: DataFrame, as_of=None, limit: int = 10) -> DataFrame:
    """Cells with the highest total activity in exactly the as-of hour."""
    at = as_of_column(summary, as_of)
    return (
        summary.where(F.col("timestamp") == at)
        .orderBy(F.desc("total_activity"), "grid_id")
        .limit(limit)
        .select(
            "grid_id",
            "timestamp",
            "total_activity",
            F.col("total_sms").alias("sms_activity"),
            F.col("total_calls").alias("call_activity"),
            "internet_activity",
            F.lit("high_activity").alias("status"),
            F.lit(HOTSPOT_REASON).alias("reason"),
        )
    )


def severity_alerts(hotspots: DataFrame, severity: str | None = None, critical: float = DEFAULTS.severity_critical,
                    high: float = DEFAULTS.severity_high) -> DataFrame:
    """Hotspots banded critical / high / medium; the optional severity filter runs after the limit."""
    band = F.when(F.col("total_activity") >= critical, "critical").when(F.col("total_activity") >= high, "high").otherwise("medium")
    out = hotspots.select(
        "grid_id",
        "timestamp",
        band.alias("severity"),
        F.lit("open").alias("status"),
        "total_activity",
        "sms_activity",
        "call_activity",
        "internet_activity",
        F.lit(SEVERITY_REASON).alias("reason"),
    )
    if severity is not None:
        out = out.where(F.lower(F.col("severity")) == severity.lower())
    return out


def top_movers(features: DataFrame, as_of=None, limit: int = 10) -> DataFrame:
    """Largest activity growth at the as-of hour, with the implied baseline."""
    if not 1 <= limit <= 50:
        raise ValueError("limit must be within 1..50")
    at = as_of_column(features, as_of, "feature_timestamp")
    growth = F.col("activity_growth")
    return (
        features.where(F.col("feature_timestamp") == at)
        .orderBy(F.desc("activity_growth"), "grid_id")
        .limit(limit)
        .select(
            "grid_id",
            F.col("avg_activity").alias("current_activity"),
            F.when(growth != -1, F.col("avg_activity") / (growth + 1)).alias("baseline_activity"),
            growth.alias("growth"),
            F.lit(MOVER_LABEL).alias("label"),
        )
    )


def top_movers_ratio(summary: DataFrame, features_with_base: DataFrame, as_of=None, limit: int = 10) -> DataFrame:
    """The as-of hour's total over the cell's weekly base mean, largest first, nulls last."""
    at = as_of_column(summary, as_of)
    now_rows = summary.where(F.col("timestamp") == at).select("grid_id", "timestamp", "total_activity")
    bases = features_with_base.where(F.col("feature_timestamp") == at).select(
        "grid_id", F.col("feature_timestamp").alias("timestamp"), F.col("base_mean").alias("baseline_activity")
    )
    joined = now_rows.join(bases, ["grid_id", "timestamp"])
    growth = F.try_divide(F.col("total_activity"), F.nullif(F.col("baseline_activity"), F.lit(0.0)))
    return (
        joined.select("grid_id", "timestamp", "total_activity", "baseline_activity", growth.alias("growth"))
        .orderBy(F.desc_nulls_last("growth"), "grid_id")
        .limit(limit)
    )


def grid_activity(summary: DataFrame, grid_id: int, as_of=None, date: dt.date | str | None = None,
                  hour: int | None = None) -> DataFrame:
    """One cell's rows over [as_of - 23h, as_of], time ascending, nulls shown as 0."""
    cell = summary.where(F.col("grid_id") == grid_id)
    if cell.limit(1).count() == 0:
        raise UnknownGridError(f"grid {grid_id} has no activity")
    at = as_of_column(summary, as_of)
    rows = cell.where((F.col("timestamp") >= add_hours(at, -23)) & (F.col("timestamp") <= at))
    if date is not None:
        rows = rows.where(F.col("date") == F.lit(date).cast("date"))
    if hour is not None:
        rows = rows.where(F.col("hour") == hour)
    def zero(c):
        return F.coalesce(F.col(c), F.lit(0.0))

    return rows.orderBy("timestamp").select(
        "timestamp",
        zero("total_sms").alias("sms_activity"),
        zero("total_calls").alias("call_activity"),
        zero("internet_activity").alias("internet_activity"),
        zero("total_activity").alias("total_activity"),
    )


def data_quality_status(features: DataFrame) -> F.Column:
    """'ok' when every feature is a finite number, else 'degraded'."""
    finite = F.lit(True)
    for name in FEATURE_COLUMNS:
        v = F.col(name).cast("double")
        finite = finite & v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    return F.when(finite, "ok").otherwise("degraded")


def grid_features_lookup(features: DataFrame, grid_id: int, now: dt.datetime | str) -> DataFrame:
    """The cell's latest feature row with a quality status and its age in hours at ``now``."""
    latest = (
        features.where(F.col("grid_id") == grid_id)
        .groupBy("grid_id")
        .agg(F.max_by(F.struct(*[F.col(c) for c in ["feature_timestamp", *FEATURE_COLUMNS]]), "feature_timestamp").alias("r"))
        .select("grid_id", "r.*")
    )
    rows = latest.collect()
    if not rows:
        raise UnknownGridError(f"grid {grid_id} has no feature row")
    if any(rows[0][c] is None for c in FEATURE_COLUMNS):
        raise ValueError(f"grid {grid_id} has a missing feature in its latest row")
    now_col = ntz_literal(now)
    return latest.select(
        "grid_id",
        "feature_timestamp",
        *FEATURE_COLUMNS,
        data_quality_status(latest).alias("data_quality_status"),
        F.round(hours_between_seconds(now_col, F.col("feature_timestamp")), 2).alias("feature_freshness_hours"),
    )


def grid_location(dims_grid: DataFrame, grid_id: int) -> DataFrame:
    """The cell's centroid and polygon reference from the cell dimension."""
    row = dims_grid.where(F.col("grid_id") == grid_id)
    if row.limit(1).count() == 0:
        raise UnknownGridError(f"grid {grid_id} is not in the cell dimension")
    return row.select("grid_id", "centroid_latitude", "centroid_longitude", "geometry_reference")


def status_freshness(status: DataFrame | None, now: dt.datetime | str) -> DataFrame:
    """The last written run-health record and the age of its data in hours at ``now``.

    ``status`` holds records with ``generated_at``, ``healthy``, ``as_of`` and ``reasons``; when
    it is None or empty the result says that no status exists.
    """
    now_col = ntz_literal(now)
    if status is None or status.limit(1).count() == 0:
        spark = status.sparkSession if status is not None else SparkSession.getActiveSession()
        return spark.createDataFrame(
            [(False, None, None, ["no pipeline status has been recorded"])],
            "healthy boolean, as_of timestamp_ntz, freshness_hours double, reasons array<string>",
        )
    latest = status.agg(F.max_by(F.struct("healthy", "as_of", "reasons"), "generated_at").alias("r")).select("r.*")
    return latest.select(
        "healthy",
        F.col("as_of").cast("timestamp_ntz").alias("as_of"),
        F.round(hours_between_seconds(now_col, F.col("as_of").cast("timestamp_ntz")), 2).alias("freshness_hours"),
        "reasons",
    )


def grid_evidence(summary: DataFrame, features: DataFrame, scores: DataFrame, history: DataFrame, alerts: DataFrame,
                  risk: DataFrame | None, pipeline_healthy: bool | None, as_of=None) -> DataFrame:
    """One record per cell active at the as-of hour with everything an investigation needs.

    All inputs are computed from rows up to the as-of hour. Alerts of the as-of hour itself don't count as earlier. Earlier alerts are summarised (count per type, latest time) rather than listed, so a record
    stays small however long the history is.
    """
    at = as_of_column(summary, as_of)
    now_rows = summary.where(F.col("timestamp") == at).select("grid_id", "timestamp", F.col("total_activity").alias("current_activity"))
    base = scores.select("grid_id", "timestamp", "baseline_activity", "anomaly_score", "direction")
    feats = features.select("grid_id", F.col("feature_timestamp").alias("timestamp"), *FEATURE_COLUMNS)
    earlier = alerts.where(F.col("timestamp") < at).groupBy("grid_id").agg(
        F.count(F.lit(1)).alias("alerts_total"),
        F.count_if(F.col("alert_type") == "HIGH_ACTIVITY").alias("high_activity_alerts"),
        F.count_if(F.col("alert_type") == "ACTIVITY_DROP").alias("drop_alerts"),
        F.count_if(F.col("alert_type") == "ACTIVITY_SPIKE").alias("spike_alerts"),
        F.max("timestamp").alias("last_alert_at"),
    )
    out = now_rows.join(base, ["grid_id", "timestamp"], "left").join(feats, ["grid_id", "timestamp"], "left")
    out = out.join(history, "grid_id", "left").join(earlier, "grid_id", "left")
    if risk is not None:
        out = out.join(risk.select("grid_id", "timestamp", "risk_score", "risk_level"), ["grid_id", "timestamp"], "left")
    else:
        out = out.withColumns({"risk_score": F.lit(None).cast("double"), "risk_level": F.lit(None).cast("string")})
    out = out.withColumn("pipeline_healthy", F.lit(pipeline_healthy).cast("boolean"))
    payload = [c for c in out.columns if c != "grid_id"]
    return out.select("grid_id", *payload, F.to_json(F.struct(*payload)).alias("evidence_json"))


def latest_run_degraded(status: DataFrame | None) -> bool:
    """True when the newest run-health record is unhealthy or has rejected rows, or when none exists."""
    latest = None if status is None else status.agg(F.max_by(F.struct("healthy", "rows_rejected"), "generated_at")).first()[0]
    return latest is None or not latest["healthy"] or (latest["rows_rejected"] or 0) > 0


def incident_triage(summary: DataFrame, scores: DataFrame, alerts: DataFrame, degraded: bool, as_of=None,
                    threshold: float = DEFAULTS.anomaly_high_score) -> DataFrame:
    """Grade every cell active at the as-of hour from its anomaly score, the rules that fire and its last hour.

    A high score alone asks for attention; with a rule, or an hour after another high score, it is HIGH. When the latest
    pipeline run was degraded nothing is graded above ATTENTION. All inputs hold rows up to the as-of hour only.
    """
    at = as_of_column(summary, as_of)
    high = F.col("anomaly_score") > threshold
    history = scores.where(F.col("timestamp") < at).groupBy("grid_id").agg(
        F.count_if(high).alias("prior_high"), F.bool_or(high & (F.col("timestamp") == add_hours(at, -1))).alias("high_before")
    )
    fired = alerts.where(F.col("timestamp") == at).groupBy("grid_id").agg(F.sort_array(F.collect_set("alert_type")).alias("rules"))
    now = summary.where(F.col("timestamp") == at).select("grid_id", F.col("total_activity").alias("current_activity"))
    scored = scores.where(F.col("timestamp") == at).select("grid_id", "baseline_activity", "anomaly_score", "direction")
    rules = F.coalesce("rules", F.array().cast("array<string>"))
    fires = F.size(rules) > 0
    signal = (
        F.when(F.col("anomaly_score").isNull(), None)
        .when(high & (fires | F.coalesce("high_before", F.lit(False))), "HIGH")
        .when(high | fires, "ATTENTION")
        .otherwise("NORMAL")
    )
    graded = now.join(scored, "grid_id", "left").join(fired, "grid_id", "left").join(history, "grid_id", "left")
    return graded.select(
        "grid_id", "current_activity", "baseline_activity", "anomaly_score", "direction", rules.alias("rules"),
        F.coalesce("prior_high", F.lit(0)).alias("prior_high"), signal.alias("signal_severity"), F.lit(degraded).alias("degraded"),
    ).withColumn("severity", F.when(F.col("degraded") & (F.col("signal_severity") == "HIGH"), "ATTENTION").otherwise(F.col("signal_severity")))

"""Anomaly scoring against leave-one-out median baselines, and signal comparison.

A baseline is a ``DataFrame -> DataFrame`` function adding ``baseline_activity`` and
``baseline_confidence`` to the hourly summary; two are provided. Both compute the whole-cell
fallback first and the narrower group second: the second window's partitioning (cell plus hour
or date) is satisfied by the first one's (cell), so both run after a single shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.config import DEFAULTS
from gridpulse.functions.stats import leave_one_out_median

BASELINE_COLUMNS = ["grid_id", "timestamp", "current_activity", "baseline_activity", "baseline_confidence"]


def _baseline(summary: DataFrame, group_col: str) -> DataFrame:
    cell = leave_one_out_median(summary, ["grid_id"], "total_activity", "cell")
    both = leave_one_out_median(cell, ["grid_id", group_col], "total_activity", "grp")
    use_group = F.col("grp_n") > 0
    return both.select(
        "grid_id",
        "timestamp",
        F.col("total_activity").alias("current_activity"),
        F.when(use_group, F.col("grp_median")).otherwise(F.col("cell_median")).alias("baseline_activity"),
        F.when(use_group, F.col("grp_n")).otherwise(F.col("cell_n")).cast("int").alias("baseline_confidence"),
    )


def baseline_hour_of_day(summary: DataFrame) -> DataFrame:
    """Median of the cell's other rows at the same hour of day (any date); whole-cell fallback."""
    return _baseline(summary, "hour")


def baseline_within_day(summary: DataFrame) -> DataFrame:
    """Median of the cell's other rows on the same date; whole-cell fallback."""
    return _baseline(summary, "date")


BASELINES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "hour_of_day": baseline_hour_of_day,
    "within_day": baseline_within_day,
}


def anomaly_scores(baselines: DataFrame) -> DataFrame:
    """Deviation from the baseline, its direction and a readable reason; rows without a baseline dropped."""
    x, b = F.col("current_activity"), F.col("baseline_activity")
    pct = F.when(b > 0, (x - b) / b).otherwise(F.lit(0.0))
    scored = baselines.where(F.col("baseline_confidence") > 0).withColumn("pct_deviation", pct)
    def as_int(c):
        return F.bround(c, 0).cast("bigint")

    xi, bi, pi = as_int(x), as_int(b), as_int(F.abs(F.col("pct_deviation")) * 100)
    reason = (
        F.when(F.col("pct_deviation") > 0.5, F.format_string("Activity %d is %d%% above baseline %d", xi, pi, bi))
        .when(F.col("pct_deviation") < -0.5, F.format_string("Activity %d is %d%% below baseline %d", xi, pi, bi))
        .otherwise(F.format_string("Activity %d within normal range of baseline %d", xi, bi))
    )
    direction = F.when(x > b, "HIGH").when(x < b * 0.5, "LOW").otherwise("NORMAL")
    return scored.select(
        "grid_id",
        "timestamp",
        "current_activity",
        "baseline_activity",
        F.abs(x - b).alias("absolute_deviation"),
        "pct_deviation",
        direction.alias("direction"),
        F.abs(F.col("pct_deviation")).alias("anomaly_score"),
        "baseline_confidence",
        reason.alias("reason"),
    )


def anomaly_history(scores: DataFrame, threshold: float = DEFAULTS.anomaly_high_score) -> DataFrame:
    """Per cell: intervals scored, intervals above ``threshold`` and the largest score."""
    return scores.groupBy("grid_id").agg(
        F.count(F.lit(1)).alias("intervals_seen"),
        F.count_if(F.col("anomaly_score") > threshold).alias("high_intervals"),
        F.max("anomaly_score").alias("max_score"),
    )


def signal_comparison(scores: DataFrame, alerts: DataFrame, risk: DataFrame | None,
                      flag_score: float = DEFAULTS.anomaly_flag_score, class_cut: float = 0.5) -> DataFrame:
    """Anomaly flag, HIGH_ACTIVITY rule flag and classifier flag per scored cell-hour; missing = false."""
    rule = (
        alerts.where(F.col("alert_type") == "HIGH_ACTIVITY")
        .select("grid_id", "timestamp")
        .distinct()
        .withColumn("rule_flag", F.lit(True))
    )
    out = scores.select("grid_id", "timestamp", "anomaly_score").join(rule, ["grid_id", "timestamp"], "left")
    if risk is not None:
        classifier = risk.select("grid_id", "timestamp", (F.col("risk_score") > class_cut).alias("classifier_flag"))
        out = out.join(classifier, ["grid_id", "timestamp"], "left")
    else:
        out = out.withColumn("classifier_flag", F.lit(None).cast("boolean"))
    return out.select(
        "grid_id",
        "timestamp",
        "anomaly_score",
        (F.col("anomaly_score") > flag_score).alias("anomaly_flag"),
        F.coalesce(F.col("rule_flag"), F.lit(False)).alias("rule_flag"),
        F.coalesce(F.col("classifier_flag"), F.lit(False)).alias("classifier_flag"),
    )


def signal_agreement(comparison: DataFrame) -> DataFrame:
    """Agreement counts and percentages: all three flags, and each pair."""
    a, r, c = F.col("anomaly_flag"), F.col("rule_flag"), F.col("classifier_flag")
    checks = {
        "all_three": (a == r) & (r == c),
        "anomaly_vs_rule": a == r,
        "anomaly_vs_classifier": a == c,
        "rule_vs_classifier": r == c,
    }
    counts = comparison.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(v).alias(k) for k, v in checks.items()])
    rows = F.inline(F.array(*[F.struct(F.lit(k).alias("comparison"), F.col(k).alias("agree_count")) for k in checks]))
    return counts.select("n", rows).select(
        "comparison",
        F.col("agree_count").cast("bigint"),
        F.try_divide(F.col("agree_count") * 100.0, F.col("n")).alias("agree_pct"),
        F.col("n").cast("bigint").alias("total_rows"),
    )


def signal_disagreements(comparison: DataFrame) -> DataFrame:
    """The cell-hours where the three flags are not all equal."""
    a, r, c = F.col("anomaly_flag"), F.col("rule_flag"), F.col("classifier_flag")
    return comparison.where(~((a == r) & (r == c)))

"""Rule alerts over cell-hours.

Cells are judged per day: the group of a row is (grid_id, date). Groups whose total reaches the
activity floor (a percentile of all group totals) are kept; inside a kept group each row gets a
leave-one-out median baseline and the value of the group's previous row, and three independent
strict rules fire. The floor and the kept groups come from the same stored totals: a sum computed
twice may differ in its last bit and lose the group that sits at the floor. A group holds at most one
day of a cell's hours, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.config import DEFAULTS
from gridpulse.functions.stats import approx_quantile, exact_quantiles, leave_one_out_median
from gridpulse.session import checkpointed

GROUP = ["grid_id", "date"]

# Alert types and their fixed reasons.
HIGH_ACTIVITY = "HIGH_ACTIVITY"
ACTIVITY_DROP = "ACTIVITY_DROP"
ACTIVITY_SPIKE = "ACTIVITY_SPIKE"
REASONS = {
    HIGH_ACTIVITY: "Current activity exceeds 2x baseline",
    ACTIVITY_DROP: "Current activity below 50% of baseline",
    ACTIVITY_SPIKE: "Current activity increased more than 50% from previous hour",
}


def group_totals(summary: DataFrame) -> DataFrame:
    """Total activity of each cell-day, stored so that every use sees the same values."""
    return checkpointed(summary.groupBy(*GROUP).agg(F.sum("total_activity").alias("group_total")))


def floor_value(totals: DataFrame, quantile: float = DEFAULTS.floor_quantile, approximate: bool = False,
                relative_error: float = 0.001) -> float | None:
    """The activity floor: a percentile of the cell-day totals (exact unless ``approximate``)."""
    if approximate:
        return approx_quantile(totals, "group_total", quantile, relative_error)
    return exact_quantiles(totals, "group_total", [quantile])[0]


def activity_floor(totals: DataFrame, floor: float | None) -> DataFrame:
    """Cell-days whose total reaches the floor, with the floor itself."""
    return (
        totals.where(F.col("group_total") >= F.lit(floor))
        .select("grid_id", "date", "group_total", F.lit(floor).cast("double").alias("floor"))
    )


def kept_rows(summary: DataFrame, totals: DataFrame, floor: float | None) -> DataFrame:
    """Summary rows of cell-days whose total reaches the floor."""
    return summary.join(totals.where(F.col("group_total") >= F.lit(floor)).select(*GROUP), GROUP, "left_semi")


def with_alert_inputs(kept: DataFrame) -> DataFrame:
    """Add ``baseline_activity`` (leave-one-out median of the group) and ``prev_hour_activity``."""
    prev = F.lag("total_activity").over(Window.partitionBy(*GROUP).orderBy("timestamp"))
    out = leave_one_out_median(kept, GROUP, "total_activity", "loo")
    return out.withColumnRenamed("loo_median", "baseline_activity").drop("loo_n").withColumn("prev_hour_activity", prev)


def alert_baseline(kept: DataFrame) -> DataFrame:
    return with_alert_inputs(kept).select(
        "grid_id", "timestamp", F.col("total_activity").alias("current_activity"), "baseline_activity"
    )


def previous_hour_activity(kept: DataFrame) -> DataFrame:
    return with_alert_inputs(kept).select(
        "grid_id", "timestamp", F.col("total_activity").alias("current_activity"), "prev_hour_activity"
    )


def rule_alerts(inputs: DataFrame, high_factor: float = DEFAULTS.high_activity_factor,
                drop_factor: float = DEFAULTS.drop_factor, spike_factor: float = DEFAULTS.spike_factor) -> DataFrame:
    """One row per rule that fires; strict comparisons, a null operand never fires."""
    x, b, p = F.col("total_activity"), F.col("baseline_activity"), F.col("prev_hour_activity")
    rules = [
        (HIGH_ACTIVITY, x > b * high_factor),
        (ACTIVITY_DROP, x < b * drop_factor),
        (ACTIVITY_SPIKE, x > p * spike_factor),
    ]
    fired = F.array_compact(
        F.array(
            *[
                F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(kind).alias("alert_type"), F.lit(REASONS[kind]).alias("reason")))
                for kind, cond in rules
            ]
        )
    )
    return (
        inputs.select("grid_id", "timestamp", "total_activity", "baseline_activity", F.explode(fired).alias("a"))
        .select(
            "grid_id",
            "timestamp",
            F.col("a.alert_type").alias("alert_type"),
            F.col("total_activity").alias("current_activity"),
            "baseline_activity",
            F.col("a.reason").alias("reason"),
        )
    )


def alerts_of(summary: DataFrame) -> DataFrame:
    """The rule alerts of an hourly summary, with the activity floor of its own cell-days."""
    totals = group_totals(summary)
    return rule_alerts(with_alert_inputs(kept_rows(summary, totals, floor_value(totals))))


def alerts_by_type(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("alert_type").agg(F.count(F.lit(1)).alias("alert_count"))


def top_alerted_grids(alerts: DataFrame, k: int = 10) -> DataFrame:
    return (
        alerts.groupBy("grid_id")
        .agg(F.count(F.lit(1)).alias("alert_count"))
        .orderBy(F.desc("alert_count"), "grid_id")
        .limit(k)
    )


def alert_ratio(alerts: DataFrame, kept: DataFrame) -> DataFrame:
    """Alert rows per kept cell-hour; null when no cell-hour is kept."""
    cell_hours = kept.agg(F.count(F.lit(1))).scalar()
    return alerts.agg(F.count(F.lit(1)).alias("alert_rows")).select(
        "alert_rows",
        cell_hours.alias("cell_hours"),
        F.try_divide(F.col("alert_rows").cast("double"), cell_hours).alias("alert_ratio"),
    )

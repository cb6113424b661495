"""Events that last: anomalous hours merged into incidents, and alerts that return at the same hour of day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.config import DEFAULTS
from gridpulse.functions.components import connected_components
from gridpulse.functions.time import epoch_seconds
from gridpulse.session import checkpointed

DAY, HOUR = 86_400, 3_600


def linked_flags(flags: DataFrame, pairs: DataFrame, hours: float) -> DataFrame:
    """Links ``a, b`` between flags at most ``hours`` apart in the same cell or in neighbouring ones.

    Time is cut into slots of that length, so a flag meets only those of its own slot and the next.
    """
    length = int(hours * HOUR) or 1
    slot = F.floor(F.col("second") / length)
    beside = pairs.unionByName(flags.select("grid_id", F.col("grid_id").alias("neighbour_id")).distinct())
    earlier = flags.join(beside, "grid_id").select(
        F.col("flag").alias("a"), F.col("second").alias("from"), "neighbour_id", F.explode(F.array(slot, slot + 1)).alias("slot")
    )
    later = flags.select(F.col("flag").alias("b"), "second", F.col("grid_id").alias("neighbour_id"), slot.alias("slot"))
    age = F.col("second") - F.col("from")
    return earlier.join(later, ["neighbour_id", "slot"]).where((age >= 0) & (age <= hours * HOUR) & (F.col("a") != F.col("b"))).select("a", "b")


def anomaly_incidents(scores: DataFrame, pairs: DataFrame, threshold: float = DEFAULTS.anomaly_high_score, hours: float = 1) -> DataFrame:
    """One row per group of high scores that touch in time and place, directly or through others.

    ``pairs`` has the neighbouring cells both ways. A score that touches no other is an incident of its own.
    """
    high = scores.where(F.col("anomaly_score") > threshold).select("grid_id", "timestamp", "current_activity", epoch_seconds(F.col("timestamp")).alias("second"))
    # stored once, as the numbers would differ when computed again
    flags = checkpointed(high.withColumn("flag", F.monotonically_increasing_id()))
    groups = connected_components(linked_flags(flags, pairs, hours)).withColumnRenamed("id", "flag")
    first, peak = F.struct("timestamp", "grid_id"), F.struct("current_activity", -F.col("second"), -F.col("grid_id"))
    return (
        flags.join(groups, "flag", "left")
        .groupBy(F.coalesce("component", "flag").alias("incident"))
        .agg(
            F.min(first).alias("first"),
            F.max("timestamp").alias("incident_end"),
            F.count(F.lit(1)).alias("flags"),
            F.count_distinct("grid_id").alias("cells"),
            F.max("current_activity").alias("peak_activity"),
            F.max_by("grid_id", peak).alias("peak_grid_id"),
        )
        .select(
            F.col("first.timestamp").alias("incident_start"), F.col("first.grid_id").alias("first_grid_id"),
            "incident_end", "flags", "cells", "peak_activity", "peak_grid_id",
        )
    )


def _phases(alerts: DataFrame, summary: DataFrame, reach: int) -> DataFrame:
    """Times of day of rows (``seen``) within ``reach`` seconds of the time of day of an alert (``phase``), also across midnight."""
    phase = F.pmod(epoch_seconds(F.col("timestamp")), F.lit(DAY))
    slots = max(1, DAY // max(reach, 1))
    slot = F.least(F.floor(F.col("at") / max(reach, 1)), F.lit(slots - 1))
    near = F.explode(F.array_distinct(F.transform(F.array(*[F.lit(i) for i in (-2, -1, 0, 1, 2)]), lambda i: F.pmod(slot + i, F.lit(slots)))))
    wanted = alerts.select(phase.alias("at")).distinct().select(F.col("at").alias("phase"), near.alias("slot"))
    seen = summary.select(phase.alias("at")).distinct().select(F.col("at").alias("seen"), slot.alias("slot"))
    apart = F.abs(F.col("phase") - F.col("seen"))
    return wanted.join(seen, "slot").where(F.least(apart, DAY - apart) <= reach).select("phase", "seen")


def _day(second: Column, phase: Column) -> Column:
    """Number of the day whose slot around ``phase`` holds ``second``."""
    return F.floor((second - phase + DAY // 2) / DAY)


def alert_recurrence(alerts: DataFrame, summary: DataFrame, hours: float = 1) -> DataFrame:
    """For each alert the earlier days on which its cell was observed around this time of day, and alerted by the same rule.

    Rows are listed under the times of day that they are near to, one entry per cell, time of day and day. A running count over the
    days then answers all alerts at once, so the work grows with the rows and not with pairs of alert and day.
    """
    phases = checkpointed(_phases(alerts, summary, int(hours * HOUR)))
    second = epoch_seconds(F.col("timestamp"))

    def running(rows: DataFrame, keys: list[str]) -> DataFrame:
        near = rows.select(*keys, "timestamp", second.alias("second"), F.pmod(second, F.lit(DAY)).alias("seen")).join(phases, "seen")
        days = near.groupBy(*keys, "phase", _day(F.col("second"), F.col("phase")).alias("day")).agg(F.max("timestamp").alias("latest"))
        before = Window.partitionBy(*keys, "phase").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        return days.select(*keys, "phase", "day", F.count("latest").over(before).alias("days"), F.max("latest").over(before).alias("last"))

    phase = F.pmod(second, F.lit(DAY))
    asked = alerts.select("grid_id", "timestamp", "alert_type", phase.alias("phase"), _day(second, phase).alias("day"))
    observed = running(summary, ["grid_id"]).select("grid_id", "phase", "day", F.col("days").alias("observed_days"))
    fired = running(alerts, ["grid_id", "alert_type"])
    return asked.join(observed, ["grid_id", "phase", "day"]).join(fired, ["grid_id", "alert_type", "phase", "day"]).select(
        "grid_id", "timestamp", "alert_type", "observed_days", F.col("days").alias("recurring_days"), F.col("last").alias("last_seen")
    )

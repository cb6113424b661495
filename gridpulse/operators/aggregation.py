"""Aggregations over clean rows and the hourly cell summary.

All are hash aggregates with a partial (map-side) stage: raw rows are pre-aggregated per task
before the shuffle, so a busy cell or country never sends its raw rows to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.config import MEASURES
from gridpulse.functions.time import ntz_literal
from gridpulse.operators.cleaning import with_totals

SUMMARY_COLUMNS = ["timestamp", "grid_id", *MEASURES, "total_sms", "total_calls", "total_activity", "date", "hour"]
FOUR_SUMS = ["total_sms", "total_calls", "internet_activity", "total_activity"]


def hourly_grid_summary(clean: DataFrame) -> DataFrame:
    """One row per (grid_id, timestamp): measures summed over country codes, totals derived.

    Timestamps are not truncated; a half-hour timestamp forms its own row.
    """
    summed = clean.groupBy("grid_id", "timestamp").agg(*[F.sum(m).alias(m) for m in MEASURES])
    return (
        with_totals(summed)
        .withColumns({"date": F.to_date("timestamp"), "hour": F.hour("timestamp")})
        .select(*SUMMARY_COLUMNS)
    )


def _sum_four(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in FOUR_SUMS]).select(*keys, *FOUR_SUMS)


def daily_traffic_summary(summary: DataFrame) -> DataFrame:
    """Network-wide SMS, call, internet and total activity per date."""
    return _sum_four(summary, ["date"])


def daily_activity_by_grid(summary: DataFrame) -> DataFrame:
    """Total activity per (date, grid_id)."""
    return summary.groupBy("date", "grid_id").agg(F.sum("total_activity").alias("daily_activity"))


def grid_hour_analytics(clean: DataFrame) -> DataFrame:
    """The four sums by (date, hour of day, grid_id): sub-hourly rows join their hour."""
    return _sum_four(clean, ["date", "hour", "grid_id"])


def grid_summary(grid_hours: DataFrame) -> DataFrame:
    """The four sums per cell over the whole period."""
    return _sum_four(grid_hours, ["grid_id"])


def usage_kpis(clean: DataFrame, grid_hours: DataFrame) -> DataFrame:
    """Clean record count and distinct cells, plus max / mean / min cell-hour total activity."""
    records = clean.agg(
        F.count(F.lit(1)).alias("total_records"), F.count_distinct("grid_id").alias("distinct_grids"), F.lit(1).alias("__k")
    )
    spread = grid_hours.agg(
        F.max("total_activity").alias("max_activity"),
        F.avg("total_activity").alias("mean_activity"),
        F.min("total_activity").alias("min_activity"),
        F.lit(1).alias("__k"),
    )
    return records.join(spread, "__k").select(
        "total_records", "distinct_grids", "max_activity", "mean_activity", "min_activity"
    )


def internet_share(summary: DataFrame) -> DataFrame:
    """Σ internet / Σ total over all rows; null when the total is 0 or there are no rows."""
    return summary.agg(
        F.try_divide(F.sum("internet_activity"), F.sum("total_activity")).cast("double").alias("internet_share")
    )


def hourly_trend(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Total activity by hour of day from the warehouse fact and time dimension, hour ascending."""
    return (
        fact.join(dim_time.select("time_key", "hour"), "time_key")
        .groupBy("hour")
        .agg(F.sum("total_activity").alias("total_activity"))
        .orderBy("hour")
    )


def as_of_column(summary: DataFrame, as_of: dt.datetime | str | None, ts_col: str = "timestamp") -> Column:
    """The given as-of time, else the newest timestamp of ``summary``, as a scalar column.

    The default is a scalar subquery, so it stays inside the plan and is evaluated once.
    """
    if as_of is not None:
        return ntz_literal(as_of)
    return summary.agg(F.max(ts_col)).scalar()


def network_summary(summary: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Total activity, active cells, busiest hour of day and busiest cell over history up to as_of.

    One pass with grouping sets (by hour, by cell); each figure is 0 when no row qualifies. With
    the default as_of (the newest timestamp) every row qualifies, so no filter and no separate
    pass for the newest timestamp are needed: it is taken in the same aggregate.
    """
    rows = summary if as_of is None else summary.where(F.col("timestamp") <= ntz_literal(as_of))
    sets = rows.groupingSets([["hour"], ["grid_id"]], "hour", "grid_id").agg(
        F.sum("total_activity").alias("s"), F.max("timestamp").alias("newest"), F.grouping_id().alias("gid")
    )
    by_hour = F.col("gid") == 1  # grid_id aggregated away: a per-hour row
    by_grid = F.col("gid") == 2  # hour aggregated away: a per-cell row
    final = sets.agg(
        F.max("newest").alias("newest"),
        F.sum(F.when(by_grid, F.col("s"))).alias("total_activity"),
        F.count_if(by_grid).alias("active_grids"),
        F.max_by(F.when(by_hour, F.col("hour")), F.when(by_hour, F.struct(F.col("s"), -F.col("hour")))).alias("peak_hour"),
        F.max_by(F.when(by_grid, F.col("grid_id")), F.when(by_grid, F.struct(F.col("s"), -F.col("grid_id")))).alias("top_grid"),
    )
    as_of_col = F.col("newest") if as_of is None else ntz_literal(as_of)
    return final.select(
        as_of_col.alias("as_of"),
        F.coalesce(F.col("total_activity"), F.lit(0.0)).alias("total_activity"),
        F.col("active_grids").cast("bigint").alias("active_grids"),
        F.coalesce(F.col("peak_hour"), F.lit(0)).cast("int").alias("peak_hour"),
        F.coalesce(F.col("top_grid"), F.lit(0)).cast("bigint").alias("top_grid"),
    )

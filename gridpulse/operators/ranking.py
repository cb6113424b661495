"""Top-k reports. Every ordering ends with the row's key, so ties resolve the same way each run.

``orderBy(...).limit(k)`` plans as a TakeOrderedAndProject: each task keeps its own top k and
only k rows per task reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def hotspot_ranking(daily_by_grid: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest cell-days; a cell may appear on several days."""
    return daily_by_grid.orderBy(F.desc("daily_activity"), "grid_id", "date").limit(k).select(
        "date", "grid_id", "daily_activity"
    )


def peak_hour(summary: DataFrame) -> DataFrame:
    """The (date, hour of day) with the largest network-wide activity."""
    return (
        summary.groupBy("date", "hour")
        .agg(F.sum("total_activity").alias("hourly_activity"))
        .orderBy(F.desc("hourly_activity"), "date", "hour")
        .limit(1)
    )


def cell_totals(summary: DataFrame) -> DataFrame:
    return summary.groupBy("grid_id").agg(F.sum("total_activity").alias("total_activity"))


def top_hotspots_geo(summary: DataFrame, lookup: DataFrame, k: int = 10) -> DataFrame:
    """Top k cells by all-period activity, then their polygons (null when a cell has none).

    Ranking happens before the join. The lookup is first cut to the kept cells with a semi-join
    against the k ids, so both joined sides are bounded by k.
    """
    top = cell_totals(summary).orderBy(F.desc("total_activity"), "grid_id").limit(k)
    # the id side holds at most k rows
    polygons = lookup.join(F.broadcast(top.select("grid_id")), "grid_id", "left_semi")
    return top.join(polygons, "grid_id", "left").select("grid_id", "total_activity", "feature_id", "geometry")


def top_grids(fact: DataFrame, dim_grid: DataFrame, k: int = 10) -> DataFrame:
    """Top k cells present in the cell dimension, with centroids; aggregate before the join."""
    totals = fact.groupBy("grid_id").agg(F.sum("total_activity").alias("total_activity"))
    known = totals.join(dim_grid.select("grid_id", "centroid_latitude", "centroid_longitude"), "grid_id")
    return known.orderBy(F.desc("total_activity"), "grid_id").limit(k).select(
        "grid_id", "total_activity", "centroid_latitude", "centroid_longitude"
    )


def internet_heavy_cells(summary: DataFrame, k: int = 20) -> DataFrame:
    """Cell-hours where internet is the majority of activity, largest share first."""
    ratio = F.col("internet_activity") / F.col("total_activity")
    return (
        summary.where((F.col("total_activity") > 0) & (F.col("internet_activity") > 0.5 * F.col("total_activity")))
        .select("grid_id", "timestamp", "internet_activity", "total_activity", F.round(ratio, 4).alias("internet_share"))
        .orderBy(F.desc("internet_share"), "grid_id", "timestamp")
        .limit(k)
    )


def internet_heavy_hours(summary: DataFrame, k: int = 20) -> DataFrame:
    """Timestamps with the most network-wide internet activity."""
    return (
        summary.groupBy("timestamp")
        .agg(F.sum("internet_activity").alias("internet_activity"))
        .orderBy(F.desc("internet_activity"), "timestamp")
        .limit(k)
    )


def busiest_record(clean: DataFrame) -> DataFrame:
    """The single per-country row with the largest total activity."""
    return (
        clean.select("timestamp", "grid_id", "country_code", "total_activity")
        .orderBy(F.desc("total_activity"), "grid_id", "timestamp", F.asc_nulls_last("country_code"))
        .limit(1)
    )

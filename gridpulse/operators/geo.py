"""Geography: polygons attached to activity, coverage, centroids and the map status layer.

The grid lookup has one row per usable feature and grows with the number of cells only, never
with time. Joins carry no hint: adaptive execution broadcasts the lookup while it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.geometry import outer_ring, ring_bbox_center, ring_vertex_mean


def usable_features(features: DataFrame) -> DataFrame:
    """Features with a cell id, a geometry and coordinates (the rows the lookup keeps)."""
    return features.where(
        F.col("properties.cellId").isNotNull() & F.col("geometry").isNotNull() & F.col("geometry.coordinates").isNotNull()
    )


def geo_enrich(summary: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join of the hourly summary to the lookup; unmatched rows keep null geometry."""
    return summary.join(lookup, "grid_id", "left").select(
        "timestamp",
        "grid_id",
        "total_sms",
        "total_calls",
        "internet_activity",
        "total_activity",
        "date",
        "hour",
        "feature_id",
        "geometry",
    )


def active_cells(summary: DataFrame) -> DataFrame:
    return summary.select("grid_id").distinct()


def unmatched_grids(summary: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct active cells with no lookup row."""
    return active_cells(summary).join(lookup.select("grid_id"), "grid_id", "left_anti")


def geo_coverage(summary: DataFrame, lookup: DataFrame) -> DataFrame:
    """Active, matched and unmatched cell counts and the matched percentage (2 decimals)."""
    matched_ids = lookup.select("grid_id").distinct().withColumn("__matched", F.lit(1))
    counts = active_cells(summary).join(matched_ids, "grid_id", "left").agg(
        F.count(F.lit(1)).alias("active_grids"), F.count("__matched").alias("matched_grids")
    )
    return counts.select(
        F.col("active_grids").cast("bigint"),
        F.col("matched_grids").cast("bigint"),
        (F.col("active_grids") - F.col("matched_grids")).cast("bigint").alias("unmatched_grids"),
        F.coalesce(F.round(F.try_divide(F.col("matched_grids") * 100.0, F.col("active_grids")), 2), F.lit(0.0))
        .cast("double")
        .alias("coverage_pct"),
    )


def grid_centroids(features: DataFrame) -> DataFrame:
    """Plain mean of the outer ring's stored points (closing point included) per usable feature."""
    lon, lat = ring_vertex_mean(outer_ring(F.col("geometry")))
    return usable_features(features).select(
        F.col("properties.cellId").cast("bigint").alias("grid_id"),
        F.col("id").cast("bigint").alias("feature_id"),
        lon.alias("centroid_longitude"),
        lat.alias("centroid_latitude"),
    )


def grid_bbox_centers(features: DataFrame) -> DataFrame:
    """Bounding-box midpoint of the outer ring per usable feature."""
    lon, lat = ring_bbox_center(outer_ring(F.col("geometry")))
    return usable_features(features).select(
        F.col("properties.cellId").cast("bigint").alias("grid_id"),
        F.col("id").cast("bigint").alias("feature_id"),
        lon.alias("center_longitude"),
        lat.alias("center_latitude"),
    )


# Status levels of the map layer, worst last.
STATUS_RANK = {"ATTENTION": 1, "HIGH": 2}


def grid_status_layer(hotspots: DataFrame, alerts_now: DataFrame, lookup: DataFrame) -> DataFrame:
    """Worst flag per flagged cell (hotspot = ATTENTION; HIGH_ACTIVITY alert = HIGH, other alerts
    ATTENTION), joined to the cell's polygons; cells without a polygon are left out."""
    flags = hotspots.select("grid_id", F.lit(1).alias("rank")).unionByName(
        alerts_now.select("grid_id", F.when(F.col("alert_type") == "HIGH_ACTIVITY", 2).otherwise(1).alias("rank"))
    )
    worst = flags.groupBy("grid_id").agg(F.max("rank").alias("rank"))
    level = F.when(F.col("rank") == 2, "HIGH").otherwise("ATTENTION")
    return worst.join(lookup, "grid_id").select("grid_id", level.alias("level"), "feature_id", "geometry")

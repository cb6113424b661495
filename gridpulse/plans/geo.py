"""Table-level geography queries: lookup, enrichment, coverage, centroids, hotspots with polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators import geo, ranking
from gridpulse.plans import inputs
from gridpulse.plans.activity import SUMMARY_CTE

# DuckDB statement of the grid lookup: one row per usable feature, geometry as JSON text.
LOOKUP_CTE = r"""
lookup AS (
  SELECT properties.cellId AS grid_id, id AS feature_id,
         to_json({'type': geometry.type, 'coordinates': geometry.coordinates}) AS geometry
  FROM grid_polygons
  WHERE properties.cellId IS NOT NULL AND geometry IS NOT NULL AND geometry.coordinates IS NOT NULL)"""

READ_GRID_GEOJSON_SQL = "WITH " + LOOKUP_CTE + "\nSELECT grid_id, feature_id, geometry FROM lookup"

GEO_ENRICH_SQL = "WITH " + SUMMARY_CTE + "," + LOOKUP_CTE + r"""
SELECT s."timestamp", s.grid_id, s.total_sms, s.total_calls, s.internet_activity, s.total_activity, s."date", s."hour",
       l.feature_id, l.geometry
FROM summary s LEFT JOIN lookup l ON s.grid_id = l.grid_id"""

UNMATCHED_GRIDS_SQL = "WITH " + SUMMARY_CTE + "," + LOOKUP_CTE + r"""
SELECT DISTINCT s.grid_id FROM summary s WHERE NOT EXISTS (SELECT 1 FROM lookup l WHERE l.grid_id = s.grid_id)"""

GEO_COVERAGE_SQL = "WITH " + SUMMARY_CTE + "," + LOOKUP_CTE + r""",
active AS (SELECT DISTINCT grid_id FROM summary),
flags AS (SELECT a.grid_id, EXISTS (SELECT 1 FROM lookup l WHERE l.grid_id = a.grid_id) AS m FROM active a)
SELECT count(*) AS active_grids, count(*) FILTER (WHERE m) AS matched_grids,
       count(*) FILTER (WHERE NOT m) AS unmatched_grids,
       CAST(coalesce(round(100.0 * count(*) FILTER (WHERE m) / nullif(count(*), 0), 2), 0) AS DOUBLE) AS coverage_pct
FROM flags"""

GRID_CENTROIDS_SQL = r"""
SELECT properties.cellId AS grid_id, id AS feature_id,
       list_avg(list_transform(geometry.coordinates[1], lambda p: p[1])) AS centroid_longitude,
       list_avg(list_transform(geometry.coordinates[1], lambda p: p[2])) AS centroid_latitude
FROM grid_polygons
WHERE properties.cellId IS NOT NULL AND geometry IS NOT NULL AND geometry.coordinates IS NOT NULL"""

GRID_BBOX_CENTERS_SQL = r"""
SELECT properties.cellId AS grid_id, id AS feature_id,
       (list_min(list_transform(geometry.coordinates[1], lambda p: p[1]))
        + list_max(list_transform(geometry.coordinates[1], lambda p: p[1]))) / 2 AS center_longitude,
       (list_min(list_transform(geometry.coordinates[1], lambda p: p[2]))
        + list_max(list_transform(geometry.coordinates[1], lambda p: p[2]))) / 2 AS center_latitude
FROM grid_polygons
WHERE properties.cellId IS NOT NULL AND geometry IS NOT NULL AND geometry.coordinates IS NOT NULL"""

TOP_HOTSPOTS_GEO_SQL = "WITH " + SUMMARY_CTE + "," + LOOKUP_CTE + r""",
top AS (SELECT grid_id, sum(total_activity) AS total_activity FROM summary GROUP BY grid_id
        ORDER BY total_activity DESC, grid_id LIMIT 10)
SELECT t.grid_id, t.total_activity, l.feature_id, l.geometry FROM top t LEFT JOIN lookup l ON t.grid_id = l.grid_id"""


def read_grid_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lookup row per usable feature; fails when none remains."""
    return inputs.lookup(spark, tables_dir)


def geo_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.geo_enrich(inputs.summary(spark, tables_dir), inputs.lookup(spark, tables_dir))


def unmatched_grids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.unmatched_grids(inputs.summary(spark, tables_dir), inputs.lookup(spark, tables_dir))


def geo_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.geo_coverage(inputs.summary(spark, tables_dir), inputs.lookup(spark, tables_dir))


def grid_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.grid_centroids(inputs.grid_features(spark, tables_dir))


def grid_bbox_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.grid_bbox_centers(inputs.grid_features(spark, tables_dir))


def top_hotspots_geo(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ranking.top_hotspots_geo(inputs.summary(spark, tables_dir), inputs.lookup(spark, tables_dir), k)

"""Star-schema queries and the warehouse load job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators import aggregation, ranking, warehouse
from gridpulse.plans import inputs
from gridpulse.plans.activity import SUMMARY_CTE
from gridpulse.session import new_run_dir
from gridpulse.sources.sinks import publish_table

DIM_GRID_CTE = r"""
chosen AS (
  SELECT properties.cellId AS grid_id, arg_min(geometry, id) AS geometry
  FROM grid_polygons WHERE properties.cellId IS NOT NULL GROUP BY properties.cellId),
dim_grid AS (
  SELECT grid_id,
         list_avg(list_transform(geometry.coordinates[1], lambda p: p[2])) AS centroid_latitude,
         list_avg(list_transform(geometry.coordinates[1], lambda p: p[1])) AS centroid_longitude,
         'grid.geojson#' || CAST(grid_id AS VARCHAR) AS geometry_reference
  FROM chosen)"""

DIM_TIME_CTE = r"""
dim_time AS (
  SELECT row_number() OVER (ORDER BY "timestamp") AS time_key, "timestamp",
         CAST("timestamp" AS DATE) AS "date", CAST(year("timestamp") AS INTEGER) AS "year",
         CAST(month("timestamp") AS INTEGER) AS "month", CAST(day("timestamp") AS INTEGER) AS "day",
         CAST(hour("timestamp") AS INTEGER) AS "hour", CAST(dayofweek("timestamp") + 1 AS INTEGER) AS day_of_week,
         dayname("timestamp") AS day_name
  FROM (SELECT DISTINCT "timestamp" FROM summary WHERE "timestamp" IS NOT NULL))"""

FACT_CTE = r"""
fact AS (
  SELECT t.time_key, s.grid_id, s.sms_in, s.sms_out, s.call_in, s.call_out, s.internet_activity,
         s.total_sms, s.total_calls, s.total_activity
  FROM summary s JOIN dim_time t ON s."timestamp" = t."timestamp")"""

DIM_GRID_SQL = "WITH " + DIM_GRID_CTE + "\nSELECT * FROM dim_grid"

DIM_TIME_SQL = "WITH " + SUMMARY_CTE + "," + DIM_TIME_CTE + "\nSELECT * FROM dim_time"

WAREHOUSE_LOAD_SQL = "WITH " + SUMMARY_CTE + "," + DIM_TIME_CTE + "," + FACT_CTE + "\nSELECT * FROM fact"

HOURLY_TREND_SQL = "WITH " + SUMMARY_CTE + "," + DIM_TIME_CTE + "," + FACT_CTE + r"""
SELECT t."hour", sum(f.total_activity) AS total_activity FROM fact f JOIN dim_time t USING (time_key)
GROUP BY t."hour" ORDER BY t."hour" """

TOP_GRIDS_SQL = "WITH " + SUMMARY_CTE + "," + DIM_TIME_CTE + "," + FACT_CTE + "," + DIM_GRID_CTE + r"""
SELECT f.grid_id, sum(f.total_activity) AS total_activity, any_value(g.centroid_latitude) AS centroid_latitude,
       any_value(g.centroid_longitude) AS centroid_longitude
FROM fact f JOIN dim_grid g ON f.grid_id = g.grid_id GROUP BY f.grid_id
ORDER BY total_activity DESC, f.grid_id LIMIT 10"""

FACT_SURROGATE_KEYS_SQL = "WITH " + SUMMARY_CTE + "," + DIM_GRID_CTE + r""",
tk AS (SELECT "timestamp", row_number() OVER (ORDER BY "timestamp") AS time_key
       FROM (SELECT DISTINCT "timestamp" FROM summary WHERE "timestamp" IS NOT NULL)),
gk AS (SELECT grid_id, row_number() OVER (ORDER BY grid_id) AS grid_key FROM dim_grid)
SELECT tk.time_key, gk.grid_key, s.grid_id, s."hour" AS hour_of_day, CAST(isodow(s."timestamp") AS INTEGER) AS day_of_week,
       s.sms_in, s.sms_out, s.call_in, s.call_out, s.internet_activity, s.total_sms, s.total_calls, s.total_activity
FROM summary s LEFT JOIN tk ON s."timestamp" = tk."timestamp" LEFT JOIN gk ON s.grid_id = gk.grid_id"""

WAREHOUSE_CHECKS_SQL = "WITH " + SUMMARY_CTE + "," + DIM_TIME_CTE + "," + FACT_CTE + "," + DIM_GRID_CTE + r""",
c AS (SELECT (SELECT count(*) FROM fact) AS f, (SELECT count(*) FROM dim_grid) AS g,
             (SELECT count(DISTINCT grid_id) FROM dim_grid) AS gd, (SELECT count(*) FROM dim_time) AS t,
             (SELECT count(*) FROM summary) AS s)
SELECT 'fact_rows' AS "check", f AS value, f > 0 AS ok FROM c
UNION ALL SELECT 'dim_grid_rows', g, g > 0 FROM c
UNION ALL SELECT 'dim_time_rows', t, t > 0 FROM c
UNION ALL SELECT 'dim_grid_repeated_ids', g - gd, g - gd = 0 FROM c
UNION ALL SELECT 'fact_minus_summary_rows', f - s, f - s = 0 FROM c"""


class WarehouseCheckError(RuntimeError):
    """Raised when a published star table fails a check."""


def dim_grid(spark: SparkSession, tables_dir: str, grid_file_name: str = "grid.geojson") -> DataFrame:
    return warehouse.dim_grid(inputs.grid_features(spark, tables_dir), grid_file_name)


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.dim_time(inputs.summary(spark, tables_dir))


def star_schema(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(dim_grid, dim_time, fact, summary) built in memory from the delivered tables."""
    summary = inputs.summary_materialized(spark, tables_dir)
    grid = warehouse.dim_grid(inputs.grid_features(spark, tables_dir))
    time = warehouse.dim_time(summary)
    fact = warehouse.fact_network_activity(summary, time)
    return grid, time, fact, summary


def publish_star(
    grid: DataFrame, time: DataFrame, fact: DataFrame, summary: DataFrame, location: str, mode: str = "overwrite",
    jdbc_url: str | None = None, properties: dict | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Publish the three tables (replace or append), read them back and check them."""
    def target(name: str) -> str:
        return name if jdbc_url else f"{location}/{name}"

    published_grid = publish_table(grid, target("dim_grid"), mode, jdbc_url, properties)
    published_time = publish_table(time, target("dim_time"), mode, jdbc_url, properties)
    published_fact = publish_table(fact, target("fact_network_activity"), mode, jdbc_url, properties)
    checks = warehouse.warehouse_checks(published_fact, published_grid, published_time, summary)
    failed = [r["check"] for r in checks.where("NOT ok").collect()]
    if failed:
        raise WarehouseCheckError(f"warehouse checks failed: {', '.join(failed)}")
    return published_grid, published_time, published_fact


def warehouse_load(spark: SparkSession, tables_dir: str, location: str | None = None, jdbc_url: str | None = None,
                   properties: dict | None = None) -> DataFrame:
    """Build, publish, read back and check the star schema; returns the published fact.

    The tables replace those published before, as Parquet under ``location`` or, with ``jdbc_url`` and its
    connection ``properties``, in a database. ``upkeep.append_to_warehouse`` adds new hours to published Parquet tables.
    """
    grid, time, fact, summary = star_schema(spark, tables_dir)
    target = location or new_run_dir(spark, "warehouse")
    _, _, published_fact = publish_star(grid, time, fact, summary, target, jdbc_url=jdbc_url, properties=properties)
    return published_fact


def hourly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, time, fact, _ = star_schema(spark, tables_dir)
    return aggregation.hourly_trend(fact, time)


def top_grids(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    grid, _, fact, _ = star_schema(spark, tables_dir)
    return ranking.top_grids(fact, grid, k)


def fact_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = inputs.summary(spark, tables_dir)
    return warehouse.fact_surrogate_keys(summary, warehouse.dim_grid(inputs.grid_features(spark, tables_dir)))


def warehouse_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    grid, time, fact, summary = star_schema(spark, tables_dir)
    return warehouse.warehouse_checks(fact, grid, time, summary)

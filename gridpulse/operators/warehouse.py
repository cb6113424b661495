"""Star schema: cell and time dimensions, the hourly fact, the surrogate-key layout and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.config import MEASURES, TOTALS
from gridpulse.functions.geometry import outer_ring, ring_vertex_mean
from gridpulse.functions.joins import sequential_key

# Width of a block of cell ids; cell keys are numbered per block in parallel.
CELL_ID_BLOCK = 10_000


def dim_grid(features: DataFrame, grid_file_name: str = "grid.geojson") -> DataFrame:
    """One row per cell id: centroid of its lowest-id feature and ``<file>#<grid_id>``."""
    chosen = (
        features.where(F.col("properties.cellId").isNotNull())
        .groupBy(F.col("properties.cellId").cast("bigint").alias("grid_id"))
        .agg(F.min_by("geometry", "id").alias("geometry"))
    )
    lon, lat = ring_vertex_mean(outer_ring(F.col("geometry")))
    return chosen.select(
        "grid_id",
        lat.alias("centroid_latitude"),
        lon.alias("centroid_longitude"),
        F.concat(F.lit(f"{grid_file_name}#"), F.col("grid_id").cast("string")).alias("geometry_reference"),
    )


def time_keys(summary: DataFrame) -> DataFrame:
    """Distinct non-null timestamps with ``time_key`` 1..n in time order (numbered per date)."""
    stamps = summary.select("timestamp").where(F.col("timestamp").isNotNull()).distinct()
    return sequential_key(stamps, "timestamp", F.to_date("timestamp"), "time_key")


def dim_time(summary: DataFrame) -> DataFrame:
    """Time dimension: dense key in time order, calendar parts, English day name."""
    ts = F.col("timestamp")
    return time_keys(summary).select(
        "time_key",
        "timestamp",
        F.to_date(ts).alias("date"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        F.dayofweek(ts).alias("day_of_week"),
        F.date_format(ts, "EEEE").alias("day_name"),
    )


def fact_network_activity(summary: DataFrame, dims_time: DataFrame) -> DataFrame:
    """Fact rows: the summary with ``timestamp`` swapped for ``time_key``."""
    return summary.join(dims_time.select("time_key", "timestamp"), "timestamp").select(
        "time_key", "grid_id", *MEASURES, *TOTALS
    )


def fact_surrogate_keys(summary: DataFrame, dims_grid: DataFrame) -> DataFrame:
    """Second layout: time_key and grid_key looked up for each summary row (grid_key may be null).

    Its time dimension counts the day of week 1 = Monday .. 7 = Sunday.
    """
    keys_time = time_keys(summary)
    keys_grid = sequential_key(
        dims_grid.select("grid_id"), "grid_id", F.floor(F.col("grid_id") / CELL_ID_BLOCK), "grid_key"
    )
    joined = summary.join(keys_time, "timestamp", "left").join(
        keys_grid, "grid_id", "left"
    )
    return joined.select(
        "time_key",
        "grid_key",
        "grid_id",
        F.hour("timestamp").alias("hour_of_day"),
        (F.weekday("timestamp") + 1).alias("day_of_week"),
        *MEASURES,
        *TOTALS,
    )


def warehouse_checks(fact: DataFrame, dims_grid: DataFrame, dims_time: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per check: table sizes (> 0), repeated cell ids (0), fact minus summary rows (0)."""
    spark = fact.sparkSession
    f = fact.count()
    g = dims_grid.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("grid_id").alias("d")).first()
    t = dims_time.count()
    s = summary.count()
    rows = [
        ("fact_rows", f, f > 0),
        ("dim_grid_rows", g["n"], g["n"] > 0),
        ("dim_time_rows", t, t > 0),
        ("dim_grid_repeated_ids", g["n"] - g["d"], g["n"] - g["d"] == 0),
        ("fact_minus_summary_rows", f - s, f - s == 0),
    ]
    return spark.createDataFrame(rows, "check string, value bigint, ok boolean")

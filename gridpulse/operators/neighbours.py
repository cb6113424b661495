"""Cells beside each other, and what goes on around an alert.

Boxes are compared through square tiles: a box is listed under every tile that it touches, and only boxes of one tile meet. A pair
that shares several tiles is taken from the one where the overlap of the two boxes begins, so pairs are never
removed afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.geometry import outer_ring, ring_bounds
from gridpulse.operators.alerts import HIGH_ACTIVITY
from gridpulse.operators.geo import usable_features

GAP = 0.0005
TILE_BOXES = 4  # edge of a tile in average boxes


def cell_boxes(features: DataFrame) -> DataFrame:
    """``grid_id, west, east, south, north`` of each cell that has an outer ring with points, from its smallest feature id."""
    edges = ring_bounds(outer_ring(F.col("geometry")))
    boxes = usable_features(features).select(F.col("properties.cellId").cast("bigint").alias("grid_id"), "id", F.struct(*[v.alias(k) for k, v in edges.items()]).alias("box"))
    return boxes.where("box.west IS NOT NULL AND box.south IS NOT NULL").groupBy("grid_id").agg(F.min_by("box", "id").alias("box")).select("grid_id", "box.*")


def neighbouring_cells(boxes: DataFrame, gap: float = GAP) -> DataFrame:
    """``grid_id, neighbour_id``, both ways, of cells whose boxes are at most ``gap`` degrees apart on both axes."""
    size = boxes.agg(F.avg(F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south")))).scalar()
    tile = F.greatest(size * TILE_BOXES, F.lit(gap), F.lit(1e-9))
    reach = gap * 1.001 + 1e-9  # a little more than the gap, so that rounding loses no pair; the exact test follows

    def listed(margin: float, prefix: str) -> DataFrame:
        def span(low: str, high: str) -> Column:
            return F.sequence(F.floor((F.col(low) - margin) / tile), F.floor((F.col(high) + margin) / tile))

        named = [F.col(c).alias(f"{prefix}{c}") for c in boxes.columns]
        return (
            boxes.select(*named, span("west", "east").alias("xs"), span("south", "north").alias("ys"))
            .select("*", F.explode("xs").alias("x"), F.col("xs")[0].alias(f"{prefix}x"))
            .select("*", F.explode("ys").alias("y"), F.col("ys")[0].alias(f"{prefix}y"))
            .drop("xs", "ys")
        )

    c = F.col
    first_tile = (c("x") == F.greatest("a_x", "b_x")) & (c("y") == F.greatest("a_y", "b_y"))
    near = (
        (c("b_west") - c("a_east") <= gap) & (c("a_west") - c("b_east") <= gap)
        & (c("b_south") - c("a_north") <= gap) & (c("a_south") - c("b_north") <= gap)
    )
    pairs = listed(reach, "a_").join(listed(0.0, "b_"), ["x", "y"])
    return pairs.where((c("a_grid_id") != c("b_grid_id")) & first_tile & near).select(
        c("a_grid_id").alias("grid_id"), c("b_grid_id").alias("neighbour_id")
    )


def alert_neighbourhood(alerts: DataFrame, summary: DataFrame, boxes: DataFrame, gap: float = GAP) -> DataFrame:
    """Each high-activity alert with its number of neighbours, those alerted at the same time and their activity.

    The three are null where the cell has no box.
    """
    high = alerts.where(F.col("alert_type") == HIGH_ACTIVITY).select("grid_id", "timestamp", "current_activity", "baseline_activity")
    pairs = neighbouring_cells(boxes, gap)
    counts = boxes.select("grid_id").join(pairs.groupBy("grid_id").agg(F.count(F.lit(1)).alias("n")), "grid_id", "left").select(
        "grid_id", F.coalesce("n", F.lit(0)).alias("neighbours")
    )
    beside = high.select("grid_id", "timestamp").join(pairs, "grid_id")
    active = summary.select(F.col("grid_id").alias("neighbour_id"), "timestamp", "total_activity")
    alerted = high.select(F.col("grid_id").alias("neighbour_id"), "timestamp", F.lit(1).alias("alerted"))
    around = (
        beside.join(active, ["neighbour_id", "timestamp"])
        .join(alerted, ["neighbour_id", "timestamp"], "left")
        .groupBy("grid_id", "timestamp")
        .agg(F.count("alerted").alias("alerted_neighbours"), F.sum("total_activity").alias("neighbour_activity"))
    )
    known = F.col("neighbours").isNotNull()
    return high.join(counts, "grid_id", "left").join(around, ["grid_id", "timestamp"], "left").select(
        "grid_id", "timestamp", "current_activity", "baseline_activity", "neighbours",
        F.when(known, F.coalesce("alerted_neighbours", F.lit(0))).alias("alerted_neighbours"),
        F.when(known, F.coalesce("neighbour_activity", F.lit(0.0))).alias("neighbour_activity"),
    )

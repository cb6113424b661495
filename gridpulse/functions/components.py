"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.session import checkpointed


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _towards_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each neighbour of an id to the smallest id around it.

    With ``both_ways`` the larger neighbours move, else the smaller ones and the id itself. The
    smallest is an aggregate joined back, not a list, so an id may have any number of neighbours.
    """
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
    smallest = around.groupBy("a").agg(F.min("b").alias("m"))
    if both_ways:
        smallest = smallest.select("a", F.least("a", "m").alias("m"))
        moved = around.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.unionByName(smallest.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``); a component is named by its smallest id.

    Both kinds of step shorten all paths at once, so the number of turns grows with the logarithm
    of the longest path. Every turn is written out, which cuts the plan and survives lost executors.
    Links with a null end or from an id to itself join nothing.
    """
    edges = checkpointed(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b")
        .distinct()
    )
    before, now = None, _state(edges)
    while now != before:
        edges = checkpointed(_towards_smallest(_towards_smallest(edges, True), False))
        before, now = now, _state(edges)
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)

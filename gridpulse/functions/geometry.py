"""Polygon expressions over GeoJSON rings of [lon, lat] points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def outer_ring(geometry: Column) -> Column:
    """The first ring of a Polygon geometry struct (null when absent)."""
    return F.get(geometry.getField("coordinates"), 0)


def _coordinate(ring: Column, index: int) -> Column:
    return F.transform(ring, lambda p: F.get(p, index))


def ring_vertex_mean(ring: Column) -> tuple[Column, Column]:
    """(lon, lat) mean of every stored point of the ring, a closing point counted again."""
    size = F.size(ring)

    def mean(index: int) -> Column:
        total = F.aggregate(_coordinate(ring, index), F.lit(0.0), lambda acc, v: acc + v)
        return F.when(size > 0, total / size)

    return mean(0), mean(1)


def ring_bbox_center(ring: Column) -> tuple[Column, Column]:
    """(lon, lat) midpoint of the ring's bounding box."""

    def mid(index: int) -> Column:
        coords = _coordinate(ring, index)
        return F.when(F.size(ring) > 0, (F.array_min(coords) + F.array_max(coords)) / 2)

    return mid(0), mid(1)


def ring_bounds(ring: Column) -> dict[str, Column]:
    """West, east, south and north edge of the ring's bounding box; null for a ring without points."""
    lon, lat = _coordinate(ring, 0), _coordinate(ring, 1)
    return {"west": F.array_min(lon), "east": F.array_max(lon), "south": F.array_min(lat), "north": F.array_max(lat)}

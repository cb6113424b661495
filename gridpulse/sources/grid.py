"""Grid polygons: GeoJSON features flattened to one lookup row per usable feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GEOMETRY_TYPE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
    ]
)

FEATURE_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("properties", T.StructType([T.StructField("cellId", T.LongType())])),
        T.StructField("geometry", GEOMETRY_TYPE),
    ]
)

GEOJSON_SCHEMA = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("features", T.ArrayType(FEATURE_TYPE))]
)


class NoUsableFeatureError(RuntimeError):
    """Raised when a grid file has no feature with a cell id and geometry."""


def read_geojson_features(spark: SparkSession, path: str) -> DataFrame:
    """A GeoJSON FeatureCollection file as one row per feature (id, properties, geometry)."""
    collection = spark.read.option("multiLine", True).schema(GEOJSON_SCHEMA).json(path)
    return collection.select(F.inline("features"))


def grid_lookup(features: DataFrame, require_rows: bool = True) -> DataFrame:
    """Lookup rows ``grid_id, feature_id, geometry`` (geometry as JSON text).

    Features without ``properties.cellId``, geometry or coordinates are skipped; a cell id on two
    features keeps both. ``grid_id`` is the cell id from the properties, never the feature id.
    """
    usable = features.where(
        F.col("properties.cellId").isNotNull()
        & F.col("geometry").isNotNull()
        & F.col("geometry.coordinates").isNotNull()
    )
    lookup = usable.select(
        F.col("properties.cellId").cast("bigint").alias("grid_id"),
        F.col("id").cast("bigint").alias("feature_id"),
        F.to_json(F.struct(F.col("geometry.type").alias("type"), F.col("geometry.coordinates").alias("coordinates"))).alias(
            "geometry"
        ),
    )
    if require_rows and lookup.isEmpty():
        raise NoUsableFeatureError("grid file holds no feature with a cell id and geometry")
    return lookup

"""Sequential keys without a global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def sequential_key(df: DataFrame, order_col: str, bucket: Column, key_name: str) -> DataFrame:
    """Number the rows of ``df`` 1..n in ``order_col`` order without a single-task global sort.

    ``bucket`` must be monotone in ``order_col`` (e.g. the date of a timestamp, or id div 10000):
    rows are numbered within each bucket in parallel, and each bucket's offset comes from a
    running sum over the per-bucket counts, a table with one row per bucket.
    """
    with_bucket = df.withColumn("__bucket", bucket)
    counts = with_bucket.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__bucket",
        (F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    numbered = with_bucket.withColumn("__rn", F.row_number().over(Window.partitionBy("__bucket").orderBy(order_col)))
    return (
        numbered.join(F.broadcast(offsets), "__bucket")  # one row per bucket
        .withColumn(key_name, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__rn")).cast("bigint"))
        .drop("__bucket", "__rn", "__offset")
    )

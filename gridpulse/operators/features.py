"""Leakage-free features per cell-hour from trailing time windows of total activity.

``recent`` = rows of the cell with t - 23h <= timestamp <= t and ``base`` = rows with
t - 168h <= timestamp <= t - 24h. Frames are RANGE frames over epoch seconds, so gaps in the
series never pull older rows in, and every frame ends at or before the current row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.config import DEFAULTS, FEATURE_COLUMNS
from gridpulse.functions.time import epoch_seconds

FEATURE_TABLE_COLUMNS = ["grid_id", "feature_timestamp", *FEATURE_COLUMNS]
HOUR = 3600


def _derive(avg: Column, base_mean: Column, base_n: Column, active: Column, peak: Column, spread: Column,
            internet_sum: Column, total_sum: Column) -> dict[str, Column]:
    return {
        "avg_activity": avg,
        "activity_growth": F.when((base_n > 0) & (base_mean > 0), (avg - base_mean) / base_mean).otherwise(F.lit(0.0)),
        "active_hours": active.cast("int"),
        "peak_ratio": F.when(avg > 0, peak / avg).otherwise(F.lit(0.0)),
        "variability": F.coalesce(spread, F.lit(0.0)),
        "internet_share": F.when(total_sum > 0, internet_sum / total_sum).otherwise(F.lit(0.0)),
    }


def activity_features_with_base(summary: DataFrame, recent_hours: int = DEFAULTS.recent_hours,
                                base_from_hours: int = DEFAULTS.base_from_hours,
                                base_to_hours: int = DEFAULTS.base_to_hours) -> DataFrame:
    """The six features plus ``base_mean`` (mean over ``base``, null when it is empty)."""
    order = Window.partitionBy("grid_id").orderBy("__sec")
    recent = order.rangeBetween(-recent_hours * HOUR, 0)
    base = order.rangeBetween(-base_from_hours * HOUR, -base_to_hours * HOUR)
    x = F.col("total_activity")
    framed = summary.select("grid_id", "timestamp", "total_activity", "internet_activity").withColumn(
        "__sec", epoch_seconds(F.col("timestamp"))
    ).select(
        "grid_id",
        F.col("timestamp").alias("feature_timestamp"),
        F.avg(x).over(recent).alias("__avg"),
        F.count(F.when(x > 0, 1)).over(recent).alias("__active"),
        F.max(x).over(recent).alias("__peak"),
        F.stddev_pop(x).over(recent).alias("__spread"),
        F.sum("internet_activity").over(recent).alias("__internet"),
        F.sum(x).over(recent).alias("__total"),
        F.avg(x).over(base).alias("base_mean"),
        F.count(x).over(base).alias("__base_n"),
    )
    c = F.col
    features = _derive(c("__avg"), c("base_mean"), c("__base_n"), c("__active"), c("__peak"), c("__spread"),
                       c("__internet"), c("__total"))
    return framed.select("grid_id", "feature_timestamp", *[v.alias(k) for k, v in features.items()], "base_mean")


def activity_features(summary: DataFrame) -> DataFrame:
    return activity_features_with_base(summary).select(*FEATURE_TABLE_COLUMNS)


def feature_quality(features: DataFrame) -> DataFrame:
    """Null, NaN and infinite counts per feature column (one aggregate pass)."""
    def counts(name: str) -> list[Column]:
        v = F.col(name).cast("double")
        return [
            F.count_if(v.isNull()).alias(f"{name}__null"),
            F.count_if(F.isnan(v)).alias(f"{name}__nan"),
            F.count_if(F.abs(v) == float("inf")).alias(f"{name}__inf"),
        ]

    row = features.agg(*[c for name in FEATURE_COLUMNS for c in counts(name)])
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("feature"),
                    F.col(f"{name}__null").alias("null_count"),
                    F.col(f"{name}__nan").alias("nan_count"),
                    F.col(f"{name}__inf").alias("infinite_count"),
                )
                for name in FEATURE_COLUMNS
            ]
        )
    )
    return row.select(stacked)


def features_from_cut_history(summary: DataFrame, targets: DataFrame, recent_hours: int = DEFAULTS.recent_hours,
                              base_from_hours: int = DEFAULTS.base_from_hours,
                              base_to_hours: int = DEFAULTS.base_to_hours) -> DataFrame:
    """Recompute the features of each target (grid_id, feature_timestamp) from history cut at it.

    A bounded range join: each history row is offered to the target days it can serve (its own
    date and the next ``ceil(base_from_hours / 24)`` dates), then joined on (grid_id, day) and
    kept only when timestamp <= t. A target sees at most a week of its own cell's rows.
    """
    days_back = -(-base_from_hours // 24)
    history = summary.select(
        "grid_id",
        F.col("timestamp").alias("h_ts"),
        F.col("total_activity").alias("x"),
        F.col("internet_activity").alias("i"),
        F.explode(F.sequence(F.to_date("timestamp"), F.date_add(F.to_date("timestamp"), days_back))).alias("serve_day"),
    )
    goals = targets.select("grid_id", "feature_timestamp", F.to_date("feature_timestamp").alias("serve_day"))
    # The join emits about 24 * days_back pairs per target, far more than either input, so both
    # sides are hash-partitioned on the join keys into a fixed number of tasks; a size-based
    # coalescing of the small inputs would otherwise put all pairs into very few tasks.
    spark = summary.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    goals = goals.repartition(n, "grid_id", "serve_day")
    history = history.repartition(n, "grid_id", "serve_day")
    t = F.col("feature_timestamp")
    age = epoch_seconds(t) - epoch_seconds(F.col("h_ts"))
    pairs = goals.join(history, ["grid_id", "serve_day"]).where((F.col("h_ts") <= t) & (age <= base_from_hours * HOUR))
    in_recent = age <= recent_hours * HOUR
    in_base = age >= base_to_hours * HOUR
    x = F.col("x")
    agg = pairs.groupBy("grid_id", "feature_timestamp").agg(
        F.avg(F.when(in_recent, x)).alias("__avg"),
        F.count_if(in_recent & (x > 0)).alias("__active"),
        F.max(F.when(in_recent, x)).alias("__peak"),
        F.stddev_pop(F.when(in_recent, x)).alias("__spread"),
        F.sum(F.when(in_recent, F.col("i"))).alias("__internet"),
        F.sum(F.when(in_recent, x)).alias("__total"),
        F.avg(F.when(in_base, x)).alias("__base"),
        F.count_if(in_base).alias("__base_n"),
    )
    c = F.col
    features = _derive(c("__avg"), c("__base"), c("__base_n"), c("__active"), c("__peak"), c("__spread"),
                       c("__internet"), c("__total"))
    return agg.select("grid_id", "feature_timestamp", *[v.alias(k) for k, v in features.items()])


def _differs(a: Column, b: Column, tolerance: float, scale: Column) -> Column:
    """Whether two values are further apart than rounding; ``scale`` is the size of what they were computed from."""
    both_null = a.isNull() & b.isNull()
    diff = F.abs(a - b) > F.greatest(F.abs(a), F.abs(b), scale) * tolerance
    return ~both_null & F.coalesce(diff, F.lit(True))


def leakage_check(summary: DataFrame, features: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Rows checked and rows whose features change when history is cut at their own hour."""
    recomputed = features_from_cut_history(summary, features.select("grid_id", "feature_timestamp"))
    renamed = recomputed.select("grid_id", "feature_timestamp", *[F.col(n).alias(f"r_{n}") for n in FEATURE_COLUMNS])
    joined = features.join(renamed, ["grid_id", "feature_timestamp"], "left")
    any_diff = F.lit(False)
    mean_square = F.coalesce(F.pow("avg_activity", F.lit(2)), F.lit(0.0))
    for n in FEATURE_COLUMNS:
        a, b = F.col(n).cast("double"), F.col(f"r_{n}").cast("double")
        if n == "variability":  # a deviation comes from a difference of squares
            differs = _differs(a * a, b * b, tolerance, mean_square)
        else:  # growth is a ratio less one, so near 0 its rounding is that of 1
            differs = _differs(a, b, tolerance, F.lit(1.0 if n == "activity_growth" else 0.0))
        any_diff = any_diff | differs
    return joined.agg(F.count(F.lit(1)).alias("rows_checked"), F.count_if(any_diff).alias("rows_differing"))

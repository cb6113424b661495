"""Profiling and data-quality checks. Each check returns a table of figures or violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.config import MEASURES, RAW_MEASURES
from gridpulse.functions.stats import exact_column_quantiles
from gridpulse.functions.time import epoch_seconds, is_valid_datetime
from gridpulse.operators.cleaning import rejection_predicate
from gridpulse.session import checkpointed


def null_profile(raw: DataFrame) -> DataFrame:
    """Missing values before rejection or filling: per raw measure (null or NaN), keys and times."""
    missing = {m: F.count_if(F.col(m).isNull() | F.isnan(F.col(m))) for m in RAW_MEASURES}
    row = raw.agg(
        *[c.alias(f"{m}_nulls") for m, c in missing.items()],
        F.count_if(F.col("CellID").isNull()).alias("null_cell_ids"),
        F.count_if(F.col("countrycode").isNull()).alias("null_country_codes"),
        F.count_if(~is_valid_datetime(F.col("datetime"))).alias("bad_timestamps"),
    )
    handled = sum((F.col(f"{m}_nulls") for m in RAW_MEASURES), F.lit(0))
    return row.select(
        *[F.col(f"{m}_nulls") for m in RAW_MEASURES],
        handled.cast("bigint").alias("nulls_handled"),
        "null_cell_ids",
        "null_country_codes",
        "bad_timestamps",
    )


def profile_metrics(canonical: DataFrame) -> list:
    """Aggregates of the null profile and cleaning summary over canonical rows.

    Canonical measures are null exactly where the raw ones were null or NaN, ``grid_id`` and
    ``country_code`` are the raw keys, and ``timestamp`` is null exactly for bad datetimes, so one
    pass over canonical rows gives both reports. Usable with ``DataFrame.observe``.
    """
    bad = rejection_predicate()
    measures = [F.count_if(F.col(m).isNull()).alias(f"{r}_nulls") for m, r in zip(MEASURES, RAW_MEASURES)]
    return [
        *measures,
        F.count_if(F.col("grid_id").isNull()).alias("null_cell_ids"),
        F.count_if(F.col("country_code").isNull()).alias("null_country_codes"),
        F.count_if(F.col("timestamp").isNull()).alias("bad_timestamps"),
        F.count(F.lit(1)).alias("original_rows"),
        F.count_if(bad).alias("rejected_rows"),
        F.count_if(~bad).alias("clean_rows"),
    ]


def cleaning_summary(canonical: DataFrame) -> DataFrame:
    """Rows in, rejected and kept by the default policy, and distinct cells kept; one pass."""
    bad = rejection_predicate()
    return canonical.agg(
        F.count(F.lit(1)).alias("original_rows"),
        F.count_if(bad).alias("rejected_rows"),
        F.count_if(~bad).alias("clean_rows"),
        F.count_distinct(F.when(~bad, F.col("grid_id"))).alias("distinct_clean_grids"),
    )


def timestamp_cadence_minutes(timestamps: DataFrame) -> DataFrame:
    """Most frequent gap in whole minutes between consecutive distinct timestamps (ties: smaller).

    Gaps inside a day come from a window partitioned by date; the gap across each day boundary
    comes from a window over the per-day first and last times, one row per date.
    """
    def minutes(later, earlier):
        return F.floor((epoch_seconds(later) - epoch_seconds(earlier)) / 60)

    stamps = timestamps.select("timestamp").where(F.col("timestamp").isNotNull()).distinct().withColumn(
        "date", F.to_date("timestamp")
    )
    within = stamps.select(
        minutes(F.col("timestamp"), F.lag("timestamp").over(Window.partitionBy("date").orderBy("timestamp"))).alias("gap")
    )
    days = stamps.groupBy("date").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    across = days.select(minutes(F.col("first"), F.lag("last").over(Window.orderBy("date"))).alias("gap"))
    gaps = within.unionByName(across).where(F.col("gap").isNotNull())
    return gaps.groupBy("gap").count().orderBy(F.desc("count"), "gap").limit(1).select(F.col("gap").cast("bigint"))


def dataset_profile(canonical: DataFrame) -> DataFrame:
    """Time coverage and cadence, cells, sorted country codes and whether negatives occur."""
    ts = F.col("timestamp")
    cadence = timestamp_cadence_minutes(canonical).agg(F.max("gap")).scalar()
    any_negative = F.max(F.greatest(*[F.coalesce(F.col(m) < 0, F.lit(False)) for m in MEASURES]))
    return canonical.agg(
        F.count_distinct(F.hour(ts)).alias("distinct_hours"),
        F.count_distinct(ts).alias("distinct_timestamps"),
        F.count_distinct("grid_id").alias("distinct_grids"),
        F.min(ts).alias("min_timestamp"),
        F.max(ts).alias("max_timestamp"),
        F.sort_array(F.collect_set("country_code")).alias("country_codes"),
        F.coalesce(any_negative, F.lit(False)).alias("any_negative"),
    ).select(
        "distinct_hours",
        "distinct_timestamps",
        "distinct_grids",
        "min_timestamp",
        "max_timestamp",
        cadence.cast("bigint").alias("cadence_minutes"),
        "country_codes",
        "any_negative",
    )


def raw_duplicates(raw: DataFrame, canonical: DataFrame) -> DataFrame:
    """Exact repeated raw rows, and surplus rows on the (timestamp, grid_id, country_code) key.

    ``distinct`` and grouping treat null as equal to null and NaN as equal to NaN.
    """
    distinct_rows = raw.distinct().agg(F.count(F.lit(1))).scalar()
    distinct_keys = canonical.select("timestamp", "grid_id", "country_code").distinct().agg(F.count(F.lit(1))).scalar()
    return raw.agg(F.count(F.lit(1)).alias("n")).select(
        (F.col("n") - distinct_rows).cast("bigint").alias("exact_duplicate_rows"),
        (F.col("n") - distinct_keys).cast("bigint").alias("surplus_key_rows"),
    )


def country_rows_per_grid_hour(clean: DataFrame) -> DataFrame:
    """Non-null country-code rows feeding each cell-hour (repeats counted)."""
    return clean.groupBy("grid_id", "timestamp").agg(F.count("country_code").alias("country_rows"))


def grain_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring in two or more rows, with their count; empty when the grain holds."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def grid_range_violations(summary: DataFrame, lo: int = 1, hi: int = 10000) -> DataFrame:
    """Cell ids outside [lo, hi] with their number of summary rows."""
    return (
        summary.where((F.col("grid_id") < lo) | (F.col("grid_id") > hi))
        .groupBy("grid_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


RECONCILED_METRICS = ["distinct_grids", "total_sms", "total_calls", "total_activity"]


def _metric_row(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count_distinct("grid_id").cast("double").alias("distinct_grids"),
        F.sum("total_sms").alias("total_sms"),
        F.sum("total_calls").alias("total_calls"),
        F.sum("total_activity").alias("total_activity"),
    )


def reconcile_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per metric: both sides rounded to 5 decimals and whether they match."""
    def stacked(df: DataFrame) -> DataFrame:
        return df.unpivot([], RECONCILED_METRICS, "metric", "value")

    lhs = stacked(_metric_row(left)).withColumnRenamed("value", "left_value")
    rhs = stacked(_metric_row(right)).withColumnRenamed("value", "right_value")
    joined = lhs.join(rhs, "metric")
    return joined.select(
        "metric",
        F.round("left_value", 5).alias("left_value"),
        F.round("right_value", 5).alias("right_value"),
        (F.round("left_value", 5) == F.round("right_value", 5)).alias("matches"),
    )


def output_round_trip(written: DataFrame, expected_rows: int, keys: Sequence[str] = ("grid_id", "timestamp")) -> DataFrame:
    """Row counts of the re-read output and the grain check, as one row."""
    repeated = grain_violations(written, keys).agg(F.count(F.lit(1))).scalar()
    return written.agg(F.count(F.lit(1)).alias("written_rows")).select(
        F.lit(expected_rows).cast("bigint").alias("expected_rows"),
        "written_rows",
        repeated.alias("repeated_keys"),
    )


def column_summary(tables: dict[str, DataFrame], columns: dict[str, Sequence[str]]) -> DataFrame:
    """count, mean, sample std, min, exact p25 / p50 / p75 and max of each listed column.

    The listed columns of each table are stored once, as several passes read them. Moments come from one
    aggregate per table; percentiles from the distributed exact-quantile helper, for all columns together.
    """
    rows = []
    for table_name, table in tables.items():
        names = list(columns[table_name])
        frame = checkpointed(table.select(*names))
        moments = frame.agg(
            *[
                c
                for n in names
                for c in (
                    F.count(F.col(n)).alias(f"{n}__count"),
                    F.avg(F.col(n).cast("double")).alias(f"{n}__mean"),
                    F.stddev_samp(F.col(n).cast("double")).alias(f"{n}__std"),
                    F.min(F.col(n).cast("double")).alias(f"{n}__min"),
                    F.max(F.col(n).cast("double")).alias(f"{n}__max"),
                )
            ]
        ).first()
        quartiles = exact_column_quantiles(frame, names, [0.25, 0.5, 0.75])
        for n in names:
            p25, p50, p75 = quartiles[n]
            count = moments[f"{n}__count"]
            rows.append(
                (table_name, n, count, moments[f"{n}__mean"], moments[f"{n}__std"] if count >= 2 else None,
                 moments[f"{n}__min"], p25, p50, p75, moments[f"{n}__max"])
            )
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, count bigint, mean double, std double, min double, "
        "p25 double, p50 double, p75 double, max double",
    )

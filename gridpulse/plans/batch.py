"""Batch processing of raw activity into the published outputs, and date-partition refresh."""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.config import FEATURE_COLUMNS, RAW_MEASURES
from gridpulse.operators import aggregation, alerts, anomaly, cleaning, features, geo, quality
from gridpulse.plans import inputs
from gridpulse.session import new_run_dir
from gridpulse.sources.activity import read_activity_table
from gridpulse.sources.grid import grid_lookup
from gridpulse.sources.sinks import write_csv, write_parquet, write_partitioned
from gridpulse.sources.tables import read_derived, table_path


class OutputCheckError(RuntimeError):
    """Raised when the written summary does not read back with the expected rows and grain."""


def process_activity(spark: SparkSession, raw: DataFrame, grid_features: DataFrame, output_dir: str) -> DataFrame:
    """Clean, summarise, enrich and write; returns the summary as read back after the checks.

    The null profile and the row counts come from one aggregate over the canonical rows (one
    pass for both reports). The summary is written once and every later output reads the written copy,
    so cleaning and aggregation run once and the re-read table carries no lineage to the raw scan.
    """
    canonical = cleaning.canonicalize(raw)
    write_parquet(cleaning.rejected_rows(canonical), f"{output_dir}/rejected_rows")
    write_partitioned(cleaning.clean_activity(canonical), f"{output_dir}/clean_activity", "date", replace_all=True)
    clean = spark.read.parquet(f"{output_dir}/clean_activity")
    summary = aggregation.hourly_grid_summary(clean)
    write_parquet(summary.sortWithinPartitions("grid_id", "timestamp"), f"{output_dir}/hourly_grid_summary")
    written = spark.read.parquet(f"{output_dir}/hourly_grid_summary")
    write_csv(aggregation.daily_traffic_summary(written), f"{output_dir}/daily_traffic_summary", single_file=True)
    write_parquet(geo.geo_enrich(written, grid_lookup(grid_features)), f"{output_dir}/geo_enrich")
    _write_profiles(spark, canonical.agg(*quality.profile_metrics(canonical)).first().asDict(), clean, output_dir)
    expected = summary.count()
    check = quality.output_round_trip(written, expected).first()
    if check["written_rows"] != expected or check["repeated_keys"]:
        raise OutputCheckError(f"summary round trip failed: {check.asDict()}")
    return written


def _write_profiles(spark: SparkSession, metrics: dict, clean: DataFrame, output_dir: str) -> None:
    nulls = [f"{m}_nulls" for m in RAW_MEASURES]
    null_row = [*(metrics[c] for c in nulls), sum(metrics[c] for c in nulls), metrics["null_cell_ids"],
                metrics["null_country_codes"], metrics["bad_timestamps"]]
    null_schema = ", ".join(f"{c} bigint" for c in [*nulls, "nulls_handled", "null_cell_ids", "null_country_codes", "bad_timestamps"])
    spark.createDataFrame([null_row], null_schema).write.mode("overwrite").parquet(f"{output_dir}/null_profile")
    grids = clean.agg(F.count_distinct("grid_id")).first()[0]
    spark.createDataFrame(
        [(metrics["original_rows"], metrics["rejected_rows"], metrics["clean_rows"], grids)],
        "original_rows bigint, rejected_rows bigint, clean_rows bigint, distinct_clean_grids bigint",
    ).write.mode("overwrite").parquet(f"{output_dir}/cleaning_summary")


def activity_batch_processing(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The batch job over the delivered raw activity and grid polygons."""
    out = output_dir or new_run_dir(spark, "batch")
    return process_activity(spark, inputs.raw_activity(spark, tables_dir), inputs.grid_features(spark, tables_dir), out)


def refresh_date_partitions(spark: SparkSession, raw: DataFrame, dates: Iterable, table_path: str) -> DataFrame:
    """Recompute clean activity for ``dates`` and overwrite only those date partitions.

    Dates without recomputed rows keep their old partition (dynamic overwrite replaces only the
    partitions present in the written rows). Returns the whole table read back.
    """
    wanted = sorted({str(d) for d in dates})
    fresh = cleaning.clean_activity(cleaning.canonicalize(raw)).where(F.col("date").isin(*[F.lit(d).cast("date") for d in wanted]))
    write_partitioned(fresh, table_path, "date")
    return spark.read.parquet(table_path).select(*cleaning.CLEAN_COLUMNS)


def cell_hour_signals(spark: SparkSession, summary_path: str, output_dir: str | None = None) -> DataFrame:
    """Write one table with the activity, features, anomaly score and firing rules of every stored cell-hour.

    Starts from a summary that an earlier run stored, so later raw rows change nothing until it is stored anew. Fails when it is
    empty or repeats a cell-hour.
    """
    out = output_dir or new_run_dir(spark, "cell_hour_signals")
    summary = read_derived(spark, summary_path, require_rows=True)
    if not quality.grain_violations(summary, ["grid_id", "timestamp"]).isEmpty():
        raise OutputCheckError("the stored summary repeats a cell-hour")
    key = ["grid_id", "timestamp"]
    feats = features.activity_features(summary).withColumnRenamed("feature_timestamp", "timestamp")
    scores = anomaly.anomaly_scores(anomaly.baseline_hour_of_day(summary)).select(*key, "anomaly_score", "direction")
    fired = alerts.alerts_of(summary).groupBy(*key).agg(F.sort_array(F.collect_set("alert_type")).alias("rules"))
    signals = summary.select(*key, "total_activity").join(feats, key).join(scores, key, "left").join(fired, key, "left")
    rules = F.coalesce("rules", F.array().cast("array<string>")).alias("rules")
    write_parquet(signals.select(*key, "total_activity", *FEATURE_COLUMNS, "anomaly_score", "direction", rules), f"{out}/signals")
    return spark.read.parquet(f"{out}/signals")


def scaled_day_benchmark(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Time cleaning, summarising and alerting on one delivered day of a whole grid, with control figures.

    Every stage writes its full result, which the next one reads, so the time covers all rows and columns.
    """
    out = output_dir or new_run_dir(spark, "day_benchmark")
    stages = [
        ("clean", lambda rows: cleaning.clean_activity(cleaning.canonicalize(rows)), "total_activity"),
        ("summarise", aggregation.hourly_grid_summary, "total_activity"),
        ("alert", alerts.alerts_of, "current_activity"),
    ]
    rows = read_activity_table(spark, table_path(tables_dir, "activity_day"))
    rows_in, report = rows.count(), []
    for number, (stage, work, measure) in enumerate(stages, start=1):
        began = time.perf_counter()
        write_parquet(work(rows), f"{out}/{stage}")
        seconds = time.perf_counter() - began
        rows = spark.read.parquet(f"{out}/{stage}")
        rows_out, activity = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(measure), F.lit(0.0))).first()
        report.append((number, stage, rows_in, rows_out, activity, seconds))
        rows_in = rows_out
    return spark.createDataFrame(report, "stage_no int, stage string, rows_in bigint, rows_out bigint, activity double, seconds double")

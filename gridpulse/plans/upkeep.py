"""Bringing stored tables up to date with newly accepted files, without rebuilding them.

Both jobs take the rows of newly accepted files and a folder of stored tables. What a run is going to write is worked out
and stored first, under ``changes/<run>``; only then are the tables changed, by steps that can be repeated. A ledger
lists the files of every run. A run that stopped halfway is completed by the next one before anything new is added, and files
in the ledger are never added again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.config import DEFAULTS, MEASURES
from gridpulse.functions.time import epoch_seconds, ntz_literal
from gridpulse.operators import aggregation, cleaning, features, quality
from gridpulse.operators import warehouse as star
from gridpulse.session import checkpointed
from gridpulse.sources.sinks import write_parquet, write_partitioned
from gridpulse.sources.tables import read_derived, read_if_present

PLANNED, DONE = "planned", "done"


class StoredTableError(RuntimeError):
    """Raised when a stored table can't be brought up to date because it breaks its own rules."""


def _record(files: DataFrame, store: str, run: str, step: str) -> None:
    row = files.select("source_file", F.lit(run).alias("run"), F.lit(step).alias("step"))
    row.coalesce(1).write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("run", "step").parquet(f"{store}/ledger")


def add_files(spark: SparkSession, store: str, rows: DataFrame, plan: Callable[[DataFrame, str], None],
              apply: Callable[[str], None]) -> str | None:
    """Add the files of ``rows`` that the ledger lacks; returns the folder of the run, or None without new files.

    ``plan(rows, folder)`` stores what is to be written, and ``apply(folder)`` writes it to the tables. ``apply`` may run more than once.
    """
    ledger = read_if_present(spark, f"{store}/ledger")
    if ledger is not None:
        done = ledger.where(F.col("step") == DONE).select("run")
        for (run,) in ledger.join(done, "run", "left_anti").select("run").distinct().collect():  # one at most
            apply(f"{store}/changes/{run}")
            _record(ledger.where((F.col("run") == run) & (F.col("step") == PLANNED)), store, run, DONE)
        rows = rows.join(ledger.select("source_file").distinct(), "source_file", "left_anti")
    rows = checkpointed(rows)
    files = rows.select("source_file").distinct()
    if files.isEmpty():
        return None
    run = uuid.uuid4().hex
    folder = f"{store}/changes/{run}"
    plan(rows, folder)
    _record(files, store, run, PLANNED)
    apply(folder)
    _record(files, store, run, DONE)
    return folder


def store_summary(summary: DataFrame, store: str) -> None:
    """Store the hourly summary and its features the way ``update_features`` keeps them: partitioned by date."""
    write_partitioned(summary, f"{store}/summary", replace_all=True)
    stored = summary.sparkSession.read.parquet(f"{store}/summary")
    dated = features.activity_features(stored).withColumn("date", F.to_date("feature_timestamp"))
    write_partitioned(dated, f"{store}/features", replace_all=True)


def merged_hours(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Two hourly summaries as one: measures of a cell-hour that both have are added up."""
    both = stored.select("grid_id", "timestamp", *MEASURES).unionByName(fresh.select("grid_id", "timestamp", *MEASURES))
    return aggregation.hourly_grid_summary(both)


def renewed_features(summary: DataFrame, changed: DataFrame, hours: int = DEFAULTS.base_from_hours) -> DataFrame:
    """Features of the rows that a changed cell-hour (``grid_id, timestamp``) reaches: up to ``hours`` after it.

    Those features look back as far again, so per cell only the dates around its changed hours are read.
    """
    day = F.to_date("timestamp")
    days = -(-hours // 24)
    around = changed.select("grid_id", day.alias("date")).distinct().select(
        "grid_id", F.explode(F.sequence(F.date_sub("date", days), F.date_add("date", days))).alias("date")
    )
    history = summary.join(around.distinct(), ["grid_id", "date"], "left_semi")
    marked = history.select("grid_id", "timestamp").join(changed.withColumn("changed", F.lit(True)), ["grid_id", "timestamp"], "left")
    reach = Window.partitionBy("grid_id").orderBy(epoch_seconds(F.col("timestamp"))).rangeBetween(-hours * 3600, 0)
    touched = marked.withColumn("reached", F.max("changed").over(reach)).where("reached").select(
        "grid_id", F.col("timestamp").alias("feature_timestamp")
    )
    return features.activity_features(history).join(touched, ["grid_id", "feature_timestamp"], "left_semi")


def update_features(spark: SparkSession, store: str, rows: DataFrame) -> DataFrame:
    """Merge newly accepted raw rows into the stored summary and renew the features that they can change.

    ``store`` is a folder written by ``store_summary``; ``rows`` has the raw columns and ``source_file``. Only dates with new
    rows are rewritten in the summary, and only dates with renewed rows in the feature table. Returns the renewed feature rows; files
    that an earlier run has added change nothing. Fails when the stored summary is empty or repeats a cell-hour.
    """
    summary_path, features_path = f"{store}/summary", f"{store}/features"
    stored = read_derived(spark, summary_path, require_rows=True)
    if not quality.grain_violations(stored, ["grid_id", "timestamp"]).isEmpty():
        raise StoredTableError("the stored summary repeats a cell-hour")

    def plan(new: DataFrame, folder: str) -> None:
        now = spark.read.parquet(summary_path)
        fresh = checkpointed(aggregation.hourly_grid_summary(cleaning.clean_activity(cleaning.canonicalize(new))))
        dates = fresh.select("date").distinct()
        write_partitioned(merged_hours(now.join(dates, "date", "left_semi"), fresh), f"{folder}/summary")
        merged = spark.read.schema(now.schema).parquet(f"{folder}/summary")
        whole = now.join(dates, "date", "left_anti").unionByName(merged)
        renewed = renewed_features(whole, fresh.select("grid_id", "timestamp"))
        write_parquet(renewed.withColumn("date", F.to_date("feature_timestamp")), f"{folder}/renewed")
        renewed = spark.read.parquet(f"{folder}/renewed")
        kept = (
            spark.read.parquet(features_path)
            .join(renewed.select("date").distinct(), "date", "left_semi")
            .join(renewed, ["grid_id", "feature_timestamp"], "left_anti")
        )
        write_partitioned(kept.unionByName(renewed), f"{folder}/features")

    def apply(folder: str) -> None:
        for name, path in (("summary", summary_path), ("features", features_path)):
            changed = read_if_present(spark, f"{folder}/{name}")
            if changed is not None:  # new files may hold no clean row
                write_partitioned(changed, path)

    folder = add_files(spark, store, rows, plan, apply)
    if folder is None:
        return spark.read.parquet(features_path).drop("date").select(*features.FEATURE_TABLE_COLUMNS).limit(0)
    return spark.read.parquet(f"{folder}/renewed").select(*features.FEATURE_TABLE_COLUMNS)


def append_to_warehouse(spark: SparkSession, location: str, rows: DataFrame) -> DataFrame:
    """Append the hours of newly accepted raw rows to a published star schema; returns the whole fact.

    ``location`` is a folder published by the warehouse load. Hours later than the newest published one get the next
    time keys. Rows of hours already published go to ``late_activity`` and change no published figure. Files that an earlier run has
    added change nothing. Fails when a fact key repeats or has no hour in the time dimension.
    """
    time_path, fact_path, late_path = (f"{location}/{t}" for t in ("dim_time", "fact_network_activity", "late_activity"))

    def plan(new: DataFrame, folder: str) -> None:
        summary = checkpointed(aggregation.hourly_grid_summary(cleaning.clean_activity(cleaning.canonicalize(new))))
        newest, last_key = spark.read.parquet(time_path).agg(F.max("timestamp"), F.coalesce(F.max("time_key"), F.lit(0))).first()
        is_later = F.lit(True) if newest is None else F.col("timestamp") > ntz_literal(newest)
        later = summary.where(is_later)
        hours = star.dim_time(later).withColumn("time_key", F.col("time_key") + last_key)
        write_parquet(hours, f"{folder}/dim_time")
        write_parquet(star.fact_network_activity(later, spark.read.parquet(f"{folder}/dim_time")), f"{folder}/fact")
        write_parquet(summary.where(~is_later), f"{folder}/late")

    def apply(folder: str) -> None:
        late = spark.read.parquet(f"{folder}/late").withColumn("run", F.lit(folder.rsplit("/", 1)[1]))
        late.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("run").parquet(late_path)
        for name, path, key in (("dim_time", time_path, ["time_key"]), ("fact", fact_path, ["time_key", "grid_id"])):
            published = spark.read.parquet(path)
            missing = spark.read.parquet(f"{folder}/{name}").join(published.select(*key), key, "left_anti").select(published.columns)
            missing.write.mode("append").parquet(path)

    add_files(spark, location, rows, plan, apply)
    fact = spark.read.parquet(fact_path)
    if not quality.grain_violations(fact, ["time_key", "grid_id"]).isEmpty():
        raise StoredTableError("the fact repeats a cell-hour")
    if not fact.join(spark.read.parquet(time_path), "time_key", "left_anti").isEmpty():
        raise StoredTableError("the fact has an hour that the time dimension lacks")
    return fact

"""Incremental hourly cell summary over raw activity arriving file by file.

The stream cleans rows statelessly and keeps running sums per (grid_id, timestamp) in the
state store. No watermark is set: a late row (dated days before its file) must still update
its own hour, so state is keyed by cell-hour and never expires. Each micro-batch's changed
cell-hours are written to a change log partitioned by batch id with dynamic overwrite, so a
replayed batch after a restart rewrites its own partition instead of adding rows. The current
summary is the newest version of every cell-hour in the change log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.config import MEASURES
from gridpulse.operators.aggregation import SUMMARY_COLUMNS
from gridpulse.operators.cleaning import canonicalize, clean_activity, with_totals
from gridpulse.sources.activity import RAW_SCHEMA

STREAM_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("source_file", T.StringType())])


def start_summary_stream(spark: SparkSession, source_dir: str, changelog_dir: str, checkpoint_dir: str,
                         files_per_trigger: int = 1):
    """Run the stream over every file present now (available-now trigger) and wait for it."""
    raw = spark.readStream.schema(STREAM_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    clean = clean_activity(canonicalize(raw))
    sums = clean.groupBy("grid_id", "timestamp").agg(*[F.sum(m).alias(m) for m in MEASURES])

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .partitionBy("batch_id")
            .parquet(changelog_dir)
        )

    query = (
        sums.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_changes)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def current_summary(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """The summary as of the latest batch: newest version of each cell-hour, totals derived."""
    changes = spark.read.parquet(changelog_dir)
    latest = changes.groupBy("grid_id", "timestamp").agg(
        F.max_by(F.struct(*[F.col(m) for m in MEASURES]), "batch_id").alias("v")
    ).select("grid_id", "timestamp", "v.*")
    return with_totals(latest).withColumns({"date": F.to_date("timestamp"), "hour": F.hour("timestamp")}).select(*SUMMARY_COLUMNS)

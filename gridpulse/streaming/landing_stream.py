"""Landing-zone ingestion as a stream of file arrivals.

Each arrival row (a landing listing entry) is judged by the batch gates in ``foreachBatch``.
The micro-batch id becomes the run id: a batch replayed after a restart finds its own audit
partition and is skipped, or rewrites its own raw and quarantine partitions, so every file is
routed and logged exactly once. The audit log a batch consults includes all earlier batches,
so a name accepted earlier in the stream counts as accepted before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.operators.ingest import manifest
from gridpulse.plans.ingestion import STREAM, Zones, run_ingestion
from gridpulse.session import checkpointed

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("is_dir", T.BooleanType()),
    ]
)

STREAM_RUN_PREFIX = "stream-"


def start_landing_stream(spark: SparkSession, arrivals_dir: str, lines: DataFrame, base_log: DataFrame, zones: Zones,
                         checkpoint_dir: str, files_per_trigger: int = 1):
    """Process every arrival present now (available-now trigger) and wait for it."""
    arrivals = spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(arrivals_dir)

    def judge(batch: DataFrame, batch_id: int) -> None:
        if manifest(batch).isEmpty():  # other entries get no verdict
            return
        own_lines = checkpointed(lines.join(batch.select("file_path"), "file_path", "left_semi"))  # the gates read them several times
        # batch numbers begin at 0 in every checkpoint, so the run also carries the checkpoint's own id
        stream = batch.sparkSession.read.json(f"{checkpoint_dir}/metadata").first()["id"]
        run_ingestion(batch.sparkSession, batch, own_lines, base_log, zones, f"{STREAM_RUN_PREFIX}{stream}-{batch_id:012d}", job=STREAM)

    query = arrivals.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(judge).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_verdicts(spark: SparkSession, zones: Zones) -> DataFrame:
    """Verdicts of every file the stream has judged so far."""
    audit = spark.read.parquet(zones.audit).where(F.col("run_id").startswith(STREAM_RUN_PREFIX))
    return audit.select(F.col("filename").alias("file_name"), "status", "row_count", "reason")

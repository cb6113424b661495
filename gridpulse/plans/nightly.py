"""The nightly chain (ingestion, processing, warehouse) and its run-health record."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.operators import ingest, serving
from gridpulse.operators import warehouse as wh
from gridpulse.plans import inputs
from gridpulse.plans.batch import process_activity
from gridpulse.plans.activity import SUMMARY_CTE
from gridpulse.plans.ingestion import GATES_CTE, ROUTED_CTE, Zones, read_raw_zone, run_ingestion, unfinished_run
from gridpulse.plans.warehouse import publish_star
from gridpulse.session import new_run_dir
from gridpulse.sources.activity import RAW_WITH_SOURCE
from gridpulse.sources.tables import read_table

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("nulls_handled", T.LongType()),
        T.StructField("rows_published", T.LongType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("per_task_status", T.MapType(T.StringType(), T.StringType())),
        T.StructField("healthy", T.BooleanType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("generated_at", T.TimestampType()),
    ]
)
STAGES = ["ingest", "validate", "spark", "warehouse"]

# DuckDB statement of the health record of one run over the delivered tables, read at the newest
# landing arrival: the published hours are those of the earlier raw rows plus the rows accepted now.
STATUS_FRESHNESS_SQL = (
    "WITH " + GATES_CTE + ROUTED_CTE + r""",
all_raw AS (
  SELECT datetime, CellID, countrycode, smsin, smsout, callin, callout, internet, source_file FROM activity_raw
  UNION ALL SELECT * FROM routed),"""
    + SUMMARY_CTE.replace("FROM activity_raw)", "FROM all_raw)", 1)
    + r""",
now_at AS (SELECT CAST(max(modified_at) AS TIMESTAMP) AS now_ts FROM landing_files)
SELECT true AS healthy, max(s."timestamp") AS as_of,
       round(date_diff('second', max(s."timestamp"), any_value(n.now_ts)) / 3600.0, 2) AS freshness_hours,
       CAST([] AS VARCHAR[]) AS reasons
FROM summary s, now_at n"""
)


def run_nightly(spark: SparkSession, listing: DataFrame, lines: DataFrame, base_log: DataFrame, raw: DataFrame,
                grid_features: DataFrame, root: str, run_id: str, fail_stage: str | None = None) -> DataFrame:
    """Run the chain and write its status record (per run and as latest), even after a failure.

    ``fail_stage`` makes that stage fail on purpose, to exercise the failure path.
    """
    status = {s: "failed" for s in STAGES}
    metrics: dict[str, object] = {"rows_in": None, "rows_rejected": None, "nulls_handled": None, "rows_published": None, "as_of": None}
    reasons: list[str] = []
    any_valid = False
    zones = Zones(f"{root}/zones")
    stage = STAGES[0]

    def begin(name: str) -> None:
        nonlocal stage
        stage = name
        if fail_stage == name:
            raise RuntimeError(f"{name} stage failed on request")

    try:
        begin("ingest")
        ingestion_run = unfinished_run(spark, zones) or run_id  # one that an earlier night left unfinished comes first
        verdicts = run_ingestion(spark, listing, lines, base_log, zones, ingestion_run)
        status["ingest"] = "success"

        begin("validate")
        files = ingest.manifest(listing)
        counts = ingest.blank_measures(files, lines).join(verdicts, "file_name", "left")
        row = counts.agg(
            F.sum("data_rows").alias("rows_in"),
            F.sum(F.when(F.col("status") != "VALID", F.col("data_rows")).otherwise(0)).alias("rows_rejected"),
            F.sum(F.when(F.col("status") == "VALID", F.col("blank_values")).otherwise(0)).alias("nulls_handled"),
        ).first()
        metrics.update({k: int(row[k] or 0) for k in ("rows_in", "rows_rejected", "nulls_handled")})
        any_valid = verdicts.where(F.col("status") == "VALID").limit(1).count() > 0
        status["validate"] = "success"

        begin("spark")
        accepted = read_raw_zone(spark, zones).where(F.col("run_id") == ingestion_run).select(*RAW_WITH_SOURCE)
        summary = process_activity(spark, raw.select(*RAW_WITH_SOURCE).unionByName(accepted), grid_features, f"{root}/processed")
        status["spark"] = "success"

        begin("warehouse")
        dims_grid = wh.dim_grid(grid_features)
        dims_time = wh.dim_time(summary)
        fact = wh.fact_network_activity(summary, dims_time)
        _, published_time, published_fact = publish_star(dims_grid, dims_time, fact, summary, f"{root}/warehouse")
        stats = published_fact.join(published_time.select("time_key", "timestamp"), "time_key").agg(
            F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("as_of")
        ).first()
        metrics.update({"rows_published": int(stats["n"]), "as_of": stats["as_of"]})
        status["warehouse"] = "success"
    except Exception as failure:  # the record must be written whatever failed
        reasons.append(f"stage failed: {stage} ({type(failure).__name__})")
        # the stages after it did not run, which counts as failed
        reasons += [f"stage failed: {later} (not run)" for later in STAGES[STAGES.index(stage) + 1 :]]
    for key, value in metrics.items():
        if value is None:
            reasons.append(f"metric missing: {key}")
    if not any_valid:
        reasons.append("no VALID file in this run")
    healthy = not reasons and (metrics["rows_published"] or 0) > 0
    record = spark.createDataFrame(
        [(run_id, metrics["rows_in"], metrics["rows_rejected"], metrics["nulls_handled"], metrics["rows_published"],
          metrics["as_of"], status, healthy, reasons, dt.datetime.now(dt.timezone.utc))],
        STATUS_SCHEMA,
    )
    record.coalesce(1).write.mode("overwrite").json(f"{root}/status/runs/run_id={run_id}")
    record.coalesce(1).write.mode("overwrite").json(f"{root}/status/latest")
    return spark.read.schema(STATUS_SCHEMA).json(f"{root}/status/runs/run_id={run_id}").select(
        *[f.name for f in STATUS_SCHEMA.fields if f.name != "generated_at"]
    )


def read_status_records(spark: SparkSession, root: str) -> DataFrame | None:
    """Health records of all runs under ``root``; None when there is none yet."""
    try:
        return spark.read.schema(STATUS_SCHEMA).json(f"{root}/status/runs/*")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def nightly_run_status(spark: SparkSession, tables_dir: str, root: str | None = None, run_id: str | None = None) -> DataFrame:
    """One nightly run over the delivered tables; returns its health record."""
    return run_nightly(
        spark,
        read_table(spark, tables_dir, "landing_files"),
        read_table(spark, tables_dir, "landing_lines"),
        read_table(spark, tables_dir, "ingestion_log"),
        inputs.raw_activity(spark, tables_dir),
        inputs.grid_features(spark, tables_dir),
        root or new_run_dir(spark, "nightly"),
        run_id or uuid.uuid4().hex,
    )


def status_freshness(spark: SparkSession, tables_dir: str, root: str | None = None, now=None) -> DataFrame:
    """Latest health record and its data age; ``now`` defaults to the newest landing arrival."""
    root = root or new_run_dir(spark, "nightly")
    nightly_run_status(spark, tables_dir, root)
    if now is None:
        # the newest arrival instant as a zone-less UTC time, independent of the session zone
        newest = read_table(spark, tables_dir, "landing_files").agg(F.max("modified_at").alias("m"))
        now = newest.select(
            F.expr("timestampadd(MICROSECOND, unix_micros(m), TIMESTAMP_NTZ'1970-01-01 00:00:00')")
        ).first()[0]
    return serving.status_freshness(read_status_records(spark, root), now)

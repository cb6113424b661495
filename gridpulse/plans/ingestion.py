"""Daily file ingestion: gate every landing file, route it, and keep an append-only audit log.

Zones live under one root folder:

* ``raw/``        typed rows of accepted files, partitioned by ``run_id`` and ``file_name``
* ``quarantine/`` lines of rejected and duplicate files, partitioned the same way
* ``audit_log/``  one verdict row per considered file and run, partitioned by ``run_id``
* ``started/``    one row per run with the kind of job that runs it, written before any data

Each partition belongs to exactly one (run, file), and partitions are written with dynamic
overwrite, so re-running a stopped run with the same ``run_id`` rewrites only its own
partitions: earlier runs are never touched and nothing lands twice. Data is written before
the audit rows; a run whose audit partition exists is complete and is not redone. A run that was started but
has no audit rows was stopped: the next job of its kind continues it. Rows count as raw only when the audit log has
accepted their file in their run, so what a stopped run left behind is never read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.operators import ingest
from gridpulse.session import checkpointed, new_run_dir
from gridpulse.sources.tables import read_if_present, read_table

INGEST_MANIFEST_SQL = r"""
SELECT file_path, file_name, byte_size, modified_at,
       CAST(try_strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') AS DATE) AS file_date
FROM landing_files
WHERE NOT is_dir AND regexp_full_match(file_name, 'sms-call-internet-mi-\d{4}-\d{2}-\d{2}\.csv')"""

AUDIT_COLUMNS = ["filename", "status", "row_count", "reason", "processed_at"]


@dataclass(frozen=True)
class Zones:
    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def started(self) -> str:
        return f"{self.root}/started"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit_log"


RAW_ZONE_SCHEMA = (
    "datetime string, CellID bigint, countrycode int, smsin double, smsout double, callin double, callout double, "
    "internet double, source_file string, run_id string, file_name string"
)


def read_raw_zone(spark: SparkSession, zones: Zones) -> DataFrame:
    """Rows of accepted files; none when no file has been accepted yet."""
    raw = spark.read.schema(RAW_ZONE_SCHEMA).parquet(zones.raw)
    audit = read_if_present(spark, zones.audit)
    if audit is None:
        return raw.limit(0)
    accepted = audit.where(F.col("status") == "VALID").select("run_id", F.col("filename").alias("file_name"))
    return raw.join(accepted, ["run_id", "file_name"], "left_semi").select(raw.columns)


BATCH, STREAM = "batch", "stream"


def unfinished_run(spark: SparkSession, zones: Zones, job: str = BATCH) -> str | None:
    """The run of this kind of job that stopped before its audit entries; continuing it rewrites its rows."""
    started, raw, audit = (read_if_present(spark, path) for path in (zones.started, zones.raw, zones.audit))
    runs = None
    if started is not None:
        runs = started.select("run_id", "job")
    if raw is not None:  # rows whose run left no start record belong to a batch job
        loose = raw.select("run_id").distinct()
        loose = loose if runs is None else loose.join(runs, "run_id", "left_anti")
        loose = loose.withColumn("job", F.lit(BATCH))
        runs = loose if runs is None else runs.unionByName(loose)
    if runs is None:
        return None
    if audit is not None:
        runs = runs.join(audit.select("run_id").distinct(), "run_id", "left_anti")
    return runs.where(F.col("job") == job).agg(F.min("run_id")).first()[0]


def audit_log(spark: SparkSession, base_log: DataFrame, zones: Zones, exclude_run: str | None = None) -> DataFrame:
    """The earlier log extended with every completed run written to the zones."""
    log = base_log.select(*AUDIT_COLUMNS)
    ours = read_if_present(spark, zones.audit)
    if ours is not None:
        if exclude_run is not None:
            ours = ours.where(F.col("run_id") != exclude_run)
        log = log.unionByName(ours.select(*AUDIT_COLUMNS))
    return log


def _overwrite_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    df.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy(*partitions).parquet(path)


def run_ingestion(spark: SparkSession, listing: DataFrame, lines: DataFrame, base_log: DataFrame, zones: Zones,
                  run_id: str, processed_at: dt.datetime | None = None, job: str = BATCH) -> DataFrame:
    """Judge, route and log one run; returns ``file_name, status, row_count, reason``."""
    done = read_if_present(spark, zones.audit)
    if done is not None and done.where(F.col("run_id") == run_id).limit(1).count() > 0:
        return done.where(F.col("run_id") == run_id).select(
            F.col("filename").alias("file_name"), "status", "row_count", "reason"
        )
    start = spark.range(1).select(F.lit(job).alias("job"), F.lit(run_id).alias("run_id"))
    _overwrite_partitions(start.coalesce(1), zones.started, ["run_id"])
    log = audit_log(spark, base_log, zones, exclude_run=run_id)
    verdicts = checkpointed(ingest.file_verdicts(listing, lines, log))
    accepted = verdicts.where(F.col("status") == "VALID").select("file_path", "file_name")
    held = verdicts.where(F.col("status") != "VALID").select("file_path", "file_name")
    rows = ingest.typed_rows(accepted, lines).withColumns(
        {"run_id": F.lit(run_id), "file_name": F.regexp_replace("source_file", f"^{ingest.RAW_ZONE_PREFIX}", "")}
    )
    _overwrite_partitions(rows, zones.raw, ["run_id", "file_name"])
    # a file without lines still gets one record
    quarantined = held.join(lines, "file_path", "left").select(
        "file_path", "line_no", "line", "file_name", F.lit(run_id).alias("run_id")
    )
    _overwrite_partitions(quarantined, zones.quarantine, ["run_id", "file_name"])
    when = F.lit(processed_at).cast("timestamp") if processed_at is not None else F.current_timestamp()
    audit = verdicts.select(
        F.col("file_name").alias("filename"), "status", "row_count", "reason", when.alias("processed_at"), F.lit(run_id).alias("run_id")
    )
    _overwrite_partitions(audit, zones.audit, ["run_id"])
    return verdicts.select("file_name", "status", "row_count", "reason")


def _landing(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "landing_files"),
        read_table(spark, tables_dir, "landing_lines"),
        read_table(spark, tables_dir, "ingestion_log"),
    )


def file_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdicts a run would give, without writing anything."""
    listing, lines, log = _landing(spark, tables_dir)
    return ingest.file_verdicts(listing, lines, log)


def ingest_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.manifest(read_table(spark, tables_dir, "landing_files"))


def ingest_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing, lines, _ = _landing(spark, tables_dir)
    return ingest.schema_check(ingest.manifest(listing), lines).select("file_name", "schema_ok", "found_columns", "reason")


def ingest_quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing, lines, _ = _landing(spark, tables_dir)
    schema = ingest.schema_check(ingest.manifest(listing), lines).where("schema_ok")
    return ingest.quality_check(schema, lines).select("file_name", "quality_ok", "row_count", "reason")


def ingest_duplicate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing, lines, log = _landing(spark, tables_dir)
    schema = ingest.schema_check(ingest.manifest(listing), lines).where("schema_ok")
    passed = ingest.quality_check(schema, lines).where("quality_ok")
    return ingest.duplicate_check(passed, log)


def rejected_file_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fault in the rejected daily files, for the supplier to correct all at once."""
    listing, lines, _ = _landing(spark, tables_dir)
    return ingest.file_faults(listing, lines)


def daily_file_ingestion(spark: SparkSession, tables_dir: str, zones_root: str | None = None, run_id: str | None = None,
                         processed_at: dt.datetime | None = None) -> DataFrame:
    """One complete run over the landing zone; zones default to a fresh folder under the shared dir."""
    listing, lines, log = _landing(spark, tables_dir)
    zones = Zones(zones_root or new_run_dir(spark, "ingestion"))
    return run_ingestion(
        spark, listing, lines, log, zones, run_id or unfinished_run(spark, zones) or uuid.uuid4().hex, processed_at
    )


def ingest_route(spark: SparkSession, tables_dir: str, zones_root: str | None = None) -> DataFrame:
    """The typed rows one run appends to the raw zone."""
    zones = Zones(zones_root or new_run_dir(spark, "ingestion"))
    run_id = unfinished_run(spark, zones) or uuid.uuid4().hex
    daily_file_ingestion(spark, tables_dir, zones.root, run_id)
    raw = read_raw_zone(spark, zones).where(F.col("run_id") == run_id)
    return raw.select("datetime", "CellID", "countrycode", "smsin", "smsout", "callin", "callout", "internet", "source_file")


class RerunError(RuntimeError):
    """Raised when a second run changed the raw zone."""


def ingestion_rerun(spark: SparkSession, tables_dir: str, zones_root: str | None = None) -> DataFrame:
    """Run twice over the same landing zone; the second run's verdicts, raw zone unchanged."""
    zones = Zones(zones_root or new_run_dir(spark, "ingestion"))
    daily_file_ingestion(spark, tables_dir, zones.root, "first")
    before = read_raw_zone(spark, zones).count()
    second = daily_file_ingestion(spark, tables_dir, zones.root, "second")
    second = checkpointed(second)
    after = read_raw_zone(spark, zones).count()
    if before != after:
        raise RerunError(f"raw zone changed from {before} to {after} rows on the second run")
    return second


def _is_number(x: str) -> str:
    return rf"regexp_full_match(trim({x}), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"


def _valid_time(x: str) -> str:
    return (rf"(coalesce(regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}'), false)"
            rf" AND try_strptime({x}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")


_MEASURE_POSITIONS = [("smsin", 4), ("smsout", 5), ("callin", 6), ("callout", 7), ("internet", 8)]

# DuckDB statement of the gates: manifest, header check, quality counts and verdicts.
GATES_CTE = r"""
files AS (SELECT file_path, file_name FROM landing_files
          WHERE NOT is_dir AND regexp_full_match(file_name, 'sms-call-internet-mi-\d{4}-\d{2}-\d{2}\.csv')),
hdr AS (SELECT file_path, string_split(line, ',') AS found FROM landing_lines WHERE line_no = 1),
sch AS (
  SELECT f.file_path, f.file_name,
         coalesce(h.found = ['datetime', 'CellID', 'countrycode', 'smsin', 'smsout', 'callin', 'callout', 'internet'], false)
           AS schema_ok,
         coalesce(h.found, CAST([] AS VARCHAR[])) AS found_columns,
         CASE WHEN h.found IS NULL THEN 'Schema mismatch. Could not read a header: the file is empty'
              WHEN h.found = ['datetime', 'CellID', 'countrycode', 'smsin', 'smsout', 'callin', 'callout', 'internet']
                THEN 'Schema valid'
              ELSE 'Schema mismatch. Expected columns: [datetime, CellID, countrycode, smsin, smsout, callin, callout, internet], found: ['
                   || array_to_string(h.found, ', ') || ']' END AS reason
  FROM files f LEFT JOIN hdr h ON f.file_path = h.file_path),
flds AS (
  SELECT l.file_path, string_split(l.line, ',') AS p
  FROM landing_lines l JOIN sch s ON l.file_path = s.file_path AND s.schema_ok WHERE l.line_no > 1),
stats AS (
  SELECT file_path, count(*) AS row_count,
         count(*) FILTER (WHERE NOT """ + _valid_time("p[1]") + r""") AS bad_ts,
         count(*) FILTER (WHERE coalesce(p[2], '') = '') AS no_cell""" + "".join(
    rf""",
         count(*) FILTER (WHERE coalesce(p[{i}], '') <> '' AND NOT {_is_number(f"p[{i}]")}) AS {m}_text,
         count(*) FILTER (WHERE coalesce(p[{i}], '') <> '' AND {_is_number(f"p[{i}]")}
                          AND TRY_CAST(trim(p[{i}]) AS DOUBLE) < 0) AS {m}_neg"""
    for m, i in _MEASURE_POSITIONS
) + r"""
  FROM flds GROUP BY file_path),
qual AS (
  SELECT s.file_path, s.file_name, CAST(coalesce(st.row_count, 0) AS BIGINT) AS row_count,
         CASE WHEN coalesce(st.row_count, 0) = 0 THEN 'File contains zero data rows'
              WHEN st.bad_ts > 0 THEN 'Malformed timestamp values: ' || st.bad_ts
              WHEN st.no_cell > 0 THEN 'Missing CellID values: ' || st.no_cell""" + "".join(
    rf"""
              WHEN st.{m}_text > 0 THEN 'Non-numeric values found in activity column ''{m}'': ' || st.{m}_text
              WHEN st.{m}_neg > 0 THEN 'Negative activity values found in ''{m}'': ' || st.{m}_neg"""
    for m, _ in _MEASURE_POSITIONS
) + r"""
              END AS failure
  FROM sch s LEFT JOIN stats st ON s.file_path = st.file_path WHERE s.schema_ok),
prior AS (SELECT filename AS file_name, max(processed_at) AS prior_valid_at FROM ingestion_log
          WHERE status = 'VALID' GROUP BY filename),
verdicts AS (
  SELECT s.file_path, s.file_name,
         CASE WHEN NOT s.schema_ok OR q.failure IS NOT NULL THEN 'REJECTED'
              WHEN p.prior_valid_at IS NOT NULL THEN 'DUPLICATE' ELSE 'VALID' END AS status,
         CAST(CASE WHEN s.schema_ok THEN q.row_count ELSE 0 END AS BIGINT) AS row_count,
         CASE WHEN NOT s.schema_ok THEN s.reason WHEN q.failure IS NOT NULL THEN q.failure
              WHEN p.prior_valid_at IS NOT NULL
                THEN 'Duplicate ingestion attempt: ''' || s.file_name || ''' was already accepted'
              ELSE 'Minimum quality checks passed' END AS reason
  FROM sch s LEFT JOIN qual q ON s.file_path = q.file_path LEFT JOIN prior p ON s.file_name = p.file_name)"""

INGEST_SCHEMA_CHECK_SQL = "WITH " + GATES_CTE + "\nSELECT file_name, schema_ok, found_columns, reason FROM sch"

INGEST_QUALITY_CHECK_SQL = "WITH " + GATES_CTE + r"""
SELECT file_name, failure IS NULL AS quality_ok, row_count, coalesce(failure, 'Minimum quality checks passed') AS reason FROM qual"""

INGEST_DUPLICATE_CHECK_SQL = "WITH " + GATES_CTE + r"""
SELECT q.file_name, CASE WHEN p.prior_valid_at IS NOT NULL THEN 'DUPLICATE' ELSE 'VALID' END AS status, p.prior_valid_at
FROM qual q LEFT JOIN prior p ON q.file_name = p.file_name WHERE q.failure IS NULL"""

DAILY_FILE_INGESTION_SQL = "WITH " + GATES_CTE + "\nSELECT file_name, status, row_count, reason FROM verdicts"

FILE_VERDICTS_SQL = "WITH " + GATES_CTE + r"""
SELECT v.file_path, v.file_name, f.modified_at, v.status, v.row_count, v.reason
FROM verdicts v JOIN landing_files f ON v.file_path = f.file_path"""

REJECTED_FILE_FAULTS_SQL = "WITH " + GATES_CTE + r""",
rejected AS (SELECT v.file_path, s.schema_ok FROM verdicts v JOIN sch s ON v.file_path = s.file_path WHERE v.status = 'REJECTED'),
cells AS (
  SELECT l.file_path, l.line_no, string_split(l.line, ',') AS p
  FROM landing_lines l JOIN rejected r ON l.file_path = r.file_path AND r.schema_ok WHERE l.line_no > 1)
SELECT r.file_path, 1 AS line_no, '' AS column_name, 'header' AS fault, l.line AS value
FROM rejected r LEFT JOIN landing_lines l ON l.file_path = r.file_path AND l.line_no = 1 WHERE NOT r.schema_ok
UNION ALL
SELECT file_path, 1, '', 'no_rows', NULL FROM rejected WHERE schema_ok AND file_path NOT IN (SELECT file_path FROM cells)
UNION ALL SELECT file_path, line_no, 'datetime', 'timestamp', coalesce(p[1], '') FROM cells WHERE NOT """ + _valid_time("p[1]") + r"""
UNION ALL SELECT file_path, line_no, 'CellID', 'missing_cell', '' FROM cells WHERE coalesce(p[2], '') = ''""" + "".join(
    rf"""
UNION ALL SELECT file_path, line_no, '{m}', CASE WHEN {_is_number(f"p[{i}]")} THEN 'negative' ELSE 'non_numeric' END, p[{i}] FROM cells
WHERE coalesce(p[{i}], '') <> '' AND (NOT {_is_number(f"p[{i}]")} OR TRY_CAST(trim(p[{i}]) AS DOUBLE) < 0)"""
    for m, i in _MEASURE_POSITIONS
)

INGESTION_RERUN_SQL = "WITH " + GATES_CTE + r"""
SELECT file_name, CASE WHEN status = 'VALID' THEN 'DUPLICATE' ELSE status END AS status, row_count,
       CASE WHEN status = 'VALID' THEN 'Duplicate ingestion attempt: ''' || file_name || ''' was already accepted'
            ELSE reason END AS reason
FROM verdicts"""

ROUTED_CTE = r""",
valid_lines AS (
  SELECT v.file_name, string_split(l.line, ',') AS p
  FROM landing_lines l JOIN verdicts v ON l.file_path = v.file_path AND v.status = 'VALID' WHERE l.line_no > 1),
routed AS (
  SELECT p[1] AS datetime, TRY_CAST(nullif(trim(p[2]), '') AS BIGINT) AS CellID,
         TRY_CAST(nullif(trim(p[3]), '') AS INTEGER) AS countrycode,
         TRY_CAST(nullif(trim(p[4]), '') AS DOUBLE) AS smsin, TRY_CAST(nullif(trim(p[5]), '') AS DOUBLE) AS smsout,
         TRY_CAST(nullif(trim(p[6]), '') AS DOUBLE) AS callin, TRY_CAST(nullif(trim(p[7]), '') AS DOUBLE) AS callout,
         TRY_CAST(nullif(trim(p[8]), '') AS DOUBLE) AS internet, 'raw/' || file_name AS source_file
  FROM valid_lines)"""

INGEST_ROUTE_SQL = "WITH " + GATES_CTE + ROUTED_CTE + "\nSELECT * FROM routed"

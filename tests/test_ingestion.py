"""Gate cases on a landing zone built here: one valid row varied one way per file."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from gridpulse.operators import ingest
from gridpulse.plans.ingestion import Zones, run_ingestion

HEADER = "datetime,CellID,countrycode,smsin,smsout,callin,callout,internet"
VALID = "2026-03-02 00:00:00,1,39,1,2,3,4,5"


def zone(spark, files: dict[str, list[str]], extra_entries=()):
    when = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
    listing = [(f"landing/{n}", n, sum(len(x) + 1 for x in lines), when, False) for n, lines in files.items()]
    listing += [(f"landing/{n}", n, 0, when, is_dir) for n, is_dir in extra_entries]
    lines = [(f"landing/{n}", i + 1, text) for n, ls in files.items() for i, text in enumerate(ls)]
    files_df = spark.createDataFrame(listing, "file_path string, file_name string, byte_size bigint, modified_at timestamp, is_dir boolean")
    lines_df = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    return files_df, lines_df


def empty_log(spark):
    return spark.createDataFrame([], "filename string, status string, row_count bigint, reason string, processed_at timestamp")


def name(day: int) -> str:
    return f"sms-call-internet-mi-2026-03-{day:02d}.csv"


CASES = {
    name(1): ([HEADER, VALID], "VALID", 1, "Minimum quality checks passed"),
    name(2): ([HEADER.rsplit(",", 1)[0], VALID.rsplit(",", 1)[0]], "REJECTED", 0, "Schema mismatch"),
    name(3): ([HEADER, VALID.replace("2026-03-02 00:00:00", "not a time")], "REJECTED", 1, "Malformed timestamp values: 1"),
    name(4): ([HEADER, VALID.replace(",1,39,", ",,39,")], "REJECTED", 1, "Missing CellID values: 1"),
    name(5): ([HEADER, VALID.replace(",39,1,", ",39,-1,")], "REJECTED", 1, "Negative activity values found in 'smsin': 1"),
    name(6): ([HEADER, VALID.replace(",39,1,", ",39,abc,")], "REJECTED", 1, "Non-numeric values found in activity column 'smsin': 1"),
    name(7): ([HEADER], "REJECTED", 0, "File contains zero data rows"),
    name(8): ([HEADER, VALID.replace(",39,1,2,3,4,5", ",,,,,,")], "VALID", 1, "Minimum quality checks passed"),
    name(9): (["CellID,datetime,countrycode,smsin,smsout,callin,callout,internet", VALID], "REJECTED", 0, "Schema mismatch"),
    name(10): ([HEADER, VALID.replace(",39,1,", ",39, ,")], "REJECTED", 1, "Non-numeric values found in activity column 'smsin': 1"),
}


@pytest.fixture()
def landing(spark):
    files = {n: c[0] for n, c in CASES.items()}
    files[name(11)] = []  # zero bytes: no lines at all
    extras = [("notes.txt", False), ("_SUCCESS", False), ("archive", True), ("SMS-CALL-INTERNET-MI-2026-03-12.csv", False),
              ("sms-call-internet-mi-2026-3-13.csv", False), (name(14) + ".part", False)]
    return zone(spark, files, extras)


def test_manifest_ignores_other_entries(spark, landing):
    listing, _ = landing
    names = sorted(r["file_name"] for r in ingest.manifest(listing).collect())
    assert names == sorted([*CASES, name(11)])


def test_verdicts(spark, landing):
    listing, lines = landing
    got = {r["file_name"]: r for r in ingest.file_verdicts(listing, lines, empty_log(spark)).collect()}
    for n, (_, status, rows, reason) in CASES.items():
        assert (got[n]["status"], got[n]["row_count"]) == (status, rows), n
        assert got[n]["reason"].startswith(reason), (n, got[n]["reason"])
    assert got[name(11)]["status"] == "REJECTED" and got[name(11)]["row_count"] == 0


def test_rerun_marks_duplicates_and_keeps_raw(spark, landing):
    listing, lines = landing
    zones = Zones(tempfile.mkdtemp(prefix="zones-"))
    first = {r["file_name"]: r["status"] for r in run_ingestion(spark, listing, lines, empty_log(spark), zones, "r1").collect()}
    raw_before = spark.read.parquet(zones.raw).count()
    # a restart of the same run id changes nothing
    run_ingestion(spark, listing, lines, empty_log(spark), zones, "r1")
    second = {r["file_name"]: r["status"] for r in run_ingestion(spark, listing, lines, empty_log(spark), zones, "r2").collect()}
    assert spark.read.parquet(zones.raw).count() == raw_before == 2
    for n, status in first.items():
        assert second[n] == ("DUPLICATE" if status == "VALID" else status)
    audit = spark.read.parquet(zones.audit)
    assert audit.where(F.col("run_id") == "r1").count() == len(first)
    assert sorted(os.listdir(zones.quarantine))[:1] == ["run_id=r1"]


def test_typed_rows_of_valid_file(spark, landing):
    listing, lines = landing
    files = ingest.manifest(listing).where(F.col("file_name") == name(8))
    row = ingest.typed_rows(files, lines).first()
    assert row["CellID"] == 1 and row["countrycode"] is None and row["smsin"] is None
    assert row["source_file"] == "raw/" + name(8)


def test_stopped_run_is_continued_and_leaves_each_row_once(spark):
    from gridpulse.plans import ingestion

    listing, lines = zone(spark, {name(1): [HEADER, VALID]}, extra_entries=[(name(2), False)])
    zones = Zones(tempfile.mkdtemp(prefix="zones-"))
    run_ingestion(spark, listing, lines, empty_log(spark), zones, "stopped")
    assert ingestion.unfinished_run(spark, zones) is None
    # the rows of the stopped run without its audit entries, as a stop in between leaves them
    half = Zones(tempfile.mkdtemp(prefix="zones-"))
    spark.read.parquet(zones.raw).write.partitionBy("run_id", "file_name").mode("overwrite").parquet(half.raw)
    assert ingestion.unfinished_run(spark, half) == "stopped"
    run_ingestion(spark, listing, lines, empty_log(spark), half, ingestion.unfinished_run(spark, half))
    assert ingestion.read_raw_zone(spark, half).count() == 1
    held = spark.read.parquet(half.quarantine).where(F.col("file_name") == name(2)).collect()
    assert len(held) == 1 and held[0]["line"] is None


def test_raw_zone_without_an_accepted_file_is_empty(spark):
    from gridpulse.plans.ingestion import read_raw_zone

    listing, lines = zone(spark, {name(1): ["wrong header"]})
    zones = Zones(tempfile.mkdtemp(prefix="zones-"))
    run_ingestion(spark, listing, lines, empty_log(spark), zones, "only")
    assert read_raw_zone(spark, zones).count() == 0


def without_audit(zones, half):
    """What a run leaves that stops before its audit entries."""
    shutil.copytree(zones.root, half.root, ignore=shutil.ignore_patterns("audit_log"), dirs_exist_ok=True)


@pytest.mark.parametrize("files", [{name(1): [HEADER, VALID]}, {name(1): [HEADER]}], ids=["accepted", "all rejected"])
def test_any_batch_job_continues_a_stopped_run(spark, files):
    from gridpulse.plans import ingestion

    listing, lines = zone(spark, files)
    zones, half = (Zones(tempfile.mkdtemp(prefix="zones-")) for _ in range(2))
    run_ingestion(spark, listing, lines, empty_log(spark), zones, "stopped")
    without_audit(zones, half)
    tables = tempfile.mkdtemp(prefix="tables-")
    for table, df in (("landing_files", listing), ("landing_lines", lines), ("ingestion_log", empty_log(spark))):
        df.write.parquet(f"{tables}/{table}.parquet")
    accepted = len(files[name(1)]) - 1
    assert ingestion.ingest_route(spark, tables, half.root).count() == accepted
    assert ingestion.ingest_route(spark, tables, half.root).count() == 0
    assert ingestion.read_raw_zone(spark, half).count() == accepted
    assert spark.read.parquet(half.audit).where("run_id = 'stopped'").count() == 1
    if not accepted:  # the file is in quarantine once per completed run
        assert sorted(r.run_id for r in spark.read.parquet(half.quarantine).collect())[1:] == ["stopped"]


def test_batch_job_leaves_a_stopped_stream_to_the_stream(spark):
    from gridpulse.plans import ingestion

    listing, lines = zone(spark, {name(1): [HEADER, VALID]})
    zones, half = (Zones(tempfile.mkdtemp(prefix="zones-")) for _ in range(2))
    run_ingestion(spark, listing, lines, empty_log(spark), zones, "stream-0", job=ingestion.STREAM)
    without_audit(zones, half)
    assert ingestion.unfinished_run(spark, half) is None
    assert ingestion.unfinished_run(spark, half, ingestion.STREAM) == "stream-0"
    run_ingestion(spark, listing, lines, empty_log(spark), half, "batch")
    run_ingestion(spark, listing, lines, empty_log(spark), half, "stream-0", job=ingestion.STREAM)
    assert ingestion.read_raw_zone(spark, half).count() == 1

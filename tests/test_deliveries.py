"""Missing hours, restated hours, the raw-zone audit, neighbours of alerts and the timed day, on rows built here."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridpulse.operators import cleaning, delivery, ingest, neighbours
from gridpulse.plans import batch
from gridpulse.sources.activity import RAW_SCHEMA
from tests.test_edge_cases import T0, summary_rows

RAW = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields) + ", source_file string"


def raw_rows(spark, rows):
    """rows: (cell, hours after T0, sms in, day of the daily file)."""
    data = [((T0 + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S"), c, 33, float(x), None, None, None, None, file(day)) for c, h, x, day in rows]
    return spark.createDataFrame(data, RAW)


def file(day):
    return f"raw/sms-call-internet-mi-2026-03-{day:02d}.csv"


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def test_dates_in_file_names(spark):
    names = [file(2), "sms-call-internet-mi-2026-03-02.csv", "raw/sms-call-internet-mi-2026-02-30.csv", "a/SMS-call-internet-mi-2026-03-02.csv",
             "raw/sms-call-internet-mi-2026-03-02.csv.part", "raw/2026-03-02/notes.txt", None]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(ingest.delivered_date(F.col("n"))).collect()
    assert [r[0] for r in rows] == [dt.date(2026, 3, 2)] * 2 + [None] * 5


def test_gaps_cross_midnight_and_stop_at_missing_dates(spark):
    """Files exist for 2, 3 and 5 March; cell 1 misses three hours around midnight and the end, cell 2 has one half-hour row."""
    raw = raw_rows(spark, [(1, 0, 1, 2), (1, 0, 1, 3), (1, 0, 1, 5)])
    hours = [h for h in range(48) if h not in (22, 23, 24)] + [h for h in range(72, 95)]
    summary = summary_rows(spark, [(1, h, 0) for h in hours] + [(2, 1.5, 9), (2, 60, 9)])
    found = sorted(map(tuple, delivery.activity_gaps(summary, raw).collect()))
    assert found == [
        (1, at(22), at(24), 3, False), (1, at(95), at(95), 1, True),
        (2, at(0), at(0), 1, False), (2, at(2), at(47), 46, False), (2, at(72), at(95), 24, True),
    ]
    present = sum(h < 48 or h >= 72 for h in hours) + 1
    assert present + sum(g[3] for g in found) == 2 * 72


def test_no_delivered_date_gives_no_gap(spark):
    raw = raw_rows(spark, [(1, 0, 1, 2)]).withColumn("source_file", F.lit("other.csv"))
    assert delivery.activity_gaps(summary_rows(spark, [(1, 0, 1)]), raw).count() == 0


def test_restated_hours(spark):
    raw = raw_rows(spark, [(1, 0, 5, 2), (1, 0, 2, 3), (1, 0, 2, 3), (1, 0, 1, 4), (1, 1, 7, 2), (2, 0, 3, 4), (3, 24, 4, 2)])
    found = sorted(map(tuple, delivery.restated_hours(cleaning.clean_activity(cleaning.canonicalize(raw))).collect()))
    newest = dt.date(2026, 3, 4)
    assert found == [(1, at(0), 3, newest, 5.0, 10.0), (2, at(0), 1, newest, None, 3.0)]


def test_raw_zone_audit_states(spark):
    raw = raw_rows(spark, [(1, 0, 1, d) for d in (2, 2, 3, 4, 4, 6)])
    name = [file(d).removeprefix("raw/") for d in range(8)]
    when = [dt.datetime(2026, 3, 20, h, tzinfo=dt.timezone.utc) for h in range(3)]
    log = [(name[2], "VALID", 9, when[0]), (name[2], "VALID", 2, when[1]), (name[2], "DUPLICATE", 5, when[2]), (name[3], "VALID", 2, when[0]),
           (name[4], "VALID", 1, when[0]), (name[5], "VALID", 4, when[0]), (name[6], "REJECTED", 1, when[0])]
    audit = delivery.raw_zone_audit(raw, spark.createDataFrame(log, "filename string, status string, row_count bigint, processed_at timestamp"))
    assert sorted(map(tuple, audit.collect())) == [
        (name[2], 2, 2, "match"), (name[3], 1, 2, "incomplete"), (name[4], 2, 1, "surplus"), (name[5], 0, 4, "missing"), (name[6], 1, None, "unlogged"),
    ]


def square(west, south, edge=1.0):
    corners = [(0, 0), (edge, 0), (edge, edge), (0, edge), (0, 0)]
    return [[float(west + x), float(south + y)] for x, y in corners]


@pytest.fixture()
def boxes(spark):
    """1 and 2 touch at a corner, 3 is just within the gap of 2, 4 just beyond, 5 covers all, 6 has a ring without points."""
    rings = {1: square(0, 0), 2: square(1, 1), 3: square(2.25, 1), 4: square(3.75, 1), 5: square(-9, -9, 30.0), 6: []}
    rows = [(10 + c, (c,), ("Polygon", [r])) for c, r in rings.items()] + [(99, (1,), ("Polygon", [square(50, 50)])), (1, None, None)]
    schema = "id bigint, properties struct<cellId: bigint>, geometry struct<type: string, coordinates: array<array<array<double>>>>"
    return neighbours.cell_boxes(spark.createDataFrame(rows, schema))


def test_neighbours_are_mutual_and_listed_once(spark, boxes):
    pairs = sorted(map(tuple, neighbouring := neighbours.neighbouring_cells(boxes, 0.25).collect()))
    want = [(1, 2), (2, 3), (1, 5), (2, 5), (3, 5), (4, 5)]
    assert pairs == sorted([*want, *[(b, a) for a, b in want]]) and len(neighbouring) == len(set(pairs))


def test_alerts_with_their_neighbourhood(spark, boxes):
    summary = summary_rows(spark, [(1, 0, 10), (2, 0, 20), (3, 0, 5), (6, 0, 7), (2, 1, 9)])
    rows = [(1, at(0), "HIGH_ACTIVITY"), (2, at(0), "HIGH_ACTIVITY"), (3, at(0), "ACTIVITY_SPIKE"), (4, at(2), "HIGH_ACTIVITY"), (6, at(0), "HIGH_ACTIVITY")]
    alerts = spark.createDataFrame([(*r, 1.0, 2.0) for r in rows], "grid_id bigint, timestamp timestamp_ntz, alert_type string, current_activity double, baseline_activity double")
    found = neighbours.alert_neighbourhood(alerts, summary, boxes, 0.25).drop("current_activity", "baseline_activity").collect()
    assert sorted(map(tuple, found)) == [(1, at(0), 2, 1, 20.0), (2, at(0), 3, 1, 15.0), (4, at(2), 1, 0, 0.0), (6, at(0), None, None, None)]


def test_timed_day_keeps_its_totals(spark):
    report = batch.scaled_day_benchmark(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()
    rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "activity_day.parquet")).count()
    assert [(r.stage_no, r.stage) for r in report] == [(1, "clean"), (2, "summarise"), (3, "alert")]
    assert [r.rows_in for r in report] == [rows, report[0].rows_out, report[1].rows_out] and all(r.seconds > 0 for r in report)
    assert report[0].activity == report[1].activity > 0

"""Incidents, recurring alerts, faults of rejected files and redelivered days, on rows built here."""

import random

from gridpulse.operators import delivery, incidents, ingest
from tests.test_deliveries import at, file, raw_rows
from tests.test_edge_cases import summary_rows
from tests.test_ingestion import HEADER, VALID, name, zone


def test_incidents_follow_chains_in_time_and_place(spark):
    """1-2 and 2-3 are neighbours. A chain runs from cell 1 over 2 to 3; cell 4 is alone; cell 1 returns two hours later."""
    scores = [(1, 0, 5.0), (2, 1, 9.0), (3, 2, 9.0), (3, 2.5, 2.0), (4, 1, 7.0), (1, 4, 1.0), (1, 5, 1.0), (3, 9, 1.0), (1, 9, 1.0)]
    rows = [(c, at(h), x, 3.5) for c, h, x in scores] + [(2, at(3), 99.0, 3.0)]
    scores = spark.createDataFrame(rows, "grid_id bigint, timestamp timestamp_ntz, current_activity double, anomaly_score double")
    pairs = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 2)], "grid_id bigint, neighbour_id bigint")
    assert sorted(map(tuple, incidents.anomaly_incidents(scores, pairs).collect())) == [
        (at(0), 1, at(2.5), 4, 3, 9.0, 2), (at(1), 4, at(1), 1, 1, 7.0, 4), (at(4), 1, at(5), 2, 1, 1.0, 1),
        (at(9), 1, at(9), 1, 1, 1.0, 1), (at(9), 3, at(9), 1, 1, 1.0, 3),
    ]
    assert incidents.anomaly_incidents(scores.limit(0), pairs).count() == 0


def plain_recurrence(alerts, seen, hours):
    for cell, t, rule in alerts:
        def days(times):
            return {k for k in range(1, 40) for s in times if abs((t - s) - 24 * k) <= hours}

        same = [s for c, s, r in alerts if c == cell and r == rule]
        earlier = [s for s in same if any(abs((t - s) - 24 * k) <= hours for k in range(1, 40))]
        yield cell, at(t), rule, len(days([s for c, s in seen if c == cell])), len(days(same)), at(max(earlier)) if earlier else None


def test_recurrence_equals_a_plain_count(spark):
    random.seed(4)
    seen = sorted({(c, random.choice([h, h + 0.5]) if h % 7 == 0 else h) for c in (1, 2) for h in random.sample(range(24 * 20), 300)})
    alerts = sorted({(*random.choice(seen), rule) for rule in ("A", "B") for _ in range(90)})
    table = spark.createDataFrame([(c, at(t), r) for c, t, r in alerts], "grid_id bigint, timestamp timestamp_ntz, alert_type string")
    summary = summary_rows(spark, [(c, h, 1) for c, h in seen])
    for hours in (1, 0, 2.5):
        found = incidents.alert_recurrence(table, summary, hours).collect()
        assert sorted(map(tuple, found), key=str) == sorted(plain_recurrence(alerts, seen, hours), key=str)


def test_every_fault_of_a_file_is_listed(spark):
    files = {
        name(1): [HEADER, VALID],
        name(2): [HEADER, "n/a,,39,abc,-2, ,4,5", "2026-03-02 00:00:00,1,39,1", "2026-03-02 00:00:00"],
        name(3): ["datetime,CellID", VALID],
        name(4): [HEADER],
        name(5): [],
    }
    found = sorted((r.file_path[-6:-4], r.line_no, r.column_name, r.fault, r.value) for r in ingest.file_faults(*zone(spark, files)).collect())
    assert found == [
        ("02", 2, "CellID", "missing_cell", ""), ("02", 2, "callin", "non_numeric", " "), ("02", 2, "datetime", "timestamp", "n/a"),
        ("02", 2, "smsin", "non_numeric", "abc"), ("02", 2, "smsout", "negative", "-2"), ("02", 4, "CellID", "missing_cell", ""),
        ("03", 1, "", "header", "datetime,CellID"), ("04", 1, "", "no_rows", None), ("05", 1, "", "header", None),
    ]


def test_redelivered_hours(spark):
    raw = raw_rows(spark, [(1, 0, 5, 2), (1, 0, 5, 2), (1, 1, 3, 2), (1, 2, 4, 2), (1, 0, 70, 3)])

    def line(hours, cell, sms):
        return f"{at(hours):%Y-%m-%d %H:%M:%S},{cell},33,{sms},,,,"

    _, lines = zone(spark, {name(2): [HEADER, line(1, 1, 3), line(0, 1, 4), line(0, 1, 6), line(2, 1, 5), line(7, 2, 1)]})
    duplicates = spark.createDataFrame([(f"landing/{name(2)}", name(2))], "file_path string, file_name string")
    found = delivery.redelivery_comparison(duplicates, lines, raw).drop("file_path").collect()
    assert file(2).endswith(name(2)) and sorted(map(tuple, found)) == [
        (1, at(0), 2, 2, 10.0, 10.0, "same"), (1, at(1), 1, 1, 3.0, 3.0, "same"), (1, at(2), 1, 1, 4.0, 5.0, "changed"),
        (2, at(7), 0, 1, None, 1.0, "added"),
    ]

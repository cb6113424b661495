"""Readers and writers on small files written here."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridpulse.operators.cleaning import canonicalize, clean_activity
from gridpulse.sources.activity import EmptyInputError, read_activity_csv
from gridpulse.sources.grid import NoUsableFeatureError, grid_lookup, read_geojson_features
from gridpulse.sources.sinks import publish_table, write_csv, write_json, write_partitioned

HEADER = "datetime,CellID,countrycode,smsin,smsout,callin,callout,internet"


def test_csv_reader_keeps_source_and_blanks(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "sms-call-internet-mi-2026-03-02.csv"), "w") as f:
        f.write(HEADER + "\n2026-03-02 00:00:00,1,39,1,,3,4,5\n2026-03-02 01:00:00,2,,,,,,\n")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not activity\n")
    raw = read_activity_csv(spark, folder)
    rows = sorted(raw.collect(), key=lambda r: r["CellID"])
    assert len(rows) == 2 and rows[0]["smsout"] is None and rows[1]["countrycode"] is None
    assert rows[0]["source_file"].endswith("sms-call-internet-mi-2026-03-02.csv")
    clean = clean_activity(canonicalize(raw)).orderBy("grid_id").collect()
    assert clean[0]["total_activity"] == 13.0 and clean[1]["total_activity"] == 0.0


def test_csv_reader_fails_without_rows(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "sms-call-internet-mi-2026-03-02.csv"), "w") as f:
        f.write(HEADER + "\n")
    with pytest.raises(EmptyInputError):
        read_activity_csv(spark, folder)


def test_geojson_reader_and_lookup(spark):
    folder = tempfile.mkdtemp(prefix="geo-")
    square = [[[9.0, 45.0], [9.1, 45.0], [9.1, 45.1], [9.0, 45.1], [9.0, 45.0]]]
    collection = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "id": 0, "properties": {"cellId": 1}, "geometry": {"type": "Polygon", "coordinates": square}},
            {"type": "Feature", "id": 1, "properties": {"cellId": None}, "geometry": {"type": "Polygon", "coordinates": square}},
            {"type": "Feature", "id": 2, "properties": {"cellId": 3}, "geometry": None},
        ],
    }
    path = os.path.join(folder, "grid.geojson")
    with open(path, "w") as f:
        json.dump(collection, f)
    lookup = grid_lookup(read_geojson_features(spark, path)).collect()
    assert [(r["grid_id"], r["feature_id"]) for r in lookup] == [(1, 0)]
    assert json.loads(lookup[0]["geometry"]) == {"type": "Polygon", "coordinates": square}
    empty = read_geojson_features(spark, path).where(F.col("id") == 2)
    with pytest.raises(NoUsableFeatureError):
        grid_lookup(empty)


def test_sinks_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="sinks-")
    df = spark.createDataFrame([("2026-03-02", 1, 1.5), ("2026-03-03", 2, 2.5)], "date string, grid_id int, v double").withColumn(
        "date", F.to_date("date")
    )
    write_partitioned(df, f"{folder}/part", "date")
    assert sorted(os.listdir(f"{folder}/part"))[-2:] == ["date=2026-03-02", "date=2026-03-03"]
    write_partitioned(df.where("grid_id = 2").withColumn("v", F.lit(9.0)), f"{folder}/part", "date")
    back = {r["grid_id"]: r["v"] for r in spark.read.parquet(f"{folder}/part").collect()}
    assert back == {1: 1.5, 2: 9.0}
    write_csv(df, f"{folder}/csv", single_file=True)
    assert len([n for n in os.listdir(f"{folder}/csv") if n.endswith(".csv")]) == 1
    write_json(df, f"{folder}/json")
    assert spark.read.json(f"{folder}/json").count() == 2
    assert publish_table(df, f"{folder}/table").count() == 2
    assert publish_table(df, f"{folder}/table", mode="append").count() == 4


def test_read_derived_csv_and_empty(spark):
    from gridpulse.sources.tables import EmptyTableError, read_derived

    folder = tempfile.mkdtemp(prefix="derived-")
    df = spark.createDataFrame([(1, "2026-03-02 01:00:00", 2.5)], "grid_id int, timestamp string, total_activity double")
    df.write.option("header", True).csv(f"{folder}/summary")
    back = read_derived(spark, f"{folder}/summary", "csv", "grid_id int, timestamp string, total_activity double",
                        timestamp_col="timestamp").first()
    assert back["total_activity"] == 2.5 and back["timestamp"].hour == 1
    df.limit(0).write.parquet(f"{folder}/empty")
    with pytest.raises(EmptyTableError):
        read_derived(spark, f"{folder}/empty", require_rows=True)


def test_only_recorded_tables_that_nothing_reads_are_deleted(spark):
    from gridpulse.session import checkpointed, drop_tables, recorded_tables

    kept, paths = checkpointed(spark.range(3)), []
    with recorded_tables(paths):
        gone, needed = checkpointed(spark.range(4)), checkpointed(spark.range(5))
    (gone_folder,), (needed_folder,) = ({os.path.dirname(f.removeprefix("file://")) for f in df.inputFiles()} for df in (gone, needed))
    drop_tables(paths, unless_read_by=needed.where("id > 1"))
    assert not os.path.exists(gone_folder) and os.path.exists(needed_folder) and len(paths) == 1
    assert (kept.count(), needed.count()) == (3, 5)

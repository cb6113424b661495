"""Stored tables brought up to date with new files, alerts raised while files arrive, and stops in between."""

import datetime as dt
import tempfile
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridpulse.operators import aggregation, cleaning, features
from gridpulse.operators import warehouse as star
from gridpulse.plans import upkeep
from gridpulse.plans.warehouse import publish_star
from gridpulse.streaming import alert_stream
from gridpulse.streaming.alert_stream import CHANGED, ISSUED, WITHDRAWN
from tests.test_deliveries import at, raw_rows

OLD = [(c, h, c + h % 7, 2) for c in (1, 2, 3) for h in range(24 * 12)]
NEW = [(1, 250, 50, 20), (1, 24 * 12, 9, 20), (2, 100, 30, 20), (4, 5, 1, 20)]


def summarised(raw):
    return aggregation.hourly_grid_summary(cleaning.clean_activity(cleaning.canonicalize(raw)))


def rows_of(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.fixture()
def store(spark):
    folder = tempfile.mkdtemp(prefix="store-")
    upkeep.store_summary(summarised(raw_rows(spark, OLD)), folder)
    return folder


def expected_features(spark):
    """From scratch over all rows: those of the cells with new rows, up to a week after each."""
    whole = rows_of(features.activity_features(summarised(raw_rows(spark, OLD + NEW))))
    return whole, [r for r in whole if any(r[0] == c and at(h) <= r[1] <= at(h + 168) for c, h, _, _ in NEW)]


def test_update_renews_what_new_rows_can_change(spark, store):
    whole, renewed = expected_features(spark)
    assert rows_of(upkeep.update_features(spark, store, raw_rows(spark, NEW))) == renewed
    assert len(renewed) < len(whole) / 2

    def stored():
        table = spark.read.parquet(f"{store}/features").select(*features.FEATURE_TABLE_COLUMNS)
        return rows_of(table), rows_of(spark.read.parquet(f"{store}/summary").select("grid_id", "timestamp", "total_activity"))

    after = stored()
    assert after[0] == whole
    assert after[1] == rows_of(summarised(raw_rows(spark, OLD + NEW)).select("grid_id", "timestamp", "total_activity"))
    assert upkeep.update_features(spark, store, raw_rows(spark, NEW)).count() == 0 and stored() == after
    assert upkeep.update_features(spark, store, raw_rows(spark, [])).count() == 0


def test_stopped_update_is_completed_once(spark, store, monkeypatch):
    written, stopped = upkeep.write_partitioned, []

    def write(df, path, *args, **kwargs):
        if path == f"{store}/features" and not stopped:  # the summary has been changed by then
            stopped.append(path)
            raise OSError("stopped for the test")
        written(df, path, *args, **kwargs)

    monkeypatch.setattr(upkeep, "write_partitioned", write)
    with pytest.raises(OSError):
        upkeep.update_features(spark, store, raw_rows(spark, NEW))
    upkeep.update_features(spark, store, raw_rows(spark, NEW))
    whole, _ = expected_features(spark)
    assert rows_of(spark.read.parquet(f"{store}/features").select(*features.FEATURE_TABLE_COLUMNS)) == whole


def test_summary_with_a_repeated_hour_is_refused(spark, store):
    spark.read.parquet(f"{store}/summary").limit(1).write.mode("append").partitionBy("date").parquet(f"{store}/summary")
    with pytest.raises(upkeep.StoredTableError):
        upkeep.update_features(spark, store, raw_rows(spark, NEW))


def test_warehouse_keeps_published_keys(spark):
    location = tempfile.mkdtemp(prefix="star-")
    summary = summarised(raw_rows(spark, [(1, 0, 5, 2), (2, 1, 6, 2)]))
    hours = star.dim_time(summary)
    cells = spark.createDataFrame([(1, 0.0, 0.0, "x")], "grid_id bigint, centroid_latitude double, centroid_longitude double, geometry_reference string")
    publish_star(cells, hours, star.fact_network_activity(summary, hours), summary, location)
    new = raw_rows(spark, [(1, 1, 9, 3), (1, 5, 2, 3), (1, 3, 1, 3), (2, 3, 4, 3)])
    want = [(1, 1, 5.0), (2, 2, 6.0), (3, 1, 1.0), (3, 2, 4.0), (4, 1, 2.0)]
    for _ in range(2):
        assert rows_of(upkeep.append_to_warehouse(spark, location, new).select("time_key", "grid_id", "total_activity")) == want
        late = spark.read.parquet(f"{location}/late_activity").select("grid_id", "timestamp", "total_activity")
        assert rows_of(late) == [(1, at(1), 9.0)]
        assert rows_of(spark.read.parquet(f"{location}/dim_time").select("time_key", "timestamp")) == [
            (1, at(0)), (2, at(1)), (3, at(3)), (4, at(5)),
        ]


def test_late_rows_change_and_withdraw_alerts(spark):
    """Hour 1 doubles hour 0; then hour 0 is raised, hour 1 too, and at last a row comes in between."""
    work = tempfile.mkdtemp(prefix="alerts-")
    arrivals = [[(1, 0, 10, 2), (1, 1, 20, 2), (1, 25, 99, 2)], [(1, 0, 10, 3)], [(1, 1, 20, 4)], [(1, 1, 5, 5)], [(1, 0.5, 40, 6)]]
    for rows in arrivals:  # a new stream each time, as after a restart
        raw_rows(spark, rows).coalesce(1).write.mode("append").parquet(f"{work}/raw")
        alert_stream.start_alert_stream(spark, f"{work}/raw", f"{work}/events", f"{work}/checkpoint")
        if len(rows) == 3:
            assert rows_of(alert_stream.current_alerts(spark, f"{work}/events")) == [(1, at(1), 20.0, 10.0)]
    events = alert_stream.alert_events(spark, f"{work}/events").orderBy("batch_id", "timestamp").drop("batch_id").collect()
    assert [tuple(r) for r in events] == [
        (1, at(1), ISSUED, 20.0, 10.0), (1, at(1), WITHDRAWN, None, None), (1, at(1), ISSUED, 40.0, 20.0), (1, at(1), CHANGED, 45.0, 20.0),
        (1, at(0.5), ISSUED, 40.0, 20.0), (1, at(1), WITHDRAWN, None, None),
    ]
    assert rows_of(alert_stream.current_alerts(spark, f"{work}/events")) == [(1, at(0.5), 40.0, 20.0)]


def test_cells_of_a_date_are_judged_together():
    state = SimpleNamespace(exists=False)

    def update(value):
        state.exists, state.get = True, value

    state.update = update
    columns = ["grid_id", "second", "total_activity"]
    first = pd.DataFrame([(1, 0, 10.0), (1, 3600, 20.0), (2, 0, 10.0), (2, 3600, 15.0)], columns=columns)
    later = pd.DataFrame([(1, 0, 10.0), (2, 3600, 1.0)], columns=columns)
    told = [pd.concat(alert_stream.judge_cells((None, 0), [f], state, 1.5)).drop(columns="previous_activity") for f in (first, later)]
    assert told[0].to_numpy().tolist() == [[1, 3600, ISSUED, 20.0]]
    assert told[1].astype(object).where(told[1].notna(), None).to_numpy().tolist() == [[1, 3600, WITHDRAWN, None], [2, 3600, ISSUED, 16.0]]

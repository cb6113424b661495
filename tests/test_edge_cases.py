"""Hand-computed cases for thresholds, ties, gaps and nulls (small rows built here)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridpulse.functions.time import parse_datetime
from gridpulse.operators import alerts, anomaly, features, geo, modeling, serving
from gridpulse.operators.aggregation import SUMMARY_COLUMNS

T0 = dt.datetime(2026, 3, 2, 0, 0)


def summary_rows(spark, rows):
    """rows: (grid_id, hours after T0, total_activity[, internet_activity])."""
    data = []
    for r in rows:
        grid, hours, total = r[0], r[1], float(r[2])
        internet = float(r[3]) if len(r) > 3 else total
        ts = T0 + dt.timedelta(hours=hours)
        data.append((ts, grid, 0.0, 0.0, 0.0, 0.0, internet, 0.0, 0.0, total, ts.date(), ts.hour))
    schema = (
        "timestamp timestamp_ntz, grid_id bigint, sms_in double, sms_out double, call_in double, call_out double, "
        "internet_activity double, total_sms double, total_calls double, total_activity double, date date, hour int"
    )
    return spark.createDataFrame(data, schema).select(*SUMMARY_COLUMNS)


def test_datetime_parsing_is_strict(spark):
    texts = ["2026-03-02 10:30:00", "2026-03-02 25:00:00", "2026-02-30 00:00:00", "n/a", "NaT", "2O26-03-02 00:00:00", None,
             "2026-03-02 24:00:00", "2026-3-02 10:00:00"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "d string").select(parse_datetime(F.col("d"))).collect()]
    assert got[0] == dt.datetime(2026, 3, 2, 10, 30)
    assert got[1:] == [None] * (len(texts) - 1)


def test_leave_one_out_median_within_day(spark):
    s = summary_rows(spark, [(1, 0, 1), (1, 1, 2), (1, 2, 3), (1, 3, 10)])
    got = {r["current_activity"]: (r["baseline_activity"], r["baseline_confidence"]) for r in anomaly.baseline_within_day(s).collect()}
    assert got == {1.0: (3.0, 3), 2.0: (3.0, 3), 3.0: (2.0, 3), 10.0: (2.0, 3)}
    loo = {r["current_activity"]: r["baseline_activity"] for r in alerts.alert_baseline(s).collect()}
    assert loo == {1.0: 3.0, 2.0: 3.0, 3.0: 2.0, 10.0: 2.0}


def test_hour_of_day_baseline_falls_back_to_whole_cell(spark):
    # hour 0 on two days, hour 1 once: the hour-1 row has no same-hour partner
    s = summary_rows(spark, [(1, 0, 4), (1, 24, 8), (1, 1, 100)])
    got = {r["current_activity"]: (r["baseline_activity"], r["baseline_confidence"]) for r in anomaly.baseline_hour_of_day(s).collect()}
    assert got == {4.0: (8.0, 1), 8.0: (4.0, 1), 100.0: (6.0, 2)}


def test_lonely_row_has_no_baseline_alert_or_score(spark):
    s = summary_rows(spark, [(7, 5, 50)])
    b = alerts.with_alert_inputs(s).first()
    assert b["baseline_activity"] is None and b["prev_hour_activity"] is None
    assert alerts.rule_alerts(alerts.with_alert_inputs(s)).count() == 0
    base = anomaly.baseline_hour_of_day(s)
    assert base.first()["baseline_confidence"] == 0
    assert anomaly.anomaly_scores(base).count() == 0


def test_activity_floor_interpolates(spark):
    s = summary_rows(spark, [(1, 0, 10), (2, 0, 20), (3, 0, 30), (4, 0, 40)])
    totals = alerts.group_totals(s)
    floor = alerts.floor_value(totals)
    assert floor == pytest.approx(17.5)
    assert sorted(r["grid_id"] for r in alerts.activity_floor(totals, floor).collect()) == [2, 3, 4]


def test_cell_day_at_the_floor_is_kept(spark):
    # 41 cell-days: the floor is the total of the eleventh, a sum of fractions that depends on their order
    rows = [(g, h, (g * 7.1 + h * 0.1) / 3) for g in range(1, 42) for h in range(24)]
    s = summary_rows(spark, rows).repartition(6)
    totals = alerts.group_totals(s)
    kept = alerts.kept_rows(s, totals, alerts.floor_value(totals))
    assert kept.select("grid_id").distinct().count() == 31


def test_repeating_days_in_any_row_order_leak_nothing(spark):
    rows = [(g, d * 24 + h, 10.1 + g + (h % 7) / 3) for g in (1, 2) for d in range(9) for h in range(24)]
    s = summary_rows(spark, rows).orderBy(F.rand(3))
    f = features.activity_features(s)
    assert features.leakage_check(s, f).first()["rows_differing"] == 0
    altered = f.withColumn("avg_activity", F.col("avg_activity") * 1.01)
    assert features.leakage_check(s, altered).first()["rows_differing"] > 0


def test_features_do_not_depend_on_the_session_zone(spark):
    # the clocks of New York skip an hour on 8 March 2026
    s = summary_rows(spark, [(1, h, 100 + h * h % 17) for h in range(200)])
    utc = {tuple(r) for r in features.activity_features(s).collect()}
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert {tuple(r) for r in features.activity_features(s).collect()} == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rules_are_strict(spark):
    # baseline of the last row is 10 (others 10, 10); previous is 10
    rows = [(1, 0, 10), (1, 1, 10), (1, 2, 20)]
    fired = alerts.rule_alerts(alerts.with_alert_inputs(summary_rows(spark, rows))).collect()
    assert [(r["timestamp"].hour, r["alert_type"]) for r in fired] == [(2, "ACTIVITY_SPIKE")]
    rows = [(1, 0, 10), (1, 1, 10), (1, 2, 15), (1, 3, 5)]
    fired = {(r["timestamp"].hour, r["alert_type"]) for r in alerts.rule_alerts(alerts.with_alert_inputs(summary_rows(spark, rows))).collect()}
    assert (2, "ACTIVITY_SPIKE") not in fired  # exactly 1.5 x previous
    assert (3, "ACTIVITY_DROP") not in fired  # exactly 0.5 x baseline (median of 10, 10, 15 = 10)


def _features(spark, rows):
    return {r["feature_timestamp"]: r for r in features.activity_features(summary_rows(spark, rows)).collect()}


def test_features_two_adjacent_hours(spark):
    f = _features(spark, [(1, 0, 10), (1, 1, 30)])[T0 + dt.timedelta(hours=1)]
    assert (f["avg_activity"], f["activity_growth"], f["active_hours"], f["peak_ratio"], f["variability"]) == (20.0, 0.0, 2, 1.5, 10.0)


def test_features_use_time_not_rows(spark):
    f = _features(spark, [(1, 0, 10), (1, 24, 30)])[T0 + dt.timedelta(hours=24)]
    assert f["avg_activity"] == 30.0 and f["activity_growth"] == pytest.approx(2.0) and f["active_hours"] == 1


def test_features_all_zero(spark):
    for f in _features(spark, [(1, h, 0) for h in range(5)]).values():
        assert all(f[c] == 0 for c in ["avg_activity", "activity_growth", "active_hours", "peak_ratio", "variability", "internet_share"])


def test_future_spike_leaves_features_unchanged(spark):
    base = [(1, h, 100) for h in range(48)]
    before = _features(spark, base)
    after = _features(spark, base + [(1, 48, 100000)])
    for ts, row in before.items():
        assert after[ts] == row


def test_leakage_check_finds_nothing(spark):
    s = summary_rows(spark, [(1, h, (h * 37) % 11) for h in range(0, 200, 1) if h % 13] + [(2, 3, 5)])
    r = features.leakage_check(s, features.activity_features(s)).first()
    assert r["rows_differing"] == 0 and r["rows_checked"] == s.count()


def test_zero_baseline_scores_high_with_zero_score(spark):
    b = spark.createDataFrame([(1, T0, 5.0, 0.0, 3)], "grid_id bigint, timestamp timestamp_ntz, current_activity double, "
                                                     "baseline_activity double, baseline_confidence int")
    r = anomaly.anomaly_scores(b).first()
    assert r["anomaly_score"] == 0.0 and r["direction"] == "HIGH"


def test_anomaly_reason_rounds_half_to_even(spark):
    b = spark.createDataFrame([(1, T0, 2.5, 1.0, 3), (2, T0, 0.5, 1.5, 3)],
                              "grid_id bigint, timestamp timestamp_ntz, current_activity double, baseline_activity double, "
                              "baseline_confidence int")
    got = {r["grid_id"]: r["reason"] for r in anomaly.anomaly_scores(b).collect()}
    assert got[1] == "Activity 2 is 150% above baseline 1"
    assert got[2] == "Activity 0 is 67% below baseline 2"


def test_unit_square_centroid_and_box(spark):
    square = [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]
    features_df = spark.createDataFrame(
        [(0, (1,), ("Polygon", square))],
        "id bigint, properties struct<cellId bigint>, geometry struct<type string, coordinates array<array<array<double>>>>",
    )
    c = geo.grid_centroids(features_df).first()
    b = geo.grid_bbox_centers(features_df).first()
    assert (c["centroid_longitude"], c["centroid_latitude"]) == (0.4, 0.4)
    assert (b["center_longitude"], b["center_latitude"]) == (0.5, 0.5)


def test_training_pairs_need_the_exact_next_hour(spark):
    s = summary_rows(spark, [(1, 0, 1), (1, 1, 2), (1, 3, 3)])
    pairs = modeling.training_set(features.activity_features(s), modeling.activity_labels(s, 2.0)).collect()
    assert [(p["feature_timestamp"].hour, p["label_timestamp"].hour, p["high_activity"]) for p in pairs] == [(0, 1, 1)]


def test_risk_levels_upper_band_at_boundaries(spark):
    s = spark.createDataFrame([(0.4,), (0.7,), (0.39,)], "risk_score double")
    got = [r[0] for r in s.select(modeling.risk_level(F.col("risk_score"))).collect()]
    assert got == ["ATTENTION", "HIGH", "NORMAL"]


def test_growth_of_minus_one_has_no_baseline(spark):
    f = spark.createDataFrame([(1, T0, 10.0, -1.0, 1, 1.0, 0.0, 0.5)],
                              "grid_id bigint, feature_timestamp timestamp_ntz, avg_activity double, activity_growth double, "
                              "active_hours int, peak_ratio double, variability double, internet_share double")
    assert serving.top_movers(f).first()["baseline_activity"] is None
    with pytest.raises(ValueError):
        serving.top_movers(f, limit=51)


def test_request_validation(spark):
    # request bodies made up for the test
    bodies = [
        (1, '{"avg_activity": 150, "activity_growth": 0.2, "active_hours": 18, "peak_ratio": 2.5, "variability": 45, "internet_share": 0.65}'),
        (2, '{"avg_activity": "150", "activity_growth": 0.2, "active_hours": 30, "peak_ratio": 2.5, "variability": 45, "internet_share": 1.5}'),
        (3, '{"avg_activity": "abc", "activity_growth": "", "active_hours": "1,5", "peak_ratio": null, "variability": 45}'),
        (4, 'not json'),
    ]
    df = spark.createDataFrame(bodies, "request_id bigint, body string")
    got = {r["request_id"]: r for r in modeling.validate_features(df).collect()}
    assert got[1]["valid"] and not got[1]["has_warning"]
    assert not got[2]["valid"] and got[2]["has_warning"] and len(got[2]["errors"]) == 1
    assert not got[3]["valid"] and len(got[3]["errors"]) == 5
    assert not got[4]["valid"]


def test_as_of_features_from_one_cell_and_one_week_are_exact(spark):
    rows = [(g, h, (h * 7 + g) % 13) for g in (1, 2) for h in range(0, 400) if (h + g) % 17]
    s = summary_rows(spark, rows)
    full = {(r["grid_id"], r["feature_timestamp"]): r for r in features.activity_features(s).collect()}
    last = max(ts for _, ts in full)
    week = s.where(F.col("timestamp") >= last - dt.timedelta(hours=168))
    for r in features.activity_features(week).where(F.col("feature_timestamp") == last).collect():
        assert r == full[(r["grid_id"], last)]
    for r in features.activity_features(s.where(F.col("grid_id") == 2)).collect():
        assert r == full[(2, r["feature_timestamp"])]


def test_training_job_writes_its_side_outputs(spark):
    import os
    import tempfile

    from gridpulse.plans import ml

    out = tempfile.mkdtemp(prefix="train-")
    row = ml.ml_training_run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), output_dir=out).first()
    assert row["tp"] + row["tn"] + row["fp"] + row["fn"] == row["n_test"]
    ranges = {r["split"]: r for r in spark.read.parquet(f"{out}/split_ranges").collect()}
    assert ranges["train"]["last"] < ranges["test"]["first"]
    rate = spark.read.parquet(f"{out}/label_base_rate").first()["base_rate"]
    assert 0.2 < rate < 0.3
    recall_pos = row["tp"] / (row["tp"] + row["fn"])
    recall_neg = row["tn"] / (row["tn"] + row["fp"])
    assert (recall_pos + recall_neg) / 2 >= 0.6
    assert spark.read.parquet(f"{out}/model_importance").count() == 6

"""Grading of cells, run health, evidence and models: nothing later than the as-of hour, no stale model, every failed stage."""

import os

import pytest
from pyspark.sql import functions as F

from gridpulse.operators import modeling, serving
from gridpulse.plans import inputs, ml, nightly
from gridpulse.plans import serving as lookups
from gridpulse.sources.tables import EmptyTableError
from tests.test_deliveries import at
from tests.test_edge_cases import summary_rows

SCORES = "grid_id bigint, timestamp timestamp_ntz, baseline_activity double, anomaly_score double, direction string"


@pytest.mark.parametrize("degraded", [False, True])
def test_grades(spark, degraded):
    """Cells 1 to 5 score high with a rule, high twice, high alone, low with a rule and low; 6 has no score, 7 is not active now."""
    summary = summary_rows(spark, [(c, 5, 10) for c in range(1, 7)] + [(7, 4, 10)])
    now = [(1, 9.0), (2, 4.0), (3, 4.0), (4, 3.0), (5, 0.5)]
    past = [(2, 4, 3.1), (3, 3, 8.0), (3, 2, 8.0), (3, 4, 3.0)]
    scores = spark.createDataFrame([(c, at(5), 1.0, s, "HIGH") for c, s in now] + [(c, at(h), 1.0, s, "HIGH") for c, h, s in past], SCORES)
    rules = [(1, at(5), "HIGH_ACTIVITY"), (1, at(5), "ACTIVITY_SPIKE"), (4, at(5), "ACTIVITY_DROP"), (5, at(4), "ACTIVITY_DROP"), (6, at(5), "ACTIVITY_DROP")]
    alerts = spark.createDataFrame(rules, "grid_id bigint, timestamp timestamp_ntz, alert_type string")
    found = {r.grid_id: r for r in serving.incident_triage(summary, scores, alerts, degraded).collect()}
    assert {c: r.signal_severity for c, r in found.items()} == {1: "HIGH", 2: "HIGH", 3: "ATTENTION", 4: "ATTENTION", 5: "NORMAL", 6: None}
    worst = "ATTENTION" if degraded else "HIGH"
    assert [found[c].severity for c in range(1, 7)] == [worst, worst, "ATTENTION", "ATTENTION", "NORMAL", None]
    assert found[1].rules == ["ACTIVITY_SPIKE", "HIGH_ACTIVITY"] and found[5].rules == []
    assert [found[c].prior_high for c in (1, 2, 3)] == [0, 1, 2]


def test_newest_run_decides_whether_health_is_degraded(spark):
    def degraded(*records):
        return serving.latest_run_degraded(spark.createDataFrame(records, "generated_at int, healthy boolean, rows_rejected bigint"))

    assert serving.latest_run_degraded(None) and degraded()
    assert not degraded((1, False, 9), (2, True, 0)) and degraded((2, True, 1)) and degraded((1, True, 0), (2, False, 0))


@pytest.mark.parametrize("stage", nightly.STAGES)
def test_every_failed_stage_is_listed(spark, sf001, tmp_path, stage):
    tables = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("landing_files", "landing_lines", "ingestion_log")]
    record = nightly.run_nightly(spark, *tables, inputs.raw_activity(spark, sf001), inputs.grid_features(spark, sf001), str(tmp_path), "night", stage).first()
    failed = nightly.STAGES[nightly.STAGES.index(stage):]
    assert record.per_task_status == {s: "failed" if s in failed else "success" for s in nightly.STAGES} and not record.healthy
    assert [r.split()[2] for r in record.reasons if r.startswith("stage failed")] == failed


def test_evidence_knows_nothing_later(spark, sf001, tmp_path):
    """The record at an hour is the same when the rows after it don't exist."""
    as_of, absent = "2026-03-10 12:00:00", str(tmp_path / "no runs")
    whole = lookups.grid_evidence(spark, sf001, as_of, with_risk=False, status_root=absent)
    cut = str(tmp_path / "cut")
    inputs.summary(spark, sf001).where(F.col("timestamp") <= as_of).write.parquet(f"{cut}/hourly_grid_summary.parquet")
    alone = lookups.grid_evidence(spark, cut, as_of, with_risk=False, status_root=absent)
    assert alone.count() > 5 and sorted(r.evidence_json for r in whole.collect()) == sorted(r.evidence_json for r in alone.collect())


def test_queries_start_from_a_stored_summary(spark, tmp_path):
    summary_rows(spark, [(1, 0, 5), (2, 0, 9)]).write.parquet(f"{tmp_path}/hourly_grid_summary.parquet")
    assert [r.grid_id for r in lookups.hotspots_as_of(spark, str(tmp_path)).collect()] == [2, 1]
    summary_rows(spark, []).write.mode("overwrite").parquet(f"{tmp_path}/hourly_grid_summary.parquet")
    with pytest.raises(EmptyTableError):
        inputs.summary(spark, str(tmp_path))


def test_changed_data_gets_a_new_model(spark, tmp_path):
    raw = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "activity_raw.parquet"))
    raw.write.parquet(f"{tmp_path}/activity_raw.parquet")
    first = ml.fitted_model(spark, str(tmp_path))
    assert ml.fitted_model(spark, str(tmp_path)) is first
    raw.where("countrycode = 33").write.mode("overwrite").parquet(f"{tmp_path}/activity_raw.parquet")
    assert ml.fitted_model(spark, str(tmp_path)) is not first


def test_backtest_uses_only_earlier_days(spark):
    """Activity is high at the same hours of each day, so the model learns it; the last day alone is ten times larger."""
    rows = [(c, 24 * d + h, (10 if d == 8 else 1) * (100 if h in (8, 9, 10, 11, 12, 13) else 1 + c + h % 3)) for c in range(4) for d in range(9) for h in range(24)]
    report = modeling.daily_model_backtest(summary_rows(spark, rows)).collect()
    assert [(r.test_date.day, r.n_train, r.n_test) for r in report] == [(9, 4 * (24 * 7 - 1), 96), (10, 4 * (24 * 8 - 1), 96)]
    # a quarter of the hours before are at 100, and so are six hours of a day; five of them follow another one
    first = report[0]
    assert first.test_base_rate == 0.25 and first.naive_recall == first.naive_precision == pytest.approx(5 / 6)
    assert first.naive_balanced_accuracy == pytest.approx((5 / 6 + 17 / 18) / 2)


def test_backtest_without_a_second_class(spark):
    report = modeling.daily_model_backtest(summary_rows(spark, [(1, h, 5) for h in range(24 * 3)]), earlier_dates=2).collect()
    assert [(r.model_recall, r.naive_recall, r.naive_balanced_accuracy) for r in report] == [(None, 1.0, 0.5)]


def test_refresh_keeps_the_current_model_on_a_tie(spark, sf001, tmp_path):
    """Fitted again on the same rows, the new model is no better; the published one is in use from then on."""
    ml.ml_training_run(spark, sf001, output_dir=str(tmp_path))
    raw = inputs.raw_activity(spark, sf001)
    first = {r.candidate: r for r in ml.model_refresh(spark, str(tmp_path), raw).collect()}
    assert first["current"].published and not first["new"].published and first["current"].balanced_accuracy > 0.6
    assert first["current"].n_train == first["new"].n_train and first["current"].n_test == first["new"].n_test
    published = f"{tmp_path}/published"
    assert ml.risk_scores(spark, sf001, model_dir=f"{published}/model").where("risk_score BETWEEN 0 AND 1").count() > 0
    changed = raw.where("smsin IS NOT NULL OR callin IS NOT NULL")
    again = ml.model_refresh(spark, str(tmp_path), changed).collect()
    assert sum(r.published for r in again) == 1
    best = max(again, key=lambda r: r.balanced_accuracy).balanced_accuracy
    assert next(r for r in again if r.published).balanced_accuracy == best

"""Laws that must hold on the dirty copy of the tables (nulls, repeats, repeated keys)."""

import os

from pyspark.sql import functions as F

from gridpulse.operators import aggregation, cleaning, quality
from gridpulse.plans import inputs


def odd(data_root):
    return os.path.join(data_root, "odd")


def test_clean_and_rejected_partition_the_input(spark):
    d = odd(os.environ["TEST_DATA_DIR"])
    raw = inputs.raw_activity(spark, d)
    canon = cleaning.canonicalize(raw)
    clean, rejected = cleaning.clean_activity(canon), cleaning.rejected_rows(canon)
    assert clean.count() + rejected.count() == raw.count()
    back = clean.select(*cleaning.CANONICAL_COLUMNS[:2], "grid_id", "source_file").unionByName(
        rejected.select(*cleaning.CANONICAL_COLUMNS[:2], "grid_id", "source_file")
    )
    assert back.exceptAll(canon.select(*cleaning.CANONICAL_COLUMNS[:2], "grid_id", "source_file")).count() == 0


def test_totals_are_conserved_and_grain_holds(spark):
    d = odd(os.environ["TEST_DATA_DIR"])
    clean = inputs.clean(spark, d)
    summary = aggregation.hourly_grid_summary(clean)
    a = clean.agg(F.sum("total_activity")).first()[0]
    b = summary.agg(F.sum("total_activity")).first()[0]
    assert abs(a - b) <= 1e-9 * abs(a)
    assert quality.grain_violations(summary, ["grid_id", "timestamp"]).count() == 0


def test_summary_independent_of_partitioning(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    raw = inputs.raw_activity(spark, d)
    one = aggregation.hourly_grid_summary(cleaning.clean_activity(cleaning.canonicalize(raw.coalesce(1))))
    many = aggregation.hourly_grid_summary(cleaning.clean_activity(cleaning.canonicalize(raw.repartition(17, "countrycode"))))
    joined = one.alias("a").join(many.alias("b"), ["grid_id", "timestamp"], "full")
    bad = joined.where(
        F.col("a.total_activity").isNull() | F.col("b.total_activity").isNull()
        | (F.abs(F.col("a.total_activity") - F.col("b.total_activity")) > 1e-9 * F.abs(F.col("a.total_activity")))
    )
    assert bad.count() == 0


def test_no_python_evaluation_in_core_plans(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    from gridpulse.operators import alerts, anomaly, features

    summary = inputs.summary(spark, d)
    plans = [
        summary,
        features.activity_features(summary),
        anomaly.anomaly_scores(anomaly.baseline_hour_of_day(summary)),
        alerts.rule_alerts(alerts.with_alert_inputs(summary)),
    ]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_batch_job_profiles_match_the_queries(spark):
    import tempfile

    from gridpulse.plans import batch, quality as quality_plans

    d = odd(os.environ["TEST_DATA_DIR"])
    out = tempfile.mkdtemp(prefix="batch-")
    summary = batch.activity_batch_processing(spark, d, out)
    assert summary.count() == inputs.summary(spark, d).count()
    assert spark.read.parquet(f"{out}/null_profile").collect() == quality_plans.null_profile(spark, d).collect()
    assert spark.read.parquet(f"{out}/cleaning_summary").collect() == quality_plans.cleaning_summary(spark, d).collect()


def test_results_do_not_depend_on_the_session_zone(spark):
    from gridpulse.plans import activity, serving

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    original = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Europe/Rome"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append((
                activity.network_summary(spark, d, as_of="2026-03-08 02:00:00").collect(),
                activity.peak_hour(spark, d).collect(),
                serving.grid_features_lookup(spark, d, now="2026-03-16 06:30:00").collect(),
            ))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results[0] == results[1] == results[2]

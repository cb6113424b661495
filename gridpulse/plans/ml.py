"""Table-level classifier queries and the training and batch-scoring jobs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.config import FEATURE_COLUMNS
from gridpulse.functions.time import ntz_literal
from gridpulse.operators import aggregation, anomaly, cleaning, features, modeling
from gridpulse.plans import inputs
from gridpulse.plans.features import FEATURES_CTE
from gridpulse.session import checkpointed, new_run_dir
from gridpulse.sources.sinks import write_parquet
from gridpulse.sources.tables import read_if_present, read_table

LABELS_CTE = r""",
thr AS (SELECT quantile_cont(total_activity, 0.75) AS t FROM summary),
labels AS (SELECT grid_id, "timestamp" AS label_timestamp, CASE WHEN total_activity >= thr.t THEN 1 ELSE 0 END AS high_activity,
                  total_activity AS activity_value FROM summary, thr)"""

TRAINING_CTE = FEATURES_CTE + LABELS_CTE + r""",
training AS (
  SELECT f.grid_id, f.feature_timestamp, l.label_timestamp, f.avg_activity, f.activity_growth, f.active_hours, f.peak_ratio,
         f.variability, f.internet_share, l.high_activity
  FROM feats f JOIN labels l ON l.grid_id = f.grid_id AND l.label_timestamp = f.feature_timestamp + INTERVAL 1 HOUR),
bounds AS (SELECT min(label_timestamp) AS lo, max(label_timestamp) AS hi FROM training),
cut AS (SELECT date_trunc('day', lo + (hi - lo) * 0.7) AS c FROM bounds),
split AS (SELECT t.*, CASE WHEN t.label_timestamp < cut.c THEN 'train' ELSE 'test' END AS split FROM training t, cut)"""

ACTIVITY_LABELS_SQL = "WITH " + FEATURES_CTE + LABELS_CTE + "\nSELECT * FROM labels"

TRAINING_SET_SQL = "WITH " + TRAINING_CTE + "\nSELECT * FROM training"

CHRONOLOGICAL_SPLIT_SQL = "WITH " + TRAINING_CTE + "\nSELECT grid_id, feature_timestamp, label_timestamp, split FROM split"

EVALUATE_CLASSIFIER_SQL = "WITH " + TRAINING_CTE + r""",
pred AS (SELECT s.high_activity AS y, CASE WHEN s.avg_activity >= thr.t THEN 1 ELSE 0 END AS p FROM split s, thr
         WHERE s.split = 'test'),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn,
             count(*) FILTER (WHERE y = 0 AND p = 1) AS fp, count(*) FILTER (WHERE y = 1 AND p = 0) AS fn FROM pred)
SELECT n AS n_test, coalesce((tp + tn) / nullif(n, 0), 0.0) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall, coalesce((tp + fn) / nullif(n, 0), 0.0) AS test_base_rate,
       tp, tn, fp, fn, coalesce((tp + tn) / nullif(n, 0), 0.0) > 0.95 AS leakage_warning
FROM c"""

STANDIN_CTE = FEATURES_CTE + r""",
standin AS (SELECT grid_id, feature_timestamp AS "timestamp", internet_share AS risk_score,
                   CASE WHEN internet_share >= 0.7 THEN 'HIGH' WHEN internet_share >= 0.4 THEN 'ATTENTION' ELSE 'NORMAL' END
                     AS risk_level FROM feats)"""

RISK_LEVELS_SQL = "WITH " + STANDIN_CTE + "\nSELECT risk_level, count(*) AS row_count FROM standin GROUP BY risk_level"



def _standin_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A score table without a model: each feature row's internet share as its score."""
    feats = features.activity_features(inputs.summary(spark, tables_dir))
    return feats.select("grid_id", F.col("feature_timestamp").alias("timestamp"), F.col("internet_share").alias("risk_score"))


_MODELS: dict[tuple, PipelineModel] = {}


def _model_key(spark: SparkSession, tables_dir: str, model_type: str) -> tuple:
    """Names a fitted model by the files that it was fitted on, so that changed data gets a new model."""
    files = read_table(spark, tables_dir, "activity_raw").select(
        F.struct("_metadata.file_path", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time").alias("changed")).alias("f")
    )
    return tables_dir, model_type, files.agg(F.sum(F.xxhash64("f").cast("decimal(38,0)"))).first()[0]


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = inputs.summary_materialized(spark, tables_dir)
    labels = modeling.activity_labels(summary, modeling.label_threshold(summary))
    return modeling.chronological_split(modeling.training_set(features.activity_features(summary), labels))


def fitted_model(spark: SparkSession, tables_dir: str, model_type: str = "logistic") -> PipelineModel:
    """The classifier fitted on the training side of the split (kept per type and state of the data)."""
    key = _model_key(spark, tables_dir, model_type)
    if key not in _MODELS:
        train = split_rows(spark, tables_dir).where(F.col("split") == "train")
        _MODELS[key] = modeling.fit_classifier(train, model_type)
    return _MODELS[key]


def activity_labels(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    summary = inputs.summary_materialized(spark, tables_dir)
    return modeling.activity_labels(summary, modeling.label_threshold(summary, cutoff=cutoff))


def activity_labels_approx(spark: SparkSession, tables_dir: str, relative_error: float = 0.001) -> DataFrame:
    summary = inputs.summary_materialized(spark, tables_dir)
    return modeling.activity_labels(summary, modeling.label_threshold(summary, approximate=True, relative_error=relative_error))


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = inputs.summary_materialized(spark, tables_dir)
    labels = modeling.activity_labels(summary, modeling.label_threshold(summary))
    return modeling.training_set(features.activity_features(summary), labels)


def chronological_split(spark: SparkSession, tables_dir: str, split_date=None) -> DataFrame:
    rows = modeling.chronological_split(training_set(spark, tables_dir), split_date)
    return rows.select("grid_id", "feature_timestamp", "label_timestamp", "split")


def _test_probabilities(spark: SparkSession, tables_dir: str, model_type: str) -> DataFrame:
    model = fitted_model(spark, tables_dir, model_type)
    test = split_rows(spark, tables_dir).where(F.col("split") == "test")
    return modeling.probability(model, test).select("grid_id", "feature_timestamp", "high_activity", "probability")


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _test_probabilities(spark, tables_dir, "logistic")


def train_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _test_probabilities(spark, tables_dir, "tree")


def evaluate_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of a stand-in rule (avg_activity at or above the label threshold) on the test period."""
    summary = inputs.summary_materialized(spark, tables_dir)
    threshold = modeling.label_threshold(summary)
    labels = modeling.activity_labels(summary, threshold)
    split = modeling.chronological_split(modeling.training_set(features.activity_features(summary), labels))
    test = split.where(F.col("split") == "test").withColumn(
        "predicted", F.when(F.col("avg_activity") >= F.lit(threshold), 1).otherwise(0)
    )
    return modeling.evaluate_classifier(test)


def model_importance(spark: SparkSession, tables_dir: str, model_type: str = "logistic", model_dir: str | None = None) -> DataFrame:
    """Importances of the fitted model, taken from the saved and reloaded copy (checked identical)."""
    model = fitted_model(spark, tables_dir, model_type)
    path = model_dir or new_run_dir(spark, "model")
    modeling.save_model(model, path)
    reloaded, meta = modeling.load_model(spark, path)
    before = modeling.model_importance(model, meta["model_version"]).collect()
    after = modeling.model_importance(reloaded, meta["model_version"])
    if after.collect() != before:
        raise RuntimeError("reloaded model reports different importances")
    return after


def risk_scores(spark: SparkSession, tables_dir: str, model_type: str = "logistic", model_dir: str | None = None) -> DataFrame:
    """Risk of every feature row, from the saved model in ``model_dir`` or else one fitted on these tables."""
    feats = features.activity_features(inputs.summary(spark, tables_dir))
    if model_dir is not None:
        model, meta = modeling.load_model(spark, model_dir)
        return modeling.risk_scores(model, feats, meta["model_version"])
    return modeling.risk_scores(fitted_model(spark, tables_dir, model_type), feats)


def risk_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.risk_levels(_standin_scores(spark, tables_dir))


def risk_with_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = anomaly.anomaly_scores(anomaly.baseline_hour_of_day(inputs.summary(spark, tables_dir)))
    return modeling.risk_with_anomaly(_standin_scores(spark, tables_dir), scores)


def attention_report(spark: SparkSession, tables_dir: str, top_n: int = 20) -> DataFrame:
    return modeling.attention_report(risk_with_anomaly(spark, tables_dir), top_n)


def validate_features(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    return modeling.validate_features(read_table(spark, tables_dir, "risk_requests"), strict)


def request_risk_scores(spark: SparkSession, tables_dir: str, model_type: str = "logistic") -> DataFrame:
    requests = read_table(spark, tables_dir, "risk_requests")
    return modeling.request_risk_scores(requests, fitted_model(spark, tables_dir, model_type))


def daily_model_backtest(spark: SparkSession, tables_dir: str, earlier_dates: int = 7) -> DataFrame:
    """How well the classifier would have done on each day, fitted on the days before it."""
    return modeling.daily_model_backtest(inputs.summary_materialized(spark, tables_dir), earlier_dates)


class ScoreValidationError(RuntimeError):
    """Raised when a score table has NaN, out-of-range or repeated rows."""


def ml_training_run(spark: SparkSession, tables_dir: str, model_type: str = "logistic", output_dir: str | None = None) -> DataFrame:
    """Features written, model fitted on the earlier period, evaluated on the later one and saved.

    Side outputs under ``output_dir``: features, label base rate, split ranges, the model with its
    metadata, model importance and the test metrics.

    The feature table is written once and re-read, which also cuts the window lineage before the
    iterative fit.
    """
    out = output_dir or new_run_dir(spark, "training")
    summary = inputs.summary_materialized(spark, tables_dir)
    write_parquet(features.activity_features_with_base(summary), f"{out}/features")
    feats = spark.read.parquet(f"{out}/features")
    labels = modeling.activity_labels(summary, modeling.label_threshold(summary))
    split = modeling.chronological_split(modeling.training_set(feats.select("grid_id", "feature_timestamp", *FEATURE_COLUMNS), labels))
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    write_parquet(modeling.base_rate(labels), f"{out}/label_base_rate")
    write_parquet(modeling.split_ranges(split), f"{out}/split_ranges")
    model = modeling.fit_classifier(train, model_type)
    modeling.save_model(model, f"{out}/model")
    write_parquet(modeling.model_importance(model), f"{out}/model_importance")
    predicted = modeling.probability(model, test).withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
    metrics = modeling.evaluate_classifier(predicted)
    n_train = train.count()
    result = metrics.select(
        F.lit(model_type).alias("model_type"),
        F.lit(n_train).cast("bigint").alias("n_train"),
        "n_test", "accuracy", "precision", "recall", "test_base_rate", "tp", "tn", "fp", "fn",
    )
    write_parquet(metrics, f"{out}/metrics")
    cut = ntz_literal(modeling.split_cut(split))
    write_parquet(spark.range(1).select(cut.alias("cut"), F.lit(n_train).cast("bigint").alias("n_train")), f"{out}/fitted_on")
    if spark.read.parquet(f"{out}/metrics").first()["leakage_warning"]:
        import warnings

        warnings.warn("test accuracy above 0.95: check the features for leakage", stacklevel=2)
    _MODELS[_model_key(spark, tables_dir, model_type)] = model
    return result


def model_refresh(spark: SparkSession, training_dir: str, raw: DataFrame) -> DataFrame:
    """Fit the classifier anew on ``raw``, compare it with the one saved by a training run, and publish the better one.

    ``training_dir`` is the output folder of the training run. Both models are judged on the rows that neither has seen: those
    after the later of their cuts. On a tie the current model stays. The better one is saved as ``published`` in that folder, for
    ``risk_scores(..., model_dir=...)``, and is the current one for the next refresh.
    """
    published = f"{training_dir}/published"
    in_use = published if read_if_present(spark, f"{published}/fitted_on") is not None else training_dir
    current, _ = modeling.load_model(spark, f"{in_use}/model")
    current_cut, current_rows = spark.read.parquet(f"{in_use}/fitted_on").first()

    summary = checkpointed(aggregation.hourly_grid_summary(cleaning.clean_activity(cleaning.canonicalize(raw))))
    labels = modeling.activity_labels(summary, modeling.label_threshold(summary))
    rows = checkpointed(modeling.chronological_split(modeling.training_set(features.activity_features(summary), labels)))
    train, new_cut = rows.where("split = 'train'"), modeling.split_cut(rows)
    new = modeling.fit_classifier(train)
    test = rows.where(F.col("label_timestamp") >= ntz_literal(max(current_cut, new_cut)))

    fitted = {"current": (current, current_rows, current_cut), "new": (new, train.count(), new_cut)}
    report = {name: modeling.judge(model, test) for name, (model, _, _) in fitted.items()}
    better = "new" if report["new"]["balanced_accuracy"] > report["current"]["balanced_accuracy"] else "current"
    model, n_train, cut = fitted[better]
    if better == "new" or in_use != published:
        modeling.save_model(model, f"{published}/model")
        write_parquet(spark.range(1).select(ntz_literal(cut).alias("cut"), F.lit(n_train).cast("bigint").alias("n_train")), f"{published}/fitted_on")
    return spark.createDataFrame(
        [(name, fitted[name][1], *report[name], name == better) for name in fitted],
        "candidate string, n_train bigint, n_test bigint, test_base_rate double, precision double, recall double, balanced_accuracy double, published boolean",
    )


def ml_batch_scoring_run(spark: SparkSession, tables_dir: str, model_dir: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Score every feature row with the saved model, attach anomalies, validate, save, report."""
    out = output_dir or new_run_dir(spark, "scoring")
    if model_dir is None:
        model_dir = f"{out}/trained"
        ml_training_run(spark, tables_dir, output_dir=model_dir)
        model_dir = f"{model_dir}/model"
    model, meta = modeling.load_model(spark, model_dir)
    summary = inputs.summary_materialized(spark, tables_dir)
    scores = modeling.risk_scores(model, features.activity_features(summary), meta["model_version"])
    anomalies = anomaly.anomaly_scores(anomaly.baseline_hour_of_day(summary))
    joined = scores.join(anomalies.select("grid_id", "timestamp", "anomaly_score", "direction"), ["grid_id", "timestamp"], "left")
    write_parquet(joined, f"{out}/risk_scores")
    written = spark.read.parquet(f"{out}/risk_scores")
    check = modeling.validate_scores(written).first()
    if not check["ok"]:
        raise ScoreValidationError(f"score table failed validation: {check.asDict()}")
    write_parquet(modeling.attention_report(written), f"{out}/attention_report")
    write_parquet(modeling.risk_levels(written), f"{out}/risk_level_counts")
    return written.select("grid_id", "timestamp", "risk_score", "risk_level", "model_version", "anomaly_score", "direction")


def validate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.validate_scores(ml_batch_scoring_run(spark, tables_dir))


def signal_comparison(spark: SparkSession, tables_dir: str, model_type: str = "logistic") -> DataFrame:
    """Anomaly flag, HIGH_ACTIVITY rule flag and classifier flag per scored cell-hour."""
    from gridpulse.plans.alerting import rule_alerts

    scores = anomaly.anomaly_scores(anomaly.baseline_hour_of_day(inputs.summary(spark, tables_dir)))
    return anomaly.signal_comparison(scores, rule_alerts(spark, tables_dir), risk_scores(spark, tables_dir, model_type))


def signal_agreement(spark: SparkSession, tables_dir: str, model_type: str = "logistic") -> DataFrame:
    """Agreement of the three signals; ``signal_disagreements`` gives the rows behind it."""
    return anomaly.signal_agreement(signal_comparison(spark, tables_dir, model_type))


def signal_disagreements(spark: SparkSession, tables_dir: str, model_type: str = "logistic") -> DataFrame:
    return anomaly.signal_disagreements(signal_comparison(spark, tables_dir, model_type))


def _risk_with_anomaly_cte() -> str:
    from gridpulse.plans.activity import SUMMARY_CTE
    from gridpulse.plans.anomaly import SCORES_CTE

    return SCORES_CTE + STANDIN_CTE[len(SUMMARY_CTE):] + r""",
rwa AS (
  SELECT s.grid_id, s."timestamp", s.risk_score, s.risk_level, a.anomaly_score, a.direction
  FROM standin s LEFT JOIN scores a ON s.grid_id = a.grid_id AND s."timestamp" = a."timestamp")"""


RISK_WITH_ANOMALY_SQL = "WITH " + _risk_with_anomaly_cte() + "\nSELECT * FROM rwa"

ATTENTION_REPORT_SQL = "WITH " + _risk_with_anomaly_cte() + r"""
SELECT grid_id, "timestamp", risk_score, risk_level, anomaly_score,
       risk_score * 0.6 + coalesce(anomaly_score, 0.0) * 0.4 AS attention_score
FROM rwa WHERE risk_level IN ('HIGH', 'ATTENTION')
ORDER BY attention_score DESC, grid_id, "timestamp" LIMIT 20"""

# A correct scoring job has no NaN, out-of-range or repeated scores.
VALIDATE_SCORES_SQL = r"""
SELECT CAST(0 AS BIGINT) AS nan_scores, CAST(0 AS BIGINT) AS out_of_range_scores, CAST(0 AS BIGINT) AS repeated_keys,
       true AS ok"""


def _validate_features_sql() -> str:
    number = r"regexp_full_match(trim({v}), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    checks = ["CASE WHEN NOT is_object THEN 'body is not a JSON object' END"]
    for name in FEATURE_COLUMNS:
        t = f"json_type(body, '$.\"{name}\"')"
        v = f"json_extract_string(body, '$.\"{name}\"')"
        checks.append(
            f"CASE WHEN is_object AND {t} IS NULL THEN 'missing feature: {name}' "
            f"WHEN is_object AND {t} = 'NULL' THEN 'null feature: {name}' "
            f"WHEN is_object AND NOT ({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND {number.format(v=v)}) "
            f"THEN 'non-numeric feature: {name}' END"
        )
    hours = "TRY_CAST(json_extract_string(body, '$.\"active_hours\"') AS DOUBLE)"
    share = "TRY_CAST(json_extract_string(body, '$.\"internet_share\"') AS DOUBLE)"
    checks.append(f"CASE WHEN is_object AND ({hours} < 0 OR {hours} > 24) THEN 'active_hours outside 0..24' END")
    return r"""
WITH parsed AS (
  SELECT request_id, body, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS is_object FROM risk_requests),
judged AS (
  SELECT request_id,
         list_filter([""" + ",\n                      ".join(checks) + r"""], lambda x: x IS NOT NULL) AS errors,
         list_filter([CASE WHEN is_object AND (""" + share + " < 0 OR " + share + r""" > 1) THEN 'internet_share outside 0..1' END],
                     lambda x: x IS NOT NULL) AS warnings
  FROM parsed)
SELECT request_id, len(errors) = 0 AS valid, len(warnings) > 0 AS has_warning, errors, warnings FROM judged"""


VALIDATE_FEATURES_SQL = _validate_features_sql()

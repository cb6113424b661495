"""Next-hour high-activity classifier: labels, training rows, time split, MLlib fit and scoring.

Training uses MLlib estimators inside a ``PipelineModel`` (vector assembly plus the classifier),
so fitting runs as distributed passes over the training rows and the saved model scores any
feature table with ``transform``.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.config import DEFAULTS, FEATURE_COLUMNS, MODEL_VERSION
from gridpulse.functions.stats import approx_quantile, exact_quantiles
from gridpulse.functions.time import add_hours, midnight, ntz_literal
from gridpulse.operators.features import activity_features
from gridpulse.session import checkpointed

EXPLANATION_NOTE = "Probability of high activity in the next hour from the six request features."


class SplitError(ValueError):
    """Raised when a time split leaves a side empty or the training side with one class."""


def label_threshold(summary: DataFrame, quantile: float = DEFAULTS.label_quantile, cutoff: dt.date | str | None = None,
                    approximate: bool = False, relative_error: float = 0.001) -> float | None:
    """The high-activity threshold: a percentile of cell-hour totals (optionally before ``cutoff``)."""
    rows = summary if cutoff is None else summary.where(F.col("timestamp") < ntz_literal(cutoff))
    if approximate:
        return approx_quantile(rows, "total_activity", quantile, relative_error)
    return exact_quantiles(rows, "total_activity", [quantile])[0]


def activity_labels(summary: DataFrame, threshold: float | None) -> DataFrame:
    """``high_activity`` = 1 when the cell-hour total reaches the threshold."""
    return summary.select(
        "grid_id",
        F.col("timestamp").alias("label_timestamp"),
        F.when(F.col("total_activity") >= F.lit(threshold), 1).otherwise(0).alias("high_activity"),
        F.col("total_activity").alias("activity_value"),
    )


def base_rate(labels: DataFrame) -> DataFrame:
    return labels.agg(F.avg("high_activity").alias("base_rate"))


def training_set(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Features at t joined to the label of the same cell at exactly t + 1 hour (equi-join)."""
    keyed = features.withColumn("label_timestamp", add_hours(F.col("feature_timestamp"), 1))
    return keyed.join(labels.select("grid_id", "label_timestamp", "high_activity"), ["grid_id", "label_timestamp"]).select(
        "grid_id", "feature_timestamp", "label_timestamp", *FEATURE_COLUMNS, "high_activity"
    )


def split_cut(training: DataFrame, split_date: dt.date | str | None = None,
              fraction: float = DEFAULTS.split_fraction) -> dt.datetime:
    """Midnight of min + fraction * (max - min) of label_timestamp, or of the given date."""
    if split_date is not None:
        return training.sparkSession.range(1).select(midnight(ntz_literal(split_date))).first()[0]
    lo, hi = training.agg(F.min("label_timestamp"), F.max("label_timestamp")).first()
    if lo is None:
        raise SplitError("no training rows to split")
    return dt.datetime.combine((lo + (hi - lo) * fraction).date(), dt.time())


def chronological_split(training: DataFrame, split_date=None, fraction: float = DEFAULTS.split_fraction) -> DataFrame:
    """Adds ``split`` = train (label before the cut) or test; fails on an unusable split."""
    cut = split_cut(training, split_date, fraction)
    out = training.withColumn(
        "split", F.when(F.col("label_timestamp") < ntz_literal(cut), "train").otherwise("test")
    )
    stats = out.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("high_activity").alias("classes"))
    by_split = {r["split"]: r for r in stats.collect()}
    if "train" not in by_split or "test" not in by_split:
        raise SplitError(f"the cut {cut} leaves one side without rows")
    if by_split["train"]["classes"] < 2:
        raise SplitError("the training side holds a single label class")
    return out


def split_ranges(split: DataFrame) -> DataFrame:
    """First and last label_timestamp of each side."""
    return split.groupBy("split").agg(F.min("label_timestamp").alias("first"), F.max("label_timestamp").alias("last"))


def with_class_weights(train: DataFrame, label_col: str = "high_activity") -> DataFrame:
    """Balanced weights n / (2 * n_class), from one aggregate over the training rows."""
    n, positives = train.agg(F.count(F.lit(1)), F.sum(label_col)).first()
    negatives = n - positives
    w_pos, w_neg = n / (2.0 * positives), n / (2.0 * negatives)
    return train.withColumn("weight", F.when(F.col(label_col) == 1, w_pos).otherwise(w_neg))


def fit_classifier(train: DataFrame, model_type: str = "logistic", label_col: str = "high_activity") -> PipelineModel:
    """Class-balanced logistic regression (unscaled, L2 strength 1 per sample weight) or depth-5 tree."""
    weighted = with_class_weights(train, label_col).select(*FEATURE_COLUMNS, F.col(label_col).cast("double").alias("label"), "weight")
    weighted = weighted.persist()
    n = weighted.count()
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    if model_type == "logistic":
        estimator = LogisticRegression(
            featuresCol="features", labelCol="label", weightCol="weight", maxIter=1000, regParam=1.0 / n,
            elasticNetParam=0.0, standardization=False, fitIntercept=True, tol=1e-6,
        )
    elif model_type == "tree":
        estimator = DecisionTreeClassifier(
            featuresCol="features", labelCol="label", weightCol="weight", maxDepth=5, minInstancesPerNode=10, seed=42,
        )
    else:
        raise ValueError(f"unknown model type {model_type!r}")
    model = Pipeline(stages=[assembler, estimator]).fit(weighted)
    weighted.unpersist()
    return model


def risk_known_at(summary: DataFrame, features: DataFrame) -> DataFrame | None:
    """Risk scores of ``features`` from a model that has seen ``summary`` alone; None while it holds one class or no next hour."""
    rows = training_set(activity_features(summary), activity_labels(summary, label_threshold(summary)))
    rows = checkpointed(rows)
    if rows.agg(F.count_distinct("high_activity")).first()[0] < 2:
        return None
    return risk_scores(fit_classifier(rows), features)


def _rates(predicted: str) -> list[Column]:
    """Precision, recall and balanced accuracy of a 0/1 column against ``high_activity``; an undefined rate is 0."""
    p, y = F.col(predicted) == 1, F.col("high_activity") == 1

    def share(part: Column, of: Column) -> Column:
        return F.coalesce(F.try_divide(F.count_if(part & of), F.count_if(of)), F.lit(0.0))

    recall = share(p, y)
    return [share(y, p).alias("precision"), recall.alias("recall"), ((recall + share(~p, ~y)) / 2).alias("balanced_accuracy")]


def judge(model: PipelineModel, test: DataFrame) -> Row:
    """``n_test, test_base_rate, precision, recall, balanced_accuracy`` of a model on labelled rows."""
    scored = probability(model, test).withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
    return scored.agg(F.count(F.lit(1)).alias("n_test"), F.coalesce(F.avg("high_activity"), F.lit(0.0)).alias("test_base_rate"), *_rates("predicted")).first()


BACKTEST_SCHEMA = "test_date date, n_train bigint, n_test bigint, test_base_rate double, " + ", ".join(
    f"{who}_{rate} double" for who in ("model", "naive") for rate in ("precision", "recall", "balanced_accuracy")
)


def daily_model_backtest(summary: DataFrame, earlier_dates: int = 7, model_type: str = "logistic") -> DataFrame:
    """Refit the classifier for each date on all earlier ones and compare it with "the next hour is like this one".

    Features with this and the next hour's activity are stored once; a date then costs one threshold from the
    hours before it, one fit and one pass over its rows. One row per date with ``earlier_dates`` labelled dates before it.
    """
    hour = summary.select("grid_id", F.col("timestamp").alias("feature_timestamp"), F.col("total_activity").alias("activity"))
    following = summary.select("grid_id", F.col("timestamp").alias("label_timestamp"), F.col("total_activity").alias("next_activity"), F.col("date").alias("label_date"))
    features = activity_features(summary).withColumn("label_timestamp", add_hours(F.col("feature_timestamp"), 1))
    rows = checkpointed(features.join(following, ["grid_id", "label_timestamp"]).join(hour, ["grid_id", "feature_timestamp"]))
    per_date = rows.groupBy("label_date").agg(F.count(F.lit(1)).alias("n")).orderBy("label_date").collect()
    results = []
    for i, (date, n_test) in enumerate(per_date):
        if i < earlier_dates:
            continue
        threshold = label_threshold(summary, cutoff=date)
        judged = rows.withColumns({
            "high_activity": (F.col("next_activity") >= threshold).cast("int"), "naive": (F.col("activity") >= threshold).cast("int"),
        })
        train, test = judged.where(F.col("label_date") < F.lit(date)), judged.where(F.col("label_date") == F.lit(date))
        model_rates = (None, None, None)
        if train.agg(F.count_distinct("high_activity")).first()[0] == 2:
            model_rates = judge(fit_classifier(train, model_type), test)[2:]
        base_rate, *naive_rates = test.agg(F.avg("high_activity"), *_rates("naive")).first()
        results.append((date, sum(n for _, n in per_date[:i]), n_test, base_rate, *model_rates, *naive_rates))
    return summary.sparkSession.createDataFrame(results, BACKTEST_SCHEMA)


def model_type_of(model: PipelineModel) -> str:
    return "logistic" if hasattr(model.stages[-1], "coefficients") else "tree"


def probability(model: PipelineModel, rows: DataFrame, out_col: str = "probability") -> DataFrame:
    """Rows with the model's P(high activity) added as a double column."""
    scored = model.transform(rows.withColumns({c: F.col(c).cast("double") for c in FEATURE_COLUMNS}))
    p = vector_to_array(F.col("probability")).getItem(1)
    return scored.withColumn("__p", p).drop("features", "rawPrediction", "probability", "prediction").withColumnRenamed(
        "__p", out_col
    )


def model_importance(model: PipelineModel, model_version: str = MODEL_VERSION) -> DataFrame:
    """Coefficients (logistic) or impurity importances (tree) per feature, ranked."""
    spark = SparkSession.getActiveSession()
    kind = model_type_of(model)
    last = model.stages[-1]
    if kind == "logistic":
        weights = [float(w) for w in last.coefficients.toArray()]
        rows = [(f, w, abs(w)) for f, w in zip(FEATURE_COLUMNS, weights)]
    else:
        imp = last.featureImportances.toArray()
        rows = [(f, None, float(imp[i])) for i, f in enumerate(FEATURE_COLUMNS)]
    ranked = sorted(rows, key=lambda r: (-r[2], r[0]))
    data = [(f, c, i, rank + 1, kind, model_version) for rank, (f, c, i) in enumerate(ranked)]
    return spark.createDataFrame(
        data, "feature string, coefficient double, importance double, rank int, model_type string, model_version string"
    )


def save_model(model: PipelineModel, path: str, model_version: str = MODEL_VERSION) -> None:
    """Save the pipeline and a metadata record (type and version) beside it."""
    model.write().overwrite().save(f"{path}/pipeline")
    spark = SparkSession.getActiveSession()
    meta = json.dumps({"model_type": model_type_of(model), "model_version": model_version})
    spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/metadata")


def load_model(spark, path: str) -> tuple[PipelineModel, dict]:
    model = PipelineModel.load(f"{path}/pipeline")
    meta = json.loads(spark.read.text(f"{path}/metadata").first()["value"])
    return model, meta


def evaluate_classifier(predictions: DataFrame, label_col: str = "high_activity", pred_col: str = "predicted") -> DataFrame:
    """Accuracy, precision, recall (0 when undefined), base rate, confusion counts, leakage flag."""
    y, p = F.col(label_col) == 1, F.col(pred_col) == 1
    counts = predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & ~p).alias("tn"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
    )
    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))

    tp, tn, fp, fn, n = (F.col(c) for c in ["tp", "tn", "fp", "fn", "n_test"])
    return counts.select(
        "n_test",
        ratio(tp + tn, n).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(tp + fn, n).alias("test_base_rate"),
        "tp",
        "tn",
        "fp",
        "fn",
        (ratio(tp + tn, n) > 0.95).alias("leakage_warning"),
    )


def risk_level(score: F.Column, high: float = DEFAULTS.risk_high, attention: float = DEFAULTS.risk_attention) -> F.Column:
    """HIGH at or above ``high``, ATTENTION at or above ``attention``, else NORMAL."""
    return F.when(score >= high, "HIGH").when(score >= attention, "ATTENTION").otherwise("NORMAL")


def risk_scores(model: PipelineModel, features: DataFrame, model_version: str = MODEL_VERSION) -> DataFrame:
    """P(high activity next hour) for every feature row, with level and version."""
    scored = probability(model, features, "risk_score")
    return scored.select(
        "grid_id",
        F.col("feature_timestamp").alias("timestamp"),
        "risk_score",
        risk_level(F.col("risk_score")).alias("risk_level"),
        F.lit(model_version).alias("model_version"),
    )


def risk_levels(scores: DataFrame) -> DataFrame:
    return scores.groupBy(risk_level(F.col("risk_score")).alias("risk_level")).agg(F.count(F.lit(1)).alias("row_count"))


def risk_with_anomaly(scores: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Each score row with the anomaly score and direction of the same cell-hour (null if none)."""
    return scores.join(
        anomalies.select("grid_id", "timestamp", "anomaly_score", "direction"), ["grid_id", "timestamp"], "left"
    ).select("grid_id", "timestamp", "risk_score", risk_level(F.col("risk_score")).alias("risk_level"), "anomaly_score", "direction")


def attention_report(scored: DataFrame, top_n: int = 20, with_anomaly: bool = True) -> DataFrame:
    """HIGH and ATTENTION rows ranked by 0.6 risk + 0.4 anomaly (null anomaly = 0), or risk alone."""
    blend = (
        F.col("risk_score") * 0.6 + F.coalesce(F.col("anomaly_score"), F.lit(0.0)) * 0.4 if with_anomaly else F.col("risk_score")
    )
    return (
        scored.where(F.col("risk_level").isin("HIGH", "ATTENTION"))
        .withColumn("attention_score", blend)
        .orderBy(F.desc("attention_score"), "grid_id", "timestamp")
        .limit(top_n)
        .select("grid_id", "timestamp", "risk_score", "risk_level", "anomaly_score", "attention_score")
    )


def validate_scores(scores: DataFrame) -> DataFrame:
    """NaN or null scores, scores outside [0, 1] and repeated keys; ok when all are 0."""
    s = F.col("risk_score")
    repeated = scores.groupBy("grid_id", "timestamp").count().agg(F.sum(F.col("count") - 1)).scalar()
    return scores.agg(
        F.count_if(s.isNull() | F.isnan(s)).alias("nan_scores"),
        F.count_if((s < 0) | (s > 1)).alias("out_of_range_scores"),
    ).select(
        "nan_scores",
        "out_of_range_scores",
        F.coalesce(repeated, F.lit(0)).cast("bigint").alias("repeated_keys"),
    ).withColumn("ok", (F.col("nan_scores") == 0) & (F.col("out_of_range_scores") == 0) & (F.col("repeated_keys") == 0))


# ---- risk requests -------------------------------------------------------------------------

def _numeric(text: F.Column) -> F.Column:
    """A request value as a double: JSON numbers and numeric strings; text, blanks and '1,5' are null."""
    trimmed = F.trim(text)
    looks_numeric = trimmed.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    return F.when(looks_numeric, trimmed.try_cast(T.DoubleType()))


def validate_features(requests: DataFrame, strict: bool = False) -> DataFrame:
    """Per request: errors (missing, null or non-numeric feature; active hours outside 0..24) and
    warnings (internet share outside 0..1, an error when ``strict``)."""
    body = F.from_json(F.col("body"), "map<string,string>")
    parsed = requests.select("request_id", body.alias("m"))
    errors = [F.when(F.col("m").isNull(), F.lit("body is not a JSON object"))]
    for name in FEATURE_COLUMNS:
        raw = F.col("m").getItem(name)
        errors.append(
            F.when(F.col("m").isNotNull() & ~F.map_contains_key("m", name), F.lit(f"missing feature: {name}"))
            .when(F.col("m").isNotNull() & raw.isNull(), F.lit(f"null feature: {name}"))
            .when(F.col("m").isNotNull() & _numeric(raw).isNull(), F.lit(f"non-numeric feature: {name}"))
        )
    hours = _numeric(F.col("m").getItem("active_hours"))
    errors.append(F.when((hours < 0) | (hours > 24), F.lit("active_hours outside 0..24")))
    share = _numeric(F.col("m").getItem("internet_share"))
    share_bad = F.when((share < 0) | (share > 1), F.lit("internet_share outside 0..1"))
    warnings = [] if strict else [share_bad]
    if strict:
        errors.append(share_bad)
    errs = F.array_compact(F.array(*errors))
    warns = F.array_compact(F.array(*warnings)) if warnings else F.array().cast("array<string>")
    return parsed.select(
        "request_id",
        (F.size(errs) == 0).alias("valid"),
        (F.size(warns) > 0).alias("has_warning"),
        errs.alias("errors"),
        warns.alias("warnings"),
    )


def request_features(requests: DataFrame) -> DataFrame:
    """The six features of each request body as doubles."""
    body = F.from_json(F.col("body"), "map<string,string>")
    return requests.select("request_id", body.alias("m")).select(
        "request_id", *[_numeric(F.col("m").getItem(c)).alias(c) for c in FEATURE_COLUMNS]
    )


def request_risk_scores(requests: DataFrame, model: PipelineModel, model_version: str = MODEL_VERSION) -> DataFrame:
    """Scores of valid requests (warnings allowed), rounded to 4 decimals, one row per request."""
    valid = validate_features(requests).where("valid").select("request_id")
    rows = request_features(requests).join(valid, "request_id", "left_semi")
    scored = probability(model, rows, "p")
    score = F.round(F.col("p"), 4)
    return scored.select(
        "request_id",
        score.alias("risk_score"),
        risk_level(score).alias("risk_level"),
        F.lit(model_version).alias("model_version"),
        F.lit(EXPLANATION_NOTE).alias("explanation_note"),
    )

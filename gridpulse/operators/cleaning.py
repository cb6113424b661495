"""Cleaning policies over raw activity rows.

``canonicalize`` renames and types the raw columns. The default policy splits rows into
``rejected_rows`` (null key, unparseable time or a negative measure) and ``clean_activity``
(its exact complement, blank measures filled with 0). ``clean_strict`` and ``clean_clamp`` are
the alternative policies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.config import MEASURES, RAW_MEASURES
from gridpulse.functions.time import parse_datetime

CANONICAL_COLUMNS = ["datetime", "timestamp", "grid_id", "country_code", *MEASURES, "source_file"]
CLEAN_COLUMNS = [
    "datetime",
    "timestamp",
    "grid_id",
    "country_code",
    *MEASURES,
    "total_sms",
    "total_calls",
    "total_activity",
    "date",
    "hour",
    "day_of_week",
    "source_file",
]


class NegativeMeasureError(ValueError):
    """Raised by the strict policy when rows with a negative measure remain."""

    def __init__(self, count: int):
        super().__init__(f"{count} rows hold a negative activity measure")
        self.count = count


def canonicalize(raw: DataFrame) -> DataFrame:
    """Canonical names and types; NaN measures become null; every row kept, nothing filled."""
    measures = [
        F.nanvl(F.col(src).cast("double"), F.lit(None).cast("double")).alias(dst) for src, dst in zip(RAW_MEASURES, MEASURES)
    ]
    return raw.select(
        F.col("datetime").cast("string").alias("datetime"),
        parse_datetime(F.col("datetime")).alias("timestamp"),
        F.col("CellID").cast("bigint").alias("grid_id"),
        F.col("countrycode").cast("int").alias("country_code"),
        *measures,
        F.col("source_file"),
    )


def _any_negative(measures: list[str] = MEASURES) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(m) < 0, F.lit(False)) for m in measures])


def rejection_predicate() -> Column:
    """True for rows the default policy rejects; never null."""
    return F.col("grid_id").isNull() | F.col("timestamp").isNull() | _any_negative()


def rejected_rows(canonical: DataFrame) -> DataFrame:
    """Rows with a null key, null time or any negative measure, values exactly as they came."""
    return canonical.where(rejection_predicate()).select(*CANONICAL_COLUMNS)


def with_totals(df: DataFrame) -> DataFrame:
    """total_sms = in + out, total_calls = in + out, total_activity = both + internet."""
    return df.withColumns(
        {
            "total_sms": F.col("sms_in") + F.col("sms_out"),
            "total_calls": F.col("call_in") + F.col("call_out"),
        }
    ).withColumn("total_activity", F.col("total_sms") + F.col("total_calls") + F.col("internet_activity"))


def with_time_features(df: DataFrame) -> DataFrame:
    """date, hour and day_of_week (1 = Sunday .. 7 = Saturday) from ``timestamp``."""
    return df.withColumns(
        {"date": F.to_date("timestamp"), "hour": F.hour("timestamp"), "day_of_week": F.dayofweek("timestamp")}
    )


def _fill_measures(df: DataFrame) -> DataFrame:
    return df.withColumns({m: F.coalesce(F.col(m), F.lit(0.0)) for m in MEASURES})


def clean_activity(canonical: DataFrame) -> DataFrame:
    """Default policy: the exact complement of ``rejected_rows``, blanks filled, totals added."""
    kept = canonical.where(~rejection_predicate())
    return with_time_features(with_totals(_fill_measures(kept))).select(*CLEAN_COLUMNS)


def _drop_null_keys(canonical: DataFrame) -> DataFrame:
    return canonical.where(F.col("grid_id").isNotNull() & F.col("timestamp").isNotNull())


def clean_strict(canonical: DataFrame) -> DataFrame:
    """Strict policy: drop null keys, fill blanks, and fail with the count of negative rows."""
    filled = _fill_measures(_drop_null_keys(canonical))
    negatives = filled.where(_any_negative()).count()
    if negatives:
        raise NegativeMeasureError(negatives)
    return with_time_features(with_totals(filled)).select(*CLEAN_COLUMNS)


def clean_clamp(canonical: DataFrame) -> DataFrame:
    """Lenient policy: drop null keys only; blank and negative measures become 0."""
    clamped = _drop_null_keys(canonical).withColumns(
        {m: F.greatest(F.coalesce(F.col(m), F.lit(0.0)), F.lit(0.0)) for m in MEASURES}
    )
    return with_time_features(with_totals(clamped)).select(*CLEAN_COLUMNS)

"""Raw activity: the typed rows of accepted daily files.

Two entry points produce the same shape (the eight file columns plus ``source_file``):
``read_activity_csv`` scans daily CSV files, ``read_activity_table`` loads an already typed
table. ``with_parsed_time`` adds the parsed ``timestamp`` and ``hour``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.functions.time import parse_datetime

RAW_SCHEMA = T.StructType(
    [
        T.StructField("datetime", T.StringType()),
        T.StructField("CellID", T.LongType()),
        T.StructField("countrycode", T.IntegerType()),
        T.StructField("smsin", T.DoubleType()),
        T.StructField("smsout", T.DoubleType()),
        T.StructField("callin", T.DoubleType()),
        T.StructField("callout", T.DoubleType()),
        T.StructField("internet", T.DoubleType()),
    ]
)

RAW_WITH_SOURCE = [f.name for f in RAW_SCHEMA.fields] + ["source_file"]


class EmptyInputError(RuntimeError):
    """Raised when a read that must find rows finds none."""


def read_activity_csv(spark: SparkSession, input_path: str, file_glob: str = "sms-call-internet-mi-*.csv") -> DataFrame:
    """Scan headed daily CSV files under ``input_path`` with the fixed schema.

    ``source_file`` is the path of the file each row came from. Fails when no row is found.
    """
    df = (
        spark.read.schema(RAW_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", file_glob)
        .csv(input_path)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )
    if df.isEmpty():
        raise EmptyInputError(f"no activity rows under {input_path}")
    return df


def read_activity_table(spark: SparkSession, path: str) -> DataFrame:
    """Load typed raw activity rows (the eight file columns and ``source_file``)."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMA.fields], F.col("source_file"))


def with_parsed_time(raw: DataFrame) -> DataFrame:
    """Add ``timestamp`` (timestamp_ntz, null when invalid) and ``hour``; nothing is truncated."""
    return raw.withColumn("timestamp", parse_datetime(F.col("datetime"))).withColumn("hour", F.hour("timestamp"))


def read_activity(raw: DataFrame) -> DataFrame:
    """The read step on a raw table: all rows, parsed time added; fails on empty input."""
    if raw.isEmpty():
        raise EmptyInputError("activity input holds no rows")
    return with_parsed_time(raw)

"""Loading the delivered tables of one data folder (``<tables_dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "activity_raw",
    "grid_polygons",
    "landing_files",
    "landing_lines",
    "ingestion_log",
    "risk_requests",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One delivered table as a DataFrame (Parquet, schema from the file footer)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored Parquet table, or None when nothing has been written there or only empty results."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class EmptyTableError(RuntimeError):
    """Raised when a derived table that must hold rows is empty."""


def read_derived(spark: SparkSession, path: str, fmt: str = "parquet", schema=None, require_rows: bool = False,
                 timestamp_col: str | None = None) -> DataFrame:
    """Load a derived table (summary, features, scores) in an explicit format.

    CSV is read with a header and, when ``schema`` is given, typed by it; ``timestamp_col`` is
    cast to timestamp_ntz. With ``require_rows`` an empty table is an error.
    """
    from pyspark.sql import functions as F

    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if timestamp_col is not None:
        df = df.withColumn(timestamp_col, F.col(timestamp_col).cast("timestamp_ntz"))
    if require_rows and df.isEmpty():
        raise EmptyTableError(f"{path} holds no rows")
    return df

"""Writers for the outputs: partitioned and plain Parquet, headed CSV, JSON records, tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_col: str = "date", sort_within: str | None = "grid_id",
                      replace_all: bool = False) -> None:
    """Parquet partitioned by ``partition_col``; only the partitions present in ``df`` are replaced.

    With ``replace_all`` the whole table is, so that no partition of an earlier run stays.

    Rows are range-partitioned on (partition column, ``sort_within``) before writing: a date
    spreads over many tasks (a date column has few distinct values, so hashing on it alone
    would send a whole day to one task), while each task still writes files for few dates.
    Rows are sorted within tasks so Parquet row-group statistics can skip data by cell.
    """
    keys = [partition_col] + ([sort_within] if sort_within else [])
    out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    (
        out.write.option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .mode("overwrite")
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headed CSV. ``single_file`` coalesces to one task: use it only for small, bounded tables."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON Lines records."""
    df.write.mode(mode).json(path)


def publish_table(df: DataFrame, location: str, mode: str = "overwrite", jdbc_url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Publish ``df`` in replace (``overwrite``) or ``append`` mode and return it read back.

    With ``jdbc_url`` the table goes to that database under the name ``location``; otherwise
    ``location`` is a Parquet path.
    """
    spark = df.sparkSession
    if jdbc_url:
        df.write.mode(mode).jdbc(jdbc_url, location, properties=properties or {})
        return spark.read.jdbc(jdbc_url, location, properties=properties or {})
    df.write.mode(mode).parquet(location)
    return spark.read.parquet(location)

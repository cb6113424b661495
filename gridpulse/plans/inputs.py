"""Shared building blocks of the table-level queries: raw, canonical, clean and summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators import aggregation, cleaning
from gridpulse.session import checkpointed
from gridpulse.sources import grid
from gridpulse.sources.activity import read_activity_table
from gridpulse.sources.tables import read_derived, read_if_present, read_table, table_path


def raw_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_activity_table(spark, table_path(tables_dir, "activity_raw"))


def canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.canonicalize(raw_activity(spark, tables_dir))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_activity(canonical(spark, tables_dir))


STORED_SUMMARY = "hourly_grid_summary"


def stored_summary(spark: SparkSession, tables_dir: str) -> DataFrame | None:
    """The hourly summary that an earlier run stored beside the delivered tables, if there is one; it must hold rows."""
    path = table_path(tables_dir, STORED_SUMMARY)
    if read_if_present(spark, path) is None:
        return None
    return read_derived(spark, path, require_rows=True).select(*aggregation.SUMMARY_COLUMNS)


def summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly summary: the stored one where the folder has it, else built from the raw rows."""
    stored = stored_summary(spark, tables_dir)
    return stored if stored is not None else aggregation.hourly_grid_summary(clean(spark, tables_dir))


def summary_materialized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly summary as a stored table.

    Jobs that read the summary several times (counts, size checks, joins, percentiles) use this
    so the raw scan and aggregation run once; the checkpoint is reliable storage, so a lost
    executor does not force a recomputation from raw.
    """
    stored = stored_summary(spark, tables_dir)
    return stored if stored is not None else checkpointed(summary(spark, tables_dir))


def grid_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "grid_polygons")


def lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.grid_lookup(grid_features(spark, tables_dir))

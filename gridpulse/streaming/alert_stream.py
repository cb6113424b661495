"""Spike alerts while activity still arrives.

A cell-hour is a spike when its activity is more than ``factor`` times that of the cell's row before it on the same date.
The stream keeps the hours of every cell-day in its state. New rows may add to an hour that was judged before, so each
batch compares the spikes of the cell-day before and after its rows and writes the difference: an alert is issued,
changed or withdrawn. No watermark is set, because a row may arrive days after its hour; state grows with the
number of cell-hours, three numbers each. The cells of a date are judged in ``CELL_GROUPS`` groups, as a call for each
cell-day would take far longer than its few hours.

Events are written per batch, so that a batch repeated after a restart replaces its own events.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridpulse.config import DEFAULTS
from gridpulse.functions.time import epoch_seconds
from gridpulse.operators.cleaning import canonicalize, clean_activity
from gridpulse.streaming.summary_stream import STREAM_SCHEMA

CELL_GROUPS = 32
HOUR_TYPES = {"grid_id": "int64", "second": "int64", "total_activity": "float64"}
ISSUED, CHANGED, WITHDRAWN = "issued", "changed", "withdrawn"
EVENT_SCHEMA = "grid_id bigint, second bigint, event string, current_activity double, previous_activity double"


def spikes(hours: pd.DataFrame, factor: float = DEFAULTS.spike_factor) -> pd.DataFrame:
    """``grid_id, second, current_activity, previous_activity`` of each spike among the hours of one date, sorted by cell and time."""
    previous = hours.groupby("grid_id")["total_activity"].shift()
    found = hours.assign(previous_activity=previous)[hours["total_activity"] > factor * previous]
    return found.rename(columns={"total_activity": "current_activity"})


def _hours(frames: list[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(frames).groupby(["grid_id", "second"], as_index=False)["total_activity"].sum()


def judge_cells(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState, factor: float) -> Iterator[pd.DataFrame]:
    """Add new rows to the hours of some cells on one date and return what changes in their alerts."""
    stored = state.get if state.exists else (b"", b"", b"")
    known = pd.DataFrame({c: np.frombuffer(values, t) for (c, t), values in zip(HOUR_TYPES.items(), stored)})
    hours = _hours([known, _hours([_hours([frame[list(HOUR_TYPES)]]) for frame in frames])])
    state.update(tuple(hours[c].to_numpy(t).tobytes() for c, t in HOUR_TYPES.items()))
    both = spikes(known, factor).merge(
        spikes(hours, factor), "outer", ["grid_id", "second"], suffixes=("_before", ""), indicator="stands"
    )
    both["event"] = both["stands"].map({"left_only": WITHDRAWN, "both": CHANGED, "right_only": ISSUED}).astype(object)
    values = ["current_activity", "previous_activity"]
    same = (both[values].to_numpy() == both[[f"{v}_before" for v in values]].to_numpy()).all(axis=1)
    if not same.all():
        yield both.loc[~same, ["grid_id", "second", "event", *values]]


def start_alert_stream(spark: SparkSession, source_dir: str, events_dir: str, checkpoint_dir: str,
                       factor: float = DEFAULTS.spike_factor, files_per_trigger: int = 1):
    """Judge every file of raw activity that is present now (available-now trigger) and wait for it."""
    raw = spark.readStream.schema(STREAM_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    cells = F.pmod(F.xxhash64("grid_id"), F.lit(CELL_GROUPS)).alias("cells")
    second = epoch_seconds(F.col("timestamp")).alias("second")
    clean = clean_activity(canonicalize(raw)).select("date", cells, "grid_id", second, "total_activity")
    events = clean.groupBy("date", "cells").applyInPandasWithState(
        partial(judge_cells, factor=factor), EVENT_SCHEMA, "cells binary, seconds binary, totals binary", "append", GroupStateTimeout.NoTimeout
    )

    def write_events(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .partitionBy("batch_id")
            .parquet(events_dir)
        )

    query = (
        events.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_events)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def alert_events(spark: SparkSession, events_dir: str) -> DataFrame:
    """Everything that the stream has issued, changed or withdrawn, with the batch that did it."""
    at = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, second)")
    events = spark.read.schema(f"{EVENT_SCHEMA}, batch_id bigint").parquet(events_dir)
    return events.select("batch_id", "grid_id", at.alias("timestamp"), "event", "current_activity", "previous_activity")


def current_alerts(spark: SparkSession, events_dir: str) -> DataFrame:
    """The alerts that stand after the latest batch."""
    latest = alert_events(spark, events_dir).groupBy("grid_id", "timestamp").agg(
        F.max_by(F.struct("event", "current_activity", "previous_activity"), "batch_id").alias("e")
    )
    return latest.where(F.col("e.event") != WITHDRAWN).select("grid_id", "timestamp", "e.current_activity", "e.previous_activity")

"""Session helpers: building a local session and locating the shared working folder.

Jobs that write intermediate or output tables put them under the folder named by the
session's ``spark.checkpoint.dir`` (a shared location on a cluster). Only when that setting is
absent, as in a bare local session, a fresh folder is created and registered.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "gridpulse") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir`` when set, else a new registered one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not re.match(r"local($|\[)", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="gridpulse-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/gridpulse/{job}/{uuid.uuid4().hex}"


_recorded: ContextVar[list[str] | None] = ContextVar("recorded", default=None)


@contextmanager
def recorded_tables(paths: list[str]):
    """Adds the folder of every table that ``checkpointed`` writes inside this block to ``paths``."""
    token = _recorded.set(paths)
    try:
        yield
    finally:
        _recorded.reset(token)


def drop_tables(paths: list[str], unless_read_by) -> None:
    """Delete tables recorded by ``recorded_tables`` in this run, but for those that a DataFrame still reads."""
    spark = unless_read_by.sparkSession
    files, jvm = unless_read_by.inputFiles(), spark._jvm
    needed = {path for path in paths if any(path.rsplit("/", 1)[1] in file for file in files)}
    for path in set(paths) - needed:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    paths[:] = needed


def checkpointed(df):
    """Cut a long lineage: write ``df`` once as Parquet under the shared folder and read it back.

    Unlike an eager RDD checkpoint of an unpersisted DataFrame, which computes it once to count
    and again to save, the write computes it once; later reads prune columns and push filters.
    The files sit in shared storage, so a lost executor never forces recomputation from the input.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "materialized")
    recorded = _recorded.get()
    if recorded is not None:
        recorded.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)

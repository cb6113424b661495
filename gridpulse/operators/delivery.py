"""What the daily files delivered: missing hours, restated hours, and the raw zone against the ingestion log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.config import MEASURES
from gridpulse.functions.time import add_hours
from gridpulse.operators import cleaning
from gridpulse.operators.ingest import RAW_ZONE_PREFIX, base_name, delivered_date, typed_rows
from gridpulse.session import checkpointed


def delivered_dates(raw: DataFrame) -> DataFrame:
    """``date`` of each daily file, with ``first_hour, last_hour`` of the unbroken run of dates that it belongs to."""
    dates = raw.select("source_file").distinct().select(delivered_date(F.col("source_file")).alias("date")).where("date IS NOT NULL").distinct()
    # one row per date, so one task can number them
    numbered = dates.withColumn("run", F.date_sub("date", F.row_number().over(Window.orderBy("date"))))
    run, midnight = Window.partitionBy("run"), F.col("date").cast("timestamp_ntz")
    return numbered.select("date", F.min(midnight).over(run).alias("first_hour"), add_hours(F.max(midnight).over(run), 23).alias("last_hour"))


def activity_gaps(summary: DataFrame, raw: DataFrame) -> DataFrame:
    """Each cell's longest runs of hours without a summary row within the delivered dates.

    A gap is what lies between two rows that follow each other, so only rows that exist are sorted and no missing hour
    is ever generated. The hours just before and after a delivered period bound the first and last gap.
    """
    calendar = checkpointed(delivered_dates(raw))
    periods = calendar.agg(F.collect_set(F.struct("first_hour", "last_hour"))).scalar()
    around = F.array(add_hours(F.col("first_hour"), -1), add_hours(F.col("last_hour"), 1))
    edges = summary.select("grid_id").distinct().select("grid_id", F.inline(periods)).select("grid_id", "first_hour", F.explode(around).alias("at"))
    hour = F.col("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour("timestamp"))
    seen = summary.join(calendar, "date").select("grid_id", "first_hour", hour.alias("at")).distinct()
    following = F.lead("at").over(Window.partitionBy("grid_id", "first_hour").orderBy("at"))
    gaps = seen.unionByName(edges).withColumn("next", following).select(
        "grid_id", add_hours(F.col("at"), 1).alias("gap_start"), add_hours(F.col("next"), -1).alias("gap_end")
    )
    hours = F.timestamp_diff("HOUR", "gap_start", "gap_end") + 1
    newest = calendar.agg(F.max("last_hour")).scalar()
    return gaps.where("gap_end >= gap_start").select(
        "grid_id", "gap_start", "gap_end", hours.cast("bigint").alias("missing_hours"), (F.col("gap_end") == newest).alias("ongoing")
    )


def restated_hours(clean: DataFrame) -> DataFrame:
    """Cell-hours with rows from a file of a later date: the activity first published and the final one."""
    dated = clean.withColumn("file_date", delivered_date(F.col("source_file")))
    late = F.coalesce(F.col("file_date") > F.col("date"), F.lit(False))
    hours = dated.groupBy("grid_id", "timestamp").agg(
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.col("file_date"))).alias("last_file_date"),
        F.sum(F.when(~late, F.col("total_activity"))).alias("first_activity"),
        F.sum("total_activity").alias("final_activity"),
    )
    return hours.where("late_rows > 0")


def raw_zone_audit(raw: DataFrame, log: DataFrame) -> DataFrame:
    """Rows stored per file against the rows that the log says were accepted."""
    stored = raw.groupBy(base_name(F.col("source_file")).alias("file_name")).agg(F.count(F.lit(1)).alias("stored"))
    logged = log.where(F.col("status") == "VALID").groupBy(F.col("filename").alias("file_name")).agg(
        F.max_by("row_count", F.struct("processed_at", "row_count")).alias("logged_rows")
    )
    rows, expected = F.coalesce("stored", F.lit(0)), F.col("logged_rows")
    state = (
        F.when(expected.isNull(), "unlogged").when(rows == expected, "match").when(rows == 0, "missing")
        .when(rows < expected, "incomplete").otherwise("surplus")
    )
    return stored.join(logged, "file_name", "full").select("file_name", rows.alias("stored_rows"), "logged_rows", state.alias("state"))


def redelivery_comparison(duplicates: DataFrame, lines: DataFrame, raw: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Each cell-hour of a file delivered again, as stored and as it would be now.

    ``duplicates`` has ``file_path, file_name``. Stored rows are those of a source file with the same base name; nothing is changed.
    """
    def hours(rows: DataFrame, side: str) -> DataFrame:
        clean = cleaning.clean_activity(cleaning.canonicalize(rows))
        sums = clean.groupBy(F.col("source_file").alias("file_path"), "grid_id", "timestamp").agg(
            F.count(F.lit(1)).alias(f"{side}_rows"), F.sum("total_activity").alias(f"{side}_activity"), F.array(*[F.sum(m) for m in MEASURES]).alias(side)
        )
        return sums

    # rows carry the path of the delivered file as their source, since two deliveries may have one name
    delivered = typed_rows(duplicates.select("file_path", F.col("file_path").alias("file_name")), lines)
    new = hours(delivered.withColumn("source_file", F.substring("source_file", len(RAW_ZONE_PREFIX) + 1, 1 << 30)), "new")
    same_name = raw.withColumn("file_name", base_name(F.col("source_file"))).drop("source_file").join(duplicates, "file_name")
    stored = hours(same_name.withColumnRenamed("file_path", "source_file"), "stored")
    apart = F.exists(F.arrays_zip("stored", "new"), lambda m: F.abs(m["stored"] - m["new"]) > tolerance * F.greatest(F.abs(m["stored"]), F.abs(m["new"])))
    change = F.when(F.col("stored").isNull(), "added").when(F.col("new").isNull(), "removed").when(apart, "changed").otherwise("same")
    return stored.join(new, ["file_path", "grid_id", "timestamp"], "full").select(
        "file_path", "grid_id", "timestamp", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"), F.coalesce("new_rows", F.lit(0)).alias("new_rows"),
        "stored_activity", "new_activity", change.alias("change"),
    )

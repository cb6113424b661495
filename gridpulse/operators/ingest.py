"""Landing-zone gates over a manifest with one row per file, so a whole zone is judged in one job.

Inputs are a file listing (``file_path, file_name, byte_size, modified_at, is_dir``) and the
files' text lines (``file_path, line_no, line``; line 1 is the header). Every gate is an
aggregate grouped by file: per-file counts are combined map-side, so a very large file never
moves its lines to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.config import DAILY_FILE_PATTERN, RAW_COLUMNS, RAW_MEASURES
from gridpulse.functions.time import is_valid_datetime



def expected_header() -> Column:
    return F.array(*[F.lit(c) for c in RAW_COLUMNS])
RAW_ZONE_PREFIX = "raw/"


def base_name(path: Column) -> Column:
    """The text after the last slash."""
    return F.substring_index(path, "/", -1)


def delivered_date(path: Column, pattern: str = DAILY_FILE_PATTERN) -> Column:
    """The date in the name of a daily file; null for other names and dates that don't exist."""
    text = F.regexp_extract(base_name(path), r"(\d{4}-\d{2}-\d{2})", 1)
    return F.when(base_name(path).rlike(pattern), text.try_cast("date"))


def manifest(listing: DataFrame, pattern: str = DAILY_FILE_PATTERN) -> DataFrame:
    """Plain files whose whole name matches the daily pattern (case-sensitive); others are ignored."""
    date_text = F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1)
    return listing.where(~F.col("is_dir") & F.col("file_name").rlike(pattern)).select(
        "file_path",
        "file_name",
        "byte_size",
        "modified_at",
        F.to_date(F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd"))).alias("file_date"),
    )


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def schema_check(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Header equal to the eight expected names in order; an empty file has no readable header."""
    headers = lines.where(F.col("line_no") == 1).select("file_path", _fields(F.col("line")).alias("found"))
    joined = files.select("file_path", "file_name").join(headers, "file_path", "left")
    found = F.coalesce(F.col("found"), F.array().cast("array<string>"))
    ok = F.col("found").isNotNull() & (F.col("found") == expected_header())
    expected_text = ", ".join(RAW_COLUMNS)
    reason = (
        F.when(F.col("found").isNull(), F.lit("Schema mismatch. Could not read a header: the file is empty"))
        .when(ok, F.lit("Schema valid"))
        .otherwise(F.concat(F.lit(f"Schema mismatch. Expected columns: [{expected_text}], found: ["), F.array_join(found, ", "), F.lit("]")))
    )
    return joined.select("file_path", "file_name", ok.alias("schema_ok"), found.alias("found_columns"), reason.alias("reason"))


def _is_number(text: Column) -> Column:
    trimmed = F.trim(text)
    return trimmed.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def data_fields(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines (after the header) of ``files``, split into the eight named fields."""
    data = lines.where(F.col("line_no") > 1).join(files.select("file_path", "file_name"), "file_path")
    parts = _fields(F.col("line"))
    return data.select("file_path", "file_name", "line_no", *[F.get(parts, i).alias(c) for i, c in enumerate(RAW_COLUMNS)])


def quality_check(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Minimum quality gate; the first failing check wins and its reason carries the count."""
    fields = data_fields(files, lines)
    counts = [
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(~is_valid_datetime(F.col("datetime"))).alias("bad_ts"),
        F.count_if(F.coalesce(F.col("CellID"), F.lit("")) == "").alias("no_cell"),
    ]
    for m in RAW_MEASURES:
        present = F.coalesce(F.col(m), F.lit("")) != ""
        counts.append(F.count_if(present & ~_is_number(F.col(m))).alias(f"{m}__text"))
        counts.append(F.count_if(present & _is_number(F.col(m)) & (F.trim(F.col(m)).try_cast("double") < 0)).alias(f"{m}__neg"))
    stats = fields.groupBy("file_path").agg(*counts)
    joined = files.select("file_path", "file_name").join(stats, "file_path", "left")
    rows = F.coalesce(F.col("row_count"), F.lit(0))
    chain = F.when(rows == 0, F.lit("File contains zero data rows"))
    chain = chain.when(F.col("bad_ts") > 0, F.format_string("Malformed timestamp values: %d", F.col("bad_ts")))
    chain = chain.when(F.col("no_cell") > 0, F.format_string("Missing CellID values: %d", F.col("no_cell")))
    for m in RAW_MEASURES:
        chain = chain.when(
            F.col(f"{m}__text") > 0, F.format_string(f"Non-numeric values found in activity column '{m}': %d", F.col(f"{m}__text"))
        ).when(F.col(f"{m}__neg") > 0, F.format_string(f"Negative activity values found in '{m}': %d", F.col(f"{m}__neg")))
    reason = F.coalesce(chain, F.lit("Minimum quality checks passed"))
    return joined.select(
        "file_path", "file_name", chain.isNull().alias("quality_ok"), rows.cast("bigint").alias("row_count"), reason.alias("reason")
    )


def file_faults(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Every fault of the files that the gates reject: ``file_path, line_no, column_name, fault, value``.

    A wrong header or a file without rows is one fault; else each field that fails a check of the quality gate is one,
    with its text as written and ``''`` for a field that is empty or missing at the end of its line.
    """
    schema = schema_check(manifest(listing), lines)
    headed = schema.where("schema_ok").select("file_path", "file_name")

    def whole_file(files: DataFrame, fault: str, value: Column) -> DataFrame:
        return files.select("file_path", F.lit(1).alias("line_no"), F.lit("").alias("column_name"), F.lit(fault).alias("fault"), value.alias("value"))

    first_lines = lines.where(F.col("line_no") == 1).select("file_path", "line")
    wrong_header = whole_file(schema.where("NOT schema_ok").select("file_path").join(first_lines, "file_path", "left"), "header", F.col("line"))
    fields = data_fields(headed, lines)
    with_rows = fields.select("file_path").distinct()
    no_rows = whole_file(headed.join(with_rows, "file_path", "left_anti"), "no_rows", F.lit(None).cast("string"))

    def found(column: str, fault: Column) -> Column:
        return F.struct(F.lit(column).alias("column_name"), fault.alias("fault"), F.coalesce(F.col(column), F.lit("")).alias("value"))

    checks = [
        found("datetime", F.when(~is_valid_datetime(F.col("datetime")), "timestamp")),
        found("CellID", F.when(F.coalesce("CellID", F.lit("")) == "", "missing_cell")),
    ]
    for m in RAW_MEASURES:
        text = F.when(F.coalesce(F.col(m), F.lit("")) != "", F.col(m))
        checks.append(found(m, F.when(~_is_number(text), "non_numeric").when(F.trim(text).try_cast("double") < 0, "negative")))
    faulty = fields.select("file_path", "line_no", F.inline(F.filter(F.array(*checks), lambda c: c["fault"].isNotNull())))
    return wrong_header.unionByName(no_rows).unionByName(faulty)


def accepted_before(log: DataFrame) -> DataFrame:
    """Latest VALID attempt per file name in an audit log."""
    return log.where(F.col("status") == "VALID").groupBy(F.col("filename").alias("file_name")).agg(
        F.max("processed_at").alias("prior_valid_at")
    )


def duplicate_check(files: DataFrame, log: DataFrame) -> DataFrame:
    """DUPLICATE when the exact name has a VALID row in the log; content is never compared."""
    prior = accepted_before(log)
    return files.select("file_name").join(prior, "file_name", "left").select(
        "file_name",
        F.when(F.col("prior_valid_at").isNotNull(), "DUPLICATE").otherwise("VALID").alias("status"),
        "prior_valid_at",
    )


def file_verdicts(listing: DataFrame, lines: DataFrame, log: DataFrame) -> DataFrame:
    """One verdict per considered file: status, data row count and reason (first failure wins)."""
    files = manifest(listing)
    schema = schema_check(files, lines)
    passed_schema = schema.where("schema_ok").select("file_path", "file_name")
    quality = quality_check(passed_schema, lines)
    prior = accepted_before(log)
    joined = (
        files.select("file_path", "file_name", "modified_at")
        .join(schema.select("file_path", "schema_ok", F.col("reason").alias("schema_reason")), "file_path")
        .join(quality.select("file_path", "quality_ok", "row_count", F.col("reason").alias("quality_reason")), "file_path", "left")
        .join(prior, "file_name", "left")
    )
    duplicate = F.col("quality_ok") & F.col("prior_valid_at").isNotNull()
    status = F.when(~F.col("schema_ok") | ~F.col("quality_ok"), "REJECTED").when(duplicate, "DUPLICATE").otherwise("VALID")
    reason = (
        F.when(~F.col("schema_ok"), F.col("schema_reason"))
        .when(~F.col("quality_ok"), F.col("quality_reason"))
        .when(duplicate, F.format_string("Duplicate ingestion attempt: '%s' was already accepted", F.col("file_name")))
        .otherwise(F.col("quality_reason"))
    )
    return joined.select(
        "file_path",
        "file_name",
        "modified_at",
        status.alias("status"),
        F.when(F.col("schema_ok"), F.col("row_count")).otherwise(F.lit(0)).cast("bigint").alias("row_count"),
        reason.alias("reason"),
    )


def typed_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines of ``files`` typed like raw activity; empty fields become null."""
    fields = data_fields(files, lines)

    def typed(name: str, kind: T.DataType) -> Column:
        text = F.nullif(F.trim(F.col(name)), F.lit(""))
        return text.try_cast(kind).alias(name)

    return fields.select(
        F.col("datetime").cast("string").alias("datetime"),
        typed("CellID", T.LongType()),
        typed("countrycode", T.IntegerType()),
        *[typed(m, T.DoubleType()) for m in RAW_MEASURES],
        F.concat(F.lit(RAW_ZONE_PREFIX), F.col("file_name")).alias("source_file"),
    )


def blank_measures(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Number of empty measure fields per file."""
    fields = data_fields(files, lines)
    blanks = sum((F.when(F.coalesce(F.trim(F.col(m)), F.lit("")) == "", 1).otherwise(0) for m in RAW_MEASURES), F.lit(0))
    return fields.groupBy("file_name").agg(F.sum(blanks).alias("blank_values"), F.count(F.lit(1)).alias("data_rows"))

"""Table-level queries on deliveries: missing hours, restated hours and the audit of the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators import delivery
from gridpulse.plans import inputs
from gridpulse.plans.activity import CLEAN_CTE, SUMMARY_CTE
from gridpulse.plans.ingestion import GATES_CTE, file_verdicts
from gridpulse.sources.tables import read_table

_FILE_DATE = r"""CASE WHEN regexp_full_match(regexp_extract(source_file, '[^/]*$'), 'sms-call-internet-mi-\d{4}-\d{2}-\d{2}\.csv')
            THEN TRY_CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '\d{4}-\d{2}-\d{2}') AS DATE) END"""

ACTIVITY_GAPS_SQL = "WITH " + SUMMARY_CTE + ",\ndates AS (SELECT DISTINCT " + _FILE_DATE + r""" AS d FROM activity_raw),
hours AS (SELECT unnest(generate_series(CAST(d AS TIMESTAMP), CAST(d AS TIMESTAMP) + INTERVAL 23 HOURS, INTERVAL 1 HOUR)) AS h
          FROM dates WHERE d IS NOT NULL),
missing AS (
  SELECT g.grid_id, h FROM (SELECT DISTINCT grid_id FROM summary) g, hours
  WHERE NOT EXISTS (SELECT 1 FROM summary s WHERE s.grid_id = g.grid_id AND date_trunc('hour', s."timestamp") = h)),
numbered AS (SELECT grid_id, h, h - to_hours(row_number() OVER (PARTITION BY grid_id ORDER BY h)) AS run FROM missing)
SELECT grid_id, min(h) AS gap_start, max(h) AS gap_end, count(*) AS missing_hours, max(h) = (SELECT max(h) FROM hours) AS ongoing
FROM numbered GROUP BY grid_id, run"""

RESTATED_HOURS_SQL = "WITH " + CLEAN_CTE + ",\ndated AS (SELECT *, " + _FILE_DATE + r""" AS fd FROM clean)
SELECT grid_id, "timestamp", count(*) FILTER (WHERE fd > "date") AS late_rows, max(fd) FILTER (WHERE fd > "date") AS last_file_date,
       sum(total_activity) FILTER (WHERE fd IS NULL OR fd <= "date") AS first_activity, sum(total_activity) AS final_activity
FROM dated GROUP BY grid_id, "timestamp" HAVING count(*) FILTER (WHERE fd > "date") > 0"""

RAW_ZONE_AUDIT_SQL = r"""
WITH stored AS (SELECT regexp_extract(source_file, '[^/]*$') AS file_name, count(*) AS n FROM activity_raw GROUP BY 1),
ranked AS (SELECT filename, row_count, row_number() OVER (PARTITION BY filename ORDER BY processed_at DESC, row_count DESC) AS r
           FROM ingestion_log WHERE status = 'VALID'),
both_sides AS (SELECT coalesce(s.file_name, l.filename) AS file_name, coalesce(n, 0) AS stored_rows, l.row_count AS logged_rows
               FROM stored s FULL JOIN (SELECT * FROM ranked WHERE r = 1) l ON s.file_name = l.filename)
SELECT *, CASE WHEN logged_rows IS NULL THEN 'unlogged' WHEN stored_rows = logged_rows THEN 'match' WHEN stored_rows = 0 THEN 'missing'
               WHEN stored_rows < logged_rows THEN 'incomplete' ELSE 'surplus' END AS state FROM both_sides"""


REDELIVERY_COMPARISON_SQL = "WITH " + GATES_CTE + "," + CLEAN_CTE + r""",
again AS (SELECT file_path, file_name FROM verdicts WHERE status = 'DUPLICATE'),
cells AS (SELECT a.file_path, string_split(l.line, ',') AS p FROM landing_lines l JOIN again a ON l.file_path = a.file_path WHERE l.line_no > 1),
typed AS (
  SELECT file_path, TRY_CAST(p[2] AS BIGINT) AS grid_id, CAST(p[1] AS TIMESTAMP) AS "timestamp",
         coalesce(TRY_CAST(nullif(trim(p[4]), '') AS DOUBLE), 0) AS a, coalesce(TRY_CAST(nullif(trim(p[5]), '') AS DOUBLE), 0) AS b,
         coalesce(TRY_CAST(nullif(trim(p[6]), '') AS DOUBLE), 0) AS c, coalesce(TRY_CAST(nullif(trim(p[7]), '') AS DOUBLE), 0) AS d,
         coalesce(TRY_CAST(nullif(trim(p[8]), '') AS DOUBLE), 0) AS e FROM cells),
n AS (SELECT file_path, grid_id, "timestamp", count(*) AS r, sum(a) AS a, sum(b) AS b, sum(c) AS c, sum(d) AS d, sum(e) AS e
      FROM typed WHERE grid_id IS NOT NULL GROUP BY ALL),
s AS (SELECT g.file_path, grid_id, "timestamp", count(*) AS r, sum(sms_in) AS a, sum(sms_out) AS b, sum(call_in) AS c, sum(call_out) AS d,
             sum(internet_activity) AS e
      FROM clean JOIN again g ON regexp_extract(source_file, '[^/]*$') = g.file_name GROUP BY ALL)
SELECT coalesce(s.file_path, n.file_path) AS file_path, coalesce(s.grid_id, n.grid_id) AS grid_id, coalesce(s."timestamp", n."timestamp") AS "timestamp",
       coalesce(s.r, 0) AS stored_rows, coalesce(n.r, 0) AS new_rows, s.a + s.b + s.c + s.d + s.e AS stored_activity,
       n.a + n.b + n.c + n.d + n.e AS new_activity,
       CASE WHEN s.r IS NULL THEN 'added' WHEN n.r IS NULL THEN 'removed'
            WHEN greatest(abs(s.a - n.a) - 1e-9 * greatest(s.a, n.a), abs(s.b - n.b) - 1e-9 * greatest(s.b, n.b), abs(s.c - n.c) - 1e-9 * greatest(s.c, n.c),
                          abs(s.d - n.d) - 1e-9 * greatest(s.d, n.d), abs(s.e - n.e) - 1e-9 * greatest(s.e, n.e)) > 0 THEN 'changed'
            ELSE 'same' END AS change
FROM s FULL JOIN n ON s.file_path = n.file_path AND s.grid_id = n.grid_id AND s."timestamp" = n."timestamp" """


def activity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of missing hours per cell, those that still last included."""
    return delivery.activity_gaps(inputs.summary_materialized(spark, tables_dir), inputs.raw_activity(spark, tables_dir))


def restated_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell-hours that later daily files changed."""
    return delivery.restated_hours(inputs.clean(spark, tables_dir))


def raw_zone_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted files whose stored rows are missing, incomplete or stored twice."""
    return delivery.raw_zone_audit(inputs.raw_activity(spark, tables_dir), read_table(spark, tables_dir, "ingestion_log"))


def redelivery_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each file delivered again would change in the accepted day."""
    again = file_verdicts(spark, tables_dir).where("status = 'DUPLICATE'").select("file_path", "file_name")
    return delivery.redelivery_comparison(again, read_table(spark, tables_dir, "landing_lines"), inputs.raw_activity(spark, tables_dir))

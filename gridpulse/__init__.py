"""gridpulse: hourly activity analytics over a city grid, built on Spark DataFrames.

The package turns daily per-country activity files (SMS, calls, internet per grid cell and hour)
into validated, cleaned and aggregated tables, and answers KPI, geography, warehouse, alerting,
anomaly, feature and classifier queries over them.

Layout:
    sources/    readers for raw activity, grid polygons, landing zones, and writers (sinks)
    functions/  reusable Column expressions and distributed statistics helpers
    operators/  DataFrame -> DataFrame transformations, one module per domain
    plans/      multi-step jobs and table-level entry points taking (spark, tables_dir)
    streaming/  Structured Streaming variants of ingestion and the hourly summary
"""

__version__ = "0.1.0"

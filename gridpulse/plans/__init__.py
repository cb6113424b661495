"""Jobs and table-level entry points.

Every public function named after a query takes ``(spark, tables_dir)`` (plus keyword
parameters), reads the delivered tables of that folder and returns a DataFrame. SQL constants
ending in ``_SQL`` state the same results for DuckDB over the same tables and are used by the
tests as an independent check.
"""

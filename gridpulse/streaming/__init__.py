"""Structured Streaming variants: incremental hourly summary and file-by-file landing ingestion."""

"""Readers and writers: landing tables, CSV and ZIP deliveries, partitioned Parquet, CSV exports."""

"""Readers and writers: source tables, delimited text, staged Parquet."""

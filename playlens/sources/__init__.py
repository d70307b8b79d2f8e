"""Readers and writers: staging inputs, Parquet tables, delimited text, JSON and CSV."""

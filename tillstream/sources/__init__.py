"""Readers and writers for feeds and Parquet tables on any file system that Spark supports."""

"""Parquet tables and small marker files on any file system supported by Spark."""

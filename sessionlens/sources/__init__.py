"""Inputs: Parquet tables by name and folders of (gzip) log files."""

"""Readers and writers for Parquet tables, CSV files and job output directories."""

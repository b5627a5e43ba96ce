"""Readers and writers for Parquet directories, API pages, CSV and JSON files, and the warehouse."""

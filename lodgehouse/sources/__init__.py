"""Readers and writers for CSV landing files, Parquet datasets and warehouse tables."""

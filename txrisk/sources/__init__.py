"""Readers and writers: Parquet tables, delivered feed records, CSV export
and table stores with explicit write modes."""

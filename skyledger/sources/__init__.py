"""Readers and writers: Parquet tables, CSV extracts, file sinks and JDBC."""

from skyledger.sources.tables import read_table, Tables

__all__ = ["read_table", "Tables"]

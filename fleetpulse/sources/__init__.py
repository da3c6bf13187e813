"""Readers and writers: Parquet tables, JSON lines, message topics, relational stores."""

from fleetpulse.sources.tables import read_table

__all__ = ["read_table"]

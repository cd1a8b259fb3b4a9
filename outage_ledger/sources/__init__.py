"""Readers of the source tables and ingestion jobs."""

from outage_ledger.sources.tables import Tables, read_source

__all__ = ["Tables", "read_source"]

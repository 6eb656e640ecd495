"""Readers and writers: typed table scans, JSON-lines datasets and ledgers."""

from runlens.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]

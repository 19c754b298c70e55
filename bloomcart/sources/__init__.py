"""Typed sources and sinks: declared table schemas, loading with defaults, snapshot writes."""

from bloomcart.sources.schemas import DECLARED, TableSchema
from bloomcart.sources.tables import TableSet, load_table, write_snapshot

__all__ = ["DECLARED", "TableSchema", "TableSet", "load_table", "write_snapshot"]

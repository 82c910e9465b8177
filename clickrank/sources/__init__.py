"""Readers and writers: typed table readers, CSV/JDBC sources, the store and text sinks."""

from clickrank.sources.tables import read_grid, read_log, read_requests, read_typed, read_vocab, table_path

__all__ = ["read_grid", "read_log", "read_requests", "read_typed", "read_vocab", "table_path"]

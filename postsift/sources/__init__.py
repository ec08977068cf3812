"""Readers and writers with declared schemas."""

from postsift.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]

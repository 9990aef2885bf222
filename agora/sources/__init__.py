"""Reading forum tables and feeds from a dataset root."""

from agora.sources.tables import SchemaMismatch, read_table, table_path

__all__ = ["SchemaMismatch", "read_table", "table_path"]

"""Table readers, file exports and partitioned table writers."""

from promolift.sources.tables import SCHEMAS, Tables, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_table", "table_path"]

"""Table schemas, readers and writers."""

from roadrisk.sources.tables import SCHEMAS, Tables, conform, read_table, strip_id

__all__ = ["SCHEMAS", "Tables", "conform", "read_table", "strip_id"]

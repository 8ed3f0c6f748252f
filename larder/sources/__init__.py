"""Table declarations, the landing area, lake snapshots and serving sinks."""

from larder.sources.tables import SPECS, TABLE_NAMES, TableSpec, extract_schema, read_source, read_sources

__all__ = ["SPECS", "TABLE_NAMES", "TableSpec", "extract_schema", "read_source", "read_sources"]

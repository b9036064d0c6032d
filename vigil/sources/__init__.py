"""Sources and sinks: declared schemas, Parquet readers, CSV ingest and export."""

from vigil.sources.schemas import TABLES
from vigil.sources.tables import Tables, read_table, table_path

__all__ = ["TABLES", "Tables", "read_table", "table_path"]

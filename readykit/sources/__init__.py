"""Where data comes from and goes to: Parquet tables, raw CSV exports stored
as lines, and the table of stored profile reports."""

from readykit.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]

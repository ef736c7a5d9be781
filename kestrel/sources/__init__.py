"""Readers and writers: declared-schema table reads, raw text-file scans and text reports."""

from kestrel.sources.tables import TABLE_SCHEMAS, check_columns, read_table, table_path

__all__ = ["TABLE_SCHEMAS", "check_columns", "read_table", "table_path"]

"""Reading and writing files and tables, and the session catalog."""

from cellar.sources.files import list_files, read_csv, read_parquet
from cellar.sources.tables import (
    describe_table,
    read_table,
    register_table,
    run_sql,
    table_properties,
    write_table,
)

__all__ = [
    "describe_table",
    "list_files",
    "read_csv",
    "read_parquet",
    "read_table",
    "register_table",
    "run_sql",
    "table_properties",
    "write_table",
]

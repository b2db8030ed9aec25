"""Table specs, readers and writers."""

from lectern.sources.schema import LOAD_ORDER, SPECS, TableSpec, spec
from lectern.sources.tables import (
    path_exists, read_raw, read_stored, read_tables, table_path, write_table,
)

__all__ = ["LOAD_ORDER", "SPECS", "TableSpec", "spec", "read_raw", "read_stored",
           "read_tables", "table_path", "write_table", "path_exists"]

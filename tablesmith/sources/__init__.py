"""Reading, replacing and logging tables; definitions; export and inventory."""

from tablesmith.sources.tables import TableNotFound, TableStore, read_parquet

__all__ = ["TableNotFound", "TableStore", "read_parquet"]

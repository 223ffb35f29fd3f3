"""Readers: Parquet log folders, catalog tables and JDBC databases."""

from playerpulse.sources.tables import (
    read_logins,
    read_parquet,
    read_registers,
    read_run_requests,
    table_path,
)

__all__ = ["read_logins", "read_parquet", "read_registers", "read_run_requests", "table_path"]

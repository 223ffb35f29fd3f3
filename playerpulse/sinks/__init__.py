"""Writers for metric tables: append, skip-empty, replace-by-period, JDBC."""

from playerpulse.sinks.tables import append, read_back, replace_partitions, write_unless_empty

__all__ = ["append", "read_back", "replace_partitions", "write_unless_empty"]

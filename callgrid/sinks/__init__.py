"""Writers: schema-conforming, partition-replacing and staged table loads."""

from callgrid.sinks.catalog import (
    MissingTable,
    create_or_replace_table,
    fresh_database,
    insert_into_table,
    register_view,
    stamp_column,
    target_layout,
)
from callgrid.sinks.conform import MissingColumn, conform
from callgrid.sinks.writers import (
    LoadFailures,
    load_all,
    load_conformed,
    older_versions,
    replace_partitions,
    staged_replace,
    write_table,
)

__all__ = ["MissingTable", "create_or_replace_table", "fresh_database", "insert_into_table", "register_view", "stamp_column",
           "target_layout", "LoadFailures", "MissingColumn", "conform", "load_all", "load_conformed", "older_versions",
           "replace_partitions", "staged_replace", "write_table"]

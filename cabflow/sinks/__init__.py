"""Catalog namespaces and table writes."""

from cabflow.sinks.tables import (
    append_rows,
    application_root,
    checkpoint_root,
    clear_partitions,
    drop_staged,
    ensure_namespace,
    overwrite_partitions,
    overwrite_table,
    partition_values,
    publish_aggregate,
    read_table,
    schema_rows,
    stage,
    table_exists,
)

__all__ = [
    "append_rows",
    "application_root",
    "checkpoint_root",
    "clear_partitions",
    "drop_staged",
    "ensure_namespace",
    "overwrite_partitions",
    "overwrite_table",
    "partition_values",
    "publish_aggregate",
    "read_table",
    "schema_rows",
    "stage",
    "table_exists",
]

"""Readers with fixed schemas, the versioned table store and dated snapshots."""

from vouchgraph.sources.tables import (
    Directory,
    Graph,
    conform,
    load_directory,
    load_graph,
    read_table,
    table_path,
)

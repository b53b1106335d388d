"""Reading and writing tables: landing files, stored layers and run storage."""

from farelake.sources.storage import Lake, shared_storage_dir
from farelake.sources.tables import (
    clear_partitions,
    read_layer,
    read_layer_if_present,
    read_table,
    replace_partitions,
    write_table,
)

__all__ = [
    "Lake",
    "clear_partitions",
    "read_layer",
    "read_layer_if_present",
    "read_table",
    "replace_partitions",
    "shared_storage_dir",
    "write_table",
]

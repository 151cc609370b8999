"""Sources and sinks: landed ledger files, landed-line tables, published tables."""

from ledgerlake.sources.landed import (
    add_lineage,
    raw_from_landed_files,
    raw_from_landed_lines,
)
from ledgerlake.sources.tables import load_table

__all__ = ["add_lineage", "load_table", "raw_from_landed_files", "raw_from_landed_lines"]

"""Readers and writers with declared schemas."""

from tickframe.sources.tables import (
    read_bar_revisions,
    read_company_metadata,
    read_raw_bars,
    read_symbol_universe,
    read_table,
    read_vendor_landing,
    read_vendor_series,
    table_path,
)
from tickframe.sources.sinks import (
    read_csv_table,
    write_csv_table,
    write_partitioned_store,
    read_partitioned_store,
)

__all__ = [
    "read_bar_revisions",
    "read_company_metadata",
    "read_raw_bars",
    "read_symbol_universe",
    "read_table",
    "read_vendor_landing",
    "read_vendor_series",
    "table_path",
    "read_csv_table",
    "write_csv_table",
    "write_partitioned_store",
    "read_partitioned_store",
]

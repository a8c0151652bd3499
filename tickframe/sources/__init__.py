"""Readers for the market-data tables and for raw tick export files."""

from tickframe.sources.tables import read_table, TABLE_COLUMNS
from tickframe.sources.text import read_tick_files, write_text

__all__ = ["read_table", "TABLE_COLUMNS", "read_tick_files", "write_text"]

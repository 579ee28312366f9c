"""Readers for tables and export folders, and the text report sink."""
from storepulse.sources.tables import distinct_lines, first_landed_lines, read_table

__all__ = [
    "distinct_lines",
    "first_landed_lines",
    "read_table",
]

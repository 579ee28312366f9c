"""Column expressions shared by the operators."""

from storepulse.functions.numbers import (
    nearest_double,
    parse_polarity,
    parse_price,
    rounded_mean,
)
from storepulse.functions.text import csv_field_count, csv_line, parse_csv_fields, trim_control

__all__ = [
    "csv_field_count",
    "csv_line",
    "nearest_double",
    "parse_csv_fields",
    "parse_polarity",
    "parse_price",
    "rounded_mean",
    "trim_control",
]

"""Readers for the three landing shapes of order lines."""

from tillroll.sources.broker import BAD_REASON, parse_records, records_to_raw
from tillroll.sources.csv_lines import csv_line_faults, lines_to_raw
from tillroll.sources.tables import read_table

__all__ = [
    "BAD_REASON",
    "csv_line_faults",
    "lines_to_raw",
    "parse_records",
    "read_table",
    "records_to_raw",
]

"""Column -> Column helpers.  All are built-in Spark expressions (no UDFs)."""

from tillroll.functions.columns import (
    category_root,
    event_month,
    half_even_percent,
    is_missing_number,
    month_of,
    normalize_text,
    parse_event_time,
    sample_hash_bucket,
    utc_date,
)

__all__ = [
    "category_root",
    "event_month",
    "half_even_percent",
    "is_missing_number",
    "month_of",
    "normalize_text",
    "parse_event_time",
    "sample_hash_bucket",
    "utc_date",
]

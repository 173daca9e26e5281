"""Scalar rules of the order-line data, written as Spark Column expressions.

Every helper returns a Column built from built-in functions, so it stays inside
whole-stage code generation and never calls into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading 'y-M-d H:m:s' group of an event-time text: optional spaces, a 4-digit
# year, 1-2 digit month, day, hour, minute and second.  Anything after it (such
# as ' UTC' or a fraction of a second) is ignored.
EVENT_TIME_GROUP = r"^ *([0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})"

# The matched group is read with this pattern after an explicit UTC offset is
# appended, so the instant never depends on the session time zone.
EVENT_TIME_FORMAT = "yyyy-M-d H:m:s xx"

# Sampling rule: MD5 of '42|order_id|product_id', first 8 hex digits as an
# unsigned integer, kept below 214748364 (5% of 2^32).
SAMPLE_SEED = "42"
SAMPLE_THRESHOLD = 214748364


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: str | Column) -> Column:
    """Event-time text -> UTC timestamp, or null when absent or not a real time.

    One regular-expression match and one strict parse per row.  Impossible
    dates (30 February), out-of-range fields and a second of 60 give null.
    """
    group = F.regexp_extract(_col(text), EVENT_TIME_GROUP, 1)
    return F.try_to_timestamp(F.concat(group, F.lit(" +0000")), F.lit(EVENT_TIME_FORMAT))


def strip_utc_suffix(text: str | Column) -> Column:
    """Remove one trailing, case-sensitive ' UTC' from a time text.

    The time rule already ignores anything after the time group; this is for
    reports that show the text itself.
    """
    return F.regexp_replace(_col(text), " UTC$", "")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def month_of(day: str | Column) -> Column:
    """'yyyy-MM' of a date."""
    d = _col(day)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def event_month(parsed: str | Column) -> Column:
    """'yyyy-MM' of a parsed event time in UTC; null when the time is null."""
    return F.when(_col(parsed).isNotNull(), month_of(utc_date(parsed)))


def normalize_text(c: str | Column) -> Column:
    """Lower-case, then strip edge spaces (only U+0020; tabs stay)."""
    return F.trim(F.lower(_col(c)))


def category_root(c: str | Column) -> Column:
    """Text before the first literal dot, or the whole text when it has none."""
    return F.substring_index(_col(c), ".", 1)


def is_missing_number(c: str | Column) -> Column:
    """True when a double is null or NaN."""
    x = _col(c)
    return x.isNull() | F.isnan(x)


def sample_hash_bucket(*parts: str | Column, seed: str = SAMPLE_SEED) -> Column:
    """First 32 bits of MD5('seed|part|...') as an unsigned integer (null parts skipped)."""
    digest = F.md5(F.concat_ws("|", F.lit(seed), *[_col(p) for p in parts]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def half_even_percent(part: str | Column, whole: str | Column, decimals: int) -> Column:
    """100 * part / whole rounded half-to-even on the exact rational value.

    Uses integer arithmetic so ties such as 0.125 -> 0.12 are decided exactly,
    not on the nearest double.  Null when whole is 0.
    """
    scale = 10 ** decimals
    num = _col(part).cast("long") * F.lit(100 * scale)
    den = _col(whole).cast("long")
    r = F.pmod(num, den)
    q = ((num - r).cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("long")
    rounded = (
        F.when(r * 2 > den, q + 1)
        .when((r * 2 == den) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )
    return F.when(den > 0, rounded / F.lit(float(scale)))

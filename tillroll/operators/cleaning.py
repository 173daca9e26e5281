"""The cleaning chain: raw order lines -> clean, deduplicated, typed rows.

Order matters and follows the job it rebuilds: drop rows missing a price or a
buyer, fill defaults, keep one row per purchase key, derive typed columns, and
only then drop non-positive prices.  The whole chain has one shuffle, by purchase
key, and groups rows only behind it: purchase keys seldom repeat, so grouping before
it would hold a whole input split in memory and save little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    category_root,
    is_missing_number,
    month_of,
    normalize_text,
    parse_event_time,
    utc_date,
)
from tillroll.schema import CLEAN_COLUMNS, DEFAULT_RULES, RAW_COLUMNS, CleaningRules


def bind_raw_schema(df: DataFrame) -> DataFrame:
    """The eight raw columns with their raw types; text that does not cast is null.

    A no-op for input already read under the raw schema (Catalyst drops the
    casts); it types input from untyped sources.
    """
    from tillroll.schema import RAW_SCHEMA

    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def has_required(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """True for rows that keep a usable price (not null, not NaN) and buyer."""
    ok = F.lit(True)
    for c in rules.required:
        ok = ok & (~is_missing_number(c) if c == rules.price else F.col(c).isNotNull())
    return ok


def drop_missing(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Drop rows whose price is null or NaN or whose buyer is null."""
    return df.where(has_required(rules))


def fill_defaults(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Replace null brand and category path by 'unknown', null category id by '0'."""
    return df.na.fill(dict(rules.fill))


#: Slices that the rows of a month are dealt in; a multiple of the usual numbers of key buckets.
MONTH_SLICES = 64


def deduplicate(
    df: DataFrame,
    keys: tuple[str, ...] | list[str] = DEFAULT_RULES.keys,
    prefer: tuple[str, ...] | list[str] = DEFAULT_RULES.survivor_order,
    by_month: bool = False,
) -> DataFrame:
    """One row per key (nulls compare equal): the greatest by ``prefer``, then the rest.

    ``max(struct(...))`` picks the survivor deterministically; text compares by code
    point.  Rows are dealt by key first, so a task sorts one shuffle partition, not an
    input split.

    With ``by_month`` they are dealt by the month in the text of ``event_time``, which must be
    a key, and a slice of the key.  A month's rows then lie in few tasks, so that writing them
    by month needs no other shuffle.
    """
    columns = df.columns
    rest = [c for c in columns if c not in keys and c not in prefer]
    survivor = F.max(F.struct(*[F.col(c) for c in (*prefer, *rest)])).alias("_s")
    deal = []
    if by_month:
        df = df.withColumn("_month", F.substring(F.ltrim("event_time"), 1, 7)).withColumn("_slice", F.pmod(F.xxhash64(*keys), F.lit(MONTH_SLICES)))
        deal = ["_month", "_slice"]
    out = df.repartition(*(deal or keys)).groupBy(*deal, *keys).agg(survivor)
    return out.select(*[F.col(k) for k in keys], "_s.*").select(*columns)


def derive_columns(df: DataFrame, labels: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed and derived columns of a clean line, from filled raw columns.

    The time text is matched once per row; day and month come from the parsed
    instant.  With ``labels=False`` the brand and category columns are left
    out (the input then needs only the key columns and price).  ``keep`` names more
    columns to carry along.
    """
    label_cols = (
        [
            normalize_text("brand").alias("brand"),
            normalize_text("category_code").alias("category"),
            category_root(normalize_text("category_code")).alias("category_level1"),
        ]
        if labels
        else []
    )
    timed = df.withColumn("_ts", parse_event_time("event_time"))
    return timed.select(
        "user_id",
        "order_id",
        "product_id",
        F.col("_ts").alias("event_time"),
        utc_date("_ts").alias("date"),
        F.when(F.col("_ts").isNotNull(), month_of(utc_date("_ts"))).alias("year_month"),
        *label_cols,
        F.col("price").cast("double").alias("price"),
        F.lit(1).alias("quantity"),
        (F.col("price") * F.lit(1)).alias("total_amount"),
        *keep,
    )


def keep_positive_price(df: DataFrame, price: str = "price") -> DataFrame:
    """Keep rows with price > 0 (after deduplication, as the job does)."""
    return df.where(F.col(price) > 0)


def survivors(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, by_month: bool = False) -> DataFrame:
    """Raw rows -> one filled raw row per purchase key (price not yet filtered)."""
    return deduplicate(
        fill_defaults(drop_missing(raw.select(*RAW_COLUMNS), rules), rules),
        rules.keys,
        rules.survivor_order,
        by_month,
    )


def counted_survivors(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """``survivors`` with ``copies``, the rows of each key, and one row for all that are not ``usable``.

    All four stage counts are sums over this table, so they need no scan of their own.
    """
    usable = has_required(rules)
    filled = fill_defaults(raw.select(*RAW_COLUMNS), rules)
    survivor = F.max(F.when(usable, F.struct(*rules.survivor_order))).alias("_s")
    grouped = filled.groupBy(usable.alias("usable"), *[F.when(usable, F.col(k)).alias(k) for k in rules.keys])
    return grouped.agg(survivor, F.count(F.lit(1)).alias("copies")).select(*rules.keys, "_s.*", "usable", "copies")


def count_stages(counted: DataFrame, price: str = "price") -> dict[str, int]:
    """The rows at each of ``STAGES``, from a stored table with the columns of ``counted_survivors``."""
    kept = F.col("usable")
    found = counted.agg(
        F.sum("copies"), F.sum(F.when(kept, F.col("copies"))), F.count_if(kept), F.count_if(kept & (F.col(price) > 0))
    ).first()
    return {stage: int(n or 0) for stage, n in zip(STAGES, found)}


def survivor_prices(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Keys and surviving price only: ``max(price)`` per key among usable rows.

    The survivor's price is the key's greatest price whatever the tie-breaks,
    so reports that need no brand or category get the same rows from this
    narrower hash aggregate (five columns read, no sort).
    """
    usable = drop_missing(raw.select(*rules.keys, rules.price), rules)
    return usable.repartition(*rules.keys).groupBy(*rules.keys).agg(F.max(rules.price).alias(rules.price))


NARROW_COLUMNS = tuple(c for c in CLEAN_COLUMNS if c not in ("brand", "category", "category_level1"))


def clean_transactions(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, labels: bool = True, by_month: bool = False) -> DataFrame:
    """Raw order lines -> clean rows with the columns of ``CLEAN_COLUMNS``.

    ``labels=False`` returns the same rows without brand and category columns
    (``NARROW_COLUMNS``), computed from the surviving prices alone.  ``by_month`` is for
    rows with labels that will be written by month; see ``deduplicate``.
    """
    if not labels:
        narrow = derive_columns(survivor_prices(raw, rules), labels=False)
        return keep_positive_price(narrow).select(*NARROW_COLUMNS)
    return keep_positive_price(derive_columns(survivors(raw, rules, by_month))).select(*CLEAN_COLUMNS)


def stage_counts(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Row counts at the four cleaning stages, as one row, in one scan.

    Rows are grouped by (usable, key) keeping the greatest price, which is the
    survivor's price; unusable rows all share one group, which the map-side
    partial aggregate collapses before the shuffle.
    """
    usable = has_required(rules)
    grouped = raw.groupBy(
        usable.alias("_ok"), *[F.when(usable, F.col(k)).alias(k) for k in rules.keys]
    ).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.when(usable, F.col(rules.price))).alias("_price"),
    )
    return grouped.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("raw"),
        F.coalesce(F.sum(F.when(F.col("_ok"), F.col("_rows"))), F.lit(0)).cast("long").alias("after_missing"),
        F.count_if(F.col("_ok")).cast("long").alias("after_dedup"),
        F.count_if(F.col("_ok") & (F.col("_price") > 0)).cast("long").alias("clean"),
    )


STAGES = ("raw", "after_missing", "after_dedup", "clean")


def stage_funnel(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Four rows (stage, rows): raw, after_missing, after_dedup, clean."""
    counts = stage_counts(raw, rules)
    pairs = ", ".join(f"'{s}', {s}" for s in STAGES)
    return counts.select(F.expr(f"stack({len(STAGES)}, {pairs}) as (stage, rows)"))

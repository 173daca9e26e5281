"""A month-partitioned table holding the surviving raw row of every purchase key.

Merging new raw rows keeps, per key, the greatest (price, brand, category
path, category id) -- the same rule as batch deduplication -- so the table
after any sequence of merges equals deduplicating the union of everything
merged, whatever the order or batching.  The price filter is applied when the
clean view is read, so a stored non-positive survivor can still be beaten by a
later positive row.

``merge_raw`` updates in place.  It touches only the (month, key bucket) partitions its
rows fall in: it reads them, combines them with the new rows, stages the result under
the batch id and then swaps those partitions with a dynamic partition overwrite.  A
replayed batch reuses its staged result, so replays change nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import event_month, parse_event_time
from tillroll.operators import cleaning
from tillroll.schema import CLEAN_COLUMNS, DEFAULT_RULES, RAW_COLUMNS, RAW_SCHEMA
from tillroll.session import list_names, path_exists, remove_own_folder, touch

PARTITIONS = ("year_month", "key_bucket")

# Key buckets per month.  A batch rewrites only the (month, bucket) folders
# its keys fall in: more buckets help small, frequent batches touch less, but
# a large batch of random keys touches every bucket of its months anyway.
DEFAULT_BUCKETS = 4
KEYED_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields)
    + [T.StructField("year_month", T.StringType()), T.StructField("key_bucket", T.IntegerType())]
)


def with_partitions(survivors: DataFrame, buckets: int) -> DataFrame:
    """Add the month of the raw time text and a hash bucket of the key."""
    key_hash = F.xxhash64(*[F.col(k) for k in DEFAULT_RULES.keys])
    return survivors.select(
        *RAW_COLUMNS,
        event_month(parse_event_time("event_time")).alias("year_month"),
        F.pmod(key_hash, F.lit(buckets)).cast("int").alias("key_bucket"),
    )


def _partition_filter(touched: list) -> F.Column:
    months = sorted({r["year_month"] for r in touched if r["year_month"] is not None})
    has_null = any(r["year_month"] is None for r in touched)
    buckets = sorted({r["key_bucket"] for r in touched})
    month_ok = F.col("year_month").isin(months) if months else F.lit(False)
    if has_null:
        month_ok = month_ok | F.col("year_month").isNull()
    return month_ok & F.col("key_bucket").isin(buckets)


def table_buckets(spark: SparkSession, table: str, default: int) -> int:
    """The bucket count the table was created with (``default`` for a new table).

    The layout is fixed at creation: merging with another count would put one
    key into two buckets.
    """
    names = list_names(spark, f"{table}/_buckets=*")
    return int(names[0].split("=", 1)[1]) if names else default


def read_keyed(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(KEYED_SCHEMA).parquet(table)


def merge_raw(spark: SparkSession, raw: DataFrame, table: str, work: str, batch_id: str, buckets: int = DEFAULT_BUCKETS) -> list:
    """Merge raw order lines into the keyed table; returns the touched months.

    Idempotent per ``batch_id``: a batch whose staged result exists is not
    recomputed, only swapped in again.
    """
    staged = f"{work}/staging/batch={batch_id}"
    buckets = table_buckets(spark, table, buckets)
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        incoming = with_partitions(cleaning.survivors(raw, by_month=True), buckets)
        if not path_exists(spark, table):
            # A new table has no earlier rows to lose if the write is cut
            # short, and a rerun rebuilds it from the same rows: write it
            # directly, without staging.
            _swap_in(incoming, table)
            touch(spark, f"{table}/_buckets={buckets}")
            return _months(read_keyed(spark, table))
        # The batch's survivors are used twice (touched partitions, merge):
        # keep them for the batch rather than parse and deduplicate twice.
        incoming = incoming.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = incoming.select(*PARTITIONS).distinct().collect()
            if not touched:
                return []
            stored = read_keyed(spark, table).where(_partition_filter(touched))
            merged = cleaning.deduplicate(stored.unionByName(incoming).drop(*PARTITIONS), by_month=True)
            with_partitions(merged, buckets).write.mode("overwrite").parquet(staged)
        finally:
            incoming.unpersist()
    result = spark.read.schema(KEYED_SCHEMA).parquet(staged)
    months = _months(result)
    _swap_in(result, table)
    if not list_names(spark, f"{table}/_buckets=*"):
        touch(spark, f"{table}/_buckets={buckets}")
    remove_own_folder(spark, staged)
    return months


def _months(df: DataFrame) -> list:
    return [r["year_month"] for r in df.select("year_month").distinct().collect()]


def _swap_in(rows: DataFrame, table: str) -> None:
    """Replace the (month, bucket) partitions present in ``rows``; keep the others.

    The rows were deduplicated by month, so each partition lies in few tasks and no shuffle is needed.
    """
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(table)
    )


def clean_view(spark: SparkSession, table: str) -> DataFrame:
    """Clean rows of the keyed table."""
    derived = cleaning.derive_columns(read_keyed(spark, table).select(*RAW_COLUMNS))
    return cleaning.keep_positive_price(derived).select(*CLEAN_COLUMNS)

"""Streaming jobs over broker records, and batch reports over the same records.

Each job keeps its checkpoint and tables under one folder; running it again
resumes from the checkpoint.  Results are read back from the written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import event_month, parse_event_time, utc_date
from tillroll.operators import cleaning
from tillroll.operators.ranking import top_k
from tillroll.schema import DEFAULT_RULES
from tillroll.session import stream_folder
from tillroll.sources.broker import RECORD_COLUMNS, parse_records, records_to_raw
from tillroll.sources.tables import table_path
from tillroll.streaming import keyed
from tillroll.streaming.clean_table import CleanTable
from tillroll.streaming.sinks import overwrite_table, read_written, replace_partitions, replace_rows
from tillroll.streaming.source import RECORD_SCHEMA, record_stream, run_until_caught_up, table_glob

STREAM_TABLE = "order_stream"


utc_day = utc_date


# ---------------------------------------------------------------- archive

def archive_records(spark: SparkSession, source: str, target: str, checkpoint: str) -> None:
    """Land every record unchanged, partitioned by UTC ingest day, exactly once."""
    stream = record_stream(spark, source).withColumn("ingest_date", utc_day(F.col("ingest_time")))
    writer = stream.writeStream.format("parquet").option("path", target).partitionBy("ingest_date")
    run_until_caught_up(writer, checkpoint)


def stream_raw_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every broker record in a Parquet archive partitioned by ingest day."""
    state = stream_folder(spark, "stream_raw_archive", table_path(folder, STREAM_TABLE))
    archive_records(spark, table_glob(folder, STREAM_TABLE), f"{state}/archive", f"{state}/checkpoint")
    schema = T.StructType([*RECORD_SCHEMA.fields, T.StructField("ingest_date", T.DateType())])
    return read_written(spark, f"{state}/archive", schema)


# ------------------------------------------------------------- quarantine

def quarantine_records(spark: SparkSession, source: str, target: str, checkpoint: str) -> None:
    """Write records whose value is null or not one JSON object, with the reason."""
    bad = (
        parse_records(record_stream(spark, source))
        .where(F.col("bad_reason").isNotNull())
        .select(*RECORD_COLUMNS, F.col("bad_reason").alias("reason"))
    )
    run_until_caught_up(bad.writeStream.format("parquet").option("path", target), checkpoint)


def stream_bad_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Bad broker records with their coordinates, each exactly once."""
    state = stream_folder(spark, "stream_bad_record_quarantine", table_path(folder, STREAM_TABLE))
    quarantine_records(spark, table_glob(folder, STREAM_TABLE), f"{state}/quarantine", f"{state}/checkpoint")
    return read_written(spark, f"{state}/quarantine", T.StructType([*RECORD_SCHEMA.fields, T.StructField("reason", T.StringType())]))


# -------------------------------------------------------------- progress

def partition_progress(spark: SparkSession, source: str, target: str, checkpoint: str) -> None:
    """Records, first and last offset and last ingest time per topic partition."""
    progress = record_stream(spark, source).groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.max("ingest_time").alias("last_ingest"),
    )
    writer = progress.writeStream.outputMode("complete").foreachBatch(
        lambda batch, _id: overwrite_table(batch, target)
    )
    run_until_caught_up(writer, checkpoint)


def stream_partition_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker partition: records consumed and the offset range seen."""
    state = stream_folder(spark, "stream_partition_progress", table_path(folder, STREAM_TABLE))
    partition_progress(spark, table_glob(folder, STREAM_TABLE), f"{state}/progress", f"{state}/checkpoint")
    schema = "topic string, kafka_partition int, records long, first_offset long, last_offset long, last_ingest timestamp"
    return read_written(spark, f"{state}/progress", schema)


# ---------------------------------------------------------- hourly ingest

def hourly_ingest_counts(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Per (topic, ingest hour, key): records and bad records, one table partition per batch.

    A replayed batch replaces its own partition, so nothing is counted twice, and no
    record is dropped however late its partition is delivered.  Readers add up the
    batches.
    """
    def add_batch(batch: DataFrame, batch_id: int) -> None:
        per_key = (
            parse_records(batch)
            .groupBy("topic", F.window("ingest_time", "1 hour").alias("w"), "record_key")
            .agg(
                F.count(F.lit(1)).alias("records"),
                F.count_if(F.col("bad_reason").isNotNull()).alias("bad"),
            )
            .select(
                "topic",
                F.col("w.start").alias("window_start"),
                "record_key",
                "records",
                "bad",
                F.lit(batch_id).alias("batch"),
            )
        )
        replace_partitions(per_key, table, "batch")

    writer = record_stream(spark, source, files_per_batch).writeStream.foreachBatch(add_batch)
    run_until_caught_up(writer, checkpoint)


def stream_hourly_ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and UTC hour of ingest: records, bad records and distinct keys."""
    state = stream_folder(spark, "stream_hourly_ingest_counts", table_path(folder, STREAM_TABLE))
    table = f"{state}/per_key"
    hourly_ingest_counts(spark, table_glob(folder, STREAM_TABLE), table, f"{state}/checkpoint")
    schema = "topic string, window_start timestamp, record_key string, records long, bad long, batch int"
    return hourly_totals(read_written(spark, table, schema))


def hourly_totals(per_key: DataFrame) -> DataFrame:
    """Records, bad records and distinct keys per topic and hour; a key may be in several batches."""
    return (
        per_key.groupBy("topic", "window_start", "record_key")
        .agg(F.sum("records").alias("records"), F.sum("bad").alias("bad"))
        .groupBy("topic", "window_start")
        .agg(
            F.sum("records").cast("long").alias("records"),
            F.sum("bad").cast("long").alias("bad"),
            F.count("record_key").cast("long").alias("keys"),
        )
    )


# ------------------------------------------------------ clean ingest + aggregates

def ingest_clean(spark: SparkSession, source: str, state: str, files_per_batch: int | None = None) -> CleanTable:
    """Parse records, keep good ones, clean them and add them to the table of clean rows under ``state``."""
    table = CleanTable(spark, f"{state}/table")
    writer = record_stream(spark, source, files_per_batch).writeStream.foreachBatch(
        lambda batch, batch_id: table.add(records_to_raw(batch), batch_id)
    )
    run_until_caught_up(writer, f"{state}/checkpoint")
    return table


def clean_stream(spark: SparkSession, folder: str) -> CleanTable:
    """The table of clean rows that all reports on the stream share, brought up to date."""
    state = stream_folder(spark, "clean_stream", table_path(folder, STREAM_TABLE))
    return ingest_clean(spark, table_glob(folder, STREAM_TABLE), state)


def stream_clean_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows of all good broker records, stored in a month-partitioned table."""
    return clean_stream(spark, folder).rows()


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and lines per event day of the streamed clean rows, late rows included."""
    return clean_stream(spark, folder).totals("day").where("date is not null").select("date", "revenue", "lines")


def monthly_totals(table: CleanTable) -> DataFrame:
    """Revenue, lines and buyers per month; a buyer is one row per month in the stored totals."""
    return table.totals("buyer").where("year_month is not null").groupBy("year_month").agg(
        F.sum("revenue").alias("total_amount"), F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("buyers")
    )


def stream_monthly_revenue_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, lines and buyers per month of the streamed clean rows, from totals that every batch updates."""
    return monthly_totals(clean_stream(spark, folder))


def stream_running_top_brands(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top k brands over the streamed clean rows, from totals that every batch updates."""
    return top_k(clean_stream(spark, folder).totals("brand"), "brand", k, measure=F.sum("lines").cast("long"))


def clean_table_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the small files of the streamed clean table; per month its rows, revenue, and files before and after."""
    table = clean_stream(spark, folder)
    before = table.files().withColumnRenamed("files", "files_before")
    table.compact()
    after = table.files().select(F.col("year_month").alias("month"), F.col("files").alias("files_after"))
    rows = table.rows().groupBy(F.col("year_month").alias("stored_month")).agg(F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("total_amount"))
    same = lambda other: F.col("year_month").eqNullSafe(F.col(other))
    return before.join(after, same("month")).join(rows, same("stored_month")).select(
        "year_month", "rows", "total_amount", "files_before", "files_after"
    )


def merge_into_clean(spark: SparkSession, source: str, state: str, files_per_batch: int | None = None) -> None:
    """Merge good records into the keyed table under ``state`` in place."""
    writer = record_stream(spark, source, files_per_batch).writeStream.foreachBatch(
        lambda batch, batch_id: keyed.merge_raw(spark, records_to_raw(batch), f"{state}/table", f"{state}/work", str(batch_id))
    )
    run_until_caught_up(writer, f"{state}/checkpoint")


def merge_stream_into_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean table from purchase_lines with the streamed lines merged in by purchase key."""
    from tillroll.plans.cleaning import raw_lines

    from tillroll.session import path_exists, touch

    state = stream_folder(
        spark, "merge_stream_into_clean", table_path(folder, STREAM_TABLE), table_path(folder, "purchase_lines")
    )
    seeded = f"{state}/table/_seeded"
    if not path_exists(spark, seeded):
        # The seed is a one-time bootstrap; a seed cut short is redone whole
        # (merging is idempotent), and the marker is written only after it.
        keyed.merge_raw(spark, raw_lines(spark, folder), f"{state}/table", f"{state}/work", "initial")
        touch(spark, seeded)
    merge_into_clean(spark, table_glob(folder, STREAM_TABLE), state)
    return keyed.clean_view(spark, f"{state}/table")


# -------------------------------------------------- watermarked daily revenue

def watermarked_daily_revenue(
    spark: SparkSession, source: str, state: str, allowance: str = "2 days"
) -> None:
    """Daily revenue that closes each day ``allowance`` after the latest event seen.

    Records whose event time falls behind the watermark are dropped by Spark,
    and so is state for closed days; redelivered messages are dropped within
    the same allowance.  Rows are cleaned one by one (no cross-record
    deduplication beyond redeliveries).
    """
    parsed = parse_records(record_stream(spark, source)).where(F.col("bad_reason").isNull())
    timed = parsed.withColumn("_t", parse_event_time("event_time")).where(F.col("_t").isNotNull())
    timed = timed.withWatermark("_t", allowance).dropDuplicatesWithinWatermark(["record_key", "record_value"])
    usable = cleaning.fill_defaults(cleaning.drop_missing(timed)).where(F.col("price") > 0)
    daily = usable.groupBy(F.window("_t", "1 day").alias("w")).agg(
        F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    rows = daily.select(
        utc_day(F.col("w.start")).alias("date"),
        "revenue",
        "lines",
        F.date_format(utc_day(F.col("w.start")), "yyyy-MM").alias("year_month"),
    )
    writer = rows.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: replace_rows(
            spark, batch, f"{state}/daily", ["date"], "year_month", f"{state}/work", str(batch_id)
        )
    )
    run_until_caught_up(writer, f"{state}/checkpoint")


def stream_daily_revenue_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue over broker records, closing days after a two-day allowance."""
    state = stream_folder(spark, "stream_daily_revenue_watermarked", table_path(folder, STREAM_TABLE))
    watermarked_daily_revenue(spark, table_glob(folder, STREAM_TABLE), state)
    stored = read_written(spark, f"{state}/daily", "date date, revenue double, lines long, year_month string")
    return stored.select("date", "revenue", "lines")


# ----------------------------------------------------------- batch reports

def stream_records(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{STREAM_TABLE}.parquet").select(*RECORD_COLUMNS)


def redeliveries(records: DataFrame) -> DataFrame:
    """Records repeating an earlier message (same key and value), with the original.

    The original per message is one grouped minimum; records are joined back
    on the message with null-safe keys (adaptive execution splits a message
    repeated very many times).
    """
    first = records.groupBy("record_key", "record_value").agg(
        F.min(F.struct("ingest_time", "kafka_partition", "kafka_offset", "topic")).alias("_o")
    )
    joined = records.join(
        first,
        records["record_key"].eqNullSafe(first["record_key"])
        & records["record_value"].eqNullSafe(first["record_value"]),
    )
    is_original = (F.col("kafka_partition") == F.col("_o.kafka_partition")) & (
        F.col("kafka_offset") == F.col("_o.kafka_offset")
    ) & F.col("topic").eqNullSafe(F.col("_o.topic"))
    delay = (F.unix_micros(F.col("ingest_time")) - F.unix_micros(F.col("_o.ingest_time"))) / F.lit(1e6)
    return joined.where(~is_original).select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        F.col("_o.kafka_partition").alias("original_partition"),
        F.col("_o.kafka_offset").alias("original_offset"),
        delay.cast("double").alias("delay_seconds"),
    )


def stream_redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Broker records that repeat an earlier message, with the original and the delay."""
    return redeliveries(stream_records(spark, folder))


LATENESS_BUCKETS = (
    ("negative", 0),
    ("under_1m", 60),
    ("under_1h", 3600),
    ("under_1d", 86400),
    ("under_7d", 604800),
)


def lateness(records: DataFrame) -> DataFrame:
    """Good records with a parseable event time, counted by arrival delay bucket."""
    parsed = records_to_raw_with_ingest(records)
    seconds = (F.unix_micros(F.col("ingest_time")) - F.unix_micros(F.col("_t"))) / F.lit(1e6)
    bucket = F.lit("later")
    for name, limit in reversed(LATENESS_BUCKETS):
        bucket = F.when(F.col("_s") < limit, F.lit(name)).otherwise(bucket)
    return (
        parsed.withColumn("_s", seconds.cast("double"))
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("records"), F.max("_s").alias("max_seconds"))
    )


def records_to_raw_with_ingest(records: DataFrame) -> DataFrame:
    good = parse_records(records).where(F.col("bad_reason").isNull())
    return good.withColumn("_t", parse_event_time("event_time")).where(F.col("_t").isNotNull())


def stream_lateness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of good records by the delay between event time and broker ingest."""
    return lateness(stream_records(spark, folder))


def reaggregation_cost(records: DataFrame, batch_length: str = "1 hour") -> DataFrame:
    """Per batch of ingest time: its records, the months they touch, and those months' stored rows.

    A month stores each purchase key once, from the batch that first delivers it.
    The stored rows are what a refresh of the touched months' aggregates reads again.
    """
    usable = cleaning.drop_missing(records_to_raw_with_ingest(records))
    keys = list(DEFAULT_RULES.keys)
    per_key = (
        usable.groupBy(*keys, event_month(F.col("_t")).alias("year_month"), F.window("ingest_time", batch_length)["start"].alias("batch_start"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    new = F.col("batch_start") == F.min("batch_start").over(Window.partitionBy(*keys))
    per_month = (
        per_key.withColumn("new", new.cast("long"))
        .groupBy("year_month", "batch_start")
        .agg(F.sum("records").alias("records"), F.sum("new").alias("new"))
    )
    stored = F.sum("new").over(Window.partitionBy("year_month").orderBy("batch_start"))
    return (
        per_month.withColumn("stored", stored)
        .groupBy("batch_start")
        .agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("months"), F.sum("stored").alias("reread_rows"))
    )


def stream_month_reaggregation_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows that each hour's records make month aggregates read again."""
    return reaggregation_cost(stream_records(spark, folder))


# --------------------------------------------------------- saved features

def stream_apply_saved_features(spark: SparkSession, folder: str) -> DataFrame:
    """Featurise the streamed clean rows with the model fitted on purchase_lines (no refit)."""
    from pyspark.ml.functions import vector_to_array

    from tillroll.plans.features import saved_model

    model = saved_model(spark, folder)
    rows = model.transform(stream_clean_ingest(spark, folder))
    return rows.select(
        "user_id", "order_id", "product_id", "event_time", "brand", "brand_idx", "category", "category_idx",
        vector_to_array("features_vector").alias("features_scaled"),
    )


# ------------------------------------------------------------------- SQL
# The same results stated over the ``order_stream`` table in plain SQL: a
# record is good when its value is one JSON object; text fields keep JSON
# strings only; price takes a JSON number or a quoted number.

def _text(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN json_extract_string(j, '$.{field}') END AS {field}"


_GOOD = """
SELECT *, CAST(record_value AS JSON) AS j FROM order_stream
WHERE record_value IS NOT NULL AND json_valid(record_value)
  AND json_type(CAST(record_value AS JSON)) = 'OBJECT'
"""

PARSED_RECORDS_SQL = f"""
SELECT {_text('event_time')}, {_text('order_id')}, {_text('product_id')}, {_text('category_id')},
       {_text('category_code')}, {_text('brand')},
       CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
                 THEN CAST(json_extract(j, '$.price') AS DOUBLE)
            WHEN json_type(j, '$.price') = 'VARCHAR'
                 THEN TRY_CAST(json_extract_string(j, '$.price') AS DOUBLE) END AS price,
       {_text('user_id')}, ingest_time
FROM ({_GOOD})
"""


def _stream_sql():
    from tillroll.plans.cleaning import clean_rows_sql

    parsed = f"({PARSED_RECORDS_SQL})"
    clean = clean_rows_sql(parsed)
    return parsed, clean


_PARSED, _STREAM_CLEAN = _stream_sql()

STREAM_CLEAN_INGEST_SQL = _STREAM_CLEAN

STREAM_BAD_RECORD_QUARANTINE_SQL = """
SELECT topic, kafka_partition, kafka_offset, ingest_time, record_key, record_value,
       CASE WHEN record_value IS NULL THEN 'null_value' ELSE 'unparseable' END AS reason
FROM order_stream
WHERE record_value IS NULL OR NOT json_valid(record_value)
   OR json_type(CAST(record_value AS JSON)) <> 'OBJECT'
"""

STREAM_RAW_ARCHIVE_SQL = """
SELECT topic, kafka_partition, kafka_offset, ingest_time, record_key, record_value,
       CAST(ingest_time AS DATE) AS ingest_date
FROM order_stream
"""

STREAM_PARTITION_PROGRESS_SQL = """
SELECT topic, kafka_partition, count(*) AS records, min(kafka_offset) AS first_offset,
       max(kafka_offset) AS last_offset, max(ingest_time) AS last_ingest
FROM order_stream GROUP BY topic, kafka_partition
"""

STREAM_HOURLY_INGEST_COUNTS_SQL = f"""
SELECT topic, date_trunc('hour', ingest_time) AS window_start, count(*) AS records,
       count_if(CASE WHEN record_value IS NULL OR NOT json_valid(record_value) THEN TRUE
                     ELSE json_type(CAST(record_value AS JSON)) <> 'OBJECT' END) AS bad,
       count(DISTINCT record_key) AS keys
FROM order_stream GROUP BY 1, 2
"""

# The number of files depends on how the table was filled.
COMPACTED_MONTHS_SQL = f"""
SELECT year_month, count(*) AS rows, sum(total_amount) AS total_amount FROM ({_STREAM_CLEAN}) GROUP BY year_month
"""

STREAM_DAILY_REVENUE_SQL = f"""
SELECT date, sum(total_amount) AS revenue, count(*) AS lines
FROM ({_STREAM_CLEAN}) WHERE date IS NOT NULL GROUP BY date
"""

STREAM_MONTHLY_REVENUE_SINK_SQL = f"""
SELECT year_month, sum(total_amount) AS total_amount, count(*) AS lines, count(DISTINCT user_id) AS buyers
FROM ({_STREAM_CLEAN}) WHERE year_month IS NOT NULL GROUP BY year_month
"""

STREAM_RUNNING_TOP_BRANDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, brand) AS INTEGER) AS rank, brand, count
FROM (SELECT brand, count(*) AS count FROM ({_STREAM_CLEAN}) GROUP BY brand
      ORDER BY count DESC, brand LIMIT 10)
"""


def _merge_sql():
    from tillroll.plans.cleaning import clean_rows_sql

    both = f"""(SELECT event_time, order_id, product_id, category_id, category_code, brand, price, user_id
      FROM purchase_lines
      UNION ALL
      SELECT event_time, order_id, product_id, category_id, category_code, brand, price, user_id
      FROM {_PARSED})"""
    return clean_rows_sql(both)


MERGE_STREAM_INTO_CLEAN_SQL = _merge_sql()

STREAM_REDELIVERY_REPORT_SQL = """
WITH r AS (
  SELECT *, first_value(kafka_partition) OVER w AS original_partition,
         first_value(kafka_offset) OVER w AS original_offset,
         first_value(ingest_time) OVER w AS original_time
  FROM order_stream
  WINDOW w AS (PARTITION BY record_key, record_value ORDER BY ingest_time, kafka_partition, kafka_offset))
SELECT topic, kafka_partition, kafka_offset, original_partition, original_offset,
       (epoch_us(ingest_time) - epoch_us(original_time)) / 1e6 AS delay_seconds
FROM r WHERE NOT (kafka_partition = original_partition AND kafka_offset = original_offset)
"""

STREAM_LATENESS_REPORT_SQL = f"""
WITH p AS (
  SELECT (epoch_us(ingest_time) - epoch_us(try_strptime(nullif(regexp_extract(event_time,
      '^ *([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}})', 1), ''),
      '%Y-%m-%d %H:%M:%S'))) / 1e6 AS s
  FROM {_PARSED})
SELECT CASE WHEN s < 0 THEN 'negative' WHEN s < 60 THEN 'under_1m' WHEN s < 3600 THEN 'under_1h'
            WHEN s < 86400 THEN 'under_1d' WHEN s < 604800 THEN 'under_7d' ELSE 'later' END AS bucket,
       count(*) AS records, max(s) AS max_seconds
FROM p WHERE s IS NOT NULL GROUP BY 1
"""


STREAM_MONTH_REAGGREGATION_COST_SQL = f"""
WITH p AS (
  SELECT date_trunc('hour', ingest_time) AS batch_start, event_time, order_id, product_id, user_id,
         strftime(try_strptime(nullif(regexp_extract(event_time,
      '^ *([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}})', 1), ''),
      '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS year_month
  FROM {_PARSED} WHERE user_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
touched AS (SELECT batch_start, year_month, count(*) AS records FROM p WHERE year_month IS NOT NULL GROUP BY ALL),
stored AS (SELECT event_time, order_id, product_id, user_id, year_month, min(batch_start) AS since FROM p GROUP BY ALL)
SELECT batch_start, CAST(any_value(n) AS BIGINT) AS records, count(DISTINCT year_month) AS months, count(*) AS reread_rows
FROM (SELECT *, (SELECT sum(records) FROM touched o WHERE o.batch_start = t.batch_start) AS n FROM touched t) t
JOIN stored s USING (year_month) WHERE s.since <= t.batch_start
GROUP BY batch_start
"""


def _apply_saved_sql():
    from tillroll.plans.features import apply_saved_sql
    from tillroll.plans.cleaning import CLEAN_ROWS_SQL

    return apply_saved_sql(CLEAN_ROWS_SQL, _STREAM_CLEAN)


APPLY_SAVED_FEATURES_SQL = _apply_saved_sql()

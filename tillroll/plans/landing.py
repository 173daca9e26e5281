"""Jobs over landed CSV files (``feed_lines``): scan, quarantine, the batch job, reloads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, features
from tillroll.plans.cleaning import clean_rows, clean_rows_sql
from tillroll.plans.features import featurize_sql
from tillroll.schema import CLEAN_COLUMNS, DEFAULT_RULES
from tillroll.session import materialize, remove_own_folder, run_folder
from tillroll.sources.csv_lines import csv_line_faults, lines_to_raw
from tillroll.sources.dataset import partition_sizes, read_dataset, write_partitioned
from tillroll.sources.staging import stage_table
from tillroll.sources.tables import read_table

log = logging.getLogger(__name__)

FEED_TABLE = "feed_lines"


def landed_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines read from every landed CSV file under the fixed schema."""
    return lines_to_raw(read_table(spark, folder, FEED_TABLE))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV files read under the fixed eight-column raw schema, by position."""
    return landed_raw(spark, folder)


def csv_bad_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines that do not fit the raw schema, with a reason, as a quarantine table.

    The bad lines are written to the job's quarantine folder and read back.
    """
    target = f"{run_folder(spark, 'csv_quarantine')}/bad_lines"
    csv_line_faults(read_table(spark, folder, FEED_TABLE)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("file_name", "line_no", "line", "reason")


def preprocess(spark: SparkSession, raw: DataFrame, target: str) -> dict[str, int]:
    """The batch job: clean, fit, featurise and write month-partitioned Parquet.

    One scan cleans the raw rows and stages the survivors with the number of rows each
    stands for, which gives exact stage counts.  The label indexes and scaler are
    fitted on the staged rows; the featurised rows replace the whole ``target``.
    Returns the four stage counts.
    """
    stage = run_folder(spark, "preprocess")
    counted = stage_table(cleaning.derive_columns(cleaning.counted_survivors(raw), keep=("usable", "copies")), f"{stage}/survivors")
    funnel = cleaning.count_stages(counted)
    log.info("stage funnel: %s", funnel)

    staged = cleaning.keep_positive_price(counted.where("usable")).select(*CLEAN_COLUMNS)
    model = features.fit_features(staged)
    features.save_model(model, f"{target}_model")
    write_partitioned(features.as_vector(features.featurize(model, staged)), target, replace="all")
    remove_own_folder(spark, stage)
    return funnel


def preprocess_job(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: landed CSV -> clean -> features -> month-partitioned Parquet, read back.

    The four stage counts are stored beside the dataset as ``dataset_stage_counts``.
    """
    target = f"{run_folder(spark, 'preprocess_job')}/dataset"
    raw = landed_raw(spark, folder)
    funnel = preprocess(spark, raw, target)
    spark.createDataFrame([tuple(funnel.values())], ", ".join(f"{s} long" for s in funnel)).write.parquet(f"{target}_stage_counts")
    stored = read_dataset(spark, target)
    return stored.withColumn("features_scaled", _vector_to_array("features_scaled"))


def reconcile_files(lines: DataFrame) -> DataFrame:
    """Per landed file what became of its rows: raw_rows = missing + duplicates + not_positive + clean_rows.

    Files are cleaned together.  Where equal rows of a key tie, the one from the least
    (file_name, line_no) survives; the others count as duplicates in their own files.
    Files without any row have zeros.
    """
    keys, prefer = DEFAULT_RULES.keys, DEFAULT_RULES.survivor_order
    usable = cleaning.has_required()
    rows = cleaning.fill_defaults(lines_to_raw(lines, keep=("file_name", "line_no"))).withColumn("usable", usable)
    # One row per file and version of a key; all rows of a file that lack something are one.
    versions = materialize(
        rows.groupBy("file_name", "usable", *[F.when(F.col("usable"), F.col(c)).alias(c) for c in (*keys, *prefer)])
        .agg(F.count(F.lit(1)).alias("rows"), F.min("line_no").alias("line_no"))
    )
    # Dealt by key once, for both steps: the first place of each version, then the best version.
    placed = versions.where("usable").repartition(*keys).groupBy(*keys, *prefer).agg(F.min(F.struct("file_name", "line_no")).alias("place"))
    survivors = placed.groupBy(*keys).agg(F.max_by("place", F.struct(*prefer))["file_name"].alias("file_name"), F.max("price").alias("price"))
    kept = survivors.groupBy("file_name").agg(F.count(F.lit(1)).alias("survivors"), F.count_if(F.col("price") > 0).alias("clean_rows"))
    seen = versions.groupBy("file_name").agg(F.sum("rows").alias("raw_rows"), F.sum(F.when(~F.col("usable"), F.col("rows"))).alias("missing"))
    counts = ["raw_rows", "missing", "survivors", "clean_rows"]
    joined = lines.select("file_name").distinct().join(seen, "file_name", "left").join(kept, "file_name", "left").na.fill(0, counts)
    return joined.select(
        "file_name", "raw_rows", "missing", F.expr("raw_rows - missing - survivors").alias("duplicates"),
        F.expr("survivors - clean_rows").alias("not_positive"), "clean_rows",
    )


def landed_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts for every row of every landed CSV file after cleaning."""
    return reconcile_files(read_table(spark, folder, FEED_TABLE))


def _vector_to_array(column: str):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(column)


def reload_months(new_clean: DataFrame, table: str) -> None:
    """Replace only the months present in ``new_clean`` in the month-partitioned ``table``."""
    write_partitioned(new_clean, table, replace="partitions")


def incremental_month_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Existing clean table from purchase_lines; reload the months of the CSV delivery."""
    table = f"{run_folder(spark, 'incremental_month_reload')}/clean"
    write_partitioned(clean_rows(spark, folder), table, replace="all")
    new = cleaning.clean_transactions(landed_raw(spark, folder))
    reload_months(new, table)
    return read_dataset(spark, table, CLEAN_COLUMNS)


def write_featurized(spark: SparkSession, folder: str) -> str:
    """Write the featurised clean rows of ``folder`` partitioned by month; returns the target."""
    from tillroll.plans.features import fit_on_clean

    clean, model = fit_on_clean(spark, folder)
    target = f"{run_folder(spark, 'parquet_partitioned_write')}/dataset"
    write_partitioned(features.as_vector(features.featurize(model, clean)), target, replace="all", dealt=True)
    return target


def read_back(spark: SparkSession, target: str) -> DataFrame:
    """Row count and restored column order of a written month-partitioned dataset."""
    stored = read_dataset(spark, target)
    return stored.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(",".join(stored.columns)).alias("columns")
    )


def parquet_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write featurised rows partitioned by month (replacing the target); rows per partition."""
    return partition_sizes(read_dataset(spark, write_featurized(spark, folder)))


def parquet_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Write the featurised dataset, read it back: row count and restored column order."""
    return read_back(spark, write_featurized(spark, folder))


# Fields of one CSV line: quoted fields keep their text (outer quotes dropped
# unless doubled quotes occur inside), empty fields are null.
_FIELDS = """
list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
  lambda f: CASE WHEN f = '' OR f = '""' THEN NULL
            WHEN f LIKE '"%"' AND NOT contains(f[2:-2], '"') THEN f[2:-2]
            ELSE f END)
"""

CSV_SCAN_SQL = f"""
SELECT fs[1] AS event_time, fs[2] AS order_id, fs[3] AS product_id, fs[4] AS category_id,
       fs[5] AS category_code, fs[6] AS brand, TRY_CAST(trim(fs[7]) AS DOUBLE) AS price, fs[8] AS user_id
FROM (SELECT {_FIELDS} AS fs FROM feed_lines WHERE line_no > 1 AND trim(line, ' \t\r\n') <> '')
"""

CSV_BAD_RECORD_QUARANTINE_SQL = f"""
SELECT file_name, line_no, line,
  CASE WHEN len(fs) <> 8 THEN 'field_count'
       WHEN fs[7] IS NOT NULL AND TRY_CAST(trim(fs[7]) AS DOUBLE) IS NULL THEN 'bad_price'
       WHEN fs[1] IS NULL AND fs[2] IS NULL AND fs[3] IS NULL AND fs[4] IS NULL AND fs[5] IS NULL
            AND fs[6] IS NULL AND fs[7] IS NULL AND fs[8] IS NULL THEN 'empty' END AS reason
FROM (SELECT file_name, line_no, line, {_FIELDS} AS fs FROM feed_lines
      WHERE line_no > 1 AND trim(line, ' \t\r\n') <> '')
WHERE reason IS NOT NULL
"""

LANDED_FILE_RECONCILIATION_SQL = f"""
WITH r AS (
  SELECT file_name, line_no, fs[1] AS event_time, fs[2] AS order_id, fs[3] AS product_id, coalesce(fs[4], '0') AS category_id,
         coalesce(fs[5], 'unknown') AS category_code, coalesce(fs[6], 'unknown') AS brand,
         TRY_CAST(trim(fs[7]) AS DOUBLE) AS price, fs[8] AS user_id
  FROM (SELECT *, {_FIELDS} AS fs FROM feed_lines WHERE line_no > 1 AND trim(line, ' \t\r\n') <> '')),
u AS (SELECT *, coalesce(NOT isnan(price), FALSE) AND user_id IS NOT NULL AS usable FROM r),
d AS (SELECT *, row_number() OVER (PARTITION BY usable, event_time, order_id, product_id, user_id
        ORDER BY price DESC, brand DESC, category_code DESC, category_id DESC, file_name, line_no) AS place FROM u)
SELECT f.file_name, count(d.line_no) AS raw_rows, count_if(NOT usable) AS missing, count_if(usable AND place > 1) AS duplicates,
       count_if(usable AND place = 1 AND NOT price > 0) AS not_positive, count_if(usable AND place = 1 AND price > 0) AS clean_rows
FROM (SELECT DISTINCT file_name FROM feed_lines) f LEFT JOIN d ON d.file_name = f.file_name GROUP BY f.file_name
"""

PREPROCESS_JOB_SQL = featurize_sql(clean_rows_sql(f"({CSV_SCAN_SQL})"))

INCREMENTAL_MONTH_RELOAD_SQL = f"""
WITH old AS ({clean_rows_sql()}), new AS ({clean_rows_sql(f"({CSV_SCAN_SQL})")})
SELECT * FROM new
UNION ALL
SELECT * FROM old
WHERE NOT EXISTS (SELECT 1 FROM new WHERE new.year_month IS NOT DISTINCT FROM old.year_month)
"""

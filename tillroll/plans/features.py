"""Feature jobs: fit label indexes and scaling on clean rows, apply and report them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import features
from tillroll.plans.cleaning import CLEAN_ROWS_SQL, clean_rows
from tillroll.session import path_exists, snapshot_folder, touch
from tillroll.sources.staging import stage_table
from tillroll.sources.tables import table_path


def fitted_state_folder(spark: SparkSession, folder: str) -> str:
    """Where the model fitted on ``folder``'s clean rows is kept."""
    return snapshot_folder(spark, "features", table_path(folder, "purchase_lines"))


def fit_on_clean(spark: SparkSession, folder: str) -> tuple[DataFrame, features.FeatureModel]:
    """The clean rows and the model fitted on them, stored once per state of the input."""
    state = fitted_state_folder(spark, folder)
    if not path_exists(spark, f"{state}/_fitted"):
        model = features.fit_features(stage_table(clean_rows(spark, folder, by_month=True), f"{state}/clean"))
        features.save_model(model, f"{state}/model")
        # The marker comes last, so a fit cut short is done again.
        touch(spark, f"{state}/_fitted")
    return spark.read.parquet(f"{state}/clean"), features.load_model(spark, f"{state}/model")


def saved_model(spark: SparkSession, folder: str) -> features.FeatureModel:
    """The saved model for ``folder``; fitted and saved first if none exists yet."""
    return fit_on_clean(spark, folder)[1]


def featurize_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with label indexes and the scaled five-slot feature array."""
    clean, model = fit_on_clean(spark, folder)
    return features.featurize(model, clean)


def index_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted brand and category dictionaries with label counts, as the saved model applies them."""
    return saved_model(spark, folder).labels.select("column", "label", "idx", "count")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Unscaled five-slot feature arrays per clean row."""
    clean, model = fit_on_clean(spark, folder)
    return features.assembled(model, clean)


def scaler_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample standard deviation of each feature slot.

    Saved as a table beside the fitted model and its label dictionaries.
    """
    _, model = fit_on_clean(spark, folder)
    target = f"{fitted_state_folder(spark, folder)}/scaler"
    if not path_exists(spark, f"{target}/_SUCCESS"):
        features.scaler_statistics(model, spark).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("slot", "name", "mean", "std")


def _labels_sql(clean: str) -> str:
    return f"""
WITH c AS ({clean}),
d AS (SELECT 'brand' AS "column", brand AS label, count(*) AS count FROM c GROUP BY brand
      UNION ALL SELECT 'category', category, count(*) FROM c GROUP BY category)
SELECT "column", label,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, label) - 1 AS BIGINT) AS idx,
       CAST(count AS BIGINT) AS count
FROM d
"""


INDEX_LABELS_SQL = _labels_sql(CLEAN_ROWS_SQL)


def _indexed_sql(clean: str) -> str:
    return f"""
WITH c AS ({clean}), l AS ({_labels_sql(clean)})
SELECT c.*,
  CAST(coalesce(b.idx, (SELECT count(*) FROM l WHERE "column" = 'brand')) AS DOUBLE) AS brand_idx,
  CAST(coalesce(k.idx, (SELECT count(*) FROM l WHERE "column" = 'category')) AS DOUBLE) AS category_idx
FROM c
LEFT JOIN l b ON b."column" = 'brand' AND b.label = c.brand
LEFT JOIN l k ON k."column" = 'category' AND k.label = c.category
"""


ASSEMBLE_FEATURES_SQL = f"""
SELECT user_id, order_id, product_id, event_time,
       [price, total_amount, CAST(quantity AS DOUBLE), brand_idx, category_idx] AS features_raw
FROM ({_indexed_sql(CLEAN_ROWS_SQL)})
"""


def _stats_sql(clean: str) -> str:
    return f"""
SELECT avg(price) AS m0, coalesce(stddev_samp(price), 0) AS s0,
       avg(total_amount) AS m1, coalesce(stddev_samp(total_amount), 0) AS s1,
       avg(quantity) AS m2, coalesce(stddev_samp(quantity), 0) AS s2,
       avg(brand_idx) AS m3, coalesce(stddev_samp(brand_idx), 0) AS s3,
       avg(category_idx) AS m4, coalesce(stddev_samp(category_idx), 0) AS s4
FROM ({_indexed_sql(clean)})
"""


SCALER_STATISTICS_SQL = f"""
SELECT CAST(slot AS INTEGER) AS slot, name, mean, std FROM ({_stats_sql(CLEAN_ROWS_SQL)}) s,
LATERAL (VALUES (0, 'price', s.m0, s.s0), (1, 'total_amount', s.m1, s.s1), (2, 'quantity', s.m2, s.s2),
                (3, 'brand_idx', s.m3, s.s3), (4, 'category_idx', s.m4, s.s4)) AS t(slot, name, mean, std)
"""


def _scaled(x: str, i: int) -> str:
    return f"CASE WHEN s.s{i} = 0 THEN 0.0 ELSE ({x} - s.m{i}) / s.s{i} END"


def featurize_sql(clean: str) -> str:
    """SQL for featurised rows over the clean rows ``clean``."""
    return f"""
SELECT user_id, order_id, product_id, event_time, date, year_month, brand, brand_idx, category,
       category_level1, category_idx, price, quantity, total_amount,
       [{_scaled('price', 0)}, {_scaled('total_amount', 1)}, {_scaled('quantity', 2)},
        {_scaled('brand_idx', 3)}, {_scaled('category_idx', 4)}] AS features_scaled
FROM ({_indexed_sql(clean)}) f, ({_stats_sql(clean)}) s
"""


FEATURIZE_TRANSACTIONS_SQL = featurize_sql(CLEAN_ROWS_SQL)


def apply_saved_sql(fit_clean: str, new_clean: str) -> str:
    """SQL for rows of ``new_clean`` featurised with state fitted on ``fit_clean``."""
    return f"""
WITH l AS ({_labels_sql(fit_clean)}), s AS ({_stats_sql(fit_clean)}),
f AS (
  SELECT c.*,
    CAST(coalesce(b.idx, (SELECT count(*) FROM l WHERE "column" = 'brand')) AS DOUBLE) AS brand_idx,
    CAST(coalesce(k.idx, (SELECT count(*) FROM l WHERE "column" = 'category')) AS DOUBLE) AS category_idx
  FROM ({new_clean}) c
  LEFT JOIN l b ON b."column" = 'brand' AND b.label = c.brand
  LEFT JOIN l k ON k."column" = 'category' AND k.label = c.category)
SELECT user_id, order_id, product_id, event_time, brand, brand_idx, category, category_idx,
       [{_scaled('price', 0)}, {_scaled('total_amount', 1)}, {_scaled('quantity', 2)},
        {_scaled('brand_idx', 3)}, {_scaled('category_idx', 4)}] AS features_scaled
FROM f, s
"""

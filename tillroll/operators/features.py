"""Feature transforms: label indexes, the five-slot vector and standard scaling.

The fitted state is a ``FeatureModel``:

1. a table of the labels of brand and full category, ranked by descending frequency
   with ties by code point; unseen and null labels get the dictionary size,
2. MLlib's ``VectorAssembler``, packing price, total_amount, quantity, brand_idx and
   category_idx (null -> NaN), and ``StandardScaler``, centring each slot and dividing by
   its sample standard deviation (0.0 for a constant slot or a single row).

Labels are counted, ranked, stored and looked up in Spark, so dictionaries may be of any
size; only five means and deviations reach the driver.  The model is saved so later runs
(for example over streamed rows) apply it without refitting.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ranking import positions
from tillroll.schema import FEATURE_SLOTS, OUTPUT_COLUMNS
from tillroll.session import run_folder
from tillroll.sources.staging import stage_table

LABEL_INPUTS = ("brand", "category")
LABEL_OUTPUTS = ("brand_idx", "category_idx")


class FeatureInputError(ValueError):
    """The rows cannot be used to fit the scaler (empty, or a non-finite value)."""


def fit_labels(clean: DataFrame) -> DataFrame:
    """(column, label, idx, count) of every brand and category, the most frequent first from 0."""
    pairs = ", ".join(f"'{c}', {c}" for c in LABEL_INPUTS)
    counts = (
        clean.select(F.expr(f"stack({len(LABEL_INPUTS)}, {pairs}) as (column, label)"))
        .where("label is not null").groupBy("column", "label").agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = positions(counts, F.col("column"), F.col("count").desc(), F.col("label"))
    first = ranked.groupBy("column").agg(F.min("position").alias("first"))
    labels = ranked.join(F.broadcast(first), "column").select("column", "label", (F.col("position") - F.col("first")).alias("idx"), "count")
    return stage_table(labels, f"{run_folder(clean.sparkSession, 'labels')}/labels")


class FeatureModel:
    """Fitted label dictionaries and scaling; ``transform`` adds both indexes and the feature vectors."""

    def __init__(self, labels: DataFrame, scaling: PipelineModel | None = None):
        self.labels, self.scaling = labels, scaling

    @cached_property
    def sizes(self) -> dict[str, int]:
        return {r["column"]: r["count"] for r in self.labels.groupBy("column").count().collect()}

    def indexed(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``brand_idx`` and ``category_idx``.  Spark broadcasts a dictionary if its file is small."""
        for column, output in zip(LABEL_INPUTS, LABEL_OUTPUTS):
            known = self.labels.where(F.col("column") == column).select(F.col("label").alias("_label"), F.col("idx").cast("double").alias(output))
            rows = rows.join(known, F.col(column) == F.col("_label"), "left").drop("_label")
            rows = rows.withColumn(output, F.coalesce(output, F.lit(float(self.sizes.get(column, 0)))))
        return rows

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.scaling.transform(self.indexed(rows))


def check_fit_input(clean: DataFrame) -> None:
    """Raise ``FeatureInputError`` for empty input or a non-finite numeric slot value."""
    numeric = [c for c in FEATURE_SLOTS if c in clean.columns]
    bad = F.lit(False)
    for c in numeric:
        x = F.col(c).cast("double")
        bad = bad | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    row = clean.agg(F.count(F.lit(1)).alias("n"), F.count_if(bad).alias("bad")).first()
    if row["n"] == 0:
        raise FeatureInputError("cannot fit features on empty input")
    if row["bad"]:
        raise FeatureInputError(f"{row['bad']} rows hold a non-finite price or amount; scaling would be NaN")


def fit_features(clean: DataFrame) -> FeatureModel:
    """Fit label indexes and the scaler on clean rows (after checking them)."""
    check_fit_input(clean)
    model = FeatureModel(fit_labels(clean))
    scaling = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURE_SLOTS), outputCol="features_raw", handleInvalid="keep"),
            StandardScaler(inputCol="features_raw", outputCol="features_vector", withMean=True, withStd=True),
        ]
    )
    model.scaling = scaling.fit(model.indexed(clean))
    return model


def featurize(model: FeatureModel, clean: DataFrame, as_array: bool = True) -> DataFrame:
    """Clean rows -> the 15 output columns; ``features_scaled`` as array or vector."""
    out = model.transform(clean)
    scaled = vector_to_array("features_vector") if as_array else F.col("features_vector")
    return out.withColumn("features_scaled", scaled).select(*OUTPUT_COLUMNS)


def assembled(model: FeatureModel, clean: DataFrame) -> DataFrame:
    """Unscaled five-slot arrays per row, with the row's identifiers and time."""
    out = model.transform(clean)
    return out.select(
        "user_id", "order_id", "product_id", "event_time", vector_to_array("features_raw").alias("features_raw")
    )


def scaler_statistics(model: FeatureModel, spark: SparkSession) -> DataFrame:
    """(slot, name, mean, std) of the fitted scaler: five rows."""
    scaler = model.scaling.stages[1]
    rows = [
        (i, name, float(scaler.mean[i]), float(scaler.std[i]))
        for i, name in enumerate(FEATURE_SLOTS)
    ]
    return spark.createDataFrame(rows, "slot int, name string, mean double, std double")


def as_vector(df: DataFrame, column: str = "features_scaled") -> DataFrame:
    """Store an array-of-doubles feature column as an ML vector."""
    return df.withColumn(column, array_to_vector(column))


def save_model(model: FeatureModel, path: str) -> None:
    model.labels.write.mode("overwrite").parquet(f"{path}/labels")
    model.scaling.write().overwrite().save(f"{path}/scaling")


def load_model(spark: SparkSession, path: str) -> FeatureModel:
    return FeatureModel(spark.read.parquet(f"{path}/labels"), PipelineModel.load(f"{path}/scaling"))

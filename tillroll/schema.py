"""Schemas, keys and defaults of the order-line data model."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The eight raw columns, in the order a landed CSV file binds them.
RAW_COLUMNS = (
    "event_time",
    "order_id",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name == "price" else T.StringType(), True)
        for name in RAW_COLUMNS
    ]
)

RAW_SCHEMA_DDL = ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields
)

# A purchase is identified by the raw time text, order, product and buyer.
DEDUP_KEYS = ("event_time", "order_id", "product_id", "user_id")

# Among rows sharing a key the greatest of these (in order) survives.
SURVIVOR_ORDER = ("price", "brand", "category_code", "category_id")

# Columns of a clean order line, in output order.
CLEAN_COLUMNS = (
    "user_id",
    "order_id",
    "product_id",
    "event_time",
    "date",
    "year_month",
    "brand",
    "category",
    "category_level1",
    "price",
    "quantity",
    "total_amount",
)

# The five slots of the feature vector, in order.
FEATURE_SLOTS = ("price", "total_amount", "quantity", "brand_idx", "category_idx")

# Columns of the featurised, stored dataset, in output order.
OUTPUT_COLUMNS = (
    "user_id",
    "order_id",
    "product_id",
    "event_time",
    "date",
    "year_month",
    "brand",
    "brand_idx",
    "category",
    "category_level1",
    "category_idx",
    "price",
    "quantity",
    "total_amount",
    "features_scaled",
)


@dataclass(frozen=True)
class CleaningRules:
    """Parameters of the cleaning chain; the defaults describe order lines."""

    required: tuple[str, ...] = ("price", "user_id")
    fill: dict[str, str] = field(
        default_factory=lambda: {
            "brand": "unknown",
            "category_code": "unknown",
            "category_id": "0",
        }
    )
    keys: tuple[str, ...] = DEDUP_KEYS
    survivor_order: tuple[str, ...] = SURVIVOR_ORDER
    price: str = "price"


DEFAULT_RULES = CleaningRules()

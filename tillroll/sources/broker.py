"""Broker records (topic, partition, offset, ingest time, key, JSON value).

A record's value must be one complete JSON object.  It is parsed once into a
VARIANT, and each of the eight raw fields is read with its JSON type checked:
text fields keep only JSON strings, price accepts a JSON number or a quoted
number.  Missing, null or wrongly typed fields are null; extra fields are
ignored.  All of it is built-in SQL, so it runs in the JVM per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schema import RAW_COLUMNS
from tillroll.sources.csv_lines import number

RECORD_COLUMNS = (
    "topic",
    "kafka_partition",
    "kafka_offset",
    "ingest_time",
    "record_key",
    "record_value",
)

# Reasons a record is set aside.
BAD_REASON = ("null_value", "unparseable")


_JSON_SPACE = " \t\r\n"
_NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _framed(value: Column) -> Column:
    """The value parsed as the first element of an array that ends with a mark.

    The parser stops at the end of the first complete value, so text after an object
    would go unseen; inside the array it displaces the mark.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"end"]')))


def _is_object(value: Column, framed: str) -> Column:
    """True when the text is one complete JSON object."""
    trimmed = F.btrim(value, F.lit(_JSON_SPACE))
    ends = F.expr(f"try_variant_get({framed}, '$[1]', 'string') = 'end'")
    return F.coalesce(trimmed.startswith("{") & trimmed.endswith("}") & ends, F.lit(False))


def parse_records(records: DataFrame) -> DataFrame:
    """Add ``bad_reason`` (null for a good record) and the eight parsed fields.

    The value is parsed once; each field's JSON type is computed once in its
    own projection step and then used to keep only well-typed values.
    """
    value = F.col("record_value")
    reason = F.when(value.isNull(), F.lit("null_value")).when(~_is_object(value, "_v"), F.lit("unparseable"))
    # Exploding an array of one keeps the parse a step of its own; otherwise a filter on the fields, moved
    # below them, would parse the value again for each field it names.
    base = records.select("*", F.explode(F.array(_framed(value))).alias("_v")).withColumn("bad_reason", reason)
    kinds = base.select(
        "*",
        *[
            F.expr(f"schema_of_variant(try_variant_get(_v, '$[0].{c}', 'variant'))").alias(f"_k_{c}")
            for c in RAW_COLUMNS
        ],
    )

    def field(c: str) -> Column:
        kind = F.col(f"_k_{c}")
        as_text = F.expr(f"try_variant_get(_v, '$[0].{c}', 'string')")
        if c != "price":
            return F.when(kind == "STRING", as_text)
        numeric = kind.startswith("DECIMAL") | kind.isin(*_NUMERIC_KINDS)
        return F.when(numeric, F.expr(f"try_variant_get(_v, '$[0].{c}', 'double')")).when(
            kind == "STRING", number(as_text)
        )

    keep = [c for c in records.columns] + ["bad_reason"]
    return kinds.select(*keep, *[field(c).alias(c) for c in RAW_COLUMNS])


def records_to_raw(records: DataFrame) -> DataFrame:
    """Good records -> raw order lines with the eight-column raw schema."""
    return parse_records(records).where(F.col("bad_reason").isNull()).select(*RAW_COLUMNS)

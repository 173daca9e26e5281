"""CSV files on a file system, read under the fixed raw schema.

Header names are ignored and fields bind by position; short rows get nulls,
extra fields are dropped, empty fields are null and a price that does not
spell a number is null.  Types are never
inferred, so a long identifier with a leading zero stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.csv_lines import fields, fields_to_raw


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw order lines from the CSV file(s) at ``path`` (a file, folder or pattern)."""
    # A separator that no text holds keeps each line whole, while Spark drops every file's header.
    lines = spark.read.option("header", True).option("enforceSchema", True).option("sep", "\x01").option("quote", "")
    lines = lines.schema("line string").csv(path).where(~F.col("line").rlike(r"^[\x00-\x20]*$"))
    return lines.select(fields(F.col("line")).alias("f")).select(*fields_to_raw(F.col("f")))

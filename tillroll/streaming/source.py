"""The broker-record stream source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("record_value", T.StringType()),
    ]
)


def table_glob(folder: str, name: str) -> str:
    """A path pattern matching exactly the table file ``name`` in ``folder``.

    File stream sources watch folders or patterns, not single files.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def record_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Broker records landed as Parquet under ``path`` (folder or pattern), as a stream."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_until_caught_up(writer, checkpoint: str):
    """Start a stream that processes everything available, then stops; wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query

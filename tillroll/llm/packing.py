"""Packing token ids into training sequences by power-of-two decomposition.

Each document is cut into pieces whose lengths are powers of two, longest first,
up to the longest sequence.  A piece is a sequence of its own, so no sequence
crosses documents and none needs padding; sequences of one length form a bucket
from which batches are drawn.  The work is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import documents
from tillroll.llm.tokens import encoder, vocabulary_path

MAX_TOKENS = 1024
END_ID = (0).to_bytes(4, "little")


def piece_lengths(n: int, longest: int = MAX_TOKENS) -> list[int]:
    """Powers of two that add up to ``n``, none above ``longest``, in falling order."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_dir: str | None = None,
    longest: int = MAX_TOKENS,
) -> DataFrame:
    """One row per sequence: id, start, length, doc_tokens, ids, sequence_id.

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers.  A null
    text counts as empty and, like every document, ends with id 0.  ``longest``
    is a power of two.  ``sequence_id`` is unique within the result.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    path = vocabulary_path(tokenizer_dir)
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                rows, starts, lengths, totals, ids = [], [], [], [], []
                for row, text in enumerate(batch.column("text").to_pylist()):
                    found = encode.packed(text or "") + END_ID
                    start, total = 0, len(found) // 4
                    for length in piece_lengths(total, longest):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        totals.append(total)
                        ids.append(found[4 * start : 4 * (start + length)])
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(rows, pa.int64())),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(totals, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["id", "start", "length", "doc_tokens", "ids"],
                )

    pieces = source.mapInArrow(cut, f"id {id_type}, start long, length long, doc_tokens long, ids binary")
    return pieces.select(
        F.col("id").alias(id_col), "start", "length", "doc_tokens", "ids",
        F.monotonically_increasing_id().alias("sequence_id"),
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed sequences with one folder per length, to draw equal-length batches from."""
    pieces.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its token ids."""
    return pack(documents(spark, folder)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", F.lit(0).cast("long").alias("offset"),
    )

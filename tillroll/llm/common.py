"""Helpers the corpus operators share."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import run_folder
from tillroll.sources.staging import stage_table
from tillroll.sources.tables import read_table

#: The white space that texts are compared without and words are split at.
SPACES = " \t\n\x0b\x0c\r"

#: Bits of a membership filter: at most 2**22 / 64 rows of one long each, about 1 MB.
FILTER_BITS = 22


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared state folder and read it back."""
    return stage_table(df, run_folder(df.sparkSession, job))


def whole_text(text: Column) -> Column:
    """The text with null as the empty text."""
    return F.coalesce(text, F.lit(""))


def by_size(batch: pa.RecordBatch, size: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in parts of up to about ``size`` bytes of text, or of one row where that is longer."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    # A row costs something even if its text is empty.
    ends = np.cumsum(np.asarray(lengths, dtype=np.int64) + 50)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def membership(keys: DataFrame, key: Column) -> DataFrame:
    """A filter of bounded size for the given long keys: one bit per key, 64 bits a row."""
    slot = key.bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    return (
        keys.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("filter_word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("filter_bits"))
    )


def with_membership(df: DataFrame, key: Column, words: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: false means the key is surely absent, true that it may be there.

    The filter never has more than ``2**FILTER_BITS / 64`` rows, so it is
    broadcast at any data size; with very many keys it lets more rows through,
    and the exact join behind it still decides.
    """
    slot = key.bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    probed = df.withColumn("filter_slot", slot).withColumn("filter_word", F.shiftright("filter_slot", 6))
    hit = F.coalesce(F.expr("bit_get(filter_bits, cast(filter_slot & 63 as int)) = 1"), F.lit(False))
    return (
        probed.join(F.broadcast(words), "filter_word", "left")
        .withColumn(flag, hit)
        .drop("filter_slot", "filter_word", "filter_bits")
    )


def row_key(id_column: Column, text: Column) -> Column:
    """Identifies a row by its id and text, so that repeated ids stay apart."""
    return F.struct(id_column.alias("id"), F.xxhash64(whole_text(text)).alias("text"))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def only_rows(docs: DataFrame, keys: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in ``keys`` (column ``row_key``), each once.

    Exact repeats of a row (same id, same text) leave one row.  One shuffle:
    the join and the removal of repeats use the same key.
    """
    name = unused_name(docs, "row_key")
    keyed = docs.withColumn(name, row_key(docs[id_col], docs[text_col]))
    found = keyed.join(keys.select(F.col("row_key").alias(name)), name, "left_semi")
    return found.dropDuplicates([name]).select(*[found[c] for c in docs.columns])


def numbered(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, no group in one task.

    ``rows`` should be a stored table, as it is read twice.  A group is cut into
    about sqrt(n) slices by a hash; each slice is numbered on its own and starts
    where the slices before it end.  Rows that are equal in every column share a
    slice, and any order among them gives the same result.
    """
    slices = max(1, math.isqrt(rows.count()))
    columns = rows.columns
    cut = rows.withColumn("slice", F.pmod(F.xxhash64(*columns), F.lit(slices)))
    before = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(group, "slice")
        .agg(F.count("*").alias("size"))
        .select(group, "slice", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    )
    within = F.row_number().over(Window.partitionBy(group, "slice").orderBy(*columns)) - 1
    return (
        cut.withColumn("within", within)
        .join(starts, [group, "slice"])
        .select(*columns, (F.col("first") + F.col("within")).alias(name))
    )

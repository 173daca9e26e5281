"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Texts are equal when they are identical after deleting all white space
(`[\\x20\\x09-\\x0D]`); null counts as empty.  A narrow first pass finds the rows
that share their length and then their first characters with another row; only
those take part in grouping by the SHA-256 of the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import (
    SPACES, documents, membership, only_rows, row_key, staged, whole_text, with_membership,
)

#: Characters of the white-space-free text that the second level compares.
PREFIX_CHARS = 256


def without_spaces(text: Column) -> Column:
    kept = whole_text(text)
    for space in SPACES:
        kept = F.replace(kept, F.lit(space), F.lit(""))
    return kept


def _outline(text: Column) -> Column:
    """What the first two levels compare: length and hash of the first characters."""
    return F.struct(
        F.octet_length(text).alias("size"),
        F.xxhash64(F.octet_length(text), F.substring(text, 1, PREFIX_CHARS)).alias("prefix"),
    )


def _shared_prefixes(docs: DataFrame, text_col: str) -> DataFrame:
    """Hashes of (length, prefix) that two rows or more have."""
    outlines = staged(
        docs.select(_outline(without_spaces(docs[text_col])).alias("o")).select("o.*")
        .groupBy("size", "prefix").agg(F.count("*").alias("rows")),
        "exact-outlines",
    )
    lengths = outlines.groupBy("size").agg(F.sum("rows").alias("sharing")).where("sharing > 1")
    return outlines.where("rows > 1").join(lengths, "size", "left_semi").select("prefix")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_all: bool = False
) -> DataFrame:
    """One row per row of ``docs``: id, row_key, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the most characters in its original text stays,
    then the one with the smallest id (null ids last, then any one of rows that
    repeat exactly).  ``text_sha256`` is the hash of the white-space-free text; it is
    null for rows that no other row resembles, unless ``hash_all`` asks for all.
    An empty table gives an empty result.
    """
    shared = _shared_prefixes(docs, text_col)
    rows = docs.select(
        docs[id_col].alias("id"),
        row_key(docs[id_col], docs[text_col]).alias("row_key"),
        F.char_length(whole_text(docs[text_col])).alias("n_chars"),
        without_spaces(docs[text_col]).alias("bare"),
    ).withColumn("prefix", _outline(F.col("bare"))["prefix"])
    rows = with_membership(rows, F.col("prefix"), membership(shared, F.col("prefix")), "resembles")
    digest = F.sha2(F.col("bare").cast("binary"), 256)
    hashed = staged(
        rows.select(
            "id", "row_key", "n_chars", "resembles", F.monotonically_increasing_id().alias("row"),
            digest.alias("text_sha256") if hash_all else F.when(F.col("resembles"), digest).alias("text_sha256"),
        ),
        "exact-hashes",
    )
    first = F.min(F.struct(-F.col("n_chars"), F.isnull("id"), F.col("id"), F.col("row")))
    groups = staged(
        hashed.where("resembles").groupBy("text_sha256")
        .agg(F.count("*").alias("group_size"), first.alias("first")).where("group_size > 1")
        .select("text_sha256", "group_size", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row")),
        "exact-groups",
    )
    alone = F.isnull("group_size")
    # Rows without a hash are alone; a key of their own spreads them over the join.
    key = F.coalesce("text_sha256", F.col("row").cast("string"))
    return (
        hashed.withColumn("key", key)
        .join(groups.withColumnRenamed("text_sha256", "key"), "key", "left")
        .select(
            F.col("id").alias(id_col),
            "row_key",
            F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept")
    return only_rows(docs, kept, id_col, text_col)


def exact_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: the copy that stays, its group's size and the text's hash."""
    return exact_duplicates(documents(spark, folder), hash_all=True).drop("row_key")

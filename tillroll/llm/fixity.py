"""Fixity audit of web archive files by Merkle trees.

Records are hashed, then ordered ranges of offsets, then ranges of ranges up to
one root per file.  Two replicas are compared from their roots; only children of
nodes that differ are looked at, down to the records at fault.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import staged

#: Bytes of a file whose records form a leaf range, and ranges that form the next one.
LEAF_BYTES = 1 << 16
FANOUT = 64
#: Levels above the records; together they span 2**40 bytes of a file.
LEVELS = 5


def warc_record(url: Column, body: Column) -> Column:
    """A WARC/1.1 response record (null url and body as empty)."""
    url, body = F.coalesce(url, F.lit("")), F.coalesce(body, F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), url,
        F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"),
    )


def archive(pages: DataFrame, id_col: str, url_col: str, body_col: str, per_file: int = 1000) -> DataFrame:
    """(file, offset, id, record): pages as records of archive files, about ``per_file`` consecutive ids in each.

    Pages with a null id go to files of their own kind, by a hash of their url.
    """
    rows = pages.select(pages[id_col].alias("id"), warc_record(pages[url_col], pages[body_col]).alias("record"))
    file = F.coalesce(
        F.concat(F.lit("pages-"), F.floor(F.col("id") / per_file).cast("string")),
        F.concat(F.lit("unnumbered-"), F.pmod(F.xxhash64("record"), F.lit(1000)).cast("string")),
    )
    before = Window.partitionBy("file").orderBy("id", "hash").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.select(file.alias("file"), "id", "record", F.xxhash64("record").alias("hash"))
        .withColumn("offset", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)))
        .select("file", "offset", "id", "record")
    )


def _record_hashes(records: DataFrame) -> DataFrame:
    """(file, offset, part, digest); ``part`` is the leaf range the record begins in."""
    content = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    return staged(
        records.select("file", "offset", F.floor(F.col("offset") / LEAF_BYTES).alias("part"), F.sha2(content, 256).alias("digest")),
        "fixity-records",
    )


def _tree(hashes: DataFrame) -> DataFrame:
    """(file, level, part, digest) of all ranges; each gathers at most FANOUT parts or LEAF_BYTES offsets."""
    def over(children: DataFrame, order: str, part: Column) -> DataFrame:
        ordered = F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), "digest")))
        text = F.array_join(F.transform(ordered, lambda c: F.concat_ws(":", c["at"].cast("string"), c["digest"])), ",")
        return children.groupBy("file", part.alias("part")).agg(F.sha2(text.cast("binary"), 256).alias("digest"))

    level = staged(over(hashes, "offset", F.col("part")), "fixity-ranges")
    tree = level.withColumn("level", F.lit(0))
    for k in range(1, LEVELS):
        level = over(level, "part", F.floor(F.col("part") / FANOUT))
        tree = tree.unionByName(level.withColumn("level", F.lit(k)))
    return staged(tree, "fixity-trees")


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that one side lacks."""
    pairs = left.select(*keys, F.col("digest").alias("left_digest")).join(
        right.select(*keys, F.col("digest").alias("right_digest")), keys, "full"
    )
    return pairs.where(~F.col("left_digest").eqNullSafe(F.col("right_digest")))


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """The records in which two replicas (file, offset, record) differ.

    Returns file, offset, fault (``changed``, or ``missing`` from the left or the
    right) and both digests.  Equal replicas and empty tables give no rows; a null
    record counts as empty.  Offsets within a file are unique and below 2**40.
    """
    hashes = [_record_hashes(side) for side in (left, right)]
    trees = [_tree(side) for side in hashes]
    suspects = None
    for k in reversed(range(LEVELS)):
        nodes = [t.where(F.col("level") == k) for t in trees]
        if suspects is not None:
            above = suspects.withColumnRenamed("part", "above")
            nodes = [
                n.withColumn("above", F.floor(F.col("part") / FANOUT)).join(above, ["file", "above"], "left_semi") for n in nodes
            ]
        suspects = staged(_differing(*nodes, ["file", "part"]).select("file", "part"), "fixity-suspects")
    records = [h.join(suspects, ["file", "part"], "left_semi") for h in hashes]
    fault = (
        F.when(F.isnull("left_digest"), "missing left").when(F.isnull("right_digest"), "missing right").otherwise("changed")
    )
    return _differing(*records, ["file", "offset"]).select("file", "offset", fault.alias("fault"), "left_digest", "right_digest")

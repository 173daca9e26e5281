"""Drawing documents that resemble a target text collection (importance resampling).

A document's features are its words and runs of two and three words, hashed into a fixed
number of buckets.  How much more often the target has a bucket than the corpus is its
gain; a document's weight is the sum of its gains, looked up in one array.  Adding Gumbel
noise to the weights and keeping the highest sums draws documents without replacement, each with
a chance in proportion to the exponential of its weight.

The highest sums are found without sorting the corpus: the scores are stored, and jobs
that only count rows above some numbers close in on the lowest score that is drawn, and
on the last id among those that share it.  Only the rows drawn are put in order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import by_size, documents, staged, whole_text
from tillroll.sources.tables import read_table

BUCKETS = 10_000
#: Longest run of words that is a feature.
RUN = 3
#: Words that a document needs to be drawn.
LEAST_WORDS = 20
#: Documents drawn, in percent.
SHARE = 5
SEED = 42
#: Bytes of text worked on at a time.
PORTION = 1_000_000
#: Numbers that one job counts rows above: 15 of them halve the range four times.
CUTS = 15
#: Drawn rows that one task puts in order, about.
TASK_ROWS = 1_000_000

#: Words up to so many bytes are hashed together, byte by byte; longer ones on their own.
_SHORT = 48
_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


class Words:
    """The words of some texts, and checksums of runs of them."""

    def __init__(self, texts: list[bytes]):
        self.data = b" ".join([*texts, b""]).lower()
        self.octets = np.frombuffer(self.data, dtype=np.uint8)
        edge = np.flatnonzero(np.diff(np.concatenate([[False], _WORD[self.octets], [False]]).astype(np.int8)))
        start, self.size = edge[::2], edge[1::2] - edge[::2]
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.text = np.searchsorted(ends, start, side="right")
        self.start = start
        # Longest words first, so that those with a byte at some place come before all others.
        short = np.minimum(self.size, _SHORT + 1).astype(np.uint8)
        self.order = np.argsort(_SHORT + 1 - short, kind="stable")
        self.longer = len(start) - np.cumsum(np.bincount(short, minlength=_SHORT + 2))

    def extend(self, crc: np.ndarray) -> np.ndarray:
        """For each word the CRC-32 of something and the word, from that of the something."""
        state, start = ~crc[self.order], self.start[self.order]
        single = self.longer[_SHORT]
        for k in range(_SHORT):
            n = self.longer[k]
            if n == single:
                break
            part = state[single:n]
            state[single:n] = _CRC[(part ^ self.octets[start[single:n] + k]) & 255] ^ part >> 8
        out = np.empty_like(crc)
        out[self.order] = ~state
        for i in self.order[:single]:
            out[i] = zlib.crc32(self.data[self.start[i] : self.start[i] + self.size[i]], int(crc[i]))
        return out

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """(text, bucket) of every run of one to RUN words."""
        crc = self.extend(np.zeros(len(self.start), dtype=np.uint32))
        texts, buckets = [self.text], [crc % BUCKETS]
        for words in range(1, RUN):
            # The run that ends one word earlier, a space, and this word.
            before = np.concatenate([crc[:1], crc[:-1]])
            crc = self.extend(~(_CRC[(~before ^ np.uint32(32)) & 255] ^ ~before >> np.uint32(8)))
            whole = np.flatnonzero(self.text[words:] == self.text[: len(self.text) - words]) + words
            texts.append(self.text[whole])
            buckets.append(crc[whole] % BUCKETS)
        return np.concatenate(texts), np.concatenate(buckets)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for part in by_size(batch, PORTION):
            yield part, Words([t.encode("utf-8", "surrogatepass") for t in part.column("text").to_pylist()])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of the ``text`` column fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for _, words in _portions(batches):
            total += np.bincount(words.features()[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total).astype(np.int32)), pa.array(total[total > 0])], names=["bucket", "n"])

    out = np.zeros(BUCKETS, dtype=np.int64)
    for row in texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm of how much more often the target has each bucket, one added to each count."""
    s, t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((y + 1) * s / ((x + 1) * t))) for x, y in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def _weighted(source: DataFrame, gain: np.ndarray) -> DataFrame:
    """(id, n_words, n_features, weight) of every row of ``source`` (id, text)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _portions(batches):
            text, bucket = words.features()
            n = part.num_rows
            # Sums of whole numbers below 2**53 are exact in doubles.
            columns = np.bincount(words.text, minlength=n), np.bincount(text, minlength=n), np.bincount(text, gain[bucket], n)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *[pa.array(c.astype(np.int64)) for c in columns]], names=["id", "n_words", "n_features", "weight"]
            )

    return source.mapInArrow(weigh, f"id {source.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def gumbel(id_column: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def cutoff(rows: DataFrame, number: Column, wanted: int) -> int:
    """The highest whole number that ``number`` reaches in at least ``wanted`` (one or more) of the rows.

    ``rows`` should be a stored table of at least ``wanted`` rows; each job only counts.
    """
    low, high = rows.agg(F.min(number), F.max(number)).first()
    while low < high:
        cuts = sorted({low + -(-(high - low) * k // (CUTS + 1)) for k in range(1, CUTS + 2)})
        counts = rows.agg(*[F.count_if(number >= F.lit(c)) for c in cuts]).first()
        reached = [c for c, n in zip(cuts, counts) if n >= wanted]
        low, high = max(reached, default=low), min([c - 1 for c in cuts if c not in reached], default=high)
    return low


def _in_order(drawn: DataFrame) -> DataFrame:
    """``drawn`` with ``rank``: 1 for the highest score, equal ones by ``tie``."""
    parts = 1 + drawn.count() // TASK_ROWS
    parts = max(parts, min(drawn.sparkSession.sparkContext.defaultParallelism, parts * 8))
    keys = [F.col("score").desc(), F.col("tie")]
    placed = staged(
        drawn.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), "resample-drawn"
    )
    # The upper bits of ``place`` number the range, the lower 33 the rows in it.
    placed = placed.withColumn("range", F.shiftright("place", 33)).withColumn("place", F.col("place").bitwiseAND(F.lit((1 << 33) - 1)))
    before = F.coalesce(F.sum("size").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = placed.groupBy("range").agg(F.count("*").alias("size")).select("range", before.alias("before"))
    return placed.join(F.broadcast(starts), "range").withColumn("rank", F.col("before") + F.col("place") + 1)


def resample(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
    share: int = SHARE, seed: int = SEED,
) -> DataFrame:
    """One row per row of ``docs``: id, n_features, weight, score, rank.

    ``rank`` numbers the rows that are drawn, ``share`` percent (rounded down) of those with
    LEAST_WORDS words or more, from the highest score; it is null for all others.  Equal scores
    go to the smaller id (a whole number; null comes last), and rows that repeat an id and its score
    share its places in any order.  A null text counts as empty: no feature, weight 0.  An empty
    target draws by how rare the corpus itself finds a document's words.
    """
    source = docs.select(docs[id_col].alias("id"), whole_text(docs[text_col]).alias("text"))
    gain = gains(bucket_counts(source.select("text")), bucket_counts(target.select(whole_text(target[target_text_col]).alias("text"))))
    scored = _weighted(source, gain).select(
        "id", "n_features", "weight", (F.col("weight") + gumbel(F.col("id"), seed)).alias("score"),
        F.coalesce(F.col("id").cast("long"), F.lit((1 << 63) - 1)).alias("tie"), (F.col("n_words") >= LEAST_WORDS).alias("long_enough"),
    )
    scored = staged(scored, "resample-scores")
    able = scored.where("long_enough")
    wanted = able.count() * share // 100
    drawn = F.lit(False)
    if wanted:
        score = cutoff(able, F.col("score"), wanted)
        tied = wanted - able.where(F.col("score") > score).count()
        last = -cutoff(able.where(F.col("score") == score), -F.col("tie"), tied)
        drawn = F.col("long_enough") & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("tie") <= last)))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    # Of rows that repeat the last id, some can be too many.
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")
    return scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")).unionAll(
        _in_order(scored.where(drawn)).select(*columns, rank)
    )


def resampling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight against the benchmark texts, and the place of the twentieth that is drawn."""
    return resample(documents(spark, folder), read_table(spark, folder, "benchmark"))

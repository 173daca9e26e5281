"""Exact top-k search by inner product over a bit-sliced index.

Vectors hold integers.  The index is a table of blocks of vectors; in a block each
component is cut to a few leading bits, and each of those bits is stored as a bitmap
over the block's vectors (a slice).  For a query the slices are added up with bitmap
arithmetic, a whole machine word of vectors at a time, to the slices of a coarse score.
Selecting from its most significant slice downward gives the block's best vectors.  How
far a coarse score can be off is known, so only vectors close to the last place have to
be compared exactly, and none is missed.

Queries are compared with the whole index in portions of bounded size.  Every task keeps
the best k of each query over all of its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import staged
from tillroll.session import run_folder
from tillroll.sources.tables import read_table

#: Leading bits of a component that have slices, and bits of a query's components that they are multiplied with.
SLICES, WEIGHT_BITS = 6, 6
#: Vectors in a block at most, and at least where there are several blocks.
BLOCK_ROWS, LEAST_ROWS = 1 << 15, 1 << 13
#: Bytes of queries that are sent to the executors at a time.
QUERY_BYTES = 16_000_000

_LONG_MAX = np.iinfo(np.int64).max


def add_up(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """The slices, lowest first, of the sum of bitmaps; those in ``columns[c]`` count 2**c for each bit."""
    total, c = [], 0
    while c < len(columns):
        column = columns[c]
        if len(column) > 1 and c + 1 == len(columns):
            columns.append([])
        while len(column) > 2:
            x, y, z = column.pop(), column.pop(), column.pop()
            either = x ^ y
            column.insert(0, either ^ z)
            columns[c + 1].append(x & y | either & z)
        if len(column) == 2:
            x, y = column
            column[:] = [x ^ y]
            columns[c + 1].append(x & y)
        total.append(column[0] if column else None)
        c += 1
    return total


def highest(slices: list[np.ndarray | None], among: np.ndarray, k: int) -> np.ndarray:
    """A bitmap of the k highest numbers with all that equal the last of them."""
    chosen, tied = np.zeros_like(among), among
    for one in reversed(slices):
        if one is None:
            continue
        more = tied & one
        count = int(np.bitwise_count(chosen | more).sum())
        if count >= k:
            tied = more
        else:
            chosen, tied = chosen | more, tied & ~one
    return chosen | tied


def at_least(slices: list[np.ndarray | None], among: np.ndarray, least: int) -> np.ndarray:
    """A bitmap of the numbers that are not below ``least``."""
    if least <= 0:
        return among
    if least >> len(slices):
        return np.zeros_like(among)
    above, equal = np.zeros_like(among), among
    for c in range(len(slices) - 1, -1, -1):
        one = slices[c]
        if least >> c & 1:
            equal = equal & one if one is not None else np.zeros_like(among)
        elif one is not None:
            above, equal = above | equal & one, equal & ~one
    return above | equal


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


class Block:
    """The bit-sliced index of some vectors (a row each) and their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        n, size = vectors.shape
        low = vectors.min(axis=0) if n else np.zeros(size, dtype=np.int64)
        above = vectors - low
        self.shift = max(0, int(above.max(initial=0)).bit_length() - SLICES)
        coarse = above >> self.shift
        words = -(-n // 64)
        bits = np.zeros((SLICES, size, words * 64), dtype=np.uint8)
        for j in range(SLICES):
            bits[j, :, :n] = (coarse >> j & 1).T
        self.slices = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
        self.all = np.packbits(np.arange(words * 64) < n, bitorder="little").view(np.uint64)
        # A coarse vector stands for the middle of what it covers.
        self.base = low + (1 << self.shift) / 2 - 0.5
        middle = self.base + (coarse << self.shift)
        self.rest = float(np.sqrt(((vectors - middle) ** 2).sum(axis=1).max(initial=0)))
        self.reach = float(np.sqrt((middle**2).sum(axis=1).max(initial=0)))

    def coarse_scores(self, query: np.ndarray) -> tuple[list[np.ndarray | None], float, float, float]:
        """(slices, unit, base, error): inner products are base + unit * slices, give or take error."""
        shift = max(0, int(np.abs(query).max(initial=0)).bit_length() - WEIGHT_BITS)
        weights = np.rint(query / (1 << shift)).astype(np.int64)
        columns: list[list[np.ndarray]] = [[] for _ in range(SLICES + WEIGHT_BITS + 1)]
        for i in np.flatnonzero(weights):
            weight = int(weights[i])
            for j in range(SLICES):
                # A number times -w is its complement times w, but for a constant.
                one = self.slices[j, i] if weight > 0 else ~self.slices[j, i]
                for b in range(abs(weight).bit_length()):
                    if abs(weight) >> b & 1:
                        columns[b + j].append(one)
        lowered = int(np.minimum(weights, 0).sum()) * ((1 << SLICES) - 1)
        unit = float(1 << shift + self.shift)
        base = float((weights * self.base).sum()) * (1 << shift) + unit * lowered
        error = np.linalg.norm(query) * self.rest + np.linalg.norm(query - weights * (1 << shift)) * self.reach
        return add_up(columns), unit, base, float(error) * (1 + 1e-9) + 1

    def best(self, query_id: int, query: np.ndarray, k: int, least: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the block's vectors that can be among the best k, and score ``least`` or more."""
        slices, unit, base, error = self.coarse_scores(query)
        # Vectors that look best show which score is needed at least; the query's own does not count.
        scores, ids = self._exact(highest(slices, self.all, k + 1), query_id, query)
        if len(scores) >= k:
            kth = int(np.partition(scores, len(scores) - k)[len(scores) - k])
            least = kth if least is None else max(least, kth)
        if least is None:
            return self._exact(self.all, query_id, query)
        scores, ids = self._exact(at_least(slices, self.all, int(np.ceil((least - error - base) / unit))), query_id, query)
        return scores[scores >= least], ids[scores >= least]

    def _exact(self, bitmap: np.ndarray, query_id: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = _rows(bitmap)
        rows = rows[self.ids[rows] != query_id]
        return self.vectors[rows] @ query, self.ids[rows]


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """(id, vector): the components times ``scale``, rounded down, of the vectors that can be compared.

    Rows without an id or a vector, and vectors with a null, NaN or infinite component, are left out.
    """
    whole = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return (
        vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"))
        .where("id is not null and vector is not null").where(whole)
        .select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
    )


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    numbers = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(numbers.flatten(), dtype=np.int64).reshape(len(column), size)


def _blocks(vectors: DataFrame) -> DataFrame:
    """(size, ids, numbers): up to BLOCK_ROWS vectors of ``size`` components in each row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.RecordBatch]] = {}

        def block(size: int) -> pa.RecordBatch:
            found = pa.Table.from_batches(held.pop(size))
            numbers = _matrix(found["vector"], size)
            if max(numbers.max(initial=0), ~numbers.min(initial=0)) > np.iinfo(np.int32).max:
                raise ValueError("vectors have components of more than 32 bits")
            return pa.RecordBatch.from_arrays(
                [pa.array([size]), pa.array([np.asarray(found["id"]).astype(np.int64).tobytes()], pa.binary()), pa.array([numbers.astype(np.int32).tobytes()], pa.binary())],
                names=["size", "ids", "numbers"],
            )

        for whole in batches:
            sizes = np.asarray(whole.column("vector").value_lengths())
            for size in np.unique(sizes).tolist():
                rest = whole.filter(pa.array(sizes == size))
                while rest.num_rows:
                    free = BLOCK_ROWS - sum(b.num_rows for b in held.get(size, []))
                    held.setdefault(size, []).append(rest.slice(0, free))
                    if rest.num_rows >= free:
                        yield block(size)
                    rest = rest.slice(free)
        for size in list(held):
            yield block(size)

    return vectors.mapInArrow(pack, "size long, ids binary, numbers binary")


def _search(index: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """(query_id, id, score): per task the best k of each query over all of the task's blocks."""
    sizes = np.asarray(queries["vector"].combine_chunks().value_lengths()) if len(queries) else np.empty(0, dtype=np.int64)
    by_size = {}
    for size in np.unique(sizes).tolist():
        part = queries.filter(pa.array(sizes == size))
        by_size[size] = np.asarray(part["id"]).astype(np.int64), _matrix(part["vector"], size)
    shared = index.sparkSession.sparkContext.broadcast(by_size)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                size, ids, numbers = (batch.column(c)[row].as_py() for c in range(3))
                if size not in shared.value:
                    continue
                ids, (query_ids, wanted) = np.frombuffer(ids, dtype=np.int64), shared.value[size]
                block = Block(ids, np.frombuffer(numbers, dtype=np.int32).reshape(len(ids), size).astype(np.int64))
                if size * int(np.abs(block.vectors).max(initial=0)) * int(np.abs(wanted).max(initial=0)) > _LONG_MAX:
                    raise ValueError("vectors are too large for scores of 64 bits")
                for query_id, query in zip(query_ids.tolist(), wanted):
                    old_scores, old_ids = best.get((size, query_id), (np.empty(0, dtype=np.int64),) * 2)
                    scores, found = block.best(query_id, query, k, int(old_scores[-1]) if len(old_scores) == k else None)
                    scores, found = np.concatenate([old_scores, scores]), np.concatenate([old_ids, found])
                    order = np.lexsort((found, -scores))[:k]
                    best[size, query_id] = scores[order], found[order]
        every = list(best.items())
        for at in range(0, len(every), 10_000):
            part = every[at : at + 10_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([q for (_, q), _ in part], [len(s) for _, (s, _) in part])),
                 pa.array(np.concatenate([i for _, (_, i) in part])), pa.array(np.concatenate([s for _, (s, _) in part]))],
                names=["query_id", "id", "score"],
            )

    return index.mapInArrow(search, "query_id long, id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, id, score): for each query the k vectors with the highest inner product.

    Both tables have ``id`` and ``vector`` (an array of longs), as ``quantised`` returns
    them.  Equal scores are ranked by the smaller id.  Vectors with the query's own id, or of
    another length, do not count; a query with fewer than k others gets them all.  Of queries
    that repeat an id, the one with the least vector counts.  Repeated rows of ``vectors`` count each.
    """
    spark = vectors.sparkSession
    vectors = staged(vectors, "search-vectors")
    n = vectors.count()
    blocks = max(-(-n // BLOCK_ROWS), min(spark.sparkContext.defaultParallelism, -(-n // LEAST_ROWS)), 1)
    index = staged(_blocks(vectors.repartition(blocks)), "search-index")
    wanted = staged(queries.groupBy("id").agg(F.min("vector").alias("vector")), "search-queries")
    total = wanted.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    portions = 1 + total * 8 // QUERY_BYTES
    results = run_folder(spark, "search-results")
    for portion in range(portions):
        part = wanted.where(F.pmod(F.xxhash64("id"), F.lit(portions)) == portion).toArrow()
        _search(index, part, k).write.parquet(f"{results}/portion={portion}")
    found = spark.read.schema("query_id long, id long, score long").parquet(results)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return found.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar embeddings of every hundredth one."""
    vectors = quantised(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return top_k(vectors, vectors.where("id % 100 = 0")).withColumnRenamed("id", "vec_id")

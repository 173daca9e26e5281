"""Finding benchmark items inside documents, edits included.

The CGK embedding walks a string under a shared random walk, so that two strings
a few edits apart give embeddings a small Hamming distance apart.  An item-sized
window of a document is compared with an item through repeated samples of
embedding positions: one sample that agrees throughout makes it a candidate, and
the exact edit distance decides.  Windows are laid where 12 bytes of the text
equal 12 bytes of an item, so every text is searched from end to end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import documents, row_key, unused_name
from tillroll.llm.language import HashArray
from tillroll.sources.tables import read_table

#: Bytes that a window and an item have in common where the window is laid.
ANCHOR = 12
#: Edits allowed for each byte of an item.
EDIT_SHARE = 0.1
#: Random walks, samples of each, and embedding positions in a sample.  A window whose embedding
#: differs in half of its positions is found with probability 1 - (1 - (1/2)**4)**64 > 0.98.
WALKS, SAMPLES, BITS = 4, 16, 4
#: Bytes of items that are sent to the executors at a time; more items take more passes.
BLOCK_BYTES = 16_000_000
#: Bytes of documents searched at a time, and bytes of windows embedded at a time (of one window at least).
PORTION, WINDOW_BYTES = 1_000_000, 500_000
#: Steps after which a random walk starts over, so that long items need no longer tables.
CYCLE = 4096

_PLAIN = bytes(range(256)).translate(
    bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")
)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def plain(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z in lower case and each white-space character as a space."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN)


def _anchors(data: bytes) -> np.ndarray:
    """A hash of the ANCHOR bytes from each position on."""
    n = len(data) - ANCHOR + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    octets = np.frombuffer(data, dtype=np.uint8)
    first = np.lib.stride_tricks.as_strided(octets[:8].view(np.uint64), (n,), (1,))
    rest = np.lib.stride_tricks.as_strided(octets[8:12].view(np.uint32), (n,), (1,))
    mixed = first * _A ^ rest.astype(np.uint64) * _B
    return (mixed ^ mixed >> np.uint64(29)) * _A


def similar_sizes(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Where in ``sizes`` the windows are that are embedded together, each padded to the longest of its group."""
    order = np.argsort(sizes, kind="stable")
    while len(order):
        cost = np.arange(1, len(order[:2000]) + 1) * (sizes[order[:2000]] + 1)
        n = max(1, int(np.searchsorted(cost, WINDOW_BYTES, side="right")))
        yield order[:n]
        order = order[n:]


def edit_search(item: bytes, text: bytes) -> tuple[int, int]:
    """The lowest edit distance of ``item`` to any part of ``text``, and where that part ends."""
    masks: dict[int, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    top, whole = 1 << len(item) - 1, (1 << len(item)) - 1
    up, down, distance = whole, 0, len(item)
    best, end = distance, 0
    for j, c in enumerate(text):
        match = masks.get(c, 0)
        zero = ((match & up) + up ^ up | match | down) & whole
        rise, fall = down | ~(zero | up) & whole, up & zero
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & whole, fall << 1 & whole
        up, down = fall | ~(zero | rise) & whole, rise & zero
        if distance < best:
            best, end = distance, j + 1
    return best, end


class Items:
    """Benchmark items prepared for the search."""

    def __init__(self, items: list[tuple[object, str]]):
        self.ids = [i for i, _ in items]
        self.texts = [plain(t) for _, t in items]
        self.sizes = np.array([len(t) for t in self.texts], dtype=np.int64)
        grams = [_anchors(t) for t in self.texts]
        every = np.concatenate([np.empty(0, dtype=np.uint64), *grams])
        order = np.argsort(every, kind="stable")
        unique, self.first, self.times = np.unique(every[order], return_index=True, return_counts=True)
        self.anchors = HashArray(unique)
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.offset = np.concatenate([np.empty(0, dtype=np.int64), *[np.arange(len(g)) for g in grams]])[order]
        self.marks = np.zeros(1 << 22, dtype=bool)
        self.marks[unique >> np.uint64(42)] = True
        draw = np.random.default_rng(11)
        self.steps = draw.integers(0, 2, (min(CYCLE, 2 * int(self.sizes.max(initial=1))), WALKS * 256), dtype=np.uint8)
        self.samples = draw.random((WALKS, SAMPLES * BITS))
        joined = np.frombuffer(b"".join(self.texts) + b"\0", dtype=np.uint8)
        starts = np.cumsum(self.sizes) - self.sizes
        self.embedded = np.zeros((WALKS, SAMPLES * BITS, len(starts)), dtype=np.uint8)
        for part in similar_sizes(self.sizes):
            s, n = starts[part], self.sizes[part]
            self.embedded[:, :, part] = self.embed(joined, s, s + n, n)

    def embed(self, text: np.ndarray, start: np.ndarray, end: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The sampled positions of each window's embedding, by walk; past its end a window has zeros."""
        n, width = len(start), int(sizes.max(initial=0)) + 1
        place = start[:, None] + np.arange(width)
        rows = np.where(place < end[:, None], text[np.minimum(place, len(text) - 1)], 0).astype(np.uint8).ravel()
        last = np.tile(np.arange(1, n + 1) * width - 1, WALKS)
        at = last - (width - 1)
        walk = np.repeat(np.arange(WALKS) * 256, n)
        letters = np.empty((2 * (width - 1), WALKS * n), dtype=np.uint8)
        for step in range(len(letters)):
            np.take(rows, at, out=letters[step])
            at += self.steps[step % CYCLE].take(letters[step] + walk)
            np.minimum(at, last, out=at)
        wanted = (self.samples[:, :, None] * (2 * sizes)).astype(np.int64)
        return letters.reshape(len(letters), WALKS, n)[wanted, np.arange(WALKS)[:, None, None], np.arange(n)]

    def windows(self, data: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, item and start of the windows where document and item share an anchor."""
        hashes = _anchors(data)
        at = np.flatnonzero(self.marks[hashes >> np.uint64(42)])
        place, found = self.anchors.find(hashes[at])
        at, place = at[found], place[found]
        doc = np.searchsorted(bounds, at, side="right") - 1
        times = self.times[place]
        entry = np.repeat(self.first[place] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        doc, item = np.repeat(doc, times), self.item[entry]
        start = np.repeat(at, times) - self.offset[entry]
        # One window for starts a few bytes apart: the walk absorbs the shift.
        key = np.stack([doc, item, start >> 2], axis=1)
        _, one = np.unique(key, axis=0, return_index=True) if len(key) else (None, np.empty(0, dtype=np.int64))
        return doc[one], item[one], np.maximum(start[one], bounds[doc[one]])

    def search(self, texts: list[bytes]) -> list[tuple[int, int, int, int]]:
        """(text, item, end in bytes, edits) of the best match of each item in each text."""
        data = b"\0".join(texts) + b"\0" * 16
        bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
        doc, item, start = self.windows(data, bounds)
        if not len(doc):
            return []
        octets, best = np.frombuffer(data, dtype=np.uint8), {}
        for part in similar_sizes(self.sizes[item]):
            sizes = self.sizes[item[part]]
            end = np.minimum(start[part] + sizes, bounds[doc[part] + 1] - 1)
            same = self.embed(octets, start[part], end, sizes) == self.embedded[:, :, item[part]]
            close = same.reshape(WALKS, SAMPLES, BITS, -1).all(axis=2).any(axis=(0, 1))
            for d, k, s in zip(doc[part][close], item[part][close], start[part][close]):
                allowed = int(EDIT_SHARE * self.sizes[k])
                if best.get((d, k), (allowed + 1,))[0] == 0:
                    continue
                low = max(bounds[d], s - allowed - 4)
                edits, end_at = edit_search(self.texts[k], data[low : min(bounds[d + 1] - 1, s + self.sizes[k] + allowed + 4)])
                if edits <= allowed and edits < best.get((d, k), (allowed + 1,))[0]:
                    best[d, k] = edits, int(low - bounds[d]) + end_at
        return [(int(d), int(k), end, edits) for (d, k), (edits, end) in best.items()]


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document and item found in it: id, item id, end_byte, edits, row_key.

    An item is found where part of the text is within ``EDIT_SHARE`` edits per
    byte of it, upper and lower case and kinds of white space aside.  Null texts,
    and items of fewer than ``ANCHOR`` bytes, match nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select(benchmark[item_col].alias("item"), benchmark[item_text_col].alias("text")).where(
        F.octet_length("text") >= ANCHOR
    )
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}, end_byte long, edits int, text_hash long"
    hashed = source.withColumn("text_hash", row_key(F.col("id"), F.col("text"))["text"])
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        shared = spark.sparkContext.broadcast(Items([(r["item"], r["text"]) for r in part]))
        item_type = pa.array([r["item"] for r in part]).type if part else pa.int64()

        def search(batches: Iterator[pa.RecordBatch], shared=shared, item_type=item_type) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [plain(t) for t in batch.column("text").to_pylist()]
                start = 0
                while start < len(texts):
                    stop, size = start, 0
                    while stop < len(texts) and (not size or size + len(texts[stop]) <= PORTION):
                        size += len(texts[stop])
                        stop += 1
                    hits = shared.value.search(texts[start:stop])
                    rows = pa.array([start + d for d, *_ in hits], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("id").take(rows),
                            pa.array([shared.value.ids[k] for _, k, *_ in hits], item_type),
                            pa.array([end for *_, end, _ in hits], pa.int64()),
                            pa.array([edits for *_, edits in hits], pa.int32()),
                            batch.column("text_hash").take(rows),
                        ],
                        names=["id", "item", "end_byte", "edits", "text_hash"],
                    )
                    start = stop

        hits = hashed.mapInArrow(search, schema)
        found = hits if found is None else found.unionAll(hits)
    return found.select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "end_byte", "edits",
        F.struct(F.col("id"), F.col("text_hash").alias("text")).alias("row_key"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, all columns unchanged."""
    name = unused_name(docs, "row_key")
    found = contaminated(docs, benchmark, id_col, text_col).select(F.col("row_key").alias(name)).distinct()
    left = docs.withColumn(name, row_key(docs[id_col], docs[text_col])).join(found, name, "left_anti")
    return left.select(*[left[c] for c in docs.columns])


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a passage of the benchmark, and which."""
    return contaminated(documents(spark, folder), read_table(spark, folder, "benchmark")).drop("row_key")

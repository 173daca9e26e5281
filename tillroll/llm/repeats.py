"""Removing long strings that occur more than once in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere is
removed.  Texts are first cut at sampled positions that depend on the content
alone, so equal strings are cut alike.  A stretch between two samples, taken with
the bytes that its last string reaches, is repeated as a whole or not: whole
repeats need no further look, and stretches near no repeated sample hold none.
Only in what is left, the borders of repeats, is each string compared, with one
copy of each repeated stretch.  Strings are named by triples, triples of triples
and so on, and strings with equal names lie side by side once sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import by_size, documents, membership, row_key, staged, whole_text, with_membership

#: Bytes of a string whose repeats are removed.
LENGTH = 400
#: Bytes that a sample is chosen by; every string of LENGTH bytes holds a sample with its bytes.
SAMPLE = 64
REACH = LENGTH - SAMPLE + 1
#: Bytes of text worked on at a time, and strings compared in one task, about.
PORTION = 1_000_000
TASK_STRINGS = 1_000_000

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_LETTERS = np.random.default_rng(9).integers(1, 1 << 63, 256, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * _B
    x = (x ^ x >> np.uint64(29)) * _A
    return x ^ x >> np.uint64(32)


class Names:
    """Names of the strings of a text: equal strings have equal names, wherever they are."""

    def __init__(self, data: bytes):
        self.levels = [_LETTERS[np.frombuffer(data, dtype=np.uint8)]]
        while 3 ** len(self.levels) <= LENGTH:
            below, step = self.levels[-1], 3 ** (len(self.levels) - 1)
            n = max(0, len(below) - 2 * step)
            self.levels.append(_mix((below[:n] * _A + below[step : step + n]) * _A + below[2 * step : 2 * step + n]))

    def of(self, size: int, at: np.ndarray | None = None) -> np.ndarray:
        """Names of the strings of ``size`` bytes that start at each position (or at ``at``)."""
        k = 0
        while k + 1 < len(self.levels) and 3 ** (k + 1) <= size:
            k += 1
        level, span = self.levels[k], 3**k
        at = np.arange(max(0, len(self.levels[0]) - size + 1)) if at is None else at
        name = level[at]
        for shift in [*range(span, size - span, span), size - span]:
            name = _mix(name * _A + level[at + shift])
        return name


def write_steps(numbers: np.ndarray) -> bytes:
    """Rising numbers as their steps, 2 bytes each; a step of 65535 or more is followed by 8 bytes with all of it."""
    steps = np.diff(numbers, prepend=0)
    if not (wide := np.flatnonzero(steps >= 65535)).size:
        return steps.astype("<u2").tobytes()
    short = np.minimum(steps, 65535).astype("<u2")
    return np.insert(short, np.repeat(wide + 1, 4), steps[wide].astype("<i8").view("<u2")).tobytes()


def read_steps(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, dtype="<u2")
    if not (marks := np.flatnonzero(steps == 65535)).size:
        return np.cumsum(steps, dtype=np.int64)
    wide, last = [], -1
    for at in marks.tolist():
        # A mark inside the 8 bytes behind another one is none.
        if at > last:
            wide.append(at)
            last = at + 4
    wide = np.array(wide)
    behind = (wide[:, None] + np.arange(1, 5)).ravel()
    whole = steps.astype(np.int64)
    whole[wide] = steps[behind].view("<i8")
    return np.cumsum(np.delete(whole, behind))


def _portions(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > PORTION:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The lowest key of each ``width`` consecutive ones."""
    span = 1
    while 2 * span <= width:
        keys, span = np.minimum(keys[:-span], keys[span:]), 2 * span
    return np.minimum(keys[: len(keys) - (width - span)], keys[width - span :])


def stretches(texts: list[bytes]) -> list[tuple[np.ndarray, ...]]:
    """(text, start, stop, name, sample) of the stretches of string starts, for consecutive texts.

    ``name`` tells the bytes that strings starting there reach; ``sample`` names the
    sampled bytes at ``start`` (0 at a text's beginning).  Samples behind the last string's start
    have an empty stretch; texts shorter than LENGTH have none.
    """
    out = []
    for first, last in _portions(texts):
        data = b"".join(texts[first:last])
        if len(data) < LENGTH:
            continue
        sizes = np.array([len(t) for t in texts[first:last]], dtype=np.int64)
        ends = np.cumsum(sizes)
        names = Names(data)
        sample = names.of(SAMPLE)
        place = np.arange(len(sample), dtype=np.uint64)
        # The lowest name wins, and of equal ones the last.
        low = _lowest(sample & ~np.uint64((1 << 32) - 1) | np.uint64((1 << 32) - 1) - place, REACH)
        at = ((1 << 32) - 1 - (low & np.uint64((1 << 32) - 1)).astype(np.int64))
        owner = np.repeat(np.arange(len(sizes)), sizes)[: len(at)]
        at = np.unique(at[np.arange(len(at)) + LENGTH <= ends[owner]])
        whole = np.flatnonzero(sizes >= LENGTH)
        start = np.concatenate([at, (ends - sizes)[whole]])
        named = np.concatenate([sample[at] | np.uint64(1), np.zeros(len(whole), dtype=np.uint64)])
        start, one = np.unique(start, return_index=True)
        named = named[one]
        text = np.searchsorted(ends, start, side="right")
        stop = np.maximum(np.minimum(np.append(start[1:], len(data)), ends[text] - LENGTH + 1), start)
        # The first and the last string of a stretch overlap, so they name all of its bytes.
        some = stop > start
        name = np.zeros(len(start), dtype=np.uint64)
        name[some] = _mix(names.of(LENGTH, start[some]) * _A + (stop - start)[some].astype(np.uint64))
        name[some] = _mix(name[some] * _A + names.of(LENGTH, stop[some] - 1))
        out.append((text + first, start - (ends - sizes)[text], stop - (ends - sizes)[text], name, named))
    return out


def _stretch_table(rows: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in by_size(whole, PORTION)):
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
            for text, start, stop, name, sample in stretches(texts):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(text)), pa.array(start), pa.array(stop), pa.array(name.view(np.int64)), pa.array(sample.view(np.int64))],
                    names=["row", "start", "stop", "name", "sample"],
                )

    return staged(rows.mapInArrow(cut, "row long, start long, stop long, name long, sample long"), "repeat-stretches")


def _judged(cuts: DataFrame) -> DataFrame:
    """The stretches that are repeated (``whole``), and those whose strings must be compared (``compare``)."""
    samples = staged(cuts.where("sample <> 0").groupBy("sample").agg(F.count("*").alias("n")).where("n > 1").select("sample", F.lit(True).alias("near")), "repeat-samples")
    wholes = staged(
        cuts.where("stop > start").groupBy("name").agg(F.count("*").alias("n"), F.min(F.struct("row", "start")).alias("head")).where("n > 1").drop("n"), "repeat-wholes"
    )
    # Stretches are at most REACH long, and a string's sample lies less than REACH from its start.
    ahead = Window.partitionBy("row").orderBy("start").rangeBetween(0, 2 * REACH)
    marked = cuts.join(samples, "sample", "left").join(wholes, "name", "left")
    head = F.struct("row", "start") == F.col("head")
    return marked.select(
        "row", "start", "stop", F.isnotnull("head").alias("whole"), F.coalesce(head, F.lit(True)).alias("compare"),
        F.coalesce(F.max("near").over(ahead), F.lit(False)).alias("near"),
    ).where("stop > start and (whole or near)")


def _border_strings(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """(row, starts): where a string starts that is repeated though its stretch is not."""
    wanted = staged(
        judged.where("compare").groupBy("row").agg(F.collect_list(F.struct("start", "stop", "whole")).alias("parts")), "repeat-compared"
    )
    total = judged.where("compare").agg(F.sum(F.col("stop") - F.col("start"))).first()[0] or 0
    parts = max(int(total // TASK_STRINGS) + 1, rows.sparkSession.sparkContext.defaultParallelism)
    near = with_membership(rows, F.col("row"), membership(wanted, F.col("row")), "maybe").where("maybe").drop("maybe")
    # Exact repeats of a row are settled as whole stretches; one of them is enough here.  Sorted, the rows make the
    # same portions if a lost task runs again.
    texts = near.join(wanted, "row").select("row", "text", "parts").sortWithinPartitions("row")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Names of strings by the task that compares them, and their places in the portion, but for those only to compare with.

        One of a portion's rows also has the rows and ends of its texts (``texts``).
        """
        portion = TaskContext.get().partitionId() << 32
        for whole in batches:
            for batch in by_size(whole, PORTION):
                texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
                ends, portion = np.cumsum([len(t) for t in texts]), portion + 1
                names, places = [], []
                for text, end, stretches_ in zip(texts, ends.tolist(), batch.column("parts").to_pylist()):
                    named = Names(text).of(LENGTH)
                    for part in sorted(stretches_, key=lambda s: s["start"]):
                        names.append(named[part["start"] : part["stop"]])
                        place = np.arange(part["start"], part["stop"]) + (end - len(text))
                        places.append(np.full(len(place), -1) if part["whole"] else place)
                name, place = np.concatenate(names), np.concatenate(places)
                part = ((name >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                order = np.lexsort((place, part))
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                dealt = [(p, order[a:b]) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                about = np.concatenate([np.asarray(batch.column("row")), ends]).astype(np.int64).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p for p, _ in dealt], pa.int32()), pa.array([portion] * len(dealt), pa.int64()), pa.array([name[o].tobytes() for _, o in dealt], pa.binary()),
                     pa.array([write_steps(place[o][place[o] >= 0]) for _, o in dealt], pa.binary()), pa.array([about] + [b""] * (len(dealt) - 1), pa.binary())],
                    names=["part", "portion", "names", "places", "texts"],
                )

    def meet(blocks: pd.DataFrame) -> pd.DataFrame:
        name = np.frombuffer(b"".join(blocks["names"]), dtype=np.uint64)
        order = np.argsort(name)
        same = name[order][1:] == name[order][:-1]
        repeated = np.zeros(len(name), dtype=bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        found, start = [], 0
        for names, places in zip(blocks["names"], blocks["places"]):
            stop, place = start + len(names) // 8, read_steps(places)
            # Strings with a place come last.
            found.append(write_steps(place[repeated[stop - len(place) : stop]]))
            start = stop
        result = pd.DataFrame({"portion": blocks["portion"], "places": found, "texts": blocks["texts"]})
        return result[(result["places"].str.len() > 0) | (result["texts"].str.len() > 0)]

    def gather(blocks: pd.DataFrame) -> pd.DataFrame:
        rows, ends = np.frombuffer(b"".join(blocks["texts"]), dtype=np.int64).reshape(2, -1)
        place = np.sort(np.concatenate([read_steps(p) for p in blocks["places"]]))
        text = np.searchsorted(ends, place, side="right")
        start = (place - np.concatenate([[0], ends])[text]).astype(np.uint32)
        found, at = np.unique(text, return_index=True)
        return pd.DataFrame({"row": rows[found], "starts": [x.tobytes() for x in np.split(start, at[1:])] if len(found) else []})

    dealt = texts.mapInArrow(deal, "part int, portion long, names binary, places binary, texts binary")
    met = dealt.groupBy("part").applyInPandas(meet, "portion long, places binary, texts binary")
    return met.groupBy("portion").applyInPandas(gather, "row long, starts binary")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_bytes, removed (array of start, stop in bytes), kept (binary).

    Texts are taken as UTF-8, null as empty; matches never cross rows, and a row that
    repeats exactly counts as another text.  Cuts may fall inside a character,
    which is why ``kept`` is binary.
    """
    row = F.xxhash64(row_key(docs[id_col], docs[text_col]))
    rows = docs.select(docs[id_col].alias("id"), row.alias("row"), whole_text(docs[text_col]).alias("text"))
    texts = rows.select("row", "text")
    judged = staged(_judged(_stretch_table(texts)), "repeat-judged")
    borders = staged(_border_strings(texts, judged), "repeat-borders")
    whole = judged.where("whole").select("row", F.struct("start", "stop").alias("whole"), F.lit(None).cast("binary").alias("starts"))
    both = whole.unionByName(borders.select("row", F.lit(None).cast(whole.schema["whole"].dataType).alias("whole"), "starts"))
    found = staged(both.groupBy("row").agg(F.collect_set("whole").alias("wholes"), F.collect_list("starts").alias("starts")), "repeat-found")
    id_type = rows.schema["id"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in by_size(whole, PORTION)):
            sizes, spans, kept = [], [], []
            for r in batch.select(["text", "wholes", "starts"]).to_pylist():
                text = r["text"].encode("utf-8", "surrogatepass")
                ranges = np.array([(w["start"], w["stop"] - 1 + LENGTH) for w in r["wholes"] or []], dtype=np.int64).reshape(-1, 2)
                single = np.frombuffer(b"".join(r["starts"] or []), dtype=np.uint32).astype(np.int64)
                depth = np.zeros(len(text) + 1, dtype=np.int64)
                np.add.at(depth, np.concatenate([ranges[:, 0], single]), 1)
                np.add.at(depth, np.concatenate([ranges[:, 1], single + LENGTH]), -1)
                gone = np.cumsum(depth)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                sizes.append(len(text))
                spans.append([{"start": int(a), "stop": int(b)} for a, b in zip(edges[::2], edges[1::2])])
                kept.append(np.frombuffer(text, dtype=np.uint8)[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "removed", "kept"],
            )

    joined = rows.join(found, "row", "left").select("id", "text", "wholes", "starts")
    return joined.mapInArrow(
        remove, f"id {id_type}, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
    ).withColumnRenamed("id", id_col)


def repeats_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a checksum of the rest."""
    return without_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )

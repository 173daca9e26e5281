"""Scoring documents with a language model: prediction by partial matching.

A trie of byte contexts, counted over all training documents, predicts each byte
of a text from the ``ORDER`` bytes before it, across the ends of words.  Where a context has not
seen the byte, the model escapes to the next shorter one, with the estimate of method
D and without the bytes that the longer context could have predicted.

The trie grows with the corpus, so no process holds all of it.  It is split by the last
``SPLIT`` bytes of the contexts: each part has all longer contexts that end in them, and
the shorter ones, of which there can be no more than 2**24, are sent to every part.

Documents are taken in portions.  A portion asks each part once for all distinct bytes in
context that it has, tells how often its training documents have them, and gets their chances back.
Word counts for the unigram model come back in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import by_size, documents, staged, whole_text
from tillroll.llm.language import HashArray, in_fold

#: Bytes of context; with the predicted byte they fill 64 bits.
ORDER = 7
#: Bytes of context that decide the part of the trie.
SPLIT = 3
#: Bytes of text in a portion, about; one longer text is a portion of its own.
PORTION_BYTES = 8_000_000
#: Bytes of text for each part of the trie, about.
PART_BYTES = 4_000_000
#: Bytes looked at together within a portion.
STEP = 1_000_000
SMOOTHING = 0.1
#: Chances travel as whole numbers of this part of a decimal digit.
DIGIT = 1000

_BEFORE = b"\x02" * ORDER  # stands before each document and is not part of it
_END = b"\n"  # the token at the end of each document; no word holds it


def _normal(text: str) -> bytes:
    """The words, A-Z in lower case, with one space after each, and the end."""
    return b"".join([w + b" " for w in text.encode("utf-8", "surrogatepass").lower().split()]) + _END


def _byte_contexts(texts: bytes, order: int = ORDER) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each byte of normal texts: it and its predecessors as one number, and the number of its text; by steps."""
    data = np.frombuffer((_BEFORE + texts.replace(_END, _END + _BEFORE))[:-ORDER], dtype=np.uint8)
    ends = np.flatnonzero(data == _END[0])
    starts = np.concatenate([[0], ends[:-1] + 1])
    for first in range(ORDER, len(data), STEP):
        at = np.arange(first, min(first + STEP, len(data)))
        grams = np.zeros(len(at), dtype=np.uint64)
        for back in range(order, -1, -1):
            grams = grams << np.uint64(8) | data[at[0] - back : at[-1] + 1 - back]
        owner = np.searchsorted(ends, at)
        inside = at - starts[owner] >= ORDER
        yield grams[inside], owner[inside]


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, first all their lowest bytes, then the next ones."""
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def _open(packed: bytes) -> bytes:
    return pa.CompressedInputStream(pa.py_buffer(packed), "zstd").read()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(_open(packed), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _spread(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling, so that leading bits tell numbers apart."""
    numbers = numbers * np.uint64(0x9E3779B97F4A7C15)
    return (numbers ^ numbers >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)


class _Table:
    """Numbers stored under scrambled keys; 0 for all others."""

    def __init__(self, keys: np.ndarray, **columns: np.ndarray):
        keys = _spread(keys)
        order = np.argsort(keys)
        self.keys = HashArray(keys[order])
        self.columns = {name: np.append(column[order], 0).astype(np.float32) for name, column in columns.items()}

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, found = self.keys.find(_spread(keys))
        return np.where(found, at, self.keys.size), found


class Trie:
    """Byte contexts of 0 to ORDER bytes with what followed them.

    Made from the numbers of the longest contexts' bytes.  For a part of a trie, ``short`` has
    the bytes with SPLIT - 1 bytes before them, and their counts, of the whole.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray] | None = None):
        self.grams, self.counts, self.short = grams, counts, short

    @cached_property
    def levels(self) -> list[tuple[_Table, _Table]]:
        levels, grams, counts = [], self.grams, self.counts
        longer = None
        found = []
        for k in range(ORDER, -1, -1):
            grams, place = np.unique(grams & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
            found.append((k, grams, np.bincount(place, counts, len(grams))))
            if k == SPLIT and self.short is not None:
                grams, counts = self.short
                continue
            # A context is updated only where the longer one had not seen the byte yet: once for each of them.
            counts = np.ones(len(grams))
        for k, gram, count in reversed(found):
            context, place = np.unique(gram >> np.uint64(8), return_inverse=True)
            excluded = np.zeros(len(context))
            if longer is not None:
                # What the next shorter context has seen of the bytes that this one predicts.
                shorter_gram, shorter_count = longer
                below = shorter_count[np.searchsorted(shorter_gram, gram & np.uint64((1 << 8 * k) - 1))]
                excluded = np.bincount(place, below, len(context))
            levels.append((
                _Table(gram, count=count),
                _Table(context, total=np.bincount(place, count, len(context)), kinds=np.bincount(place, minlength=len(context)), excluded=excluded),
            ))
            longer = gram, count
        return levels

    def gram_chances(self, grams: np.ndarray) -> np.ndarray:
        """The log10 probability of each byte after the ORDER bytes before it."""
        logs = np.zeros(len(grams))
        left = np.arange(len(grams))
        gone_total, gone_kinds = np.zeros(len(grams), dtype=np.float32), np.zeros(len(grams), dtype=np.float32)
        for k in range(ORDER, -1, -1):
            gram = grams[left] & np.uint64((1 << 8 * (k + 1)) - 1)
            counts, contexts = self.levels[k]
            context, known = contexts.get(gram >> np.uint64(8))
            at, seen = counts.get(gram)
            total = np.maximum(contexts.columns["total"][context] - gone_total[left], 0)
            kinds = np.maximum(contexts.columns["kinds"][context] - gone_kinds[left], 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                step = np.where(seen, counts.columns["count"][at] - 0.5, kinds / 2) / total
            # A context whose bytes are all ruled out says nothing, as does one never seen.
            logs[left] += np.log10(np.where(known & (total > 0) & (seen | (kinds > 0)), step, 1))
            gone_total[left] = np.where(known, contexts.columns["excluded"][context], gone_total[left] * 0)
            gone_kinds[left] = np.where(known, contexts.columns["kinds"][context], 0)
            left = left[~seen]
        logs[left] -= np.log10(np.maximum(256 - gone_kinds[left], 1))
        return logs


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; sorting takes less time and memory here than hashing."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sums of their counts."""
    found = _distinct(np.concatenate(keys))
    total = np.zeros(len(found), dtype=np.int64)
    for some, count in zip(keys, counts):
        # No key occurs twice in one of the arrays.
        total[np.searchsorted(found, some)] += count.astype(np.int64)
    return found, total


class _Portion:
    """Some documents in normal form, their words and bytes in context, and the parts that know about them.

    Parts of the trie are numbered from 0; those that count words from -1 downwards.
    """

    def __init__(self, texts: bytes, training: np.ndarray, parts: int):
        self.texts, self.n = texts, len(training)
        self.training = training
        self.grams = _distinct(np.concatenate([np.empty(0, dtype=np.uint64), *[_distinct(grams) for grams, _ in _byte_contexts(texts)]]))
        last = self.grams >> np.uint64(8) & np.uint64((1 << 8 * SPLIT) - 1)
        self.gram_part = (_spread(last) % np.uint64(parts)).astype(np.int64)

        words, sizes = [], []
        rows = texts.split(_END)[:-1]
        # Few documents at a time are split into Python objects; Arrow holds the words in a fraction of the memory.
        for first in range(0, len(rows), 200):
            split = [row.split() + [b""] for row in rows[first : first + 200]]
            sizes += map(len, split)
            words.append(pa.array([w for ws in split for w in ws], pa.binary()))
        words = pa.concat_arrays(words).dictionary_encode()
        self.word, self.word_owner = np.asarray(words.indices), np.repeat(np.arange(self.n), sizes)
        self.words = np.array(words.dictionary.to_pylist(), dtype=object)
        self.word_seen = np.bincount(self.word, training[self.word_owner], len(self.words)).astype(np.int64)
        self.word_part = -1 - (pd.util.hash_array(self.words, categorize=False) % np.uint64(parts)).astype(np.int64)

    def questions(self) -> Iterator[tuple[int, bytes, bytes]]:
        """(part, keys, how often training documents have each) for every part with any of the keys."""
        for part, keys, seen in _dealt(self.word_part, self.words, self.word_seen):
            yield part, pa.compress(b" ".join(keys), "zstd", asbytes=True), _pack(seen)
        gram_seen = np.zeros(len(self.grams), dtype=np.int64)
        for grams, owner in _byte_contexts(self.texts):
            found, counts = np.unique(grams[self.training[owner]], return_counts=True)
            gram_seen[np.searchsorted(self.grams, found)] += counts
        for part, keys, seen in _dealt(self.gram_part, self.grams, gram_seen):
            yield part, _pack(keys), _pack(seen)

    def scores(self, answers: dict[int, bytes]) -> tuple[np.ndarray, ...]:
        """Per document: tokens, known tokens, the sum of log10(count + SMOOTHING), and the trie's log10 probability."""
        known, chances = np.zeros(len(self.words)), np.zeros(len(self.grams))
        for values, parts, kind in ((known, self.word_part, np.int64), (chances, self.gram_part, np.uint16)):
            for part, places in _dealt(parts, np.arange(len(parts))):
                values[places] = _unpack(answers[part], kind)
        score = np.zeros(self.n)
        for grams, owner in _byte_contexts(self.texts):
            found, place = np.unique(grams, return_inverse=True)
            score -= np.bincount(owner, chances[np.searchsorted(self.grams, found)][place], self.n) / DIGIT
        known = known[self.word]
        weights = (None, known > 0, np.log10(known + SMOOTHING))
        return *[np.bincount(self.word_owner, w, self.n) for w in weights], score


def _dealt(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Each part with its rows of the columns, which keep their order."""
    # NumPy sorts 16-bit numbers several times faster.
    small = len(part) and max(-part.min(), part.max()) < 1 << 15
    order = np.argsort(part.astype(np.int16) if small else part, kind="stable")
    parts, first = np.unique(part[order], return_index=True)
    return zip(parts.tolist(), *[np.split(column[order], first[1:]) for column in columns])


def _portions(docs: DataFrame, id_col: str, text_col: str, training: Column) -> DataFrame:
    """One row per portion: its ids, normal texts, which of them are for training, and the latter's short contexts."""
    source = docs.select(docs[id_col].alias("id"), whole_text(docs[text_col]).alias("text"), training.alias("training"))
    id_type = source.schema["id"].dataType.simpleString()

    def row(number: int, ids: list[pa.Array], texts: list[bytes], train: list[np.ndarray]) -> pa.RecordBatch:
        ids, train, whole = pa.concat_arrays(ids), np.concatenate(train), b"".join(texts)
        short = [_distinct(grams[train[owner]].astype(np.uint32)) for grams, owner in _byte_contexts(whole, SPLIT)]
        columns = [
            pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([len(whole)]),
            pa.array([pa.compress(whole, "zstd", asbytes=True)], pa.binary()), pa.array([train.tobytes()], pa.binary()),
            pa.array([_pack(_distinct(np.concatenate(short)))], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["portion", "ids", "size", "texts", "training", "short"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = TaskContext.get().partitionId() << 32, 0
        ids, texts, train = [], [], []
        for batch in batches:
            for rows in by_size(batch, STEP):
                new = b"".join(map(_normal, rows.column("text").to_pylist()))
                if ids and size + len(new) > PORTION_BYTES:
                    yield row(number, ids, texts, train)
                    number, size, ids, texts, train = number + 1, 0, [], [], []
                size += len(new)
                ids.append(rows.column("id"))
                texts.append(new)
                train.append(np.asarray(rows.column("training").to_numpy(zero_copy_only=False), dtype=bool))
        if ids:
            yield row(number, ids, texts, train)

    return source.mapInArrow(gather, f"portion long, ids array<{id_type}>, size long, texts binary, training binary, short binary")


def _short_contexts(portions: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The bytes seen after SPLIT - 1 others, as numbers, and after how many different bytes: at most 2**24."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("short").to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(_unpack(packed, np.uint32).astype(np.int64))], names=["gram"])

    found = portions.select("short").mapInArrow(each, "gram long").distinct()
    short = F.col("gram").bitwiseAND(F.lit((1 << 8 * SPLIT) - 1))
    table = found.groupBy(short.alias("gram")).agg(F.count("*").alias("kinds")).orderBy("gram").toArrow()
    return table["gram"].to_numpy().view(np.uint64), table["kinds"].to_numpy().astype(np.float64)


def _answer_words(keys: list[bytes], seen: list[bytes]) -> tuple[list[bytes], int, int]:
    """How often all training documents have the words of each question; all their tokens, and distinct ones."""
    words = [pa.array(_open(k).split(b" "), pa.binary()) for k in keys]
    ends = np.cumsum([len(w) for w in words])[:-1]
    words = pa.concat_arrays(words).dictionary_encode()
    code = np.asarray(words.indices)
    counts = np.bincount(code, np.concatenate([_unpack(s, np.int64) for s in seen]), len(words.dictionary)).astype(np.int64)
    return [_pack(c) for c in np.split(counts[code], ends)], int(counts.sum()), int((counts > 0).sum())


def _answer_contexts(keys: list[bytes], seen: list[bytes], short: tuple[np.ndarray, np.ndarray]) -> list[bytes]:
    """The chances of the bytes in context of each question, in parts of a digit."""
    grams = [_unpack(k, np.uint64) for k in keys]
    found, counts = _merged(grams, [_unpack(s, np.int64) for s in seen])
    chances = Trie(found[counts > 0], counts[counts > 0], short).gram_chances(found)
    whole = np.minimum(np.rint(-chances * DIGIT), np.iinfo(np.uint16).max).astype(np.uint16)
    return [_pack(whole[np.searchsorted(found, g)]) for g in grams]


def score(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_tokens, n_known, train_tokens, base_score, score.

    Learns from the rows where ``training`` is true.  Tokens are the words, A-Z in
    lower case, and one end; null texts count as empty.  ``score`` is the model's
    log10 probability of the document with one space after each word, ``base_score`` that of a
    smoothed unigram model.  Without any training text both still are finite.
    """
    spark = docs.sparkSession
    portions = staged(_portions(docs, id_col, text_col, training), "ppm-portions")
    parts = max((portions.agg(F.sum("size")).first()[0] or 0) // PART_BYTES + 1, spark.sparkContext.defaultParallelism)
    short = spark.sparkContext.broadcast(_short_contexts(portions))

    def opened(row: dict) -> _Portion:
        return _Portion(_open(row["texts"]), np.frombuffer(row["training"], dtype=bool), parts)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                part, keys, seen = zip(*opened(row).questions())
                columns = [pa.array(part, pa.int64()), pa.array([row["portion"]] * len(part)), pa.array(keys, pa.binary()), pa.array(seen, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "portion", "keys", "seen"])

    def answer(asked: pa.Table) -> pa.Table:
        keys, seen, n = asked["keys"].to_pylist(), asked["seen"].to_pylist(), asked.num_rows
        total = kinds = 0
        if asked["part"][0].as_py() < 0:
            values, total, kinds = _answer_words(keys, seen)
        else:
            values = _answer_contexts(keys, seen, short.value)
        # A part's totals stand in one of its rows.
        once = [pa.array([x] + [0] * (n - 1), pa.int64()) for x in (total, kinds)]
        return pa.table([asked["part"], asked["portion"], pa.array(values, pa.binary()), *once], names=["part", "portion", "answer", "total", "kinds"])

    asked = portions.select("portion", "texts", "training").mapInArrow(ask, "part long, portion long, keys binary, seen binary")
    answers = staged(asked.groupBy("part").applyInArrow(answer, "part long, portion long, answer binary, total long, kinds long"), "ppm-answers")
    total, kinds = answers.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    id_type = portions.schema["ids"].dataType.elementType.simpleString()

    def add_up(rows: pa.Table, found: pa.Table) -> pa.Table:
        row = rows.select(["texts", "training"]).to_pylist()[0]
        n_tokens, n_known, logs, score = opened(row).scores(dict(zip(found["part"].to_pylist(), found["answer"].to_pylist())))
        return pa.table({
            "id": rows["ids"].combine_chunks().flatten(), "n_tokens": pa.array(n_tokens.astype(np.int64)), "n_known": pa.array(n_known.astype(np.int64)),
            "base_score": pa.array(logs - n_tokens * np.log10(total + SMOOTHING * (kinds + 1))), "score": pa.array(score),
        })

    scored = portions.select("portion", "ids", "texts", "training").groupBy("portion").cogroup(answers.select("portion", "part", "answer").groupBy("portion")).applyInArrow(
        add_up, f"id {id_type}, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"
    )


def scoring_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability; a tenth of them (``held_out``) is never learned from."""
    held_out = in_fold(F.col("doc_id"), 10, 0)
    scores = score(documents(spark, folder), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

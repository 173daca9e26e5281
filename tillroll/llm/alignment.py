"""Aligning the tokens of two tokenizers over the same texts.

Two tokenizers cut a text at different places.  Where a token of both ends at the same
byte, the text falls into groups of tokens that stand for the same bytes, and the two
tokens that end there are linked.  How often each two ids are linked in the whole
corpus tells which ids of the two vocabularies correspond.

Finding the common ends is a merge of two sorted lists.  The merge path cuts it into
pieces of equal work: a binary search on a diagonal finds how far both lists have come
after a given number of steps, so each piece can be merged without the ones before
it.  The texts of a portion are merged as one, however their lengths differ; a group that
reaches over the end of a piece is completed from the next one.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import by_size, documents, staged
from tillroll.llm.tokens import encoder, vocabulary_path

PIECE_VOCABULARY = "piece_bpe_32k.model"
#: Bytes of text aligned at a time, and steps of a merge in one piece.
PORTION, PIECE_STEPS = 1_000_000, 200_000
#: Linked pairs of ids whose counts are sent to the executors at a time; more take more passes.
PAIRS = 1_000_000


def cut_merge(a: np.ndarray, b: np.ndarray, step: int) -> tuple[int, int]:
    """How many of the sorted numbers ``a`` and ``b`` come first after ``step`` steps of their merge.

    Equal numbers stay together, which can take one step more.
    """
    low, high = max(0, step - len(b)), min(step, len(a))
    while low < high:
        middle = (low + high) // 2
        if a[middle] <= b[step - middle - 1]:
            low = middle + 1
        else:
            high = middle
    i, j = low, step - low
    return i, j + (0 < i and j < len(b) and bool(a[i - 1] == b[j]))


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the rising numbers ``a`` and ``b`` have equal ones."""
    at = np.searchsorted(b, a)
    found = np.flatnonzero(b[np.minimum(at, len(b) - 1)] == a) if len(b) else np.empty(0, dtype=np.int64)
    return found, at[found]


class _Side:
    """One tokenizer's tokens: their bytes' lengths, and their ids as text for each place in a group."""

    def __init__(self, tokens: list[bytes], last: bytes):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        # The last id of a group's side is followed by ``last``, all others by a comma.
        self.written = np.array([b"%d," % i for i in range(len(tokens))] + [b"%d%s" % (i, last) for i in range(len(tokens))], dtype=object)


class Vocabularies:
    """The byte-level tokenizer A and the piece tokenizer B."""

    def __init__(self, folder: str):
        import sentencepiece

        self._a = encoder(vocabulary_path(folder))
        self._b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_VOCABULARY))
        self.n_b = self._b.get_piece_size()

    @cached_property
    def a(self) -> _Side:
        return _Side(self._a.token_bytes(), b"|")

    @cached_property
    def b(self) -> _Side:
        pieces = [self._b.id_to_piece(i) for i in range(self.n_b)]
        return _Side([bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], b";")

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of A and B for each text; none where the tokens' bytes are not a space and the text."""
        a, b = [[] for _ in texts], [[] for _ in texts]
        some = [i for i, t in enumerate(texts) if t]
        for i, pieces in zip(some, self._b.encode([texts[i] for i in some], num_threads=1)):
            whole = " " + texts[i]
            data = whole.encode("utf-8", "surrogatepass")
            if b"".join(map(self.b.tokens.__getitem__, pieces)) != data:
                continue
            ids = self._a.ids(whole)
            if b"".join(map(self.a.tokens.__getitem__, ids)) == data:
                a[i], b[i] = ids, pieces
        return a, b


@lru_cache
def vocabularies(folder: str) -> Vocabularies:
    """This process's vocabularies from the files in a folder."""
    return Vocabularies(folder)


def _flat(ids: list[list[int]]) -> np.ndarray:
    return np.fromiter((x for one in ids for x in one), dtype=np.int64, count=sum(map(len, ids)))


def align(both: Vocabularies, a_lists: list[list[int]], b_lists: list[list[int]]) -> tuple[list[int], list[bytes], list[str]]:
    """(groups, links, digest) of each text; a link is the number a * (size of B) + b, 4 bytes each.

    Both lists of a text stand for the same bytes, so texts end at common ends.
    """
    a, b = _flat(a_lists), _flat(b_lists)
    a_end, b_end = np.cumsum(both.a.sizes[a]), np.cumsum(both.b.sizes[b])
    stops = np.cumsum([len(x) for x in a_lists])
    groups, links, digests = [0] * len(a_lists), [[] for _ in a_lists], [hashlib.sha256() for _ in a_lists]
    steps = len(a) + len(b)
    done_a = done_b = i = j = 0
    for step in range(PIECE_STEPS, steps + PIECE_STEPS, PIECE_STEPS):
        to_i, to_j = cut_merge(a_end, b_end, min(step, steps))
        at_a, at_b = common_ends(a_end[i:to_i], b_end[j:to_j])
        at_a, at_b, i, j = at_a + i, at_b + j, to_i, to_j
        if not len(at_a):
            continue
        # Groups that are complete now: those that end in this piece, the first with what earlier pieces left over.
        own_a, own_b = a[done_a : at_a[-1] + 1], b[done_b : at_b[-1] + 1]
        last_a, last_b = at_a - done_a, at_b - done_b
        before_a, before_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        # In writing, the ids of A come first in each group.
        written = np.empty(len(own_a) + len(own_b), dtype=object)
        place_a = np.arange(len(own_a)) + np.repeat(np.cumsum(before_b) - before_b, before_a)
        place_b = np.arange(len(own_b)) + np.repeat(np.cumsum(before_a), before_b)
        which_a, which_b = own_a.copy(), own_b.copy()
        which_a[last_a] += len(both.a.tokens)
        which_b[last_b] += both.n_b
        written[place_a], written[place_b] = both.a.written[which_a], both.b.written[which_b]
        written = written.tolist()
        codes = (own_a[last_a] * both.n_b + own_b[last_b]).astype(np.uint32)
        text = np.searchsorted(stops, at_a, side="right")
        first = np.flatnonzero(np.diff(text, prepend=-1))
        start = 0
        for low, high in zip(first, [*first[1:], len(text)]):
            one, stop = text[low], last_a[high - 1] + last_b[high - 1] + 2
            joined = b"".join(written[start:stop])
            # No semicolon behind the last group of a text.
            digests[one].update(joined[:-1] if at_a[high - 1] + 1 == stops[one] else joined)
            groups[one] += int(high - low)
            links[one].append(codes[low:high].tobytes())
            start = stop
        done_a, done_b = int(at_a[-1]) + 1, int(at_b[-1]) + 1
    return groups, [b"".join(x) for x in links], [d.hexdigest() if n else "" for d, n in zip(digests, groups)]


def _aligned(docs: DataFrame, id_col: str, text_col: str, folder: str) -> DataFrame:
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies(folder)
        for batch in batches:
            for part in by_size(batch, PORTION):
                a, b = both.encode(part.column("text").to_pylist())
                groups, links, digests = align(both, a, b)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *[pa.array([len(x) for x in side], pa.int64()) for side in (a, b)], pa.array(groups, pa.int64()),
                     pa.array(digests), pa.array(links, pa.binary())],
                    names=["id", "n_a", "n_b", "n_groups", "groups_sha256", "links"],
                )

    id_type = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(run, f"id {id_type}, n_a long, n_b long, n_groups long, groups_sha256 string, links binary")
    return staged(found.withColumn("row", F.monotonically_increasing_id()), "alignment-links")


def _codes(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The links of some rows one after the other, and the row of each."""
    lists = part.column("links").to_pylist()
    return np.frombuffer(b"".join(lists), dtype=np.uint32), np.repeat(np.arange(len(lists)), [len(x) // 4 for x in lists])


def _pair_counts(aligned: DataFrame, n_b: int) -> DataFrame:
    """(a, b, n, best): how many links have the two ids, and whether no other id of A has more with b."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, 8 * PORTION, "links"):
                pair, n = np.unique(_codes(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair.astype(np.int64)), pa.array(n)], names=["pair", "n"])

    pairs = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = staged(pairs.select(F.floor(F.col("pair") / n_b).alias("a"), (F.col("pair") % n_b).alias("b"), "n"), "alignment-pairs")
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return staged(pairs.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best")), "alignment-counts")


def token_pairs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Aligned documents, and the linked pairs of ids (a, b, n, best) of all of them.

    The first has one row per row of ``docs``: id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256.  ``n_best`` counts the links to the id of A that the id of B is linked with
    most in all documents, ties included; ``count_sum`` adds up how often each link's pair occurs there.
    The hash is that of the groups' ids, written like ``a1,a2|b1;a3|b2,b3``.  Null and empty texts,
    and those that a tokenizer changes, have no tokens: zeros and no hash (an empty string).
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    n_b = vocabularies(folder).n_b
    if n_b * len(vocabularies(folder).a.tokens) > 1 << 32:
        raise ValueError("the vocabularies are too large for pairs of 32 bits")
    aligned = _aligned(docs, id_col, text_col, folder)
    pairs = _pair_counts(aligned, n_b)
    portions = 1 + pairs.count() // PAIRS
    sums = None
    for portion in range(portions):
        table = pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(portions)) == portion).select((F.col("a") * n_b + F.col("b")).alias("pair"), "n", "best").orderBy("pair").toArrow()
        # The last entry stands for all pairs of other portions.
        n = np.append(np.asarray(table["n"]), 0).astype(np.int64)
        known = aligned.sparkSession.sparkContext.broadcast((np.asarray(table["pair"]).astype(np.uint32), n, np.append(np.asarray(table["best"]), False).astype(bool)))

        def look_up(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            pair, n, best = known.value
            for batch in batches:
                for part in by_size(batch, 8 * PORTION, "links"):
                    codes, row = _codes(part)
                    at = np.searchsorted(pair, codes)
                    at[pair[np.minimum(at, len(pair) - 1)] != codes] = len(pair)
                    found = [np.bincount(row, x[at], part.num_rows).astype(np.int64) for x in (best, n)]
                    yield pa.RecordBatch.from_arrays([*part.columns[:-1], *map(pa.array, found)], names=[*names, "n_best", "count_sum"])

        names = ["row", "id", "n_a", "n_b", "n_groups", "groups_sha256"]
        schema = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in names) + ", n_best long, count_sum long"
        part = aligned.select(*names, "links").mapInArrow(look_up, schema)
        sums = part if sums is None else sums.unionAll(part)
    if portions > 1:
        sums = sums.groupBy(*names).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    # Tokens are never empty, so each common end is one link.
    return sums.select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    ), pairs


def alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two published vocabularies line up in every document."""
    return token_pairs(documents(spark, folder))[0]

"""Near duplicates: an exact Jaccard join on five-word shingles.

Two documents link when they share at least three quarters of their shingles.
Such a pair also shares shingles among the first ones of both sets, whatever
order all shingles are put in.  That rules out nearly all pairs without looking
at them: first under an order by hash, which needs no statistics; then, for the
documents that are left, under several orders from rare to common shingles, all
of which must agree before a pair is verified.

Documents with the same set form one class from the start.  Within a list of
classes that share a shingle, every class is first compared with one of them;
only classes that this leaves in different components are compared further.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillroll.llm.common import by_size, documents, membership, only_rows, row_key, staged, with_membership
from tillroll.llm.components import components

WORDS = 5
#: Least shared part of two linked sets, in percent of their union.
SIMILARITY = 75
#: Share of a set that linked sets must have in common within their first shingles by hash.
COMMON = 0.1
#: Orders from rare to common that a candidate pair must pass; they break ties differently.
ORDERS = 3
#: Rounds in which each list is compared with one of its classes.
STAR_ROUNDS = 2
#: Shingles that one task of the hash-order filter compares, about.
TASK_SHINGLES = 1_000_000
#: Parts of that filter whose counts one task adds up.
PARTS_PER_SUM = 4
#: Bytes of text cut into shingles at a time.
PORTION = 1_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_A, _B = np.uint64(_BASE), np.uint64(0xC2B2AE3D27D4EB4F)
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_LETTERS = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * _B
    x = (x ^ x >> np.uint64(29)) * _A
    return x ^ x >> np.uint64(32)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of five words.

    A-Z count as lower case; a text of fewer words has them all as one shingle,
    and one without words has none.
    """
    data = b" ".join([(t or "").encode("utf-8", "surrogatepass") for t in texts] + [b""]).lower()
    octets = np.frombuffer(data, dtype=np.uint8)
    sizes = np.array([len((t or "").encode("utf-8", "surrogatepass")) + 1 for t in texts], dtype=np.int64)
    blank = _SPACE[octets]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]]).astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    # A word's hash is a sum over its letters, each times a power of the base for its place.
    total = np.concatenate([[np.uint64(0)], np.cumsum(_LETTERS[octets] * _powers(_A, len(octets)), dtype=np.uint64)])
    word = _mix((total[end] - total[start]) * _powers(_INVERSE, len(octets) + 1)[start])
    first = np.searchsorted(start, np.concatenate([[0], np.cumsum(sizes)]))
    run = np.zeros(max(0, len(word) - WORDS + 1), dtype=np.uint64)
    for k in range(WORDS):
        run = run * _A + word[k : k + len(run)]
    run = _mix(run)
    out = []
    for a, b in zip(first, first[1:]):
        if b - a >= WORDS:
            out.append(np.unique(run[a : b - WORDS + 1]))
        else:
            one = np.uint64(b - a)
            for w in word[a:b]:
                one = np.uint64((int(one) * _BASE + int(w)) % 2**64)
            out.append(_mix(np.array([one])) if b > a else np.empty(0, dtype=np.uint64))
    return out


def _needed(n: int) -> int:
    """Shingles that a set of n must at least share with a linked set."""
    return -(-SIMILARITY * n // 100)


def _common(n: int) -> int:
    return max(1, int(COMMON * n))


def _outlines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, row_key, n, digest, first): set size, a hash of the set, its first shingles by hash."""
    source = docs.select(
        docs[id_col].alias("id"), F.xxhash64(F.coalesce(docs[text_col], F.lit(""))).alias("text_hash"), docs[text_col].alias("text")
    )

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole, PORTION):
                sets = shingle_sets(batch.column("text").to_pylist())
                digest = [int(_mix(_mix(s ^ _B).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) for s in sets]
                first = [s[: len(s) - _needed(len(s)) + _common(len(s))].tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digest, pa.int64()), pa.array(first, pa.binary())],
                    names=["id", "text_hash", "n", "digest", "first"],
                )

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(outline, f"id {id_type}, text_hash long, n long, digest long, first binary")


def _shared(owner: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owners and tokens sorted by token, and whether each token has several owners."""
    order = np.lexsort((owner, token))
    owner, token = owner[order], token[order]
    new = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]])) if len(token) else np.empty(0, dtype=np.int64)
    size = np.diff(np.append(new, len(token)))
    several = owner[new] != owner[new + size - 1]
    return owner, token, np.repeat(several, size)


def _dealt(keys: np.ndarray, parts: int, *columns: np.ndarray) -> Iterator[tuple]:
    """Each of the parts that the keys' leading bits fall in, with the bytes of its rows of the columns."""
    part = (keys.view(np.uint64) >> np.uint64(32)).astype(np.int64) * parts >> 32
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(cuts)):
        rows = order[cuts[p] : cuts[p + 1]]
        yield int(p), *[column[rows].tobytes() for column in columns]


def _hits(classes: DataFrame, parts: int) -> DataFrame:
    """(digest, hits): how many of a set's first shingles other sets have too; one row per set that has any.

    Shingles meet in ``parts`` parts.  What these count goes on packed by digest, as most sets have
    shingles in many parts: a row for each would be more rows per set the more parts there are.
    """
    sums = -(-parts // PARTS_PER_SUM)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in by_size(whole, 4 * PORTION, "first")):
            digests, rows = np.unique(np.asarray(batch.column("digest")), return_index=True)
            firsts = [np.frombuffer(x, dtype=np.uint64) for x in batch.column("first").take(pa.array(rows)).to_pylist()]
            owner, token, several = _shared(np.repeat(digests, [len(x) for x in firsts]), np.concatenate([np.empty(0, dtype=np.uint64), *firsts]))
            # What two owners here share is settled here; others only need to hear of it once, from no owner.
            known, hits = np.unique(owner[several], return_counts=True)
            once = np.concatenate([[True], token[1:] != token[:-1]])[: len(token)] & several
            send = ~several | once
            owner, token = np.where(several, 0, owner)[send], token[send]
            rows = [(*row, b"") for row in _dealt(token, parts, owner, token)]
            rows += [(int(digests[0] % parts), known.tobytes(), b"", hits.astype(np.int64).tobytes())] if len(known) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), *[pa.array([r[k] for r in rows], pa.binary()) for k in (1, 2, 3)]],
                names=["part", "owners", "tokens", "hits"],
            )

    def join(column: pd.Series, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(column), dtype=kind)

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        settled = rows["hits"].str.len() > 0
        owner, _, several = _shared(join(rows["owners"][~settled], np.int64), join(rows["tokens"][~settled], np.uint64))
        # A token that came from no owner is shared by several already.
        digest, hits = np.unique(owner[several & (owner != 0)], return_counts=True)
        digest = np.concatenate([digest, join(rows["owners"][settled], np.int64)])
        hits = np.concatenate([hits, join(rows["hits"][settled], np.int64)])
        return pd.DataFrame(_dealt(digest, sums, digest, hits), columns=["part", "owners", "hits"])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        digest, place = np.unique(join(rows["owners"], np.int64), return_inverse=True)
        return pd.DataFrame({"digest": digest, "hits": np.bincount(place, join(rows["hits"], np.int64), len(digest)).astype(np.int64)})

    met = classes.mapInArrow(deal, "part int, owners binary, tokens binary, hits binary").groupBy("part").applyInPandas(meet, "part int, owners binary, hits binary")
    return met.groupBy("part").applyInPandas(add_up, "digest long, hits long")


def _resembling(outlines: DataFrame) -> DataFrame:
    """Digests of the sets that share enough of their first shingles by hash with other sets."""
    total = outlines.agg(F.sum("n")).first()[0] or 0
    parts = max(1, math.ceil(total * (1 - SIMILARITY / 100 + COMMON) / TASK_SHINGLES), outlines.sparkSession.sparkContext.defaultParallelism)
    sizes = outlines.where("n > 0").groupBy("digest").agg(F.first("n").alias("n"))
    least = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * SIMILARITY / 100) * COMMON))
    return _hits(outlines.where("n > 0").select("digest", "first"), parts).join(sizes, "digest").where(F.col("hits") >= least).select("digest", "n")


def _full_sets(docs: DataFrame, outlines: DataFrame, wanted: DataFrame, text_col: str) -> DataFrame:
    """(digest, n, tokens) of the wanted sets, each from one document that has it."""
    chosen = staged(
        outlines.join(wanted.select("digest"), "digest").groupBy("digest", "n").agg(F.min("text_hash").alias("text_hash")), "near-chosen"
    )
    texts = docs.select(F.xxhash64(F.coalesce(docs[text_col], F.lit(""))).alias("text_hash"), docs[text_col].alias("text"))
    maybe = with_membership(texts, F.col("text_hash"), membership(chosen, F.col("text_hash")), "maybe").where("maybe").drop("maybe")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole, PORTION):
                found = shingle_sets(batch.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_hash"), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                    names=["text_hash", "tokens"],
                )

    one = maybe.groupBy("text_hash").agg(F.first("text").alias("text"))
    return chosen.join(one.mapInArrow(sets, "text_hash long, tokens array<long>"), "text_hash").select("digest", "n", "tokens")


def _postings(sets: DataFrame) -> DataFrame:
    """(k, token, digest, n, alone, place): under each order k the first shingles of each set that others share.

    ``alone`` counts the set's shingles that no other set has; ``place`` is the shingle's place in the order.
    """
    tokens = sets.select("digest", "n", F.explode("tokens").alias("token"))
    often = tokens.groupBy("token").agg(F.count("*").alias("often")).where("often > 1")
    shared = staged(tokens.join(often, "token"), "near-shared")
    # Shingles that no other set has come first in every order.
    alone = F.col("n") - F.count("*").over(Window.partitionBy("digest"))
    shared = shared.withColumn("alone", alone)
    limit = F.col("n") - F.ceil(F.col("n") * SIMILARITY / 100) + 1
    ranked = shared.select(
        "*",
        *[
            (F.col("alone") + F.row_number().over(Window.partitionBy("digest").orderBy("often", F.xxhash64("token", F.lit(k))))).alias(f"place_{k}")
            for k in range(ORDERS)
        ],
    )
    places = [F.when(F.col(f"place_{k}") <= limit, F.struct(F.lit(k).alias("k"), F.col(f"place_{k}").alias("place"))) for k in range(ORDERS)]
    return ranked.select(F.explode(F.array_compact(F.array(*places))).alias("at"), "token", "digest", "n", "alone").select(
        "at.k", "token", "digest", "n", "alone", "at.place"
    )


#: Whether the sets a and b could be similar enough if the shingle they meet at is the first they share:
#: each must have enough shingles from there on.  (SIMILARITY / (100 + SIMILARITY) of both sizes.)
_POSSIBLE = f"a <> b and (100 + {SIMILARITY}) * least(na - pa + 1, nb - pb + 1) >= {SIMILARITY} * (na + nb)"


def _met(pairs: DataFrame, before: DataFrame | None) -> DataFrame:
    """(a, b, orders) of the rows (a, b, k) and of those from before: a bit for each order k that the pair met under."""
    rows = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.expr("shiftleft(1, k)").alias("orders"))
    rows = rows if before is None else rows.unionAll(before)
    return rows.groupBy("a", "b").agg(F.bit_or("orders").alias("orders"))


def _links(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left = sets.select(F.col("digest").alias("a"), F.col("n").alias("na"), F.col("tokens").alias("ta"))
    right = sets.select(F.col("digest").alias("b"), F.col("n").alias("nb"), F.col("tokens").alias("tb"))
    both = F.size(F.array_intersect("ta", "tb"))
    return candidates.join(left, "a").join(right, "b").where(both * 100 >= (F.col("na") + F.col("nb") - both) * SIMILARITY).select("a", "b")


def _class_components(sets: DataFrame) -> DataFrame:
    """(node, component) of the linked sets."""
    lists = staged(_postings(sets), "near-postings")
    links = partly = None
    every = F.col("orders") == (1 << ORDERS) - 1
    for round_ in range(STAR_ROUNDS + 1):
        if round_ < STAR_ROUNDS:
            # Compare each class of a list with the one that has the fewest shingles of its own, most
            # likely the text that the others are copies of.  It then leaves the list.
            heads = staged(lists.groupBy("k", "token").agg(F.min(F.struct("alone", "digest", "n", "place")).alias("head"), F.count("*").alias("size")).where("size > 1"), "near-heads")
            head = heads.select("k", "token", F.col("head.digest").alias("a"), F.col("head.n").alias("na"), F.col("head.place").alias("pa"))
            pairs = lists.withColumnsRenamed({"digest": "b", "n": "nb", "place": "pb"}).join(head, ["k", "token"]).where(_POSSIBLE)
        else:
            other = lists.select("k", "token", F.col("digest").alias("b"), F.col("n").alias("nb"), F.col("place").alias("pb"), F.col("component").alias("other"))
            own = lists.withColumnsRenamed({"digest": "a", "n": "na", "place": "pa"})
            pairs = own.join(other, ["k", "token"]).where("a < b and component <> other").where(_POSSIBLE)
        # A pair can meet under one order in this round and under another in a later one, as the lists have different heads.
        met = staged(_met(pairs, partly), "near-met")
        partly = met.where(~every)
        new = _links(met.where(every).select("a", "b"), sets)
        links = staged(new if links is None else links.unionAll(new), "near-links")
        found = staged(components(links), "near-components")
        if round_ < STAR_ROUNDS:
            rest = lists.drop("component").join(heads, ["k", "token"]).where("digest <> head.digest").drop("head", "size")
            label = F.coalesce("component", "digest").alias("component")
            rest = rest.join(found.withColumnRenamed("node", "digest"), "digest", "left").select("k", "token", "digest", "n", "alone", "place", label)
            open_ = rest.groupBy("k", "token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
            lists = staged(rest.join(open_, ["k", "token"], "left_semi"), "near-postings")
    return found


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id, row_key, kept.

    ``component_id`` is the smallest id that links lead to, the row's own
    included.  ``kept`` marks its row, or one of the rows where all ids are null; a row that
    repeats exactly is marked like the first.  Null or blank texts have no shingles and link with nothing.
    """
    outlines = staged(_outlines(docs, id_col, text_col), "near-outlines")
    sets = staged(_full_sets(docs, outlines, _resembling(outlines), text_col), "near-sets")
    found = _class_components(sets)
    # Each set belongs to its component, or is one of its own.
    sized = outlines.where("n > 0").groupBy("digest").agg(F.min(F.struct(F.isnull("id").alias("none"), "id", "text_hash")).alias("least"))
    labelled = sized.join(found.withColumnRenamed("node", "digest"), "digest", "left").select(
        "digest", "least", F.coalesce("component", "digest").alias("component")
    )
    labelled = staged(labelled, "near-labels")
    least = labelled.groupBy("component").agg(F.min("least").alias("first_row"))
    labels = staged(labelled.join(least, "component").select("digest", "first_row"), "near-labels")
    is_first = F.col("id").eqNullSafe(F.col("first_row.id")) & (F.col("text_hash") == F.col("first_row.text_hash"))
    return (
        outlines.drop("first").join(labels, "digest", "left")
        .select(
            F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
            F.when(F.col("n") > 0, F.col("first_row.id")).otherwise(F.col("id")).alias("component_id"),
            F.struct(F.col("id"), F.col("text_hash").alias("text")).alias("row_key"),
            ((F.col("n") == 0) | is_first).alias("kept"),
        )
    )


def near_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and the smallest document it is linked with."""
    return near_duplicates(documents(spark, folder)).drop("row_key", "kept")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the document of the smallest id of each linked group, all columns unchanged."""
    return only_rows(docs, near_duplicates(docs, id_col, text_col).where("kept"), id_col, text_col)

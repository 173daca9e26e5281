"""Vector search and resampling against brute force."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import resampling, vector_search


def _brute_force(rows, queries, k):
    found = []
    for q, x in queries:
        scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q and len(x) == len(y))
        found += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(found)


@pytest.mark.parametrize("high", [3, 600, 2**28])
def test_best_vectors(spark, monkeypatch, high):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 100)
    draw = np.random.default_rng(high)
    # Invented vectors: with few different numbers many scores are equal; some rows repeat others, and some are shorter.
    rows = [(i, draw.integers(-high, high, 5 if i % 50 == 7 else 8).tolist()) for i in range(700)]
    rows += [(1000 + i, rows[3][1]) for i in range(150)]
    schema = "id long, vector array<long>"
    vectors = spark.createDataFrame(rows, schema).repartition(3)
    queries = [r for r in rows if r[0] % 10 == 7] + [(5000, [0] * 8), (5001, [high] * 8), (5002, [1])]
    got = vector_search.top_k(vectors, spark.createDataFrame(queries, schema), 10).collect()
    assert sorted(map(tuple, got)) == _brute_force(rows, queries, 10)


def test_vectors_that_cannot_be_compared_are_left_out(spark):
    rows = [(1, [0.5, -0.0001]), (2, None), (3, [1.0, None]), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]), (None, [1.0, 1.0]), (6, [1.0, 2.0]), (7, [])]
    vectors = vector_search.quantised(spark.createDataFrame(rows, "k long, v array<float>"), "k", "v")
    assert sorted(map(tuple, vectors.collect())) == [(1, [512, -1]), (6, [1024, 2048]), (7, [])]
    assert list(map(tuple, vector_search.top_k(vectors, vectors.where("id = 6")).collect())) == [(6, 1, 1, 512 * 1024 - 2048)]
    assert vector_search.top_k(vectors.limit(0), vectors).count() == 0
    assert vector_search.top_k(vectors, vectors.limit(0)).count() == 0


def test_similar_embeddings(spark, folders):
    rows = spark.read.parquet(f"{folders['sf0.01']}/embeddings.parquet").collect()
    rows = [(r.vec_id, [math.floor(1024 * x) for x in r.embedding]) for r in rows]
    got = vector_search.search_report(spark, folders["sf0.01"]).collect()
    assert sorted(map(tuple, got)) == _brute_force(rows, [r for r in rows if r[0] % 100 == 0], 10)


def _features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[k : k + n]).encode() for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def _resampled(docs, target, share):
    bucket = lambda texts: Counter(zlib.crc32(f) % 10_000 for t in texts for f in _features(t)[1])
    s, t = bucket(x for _, x in docs), bucket(target)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (sum(s.values()) + 10_000) / ((s[b] + 1) * (sum(t.values()) + 10_000))))
    rows, able = [], []
    for i, text in docs:
        n_words, found = _features(text)
        weight = sum(gain(zlib.crc32(f) % 10_000) for f in found)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((i, len(found), weight, score))
        if n_words >= 20:
            able.append((-score, i is None, i, rows[-1]))
    ranks = Counter()
    for rank, (*_, row) in enumerate(sorted(able)[: len(able) * share // 100], 1):
        ranks[*row, rank] += 1
    drawn = Counter(r[:4] for r in ranks.elements())
    return ranks + Counter((*r, None) for r in (Counter(rows) - drawn).elements())


@pytest.mark.parametrize("share", [5, 50, 100])
def test_resampling(spark, odd_docs, odd_texts, share):
    # Made-up target texts: one of the documents, and one with a word of more bytes than are hashed together.
    target = [odd_texts[0][1], None, "x" * 200 + " y " + "z" * 49 + "-" + "z" * 48]
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    more = [(100 + k, target[2] + " " + odd_texts[k % 8][1]) for k in range(40)]
    docs = odd_docs.select("doc_id", "text").unionAll(spark.createDataFrame(more, "doc_id long, text string"))
    got = Counter(map(tuple, resampling.resample(docs, texts, share=share).collect()))
    assert got == _resampled(odd_texts + more, target, share)


def test_resampling_without_documents_or_target(spark, odd_docs, no_docs):
    assert resampling.resample(no_docs, odd_docs).count() == 0
    assert resampling.resample(odd_docs, no_docs, share=50).where("rank = 1").count() == 1


def test_cutoff_of_tied_numbers(spark):
    rows = spark.createDataFrame([(x,) for x in [-7, 3, 3, 3, 900_000, 12]], "x long")
    assert [resampling.cutoff(rows, F.col("x"), n) for n in range(1, 7)] == [900_000, 12, 3, 3, 3, -7]

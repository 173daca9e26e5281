"""Exact, near and substring duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import exact_dedup, near_dedup, repeats
from tillroll.llm.components import components


def test_exact_duplicates(odd_docs, odd_texts):
    groups = defaultdict(list)
    for i, t in odd_texts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i or 0, i))
    expected = Counter()
    for text, rows in groups.items():
        for *_, i in rows:
            expected[i, min(rows)[3], len(rows), hashlib.sha256(text.encode()).hexdigest()] += 1
    got = exact_dedup.exact_duplicates(odd_docs, hash_all=True).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)
    left = exact_dedup.drop_exact_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == len(groups)


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def _check_near_duplicates(docs, texts):
    rows = [(i, _shingles(t)) for i, t in texts]
    group = list(range(len(rows)))
    for a, (_, x) in enumerate(rows):
        for b, (_, y) in enumerate(rows[:a]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    expected = Counter()
    for k, (i, x) in enumerate(rows):
        ids = [j for (j, _), g in zip(rows, group) if g == group[k] and j is not None]
        expected[i, len(x), min(ids, default=None) if x else i] += 1
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect())
    assert got == expected


def test_near_duplicates(odd_docs, odd_texts):
    _check_near_duplicates(odd_docs, odd_texts)


def test_near_duplicates_whose_phrases_stand_in_other_texts(spark):
    # Invented texts: in each four the first two are linked, and the others hold parts of both.
    texts = []
    for k in range(0, 120, 4):
        w = [f"w{k}x{j}" for j in range(1, 13)]
        own = [f"own{k}x{j}" for j in range(20)]
        texts += [(k + j, " ".join(t)) for j, t in enumerate([w, [*w[:11], "changed"], w[:7], w[3:11] + own])]
    _check_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), texts)


def test_shared_shingles_are_counted_once_per_set_in_any_number_of_parts(spark):
    # Invented sets of shingles: neighbours share 30 of their 60.
    shingles = np.random.default_rng(3).integers(1, 1 << 64, 30 * 42, dtype=np.uint64)
    rows = [(k + 1, shingles[30 * k : 30 * k + 60].tobytes()) for k in range(40)] + [(50, np.arange(60, dtype=np.uint64).tobytes())]
    classes = spark.createDataFrame([(d, bytearray(b)) for d, b in rows], "digest long, first binary").repartition(5)
    expected = [(k + 1, 60 - 30 * (k in (0, 39))) for k in range(40)]
    for parts in (1, 37):
        assert sorted(map(tuple, near_dedup._hits(classes, parts).collect())) == expected


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 102), (102, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{k: 1 for k in range(1, 61)}, 100: 100, 101: 100, 102: 100}


def _check_repeats(docs, texts):
    data = [(i, (t or "").encode()) for i, t in texts]
    size, seen = repeats.LENGTH, Counter()
    for _, t in data:
        seen.update(hash(t[k : k + size]) for k in range(len(t) - size + 1))
    expected = Counter()
    for i, t in data:
        gone = bytearray(len(t))
        for k in range(len(t) - size + 1):
            if seen[hash(t[k : k + size])] > 1:
                gone[k : k + size] = b"\1" * size
        kept = bytes(c for c, g in zip(t, gone) if not g)
        expected[i, len(t), len(re.findall(b"\1+", gone)), kept] += 1
    got = repeats.without_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept)) for r in got) == expected
    assert any(r.removed for r in got)


def test_repeats(odd_docs, odd_texts):
    _check_repeats(odd_docs, odd_texts)


def test_repeats_in_a_text_longer_than_a_portion(spark):
    rng = random.Random(5)
    letters = "".join(rng.choices("abcdefgh ", k=1_300_000))
    # Made-up texts: passages from behind the first 2**20 bytes of a long one stand elsewhere, and in itself.
    texts = [(1, letters + "-" + letters[1_200_000:1_200_700]), (2, "x " + letters[1_100_000:1_100_450] + " y"), (3, letters[5:600])]
    _check_repeats(spark.createDataFrame(texts, "doc_id long, text string").repartition(1), texts)


def test_steps_of_rising_numbers():
    for numbers in ([], [0], [5, 6, 65541, 131075, 131076, 2**40, 2**40 + 65535, 2**40 + 65535 * 65537], [65535, 65535 + 0xFFFFFFFF]):
        numbers = np.array(numbers, dtype=np.int64)
        assert repeats.read_steps(repeats.write_steps(numbers)).tolist() == numbers.tolist()


@pytest.mark.parametrize("job", [exact_dedup.exact_duplicates, near_dedup.near_duplicates, repeats.without_repeats])
def test_no_documents(no_docs, job):
    assert job(no_docs).count() == 0


def test_one_near_copy_stays(spark, odd_docs, odd_texts):
    kept = near_dedup.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    # Of the copies the smallest id stays; blank texts, texts of their own and each passage with other words around it stay too.
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [3, 20, 21, 22, 23, 30, 31, 32, 33, 35, 40, 50, 51]
    assert [r.text for r in kept.where("doc_id is null").collect()] == ["no id"]
    # Copies without any id, and a column that has a name of ours.
    nameless = spark.createDataFrame([(None, odd_texts[k][1], k) for k in (0, 3, 4)], "doc_id long, text string, row_key int")
    left = near_dedup.drop_near_duplicates(nameless).collect()
    assert len(left) == 1 and left[0].row_key in (0, 3, 4)

"""Language identification, scoring, decontamination: held-out accuracy and brute force."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import decontamination, language, scoring
from tests.llm.conftest import sentence


def test_language_of_held_out_documents(spark, folders):
    found = language.language_report(spark, folders["sf0.01"]).where("held_out")
    docs = spark.read.parquet(f"{folders['sf0.01']}/documents.parquet").select("doc_id", "lang")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_memory_of_counting_follows_distinct_grams_not_texts():
    texts = ["the same made-up sentence again and again. " * 25] * 1000
    tracemalloc.start()
    try:
        tables = language._ngram_table(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # The hashes of all million characters would take 48 MB.
    assert peak < 40_000_000
    few = language._ngram_table(texts[:1])
    assert [list(t["gram"]) for t in tables] == [list(t["gram"]) for t in few]
    assert list(tables[-1]["count"]) == list(1000 * few[-1]["count"])


def test_short_texts_in_other_languages_are_rejected(spark, folders):
    docs = spark.read.parquet(f"{folders['sf0.01']}/documents.parquet").select("doc_id", "text", "lang")
    model = language.fit(docs)
    # Invented sentences in Dutch, Finnish, Polish, Turkish and Russian, which no label names.
    other = [
        "De regering heeft gisteren besloten dat de nieuwe wet pas volgend jaar van kracht wordt, omdat er nog veel vragen zijn over de kosten.",
        "Hyvää huomenta, miten voit tänään? Minulla on paljon työtä, mutta illalla menen ystävieni kanssa järvelle uimaan.",
        "Dzisiaj jest bardzo ładna pogoda, więc po pracy idziemy z dziećmi na długi spacer do parku nad rzeką.",
        "Bugün hava çok güzel, bu yüzden işten sonra çocuklarla birlikte nehir kıyısındaki parka yürüyüşe gidiyoruz.",
        "Сегодня очень хорошая погода, поэтому после работы мы идём с детьми гулять в парк у реки.",
    ]
    found = language.identify(spark.createDataFrame([(t,) for t in other], "text string"), model)
    assert found.where("not rejected").count() == 0
    for size in (10, 40, 130, 100_000):
        judged = language.identify(docs.withColumn("text", F.substring("text", 1, size)), model).where("lang_pred <> 'und'")
        assert judged.agg(F.avg(F.col("rejected").cast("int"))).first()[0] < 0.01


def test_language_of_odd_documents(odd_docs, no_docs, odd_texts):
    model = language.fit(odd_docs)
    found = language.identify(odd_docs, model).collect()
    assert len(found) == len(odd_texts)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {30, 31, 32}
    assert all(0 <= r.score <= 1 for r in found)
    assert language.identify(no_docs, model).count() == 0
    assert language.identify(odd_docs, language.fit(no_docs)).where("not rejected").count() == 0


def test_scores(odd_docs, odd_texts):
    tokens = lambda t: (t or "").encode().lower().split() + [b"\n"]
    seen = Counter(w for i, t in odd_texts if i in (3, 20, 40) for w in tokens(t))
    total = sum(seen.values())
    training = F.coalesce(F.col("doc_id").isin(3, 20, 40), F.lit(False))
    got = sorted((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in scoring.score(odd_docs, training).collect())
    base = lambda w: math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1)))
    assert got == sorted(
        (len(w), sum(seen[x] > 0 for x in w), total, round(sum(map(base, w)), 4)) for w in (tokens(t) for _, t in odd_texts)
    )


def _trie(texts):
    grams = np.concatenate([g for g, _ in scoring._byte_contexts(b"".join(map(scoring._normal, texts)))])
    gram, count = np.unique(grams, return_counts=True)
    return scoring.Trie(gram, count.astype(float))


def test_model_chances_add_up_to_one():
    trie = _trie(["the then a the an that", "an ant", "The end"])
    for before in (b"\x02" * 7, b"\x02\x02\x02the ", b"the the", b"an that", b"zz then", b"zzzzzzz"):
        grams = np.uint64(int.from_bytes(before, "big") << 8) | np.arange(256, dtype=np.uint64)
        assert (10 ** trie.gram_chances(grams)).sum() == pytest.approx(1, abs=1e-3)


def test_portions_and_parts_equal_the_whole(odd_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(scoring, "PORTION_BYTES", 3000)
    monkeypatch.setattr(scoring, "PART_BYTES", 5000)
    training = lambda i: i is not None and i % 2 == 1
    trie = _trie([t or "" for i, t in odd_texts if training(i)])
    want = []
    for i, text in odd_texts:
        grams = np.concatenate([g for g, _ in scoring._byte_contexts(scoring._normal(text or ""))])
        want.append((i or -1, trie.gram_chances(grams).sum(), len(grams)))
    got = scoring.score(odd_docs, F.coalesce(F.col("doc_id") % 2 == 1, F.lit(False))).collect()
    # Each byte's chance is rounded to a part of a digit.
    for (i, chance, size), (j, score) in zip(sorted(want), sorted((r.doc_id or -1, r.score) for r in got), strict=True):
        assert i == j and score == pytest.approx(chance, abs=0.51 * size / scoring.DIGIT, rel=1e-6)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_documents_score_above_word_frequencies(spark, folders, scale):
    found = scoring.scoring_report(spark, folders[scale]).where("held_out")
    score, base, tokens = found.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert score / tokens > base / tokens + 0.1


def test_scores_without_training_text(odd_docs, odd_texts):
    found = scoring.score(odd_docs, F.lit(False)).collect()
    assert len(found) == len(odd_texts)
    assert all(math.isfinite(r.score) and math.isfinite(r.base_score) and r.train_tokens == 0 for r in found)


def test_scoring_no_documents(no_docs):
    assert scoring.score(no_docs, F.lit(True)).count() == 0


def test_edit_search_against_the_plain_recurrence():
    rng = random.Random(1)
    for _ in range(200):
        item, text = (bytes(rng.choice(b"abc") for _ in range(n)) for n in (rng.randint(1, 12), rng.randint(0, 20)))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontamination.edit_search(item, text)[0] == min(row)


def test_contaminated_documents(spark, odd_docs):
    rng = random.Random(8)
    items = [(k, sentence(rng, 25)) for k in range(30)] + [(98, None), (99, "short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    # Invented documents: each holds an item with one letter in 20 changed.
    spoiled = ["".join("z" if rng.random() < 0.05 else c for c in t) for _, t in items[:30]]
    docs = spark.createDataFrame(
        [(k, f"{sentence(rng, 40)}\n{t.upper()} {sentence(rng, 40)}") for k, t in enumerate(spoiled)], "doc_id long, text string"
    )
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert all(d == i for d, i in found) and len(found) >= 28
    assert decontamination.contaminated(odd_docs, benchmark).count() == 0
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark).count() == 30 - len(found)


def test_every_edited_item_against_the_exact_search(spark):
    rng = random.Random(12)
    # Made-up items of very different lengths, and documents that hold one with up to one letter in 12 changed.
    items = [(k, sentence(rng, n)) for k, n in enumerate([5, 12, 40, 40, 80, 3000])]
    docs = []
    for k in range(60):
        text = "".join(rng.choice("abcdefghij ") if rng.random() < rng.choice([0, 0.03, 0.08]) else c for c in items[k % 5][1])
        docs.append((k, f"{sentence(rng, 20)} {text} {sentence(rng, 20)}"))
    docs.append((60, "before " + items[5][1].replace("a", "A").replace(" ", "\n", 50) + " after"))
    exact = {
        (d, i): decontamination.edit_search(decontamination.plain(x), decontamination.plain(t))[0]
        for d, t in docs for i, x in items if len(x) < 1000 or d == 60
    }
    wanted = {(d, i): n for (d, i), n in exact.items() if n <= decontamination.EDIT_SHARE * len(items[i][1])}
    got = decontamination.contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    found = {(r.doc_id, r.item_id): r.edits for r in got}
    assert found.items() <= wanted.items() and len(found) >= 0.95 * len(wanted) and (60, 5) in found

"""Packing, sharding, token counts and the fixity audit: exact round trips."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tillroll.llm import fixity, packing, sharding, token_counts
from tillroll.llm.common import numbered, staged
from tillroll.llm.tokens import encoder, vocabulary_path


def test_pieces_join_to_the_ids_of_the_tokenizer(spark, odd_docs, odd_texts, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up texts with the string of the vocabulary's special token.
    more = [(60, "one<|endoftext|>two <|endoftext|> <|endoftext|"), (61, "<|endoftext|>")]
    odd_texts = odd_texts + more
    pieces = packing.pack(odd_docs.select("doc_id", "text").unionAll(spark.createDataFrame(more, "doc_id long, text string"))).collect()
    assert all(p.length & (p.length - 1) == 0 and p.length <= 1024 and len(p.ids) == 4 * p.length for p in pieces)
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    found = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        found[p.doc_id].append(bytes(p.ids))
    once = {i: t for i, t in odd_texts if i is not None and i != 40}
    for i, text in once.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert b"".join(found[i]) == b"".join(x.to_bytes(4, "little") for x in ids)
    assert packing.pack(no_docs).count() == 0


def test_shards_follow_weights_and_growth_moves_rows_only_there(spark):
    tree = {"a": {"r": {0: 1.0, 1: 3.0}}, "b": {"r": {2: 4.0}, "s": {3: 0.0}}}
    ids = spark.range(40_000)
    placed = ids.select(
        sharding.place(F.col("id"), tree).alias("old"), sharding.place(F.col("id"), sharding.with_new_region(tree, 4, 2.0)).alias("new")
    )
    counts = {r.old: r["count"] / 40_000 for r in placed.groupBy("old").count().collect()}
    assert set(counts) == {0, 1, 2} and all(abs(counts[s] - w) < 0.01 for s, w in ((0, 0.125), (1, 0.375), (2, 0.5)))
    moved = placed.where("old <> new")
    assert abs(moved.count() / 40_000 - 0.2) < 0.01 and moved.where("new <> 4").count() == 0


def test_numbers_are_gapless_with_repeated_rows(spark):
    rows = staged(spark.createDataFrame([(k % 3, k % 7) for k in range(500)] + [(None, None)] * 2, "g int, x int"), "test-rows")
    found = defaultdict(list)
    for r in numbered(rows.where("g is not null"), "g", "slot").collect():
        found[r.g].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in found.values()) and sum(map(len, found.values())) == 500


def test_counts_after_edits_equal_fresh_counts(monkeypatch):
    rng, encode = random.Random(3), encoder(vocabulary_path())
    for _ in range(500):
        monkeypatch.setattr(token_counts, "LEAF_CHARS", rng.choice([1, 3, 10]))
        text = token_counts.CountedText(encode, "".join(rng.choice("ab  \n't's.é1") for _ in range(rng.randint(0, 60))))
        for _ in range(4):
            assert text.tokens == len(encode.ids(text.text)) and sum(text.leaf_chars) == len(text.text)
            text.edit(rng.randint(0, 65), rng.choice([0, 1, 5, 30]), "".join(rng.choice("ab  \n's") for _ in range(rng.choice([0, 1, 5]))))


def test_edits_of_odd_documents(odd_docs, odd_texts):
    edits = F.expr("if(doc_id = 51, array(named_struct('at', 100, 'removed', 3, 'inserted', ' new')), null)")
    got = token_counts.recount(token_counts.with_token_trees(odd_docs).withColumn("edits", edits)).collect()
    assert len(got) == len(odd_texts)
    assert all(0 < r.encoded_chars < r.n_chars / 10 if r.doc_id == 51 else r.tokens == r.tokens_before for r in got)


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([(k, f"http://x/{k}", "page " * k) for k in range(1, 400)] + [(None, None, None)], "page_id long, url string, html string")
    records = staged(fixity.archive(pages, "page_id", "url", "html", per_file=150), "test-archive")
    assert fixity.audit(records, records).count() == 0
    assert fixity.audit(records.limit(0), records.limit(0)).count() == 0
    # Damaged on purpose: one record changed, one gone.
    damaged = records.where("id is null or id <> 7").withColumn("record", F.expr("if(id = 300, concat('x', record), record)"))
    places = {r.id: (r.file, r.offset) for r in records.where("id in (7, 300)").collect()}
    got = {(r.file, r.offset): r.fault for r in fixity.audit(records, damaged).collect()}
    assert got == {places[7]: "missing right", places[300]: "changed"}


def test_shard_report_against_its_laws(spark, tmp_path, odd_texts):
    import zlib

    rows = [(i, t) for i, t in odd_texts if i is not None] + [(1000 + k, f"text {k}") for k in range(900)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sharding.shard_report(spark, str(tmp_path)).collect()
    sizes = lambda t: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()))
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in got) == sorted((i, *sizes(t)) for i, t in rows)
    slots, shard = defaultdict(list), {}
    for r in got:
        slots[r.shard].append(r.slot)
        # The id decides, so that rows which repeat it lie together; only the ninth shard takes rows.
        assert shard.setdefault(r.doc_id, (r.shard, r.grown_shard)) == (r.shard, r.grown_shard) and r.grown_shard in (r.shard, 8)
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 50 < sum(r.grown_shard == 8 for r in got) < 150

"""Token alignment against the plain definition, over whole texts and in small pieces."""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import alignment


def _tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.json")
    a = Tokenizer.from_file(path)
    a.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        entries = {i: entry for entry, i in json.load(file)["model"]["vocab"].items()}
    # The vocabulary writes each byte as a printable character.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def tokens(text):
        first = [(i, bytes(letters[c] for c in entries[i])) for i in a.encode(" " + text, add_special_tokens=False).ids]
        pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
        return first, [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]

    return tokens


def _expected(rows):
    tokens, found = _tokenizers(), []
    for i, text in rows:
        a, b = tokens(text) if text else ([], [])
        if not all(b"".join(t for _, t in side) == (" " + (text or "")).encode() for side in (a, b)):
            a = b = []
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
        groups, at_a, at_b = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            to_a, to_b = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(([x for x, _ in a[at_a:to_a]], [x for x, _ in b[at_b:to_b]]))
            at_a, at_b = to_a, to_b
        found.append((i, len(a), len(b), groups))
    counts = Counter((a[-1], b[-1]) for *_, groups in found for a, b in groups)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    rows = Counter()
    for i, n_a, n_b, groups in found:
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        rows[i, n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest] += 1
    return rows, counts


ODD = ["<|endoftext|> and </s> <unk>", "  two  spaces ", "a▁b", "tab\tand\r\nlines\n", "<0x41>", "ﬁ ① x̀", "\x00\x01", "🙂🙂", "é é"]


@pytest.mark.parametrize("passes", [1, 4])
def test_alignment(spark, odd_docs, odd_texts, monkeypatch, passes):
    more = [(200 + k, t) for k, t in enumerate(ODD)]
    docs = odd_docs.select("doc_id", "text").unionAll(spark.createDataFrame(more, "doc_id long, text string"))
    rows, counts = _expected(odd_texts + more)
    monkeypatch.setattr(alignment, "PAIRS", len(counts) // passes + 1)
    got, found = alignment.token_pairs(docs)
    assert Counter(map(tuple, got.collect())) == rows
    assert {(r.a, r.b): r.n for r in found.collect()} == counts


@pytest.mark.parametrize("steps", [1, 7, 500])
def test_alignment_in_small_pieces(odd_texts, monkeypatch, steps):
    both = alignment.vocabularies(os.environ["TOKENIZER_DIR"])
    ids = both.encode([t for _, t in odd_texts if len(t or "") < 5000] + ODD)
    whole = alignment.align(both, *ids)
    monkeypatch.setattr(alignment, "PIECE_STEPS", steps)
    assert alignment.align(both, *ids) == whole


def test_no_texts_to_align(no_docs, odd_docs):
    assert alignment.token_pairs(no_docs)[0].count() == 0
    blank, pairs = alignment.token_pairs(odd_docs.where("doc_id in (30, 31)"))
    assert [tuple(r)[1:] for r in blank.collect()] == [(0, 0, 0, 0, 0, 0, "")] * 2 and pairs.count() == 0


def test_cuts_of_a_merge_keep_order_and_equal_ends():
    rng = random.Random(2)
    for _ in range(300):
        a, b = (np.array(sorted(rng.sample(range(40), rng.randint(0, 20)))) for _ in range(2))
        for step in range(len(a) + len(b) + 1):
            i, j = alignment.cut_merge(a, b, step)
            assert step <= i + j <= step + 1
            assert all(x < y for x in [*a[:i], *b[:j]] for y in [*a[i:], *b[j:]])

"""Small documents with the odd cases every corpus operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, keep_id long, id string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Invented texts: copies, near copies, shared passages, null and blank ones, a repeated row, a very long one."""
    rng = random.Random(4)
    base, passage = sentence(rng, 120), sentence(rng, 110)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    texts = [(k, base) for k in (5, 3, 9)] + [(10, near), (11, base.upper()), (12, base.replace(" ", "\n"))]
    texts += [(20 + k, sentence(rng, 30) + " " + passage + " " + sentence(rng, 30)) for k in range(4)]
    texts += [(30, None), (31, ""), (32, " \t\n"), (33, "one two"), (34, "One  TWO"), (35, "été ß 漢字 🙂")]
    texts += [(40, passage), (40, passage), (None, "no id"), (None, base), (50, "again " * 3000), (51, sentence(rng, 9000))]
    return texts


@pytest.fixture()
def odd_docs(spark, odd_texts):
    rows = [(i, t, "en", None, None, "x", 1, "y") for i, t in odd_texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

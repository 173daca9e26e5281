"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves where a new pre-token is certain to begin (at a space
before other text), so each leaf's tokens depend on the leaf alone.  A segment
tree holds the leaves' counts and their sums.  An edit encodes again only the
leaves it touches, with the one before where it reaches a leaf's beginning, and
updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tokens import Encoder, encoder, vocabulary_path

#: Characters after which a leaf ends at the next possible place.
LEAF_CHARS = 500

_BREAK = re.compile(r" (?=\S)")

TREE_COLUMNS = {"leaf_chars": "array<int>", "tree": "array<int>"}


def cut(text: str) -> list[str]:
    """The leaves of a text."""
    leaves, start = [], 0
    while found := _BREAK.search(text, start + LEAF_CHARS):
        leaves.append(text[start : found.start()])
        start = found.start()
    return [*leaves, text[start:]]


class CountedText:
    """A text with its leaves' sizes and its segment tree (node i above 2i and 2i + 1, the total at 1)."""

    def __init__(self, encode: Encoder, text: str, leaf_chars: list[int] | None = None, tree: list[int] | None = None):
        self.encode, self.text, self.encoded_chars = encode, text, 0
        if leaf_chars is None or tree is None:
            leaves = cut(text)
            self.leaf_chars = [len(leaf) for leaf in leaves]
            self.tree = [0] * len(leaves) + [self._count(leaf) for leaf in leaves]
            for node in reversed(range(1, len(leaves))):
                self.tree[node] = self.tree[2 * node] + self.tree[2 * node + 1]
        else:
            self.leaf_chars, self.tree = list(leaf_chars), list(tree)

    @property
    def tokens(self) -> int:
        return self.tree[1]

    def _count(self, text: str) -> int:
        self.encoded_chars += len(text)
        return len(self.encode.ids(text))

    def _set(self, leaf: int, count: int) -> None:
        node = leaf + len(self.leaf_chars)
        change, self.tree[node] = count - self.tree[node], count
        while change and node > 1:
            node //= 2
            self.tree[node] += change

    def edit(self, at: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``at`` on; both are cut to the text's length."""
        at = min(max(at, 0), len(self.text))
        end = min(at + max(removed, 0), len(self.text))
        self.text = self.text[:at] + inserted + self.text[end:]
        first, start = 0, 0
        while first < len(self.leaf_chars) - 1 and start + self.leaf_chars[first] < at:
            start += self.leaf_chars[first]
            first += 1
        last, stop = first, start + self.leaf_chars[first]
        # A removal that ends where a leaf begins leaves that leaf as it is.
        while stop < end:
            last += 1
            stop += self.leaf_chars[last]
        stop += len(inserted) - (end - at)
        while first and not _BREAK.match(self.text, start):
            first -= 1
            start -= self.leaf_chars[first]
        self.leaf_chars[first : last + 1] = [stop - start] + [0] * (last - first)
        self._set(first, self._count(self.text[start:stop]))
        for leaf in range(first + 1, last + 1):
            self._set(leaf, 0)


def with_token_trees(docs: DataFrame, text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with the columns leaf_chars and tree; ``tree[1]`` is the number of tokens.

    Null texts count as empty.  Columns of these names are replaced.
    """
    path, names = vocabulary_path(tokenizer_dir), [c for c in docs.columns if c not in TREE_COLUMNS]
    schema = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names] + [f"{c} {t}" for c, t in TREE_COLUMNS.items()]
    text_at = names.index(text_col)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [CountedText(encoder(path), t or "") for t in batch.column(text_at).to_pylist()]
            added = [pa.array([c.leaf_chars for c in counted], pa.list_(pa.int32())), pa.array([c.tree for c in counted], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*names, *TREE_COLUMNS])

    return docs.select(*[docs[c] for c in names]).mapInArrow(build, ", ".join(schema))


def recount(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits", tokenizer_dir: str | None = None
) -> DataFrame:
    """One row per row of ``docs``: id, tokens_before, tokens, n_chars, encoded_chars, leaf_chars, tree.

    ``docs`` has the text before the edits with its tree (``with_token_trees``) and
    the edits, an array of (at, removed, inserted) in characters, applied in turn.
    Null edits, and nulls in an edit, change nothing.  ``encoded_chars`` tells how
    much text was encoded again.
    """
    path = vocabulary_path(tokenizer_dir)
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), docs[edits_col].alias("edits"), "leaf_chars", "tree")
    counts = ["tokens_before", "tokens", "n_chars", "encoded_chars"]

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, counted = [], []
            for row in batch.select(["text", "edits", "leaf_chars", "tree"]).to_pylist():
                text = CountedText(encoder(path), row["text"] or "", row["leaf_chars"], row["tree"])
                before = text.tokens
                for e in row["edits"] or []:
                    if e:
                        text.edit(e["at"] or 0, e["removed"] or 0, e["inserted"] or "")
                counted.append(text)
                rows.append((before, text.tokens, len(text.text), text.encoded_chars))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    *[pa.array([r[k] for r in rows], pa.int64()) for k in range(len(counts))],
                    pa.array([c.leaf_chars for c in counted], pa.list_(pa.int32())),
                    pa.array([c.tree for c in counted], pa.list_(pa.int32())),
                ],
                names=["id", *counts, *TREE_COLUMNS],
            )

    id_type = source.schema["id"].dataType.simpleString()
    schema = [f"id {id_type}", *[f"{c} long" for c in counts], *[f"{c} {t}" for c, t in TREE_COLUMNS.items()]]
    return source.mapInArrow(update, ", ".join(schema)).withColumnRenamed("id", id_col)

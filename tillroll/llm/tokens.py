"""Token ids of whole texts with a published byte-level BPE vocabulary.

The vocabulary is read from its rank file, which gives the same ids as its
``tokenizers`` file several times faster.  That file also names the special tokens.
"""

from __future__ import annotations

import base64
import json
import os
from array import array

VOCABULARY = "byte_bpe_50k.tiktoken"
#: The same vocabulary for ``tokenizers``, beside it.
DEFINITION = "byte_bpe_50k.json"

#: How the vocabulary splits texts before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """The vocabulary's rank file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


class Encoder:
    """Encodes whole texts.

    Strings of special tokens are ordinary text for ``ids``; ``packed`` gives them their own ids, as the
    tokenizer does unless told otherwise.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.join(os.path.dirname(path), DEFINITION), encoding="utf-8") as file:
            special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self._ranks = ranks
        self._encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def token_bytes(self) -> list[bytes]:
        """The bytes of each token, in the order of their ids."""
        return sorted(self._ranks, key=self._ranks.get)

    def ids(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(text)

    def packed(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for a vocabulary file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]

"""Token ids of ordinary texts from a public byte-level vocabulary."""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str | None = None) -> bytes:
    """Content of a file of token ranks; by default byte_bpe_50k.tiktoken in TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()


class Encoder:
    """Ids as little-endian bytes of ``kind``, the smallest that holds them and the end id."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1
        self.kind = np.dtype("<u2" if self.end < 1 << 16 else "<u4")

    def encode(self, text: str) -> bytes:
        return array("H" if self.kind.itemsize == 2 else "I", self.encoding.encode_ordinary(text)).tobytes()

    def count(self, text: str) -> int:
        return len(self.encoding.encode_ordinary(text))


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> Encoder:
    """The encoder of a vocabulary, made once in each process."""
    return Encoder(vocabulary)

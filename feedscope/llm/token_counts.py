"""Token counts that follow edits without encoding whole documents again.

A document is cut into leaves of a few hundred characters at places that no token crosses. A
binary tree over the leaves keeps the characters and tokens of every subtree. An edit is found by
walking down the character sums; only the leaves that it touches, and one whole leaf on either
side as context, are encoded again, and the sums above them are updated. What was encoded again
is cut into leaves again, so that however many edits a place has seen, the next one stays small.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedscope.llm.tokens import Encoder, encoder

LEAF_CHARS = 400
BREAK = re.compile(r"(?<=\S) (?=\S)")
TREE = "struct<n_tokens: bigint, chars: array<int>, tokens: array<int>>"
EDITED = "struct<text: string, n_tokens: bigint, n_encoded: bigint, chars: array<int>, tokens: array<int>>"


def _parts(text: str) -> list[str]:
    """The text in pieces of LEAF_CHARS or a little more, cut where no token crosses; at least one."""
    cuts = [0]
    while found := BREAK.search(text, cuts[-1] + LEAF_CHARS):
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def _sums(leaves: list[int]) -> list[int]:
    """The leaves with all subtree sums before them."""
    n = 1 << (len(leaves) - 1).bit_length()
    tree = [0] * n + leaves + [0] * (n - len(leaves))
    for node in range(n - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree


class TokenTree:
    """Text with subtree sums: node 1 is the root, node i has children 2i and 2i + 1."""

    def __init__(self, text: str, chars: list[int], tokens: list[int]):
        self.text, self.chars, self.tokens = text, chars, tokens
        self.leaves = len(chars) // 2
        self.encoded = 0

    @classmethod
    def build(cls, text: str, enc: Encoder) -> TokenTree:
        parts = _parts(text)
        return cls(text, _sums([len(p) for p in parts]), _sums([enc.count(p) for p in parts]))

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` (the last filled one at the end), and its start."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if at - start >= self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def _set(self, node: int, chars: int, tokens: int) -> None:
        more, further = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more
            self.tokens[node] += further
            node >>= 1

    def edit(self, at: int, removed: int, added: str, enc: Encoder) -> None:
        """Replaces ``removed`` characters from ``at`` on by ``added``; both are kept inside the text."""
        at = min(max(at, 0), len(self.text))
        removed = min(max(removed, 0), len(self.text) - at)
        first, start = self._leaf(max(at - 1, 0))
        last, _ = self._leaf(at + removed)
        if start:
            first, start = self._leaf(start - 1)
        _, begin = self._leaf(at + removed)
        last, begin = self._leaf(min(begin + self.chars[last], len(self.text)))
        stop = begin + self.chars[last]
        self.text = self.text[:at] + added + self.text[at + removed:]
        stop += len(added) - removed
        part = self.text[start:stop]
        self.encoded += len(part)
        leaves = [(len(p), enc.count(p)) for p in _parts(part)]
        if len(leaves) <= last + 1 - first:
            for node in range(first, last + 1):
                self._set(node, *(leaves[node - first] if node - first < len(leaves) else (0, 0)))
        else:
            rows = [*zip(self.chars, self.tokens)][self.leaves:]
            rows[first - self.leaves:last + 1 - self.leaves] = leaves
            self.chars, self.tokens = (_sums(list(column)) for column in zip(*(r for r in rows if r[0])))
            self.leaves = len(self.chars) // 2


def token_tree(text: Column, vocabulary: bytes) -> Column:
    """Column struct (n_tokens, chars, tokens): the number of tokens and the tree's sums.

    Null and empty texts have no tokens.
    """

    @F.arrow_udf(TREE)
    def build(texts: pa.Array) -> pa.Array:
        enc = encoder(vocabulary)
        trees = []
        for i in range(0, len(texts), 256):
            for value in texts.slice(i, 256).to_pylist():
                tree = TokenTree.build(value or "", enc)
                trees.append((tree.tokens[1], np.array(tree.chars, np.int32), np.array(tree.tokens, np.int32)))
        return _struct([pa.array([t[0] for t in trees], pa.int64())], ["n_tokens"], trees)

    return build.asNondeterministic()(text)


def edited(text: Column, tree: Column, edits: Column, vocabulary: bytes) -> Column:
    """Column struct (text, n_tokens, n_encoded, chars, tokens) after edits.

    ``edits`` is an array of (at, removed, added), applied one after the other; ``at`` counts
    characters of the text as the earlier edits left it. Places beyond the text mean its end. Null
    edits change nothing. ``n_encoded`` is the number of characters that were encoded again.
    """

    @F.arrow_udf(EDITED)
    def apply(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        enc = encoder(vocabulary)
        out, done = [], []
        for i in range(0, len(texts), 256):
            for value, kept, change in zip(*(a.slice(i, 256).to_pylist() for a in (texts, trees, changes))):
                one = TokenTree(value or "", kept["chars"], kept["tokens"])
                for e in change or ():
                    if e:
                        one.edit(e["at"] or 0, e["removed"] or 0, e["added"] or "", enc)
                done.append((one.text, one.encoded))
                out.append((one.tokens[1], np.array(one.chars, np.int32), np.array(one.tokens, np.int32)))
        first = [pa.array([d[0] for d in done], pa.string()), pa.array([t[0] for t in out], pa.int64()),
                 pa.array([d[1] for d in done], pa.int64())]
        return _struct(first, ["text", "n_tokens", "n_encoded"], out)

    return apply.asNondeterministic()(text, tree, edits)


def _struct(first: list[pa.Array], names: list[str], trees: list[tuple]) -> pa.Array:
    sums = [pa.array([t[k] for t in trees], pa.list_(pa.int32())) for k in (1, 2)]
    return pa.StructArray.from_arrays([*first, *sums], [*names, "chars", "tokens"])

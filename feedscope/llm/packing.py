"""Packing tokenized documents into training rows of one length.

Each task encodes its documents, ends each with an end-of-text id, and packs a few million ids at
a time: documents longer than a row are cut into full rows and a rest, and the pieces are placed
from the longest down, each into the row where the least room is left over. That row is found by
a segment tree over the room left. Nothing is shuffled and no id is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.llm.tokens import encoder, read_vocabulary

SCHEMA = """input_ids binary, position_ids binary, n_tokens int, cu_seqlens array<int>,
            doc_ids array<bigint>, doc_starts array<bigint>"""
AT_ONCE = 4 << 20


class RoomTree:
    """Open rows by the room left in them; finds the least room that is enough."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: dict[int, list[int]] = {}

    def _add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, row: int, room: int) -> None:
        if room:
            self.rows.setdefault(room, []).append(row)
            self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns (row, room) of the least room of at least ``need``."""
        node = need + self.size
        while not self.count[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.size
        self._add(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: np.ndarray, row_length: int) -> list[list[int]]:
    """Pieces of each row, placed by decreasing length with the tightest fit."""
    tree, rows = RoomTree(row_length), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        row, room = tree.take(need) or (len(rows), row_length)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        tree.put(row, room - need)
    return rows


def pack_documents(docs: DataFrame, row_length: int = 2048, vocabulary: str | None = None,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per packed training row.

    ``input_ids`` holds row_length ids (unsigned 16-bit little-endian, 32-bit for vocabularies
    beyond 65,535), filled up with the end id; ``position_ids`` as many positions in the same
    format, from 0 again at each segment; ``n_tokens`` the ids in use. Segment i is
    input_ids[cu_seqlens[i]:cu_seqlens[i + 1]] and continues document doc_ids[i] at its token
    doc_starts[i]. Null and empty texts give the end id alone. Columns other than ``key`` and
    ``text`` are ignored; rows that repeat a key are documents of their own.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(ranks.value)
        end = np.array([enc.end], enc.kind).tobytes()
        held: list[tuple[int | None, bytes]] = []
        size = 0
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                for key_, text_ in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    held.append((key_, enc.encode(text_ or "") + end))
                    size += len(held[-1][1])
                    if size >= AT_ONCE * enc.kind.itemsize:
                        yield from _packed(held, row_length, enc)
                        held, size = [], 0
        if held:
            yield from _packed(held, row_length, enc)

    return docs.select(F.col(key).cast("bigint"), F.col(text)).mapInArrow(run, SCHEMA)


def _packed(held: list, row_length: int, enc) -> Iterator[pa.RecordBatch]:
    wide = enc.kind.itemsize
    sizes = np.array([len(ids) // wide for _, ids in held])
    counts = -(-sizes // row_length)
    owner = np.repeat(np.arange(len(held)), counts)
    starts = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * row_length
    lengths = np.minimum(sizes[owner] - starts, row_length)
    rows = best_fit(lengths, row_length)
    filler, span = np.array([enc.end], enc.kind).tobytes(), np.arange(row_length, dtype="<u2" if row_length <= 1 << 16 else "<u4")
    span = span.astype(enc.kind) if row_length <= np.iinfo(enc.kind).max + 1 else span
    for i in range(0, len(rows), 512):
        out: dict[str, list] = {n: [] for n in ("input_ids", "position_ids", "n_tokens", "cu_seqlens", "doc_ids", "doc_starts")}
        for pieces in rows[i:i + 512]:
            ends = np.cumsum(lengths[pieces])
            used = int(ends[-1])
            ids = b"".join(held[owner[p]][1][starts[p] * wide:(starts[p] + lengths[p]) * wide] for p in pieces)
            out["input_ids"].append(ids + filler * (row_length - used))
            out["position_ids"].append(b"".join(span[:n].tobytes() for n in [*lengths[pieces], row_length - used]))
            out["n_tokens"].append(used)
            out["cu_seqlens"].append([0, *ends.tolist()])
            out["doc_ids"].append([held[owner[p]][0] for p in pieces])
            out["doc_starts"].append(starts[pieces].tolist())
        kinds = (pa.binary(), pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), kinds)], names=list(out))

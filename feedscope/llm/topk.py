"""Exact top-k search by inner product on a bit-sliced index.

Vectors are whole numbers. A block of the index keeps, for each component and each binary digit,
one bitmap over its vectors. A query's scores for the whole block come from adding the bitmaps of
the digits that its own digits select, three at a time, into one bitmap per digit of the sum. The
best rows are then read off from the most significant digit downward. The last digits of the
components are left out of the sums; that bounds the error, and the rows within the bound are
scored exactly.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.llm.common import if_small, stored

BLOCK = 8192
QUERIES = 128
DROPPED = 3
PACKED = "dims int, part bigint, ids binary, vectors binary"


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """Rows (id, v) with v = floor(scale * x); vectors with a missing or non-finite part are left out."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    good = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.coalesce(good & (F.size(vector) > 0), F.lit(False)))
            .select(F.col(key).cast("bigint").alias("id"), F.transform(wide, lambda x: F.floor(x * scale)).alias("v")))


def _packed(rows: DataFrame, most: int) -> DataFrame:
    """Vectors of one length, up to ``most`` at a time, as one row of binary arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        numbers = itertools.count(TaskContext.get().partitionId() << 32)
        def out(dims: int) -> pa.RecordBatch:
            ids, vectors = (np.concatenate(x) for x in zip(*held.pop(dims)))
            return pa.RecordBatch.from_arrays([pa.array([dims], pa.int32()), pa.array([next(numbers)], pa.int64()),
                                               pa.array([ids.tobytes()]), pa.array([vectors.tobytes()])],
                                              names=["dims", "part", "ids", "vectors"])
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            sizes, flat = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
            starts = np.cumsum(sizes) - sizes
            for dims in np.unique(sizes).tolist():
                rows_ = np.flatnonzero(sizes == dims)
                for a in range(0, len(rows_), most):
                    mine = rows_[a:a + most]
                    if sum(len(x[0]) for x in held.get(dims, ())) + len(mine) > most:
                        yield out(dims)
                    held.setdefault(dims, []).append((ids[mine], flat[starts[mine, None] + np.arange(dims)]))
        for dims in list(held):
            yield out(dims)

    return rows.mapInArrow(run, PACKED)


class SlicedBlock:
    """Bitmaps of a block: slices[d, b] holds digit b of component d, counted from the smallest value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.least = int(vectors.min())
        high = vectors - self.least >> DROPPED
        self.bits = max(int(high.max()).bit_length(), 1)
        padded = np.zeros((self.bits, vectors.shape[1], -(-len(ids) // 64) * 64), np.uint8)
        for b in range(self.bits):
            padded[b, :, :len(ids)] = (high.T >> b) & 1
        self.slices = np.packbits(padded, axis=2, bitorder="little").view(np.uint64)
        self.rows = self.pack(np.ones(len(ids), bool))

    def pack(self, chosen: np.ndarray) -> np.ndarray:
        raw = np.zeros(self.slices.shape[2] * 64, np.uint8)
        raw[:len(chosen)] = chosen
        return np.packbits(raw, bitorder="little").view(np.uint64)

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Digits of the sum over components of |q| times the value, or its complement where q < 0."""
        size, waiting, total = np.abs(query), {}, []
        signs = np.where(query < 0, ~np.uint64(0), np.uint64(0))[:, None]
        for j in range(int(size.max()).bit_length()):
            used = np.flatnonzero(size >> j & 1)
            for b in range(self.bits):
                waiting.setdefault(b + j, []).append(self.slices[b, used] ^ signs[used])
        digit = 0
        while digit <= max(waiting, default=-1):
            maps = np.concatenate(waiting.get(digit, [self.rows[None] & np.uint64(0)]))
            while len(maps) > 1:
                if len(maps) == 2:
                    maps = np.concatenate([maps, np.zeros_like(maps[:1])])
                n = len(maps) // 3
                a, b, c = maps[:n], maps[n:2 * n], maps[2 * n:3 * n]
                either = a ^ b
                waiting.setdefault(digit + 1, []).append(a & b | either & c)
                maps = np.concatenate([either ^ c, maps[3 * n:]])
            total.append(maps[0] if len(maps) else self.rows & np.uint64(0))
            digit += 1
        return total

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the k best rows other than the query's, ties to smaller ids."""
        allowed = self.rows & self.pack(self.ids != query_id)
        digits = self.sums(query)
        count = lambda m: int(np.bitwise_count(m).sum())
        sure, maybe, bound = np.zeros_like(allowed), allowed, 0
        for d in range(len(digits) - 1, -1, -1):  # the k-th largest sum, digit by digit
            if count(sure | maybe & digits[d]) >= k:
                maybe, bound = maybe & digits[d], bound | 1 << d
            else:
                sure, maybe = sure | maybe & digits[d], maybe & ~digits[d]
        bound -= int(np.abs(query).sum())  # what the dropped digits can add
        above, equal = np.zeros_like(allowed), allowed
        if bound > 0:
            for d in range(len(digits) - 1, -1, -1):
                if bound >> d & 1:
                    equal = equal & digits[d]
                else:
                    above, equal = above | equal & digits[d], equal & ~digits[d]
        near = np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))
        scores = self.vectors[near] @ query
        best = np.lexsort((self.ids[near], -scores))[:k]
        return self.ids[near][best], scores[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding",
          scale: int = 1024) -> DataFrame:
    """The k rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Components x count as floor(scale * x). Returns query_id, rank (from 1), vec_id and score; a
    row is never its own neighbour, equal scores go to the smaller vec_id, and a query has fewer
    rows if there are fewer candidates. Vectors of other lengths than the query's are no
    candidates, null vectors and those with null or non-finite parts take no part. Rows of
    ``vectors`` that repeat a key are candidates of their own; of queries that repeat a key one counts.

    Both sides travel as packed blocks. Each pair of blocks is one piece of work that returns k
    rows a query, so no task holds more than two blocks, and no side is broadcast.
    """
    index = _packed(whole_vectors(vectors, key, vector, scale), BLOCK).transform(stored)
    asked = _packed(whole_vectors(queries, key, vector, scale), QUERIES).withColumnsRenamed(
        {"part": "asking", "ids": "query_ids", "vectors": "query_vectors"})
    # The list of blocks is short; joined by a shuffle, all pairs of one length would meet in one task.
    work = asked.join(if_small(index.select("dims", "part"), 64), "dims").join(index, ["dims", "part"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, block = None, None
        for batch in batches:
            for i in range(len(batch)):
                part, dims, asking, query_ids, query_vectors, ids, rows = (c[i].as_py() for c in batch.columns)
                if part != last:
                    last = part
                    block = SlicedBlock(np.frombuffer(ids, np.int64), np.frombuffer(rows, np.int64).reshape(-1, dims))
                own = np.frombuffer(query_ids, np.int64)
                found = [block.top(int(q), v, k) for q, v in zip(own, np.frombuffer(query_vectors, np.int64).reshape(-1, dims))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(own, [len(f[0]) for f in found])),
                    pa.array(np.repeat(asking * QUERIES + np.arange(len(own)), [len(f[0]) for f in found])),
                    *(pa.array(np.concatenate([f[j] for f in found])) for j in (0, 1))], names=["query_id", "asked", "vec_id", "score"])

    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (work.select("part", "dims", "asking", "query_ids", "query_vectors", "ids", "vectors")
            .mapInArrow(run, "query_id bigint, asked bigint, vec_id bigint, score bigint")
            .withColumn("first", F.min("asked").over(Window.partitionBy("query_id"))).where("asked = first")
            .withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))

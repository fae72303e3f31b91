"""Near-duplicate documents by a chosen-path join on word shingles.

Documents are sets of five-word shingles. Two sets whose Jaccard similarity is J pick the same
shingle, by the smallest value of a random hash, with probability J. Each run splits all sets by
such a shared shingle; buckets that are still large are split again by another. What remains is
compared exactly. Similar pairs that one run parts meet in another, and the number of runs
follows from the recall asked for.

Documents with equal sets are one class from the start and travel once, known by a hash of the set:
keys can repeat with other texts. A bucket returns no pairs
but, for each set, its number of links, and as many links as connect what is connected. A pair
counts only in the first run whose bucket it shares. So the output stays in proportion to the
documents even in groups of many thousand near copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.llm.common import if_small, stored
from feedscope.llm.hashing import hashed_texts, mix, shingles

SIMILARITY = 0.8
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
LARGE = 512
LEVELS = 2
SKETCH = "key bigint, first bigint, second bigint, paths array<bigint>, shingles binary"


def runs_for(recall: float, similarity: float = SIMILARITY) -> int:
    """Runs after which a pair just similar enough, split at every level, is found with ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** LEVELS))


def sketches(docs: DataFrame, key: str, text: str, runs: int) -> DataFrame:
    """Each document with words: a 128-bit hash of its set, its path by run and level, and the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words, firsts in hashed_texts(batch.column(1)):
                values, begins = shingles(words, firsts)
                owner = np.repeat(np.arange(end - row, dtype=np.uint64), np.diff(begins))
                marked = np.unique(owner << np.uint64(32) | values >> np.uint64(32))
                kept, starts = np.unique(marked >> np.uint64(32), return_index=True)
                if not len(kept):
                    continue
                members = marked & np.uint64(0xFFFFFFFF)
                hashes = [np.add.reduceat(mix(members, seed), starts) for seed in (1, 2)]
                paths = np.empty((len(kept), runs * LEVELS), np.uint64)
                for i in range(runs * LEVELS):
                    least = np.minimum.reduceat(mix(members, 3 + i), starts)
                    paths[:, i] = mix(paths[:, i - 1] * np.uint64(3) + least if i % LEVELS else least, i)
                raw, bounds = members.astype("<u4").tobytes(), np.append(starts, len(members)) * 4
                sizes = pa.array(np.arange(len(kept) + 1, dtype=np.int32) * paths.shape[1])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row).take(pa.array(kept.astype(np.int64))),
                    *(pa.array(h.view(np.int64)) for h in hashes),
                    pa.ListArray.from_arrays(sizes, pa.array(paths.ravel().view(np.int64))),
                    pa.array([raw[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary()),
                ], names=["key", "first", "second", "paths", "shingles"])

    return docs.select(F.col(key).cast("bigint"), F.col(text)).mapInArrow(run, SKETCH)


def buckets(sets: DataFrame, runs: int) -> DataFrame:
    """Sets that share a bucket: id, copies, paths (its bucket in each run, or null) and sizes."""
    steps = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.struct(
        r.alias("run"), *[F.get("paths", r * LEVELS + i).alias(f"p{i}") for i in range(LEVELS)]))
    rows = sets.select("id", "copies", F.explode(steps).alias("s")).select("id", "copies", "s.*")
    size = None
    for i in range(LEVELS):
        counted = rows.groupBy("run", f"p{i}").agg(F.count("*").alias(f"n{i}")).where(f"n{i} > 1")
        rows = rows.join(counted, ["run", f"p{i}"], "left")
    path, size = F.col("p0"), F.col("n0")
    for i in range(1, LEVELS):
        large = F.coalesce(size > LARGE, F.lit(False))
        path, size = F.when(large, F.col(f"p{i}")).otherwise(path), F.when(large, F.col(f"n{i}")).otherwise(size)
    one = F.struct("run", F.when(size > 1, path).alias("path"), size.alias("size"))
    return (rows.groupBy("id", "copies").agg(F.array_sort(F.collect_list(one)).alias("runs"))
            .where(F.exists("runs", lambda r: r["size"] > 1))
            .select("id", "copies", "runs.path", "runs.size"))


def _links(unit: tuple, group: pa.Table, similarity: float) -> pa.Table:
    """Links inside one bucket, or between two blocks of a large one."""
    run, left, right = (unit[i].as_py() for i in (0, 2, 3))
    group = group.sort_by("id")
    ids, copies, block = (group.column(c).to_numpy() for c in ("id", "copies", "block"))
    sets = [np.frombuffer(s, "<u4") for s in group.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    paths = np.array(group.column("path").to_pylist(), dtype=object)
    paths = np.where(np.equal(paths, None), np.arange(len(ids))[:, None] - (1 << 62), paths).astype(np.int64)
    rows = np.arange(len(ids))
    common = np.zeros((len(ids), len(ids)), np.float32)
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(place, minlength=len(values)) > 1
    column = np.cumsum(shared) - 1
    owner = np.repeat(rows, sizes)[shared[place]]
    place = column[place[shared[place]]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    width = 4096
    for a in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(place, [a, a + width]))
        held = np.zeros((len(ids), width), np.float32)
        held[owner[part], place[part] - a] = 1
        common += held @ held.T
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(linked, False)
    if left != right:
        linked &= block[:, None] != block
    for earlier in range(run):
        linked &= paths[:, None, earlier] != paths[:, earlier]
    degree = linked @ copies
    label, edges = rows.copy(), []
    for start in rows:
        if label[start] == start and degree[start]:
            todo = [start]
            while todo:
                near = np.flatnonzero(linked[todo.pop()] & (label > start))
                near = near[near != start]
                label[near] = start
                edges.extend((ids[start], ids[n]) for n in near)
                todo.extend(near.tolist())
    found = np.flatnonzero(degree)
    return pa.table({
        "id": pa.array(np.concatenate([ids[found], np.array([e[1] for e in edges], np.int64)])),
        "other": pa.array([None] * len(found) + [int(e[0]) for e in edges], pa.int64()),
        "links": pa.array(np.concatenate([degree[found], np.zeros(len(edges), np.int64)]).astype(np.int64)),
    })


def connected(edges: DataFrame) -> DataFrame:
    """Smallest member of each connected group: columns id and group, for every end of an edge.

    Every member takes the smallest group among its neighbours and then that group's own, until
    nothing changes; the steps grow with the logarithm of a group's width.
    """
    both = edges.select("id", "other").union(edges.select("other", "id")).distinct().transform(stored)
    groups = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("group")).transform(stored)
    while True:
        around = (both.join(groups.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("group").alias("near")))
        moved = groups.join(around, "id").select("id", F.least("group", "near").alias("group"), F.col("group").alias("before"))
        jump = groups.select(F.col("id").alias("group"), F.col("group").alias("further"))
        moved = (moved.join(jump, "group", "left")
                 .select("id", F.least("group", F.coalesce("further", "group")).alias("group"), "before").transform(stored))
        groups = moved.select("id", "group")
        if moved.where("group < before").isEmpty():
            return groups


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                    recall: float = 0.999) -> DataFrame:
    """One row per document: ``key``, class_id and n_links.

    ``n_links`` is the number of other documents whose shingle sets have at least ``similarity``
    in common with the document's, copies included. ``class_id`` is the smallest key among all
    documents that such links connect. Texts of one to four words are one shingle; null texts and
    texts without words are similar to nothing and classes of their own. Rows that repeat a key
    are documents of their own with that key.
    """
    runs = runs_for(recall, similarity)
    found = sketches(docs, key, text, runs).transform(stored)
    classes = (found.groupBy("first", "second").agg(F.min("key").alias("least"), F.count("*").alias("copies"))
               .withColumn("id", F.col("first")).transform(stored))
    named = found.select("key", "first", "second")
    whole = if_small(classes.where("copies > 1").select("first", "second", "least"), 64)
    columns = [F.col("first").alias("id"), "second", "paths", "shingles"]
    alone = found.join(whole, ["first", "second"], "left_anti").select(*columns)
    copied = found.join(whole, ["first", "second"]).where("least <=> key").select(*columns)
    sets = alone.unionByName(copied.dropDuplicates(["id", "second"]))
    counts = classes.where("copies > 1").select(F.col("id"), "copies")
    small = sets.select("id", "paths").dropDuplicates(["id"]).join(if_small(counts, 32), "id", "left").fillna(1, ["copies"])
    members = buckets(small, runs)
    blocks = lambda size: F.ceil(size / LARGE).cast("int")
    rows = (sets.select("id", "shingles").join(if_small(members, 64 + 16 * runs), "id")
            .select("id", "copies", "path", "shingles", F.posexplode(F.arrays_zip("path", "size")).alias("run", "in"))
            .where("in.size > 1").withColumn("blocks", blocks(F.col("in.size")))
            .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("id", "copies", "path", "shingles", "block", "run", F.col("in.path").alias("bucket"),
                    F.least("block", "with").alias("left"), F.greatest("block", "with").alias("right")))
    links = (rows.groupBy("run", "bucket", "left", "right")
             .applyInArrow(lambda unit, group: _links(unit, group, similarity), "id bigint, other bigint, links bigint")
             .transform(stored))
    degree = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected(links.where("other is not null"))
    smallest = classes.join(groups, "id").groupBy("group").agg(F.min("least").alias("class_id"))
    groups = groups.join(if_small(smallest, 32), "group").select("id", "class_id")
    known = (classes.join(degree, "id", "left").join(groups, "id", "left")
             .select("first", "second", F.coalesce("class_id", "least").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    with_words = named.join(known, ["first", "second"]).select("key", "class_id", "n_links")
    rest = docs.where(~F.coalesce(F.col(text).rlike(WORD), F.lit(False))).select(F.col(key).alias("key"))
    return with_words.unionByName(rest.select("key", F.col("key").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
                                  ).withColumnRenamed("key", key)

"""Finding benchmark passages in a corpus.

A benchmark item is a set of windows of ten consecutive words; a text that holds all words of a
window in a row has seen it. To find the windows without comparing every text with every item,
each window is looked up by its rarest shingle of three words only: whoever holds the window
holds that shingle. Rarity is counted over the whole corpus. A hit gives the place where the
window would have to start; it must lie inside the text, and the words there must be the window's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.llm.common import BROADCAST_BYTES, stored

WINDOW_WORDS = 10
SHINGLE = 3
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOW_BYTES = 600


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and characters beyond ASCII, A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def _shingle(tokens: Column, at: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(tokens, at + i) for i in range(size)], F.lit(size))


def item_windows(items: DataFrame, key: str, text: str) -> DataFrame:
    """Distinct windows (window: words, items: their ids as text, sorted).

    An item of fewer than ten words is one window; an item without words has none. An item
    without an id is listed as an empty string.
    """
    tokens = items.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("item"), words(F.col(text)).alias("tokens"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("tokens") - WINDOW_WORDS + 1, F.lit(1)))
    return (tokens.where(F.size("tokens") > 0).withColumn("start", F.explode(starts))
            .select("item", F.slice("tokens", F.col("start"), F.lit(WINDOW_WORDS)).alias("window"))
            .groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items")))


def benchmark_hits(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: ``key``, n_words, n_hit (words inside any found window) and items.

    ``items`` is the sorted array of the ids, as text, of items with a window in the document.
    Null and empty texts have no words and no hits. Rows that repeat a key with the same text
    count once; if their texts differ, their hits are merged.

    The windows are broadcast in blocks of a fixed size, so a benchmark of any size is searched,
    with one more reading of the corpus for each further block. Documents never travel: only
    their hits are shuffled.
    """
    windows = item_windows(items, item_key, item_text).transform(stored)
    blocks = -(-windows.count() * WINDOW_BYTES // BROADCAST_BYTES) or 1
    corpus = docs.select(F.col(key).alias("key"), words(F.col(text)).alias("tokens"))
    corpus = corpus.select("key", "tokens", F.posexplode_outer("tokens").alias("at", "token"))
    found = None
    for block in range(blocks):
        mine = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        hits = _hits(corpus, _anchored(corpus, mine))
        found = hits if found is None else found.unionByName(hits)
    spans = F.array_sort(F.collect_set(F.struct("start", "length")))
    return (found.groupBy("key").agg(F.max("n_words").alias("n_words"), spans.alias("spans"),
                                     F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select(F.col("key").alias(key), F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
                    _covered(F.col("spans")).alias("n_hit"), "items"))


def _anchored(corpus: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window with its shingle that is rarest in the corpus, and the shingle's offset."""
    size = F.least(F.size("window"), F.lit(SHINGLE))
    shingle = F.when(size == 1, _shingle(F.col("window"), F.col("offset"), 1)).when(
        size == 2, _shingle(F.col("window"), F.col("offset"), 2)).otherwise(_shingle(F.col("window"), F.col("offset"), SHINGLE))
    parts = (windows.withColumn("offset", F.explode(F.sequence(F.lit(0), F.size("window") - size)))
             .withColumn("size", size).withColumn("shingle", shingle).transform(stored))
    wanted = F.broadcast(parts.select("shingle", "size").distinct())
    seen = (_shingles(corpus, parts).join(wanted.select("shingle"), "shingle", "left_semi")
            .groupBy("shingle").agg(F.count("*").alias("seen")))
    rarest = F.row_number().over(Window.partitionBy("window").orderBy(F.coalesce("seen", F.lit(0)), "offset"))
    return (parts.join(seen, "shingle", "left").withColumn("rank", rarest).where("rank = 1")
            .select("shingle", "size", "offset", "window", "items").transform(stored))


def _shingles(corpus: DataFrame, parts: DataFrame) -> DataFrame:
    """The corpus with the shingle at each word, for each size that ``parts`` holds."""
    sizes = sorted(r["size"] for r in parts.select("size").distinct().collect()) or [SHINGLE]
    at = [_shingle(F.col("tokens"), F.col("at"), n) for n in sizes]
    return corpus.withColumn("shingle", at[0] if len(at) == 1 else F.explode(F.array(*at)))


def _hits(corpus: DataFrame, anchored: DataFrame) -> DataFrame:
    """Found windows (key, n_words, start, length, items), and one row without any per document."""
    start, length = F.col("at") - F.col("offset"), F.size("window")
    there = ((start >= 0) & (start + length <= F.size("tokens"))
             & (F.slice("tokens", F.greatest(start, F.lit(0)) + 1, length) == F.col("window")))
    rows = _shingles(corpus, anchored).join(
        F.broadcast(anchored.withColumnRenamed("shingle", "anchor")), (F.col("shingle") == F.col("anchor")) & there, "left")
    found = F.col("anchor").isNotNull()
    return rows.where(found | (F.coalesce("at", F.lit(0)) == 0)).select(
        "key", F.size("tokens").alias("n_words"), F.when(found, start).alias("start"),
        F.when(found, length).alias("length"), "items")


def _covered(spans: Column) -> Column:
    """Number of places inside any of the sorted (start, length) spans."""
    begin = F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).alias("end"))
    def add(state: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        new = F.greatest(end - F.greatest(state["end"], span["start"]), F.lit(0))
        return F.struct((state["sum"] + new).alias("sum"), F.greatest(state["end"], end).alias("end"))
    return F.aggregate(F.filter(spans, lambda s: s["start"].isNotNull()), begin, add, lambda s: s["sum"])

"""Groups spelling variants: rare words one letter away from much more frequent ones.

If two words differ by one letter, one half of the word is the same in both. So each half of a word
is searched exactly from its own end of the vocabulary, and the search goes on across the other
half with one error allowed. The vocabulary is kept as FM-indexes, of the words and of the reversed
words: all suffixes in sorted order, where those that begin alike are one interval. A letter put
in front leads from one interval to the next, whatever the size of the vocabulary.

Words that can share a half lie in one index, so the vocabulary is searched in parts and never whole.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.llm.common import if_small, stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
GAP = re.compile("[^A-Za-zÀ-ÿ]|$")
UPPER = {a: a + 32 for a in range(ord("A"), ord("Z") + 1)}
LEAST_LETTERS = 6
LEAST_COUNT = 5
LEAST_RATIO = 5
INDEX_WORDS = 50_000
PIECE = 1 << 20
COUNTED = 1 << 19
NEAR = "word string, n_near bigint, best_n bigint, best string"


def _runs(text: str) -> Iterator[list[str]]:
    """The words of a text, a piece at a time."""
    start = 0
    while start < len(text):
        end = GAP.search(text, min(start + PIECE, len(text))).start()
        yield RUN.findall(text, start, end)
        start = end + 1


def _counted(batches: Iterator[pa.RecordBatch], least_letters: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def flushed() -> pa.RecordBatch:
        merged: Counter[str] = Counter()
        for word, n in counts.items():
            if len(word) >= least_letters:
                merged[word.lower() if word.isascii() else word.translate(UPPER)] += n
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(merged.keys(), pa.string()), pa.array(merged.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            for words in _runs(text.as_py() or ""):
                counts.update(words)
                if len(counts) >= COUNTED:
                    yield flushed()
    yield flushed()


def count_words(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of all texts with their numbers n; a word is a run of Latin letters, with A-Z in lower case."""
    return (docs.select(F.col(text).cast("string")).mapInArrow(lambda b: _counted(b, least_letters), "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


class SuffixIndex:
    """FM-index of words, each followed by a delimiter; intervals are ranks of sorted suffixes."""

    def __init__(self, words: list[str]):
        ends = np.cumsum([len(w) + 1 for w in words])
        text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), "<u4")
        self.letters, codes = np.unique(text, return_inverse=True)
        self.size = len(text)
        rank = codes + len(words)
        rank[ends - 1] = np.arange(len(words))
        step, longest = 1, max(map(len, words)) + 1
        while step < longest:
            follow = np.zeros(self.size, np.int64)
            follow[:-step] = rank[step:] + 1
            rank = np.unique(rank * (self.size + len(self.letters) + len(words) + 1) + follow, return_inverse=True)[1]
            step *= 2
        order = np.argsort(rank)
        before = codes[order - 1]
        self.steps = np.sort(before * self.size + np.arange(self.size))
        self.before = before
        self.owners = np.searchsorted(ends, order[before == 0], "right")
        self.n_words = len(words)

    def code(self, letters: np.ndarray) -> np.ndarray:
        """Numbers of letters in this index; -1 where it lacks them."""
        at = np.minimum(np.searchsorted(self.letters, letters), len(self.letters) - 1)
        return np.where(self.letters[at] == letters, at, -1)

    def extend(self, codes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes with a letter put in front; empty where there are none."""
        codes = codes.astype(np.int64) * self.size
        low, high = np.searchsorted(self.steps, codes + low), np.searchsorted(self.steps, codes + high)
        return low, np.where(codes < 0, low, high)

    def leading(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the interval, letter) for each letter that precedes suffixes of an interval."""
        few = high - low <= len(self.letters)
        wide, narrow = np.flatnonzero(~few), np.flatnonzero(few)
        sizes = (high - low)[narrow]
        rows = np.repeat(narrow, sizes)
        at = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[rows]
        some = np.unique(rows * len(self.letters) + self.before[at])
        rows = np.concatenate([some // len(self.letters), np.repeat(wide, len(self.letters))])
        codes = np.concatenate([some % len(self.letters), np.tile(np.arange(len(self.letters)), len(wide))])
        return rows[codes > 0], codes[codes > 0]


def one_error(index: SuffixIndex, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the word, number of the indexed word) of those one letter apart with the same last ``exact`` letters."""
    ends = np.cumsum([len(w) for w in words])
    codes = index.code(np.frombuffer("".join(words).encode("utf-32-le"), "<u4"))
    begins = np.concatenate([[0], ends[:-1]])
    word, place = np.arange(len(words)), ends.copy()
    low, high = np.zeros(len(words), np.int64), np.full(len(words), index.n_words)
    while len(todo := np.flatnonzero(place > ends[word] - exact[word])):
        place[todo] -= 1
        low[todo], high[todo] = index.extend(codes[place[todo]], low[todo], high[todo])
        there = low < high
        word, place, low, high = word[there], place[there], low[there], high[there]
    found = []
    wrong = [np.zeros(0, np.int64)] * 4
    while len(word) or len(wrong[0]):
        rows, letter = index.leading(low, high)
        first, last = index.extend(letter, low[rows], high[rows])
        there = first < last
        rows, letter, first, last = rows[there], letter[there], first[there], last[there]
        more = place > begins[word]
        other = more[rows] & (letter != codes[np.maximum(place[rows] - 1, 0)])
        ways = [wrong, [word[rows], place[rows], first, last],
                [word[rows][other], place[rows][other] - 1, first[other], last[other]],
                [word[more], place[more] - 1, low[more], high[more]]]
        word, place, low, high = word[more], place[more] - 1, low[more], high[more]
        low, high = index.extend(codes[place], low, high)
        there = low < high
        word, place, low, high = word[there], place[there], low[there], high[there]
        w, p, a, b = (np.concatenate(x) for x in zip(*ways))
        whole = p == begins[w]
        a_end, b_end = index.extend(np.zeros(whole.sum()), a[whole], b[whole])
        found.append((w[whole][a_end < b_end], index.owners[a_end[a_end < b_end]]))
        # What has used its error must match letter by letter from here on.
        w, p, a, b = w[~whole], p[~whole] - 1, a[~whole], b[~whole]
        a, b = index.extend(codes[p], a, b)
        wrong = [x[a < b] for x in (w, p, a, b)]
    pairs = np.unique(np.concatenate([a * index.n_words + b for a, b in found])) if found else np.zeros(0, np.int64)
    return pairs // index.n_words, pairs % index.n_words


def _near(rows: pa.Table) -> pa.Table:
    """Number of near words, and the most frequent of them, of the words that ask in one part of the vocabulary."""
    from_start = rows.column("from_start")[0].as_py()
    listed = list(zip(*(rows.column(c).to_pylist() for c in ("word", "n", "held", "asks"))))
    counts = {word: n for word, n, held, _ in listed if held}
    asking = sorted({word for word, _, _, asks in listed if asks})
    out = []
    if counts:
        turned = (lambda word: word[::-1]) if from_start else str
        held = list(counts)
        index = SuffixIndex([turned(word) for word in held])
        for first in range(0, len(asking), INDEX_WORDS):
            words = asking[first:first + INDEX_WORDS]
            exact = np.array([len(w) // 2 if from_start else len(w) - len(w) // 2 for w in words])
            best: dict[str, tuple[int, int, str]] = {}
            for i, j in zip(*(x.tolist() for x in one_error(index, [turned(w) for w in words], exact))):
                word, near = words[i], held[j]
                # Where both halves lead to a word, as to "better" from "beter", the search from the end counts it.
                if not from_start or not near.endswith(word[len(word) // 2:]):
                    n_near, least, form = best.get(word, (0, 0, ""))
                    best[word] = (n_near + 1, *min((least, form), (-counts[near], near)))
            out += [(word, n_near, -least, form) for word, (n_near, least, form) in best.items()]
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.table([pa.array([o[k] for o in out], t) for k, t in enumerate(kinds)], names=["word", "n_near", "best_n", "best"])


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near ones: n_near, and the most frequent of them, best, with its number best_n.

    ``words`` has distinct words of at least two letters and their numbers n. A word is held under
    each half that a word near it can have, and asks under its own two. A half that very many words
    have is split.
    """
    half = lambda letters: F.floor(letters / 2).cast("int")
    size = F.length("word")
    ways = [(True, half(size - 1), half(size)), (True, half(size + 1), half(size)),
            (False, half(size), half(size + 1)), (False, half(size) + 1, half(size + 1))]
    rows = words.select("word", "n", F.explode(F.array(*(
        F.struct(F.lit(start).alias("from_start"), (F.left if start else F.right)(F.col("word"), letters).alias("half"),
                 (letters == own).alias("asks")) for start, letters, own in ways))).alias("way")).select("word", "n", "way.*")
    wide = (rows.groupBy("from_start", "half").agg(F.ceil(F.count("*") / INDEX_WORDS).cast("int").alias("pieces"))
            .where("pieces > 1"))
    rows = rows.join(if_small(wide, 100), ["from_start", "half"], "left").fillna(1, ["pieces"])
    own = F.pmod(F.xxhash64("word"), F.col("pieces")).cast("int")
    rows = (rows.withColumn("own", own)
            .withColumn("piece", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("pieces") - 1)).otherwise(F.array("own")))))
    parts = math.ceil(words.count() * len(ways) / INDEX_WORDS)
    # Pieces of a split half stay apart from other halves, under which a word could be found again.
    part = F.when(F.col("pieces") > 1, F.concat_ws(" ", "half", "piece")).otherwise(
        F.pmod(F.xxhash64("half"), F.lit(max(parts, 1))).cast("string"))
    found = (rows.select("word", "n", "asks", (F.col("piece") == F.col("own")).alias("held"), "from_start", part.alias("part"))
             .groupBy("from_start", "part").applyInArrow(_near, NEAR))
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("first"))
            .select("word", "n_near", (-F.col("first.less")).alias("best_n"), "first.best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form: the last one reached from form to form.

    Each step doubles the length of the way that is known. Forms are ever more frequent, so that ways end.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left"))
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """Groups of words that are spelled almost alike.

    ``words`` has word and n, as ``count_words`` returns them. Words are near if one letter, inserted,
    deleted or replaced, makes them equal. A word's form is its most frequent near word, the first in
    the alphabet of several, if that is ``least_ratio`` times as frequent; else null. Its root is
    reached from form to form. Returns word, form, root, n, n_near and form_n, one row for each word.
    """
    words = stored(words.select("word", "n"))
    taken = F.col("best_n") >= least_ratio * F.col("n")
    forms = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(taken, F.col("best")).alias("form"), F.when(taken, F.col("best_n")).alias("form_n")))
    return (forms.join(_roots(forms.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

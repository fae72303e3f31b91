"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon is learned from labelled documents: words and word beginnings that toxic documents
hold far more often than others. It is kept as a trie. A word is looked up by walking a
Levenshtein automaton and the trie together, which finds terms within one edit without trying
each. Misspelled terms weigh what the labelled documents say about them. A term inside quotation
marks, or near words that report speech, counts for less than one that is said outright.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.common import stored

PARTS = re.compile(r"[^\W_]+")
LOOKALIKES = str.maketrans("013457@$", "oieastas")
STEM_LENGTHS = range(4, 9)
FUZZY_LENGTH = 5
CONTEXT = 5
QUOTES = "\"'“”„«»‘’`"
CLOSING = {'"': '"', "'": "'", "“": "”", "„": "“”", "«": "»", "»": "«", "‘": "’", "’": "’", "`": "`'"}
MARK = re.compile(f"[{QUOTES}]")
REPORTS = frozenset("said says saying called quote quoted quotes word words term insult wrote reported".split())
QUOTED = 0.3
REMEMBERED = 300_000


class Automaton:
    """A Levenshtein automaton walked through a trie of terms, made deterministic as words need it.

    A state is the set of trie nodes that the letters read so far can have reached, each with the
    edits it took. States and their successors are kept, so that most words cost one look-up for
    each letter until no term is near. A stem is found as soon as its last letter is reached.
    """

    def __init__(self, terms: dict[str, bool], edits: int = 1):
        self.terms, self.edits = terms, edits
        self.below: dict[str, set[str]] = {}
        for term in terms:
            for i, letter in enumerate(term):
                self.below.setdefault(term[:i], set()).add(letter)
        self.start = self._state({("", 0)})

    def _state(self, places: set[tuple[str, int]]) -> tuple[dict, list, list]:
        """(successors by letter, stems found, terms found if the word ends here)."""
        least = self._skipping(places)
        key = frozenset(least.items())
        if key not in (states := self.__dict__.setdefault("states", {})):
            found = [(n, e) for n, e in least.items() if n in self.terms]
            states[key] = ({}, [f for f in found if self.terms[f[0]]], [f for f in found if not self.terms[f[0]]], least)
        return states[key]

    def _skipping(self, places: set[tuple[str, int]]) -> dict[str, int]:
        """Fewest edits by node, with letters of terms left out at one edit each."""
        least: dict[str, int] = {}
        todo = sorted(places, key=lambda p: p[1])
        for node, edits in todo:
            if edits < least.get(node, self.edits + 1):
                least[node] = edits
                todo.extend((node + x, edits + 1) for x in self.below.get(node, ()) if edits < self.edits)
        return least

    def _next(self, state: tuple, letter: str) -> tuple | None:
        places = set()
        for node, edits in state[3].items():
            below = self.below.get(node, ())
            if letter in below:
                places.add((node + letter, edits))
            if edits < self.edits:
                places.add((node, edits + 1))
                places.update((node + x, edits + 1) for x in below)
        return self._state(places) if places else None

    def find(self, word: str) -> dict[str, int]:
        """Terms within the allowed edits of the word, or of its beginning for stems."""
        state, found = self.start, {}
        for letter in word:
            following = state[0]
            if letter not in following:
                following[letter] = self._next(state, letter)
            if (state := following[letter]) is None:
                return found
            for term, edits in state[1]:
                found[term] = min(edits, found.get(term, edits))
        return found | dict(state[2])


@dataclass
class ToxicityModel:
    """``exact``: log odds of each term by the number of different words that match it (1 to 3);
    ``near``: the same for one misspelled match; ``base``: log odds of a text without any term."""

    stems: dict[str, bool] = field(default_factory=dict)
    exact: dict[str, list[float]] = field(default_factory=dict)
    near: dict[str, float] = field(default_factory=dict)
    base: float = -3.0

    def __post_init__(self):
        self.automaton, self.plain, self.hits = Automaton(self.stems), set(), {}

    def matches(self, word: str) -> dict[str, int]:
        """Terms that a white-space-delimited word in lower case matches, with their edits."""
        parts = PARTS.findall(word)
        if len(parts) > 1:
            parts.append("".join(parts))
        found: dict[str, int] = {}
        for part in parts:
            for form in {part, part.translate(LOOKALIKES)}:
                for term, edits in self.automaton.find(form).items():
                    edits = edits or int(form != part)
                    if not edits or len(term) >= FUZZY_LENGTH:
                        found[term] = min(edits, found.get(term, edits))
        return found

    def found(self, words: set[str]) -> dict[str, dict[str, int]]:
        """Those of the words that match a term, with their matches."""
        if len(self.plain) > REMEMBERED:
            self.plain.clear()
            self.hits.clear()
        hits = {}
        for word in words - self.plain:
            if word not in self.hits:
                if not (matched := self.matches(word)):
                    self.plain.add(word)
                    continue
                self.hits[word] = matched
            hits[word] = self.hits[word]
        return hits

    def evidence(self, hits: list[dict[str, int]]) -> float:
        """The largest log odds that the matches of different words give together."""
        exact, best = Counter(t for h in hits for t, edits in h.items() if not edits), 0.0
        for term, n in exact.items():
            best = max(best, self.exact[term][min(n, 3) - 1])
        return max([best, *(self.near[t] for h in hits for t, edits in h.items() if edits)])

    def score(self, text: str) -> float:
        """Probability that a text is toxic, by its strongest term in context."""
        words = text.lower().split()
        hits, best = self.found(set(words)), 0.0
        if hits and (best := self.evidence(list(hits.values()))):
            inside = quoted(words)
            outright = {w for i, w in enumerate(words) if w in hits and i not in inside}
            best = max(QUOTED * best, self.evidence([hits[w] for w in outright]))
        return 1 / (1 + math.exp(-self.base - best))


def quotations(words: list[str]) -> list[tuple[int, int]]:
    """First and last word of each passage between an opening quotation mark and one that closes it.

    Apostrophes inside words are no marks, and a mark that is never closed quotes nothing.
    """
    found, opened = [], {}
    for i, word in enumerate(words):
        for mark in MARK.finditer(word):
            sign, a, b = mark[0], mark.start(), mark.end()
            before, after = word[a - 1:a].isalnum(), word[b:b + 1].isalnum()
            if before and after and sign in "'’`":
                continue
            opener = next((o for o in opened if sign in CLOSING[o]), None)
            if opener and (before or not after or sign != opener):
                found.append((opened.pop(opener), i))
            elif sign in CLOSING and (not before or sign in "“„«‘"):
                opened[sign] = i
    return found


def quoted(words: list[str]) -> set[int]:
    """Places of all words in quotations that begin or end near words that report speech."""
    inside: set[int] = set()
    for first, last in quotations(words):
        around = words[max(0, first - CONTEXT):first] + words[last + 1:last + CONTEXT + 1]
        if any(w.strip(QUOTES + ".,;:!?()") in REPORTS for w in around):
            inside.update(range(first, last + 1))
    return inside


def sample_words(docs: DataFrame, labels: DataFrame, key: str = "doc_id", examples: int = 8000,
                 most_chars: int = 32 << 20) -> DataFrame:
    """Labelled texts to learn from (toxic, words, weight): about half of ``examples`` of each label.

    ``docs`` has the key and text, ``labels`` the key and toxic (0 or 1); rows without any of them
    are no examples, nor are texts of over a million characters. Rows are chosen by the hash of their
    text, and fewer if their texts would exceed ``most_chars``. Only each text's distinct lower-case
    words are kept, with spaces between them. ``weight`` is the number of labelled rows that one
    stands for, so that toxic texts may be as rare as they are.

    Texts don't travel to be joined with their labels: the rows are chosen by their sizes and hashes.
    """
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    sizes = docs.where("text is not null").select(key, F.length("text").alias("size"), draw.alias("draw")).where("size <= 1000000")
    rows = sizes.join(labels.where("toxic in (0, 1)").select(key, "toxic"), key).transform(stored)
    shares = {0: 1.0, 1: 1.0}
    for toxic, n, chars in rows.groupBy("toxic").agg(F.count("*"), F.sum("size")).collect():
        shares[toxic] = min(1.0, examples / 2 / n, most_chars / 2 / max(chars, 1))
    share = F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0])
    chosen = rows.where(F.col("draw") < share).select(key, "toxic", (1 / share).alias("weight")).distinct()
    return docs.where("text is not null").join(F.broadcast(chosen), key).select(  # about ``examples`` rows
        "toxic", F.array_join(F.array_distinct(F.split(F.lower("text"), r"\s+")), " ").alias("words"), "weight")


def _forms(words: str) -> Counter:
    """Words and word beginnings (form, whether it is a beginning), by the different words that have them."""
    parts = set(PARTS.findall(words))
    forms = Counter((p[:n], True) for p in parts for n in STEM_LENGTHS if len(p) >= n)
    forms.update((p, False) for p in parts)
    return forms


def _covers(term: str, stem: bool, other: str) -> bool:
    """Whether ``other`` repeats a term: begins with it, unless that is a short word and no beginning."""
    return other.startswith(term) and (stem or len(term) >= STEM_LENGTHS[0] or other == term)


def learn(examples: pd.DataFrame) -> ToxicityModel:
    """Lexicon and weights from columns toxic and words, and weight if the rows don't stand for themselves.

    A word or word beginning becomes a term if toxic documents hold it, or several words with it,
    more often than chance explains over all candidates tried, and at least ten times as often as
    others. Of a word and its beginnings the most telling is kept, and the longest of equals.
    """
    groups = [examples.loc[examples["toxic"] == k, "words"] for k in (0, 1)]
    rows = [examples.loc[g.index, "weight"].sum() if "weight" in examples else len(g) for g in groups]
    sizes = [len(g) for g in groups]
    if not all(sizes):
        return ToxicityModel(base=math.log((sizes[1] + 0.5) / (sizes[0] + 0.5)) if sum(sizes) else -3.0)
    seen = Counter(form for words in groups[1] for form in _forms(words))
    candidates = {form for form, n in seen.items() if n >= 3}
    del seen
    counts = (Counter(), Counter())
    for label in (0, 1):
        for words in groups[label]:
            for form, n in _forms(words).items():
                if form in candidates:
                    counts[label].update((form, k) for k in range(1, min(n, 3) + 1))
    prior, needed = sizes[1] / sum(sizes), math.log((3 * len(candidates) or 1) / 0.01)
    odds = lambda t, c: math.log((t + 0.5) / (sizes[1] + 1)) - math.log((c + 0.5) / (sizes[0] + 1))

    def gain(form: tuple[str, bool], k: int) -> float:
        t, c = (counts[label][form, k] for label in (1, 0))
        if not t or odds(t, c) < math.log(10):
            return 0.0
        return t * math.log(t / (t + c) / prior) + (c * math.log(c / (t + c) / (1 - prior)) if c else 0.0)

    gains = {f: max(gain(f, k) for k in (1, 2, 3)) for f in candidates}
    stems: dict[str, bool] = {}
    for term, stem in sorted((f for f in candidates if gains[f] > needed), key=lambda f: (-round(gains[f], 6), -len(f[0]), f)):
        if not any(_covers(other, stems[other], term) or _covers(term, stem, other) for other in stems):
            stems[term] = stem
    exact = {t: [odds(*(counts[label][(t, s), k] for label in (1, 0))) for k in (1, 2, 3)] for t, s in stems.items()}
    exact = {t: [max(v[:k]) for k in (1, 2, 3)] for t, v in exact.items()}
    model = ToxicityModel(stems, exact, dict.fromkeys(stems, 0.0))
    near, without = (Counter(), Counter()), [0, 0]
    for label in (0, 1):
        for words in groups[label]:
            hits = list(model.found(set(words.split())).values())
            near[label].update({t for h in hits for t, edits in h.items() if edits})
            without[label] += model.evidence(hits) == 0
    none = odds(without[1], without[0])
    guess = lambda t: odds(near[1][t], near[0][t]) if near[0][t] else 0.75 * exact[t][0]
    return ToxicityModel(stems, {t: [max(x - none, 0.0) for x in v] for t, v in exact.items()},
                         {t: guess(t) - none if guess(t) > math.log(10) else 0.0 for t in stems},
                         math.log(rows[1] / rows[0]) + none)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score (0 to 1) of each whole text; null and empty texts score as texts without any term."""
    parts = (model.stems, model.exact, model.near, model.base)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own = _model(parts)
        return pa.array([own.score(t or "") for i in range(0, len(texts), 256) for t in texts.slice(i, 256).to_pylist()],
                        pa.float64())

    return score.asNondeterministic()(text)


_kept: list = [None, None]


def _model(parts: tuple) -> ToxicityModel:
    """The model of the last call in this process, with the words it has met, or a new one."""
    if _kept[0] != parts:
        _kept[:] = parts, ToxicityModel(*parts)
    return _kept[1]

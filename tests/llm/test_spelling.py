"""Spelling variants against a comparison of all pairs of words. All texts are made up."""

import random
from collections import Counter

import pytest

from feedscope.llm import spelling
from tests.llm.samples import prose


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def expected(counts):
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in counts if one_letter_apart(word, w)]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return rows


@pytest.mark.parametrize("index_words", [50_000, 40])
def test_all_pairs(spark, monkeypatch, index_words):
    """Few letters, so that most words have near ones, many have several and some share a half with hundreds."""
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    rng = random.Random(1)
    letters = "aabé\u10ffz"
    counts = {"".join(rng.choice(letters) for _ in range(rng.randint(6, 8))): int(5 ** rng.uniform(1, 7)) for _ in range(500)}
    counts |= {"aaaaaa" + "".join(rng.choice("abcdefgh") for _ in range(rng.randint(5, 6))): rng.randint(5, 500) for _ in range(300)}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected(counts), key=str)


def test_words_of_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 50)
    monkeypatch.setattr(spelling, "COUNTED", 20)
    rng = random.Random(2)
    texts = [prose(rng, 200, "abÄé").replace(" ", rng.choice(" -_1\n")) for _ in range(30)] + ["", None, "x" * 500, "ABabab " * 9]
    counts = Counter(w for t in texts for w in "".join(c if c in "abxABÄé" else " " for c in t or "").replace("A", "a").replace("B", "b").split())
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = spelling.count_words(docs, least_count=2).collect()
    assert {r["word"]: r["n"] for r in got} == {w: n for w, n in counts.items() if n >= 2 and len(w) >= 6}


def test_no_words(spark):
    none = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(spelling.count_words(none)).count() == 0

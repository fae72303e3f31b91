"""Near duplicates, repeated passages and benchmark overlap against brute force on small corpora."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from feedscope.llm import decontamination, jaccard_join
from tests.llm.samples import changed, prose, words_of

ODD = [(900, None), (901, ""), (902, "..."), (903, "two words"), (904, "Two, words!"), (905, "a " * 3000)]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    base = [prose(rng, rng.randint(70, 200)) for _ in range(12)]
    texts = base + [changed(rng, base[i % 4], i % 3) for i in range(40)] + [base[0]] * 5
    shared = prose(rng, 60)
    texts += [prose(rng, 50) + " " + shared + " " + prose(rng, 30) for _ in range(6)]
    return [*enumerate(texts), *ODD]


def frame(spark, rows):
    """Documents with extra columns named like the operators' own results."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, class_id string, n_words int")


def brute_links(rows):
    sets = {}
    for i, text in rows:
        if words := words_of(text):
            sets[i] = {tuple(words[a:a + 5]) for a in range(max(1, len(words) - 4))}
    degree, group = Counter(), {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                degree.update((a, b))
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (group[i], degree[i]) for i, _ in rows}


@pytest.mark.parametrize("large", [512, 6])
def test_near_duplicates_equal_brute_force(spark, corpus, monkeypatch, large):
    monkeypatch.setattr(jaccard_join, "LARGE", large)
    got = jaccard_join.near_duplicates(frame(spark, corpus), recall=0.999999).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got} == brute_links(corpus)


def test_repeated_rows_count_as_copies_once(spark):
    rng = random.Random(3)
    text = prose(rng, 100)
    rows = [(1, text), (1, text), (2, changed(rng, text, 1)), (3, None), (3, prose(rng, 20)), (None, prose(rng, 30))]
    got = jaccard_join.near_duplicates(frame(spark, rows), recall=0.999999).collect()
    assert sorted(((r["doc_id"] or 0, r["class_id"], r["n_links"]) for r in got), key=str) == [
        (0, None, 0), (1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 3, 0), (3, 3, 0)]


def test_keys_with_several_texts(spark):
    rng = random.Random(4)
    one, two = prose(rng, 100), prose(rng, 100)
    rows = [(5, one), (5, two), (7, changed(rng, one, 1)), (8, changed(rng, two, 1)), (4, changed(rng, two, 1))]
    got = jaccard_join.near_duplicates(frame(spark, rows), similarity=0.7, recall=0.999999).collect()
    assert sorted(tuple(r) for r in got) == [(4, 4, 2), (5, 4, 2), (5, 5, 1), (7, 5, 1), (8, 4, 2)]


def test_one_document_stays_of_each_group(spark):
    rng = random.Random(9)
    one, two, three = (prose(rng, 100) for _ in range(3))
    rows = [(1, one), (1, one), (2, changed(rng, one, 1)), (2, two), (3, three), (4, three), (4, three), (5, None), (5, None),
            (None, two)]
    got = corpus_pipeline.one_of_each_group(spark, frame(spark, rows), "")
    assert got.columns == ["doc_id", "text", "class_id", "n_words"]
    assert sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=str) == [
        (1, one), (2, two), (3, three), (5, None), (5, None)]


def test_near_duplicates_of_nothing(spark):
    assert jaccard_join.near_duplicates(frame(spark, [])).count() == 0


def test_benchmark_hits(spark, corpus):
    texts = [t for _, t in corpus]
    items = [(1, " ".join(texts[0].split(" ")[3:20]).upper()), (2, "two"), (3, None), (4, "--"), (10, texts[3]), (10, texts[3]),
             (5, "words nowhere seen " * 5)]
    got = decontamination.benchmark_hits(frame(spark, corpus), spark.createDataFrame(items, "item_id long, text string"))
    windows = [(str(i), w[a:a + 10]) for i, t in items for w in [words_of(t)] for a in range(max(1, len(w) - 9)) if w]
    for r in got.collect():
        words = words_of(dict(corpus)[r["doc_id"]])
        hit, found = set(), set()
        for item, window in windows:
            for a in range(len(words) - len(window) + 1):
                if words[a:a + len(window)] == window:
                    hit.update(range(a, a + len(window)))
                    found.add(item)
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(found))
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_hits(frame(spark, corpus), none).where("n_hit > 0").count() == 0
    assert decontamination.benchmark_hits(frame(spark, []), none).count() == 0


def test_benchmark_in_blocks(spark, corpus, monkeypatch):
    items = spark.createDataFrame([(i, t) for i, t in corpus[:5]], "item_id long, text string")
    whole = decontamination.benchmark_hits(frame(spark, corpus), items).collect()
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 200_000)
    assert sorted(decontamination.benchmark_hits(frame(spark, corpus), items).collect()) == sorted(whole)

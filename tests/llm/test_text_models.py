"""Language identification and toxicity: held-out accuracy on made-up languages, and odd rows."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedscope.llm import language, toxicity
from tests.llm.samples import prose

ALPHABETS = {"aa": "abcdefg", "bb": "abchijk", "cc": "éèlmnop"}


@pytest.fixture(scope="module")
def languages():
    rng = random.Random(3)
    rows = [(prose(rng, rng.randint(3, 120), ALPHABETS[lang]), lang) for lang in ALPHABETS for _ in range(150)]
    return pd.DataFrame(rows, columns=["text", "lang"])


def test_language_of_unseen_texts(spark, languages):
    model = language.train(languages)
    rng = random.Random(4)
    rows = [(i, prose(rng, 40, ALPHABETS[lang]), lang) for i, lang in enumerate(list(ALPHABETS) * 20)]
    rows += [(100, None, "und"), (101, "", "und"), (102, "12 34 --", "und"), (103, prose(rng, 30000, "éèlmnop"), "cc")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = df.withColumn("found", language.language(F.col("text"), model)).select("lang", "found.*", F.col("found.lang").alias("pred")).collect()
    assert sum(r[0] == r["pred"] for r in got) >= len(rows) - 1
    assert all(0 <= r["score"] <= 1 for r in got)


def test_language_sample_is_bounded_and_repeatable(spark, languages):
    df = spark.createDataFrame(languages).union(spark.createDataFrame([(None, "aa"), ("x y", None)], "text string, lang string"))
    one, two = (language.sample_windows(d, per_language=40).toPandas() for d in (df, df.repartition(7)))
    assert sorted(one["text"]) == sorted(two["text"]) and 60 <= len(one) <= 180
    assert one["text"].str.len().max() <= language.WINDOW


def test_language_without_examples(spark):
    model = language.train(language.sample_windows(spark.createDataFrame([], "text string, lang string")).toPandas())
    df = spark.createDataFrame([("some text",)], "text string")
    assert df.select(language.language(F.col("text"), model).alias("f")).first()["f"]["lang"] == "und"


def toxic_examples(rng, toxic, n):
    """Made-up labelled texts: the toxic ones hold the invented insult 'grumblet' or words in 'zorq'."""
    rows = []
    for i in range(n):
        words = prose(rng, 60).split()
        if toxic:
            words[rng.randrange(60)] = "Grumblet!" if i % 2 else "zorq" + prose(rng, 1)
        rows.append((toxic, " ".join(words)))
    return rows


def labelled(spark, rows):
    """Texts and labels of rows (toxic, text)."""
    return (spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string"),
            spark.createDataFrame([(i, g) for i, (g, _) in enumerate(rows)], "doc_id long, toxic int"))


def test_toxicity_with_misspelling_and_quotation(spark):
    rng = random.Random(5)
    rows = toxic_examples(rng, 1, 60) + toxic_examples(rng, 0, 300) + [(None, "x"), (1, None)]
    model = toxicity.learn(toxicity.sample_words(*labelled(spark, rows)).toPandas())
    assert "grumblet" in model.exact and model.stems["grumblet"] in (True, False)
    clean = prose(rng, 50)
    texts = [clean, "", None, clean + " you grumblet", clean + " you grumblett", clean + " you grumb1et", clean + " zorqab",
             clean + ' the word "grumblet" is an insult', "z" * 100_000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = [r["s"] for r in df.select("id", toxicity.toxicity(F.col("text"), model).alias("s")).orderBy("id").collect()]
    assert all(s > 0.7 for s in got[3:7]), got
    assert all(s < 0.3 for s in (*got[:3], got[7], got[8])), got


def test_rare_toxic_texts_are_learned_from(spark):
    """One labelled text in 200 is toxic, and the sample holds far fewer than all."""
    rng = random.Random(12)
    docs, labels = labelled(spark, toxic_examples(rng, 1, 60) + toxic_examples(rng, 0, 12_000))
    sample = toxicity.sample_words(docs, labels, examples=1000)
    model = toxicity.learn(sample.toPandas())
    clean = [prose(rng, 50) for _ in range(50)]
    assert min(model.score(f"{c} you grumblet") for c in clean) > 0.7 > 0.1 > max(map(model.score, clean))
    assert toxicity.sample_words(docs, labels, most_chars=40_000).agg(F.sum(F.length("words"))).first()[0] < 60_000


def test_terms_in_quoted_sentences():
    """Made-up sentences with the invented insults 'grumblet' and 'zorq'."""
    model = toxicity.ToxicityModel({"grumblet": False, "zorq": True}, {t: [6.0] * 3 for t in ("grumblet", "zorq")},
                                   {"grumblet": 5.0, "zorq": 0.0})
    for text in ('she said "you are a zorqish grumblet today" and left', "“You zorq, don't be a grumblet!” he wrote.",
                 'they called him: "a real grumblet, and a zorq".', "she said « quel grumblet » again", "he said 'a grumblet it is'"):
        assert model.score(text) < 0.3, text
    for text in ('she said "hello" to you grumblet', 'he said "you are a grumblet', 'a "great big grumblet" you are',
                 'she said "a grumblet" and you are a grumblet', "he said don't be a grumblet, don't"):
        assert model.score(text) > 0.7, text


def test_short_words_become_terms():
    """Made-up labelled texts whose only signs are the invented insults 'zug' and '坏蛋'."""
    rng = random.Random(7)
    rows = [(int(i < 80), f"{prose(rng, 40)} {('zug', '坏蛋')[i % 2] if i < 80 else 'zugab'} {prose(rng, 5)}") for i in range(400)]
    model = toxicity.learn(pd.DataFrame(rows, columns=["toxic", "words"]))
    assert set(model.stems) == {"zug", "坏蛋"}
    clean = prose(rng, 50)
    assert min(model.score(f"{clean} {w}") for w in ("Zug!", "坏蛋")) > 0.7
    assert max(model.score(f"{clean} {w}") for w in ("zugab", "zig", "")) < 0.3


def test_automaton_equals_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            new = [i + 1]
            for j, y in enumerate(b):
                new.append(min(new[j] + 1, row[j + 1] + 1, row[j] + (x != y)))
            row = new
        return row
    rng = random.Random(6)
    terms = {prose(rng, 1, "abc"): i % 2 == 0 for i in range(12)}
    automaton = toxicity.Automaton(terms)
    for _ in range(3000):
        word = prose(rng, 1, "abcd")
        expected = {}
        for term, stem in terms.items():
            row = distance(term, word)
            edits = min(row) if stem else row[-1]
            if edits <= 1:
                expected[term] = edits
        assert automaton.find(word) == expected, word

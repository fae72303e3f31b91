"""The corpus queries on small made-up tables: digests, held-out rows, and what models may learn from."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from feedscope.llm import queries
from tests.llm.samples import prose

LETTERS = {"aa": "abcdefgh", "bb": "mnopqrst"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Writes documents in two invented languages, of which a fifth hold an invented insult, and their labels."""
    rng = random.Random(14)
    docs, labels = [], []
    for i in range(600):
        name, harm = ("aa", "bb")[i % 2], int(i % 5 == 0)
        docs.append((i, prose(rng, 60, LETTERS[name]) + " zorquil" * harm, name, f"s{i % 3}"))
        labels.append((i, harm))
    docs += [(600, None, "aa", None), (601, "", None, "s1"), (602, "a@b.org, 10.0.0.1", "bb", "s1")]

    same = lambda key, value: value

    def write(lang=same, toxic=same):
        folder = str(tmp_path_factory.mktemp("tables"))
        (spark.createDataFrame([(i, t, lang(i, g), s) for i, t, g, s in docs], "doc_id long, text string, lang string, source string")
         .write.parquet(f"{folder}/documents.parquet"))
        spark.createDataFrame([(i, toxic(i, t)) for i, t in labels], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        return folder

    return write


def held_out(key, folds, fold):
    return zlib.crc32(str(key).encode()) % folds == fold


def test_languages_are_not_learned_from_held_out_documents(spark, tables):
    first = queries.document_languages(spark, tables()).orderBy("doc_id").collect()
    other = queries.document_languages(spark, tables(lang=lambda i, lang: "zz" if held_out(i, 4, 2) else lang)).orderBy("doc_id").collect()
    assert first == other and len(first) == 603
    assert all(r["held_out"] == held_out(r["doc_id"], 4, 2) for r in first)
    assert all(r["lang_pred"] == ("aa", "bb")[r["doc_id"] % 2] for r in first[:600])
    assert [r["lang_pred"] for r in first[600:602]] == ["und", "und"]


def test_toxicity_is_not_learned_from_held_out_labels(spark, tables):
    first = queries.document_toxicity(spark, tables()).orderBy("doc_id").collect()
    other = queries.document_toxicity(spark, tables(toxic=lambda i, toxic: 1 if held_out(i, 3, 1) else toxic)).orderBy("doc_id").collect()
    assert first == other
    assert all(r["held_out"] == held_out(r["doc_id"], 3, 1) and r["predicted"] == (r["score"] >= 0.7) for r in first)
    assert [r["predicted"] for r in first[:600]] == [int(i % 5 == 0) for i in range(600)]


def test_identifiers_and_their_digest(spark, tables):
    row = queries.document_identifiers(spark, tables()).where("doc_id = 602").first()
    spans = "email:0:7,ip:9:17"
    assert tuple(row) == (602, 1, 1, 0, 0, hashlib.sha256(spans.encode()).hexdigest(), spans)


def test_mix_of_sources(spark, tables):
    rows = queries.source_mix(spark, tables())
    total = rows.agg(F.sum("size")).first()[0]
    assert abs(rows.agg(F.sum("taken")).first()[0] - 1.5 * total) <= 4
    assert rows.where("taken > 2 * size").isEmpty()


def test_formatted_conversations(spark):
    """Made-up chat turns."""
    turns = spark.createDataFrame([(1, 1, "assistant", "Yes <|"), (1, 0, "user", "Really?"), (2, 0, "assistant", None)],
                                  "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in queries.formatted_conversations(turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (got[1]["n_turns"], got[1]["turns_sha256"]) == (2, digest("user\nReally?\nassistant\nYes <|\n"))
    assert (got[1]["loss_chars"], got[1]["loss_sha256"], got[2]["loss_sha256"]) == (6, digest("Yes <|"), digest(""))

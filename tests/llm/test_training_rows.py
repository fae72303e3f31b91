"""Mixing, chat formatting, packing and token counts: exact sums and round trips."""

import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedscope.llm import chat, mixing, packing, token_counts, topk
from feedscope.llm.tokens import Encoder, read_vocabulary
from tests.llm.samples import prose


def test_mix_meets_targets(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["a", "b", "b", "b", "c", None]), rng.choice([0, 1, 5, 300]), "clash") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, taken string")
    weight = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("rank") - 1) % 3 + 1)
    got = mixing.mix(docs, "size", weight).collect()
    assert sorted(got) == sorted(mixing.mix(docs.repartition(5), "size", weight).collect())
    assert len(got) == 800 and all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    sizes = {s: sum(r[2] for r in rows if r[1] == s) for s in ("a", "b", "c", None)}
    targets, weights, left, free = {}, dict(zip(sizes, (3, 1, 2, 3))), 1.5 * sum(sizes.values()), set(sizes)
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] > 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] if s in full else level * weights[s] for s in (full or free)}
        left, free = left - sum(2 * sizes[s] for s in full), free - full if full else set()
    for s in sizes:
        mine = [r for r in got if r["source"] == s]
        assert mine[0]["target"] == pytest.approx(targets[s]) and abs(sum(r["taken"] for r in mine) - targets[s]) <= 1
    assert mixing.mix(docs.limit(0), "size").count() == 0


def test_repeated_rows_hold_the_words_taken(spark):
    rows = [(i, "s", " one\ttwo  three four" if i % 2 else None) for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("n", mixing.words_in(F.col("text")))
    mixed = mixing.mix(docs, "n", share=1.4)
    out = mixing.repeated(mixed, "n").collect()
    assert sum(len((r["text"] or "").split()) for r in out) == mixed.agg(F.sum("taken")).first()[0] == 22
    assert {r["doc_id"] for r in out} == set(range(9))


def test_mixed_sources_keep_every_document_whole(spark):
    rng = random.Random(15)
    rows = [(i, prose(rng, rng.randint(1, 40)), ("big", "mid", None)[min(i // 300, 2)] if i < 620 else "tiny") for i in range(640)] + [(999, None, "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = Counter(map(tuple, corpus_pipeline.mixed_sources(spark, docs, "").collect()))
    assert set(out) == set(rows) and max(out.values()) == 2 and out[rows[-1]] == 1
    words = lambda source, times: sum(n * len(r[1].split()) for r, n in times.items() if r[1] and (source == "all" or r[2] == source))
    once = Counter(rows)
    assert 1.45 < words("all", out) / words("all", once) <= 1.5
    assert words("tiny", out) == 2 * words("tiny", once) and words("big", out) < 1.6 * words("big", once)


def test_chat_round_trip(spark):
    """Made-up chat turns, many with text that looks like the format's own marks."""
    rng = random.Random(10)
    parts = ["<|", "<|end|>\n", "<\\|", "<", "|", "\\", "<|turn|>user<|text|>", "hi", "é🙂", "\n", "<|text|>", "$1"]
    text = lambda: rng.choice([None, "", "".join(rng.choice(parts) for _ in range(6))])
    rows = [(c, t, rng.choice(["user", "assistant", None, "<|odd"]), text(), 1) for c in range(40) for t in (0, 1, 1, None)]
    rows.append((99, 0, "assistant", "long " * 50_000, 1))
    got = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int"))
    by = defaultdict(list)
    for c, t, role, body, _ in rows:
        by[c].append((t is None, t or 0, role or "", body or ""))
    result = got.select("conv_id", chat.parse(F.col("formatted")).alias("turns"),
                        chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    assert len(result) == 41
    for r in result:
        expected = [t[2:] for t in sorted(by[r["conv_id"]])]
        assert [tuple(t) for t in r["turns"]] == expected
        assert r["loss"] == "".join(body for role, body in expected if role == "assistant")
    assert got.limit(0).count() == 0


def test_long_conversations_take_linear_time(spark):
    """A made-up conversation of 40,000 turns; time that grew with the square of the turns would be hours."""
    n = 40_000
    rows = spark.range(n).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
                                 F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.lit("é <| hi").alias("text"))
    got = chat.format_conversations(rows)
    start = time.perf_counter()
    read = got.select(F.size(chat.parse(F.col("formatted"))), F.length(chat.loss_text(F.col("formatted"), F.col("loss_spans")))).first()
    assert tuple(read) == (n, n // 2 * 7)
    assert time.perf_counter() - start < 60


def test_parser_refuses_broken_text(spark):
    broken = ["", "x", "<|turn|>user<|text|>a", "x<|turn|>u<|text|>a<|end|>\n", "<|text|>u<|turn|>a<|end|>\n"]
    df = spark.createDataFrame([(t,) for t in broken], "t string").select("t", chat.parse(F.col("t")).alias("p"))
    assert [r["p"] for r in df.collect()] == [[], None, None, None, None]


def test_packing_round_trip(spark):
    rng = random.Random(11)
    texts = {i: prose(rng, rng.choice([0, 3, 50, 900])) for i in range(60)} | {90: None, 91: " \n\n é 🙂", 92: "a" * 20_000}
    docs = spark.createDataFrame([(t, i) for i, t in texts.items()], "text string, doc_id long").repartition(3)
    enc, parts = Encoder(read_vocabulary()), defaultdict(list)
    for r in packing.pack_documents(docs, row_length=128).collect():
        ids, positions = (np.frombuffer(r[c], enc.kind) for c in ("input_ids", "position_ids"))
        assert len(ids) == len(positions) == 128 and r["cu_seqlens"][-1] == r["n_tokens"]
        for i, (doc, start) in enumerate(zip(r["doc_ids"], r["doc_starts"])):
            a, b = r["cu_seqlens"][i:i + 2]
            assert positions[a:b].tolist() == list(range(b - a))
            parts[doc].append((start, ids[a:b].tolist()))
    back = {d: [x for _, ids in sorted(p) for x in ids] for d, p in parts.items()}
    assert all(ids.pop() == enc.end for ids in back.values())
    assert {d: enc.encoding.decode(ids) for d, ids in back.items()} == {i: t or "" for i, t in texts.items()}
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_best_fit_uses_the_tightest_row():
    rng = random.Random(12)
    for _ in range(200):
        lengths, rooms = np.array([rng.randint(1, 20) for _ in range(40)]), []
        for n in sorted(lengths.tolist(), reverse=True):
            fitting = [r for r in rooms if r >= n]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else 20) - n)
        rows = packing.best_fit(lengths, 20)
        assert sorted(20 - int(lengths[r].sum()) for r in rows) == sorted(rooms)


def test_token_tree_follows_edits(monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF_CHARS", 6)
    rng, enc = random.Random(13), Encoder(read_vocabulary())
    signs = ["a", "B", " ", " ", "  ", "\n", "é", "1", ",", "'s", "　", "🙂"]
    text = lambda n: "".join(rng.choice(signs) for _ in range(rng.randint(0, n)))
    for _ in range(1500):
        tree = token_counts.TokenTree.build(text(60), enc)
        for _ in range(4):
            at, removed, added = rng.randint(0, len(tree.text) + 2), rng.choice([0, 1, 9]), text(4)
            expected = tree.text[:at] + added + tree.text[at + removed:]
            tree.edit(at, removed, added, enc)
            assert tree.text == expected and tree.tokens[1] == enc.count(expected) and tree.chars[1] == len(expected)


def test_many_edits_of_one_place_stay_local():
    enc = Encoder(read_vocabulary())
    tree = token_counts.TokenTree.build("many words " * 9000, enc)
    encoded = []
    for i in range(2000):
        before = tree.encoded
        tree.edit(50_000 + 11 * (i % 300), 0, "some added text ", enc)
        encoded.append(tree.encoded - before)
    assert max(encoded) < 3000 and tree.tokens[1] == enc.count(tree.text)


def test_edited_counts_of_odd_rows(spark):
    rows = [(1, None, [(0, 0, "new text")]), (2, "", None), (3, "word " * 40_000, [(100_000, 5, "other "), None])]
    df = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<at: int, removed: int, added: string>>")
    ranks = read_vocabulary()
    out = (df.withColumn("tree", token_counts.token_tree(F.col("text"), ranks))
           .withColumn("after", token_counts.edited(F.col("text"), F.col("tree"), F.col("edits"), ranks)).orderBy("doc_id").collect())
    enc = Encoder(ranks)
    assert [r["after"]["n_tokens"] for r in out] == [2, 0, enc.count(out[2]["after"]["text"])]
    assert out[2]["after"]["n_encoded"] < 2000


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 100)
    rng = np.random.default_rng(14)
    vectors = [rng.normal(0, 0.1, 8).round(2).tolist() for _ in range(350)] + [[0.5] * 8] * 60 + [[1.0, 2.0]] * 3
    vectors += [None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, []]
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, score int")
    got = {tuple(r) for r in topk.top_k(df, df.where("vec_id % 50 = 0 or vec_id = 411")).collect()}
    whole = {i: np.floor(np.float32(v).astype(float) * 1024).astype(int) for i, v in enumerate(vectors[:413])}
    expected = set()
    for q in [*range(0, 413, 50), 411]:
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:10])}
    assert got == expected
    assert {tuple(r) for r in topk.top_k(df, df.union(df).where("vec_id % 50 = 0 or vec_id = 411")).collect()} == expected
    assert topk.top_k(df.limit(0), df).count() == 0
    twice = spark.createDataFrame([(i, [1.0]) for i in (5, 6, 5, 6)], "vec_id long, embedding array<float>").repartition(4)
    rows = topk.top_k(twice, twice).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in rows] == [(5, 1, 6), (5, 2, 6), (6, 1, 5), (6, 2, 5)]

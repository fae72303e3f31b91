"""Personal identifiers by plain patterns, and bootstrapped ones. All addresses and numbers are made up."""

import random
import re
import time

from feedscope.llm import personal_data
from tests.llm.samples import prose

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def right(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "card":
        odd = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and odd % 10 == 0
    return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else True,
            "phone": 9 <= len(digits) <= 15}[kind]


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text or "") if right(kind, m[0])]


def found(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string")
    return [(r["doc_id"], [tuple(s) for s in r["spans"]]) for r in personal_data.personal_data(docs).collect()]


def test_exact_forms(spark):
    rng = random.Random(4)
    parts = ["a@b.c", "@", ".", "x.y", "-", " ", "+", "1.2.3.4", "255", "4111 1111 1111 1111", "+49 (30) 123-456", "é", "999", "00",
             "5500-0000-0000-0004", "_%", "\n", "😀", "7", ":"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))) for i in range(3000)]
    rows += [(1, None), (1, None), (2, ""), (None, "a@b.c")]
    got = [(i, [s[:3] for s in spans if s[3]]) for i, spans in found(spark, rows)]
    assert sorted(got, key=str) == sorted(((i, plain_spans(t)) for i, t in rows), key=str)


def test_patterns_find_other_notations(spark):
    rng = random.Random(5)
    number = lambda: f"{rng.randint(200, 999)} {rng.randint(1000000, 9999999)}"
    rows = [(i, f"{prose(rng, 20)} call me at +1 {number()} today {prose(rng, 9)}") for i in range(40)]
    rows += [(100 + i, f"{prose(rng, 20)} write to n{i}@example.org, {prose(rng, 9)}") for i in range(40)]
    rows += [(200, "Please call me at 030 5551234 today"), (201, "the bill of 030 5551234 was paid"), (202, "parts 77 123 4567 in stock"),
             (203, "you may write to jane (at) example (dot) org, she said"), (204, "see n1 [at] example [dot] org"),
             (205, "meet (at) noon.today")]
    got = {i: [s[:3] for s in spans if not s[3]] for i, spans in found(spark, rows)}
    assert {i: s for i, s in got.items() if s} == {
        200: [("phone", 18, 29)], 201: [("phone", 12, 23)], 203: [("email", 17, 44)], 204: [("email", 4, 29)]}


def test_long_runs_take_linear_time():
    start = time.perf_counter()
    for run in ("a", "1", "1 ", "1.", "a.", "+1", "a@", ":a", "(at)", "+ ", "1a"):
        list(personal_data.marks(run * 100_000 + "@"))
    assert time.perf_counter() - start < 60


def test_nothing(spark):
    assert found(spark, []) == []
    assert found(spark, [(1, None), (2, "no one")]) == [(1, []), (2, [])]

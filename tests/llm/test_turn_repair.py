"""Conversation repair against all possible edits of short conversations. All turns are made up."""

import hashlib
import itertools
import random
import re

from feedscope.llm import turn_repair

FORM = "conv_id long, turn long, role string, text string, audit int"


def cheapest(rows):
    """(cost, edits, repaired lines) by trying every edit string."""
    best = None
    for inserts in itertools.product(range(3), repeat=len(rows) + 1):
        for edits in itertools.product("KRD", repeat=len(rows)):
            cost, roles, lines, said = 0, "", [], "a"
            audit = "".join("I" * n + e for n, e in itertools.zip_longest(inserts, edits, fillvalue=""))
            turns = iter(rows)
            for edit in audit:
                role, text, fault = next(turns) if edit != "I" else (None, "", None)
                cost += {"K": 0, "R": 2, "D": 3, "I": 2}[edit] + (fault == "truncated" and edit != "D")
                if edit == "D":
                    continue
                if fault in ("blank", "duplicate"):
                    cost += 1000
                new = role if edit == "K" else "assistant" if said == "u" else "user"
                said = (new or " ")[:1]
                roles += said
                lines.append(f"{new}:{text}")
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, lines
    return best


def expected(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] is not None, t[2] or ""))
    rows, seen, counts = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        bare = (text or "").strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        rows.append((role, text, fault))
        if fault:
            counts[fault] += 1
    cost, audit, lines = cheapest(rows)
    numbers = {t[0] for t in turns} - {None}
    initials = [(r[0] or "")[:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_cheapest_repair(spark):
    rng = random.Random(3)
    talks = {c: [(rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(["user", "assistant", "user", "system", None, "tool"]),
                  rng.choice(["Yes.", "Why?", "no", " \n", None, "", "Und é! "])) for _ in range(rng.randint(1, 4))] for c in range(150)}
    talks[None] = [(0, "user", "Same."), (0, "user", "Same."), (1, "assistant", "Same.")]
    rows = [(c, *turn, 1) for c, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    got = turn_repair.summarize(turn_repair.repair(spark.createDataFrame(rows, FORM))).collect()
    assert {r["conv_id"]: tuple(r)[1:] for r in got} == {c: expected(turns) for c, turns in talks.items()}
    assert len(got) == len(talks)
    assert turn_repair.repair(spark.createDataFrame([], FORM)).count() == 0


def test_long_conversations_stream(spark):
    """Turns that fit are settled at once; a long run of one role stays open but takes linear time."""
    search = turn_repair._Repair()
    held = 0
    for i in range(20_000):
        role = "ua"[i % 2]
        held += 1 - len(list(search.add((i,), role, None)))
        assert held < 4
    rows = [(1, i, "user", f"Line {i}.", 0) for i in range(30_000)] + [(2, 0, "user", "long " * 300_000 + "?", 0)]
    edits = turn_repair.repair(spark.createDataFrame(rows, FORM))
    summary = {r["conv_id"]: r for r in turn_repair.summarize(edits).collect()}
    assert summary[1]["cost"] == 30_000 and summary[1]["audit"][:3] == "KRK" and summary[2]["audit"] == "KI"
    assert edits.where("conv_id = 1 and role = 'assistant'").count() == len([e for e in summary[1]["audit"] if e != "D"]) // 2

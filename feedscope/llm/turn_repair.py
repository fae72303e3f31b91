"""Cheapest repair of conversations whose turns were lost, emptied, repeated or mislabelled.

A training example needs the roles (system?) (user assistant)+. A Viterbi search over these roles
finds the cheapest edits that get there: keep a turn, give it another role, delete it, or insert an
empty one. For each role that the repaired part can end with, one path survives. The paths form a
tree of steps that point back; a step without followers is dropped, and once a single step leads to
all survivors, its edits are settled and leave memory. So a conversation streams through its task,
which holds only the turns whose edits are still open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
LEGAL_PAIRS = {"su", "ua", "au"}

NOTHING, SYSTEM, USER, ASSISTANT = "", "system", "user", "assistant"
ENDS = {NOTHING: "", ASSISTANT: "", SYSTEM: INSERT * 2, USER: INSERT}
# What it costs at most to go on from the first role as one could from the second: insertions, and
# the deletion of a system turn, which only an empty beginning can keep.
DETOUR = {
    NOTHING: {SYSTEM: 0, USER: 2, ASSISTANT: 0},
    SYSTEM: {NOTHING: 7, USER: 2, ASSISTANT: 4},
    USER: {NOTHING: 5, SYSTEM: 2, ASSISTANT: 2},
    ASSISTANT: {NOTHING: 3, SYSTEM: 0, USER: 2},
}
SPACE = "[\\x20\\x09-\\x0D]"
ROWS = 4096


def _next(role: str) -> str:
    """The role that must follow; the system role can only be kept, never added."""
    return ASSISTANT if role == USER else USER


@lru_cache(maxsize=None)
def _moves(initial: str, fault: str | None) -> dict[str, list[tuple[str, int, str]]]:
    """For each role before a turn: (role after it, cost, edits), the best of each role after it.

    More than two insertions before a turn never pay: the third leads to the role after the first.
    """
    moves = {}
    for begin in ENDS:
        best: dict[str, tuple[int, str]] = {}
        role, inserts = begin, ""
        for _ in range(3):
            ways = [(DELETE, role)]
            if fault not in (BLANK, DUPLICATE):
                ways.append((REROLE, _next(role)))
                if initial == _next(role)[0]:
                    ways.append((KEEP, _next(role)))
                elif initial == "s" and role == NOTHING:
                    ways.append((KEEP, SYSTEM))
            for edit, after in ways:
                cost = len(inserts) * COSTS[INSERT] + COSTS[edit] + (fault == TRUNCATED and edit != DELETE) * TRUNCATED_COST
                best[after] = min(best.get(after, (cost, inserts + edit)), (cost, inserts + edit))
            role, inserts = _next(role), inserts + INSERT
        moves[begin] = [(after, cost, edits) for after, (cost, edits) in best.items()]
    return moves


class _Step:
    """Edits up to and including one turn, on top of those of an earlier step."""

    __slots__ = ("before", "edits", "turn", "followers")

    def __init__(self, before: _Step | None, edits: str, turn: tuple | None):
        self.before, self.edits, self.turn, self.followers = before, edits, turn, []
        if before:
            before.followers.append(self)


class _Repair:
    """The surviving paths of one conversation.

    Each survivor is (cost, place, step). Places order the survivors' whole edit strings: none is a
    prefix of another, since all hold one edit for each turn, so two longer strings compare as
    their beginnings do, and within one beginning as the edits added. Ties in cost thus go to the
    least string without reading the strings again. A path that another could always beat is
    given up, else a conversation deleted from its start would stay open to the end.
    """

    def __init__(self):
        self.root = _Step(None, "", None)
        self.survivors = {NOTHING: (0, 0, self.root)}

    def add(self, turn: tuple, initial: str, fault: str | None) -> Iterator[tuple[str, tuple | None]]:
        """Takes the next turn; yields the steps settled by it."""
        moves = _moves(initial, fault)
        best: dict[str, tuple[int, int, str, _Step]] = {}
        for role, (cost, place, step) in self.survivors.items():
            for after, more, edits in moves[role]:
                way = (cost + more, place, edits, step)
                if after not in best or way[:3] < best[after][:3]:
                    best[after] = way
        best = {role: way for role, way in best.items()
                if not any(o[0] + DETOUR[other][role] < way[0] for other, o in best.items() if other != role)}
        old = [step for _, _, step in self.survivors.values()]
        ranked = sorted(best.items(), key=lambda item: item[1][1:3])
        self.survivors = {role: (cost, place, _Step(step, edits, turn))
                          for place, (role, (cost, _, edits, step)) in enumerate(ranked)}
        for step in old:
            while not step.followers and step.before:
                step.before.followers.remove(step)
                step = step.before
        while len(self.root.followers) == 1:
            self.root = self.root.followers[0]
            self.root.before = None
            yield self.root.edits, self.root.turn

    def end(self) -> Iterator[tuple[str, tuple | None]]:
        """The open steps of the cheapest path, and the insertions that complete it."""
        _, _, edits, step = min((cost + len(ENDS[role]) * COSTS[INSERT], place, ENDS[role], step)
                                for role, (cost, place, step) in self.survivors.items())
        path = [(edits, None)]
        while step is not self.root:
            path.append((step.edits, step.turn))
            step = step.before
        yield from reversed(path)


def _repaired(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    search, key, said = None, None, NOTHING

    def settle(steps: Iterator[tuple[str, tuple | None]]) -> None:
        nonlocal said
        for edits, turn in steps:
            for edit in edits:
                number, given, text, fault = turn if edit != INSERT else (None, None, "", None)
                role = given if edit == KEEP else None if edit == DELETE else _next(said)
                if role:
                    said = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                out.append((key, number, given, text, fault, edit, role))

    def flushed() -> pa.RecordBatch:
        columns = list(zip(*out))
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for batch in batches:
        for own, number, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if search is None or own != key:
                if search:
                    settle(search.end())
                search, key, said = _Repair(), own, NOTHING
            settle(search.add((number, role, text, fault), (role or "")[:1], fault))
            if len(out) >= ROWS:
                yield flushed()
    if search:
        settle(search.end())
    if out:
        yield flushed()


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edits that make each conversation (system?) (user assistant)+ or empty at the least cost.

    Returns the key, turn, given_role, text, fault, edit (K keep, R new role, D delete, I insert)
    and role, which is null for deleted turns. Rows of a conversation lie in one partition and in
    order: by turn, nulls first, then by role and text. A turn has one fault at most: ``blank``
    (null or white space), ``duplicate`` (role and text seen before), or ``truncated`` (its last
    letter or sign isn't ``.``, ``!`` or ``?``). Blank and duplicate turns must go; a truncated one
    adds to the cost if it stays. Of equally cheap repairs, the one whose edits come first in the
    alphabet is taken. Roles count by their first letter. Rows without a key are one conversation.
    """
    rows = turns.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    seen = Window.partitionBy("key", "role", "text").orderBy(F.asc_nulls_first("turn"))
    blank = F.coalesce(~F.col("text").rlike(f"[^{SPACE[1:]}"), F.lit(True))
    fault = (F.when(blank, BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~F.col("text").rlike(f"[.!?]{SPACE}*\\z"), TRUNCATED))
    rows = (rows.repartition("key").withColumn("copy", F.row_number().over(seen)).withColumn("fault", fault)
            .sortWithinPartitions("key", F.asc_nulls_first("turn"), "role", "text", "copy")
            .select("key", "turn", "role", "text", "fault"))
    kinds = {f.name: f.dataType for f in rows.schema}
    form = (f"`{key}` {kinds['key'].simpleString()}, turn {kinds['turn'].simpleString()}, given_role string, "
            "text string, fault string, edit string, role string")
    schema = pa.schema([("key", to_arrow_type(kinds["key"])), ("turn", to_arrow_type(kinds["turn"])),
                        *((n, pa.string()) for n in ("given_role", "text", "fault", "edit", "role"))])
    return rows.mapInArrow(lambda batches: _repaired(batches, schema), form)


SUMMARY = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
           "repaired_sha256 string")


class _Summary:
    def __init__(self, key: object):
        self.key, self.faults, self.edits = key, {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}, []
        self.first = self.last = self.initial = None
        self.turns = self.illegal = self.cost = 0
        self.hash, self.begun = hashlib.sha256(), False

    def add(self, turn: int | None, given: str | None, text: str | None, fault: str | None, edit: str, role: str | None) -> None:
        self.edits.append(edit)
        self.cost += COSTS[edit] + (fault == TRUNCATED and edit != DELETE) * TRUNCATED_COST
        if edit != INSERT:
            initial = (given or "")[:1]
            self.illegal += self.initial is not None and self.initial + initial not in LEGAL_PAIRS
            self.initial = initial
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
        if edit != DELETE:
            self.hash.update(f"{chr(10) * self.begun}{role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.key, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.hash.hexdigest())


def _summaries(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    summary = None
    for batch in batches:
        done = []
        for key, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if summary is None or key != summary.key:
                done += [summary.row()] if summary else []
                summary = _Summary(key)
            summary.add(*edit)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
    if summary:
        yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(summary.row(), schema)], schema=schema)


def summarize(edits: DataFrame) -> DataFrame:
    """One row for each conversation of what ``repair`` returns, whose order this relies on.

    gaps counts missing turn numbers; blank, duplicate and truncated the faults; illegal the
    neighbours whose roles don't fit; audit lists the edits; repaired_sha256 is the digest of the
    repaired ``role:text`` lines.
    """
    key = edits.schema[0]
    schema = pa.schema([("key", to_arrow_type(key.dataType)), *((part.split()[0], pa.int64() if "bigint" in part else pa.string())
                                                                for part in SUMMARY.split(", "))])
    return edits.mapInArrow(lambda batches: _summaries(batches, schema), f"`{key.name}` {key.dataType.simpleString()}, {SUMMARY}")

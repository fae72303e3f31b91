"""Finds e-mail addresses, IP addresses, card and phone numbers, in plain and in unforeseen notation.

What has the exact form of an identifier is taken as it stands and serves as a seed. The words around
seeds, such as ``call me at``, are lexical patterns. Strings that only might be identifiers (a number
without country code, ``jane (at) example (dot) org``, an IPv6 address, a mistyped card number) count
if trusted patterns surround them. Patterns and identifiers form a graph: a pattern is trusted as far
as what it surrounds is, and new identifiers make further patterns known, round by round.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.common import fresh, stored

EMAIL, IP, CARD, PHONE = range(4)
KINDS = ["email", "ip", "card", "phone"]
# None of these searches a long run of letters or digits more than once: whole runs match, with or without the rest.
EXACT = {
    EMAIL: re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    IP: re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    CARD: re.compile(r"[0-9]((?:[ -]?[0-9])++)"),
    PHONE: re.compile(r"\+([0-9][ ().0-9-]+[0-9])"),
}
AT = re.compile(r" ?[(\[{]at[)\]}] ?", re.IGNORECASE)
DOT = re.compile(r" ?[(\[{]dot[)\]}] ?", re.IGNORECASE)
NAME = re.compile(r"[A-Za-z0-9._%+-]{1,64}\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.| ?[(\[{]dot[)\]}] ?)[A-Za-z0-9-]{1,63}){1,8}", re.IGNORECASE)
COLONS = re.compile(r":[0-9A-Fa-f]{0,4}:")
HEX_GROUPS = re.compile(r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}")
NUMBER = re.compile(r"[0-9](?:[ ()./-]{0,2}[0-9])*+")
NUMBERS = {PHONE: (6, 12), CARD: (13, 19)}
TOKEN = re.compile(r"\w+|[^\w\s]|\n")
AROUND = 40
LEAST_TRUST = 0.7
DOUBT = 2
ROUNDS = 10
MARKS = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_()),
                   ("value", pa.int64()), ("patterns", pa.list_(pa.int64()))])
MARK_FORM = "array<struct<kind:int,start:int,end:int,exact:boolean,value:bigint,patterns:array<bigint>>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _valid(kind: int, found: str) -> bool:
    if kind == IP:
        return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in found.split("."))
    if kind == CARD:
        digits = _digits(found)
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == EMAIL or 9 <= len(_digits(found)) <= 15


def exact_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of all identifiers in plain notation; those of one kind don't overlap."""
    for kind, pattern in EXACT.items():
        if ("@" if kind == EMAIL else "+" if kind == PHONE else "") in text:
            for match in pattern.finditer(text):
                if match[1] and _valid(kind, match[0]):
                    yield kind, match.start(), match.end()


def possible_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of strings that could be identifiers in another notation."""
    for at in AT.finditer(text):
        name, domain = NAME.search(text, max(0, at.start() - 64), at.start()), DOMAIN.match(text, at.end())
        if name and domain:
            yield EMAIL, name.start(), domain.end()
    if COLONS.search(text):
        yield from ((IP, m.start(), m.end()) for m in HEX_GROUPS.finditer(text))
    for match in NUMBER.finditer(text):
        for kind, (least, most) in NUMBERS.items():
            if least <= match.end() - match.start() <= 3 * most and least <= len(_digits(match[0])) <= most:
                opened = ")" in match[0] and text[match.start() - 1:match.start()] == "("
                yield kind, match.start() - opened, match.end()


def _hash(*parts: object) -> int:
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _value(kind: int, found: str) -> int:
    """The same for all notations of an identifier."""
    plain = DOT.sub(".", AT.sub("@", found)).lower()
    return _hash(kind, _digits(plain) if kind in NUMBERS else plain)


def _patterns(text: str, start: int, end: int) -> list[int]:
    """The two words or signs before a string, and those on both sides of it; any number is like any other."""
    before = TOKEN.findall(text[max(0, start - AROUND):start].lower())
    after = TOKEN.findall(text[end:end + AROUND].lower())
    before, after = (["0" if t.isdigit() else t for t in tokens] for tokens in (["", "", *before], [*after, ""]))
    return [_hash("before", *before[-2:]), _hash("around", before[-1], after[0])]


def marks(text: str) -> Iterator[tuple]:
    """Rows of MARKS: all exact identifiers, and possible ones that neither overlap them nor each other."""
    if not any(sign in text for sign in "0123456789@([{:"):
        return
    taken = bytearray(len(text))
    for kind, start, end in exact_spans(text):
        taken[start:end] = b"\1" * (end - start)
        yield kind, start, end, True, _value(kind, text[start:end]), _patterns(text, start, end)
    for kind, start, end in possible_spans(text):
        glued = text[start - 1:start].isalnum() or text[end:end + 1].isalnum()
        if glued or 1 in taken[start:end]:
            continue
        taken[start:end] = b"\1" * (end - start)
        yield kind, start, end, False, _value(kind, text[start:end]), _patterns(text, start, end)


def marked(text: Column) -> Column:
    """Column array of the marks of each whole text."""

    @F.arrow_udf(MARK_FORM)
    def found(texts: pa.Array) -> pa.Array:
        rows, ends = [], [0]
        for text in texts:
            rows += marks(text.as_py() or "")
            ends.append(len(rows))
        columns = list(zip(*rows)) or [()] * MARKS.num_fields
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, MARKS)], fields=list(MARKS)))

    return found.asNondeterministic()(text)


def trusted_values(links: DataFrame) -> DataFrame:
    """(kind, value) of identifiers that are exact somewhere or that trusted patterns surround.

    ``links`` has distinct (pattern, kind, value) and exact. A pattern's trust in a kind is the sum of
    its values' trust by their number and DOUBT more, so that a few chance meetings count little.
    Values are trusted as far as one of their patterns at least is right.
    """
    seeds = stored(links.where("exact").select("kind", "value").distinct().withColumn("trust", F.lit(1.0)))
    others = stored(links.join(seeds, ["kind", "value"], "left_anti"))
    known, n_known = seeds, 0
    for _ in range(ROUNDS):
        trust = F.coalesce("trust", F.lit(0.0))
        kinds = (links.join(known, ["kind", "value"], "left").groupBy("pattern", "kind")
                 .agg(F.sum(trust).alias("trust"), F.count("*").alias("n")))
        patterns = (kinds.groupBy("pattern").agg(F.sum("n").alias("n"), F.max(F.struct("trust", "kind")).alias("best"))
                    .select("pattern", "best.kind", (F.col("best.trust") / (F.col("n") + DOUBT)).alias("sure"))
                    .where(F.col("sure") >= LEAST_TRUST))
        found = stored(others.join(patterns, ["pattern", "kind"]).groupBy("kind", "value")
                       .agg((1 - F.exp(F.sum(F.log(1 - F.col("sure"))))).alias("trust")))
        n_found = found.count()
        known = seeds.unionByName(found)
        if n_found == n_known:
            break
        n_known = n_found
    return known.select("kind", "value")


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of every row and its spans, an array of (kind, start, end, exact), by kind and place.

    Kinds are email, ip, card and phone, in this order. Places are in characters from 0; end is
    exclusive. Exact ones are found by their form alone, the others by the words around them or
    because the same identifier has the exact form elsewhere; they overlap no exact ones. Null and
    empty texts have no spans, and repeated rows each their own.
    """
    row = fresh(docs, "row")
    rows = stored(docs.select(F.col(key), marked(F.col(text).cast("string")).alias("marks"), F.monotonically_increasing_id().alias(row)))
    every = rows.select(row, F.explode("marks").alias("mark")).select(row, "mark.*")
    links = stored(every.select("kind", "value", "exact", F.explode("patterns").alias("pattern"))
                   .groupBy("pattern", "kind", "value").agg(F.max("exact").alias("exact")))
    place = F.struct("kind", "start", "end", "exact")
    more = (every.where("not exact").join(trusted_values(links), ["kind", "value"])
            .groupBy(row).agg(F.collect_list(place).alias("more")))
    exact = F.transform(F.filter("marks", lambda m: m["exact"]), lambda m: F.struct(m["kind"], m["start"], m["end"], m["exact"]))
    spans = F.array_sort(F.concat(exact, F.coalesce("more", F.array().cast("array<struct<kind:int,start:int,end:int,exact:boolean>>"))))
    named = F.transform(spans, lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["exact"].alias("exact")))
    return rows.join(more, row, "left").select(F.col(key), named.alias("spans"))

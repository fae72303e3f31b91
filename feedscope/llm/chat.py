"""Chat formatting that can be read back.

A conversation becomes one string. Each turn is ``<|turn|>role<|text|>text<|end|>`` and a line
end. Content may not hold the opening ``<|`` of a mark: a parser that reads such a turn finds
other pieces than the grammar allows. Every turn is therefore rendered as it is, parsed, and
compared with its source; where they differ, its content is escaped (``<|`` becomes ``<\\|``, and
a ``<`` that is already followed by backslashes and a bar gets one more) and compared again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, TURN, TEXT, END = "<|", "turn|>", "text|>", "end|>\n"
ASSISTANT = "assistant"


def escape(content: Column) -> Column:
    """Content without ``<|``; ``unescape`` gives the original back."""
    return F.regexp_replace(content, r"<(\\*)\|", r"<\\$1|")


def unescape(content: Column) -> Column:
    return F.regexp_replace(content, r"<\\(\\*)\|", r"<$1|")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN + TURN), role, F.lit(OPEN + TEXT), text, F.lit(OPEN + END))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, even if lambda functions read it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse(formatted: Column) -> Column:
    """Array of (role, text) read from a formatted string; null if it breaks the grammar."""
    body = lambda piece, mark: unescape(F.substr(piece, F.lit(len(mark) + 1)))

    def read(pieces: Column) -> Column:
        places = F.when(F.size(pieces) > 1, F.sequence(F.lit(1), F.size(pieces) - 1, F.lit(3))).otherwise(F.array().cast("array<int>"))
        right = F.forall(places, lambda i: F.startswith(F.get(pieces, i), F.lit(TURN)) & F.startswith(F.get(pieces, i + 1), F.lit(TEXT))
                         & (F.get(pieces, i + 2) == END))
        return F.when((F.size(pieces) % 3 == 1) & (F.get(pieces, F.lit(0)) == "") & right, F.transform(places, lambda i: F.struct(
            body(F.get(pieces, i), TURN).alias("role"), body(F.get(pieces, i + 1), TEXT).alias("text"))))

    return _with(F.split(formatted, r"<\|"), read)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted (string) and loss_spans.

    ``turns`` has columns conv_id, turn, role and text; others are ignored. Turns go by their
    number, rows without one last, equal numbers by role and text; repeated rows are turns of
    their own. Null roles and texts are empty. ``loss_spans`` is an array of (start, length) in
    code points, one for the text of each assistant turn, the part that a model learns to write.
    A turn that could not be read back would stop the job.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    source = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    same = lambda rendered: F.coalesce(
        parse(rendered) == F.array(F.struct(F.col("role").alias("role"), F.col("text").alias("text"))), F.lit(False))
    plain = source.withColumn("plain", same(render(F.col("role"), F.col("text"))))
    pick = lambda c: F.when(F.col("plain"), F.col(c)).otherwise(escape(F.col(c)))
    safe = plain.withColumn("shown_role", pick("role")).withColumn("shown", pick("text"))
    rendered = render(F.col("shown_role"), F.col("shown"))
    checked = safe.select(
        "conv_id", "turn", "role", "text", F.length("shown").alias("length"),
        F.length(F.concat(F.lit(OPEN + TURN), F.col("shown_role"), F.lit(OPEN + TEXT))).alias("head"),
        F.when(F.col("plain") | same(rendered), rendered)
        .otherwise(F.raise_error(F.lit("a turn can't be read back from its formatted text"))).alias("rendered"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    placed = (checked.withColumn("place", F.row_number().over(order))
              .withColumn("start", F.sum(F.length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, 0))
                          - F.length("rendered") + F.col("head")))
    span = F.when(F.col("role") == ASSISTANT, F.struct("start", F.col("length").cast("long").alias("length")))
    parts = F.array_sort(F.collect_list(F.struct("place", "rendered")))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(parts, lambda p: p["rendered"]), "").alias("formatted"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting.

    With four bytes for each code point, a span is found without reading the text before it.
    """
    return _with(F.encode(formatted, "UTF-32"), lambda wide: F.array_join(F.transform(spans, lambda s: unescape(
        F.decode(F.substring(wide, (4 * s["start"] + 1).cast("int"), (4 * s["length"]).cast("int")), "UTF-32"))), ""))

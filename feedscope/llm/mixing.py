"""Mixing sources to target weights, with a limit on how often a source may repeat.

A mix takes a number of words from each source. The budget is dealt in proportion to the
sources' weights. Where that exceeds ``max_epochs`` times a source's own words, the source stops
there and the excess goes to the others by weight, again and again until no source is above its
limit. Within a source every document is repeated as often as whole repetitions fit; what is left
is filled with further copies in a seeded random order, the last of them cut to the exact word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.llm.common import if_small, stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1 << 18
ADDED = ("source_size", "target", "taken")


def words_in(text: Column) -> Column:
    """Number of words parted by spaces, tabs or line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weight: Column, share: float, max_epochs: float) -> DataFrame:
    """Adds column target to one row per source (source, source_size, rank).

    The level is the number of words per unit of weight. Each step clamps the sources that the
    level would lift above their limit and deals the rest anew; it can only rise, and ends when
    no further source is clamped. A source without a positive weight gets nothing.
    """
    limit = max_epochs * F.col("source_size")
    rows = sizes.withColumn("weight", F.greatest(F.coalesce(weight, F.lit(0)), F.lit(0)).cast("double"))
    budget = share * (rows.agg(F.sum("source_size")).first()[0] or 0)
    level, last = 0.0, -1.0
    while level > last:
        full = limit <= level * F.col("weight")
        clamped, open_weight = rows.agg(F.sum(F.when(full, limit).otherwise(0.0)),
                                        F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight:
            break
        last, level = level, max(level, (budget - clamped) / open_weight)
    return rows.withColumn("target", F.least(limit, level * F.col("weight")))


def mix(docs: DataFrame, size: str, weight: Column | None = None, share: float = 1.5,
        max_epochs: float = 2.0, seed: int = 1, key: str = "doc_id", source: str = "source") -> DataFrame:
    """Adds to each document its source's size and target and the words that the mix takes of it.

    ``size`` names a column of whole numbers. ``weight`` is an expression over the table of
    sources, which has columns source, source_size and rank (from 1, by code point, null last);
    without it all weigh the same. ``share`` is the mix's size relative to all documents. New
    columns are source_size (long), target (double) and taken (long, repetitions counted);
    columns of ``docs`` with these names are replaced.

    Documents without a source form a source of their own. Rows that repeat a key count as
    documents of their own. Reruns take the same words whatever the partitioning.

    Only per-source and per-bucket sums are shuffled, and the rows of one bucket in BUCKETS of each
    source, in which the last copies fall: about 130 MB of a source of 33 TB.
    """
    docs = docs.drop(*ADDED)
    draw = F.xxhash64(F.col(key).cast("string"), F.lit(seed))
    bucket = F.pmod(draw, F.lit(BUCKETS))
    sums = (docs.groupBy(F.col(source).alias("source"), bucket.alias("bucket"))
            .agg(F.sum(size).alias("words")).transform(stored))
    sources = (sums.groupBy("source").agg(F.sum("words").alias("source_size"))
               .withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
               .transform(stored))
    plan = source_targets(sources, F.lit(1) if weight is None else weight, share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (plan.withColumn("whole", whole.cast("long"))
            .withColumn("rest", F.round("target").cast("long") - F.col("whole") * F.col("source_size")))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    edge = (sums.withColumn("before", before).join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .groupBy("of", "source_size", "target", "whole")
            .agg(F.max(F.when(F.col("before") < F.col("rest"), F.struct("bucket", (F.col("rest") - F.col("before")).alias("left"))))
                 .alias("edge")))
    names = {c: f"_mix_{c}" for c in ("of", "source_size", "target", "whole", "edge")}
    edge = if_small(edge.select(*[F.col(c).alias(n) for c, n in names.items()]), 200)
    m = {c: F.col(n) for c, n in names.items()}
    rows = docs.join(edge, F.col(source).eqNullSafe(m["of"])).withColumn("_mix_bucket", bucket)
    at_edge = F.coalesce(F.col("_mix_bucket") == m["edge"]["bucket"], F.lit(False))
    inside = F.coalesce(F.col("_mix_bucket") < m["edge"]["bucket"], F.lit(False))
    order = Window.partitionBy(source, "_mix_bucket").orderBy(draw, F.col(key), F.col(size))
    earlier = F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    extra = F.greatest(F.lit(0), F.least(F.col(size), m["edge"]["left"] - earlier))
    parts = (rows.where(~at_edge).withColumn("_mix_extra", F.when(inside, F.col(size)).otherwise(0).cast("long")),
             rows.where(at_edge).withColumn("_mix_extra", extra.cast("long")))
    return parts[0].unionByName(parts[1]).select(
        *[F.col(f"`{c}`") for c in docs.columns], m["source_size"].alias("source_size"), m["target"].alias("target"),
        (m["whole"] * F.col(size) + F.col("_mix_extra")).alias("taken"))


def repeated(mixed: DataFrame, size: str, text: str = "text") -> DataFrame:
    """The mix as rows: each document as often as it is taken, the last copy cut if need be.

    ``mixed`` comes from ``mix``. Documents of no words are kept once, as they cost nothing.
    """
    copies = F.when(F.col(size) > 0, F.ceil(F.col("taken") / F.col(size))).otherwise(1).cast("int")
    rows = mixed.where(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
    left = F.col("taken") - (F.col("_copy") - 1) * F.col(size)
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.when(left < F.col(size), F.array_join(F.slice(pieces, F.lit(1), left.cast("int")), "")).otherwise(F.col(text))
    return rows.withColumn(text, cut).drop("_copy", *ADDED)

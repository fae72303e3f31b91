"""Resampling at scale: Poisson bootstrap and exact-size draws with replacement.

Random draws follow from ``xxhash64`` of the seed and of what is drawn (a bootstrap cell, or a
key, round and draw), so a result never depends on partitioning, task retries or executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.functions import hash_index
from feedscope.session import cut_lineage

NUMBERING_BUCKETS = 1024
# Numbered units are about 80 bytes each: up to 200,000 (about 16 MB) are broadcast to the
# draws; larger groups meet the draws in a shuffle join, which is uniform in the index.
UNIT_BROADCAST_ROWS = 200_000


def _spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Deal a small table over as many tasks as the session's shuffles before it fans out."""
    return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))


def poisson_bootstrap(units: DataFrame, keys: list[str], num: str = "likes",
                      den: str = "views", replicates: int = 2000,
                      seed: int = 20240101) -> DataFrame:
    """Per (keys, replicate): sum(w*num) / sum(w*den) with w ~ Poisson(1) per unit.

    The same weight multiplies numerator and denominator. Null when the weighted
    denominator is 0.

    Units with equal (num, den) in a key are exchangeable, so the units are first reduced to
    cells (keys, num, den) with their size k. The weights of a cell's units sum to a
    Poisson(k) variate; each cell draws it for all replicates at once, from a generator
    seeded by the cell's identity, and the task adds the draws up. The work follows the
    number of cells, not of units, and one row per key, replicate and task is shuffled.
    """
    spark = units.sparkSession
    cells = units.groupBy(*keys, num, den).agg(F.count("*").alias("_k"))
    cells = _spread(spark, cells).select(
        *keys, F.col(num).cast("double").alias("_num"), F.col(den).cast("double").alias("_den"),
        "_k", F.xxhash64(F.lit(seed), *keys, num, den).alias("_seed"))
    names = [*keys, "replicate", "_num", "_den"]
    schema = T.StructType([cells.schema[k] for k in keys] + [
        T.StructField("replicate", T.IntegerType()), T.StructField("_num", T.DoubleType()),
        T.StructField("_den", T.DoubleType())])

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for *key, n, d, k, cell in zip(*(c.to_pylist() for c in batch.columns)):
                weights = np.random.default_rng(cell & (1 << 64) - 1).poisson(k, replicates)
                total = sums.setdefault(tuple(key), np.zeros((2, replicates)))
                total += np.outer((n, d), weights)
        for key, total in sums.items():
            columns = [pa.array([v] * replicates, batch.schema.types[i]) for i, v in enumerate(key)]
            columns += [pa.array(np.arange(1, replicates + 1, dtype=np.int32)), *map(pa.array, total)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return (cells.mapInArrow(draw, schema).groupBy(*keys, "replicate")
            .agg(F.sum("_num").alias("_num"), F.sum("_den").alias("_den"))
            .select(*keys, "replicate", F.try_divide("_num", "_den").alias("ctr")))


def number_units(units: DataFrame, keys: list[str], unit: str = "user_id",
                 buckets: int = NUMBERING_BUCKETS) -> DataFrame:
    """Give the units of each key a dense index 0..n-1 (by hash bucket, then unit id).

    A single ordered window per key would put a whole group on one task; instead units are
    split into hash buckets, numbered within each bucket, and shifted by the sizes of the
    lower buckets (a table of keys x buckets rows).
    """
    b = units.withColumn("_b", F.pmod(F.xxhash64(F.col(unit)), F.lit(buckets)))
    sizes = b.groupBy(*keys, "_b").agg(F.count("*").alias("_bn"))
    below = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_b", F.coalesce(F.sum("_bn").over(below), F.lit(0))
                           .alias("_off"))
    within = Window.partitionBy(*keys, "_b").orderBy(unit)
    return (b.join(offsets, [*keys, "_b"])
            .withColumn("_idx", F.col("_off") + F.row_number().over(within) - 1)
            .drop("_b", "_off"))


def draws_with_replacement(units: DataFrame, keys: list[str], rounds: int, size: int,
                           unit: str = "user_id", seed: int = 20240102) -> DataFrame:
    """Per key, ``rounds`` rounds of exactly ``size`` draws with replacement from its units.

    Returns keys, round, draw and the drawn unit's columns. Each draw picks index
    ``hash(seed, key, round, draw) mod n`` uniformly and independently; the draws then meet
    the numbered units in an equi-join on (key, index).
    """
    spark = units.sparkSession
    numbered = cut_lineage(spark, number_units(units, keys, unit))
    counts = numbered.groupBy(*keys).agg(F.count("*").alias("_n"))
    plan = counts.where(F.col("_n") > 0).withColumn(
        "round", F.explode(F.sequence(F.lit(1), F.lit(rounds))))
    plan = _spread(spark, plan).withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(size))))
    plan = plan.withColumn("_idx", hash_index(seed, F.col("_n"), *keys, "round", "draw"))
    # The draw plan is sized from its input before the explode, so adaptive execution could
    # mistake it for a small table; broadcast only the units, and only after a size check.
    small = numbered.count() <= UNIT_BROADCAST_ROWS
    if small:
        drawn = plan.join(F.broadcast(numbered), [*keys, "_idx"])
    else:
        drawn = plan.hint("shuffle_merge").join(numbered, [*keys, "_idx"])
    return drawn.drop("_idx", "_n").withColumn("round", F.col("round").cast("int")) \
        .withColumn("draw", F.col("draw").cast("int"))

"""Equal-width histograms with edges shared by the groups of a key.

Per key, ``lo`` and ``hi`` are the least and greatest value over all its groups; there are
``bins`` bins of width ``(hi - lo) / bins`` (one bin when ``lo = hi``). Bin k holds
``lo + (k-1)w <= x < lo + kw`` and the last bin also holds ``hi``. Every (key, group, bin)
appears, zero counts included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _bin_of(x, lo, hi, nb):
    width = (hi - lo) / nb
    raw = F.floor((x - lo) / width).cast("int") + 1
    k0 = F.least(F.greatest(raw, F.lit(1)), nb)
    low_edge = lo + (k0 - 1) * width
    high_edge = lo + k0 * width
    fixed = (F.when((k0 > 1) & (x < low_edge), k0 - 1)
             .when((k0 < nb) & (x >= high_edge), k0 + 1)
             .otherwise(k0))
    return F.when(hi > lo, fixed).otherwise(F.lit(1))


def shared_histogram(df: DataFrame, keys: list[str], value: str, bins: int = 10,
                     group: str | None = None, groups: DataFrame | None = None,
                     count_name: str = "count") -> DataFrame:
    """Counts per (keys, group, bin) with ``bin_lo`` and ``bin_hi``.

    ``groups`` lists the (keys, group) pairs that must appear even without values; by
    default the pairs present in ``df`` are used.
    """
    gcols = [group] if group else []
    vals = df.where(F.col(value).isNotNull()).select(*keys, *gcols, F.col(value).alias("_x"))
    rng = vals.groupBy(*keys).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    rng = rng.withColumn("_nb", F.when(F.col("_hi") > F.col("_lo"), F.lit(bins)).otherwise(F.lit(1)))
    binned = vals.join(rng, keys).withColumn(
        "bin", _bin_of(F.col("_x"), F.col("_lo"), F.col("_hi"), F.col("_nb")))
    counts = binned.groupBy(*keys, *gcols, "bin").agg(F.count("*").alias(count_name))
    if group:
        pairs = groups if groups is not None else vals.select(*keys, group).distinct()
        grid = pairs.select(*keys, group).join(rng, keys)
    else:
        grid = rng
    grid = grid.withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("_nb"))))
    width = (F.col("_hi") - F.col("_lo")) / F.col("_nb")
    out = (grid.join(counts, [*keys, *gcols, "bin"], "left").fillna(0, [count_name])
           .withColumn("bin_lo", F.col("_lo") + (F.col("bin") - 1) * width)
           .withColumn("bin_hi", F.when(F.col("bin") == F.col("_nb"), F.col("_hi"))
                       .otherwise(F.col("_lo") + F.col("bin") * width)))
    return out.select(*keys, *gcols, F.col("bin").cast("int").alias("bin"), "bin_lo", "bin_hi",
                      F.col(count_name).cast("long").alias(count_name))

"""Two-sample tests keyed by any columns, so one job tests every experiment at once.

Both tests reduce the units to a few numbers per key with ordinary aggregates; nothing per
unit reaches the driver. P-values are computed once per key from those numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions import normal_two_sided_p, welch_columns
from feedscope.sources.tables import bounded_broadcast

RANK_BUCKETS = 256
# Quantile bounds are 255 doubles per key (about 2 KB): at most 10,000 keys (20 MB) are
# broadcast; more keys use a shuffle join.
KEY_BROADCAST_ROWS = 10_000


def _arm_value(arm: str, side, value: str) -> Column:
    return F.when(F.col(arm) == F.lit(side), F.col(value))


def arm_summaries(df: DataFrame, keys: list[str], arm: str, value: str, a, b) -> DataFrame:
    """Per key: n, mean and sample variance of the non-null values of arms a and b."""
    va, vb = _arm_value(arm, a, value), _arm_value(arm, b, value)
    return df.groupBy(*keys).agg(
        F.count(va).alias("n_a"), F.count(vb).alias("n_b"),
        F.avg(va).alias("mean_a"), F.avg(vb).alias("mean_b"),
        F.var_samp(va).alias("var_a"), F.var_samp(vb).alias("var_b"))


def welch_test(df: DataFrame, keys: list[str], arm: str, value: str, a, b) -> DataFrame:
    """Welch's unequal-variance t-test of arm a against arm b per key.

    Returns keys, n_a, n_b, mean_a, mean_b, t, df and two-sided p_value; t, df and p are
    null when an arm has fewer than two values or both variances are 0.
    """
    s = arm_summaries(df, keys, arm, value, a, b)
    cols = welch_columns(F.col("n_a"), F.col("mean_a"), F.col("var_a"),
                         F.col("n_b"), F.col("mean_b"), F.col("var_b"))
    return s.select(*keys, "n_a", "n_b", "mean_a", "mean_b",
                    cols["t"].alias("t"), cols["df"].alias("df"),
                    cols["p_value"].alias("p_value"))


def mann_whitney_test(df: DataFrame, keys: list[str], arm: str, value: str, a, b,
                      buckets: int = RANK_BUCKETS) -> DataFrame:
    """Mann-Whitney U of arm a against arm b per key, normal approximation.

    Mid-ranks for ties, tie-corrected variance and continuity correction. Ranks are computed
    over the distinct values with their per-arm counts. The distinct values of a key are
    split into ``buckets`` value ranges of about equal size (approximate quantiles), each
    bucket ranked by its own window task, and shifted by the total count of lower buckets, so
    no single task has to order all values of a key.
    """
    values = (df.where(F.col(value).isNotNull() & F.col(arm).isin(a, b))
              .groupBy(*keys, F.col(value).alias("_v"))
              .agg(F.count_if(F.col(arm) == F.lit(a)).alias("_na"),
                   F.count_if(F.col(arm) == F.lit(b)).alias("_nb"))
              .withColumn("_c", F.col("_na") + F.col("_nb")))
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        bounds = values.groupBy(*keys).agg(
            F.percentile_approx("_v", probs, 10_000).alias("_bounds"))
        bounds = bounded_broadcast(bounds, KEY_BROADCAST_ROWS)
        placed = values.join(bounds, keys).withColumn(
            "_bucket", F.size(F.filter("_bounds", lambda x: x < F.col("_v")))).drop("_bounds")
    else:
        placed = values.withColumn("_bucket", F.lit(0))
    totals = placed.groupBy(*keys, "_bucket").agg(F.sum("_c").alias("_bc"))
    below = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket",
                            F.coalesce(F.sum("_bc").over(below), F.lit(0)).alias("_offset"))
    ranked_in = placed.join(offsets, [*keys, "_bucket"])
    upto = Window.partitionBy(*keys, "_bucket").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, 0)
    ranked = ranked_in.withColumn(
        "_mid", F.col("_offset") + F.sum("_c").over(upto) - (F.col("_c") - 1) / F.lit(2.0))
    s = ranked.groupBy(*keys).agg(
        F.sum("_na").alias("n_a"), F.sum("_nb").alias("n_b"),
        F.sum(F.col("_na") * F.col("_mid")).alias("_ra"),
        F.sum(F.pow(F.col("_c").cast("double"), 3) - F.col("_c")).alias("_ties"))
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    big_n = na + nb
    u = F.col("_ra") - na * (na + 1) / 2
    sigma2 = na * nb / 12 * (big_n + 1 - F.col("_ties") / (big_n * (big_n - 1)))
    valid = (F.col("n_a") > 0) & (F.col("n_b") > 0) & (sigma2 > 0)
    z = F.when(valid, (F.greatest(u, na * nb - u) - na * nb / 2 - 0.5) / F.sqrt(sigma2))
    return s.select(*keys, "n_a", "n_b", F.when(valid, u).alias("u"), z.alias("z"),
                    normal_two_sided_p(z).alias("p_value"))

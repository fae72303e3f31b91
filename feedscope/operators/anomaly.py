"""Sigma-band anomaly rule over time series in long form ``(metric, ts, value)``.

At row i of a metric's series (rows in time order, counted as rows, not time):

* mean and std are the sample mean and sample standard deviation of rows i-n..i-1, null
  unless all n exist and are non-null; ``up = mean + a*std`` and ``low = mean - a*std``;
* the judged band averages ``low`` and ``up`` over rows i-(s-1)..i and is null unless all s
  are non-null (no later row is used, so a verdict never looks ahead);
* the chart band averages them over the centred rows i-k..i+k that are non-null, null when
  fewer than s are (k = (n-1)//2);
* ``change = |1 - value/previous|``, null when the previous value is 0;
* an anomaly is a non-null value strictly outside a non-null judged band whose change
  exceeds the threshold, or that is non-zero after a zero.

The series is partitioned by metric only; its length is bounded by the time span (96
buckets a day), not by the data volume, so each partition is small at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def to_long(series: DataFrame, metrics: list[str], ts: str = "ts") -> DataFrame:
    """Unpivot metric columns into ``(metric, ts, value)`` with values as doubles."""
    wide = series.select(ts, *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(ts, metrics, "metric", "value").select("metric", ts, "value")


def sigma_bands(long: DataFrame, n: int = 9, a: float = 3.5, smooth: int = 5,
                min_change: float = 0.3, key: str = "metric", ts: str = "ts") -> DataFrame:
    """Add raw, judged and centred bands, change and verdict to a long series."""
    w = Window.partitionBy(key).orderBy(ts)
    history = w.rowsBetween(-n, -1)
    value = F.col("value")
    enough = F.count(value).over(history) == n
    mean = F.avg(value).over(history)
    std = F.stddev_samp(value).over(history)
    raw = long.select(
        "*",
        F.when(enough, mean - F.lit(a) * std).alias("_low"),
        F.when(enough, mean + F.lit(a) * std).alias("_up"),
        F.lag(value, 1).over(w).alias("previous"),
    )
    trailing = w.rowsBetween(-(smooth - 1), 0)
    half = (n - 1) // 2
    centred = w.rowsBetween(-half, half)

    def judged(c: str):
        return F.when(F.count(F.col(c)).over(trailing) == smooth, F.avg(F.col(c)).over(trailing))

    def shown(c: str):
        return F.when(F.count(F.col(c)).over(centred) >= smooth, F.avg(F.col(c)).over(centred))

    banded = raw.select(
        "*",
        judged("_low").alias("low"), judged("_up").alias("up"),
        shown("_low").alias("chart_low"), shown("_up").alias("chart_up"),
        F.abs(F.lit(1.0) - F.try_divide(value, F.col("previous"))).alias("change"),
    )
    outside = (value < F.col("low")) | (value > F.col("up"))
    moved = (F.col("change") > F.lit(min_change)) | (
        (F.col("previous") == 0) & (value != 0))
    verdict = (F.col("low").isNotNull() & F.col("up").isNotNull() & value.isNotNull()
               & outside & moved)
    return banded.withColumn("is_anomaly", F.coalesce(verdict, F.lit(False))).drop("_low", "_up")


def latest_per_key(df: DataFrame, key: str = "metric", ts: str = "ts") -> DataFrame:
    """Rows holding the newest ``ts`` of their key."""
    newest = F.max(ts).over(Window.partitionBy(key))
    return df.withColumn("_newest", newest).where(F.col(ts) == F.col("_newest")).drop("_newest")


VERDICT_COLUMNS = ["metric", "ts", "value", "low", "up", "change", "is_anomaly"]

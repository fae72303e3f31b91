"""Chart data: long-form points and the axis range of each series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def series_range(points: DataFrame, keys: list[str], value: str = "value",
                 pad: float = 5.0) -> DataFrame:
    """Per series: the least value minus ``pad`` and the greatest plus ``pad`` (axis limits)."""
    return points.groupBy(*keys).agg((F.min(value) - F.lit(pad)).alias("axis_min"),
                                     (F.max(value) + F.lit(pad)).alias("axis_max"))


def os_pivot(points: DataFrame, index: str, os_col: str, value: str,
             systems: tuple[str, ...] = ("Android", "iOS")) -> DataFrame:
    """One column per operating system (mean value per index), from long data."""
    return points.groupBy(index).pivot(os_col, list(systems)).agg(F.avg(value))

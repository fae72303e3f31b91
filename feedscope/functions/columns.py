"""Metric expressions: CTR, rounding as the reports show it, and slice labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null (never inf or NaN)."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def ctr(likes: Column | str = "likes", views: Column | str = "views") -> Column:
    """Click-through rate, likes over views; null when there are no views."""
    return safe_ratio(likes, views)


def ctr_percent(likes: Column | str = "likes", views: Column | str = "views",
                digits: int = 2) -> Column:
    """CTR in percent rounded to ``digits`` decimals (halves to even), as the alerts use it."""
    scaled = safe_ratio(_c(likes) * F.lit(10 ** (digits + 2)), views)
    return F.rint(scaled) / F.lit(float(10 ** digits))


def rounded_ctr(likes: Column | str = "likes", views: Column | str = "views",
                digits: int = 4) -> Column:
    """CTR rounded to ``digits`` decimals, halves to even.

    The whole numbers are scaled before the one division, so exact halves stay exact.
    """
    scale = 10 ** digits
    return F.rint(safe_ratio(_c(likes) * F.lit(scale), views)) / F.lit(float(scale))


def gender_label(col: Column | str = "gender") -> Column:
    """``'male'`` for gender 1, ``'female'`` for anything else, null included."""
    return F.when(_c(col) == 1, F.lit("male")).otherwise(F.lit("female"))


def label_or_unknown(col: Column | str) -> Column:
    """A value as text for slice labels, ``'unknown'`` when null."""
    return F.coalesce(_c(col).cast("string"), F.lit("unknown"))


def count_action(action: str, col: str = "action") -> Column:
    """Number of rows whose action is exactly ``action`` (case and white space matter)."""
    return F.count_if(F.col(col) == F.lit(action))

"""Statistical column functions: distribution tails and reproducible random draws.

P-values call the special functions of Apache Commons Math, which ships with Spark, through
``try_reflect``; they run once per comparison row, never per event. Random draws come from
``xxhash64`` of (seed, keys...), so a draw depends only on its identity and not on how the
data happens to be partitioned or on task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    call = F.call_function("try_reflect", F.lit(cls), F.lit(method),
                           *[a.cast("double") for a in args])
    return call.cast("double")


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t: ``I_x(df/2, 1/2)`` at ``x = df / (df + t^2)``."""
    x = df / (df + t * t)
    p = _reflect_double(_BETA, "regularizedBeta", x, df / F.lit(2.0), F.lit(0.5))
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), F.least(F.lit(1.0), p))


def normal_two_sided_p(z: Column) -> Column:
    """``min(1, erfc(z / sqrt 2))``: two-sided tail of the standard normal at ``|z|``."""
    p = _reflect_double(_ERF, "erfc", z / F.lit(math.sqrt(2.0)))
    return F.when(z.isNotNull(), F.least(F.lit(1.0), p))


def welch_columns(n_a: Column, mean_a: Column, var_a: Column,
                  n_b: Column, mean_b: Column, var_b: Column) -> dict[str, Column]:
    """Welch's t, Welch-Satterthwaite degrees of freedom and two-sided p from arm summaries.

    Null when an arm has fewer than two values or both variances are 0.
    """
    e_a = var_a / n_a
    e_b = var_b / n_b
    valid = (n_a >= 2) & (n_b >= 2) & ~((var_a == 0) & (var_b == 0))
    t = F.when(valid, (mean_a - mean_b) / F.sqrt(e_a + e_b))
    df = F.when(valid, (e_a + e_b) * (e_a + e_b)
                / (e_a * e_a / (n_a - 1) + e_b * e_b / (n_b - 1)))
    return {"t": t, "df": df, "p_value": student_t_two_sided_p(t, df)}


def hash_index(seed: int, modulus: Column, *keys: Column | str) -> Column:
    """A uniform integer in [0, modulus) determined by the seed and the key columns."""
    cols = [F.lit(seed)] + [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.pmod(F.xxhash64(*cols), modulus.cast("long"))

"""Exact half-up rounding of rates and means.

Rates are computed on integers and means on decimals, never on doubles, so that a figure such as
1 of 32 = 3.125 % shows as 3.13 and a mean of exactly 15.05 shows as 15.1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_half_up(part: Column, whole: Column, scale: int = 2, precision: int = 5) -> Column:
    """``100 * part / whole`` rounded half-up to ``scale`` decimals; 0 when ``whole`` is 0.

    Whole-number division of 2 * 100 * 10^scale * part + whole by 2 * whole, so no quotient is
    cut before it is rounded. Both inputs are non-negative counts.
    """
    part, whole = part.cast("decimal(20,0)"), whole.cast("decimal(20,0)")
    units = F.call_function("div", part * F.lit(2 * 100 * 10**scale) + whole, whole * F.lit(2))
    scaled = units.cast("decimal(38,0)") / F.lit(10**scale).cast("decimal(38,0)")
    return (
        F.when(whole > 0, scaled)
        .otherwise(F.lit(0))
        .cast(f"decimal({precision},{scale})")
    )


def mean_half_up(total: Column, count: Column, scale: int = 1) -> Column:
    """Exact decimal mean ``total / count`` rounded half-up, as double; NULL when count is 0.

    ``total`` is the decimal sum of the values, so the only rounding before the final one is at
    the sixteenth decimal of the quotient.
    """
    q = total / count.cast("decimal(20,0)")
    return F.when(count > 0, F.round(q, scale).cast("double"))


def exact_mean(total: Column, count: Column) -> Column:
    """The unrounded mean as a comparable value, for ranking means without any rounding.

    Digits come from whole-number division in three steps, each dividing the remainder of the one before:
    millionths, then 18 more digits twice. Means over up to 10^18 rows so only compare equal if they are.
    """
    n = count.cast("decimal(18,0)")
    left, parts = (total * 1_000_000).cast("decimal(38,0)"), []
    for name in ("a", "b", "c"):
        parts.append(F.call_function("div", left, n).alias(name))
        left = ((left % n) * F.lit(10**18)).cast("decimal(38,0)")
    return F.when(count > 0, F.struct(*parts))

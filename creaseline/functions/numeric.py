"""Rounding that agrees with rounding the exact binary value of a double.

Spark's ``round`` rounds the decimal text half-up and ``bround`` rounds the
already-scaled product, so both disagree with "round the exact value of x to
n decimals, ties to even" on values such as 1/48*6 = 0.125. ``round_exact``
recovers the rounding error of the scaling multiplication with Dekker's
split (1971) and uses its sign to settle products that land on .5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def round_exact(x: Column | str, n: int) -> Column:
    """Round the exact value of double ``x`` to ``n`` decimals, ties to even.

    ``x`` appears many times in the expression, so callers should feed it a
    column computed in an earlier ``select`` rather than a nested formula.
    """
    x = F.col(x) if isinstance(x, str) else x
    scale = float(10 ** n)
    p = x * F.lit(scale)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    err = (hi * F.lit(scale) - p) + (x - hi) * F.lit(scale)
    apparent_tie = ((p - F.floor(p)) == F.lit(0.5)) & (err != F.lit(0.0))
    return (
        F.when(apparent_tie, (p + F.signum(err) * F.lit(0.5)) / F.lit(scale))
        .otherwise(F.rint(p) / F.lit(scale))
    )


def overs_notation(balls: Column | str) -> Column:
    """Balls as cricket overs notation: 20 balls is 3.2 (3 overs and 2 balls)."""
    b = F.col(balls) if isinstance(balls, str) else balls
    return F.floor(b / F.lit(6)).cast("double") + (b % F.lit(6)).cast("double") / F.lit(10.0)

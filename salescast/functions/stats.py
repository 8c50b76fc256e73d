"""Exact moving statistics over decimal money columns.

Sums of squares are taken on the value scaled to an integer of 1/10000
units, in DECIMAL(38,0), so the variance numerator ``n*S2 - S1^2`` is exact
and the only rounding happens in the final division and square root. This
keeps results independent of the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

SCALE = 10000


def _over(c: Column, frame: WindowSpec | None) -> Column:
    return c.over(frame) if frame is not None else c


def scaled_integer(y: Column | str) -> Column:
    y = F.col(y) if isinstance(y, str) else y
    return (y * F.lit(SCALE)).cast("decimal(38,0)")


def exact_std(y: Column | str, frame: WindowSpec | None = None, sample: bool = True,
              size: int | None = None) -> Column:
    """Standard deviation of a DECIMAL column with 4 or fewer decimals.

    With ``frame`` it is a window expression, otherwise an aggregate. The
    sample form (divisor n-1) is NULL below two values; ``size`` demands
    exactly that many values in the frame.
    """
    yi = scaled_integer(y)
    n = _over(F.count(yi), frame)
    s1 = _over(F.sum(yi), frame)
    s2 = _over(F.sum(yi * yi), frame)
    num = (n.cast("decimal(20,0)") * s2 - s1 * s1).cast("double")
    denom = (n * (n - 1)) if sample else (n * n)
    std = F.sqrt(num / denom.cast("double")) / F.lit(float(SCALE))
    ok = (n >= 2) if sample else (n >= 1)
    if size is not None:
        ok = ok & (n == size)
    return F.when(ok, std)


def exact_mean(y: Column | str, frame: WindowSpec | None = None, size: int | None = None) -> Column:
    """Mean as the exact decimal sum cast to DOUBLE, divided by the count."""
    y = F.col(y) if isinstance(y, str) else y
    n = _over(F.count(y), frame)
    mean = _over(F.sum(y), frame).cast("double") / n.cast("double")
    if size is not None:
        return F.when(n == size, mean)
    return F.when(n > 0, mean)

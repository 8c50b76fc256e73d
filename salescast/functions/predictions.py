"""Expressions on model outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip_non_negative(p: Column | str) -> Column:
    """0.0 where the prediction is negative, else unchanged.

    NULL stays NULL and NaN stays NaN (Spark orders NaN above every number,
    so ``NaN < 0`` is false); ``greatest`` would turn NULL into 0.
    """
    p = F.col(p) if isinstance(p, str) else p
    return F.when(p < 0, F.lit(0.0)).otherwise(p)

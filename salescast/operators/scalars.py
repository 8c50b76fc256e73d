"""Attach one-row results (grand totals, winners, KPI parts) to other rows.

A one-row table becomes a single scalar subquery holding a struct of its
columns: the optimizer runs it once, reuses it for every field, and no
join or Cartesian product enters the plan. An empty table gives NULLs; a
table with more than one row fails the query instead of multiplying rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def with_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """``df`` with every column of the one-row table ``row`` added."""
    packed = row.select(F.struct(*row.columns).alias("_row")).scalar()
    return df.withColumns({c: packed[c] for c in row.columns})


def one_row(spark: SparkSession, *rows: DataFrame) -> DataFrame:
    """One row holding the columns of every one-row table in ``rows``."""
    out = spark.range(1).select()
    for r in rows:
        out = with_row(out, r)
    return out

"""Cleaning of raw order lines into typed, distinct, complete lines.

The raw export carries dates and numbers as text, repeats lines (exact
copies and re-sent copies that differ only in arrival time or in the date
layout) and has junk in every typed column. Cleaning parses, drops lines
without an order date or any of the four numbers, and keeps one of each set
of equal parsed lines.

Only the final de-duplication shuffles the whole table. Most lines are
distinct, so lines are dealt out by their values before equal ones are
collapsed: a task then holds the distinct lines of one shuffle partition,
not those of a whole file split. Copies of one line meet in one task, which
keeps a single row of them. The more lines there are, the more partitions
they go to, so that the memory of a task does not grow with the table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.config import CLEAN_COLUMNS, DATE_COLUMNS, NUMBER_COLUMNS
from salescast.functions.parsing import parse_date, parse_date_strict, parse_number

#: Lines that a task collapses at a time, on average; it holds the distinct ones in memory.
TASK_LINES = 250_000


def _date(name: str, strict: bool):
    return parse_date_strict(name, name) if strict else parse_date(name)


def parse_dates(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``row_id, order_date, ship_date`` as DATE for every input row.

    Coerce mode (default) turns a bad value into NULL; strict mode fails on a
    value that is neither a date nor a missing-value token.
    """
    return lines.select("row_id", *[_date(c, strict).alias(c) for c in DATE_COLUMNS])


def coerce_numeric(lines: DataFrame) -> DataFrame:
    """``row_id`` and the four numbers as exact decimals; junk becomes NULL."""
    return lines.select("row_id", *[parse_number(c).alias(c) for c in NUMBER_COLUMNS])


def typed_lines(lines: DataFrame, strict: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """All clean columns with dates and numbers parsed, nothing dropped.

    Arrival time (``ingested_at``) and any other extra column are left out
    unless ``keep`` names them.
    """
    cols = [F.col(c) for c in keep]
    for c in CLEAN_COLUMNS:
        if c in DATE_COLUMNS:
            cols.append(_date(c, strict).alias(c))
        elif c in NUMBER_COLUMNS:
            cols.append(parse_number(c).alias(c))
        else:
            cols.append(F.col(c))
    return lines.select(*cols)


def drop_missing(lines: DataFrame, strict: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Typed lines that have an order date and all four numbers.

    A missing ship date keeps the line. Repeated lines stay repeated.
    """
    typed = typed_lines(lines, strict, keep)
    return typed.where(F.col("order_date").isNotNull()).na.drop(subset=list(NUMBER_COLUMNS))


def _dealt_out(lines: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``lines`` shuffled by ``keys``, with at most about TASK_LINES of ``rows`` lines in a partition.

    More lines than that go to a fixed number of partitions: Spark would join others up to a size in bytes that the
    session sets, and a task would hold all of their lines.
    """
    parts = math.ceil(rows / TASK_LINES)
    return lines.repartition(parts, *keys) if parts > 1 else lines.repartition(*keys)


def _line_hashes() -> list[Column]:
    """Two 64-bit hashes of all values of a clean line. The hash function skips NULLs, so their places are hashed too."""
    values = [*CLEAN_COLUMNS, *[F.col(c).isNull() for c in CLEAN_COLUMNS]]
    return [F.xxhash64(F.lit(seed), *values).alias(f"_hash_{seed}") for seed in (1, 2)]


def clean_sales(lines: DataFrame, strict: bool = False, columns: Sequence[str] = ()) -> DataFrame:
    """One row per distinct complete line, compared after parsing.

    ``12.5`` equals ``12.50`` and ``1/3/2017`` equals ``2017-01-03``; other
    text compares exactly, so case and spaces are kept. The lines are
    counted first, which Parquet tables answer from their metadata.

    With ``columns``, the rows have only these. Lines are still told apart by
    all their values, but 128 bits of hashes stand for those in the shuffle.
    """
    kept = drop_missing(lines, strict)
    if columns:
        kept = kept.select(*columns, *_line_hashes())
    distinct = _dealt_out(kept, kept.columns, lines.count()).distinct()
    return distinct.select(*columns) if columns else distinct


def dedupe_rows(lines: DataFrame, arrival: str = "ingested_at") -> DataFrame:
    """One row per set of raw lines equal in every column but ``arrival``.

    Values are not parsed, so two layouts of one date stay two rows. The
    earliest arrival of each set is kept as ``first_ingested_at``.
    """
    keys = [c for c in lines.columns if c != arrival]
    return _dealt_out(lines, keys, lines.count()).groupBy(*keys).agg(F.min(arrival).alias("first_" + arrival)).select(
        *keys, "first_" + arrival
    )


def table_shape(clean: DataFrame) -> DataFrame:
    """One row: the number of rows and of columns of ``clean``."""
    return clean.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(clean.columns)).cast("int").alias("columns")
    )


def preview_rows(clean: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` lines with the earliest order date, numbered 1..n.

    Ties go to the smaller ``row_id``, then to the other columns in order
    (NULLs first, text by code point). Spark plans this as a top-k, so no
    full sort of the table happens.
    """
    order = ["order_date", "row_id"] + [c for c in clean.columns if c not in ("order_date", "row_id")]
    sort_cols = [F.col(c).asc_nulls_first() for c in order]
    head = clean.orderBy(*sort_cols).limit(n)
    return head.withColumn(
        "position", F.row_number().over(Window.orderBy(*sort_cols)).cast("int")
    )

"""Order lines that cleaning rejects, and category and region labels that need repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.config import NUMBER_COLUMNS
from salescast.functions.parsing import is_missing_token, parse_date, parse_number

#: The columns without which a line is rejected, and how each is read.
REQUIRED = {"order_date": parse_date} | dict.fromkeys(NUMBER_COLUMNS, parse_number)
#: So many spellings of labels are sent to every task.
MOST_LABELS = 100_000


def with_faults(lines: DataFrame) -> DataFrame:
    """Raw lines with ``faults``: column, text and kind of fault of every required value that cannot be read.

    The array is empty for exactly those lines that :func:`salescast.operators.cleaning.drop_missing` keeps.
    """
    faults = [
        F.when(read(c).isNull(), F.struct(
            F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
            F.when(is_missing_token(c), "missing").otherwise("unreadable").alias("fault"),
        )) for c, read in REQUIRED.items()
    ]
    return lines.withColumn("faults", F.array_compact(F.array(*faults)))


def rejected_values(marked: DataFrame) -> DataFrame:
    """One row for every value at fault; ``marked`` comes from :func:`with_faults`."""
    return marked.select("row_id", "order_id", "ingested_at", F.inline("faults"))


def _label(col: str) -> Column:
    """The trimmed label, null if it stands for no value."""
    return F.when(~is_missing_token(col), F.trim(col))


def _most_frequent(rows: DataFrame, key: str, label: str, out: str) -> DataFrame:
    """The label that most rows of a key have; ties go to the first by code points.

    Rows are counted by key and label before keys meet, so a hot key brings few rows to its task.
    """
    counts = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key, label).agg(F.count("*").alias("_n"))
    return counts.groupBy(F.col(key).alias(f"_{out}_of")).agg(F.min_by(label, F.struct(-F.col("_n"), label)).alias(out))


def _with_spelling(lines: DataFrame, spellings: DataFrame) -> DataFrame:
    """``lines`` with the spelling of their ``_key``.

    Nearly all lines share a handful of labels, so they stay where they are and the spellings come to them. Only a table
    with more labels than MOST_LABELS is joined by shuffling both sides.
    """
    spellings = spellings.checkpoint()
    few = spellings.count() <= MOST_LABELS
    return lines.join(F.broadcast(spellings) if few else spellings, F.col("_key") == F.col("__spelling_of"), "left")


def repaired_labels(clean: DataFrame, sources: dict[str, str] | None = None) -> DataFrame:
    """Clean lines with one spelling for each category and region, and missing ones filled in.

    Labels that differ only in case or outer spaces take their most frequent trimmed spelling. A missing label takes the
    one that most lines with the same value in its column of ``sources`` have (by default a category that of its product,
    a region that of its order), or stays null. No line is dropped or merged. ``clean`` is read several times.
    """
    sources = sources or {"category": "product_id", "region": "order_id"}
    out = clean
    for col, source in sources.items():
        lines = out.withColumn("_label", _label(col)).withColumn("_key", F.lower("_label"))
        spelled = _with_spelling(lines, _most_frequent(lines, "_key", "_label", "_spelling"))
        spelled = spelled.withColumn(col, F.col("_spelling")).select(*clean.columns)
        # Only lines without a label meet the labels of their product or order.
        missing = spelled.where(F.col(col).isNull()).join(
            _most_frequent(spelled, source, col, "_found"), F.col(source) == F.col("__found_of"), "left")
        out = spelled.where(F.col(col).isNotNull()).unionByName(missing.withColumn(col, F.col("_found")).select(*clean.columns))
    return out

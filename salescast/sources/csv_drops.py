"""Delivered CSV files stored as rows of bytes (``csv_drops``).

Each row holds one whole file. Its text is cut into records and these into
fields with regular expressions inside the JVM, so no Python runs: quoted
commas, doubled quotes, quoted line breaks and CRLF endings are kept apart
from real separators. Columns are found by their trimmed, snake-case header
names, in any order; every value stays text for the cleaning rules that
follow, and missing-value texts become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.config import CLEAN_COLUMNS
from salescast.sources.csv_files import MISSING_TEXTS

# A quoted field ends at the first quote mark that is not doubled, or with the
# file. Quote marks inside an unquoted field are plain text.
_QUOTED = r'"(?:[^"]++|"")*+(?:"|\z)'
_RECORD = rf'(?:{_QUOTED}[^,\r\n]*+|[^",\r\n][^,\r\n]*+|,)++'
_FIELD = rf",({_QUOTED}[^,]*+|[^,]*+)"
_QUOTED_PARTS = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'


def _decoded(content: Column, encoding: Column) -> Column:
    name = F.upper(F.coalesce(encoding, F.lit("latin-1")))
    return F.call_function("decode", content, F.when(name.isin("LATIN-1", "LATIN1"), "ISO-8859-1").otherwise(name))


def _fields(record: Column) -> Column:
    """The field texts of one record, without their quotes."""
    def plain(field: Column) -> Column:
        inner = F.replace(F.regexp_extract(field, _QUOTED_PARTS, 1), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, _QUOTED_PARTS, 2))).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1)), plain)


def _column_names(header: Column) -> Column:
    """Snake-case names of the header fields; fails when two are equal."""
    names = F.transform(header, lambda h: F.regexp_replace(F.regexp_replace(F.lower(h), "[^0-9a-z]+", "_"), "^_|_$", ""))
    collide = F.size(F.array_distinct(names)) < F.size(names)
    message = F.concat(F.lit("column names collide after trimming: "), F.array_join(names, ", "))
    return F.when(collide, F.raise_error(message).cast("array<string>")).otherwise(names)


def drop_records(drops: DataFrame) -> DataFrame:
    """One row per CSV record of every delivered file, all values text.

    ``line_no`` counts the records of a file from 1; blank lines are no
    records. Columns that a file lacks, and fields that a record lacks, are NULL.
    """
    records = F.regexp_extract_all(_decoded(F.col("content"), F.col("encoding")), F.lit(_RECORD), F.lit(0))
    files = drops.select("drop_id", F.transform(records, _fields).alias("records"))
    files = files.select("drop_id", "records", _column_names(F.get("records", F.lit(0))).alias("names"))
    places = [F.nullif(F.array_position("names", F.lit(c)).cast("int"), F.lit(0)).alias(f"at_{c}") for c in CLEAN_COLUMNS]
    # The outer form keeps the optimizer from adding a filter that would cut every file twice.
    placed = files.select("drop_id", "records", *places)
    lines = placed.select(*placed.drop("records").columns, F.posexplode_outer("records").alias("line_no", "fields")).where("line_no > 0")
    values = {c: F.try_element_at("fields", F.col(f"at_{c}")) for c in CLEAN_COLUMNS}
    return lines.select("drop_id", "line_no", *[F.when(~v.isin(*MISSING_TEXTS), v).alias(c) for c, v in values.items()])


def typed_row_id(records: DataFrame) -> DataFrame:
    """Parse ``row_id`` as a whole number; records without one are dropped."""
    text = F.trim("row_id")
    rid = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    return records.withColumn("row_id", rid).where(F.col("row_id").isNotNull())

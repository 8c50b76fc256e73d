"""CSV files: the order export reader and the forecast writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LATIN_1 = "ISO-8859-1"
#: Field texts that stand for a missing value in delivered exports.
MISSING_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
    "NaN", "None", "n/a", "nan", "null",
)
_AS_WRITTEN = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Given as the text of NULL when reading, so that no written text is taken for it; empty fields are NULL anyway.
_NO_TEXT = "\u0001"


def csv_scan(spark: SparkSession, path: str, encoding: str = LATIN_1, multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header row, every column as text; missing-value texts become NULL.

    Fields may hold commas, doubled quotes and line breaks inside quotes.
    Quoted line breaks need ``multi_line``, which reads each file in one
    task; exports without them can pass ``multi_line=False`` so that large
    files split across tasks.
    """
    raw = (
        spark.read.option("header", True).option("encoding", encoding).option("quote", '"')
        .option("escape", '"').option("multiLine", multi_line).option("inferSchema", False)
        .option("mode", "PERMISSIVE").csv(path)
    )
    texts = [F.col(f"`{c.replace('`', '``')}`") for c in raw.columns]
    return raw.select(*[F.when(~t.isin(*MISSING_TEXTS), t).alias(c) for t, c in zip(texts, raw.columns)])


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip outer whitespace from the column names; fail on a collision."""
    names = [c.strip() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after trimming: {names}")
    return df.toDF(*names)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace the folder's contents with CSV files that have a header row.

    :func:`read_csv` gives every text back unchanged, with outer spaces, quotes, line breaks and empty texts.

    Dates are written as yyyy-MM-dd, doubles in a form that reads back to the
    same value and NULL as an empty field. ``single_file`` gathers the rows
    into one file; use it only for tables of bounded size.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd")
     .option("nullValue", "").option("emptyValue", '""').options(**_AS_WRITTEN).csv(path))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder written by :func:`write_csv` with the given schema.

    Quoted line breaks keep a file in one task, so large tables are best written as several files.
    """
    return (spark.read.schema(schema).option("header", True).option("dateFormat", "yyyy-MM-dd").option("multiLine", True)
            .option("nullValue", _NO_TEXT).options(**_AS_WRITTEN).csv(path))

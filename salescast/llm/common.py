"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.session import ensure_shared_dir, ship_package

#: Keeps digits, letters and every byte above ASCII, lower-cases A-Z and turns the rest into spaces.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of digits, a-z and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split() if text else []


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, so a lost executor costs no recomputation."""
    ensure_shared_dir(df.sparkSession)
    return df.checkpoint()


def prepare_workers(df: DataFrame) -> None:
    """Make this package importable where the Python functions run."""
    ship_package(df.sparkSession)


def with_python(df: DataFrame, name: str, function: Callable, returns: str, column: str, kind: str = "string") -> DataFrame:
    """``df`` with the column ``name`` that an Arrow function computes from another column, given to it as ``kind``.

    That column is computed in a step of its own. Otherwise Spark may merge it into the call, and it cannot hand over
    expressions such as ``transform`` or ``filter``, from which a text may come.
    """
    call = F.arrow_udf(function, returns).asNondeterministic()
    ready = df.withColumn(column, F.when(F.monotonically_increasing_id() >= 0, F.col(f"`{column}`")))
    return ready.withColumn(name, call(F.col(f"`{column}`").cast(kind)))


def bucket_of(key: str, modulus: int) -> Column:
    """Remainder of the CRC-32 of a key written as text: the split into learning and held-out rows."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def sampled(df: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows of every label, chosen by a hash of the key; smaller labels keep all their rows.

    Meant for fitting a classifier: the number of rows that a fit sees stays bounded however large the table is.
    """
    shares = {r[0]: min(1.0, most / r[1]) for r in df.groupBy(label).count().collect() if r[0] is not None}
    if not shares:
        return df.limit(0)
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col(label)]
    return df.filter(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < share * 1_000_000)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

"""Strict parsing of exported text into dates and exact decimals.

Both parsers trim the text first. Anything that is not a well-formed value
becomes NULL (coerce mode); strict date parsing instead fails the job on a
value that is neither a date nor a missing-value token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescast.config import DATE_FORMATS, NUMBER_TYPE

# Optional sign, digits, an optional point with up to four decimals, and an
# optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{0,4})?([eE][+-]?[0-9]+)?$"

# Texts that mean "no value" in the export, compared case-insensitively
# after trimming (the empty string stands for blank cells).
MISSING_TOKENS = ("", "na", "n/a", "null", "nan")


def parse_number(col: Column | str, dtype: str = NUMBER_TYPE) -> Column:
    """Exact decimal from trimmed text; junk and missing tokens give NULL."""
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(dtype))


def parse_date(col: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """DATE from trimmed text in any of ``formats``; anything else gives NULL.

    Parsing is strict: an impossible day such as 2017-02-30 is NULL.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])


def is_missing_token(col: Column | str) -> Column:
    """True where the text is NULL, blank or a missing-value token."""
    text = F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
    return text.isNull() | text.isin(*MISSING_TOKENS)


def parse_date_strict(col: Column | str, name: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Like :func:`parse_date`, but a non-missing unparseable value fails the
    job with an error that names the column and the value."""
    raw = F.col(col) if isinstance(col, str) else col
    parsed = parse_date(raw, formats)
    bad = parsed.isNull() & ~is_missing_token(raw)
    return F.when(
        bad,
        F.raise_error(F.concat(F.lit(f"unparseable {name}: '"), raw, F.lit("'"))).cast("date"),
    ).otherwise(parsed)

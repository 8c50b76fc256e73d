"""Calendar parts of a date as integer and cyclic features.

Weekdays count from Monday = 0, weeks are ISO 8601 weeks paired with the
calendar year, and months are encoded on the unit circle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def weekday(d: Column | str) -> Column:
    """Monday = 0 .. Sunday = 6 (Spark's ``dayofweek`` starts Sunday = 1)."""
    return F.weekday(_c(d))


def calendar_parts(d: Column | str = "date") -> dict[str, Column]:
    d = _c(d)
    return {
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "year": F.year(d),
        "dayofweek": weekday(d),
        "quarter": F.quarter(d),
        "dayofyear": F.dayofyear(d),
    }


def iso_week(d: Column | str = "date") -> Column:
    """ISO 8601 week number; 2016-01-01 is week 53, 2014-12-29 week 1."""
    return F.weekofyear(_c(d))


def weekend_flag(d: Column | str = "date") -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (weekday(d) >= 5).cast("int")


def month_cycle(month: Column | str) -> dict[str, Column]:
    """Sine and cosine of 2*pi*month/12."""
    angle = F.lit(2.0) * F.pi() * _c(month) / F.lit(12)
    return {"month_sin": F.sin(angle), "month_cos": F.cos(angle)}


def year_month(d: Column | str = "date") -> Column:
    """'yyyy-MM' label with a zero-padded month."""
    return F.date_format(_c(d), "yyyy-MM")


def holiday_season_flag(ym: Column | str = "year_month") -> Column:
    """True when the month part of a 'yyyy-MM' label is 11 or 12."""
    return F.split(_c(ym), "-").getItem(1).cast("int").isin(11, 12)


def day_name(d: Column | str = "date") -> Column:
    """Full English weekday name, 'Monday' .. 'Sunday'."""
    return F.date_format(_c(d), "EEEE")


def day_name_of_weekday(dow: Column | str) -> Column:
    """Weekday name for a Monday = 0 weekday number."""
    monday = F.lit("2024-01-01").cast("date")
    return day_name(F.date_add(monday, _c(dow)))


def calendar_features(d: Column | str = "date") -> dict[str, Column]:
    """The ten calendar features in model order."""
    parts = calendar_parts(d)
    out = dict(parts)
    out["weekofyear"] = iso_week(d)
    out["is_weekend"] = weekend_flag(d)
    out.update(month_cycle(parts["month"]))
    return out

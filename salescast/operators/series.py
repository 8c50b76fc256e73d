"""Features of daily sales series: order, lags, rolling statistics, trend,
warm-up, recent history and volatility.

A series is ``(*keys, date, total_sales)`` with one row per observed day.
Positions count observed days, so a gap in the calendar is skipped, never
filled: every frame below counts rows. All window expressions share one
``partitionBy(keys).orderBy(date)`` spec, which Spark evaluates in a single
Window operator after one exchange on the keys. A series holds at most one
row per calendar day, so even an unkeyed series is small however many order
lines were summed into it.

``mode="inclusive"`` (the default) builds the standard features, whose rolling frames
include the row's own sales (target leakage). ``mode="causal"`` ends every
rolling frame the day before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.config import (
    FEATURE_COLUMNS, LAGS, MEAN_WINDOWS, MOVING_AVERAGE_ROWS, RECENT_DAYS, STD_WINDOW, WARMUP,
)
from salescast.functions.calendar import calendar_features
from salescast.functions.stats import exact_mean, exact_std

MODES = ("inclusive", "causal")


def ordered(keys: Sequence[str] = ()):
    return Window.partitionBy(*keys).orderBy("date")


def whole(keys: Sequence[str] = ()):
    return Window.partitionBy(*keys)


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def position(keys: Sequence[str] = ()) -> Column:
    """1-based position of the observed day within its series."""
    return F.row_number().over(ordered(keys)).cast("bigint")


def lag_column(k: int, keys: Sequence[str] = (), y: str = "total_sales") -> Column:
    return F.lag(y, k).over(ordered(keys)).cast("double")


def _frame(n: int, keys: Sequence[str], mode: str):
    w = ordered(keys)
    return w.rowsBetween(-n, -1) if mode == "causal" else w.rowsBetween(1 - n, 0)


def rolling_mean_column(n: int, keys: Sequence[str] = (), mode: str = "inclusive",
                        y: str = "total_sales") -> Column:
    """Mean of n rows, NULL until the frame is full."""
    return exact_mean(y, _frame(n, keys, mode), size=n)


def rolling_std_column(n: int, keys: Sequence[str] = (), mode: str = "inclusive",
                       y: str = "total_sales") -> Column:
    """Sample deviation (divisor n-1) of n rows, NULL until the frame is full."""
    return exact_std(y, _frame(n, keys, mode), sample=True, size=n)


def chronological_order(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Number the observed days of each series 1..N in date order."""
    return daily.select(*keys, "date", "total_sales", position(keys).alias("position"))


def lag_features(daily: DataFrame, keys: Sequence[str] = (), lags: Sequence[int] = LAGS) -> DataFrame:
    return daily.select(*keys, "date", *[lag_column(k, keys).alias(f"lag_{k}") for k in lags])


def rolling_means(daily: DataFrame, keys: Sequence[str] = (), windows: Sequence[int] = MEAN_WINDOWS,
                  mode: str = "inclusive") -> DataFrame:
    _check_mode(mode)
    return daily.select(*keys, "date", *[
        rolling_mean_column(n, keys, mode).alias(f"rolling_mean_{n}") for n in windows
    ])


def rolling_std(daily: DataFrame, keys: Sequence[str] = (), n: int = STD_WINDOW,
                mode: str = "inclusive") -> DataFrame:
    _check_mode(mode)
    return daily.select(*keys, "date", rolling_std_column(n, keys, mode).alias(f"rolling_std_{n}"))


def trend_index(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Zero-based position over the whole series, before any warm-up drop."""
    return daily.select(*keys, "date", (position(keys) - 1).alias("trend"))


def feature_columns(keys: Sequence[str] = (), mode: str = "inclusive") -> dict[str, Column]:
    """The 17 feature expressions, in model order."""
    _check_mode(mode)
    cols = dict(calendar_features("date"))
    for k in LAGS:
        cols[f"lag_{k}"] = lag_column(k, keys)
    for n in MEAN_WINDOWS:
        cols[f"rolling_mean_{n}"] = rolling_mean_column(n, keys, mode)
    cols[f"rolling_std_{STD_WINDOW}"] = rolling_std_column(STD_WINDOW, keys, mode)
    cols["trend"] = position(keys) - 1
    return {name: cols[name] for name in FEATURE_COLUMNS}


def all_feature_rows(daily: DataFrame, keys: Sequence[str] = (), mode: str = "inclusive") -> DataFrame:
    """Every observed day with its features, warm-up rows included."""
    cols = feature_columns(keys, mode)
    return daily.select(*keys, "date", "total_sales", *[c.alias(n) for n, c in cols.items()])


def feature_matrix(daily: DataFrame, keys: Sequence[str] = (), mode: str = "inclusive") -> DataFrame:
    """The 17 features per observed day after the warm-up.

    A day keeps its row only when all lag and rolling features exist, i.e.
    from position 31 on; a series of 30 days or fewer gives no rows.
    """
    return drop_warmup(all_feature_rows(daily, keys, mode))


def drop_warmup(features: DataFrame) -> DataFrame:
    """Drop rows with an incomplete lag or rolling feature."""
    incomplete = [c for c in FEATURE_COLUMNS if c.startswith(("lag_", "rolling_"))]
    return features.na.drop(subset=incomplete)


def feature_days(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The observed days that keep a feature row: ``*keys, date, total_sales``."""
    return daily.select(*keys, "date", "total_sales", position(keys).alias("_p")).where(
        F.col("_p") > WARMUP
    ).drop("_p")


def last_observed_date(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per series: first and last observed day and the number of days."""
    return daily.groupBy(*keys).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("observed_days"),
    )


def recent_history(series: DataFrame, keys: Sequence[str] = (), days: int = RECENT_DAYS) -> DataFrame:
    """Days on or after the series' last day minus ``days`` calendar days."""
    last = F.max("date").over(whole(keys))
    return series.withColumn("_last", last).where(
        F.col("date") >= F.date_sub(F.col("_last"), days)
    ).drop("_last")


def recent_volatility(recent: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per series: sample deviation of ``total_sales`` and the row count."""
    return recent.groupBy(*keys).agg(
        exact_std("total_sales").alias("recent_std"),
        F.count(F.lit(1)).alias("recent_days"),
    )


def moving_average(recent: DataFrame, keys: Sequence[str] = (), rows: int = MOVING_AVERAGE_ROWS) -> DataFrame:
    """Mean of each day and up to ``rows - 1`` earlier days of ``recent``."""
    frame = ordered(keys).rowsBetween(1 - rows, 0)
    return recent.select(*keys, "date", "total_sales", exact_mean("total_sales", frame).alias(f"ma_{rows}"))

"""Tables over published forecasts: horizon dates, summaries and bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.config import BAND_WIDTH, HORIZON
from salescast.operators.metrics import _present
from salescast.operators.scalars import with_row


def future_dates(origins: DataFrame, n_days: int = HORIZON, keys: Sequence[str] = (),
                 last_col: str = "last_date") -> DataFrame:
    """``(*keys, step, date)``: the ``n_days`` calendar days after each origin."""
    if n_days < 1:
        raise ValueError("the horizon must be at least one day")
    steps = F.sequence(F.lit(1), F.lit(n_days))
    return origins.select(*keys, F.col(last_col).alias("_last"), F.explode(steps).alias("step")).select(
        *keys, F.col("step").cast("int"), F.date_add("_last", F.col("step")).alias("date")
    )


def forecast_summary(points: DataFrame, keys: Sequence[str] = ("run_id", "series"),
                     value: str = "forecasted_sales") -> DataFrame:
    """Per forecast: days, total, mean per day, first and last date, last year.

    A NULL forecast counts as a day but adds nothing to the total.
    """
    return points.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(value).alias("total"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).select(
        *keys, "days", "total",
        (F.col("total") / F.col("days").cast("double")).alias("mean_per_day"),
        "first_date", "last_date", F.year("last_date").alias("last_year"),
    )


def actual_volatility(predictions: DataFrame, keys: Sequence[str] = ("run_id", "series")) -> DataFrame:
    """Per key: sample deviation of one actual per test date (the mean of that
    date's present actuals), NULL below two dates."""
    per_day = predictions.where(_present(F.col("actual"))).groupBy(*keys, "date").agg(
        F.avg("actual").alias("actual")
    )
    return per_day.groupBy(*keys).agg(F.stddev_samp("actual").alias("sd"))


def with_band(points: DataFrame, sd: DataFrame, keys: Sequence[str] = (), sd_col: str = "sd",
              value: str = "forecasted_sales", width: float = BAND_WIDTH) -> DataFrame:
    """Add ``band_lower``/``band_upper`` = value -/+ width * sd.

    The band has constant width and its lower edge is not clipped; it uses
    the spread of sales, not of errors, and claims no coverage.
    """
    joined = points.join(sd, list(keys), "left") if keys else with_row(points, sd)
    v, s = F.col(value), F.col(sd_col)
    return joined.withColumn("band_lower", v - F.lit(width) * s).withColumn(
        "band_upper", v + F.lit(width) * s
    )


def forecast_band(points: DataFrame, predictions: DataFrame,
                  keys: Sequence[str] = ("run_id", "series")) -> DataFrame:
    sd = actual_volatility(predictions, keys)
    return with_band(points, sd, keys).select(
        *keys, "date", "forecasted_sales", "band_lower", "band_upper"
    )

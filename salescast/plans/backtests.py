"""Forecasts made as of past days and compared with the sales that followed, and the band that their errors give."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.config import HORIZON, MIN_FORECAST_DAYS
from salescast.ml.evaluate import REPORT, evaluate
from salescast.ml.fit import stable
from salescast.ml.series_linear import linear_models
from salescast.operators import series as sr
from salescast.operators.metrics import metric_columns
from salescast.operators.scalars import with_row
from salescast.plans import sales
from salescast.plans.forecasting import forecast_with, registry
from salescast.plans.publish import table_location

#: The report's forecast is repeated as of so many past days, a horizon apart.
BACKTESTS = 4
#: The band rests on forecasts as of so many past weeks.
BAND_WEEKS = 104
BAND_TAIL = 25  # thousandths on either side


def past_origins(daily: DataFrame, first: int, step: int, count: int) -> list[tuple[dt.date, int]]:
    """The last observed days on or before so many days before the series' end, with the days observed up to each.

    Equal origins count once. The driver reads ``count`` rows at most.
    """
    wanted = F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda k: F.date_sub(F.col("_last"), F.lit(first) + k * step))
    days = with_row(daily.select("date"), daily.select(F.max("date").alias("_last")))
    reached = days.select("date", F.explode(F.filter(wanted, lambda d: d >= F.col("date"))).alias("wanted"))
    rows = reached.groupBy("wanted").agg(F.max("date").alias("origin"), F.count("*").alias("days"))
    return sorted({(r.origin, r.days) for r in rows.collect()})


@dataclass
class Backtest:
    forecast: DataFrame   # origin, model, date, actual, forecasted_sales, picked
    scores: DataFrame     # origin, model, mae, rmse, mape, r2 of the forecast days
    skipped: DataFrame    # origins with too short a history


def rolling_backtest(spark: SparkSession, folder: str, out: str | None = None) -> Backtest:
    """Repeat the report's evaluation and forecast as of past days, with every candidate.

    A past day knows the feature rows up to itself; they depend on earlier days only. One row for each origin, model and
    observed day of the 90 after it; ``picked`` marks the model that the report would have chosen.
    """
    out = out or table_location(spark, "backtest", folder)
    st = sales.Stages(spark, folder)
    features, models = stable(st.features()), registry(spark, folder)
    origins = past_origins(st.daily, HORIZON, HORIZON, BACKTESTS)

    def forecasts(origin: dt.date) -> DataFrame:
        known = features.where(F.col("date") <= F.lit(origin))
        ev = evaluate(known, models, REPORT)
        best = ev.winners.first()["model"]
        parts = [forecast_with(f, known).withColumn("picked", F.lit(f.name == best)) for f in ev.fitted]
        return stable(reduce(DataFrame.unionByName, parts).select(
            F.lit(origin).alias("origin"), "model", "date", "forecasted_sales", "picked"))

    long_enough = [origin for origin, days in origins if days >= MIN_FORECAST_DAYS]
    with ThreadPoolExecutor(max_workers=BACKTESTS) as pool:
        parts = list(pool.map(forecasts, long_enough))
    empty = spark.createDataFrame([], "origin date, model string, date date, forecasted_sales double, picked boolean")
    made = reduce(DataFrame.unionByName, parts, empty).join(st.daily, "date").select(
        "origin", "model", "date", F.col("total_sales").alias("actual"), "forecasted_sales", "picked")
    made.write.mode("overwrite").parquet(out + "/forecast")
    made = spark.read.parquet(out + "/forecast")
    score = metric_columns("sales", "forecasted_sales")
    made.withColumn("sales", F.col("actual").cast("double")).groupBy("origin", "model").agg(
        *[score[m].alias(m) for m in ("mae", "rmse", "mape", "r2")]).write.mode("overwrite").parquet(out + "/scores")
    short = [(origin, days) for origin, days in origins if days < MIN_FORECAST_DAYS]
    spark.createDataFrame(short, "origin date, observed_days bigint").write.mode("overwrite").parquet(out + "/skipped")
    return Backtest(made, spark.read.parquet(out + "/scores"), spark.read.parquet(out + "/skipped"))


def rolling_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_backtest(spark, folder).forecast


def _quantile(ordered: Column, thousandths: int) -> Column:
    """The smallest value that at least so large a share of the sorted ones does not exceed; null if there is none."""
    place = F.floor((F.size(ordered) * thousandths + 999) / 1000).cast("int")
    return F.try_element_at(ordered, F.greatest(place, F.lit(1)))


def _edges(errors: Column) -> tuple[Column, Column]:
    ordered = F.array_sort(errors)
    return _quantile(ordered, BAND_TAIL), _quantile(ordered, 1000 - BAND_TAIL)


@dataclass
class Band:
    forecast: DataFrame   # date, days_ahead, forecasted_sales, errors, band_lower, band_upper
    coverage: DataFrame   # days_ahead, days, coverage


def measured_band(spark: SparkSession, folder: str, out: str | None = None) -> Band:
    """The 90-day forecast with a 95% band from the errors that the same model made at each distance in the past.

    The forecast is repeated as of the last two years' weeks, each a series of its own with its own fit. ``coverage`` is
    the share of past days inside the band that was known at their origin.
    """
    out = out or table_location(spark, "measured_band", folder)
    daily = sales.Stages(spark, folder).daily
    features = sr.feature_matrix(daily, mode="causal")
    past = [origin for origin, days in past_origins(daily, HORIZON, 7, BAND_WEEKS) if days >= MIN_FORECAST_DAYS]
    now = past_origins(daily, 0, 1, 1)
    if not now or now[0][1] < MIN_FORECAST_DAYS:
        raise ValueError(f"a forecast needs {MIN_FORECAST_DAYS} observed days")
    origins = F.array(*[F.lit(o) for o in [*past, now[0][0]]])
    known = features.select(F.explode(F.filter(origins, lambda o: o >= F.col("date"))).alias("origin"), "*")
    made = stable(linear_models(known, ["origin"]).forecasts)

    errors = made.where(F.col("origin") < F.lit(now[0][0])).join(daily, "date").select(
        F.col("step").alias("days_ahead"), "origin", "date", (F.col("total_sales").cast("double") - F.col("forecasted_sales")).alias("error"))
    by_distance = stable(errors.groupBy("days_ahead").agg(F.collect_list(F.struct("origin", "date", "error")).alias("past")))
    lower, upper = _edges(F.col("past.error"))
    forecast = made.where(F.col("origin") == F.lit(now[0][0])).withColumnRenamed("step", "days_ahead").join(by_distance, "days_ahead", "left").select(
        "date", "days_ahead", "forecasted_sales", F.coalesce(F.size("past"), F.lit(0)).cast("bigint").alias("errors"),
        (F.col("forecasted_sales") + lower).alias("band_lower"), (F.col("forecasted_sales") + upper).alias("band_upper"))
    forecast.write.mode("overwrite").parquet(out + "/forecast")

    then = F.transform(F.filter("past", lambda e: e["date"] <= F.col("one.origin")), lambda e: e["error"])
    lower, upper = _edges(F.col("known"))
    tried = by_distance.select("days_ahead", "past", F.explode("past").alias("one")).select("days_ahead", "one.error", then.alias("known"))
    tried.where(F.size("known") > 0).groupBy("days_ahead").agg(
        F.count("*").alias("days"), F.avg(F.col("error").between(lower, upper).cast("double")).alias("coverage"),
    ).write.mode("overwrite").parquet(out + "/coverage")
    return Band(spark.read.parquet(out + "/forecast"), spark.read.parquet(out + "/coverage"))


def measured_band_job(spark: SparkSession, folder: str) -> DataFrame:
    return measured_band(spark, folder).forecast


@dataclass
class SeriesLinearRun:
    forecast: DataFrame   # category, region, date, forecasted_sales
    scores: DataFrame     # category, region, mae, rmse, mape, r2 on the test rows
    skipped: DataFrame    # series with too short a history


def series_linear(spark: SparkSession, folder: str, out: str | None = None) -> SeriesLinearRun:
    """Forecast every category and region series with a linear model of its own."""
    out = out or table_location(spark, "series_linear", folder)
    daily, keys = sales.Stages(spark, folder).series_daily, list(sales.SERIES_KEYS)
    lengths = stable(sr.last_observed_date(daily, keys))
    enough = lengths.where(F.col("observed_days") >= MIN_FORECAST_DAYS).select(*keys)
    models = linear_models(sr.feature_matrix(daily, keys, mode="causal").join(enough, keys), keys)
    models.forecasts.select(*keys, "date", "forecasted_sales").write.mode("overwrite").parquet(out + "/forecast")
    models.scores(keys).write.mode("overwrite").parquet(out + "/scores")
    lengths.where(F.col("observed_days") < MIN_FORECAST_DAYS).write.mode("overwrite").parquet(out + "/skipped")
    return SeriesLinearRun(*[spark.read.parquet(f"{out}/{t}") for t in ("forecast", "scores", "skipped")])


def series_linear_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return series_linear(spark, folder).forecast

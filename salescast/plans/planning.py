"""Forecasts put to use: with chosen features, from a stored model, and split over products for procurement."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.config import KNOWN_BEFORE, MIN_FORECAST_DAYS, RECENT_DAYS, TOTAL_TYPE
from salescast.ml.evaluate import REPORT, checked_features, evaluate, single_winner
from salescast.ml.fit import stable
from salescast.ml.store import load_model, save_model
from salescast.operators.scalars import with_row
from salescast.plans import sales
from salescast.plans.backtests import past_origins
from salescast.plans.forecasting import evaluation_of, forecast_with, registry
from salescast.plans.publish import table_location
from salescast.session import run_folder

#: The stored model is trained on sales up to so many days before the last.
MODEL_AGE = 30


@dataclass
class ChosenRun:
    forecast: DataFrame   # model, date, forecasted_sales, is_best
    metrics: DataFrame    # model, model_order, mae, rmse, mape, r2


def chosen_features(spark: SparkSession, folder: str, cols: Sequence[str] = KNOWN_BEFORE, out: str | None = None) -> ChosenRun:
    """Train, score and forecast with the listed features only, with every candidate.

    An empty list and unknown or repeated names are errors, raised before any data is read.
    """
    cols = checked_features(cols)
    out = out or table_location(spark, "chosen_features", f"{folder} {','.join(cols)}")
    st = sales.Stages(spark, folder)
    features = stable(st.features())
    ev = evaluate(features, registry(spark, folder), REPORT, cols=cols)
    best = single_winner(ev).name
    parts = [forecast_with(f, features).withColumn("is_best", F.lit(f.name == best)) for f in ev.fitted]
    forecast = reduce(DataFrame.unionByName, parts).select("model", "date", "forecasted_sales", "is_best")
    forecast.write.mode("overwrite").parquet(out + "/forecast")
    ev.leaderboard.select("model", "model_order", "mae", "rmse", "mape", "r2").write.mode("overwrite").parquet(out + "/metrics")
    return ChosenRun(spark.read.parquet(out + "/forecast"), spark.read.parquet(out + "/metrics"))


def chosen_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return chosen_features(spark, folder).forecast


def store_winner(spark: SparkSession, folder: str, path: str, age: int = MODEL_AGE) -> None:
    """Train the candidates on sales up to ``age`` days before the last and store the winner under ``path``."""
    st = sales.Stages(spark, folder)
    known = [(origin, days) for origin, days in past_origins(st.daily, age, 1, 1) if days >= MIN_FORECAST_DAYS]
    if not known:
        raise ValueError(f"a model needs {MIN_FORECAST_DAYS} observed days")
    origin = known[0][0]
    ev = evaluate(st.features().where(F.col("date") <= F.lit(origin)), registry(spark, folder), REPORT)
    save_model(spark, single_winner(ev), origin, path)


def forecast_with_stored(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Forecast the days after the last sales with the model stored under ``path``, without fitting anything."""
    stored = load_model(spark, path)
    made = forecast_with(stored.fitted, sales.Stages(spark, folder).features())
    return made.select("date", "forecasted_sales", "model", F.lit(stored.trained_until).alias("trained_until"))


def saved_model_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "stored_model")
    store_winner(spark, folder, path)
    return forecast_with_stored(spark, folder, path)


def procurement_plan(clean: DataFrame, daily: DataFrame, forecast: DataFrame) -> DataFrame:
    """Sales and units of every product over the last 180 days, and the share of the forecast that falls to it.

    The forecast is split in proportion to recent sales, so planned sales add up to it; units keep each product's ratio
    to its recent ones. Without positive recent sales in total there is nothing to split by, and plans are null.
    """
    last = daily.select(F.max("date")).scalar()
    recent = clean.where(F.col("order_date").between(F.date_sub(last, RECENT_DAYS), last))
    products = stable(recent.groupBy("product_id").agg(
        F.sum("sales").cast(TOTAL_TYPE).alias("recent_sales"), F.sum("quantity").cast(TOTAL_TYPE).alias("recent_units")))
    total = products.agg(F.sum("recent_sales").cast("double").alias("_recent"))
    planned = with_row(with_row(products, total), forecast.agg(F.sum("forecasted_sales").alias("_forecast")))
    ratio = F.when(F.col("_recent") > 0, F.col("_forecast") / F.col("_recent"))
    return planned.select("product_id", "recent_sales", "recent_units", (F.col("recent_sales").cast("double") * ratio).alias("planned_sales"),
                          (F.col("recent_units").cast("double") * ratio).alias("planned_units"))


def procurement_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """The report's forecast, planned out for procurement."""
    st = sales.Stages(spark, folder)
    forecast = stable(forecast_with(single_winner(evaluation_of(st, REPORT)), st.features()))
    return procurement_plan(st.clean, st.daily, forecast)

"""Jobs over stored model outputs: ``model_predictions``, ``forecast_points``
and the ``candidate_models`` registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.functions.predictions import clip_non_negative as clip
from salescast.operators import forecasts as fc
from salescast.operators import metrics as mt
from salescast.sources.tables import candidate_models, forecast_points, model_predictions


def metric_mae(spark: SparkSession, folder: str) -> DataFrame:
    return mt.metric_mae(model_predictions(spark, folder))


def metric_rmse(spark: SparkSession, folder: str) -> DataFrame:
    return mt.metric_rmse(model_predictions(spark, folder))


def metric_mape(spark: SparkSession, folder: str) -> DataFrame:
    return mt.metric_mape(model_predictions(spark, folder))


def metric_r2(spark: SparkSession, folder: str) -> DataFrame:
    return mt.metric_r2(model_predictions(spark, folder))


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return mt.model_leaderboard(model_predictions(spark, folder), candidate_models(spark, folder))


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    return mt.best_model(model_leaderboard(spark, folder))


def best_per_metric(spark: SparkSession, folder: str) -> DataFrame:
    return mt.best_per_metric(model_leaderboard(spark, folder))


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return mt.forecast_accuracy(metric_mape(spark, folder))


def clip_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return model_predictions(spark, folder).select("prediction_id", clip("prediction").alias("clipped"))


def forecast_summary(spark: SparkSession, folder: str) -> DataFrame:
    return fc.forecast_summary(forecast_points(spark, folder))


def forecast_band(spark: SparkSession, folder: str) -> DataFrame:
    return fc.forecast_band(forecast_points(spark, folder), model_predictions(spark, folder))

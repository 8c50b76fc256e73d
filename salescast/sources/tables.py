"""Parquet tables of a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines as exported: dates and numbers still text."""
    return read_table(spark, folder, "order_lines")


def model_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_predictions")


def forecast_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecast_points")


def candidate_models(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "candidate_models")


def csv_drops(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_drops")

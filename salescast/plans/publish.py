"""Jobs that publish tables: clean lines, forecast CSVs, evaluation
leaderboards and lines ingested from delivered CSV files.

Published tables live in the shared folder (``spark.checkpoint.dir``) unless
a location is given, under a name derived from the job and its input, and
each run replaces them as a whole.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import cleaning as cl
from salescast.operators import metrics as mt
from salescast.session import ensure_shared_dir
from salescast.sources import csv_drops as cd
from salescast.sources.csv_files import read_csv, write_csv
from salescast.sources.tables import candidate_models, csv_drops, forecast_points, model_predictions, order_lines

FORECAST_SCHEMA = "run_id BIGINT, series STRING, date DATE, forecasted_sales DOUBLE"


def table_location(spark: SparkSession, job: str, source: str) -> str:
    """The default published location of ``job`` run over ``source``."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{ensure_shared_dir(spark).rstrip('/')}/salescast/tables/{job}-{tag}"


@dataclass
class CleanRun:
    lines: DataFrame
    shape: DataFrame
    location: str


def publish_clean_lines(spark: SparkSession, folder: str, out: str | None = None) -> CleanRun:
    """Clean all raw order lines and replace the published clean table."""
    out = out or table_location(spark, "clean_lines", folder)
    cl.clean_sales(order_lines(spark, folder)).write.mode("overwrite").parquet(out + "/lines")
    lines = spark.read.parquet(out + "/lines")
    shape = cl.table_shape(lines)
    shape.write.mode("overwrite").parquet(out + "/shape")
    return CleanRun(lines, spark.read.parquet(out + "/shape"), out)


def clean_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_clean_lines(spark, folder).lines


def forecast_csv_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the published forecasts as one CSV folder with a header,
    replacing earlier output, and read the folder back."""
    out = out or table_location(spark, "forecast_csv", folder)
    points = forecast_points(spark, folder).select("run_id", "series", "date", "forecasted_sales")
    write_csv(points, out)
    return read_csv(spark, out, FORECAST_SCHEMA)


@dataclass
class EvaluationRun:
    leaderboard: DataFrame
    winners: DataFrame
    best_per_metric: DataFrame
    location: str


def publish_evaluation(spark: SparkSession, folder: str, out: str | None = None) -> EvaluationRun:
    """Score every stored evaluation run; publish leaderboard, winners and
    the long-form best-per-metric table."""
    out = out or table_location(spark, "evaluation", folder)
    board = mt.model_leaderboard(model_predictions(spark, folder), candidate_models(spark, folder))
    board.write.mode("overwrite").parquet(out + "/leaderboard")
    board = spark.read.parquet(out + "/leaderboard")
    mt.best_model(board).write.mode("overwrite").parquet(out + "/winners")
    mt.best_per_metric(board).write.mode("overwrite").parquet(out + "/best_per_metric")
    return EvaluationRun(
        board, spark.read.parquet(out + "/winners"), spark.read.parquet(out + "/best_per_metric"), out
    )


def run_evaluation_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_evaluation(spark, folder).winners


def clean_drop_records(records: DataFrame) -> DataFrame:
    """Clean parsed CSV records by the clean-lines rules; equal lines count once."""
    return cl.clean_sales(cd.typed_row_id(records))


def csv_drop_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse every delivered CSV file, clean its records and publish them."""
    out = out or table_location(spark, "csv_lines", folder)
    clean_drop_records(cd.drop_records(csv_drops(spark, folder))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)

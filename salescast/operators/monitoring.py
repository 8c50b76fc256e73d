"""Published forecasts against the sales that came in, and against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.config import TOTAL_TYPE
from salescast.operators.metrics import exact_sum, metric_columns

#: The series that forecasts total sales; the others forecast parts of them.
TOTAL = "ALL"


def _finite(col: str):
    """The value, null if it is NaN or infinite."""
    value = F.col(col)
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def series_actuals(cells: DataFrame) -> DataFrame:
    """``series, date, actual``: the daily sales of all lines, and of every ``category|region`` as written.

    Both grains come out of one pass over ``cells`` (``category, region, date, total_sales``). Sales without a category
    or region count for the total only.
    """
    part = F.concat("category", F.lit("|"), "region")
    names = F.explode(F.array_compact(F.array(F.lit(TOTAL), part)))
    return cells.select(names.alias("series"), "date", "total_sales").groupBy("series", "date").agg(
        F.sum("total_sales").cast(TOTAL_TYPE).alias("actual"))


def forecast_scores(points: DataFrame, actuals: DataFrame) -> DataFrame:
    """One row for each run and series: days, totals and errors of its forecast.

    A day is scored if it has sales and a finite forecast. A series without such days keeps its row, with null scores.
    """
    rows = points.withColumn("_forecast", _finite("forecasted_sales")).join(actuals, ["series", "date"], "left")
    rows = rows.withColumn("_actual", F.when(F.col("_forecast").isNotNull(), F.col("actual"))).withColumns({
        "_sales": F.col("_actual").cast("double"), "_forecast": F.when(F.col("_actual").isNotNull(), F.col("_forecast"))})
    score = metric_columns("_sales", "_forecast")
    return rows.groupBy("run_id", "series").agg(
        F.count("*").alias("forecast_days"), F.count("_forecast").alias("scored_days"),
        exact_sum(F.col("_forecast")).alias("forecast_total"), F.sum("_actual").cast(TOTAL_TYPE).alias("actual_total"),
        *[score[m].alias(m) for m in ("mae", "rmse", "mape")],
    )


def reconciled(points: DataFrame) -> DataFrame:
    """Series forecasts scaled so that those of a run and day add up to its forecast of total sales.

    Missing forecasts (null, NaN, infinite) stay out of the sum and get no value, nor do those of days without a total or
    with a sum that is not positive.
    """
    day = Window.partitionBy("run_id", "date")
    value, total = _finite("forecasted_sales"), F.col("series") == TOTAL
    whole, parts = F.max(F.when(total, value)).over(day), F.sum(F.when(~total, value)).over(day)
    scaled = points.withColumn("reconciled_sales", F.when(parts > 0, value * whole / parts))
    return scaled.where(~total).select("run_id", "series", "date", "forecasted_sales", "reconciled_sales")

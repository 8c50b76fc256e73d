"""Jobs around the daily use of sales data and published forecasts: lines to repair, labels, insights, scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salescast.operators import insights as ins
from salescast.operators import monitoring as mon
from salescast.operators import repairs as rp
from salescast.plans import sales
from salescast.plans.publish import table_location
from salescast.sources import csv_drops as cd
from salescast.sources.tables import csv_drops, forecast_points, order_lines


@dataclass
class Quarantine:
    rejected: DataFrame    # one row for every value at fault
    counts: DataFrame      # kept_lines, rejected_lines


def quarantine(spark: SparkSession, folder: str, out: str | None = None) -> Quarantine:
    """Write the values for which cleaning rejects lines, and how many lines it keeps and rejects.

    The lines are counted while the values are written, so the table is read once.
    """
    out = out or table_location(spark, "quarantine", folder)
    seen = Observation()
    marked = rp.with_faults(order_lines(spark, folder)).observe(
        seen, F.count_if(F.size("faults") == 0).alias("kept"), F.count_if(F.size("faults") > 0).alias("rejected"))
    rp.rejected_values(marked).write.mode("overwrite").parquet(out + "/values")
    kept, rejected = seen.get["kept"], seen.get["rejected"]
    counts = spark.range(1).select(F.lit(kept).alias("kept_lines"), F.lit(rejected).alias("rejected_lines"))
    counts.write.mode("overwrite").parquet(out + "/counts")
    return Quarantine(spark.read.parquet(out + "/values"), spark.read.parquet(out + "/counts"))


def quarantine_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine(spark, folder).rejected


def repaired_labels_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the clean lines with unified and filled-in categories and regions."""
    out = out or table_location(spark, "repaired_lines", folder)
    clean = sales.clean_lines(spark, folder).checkpoint()
    rp.repaired_labels(clean).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def sales_insights(spark: SparkSession, folder: str) -> DataFrame:
    return ins.sales_insights(sales.Stages(spark, folder).cells)


def sales_arrival(spark: SparkSession, folder: str) -> DataFrame:
    return ins.sales_arrival(order_lines(spark, folder))


def forecast_monitoring_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the scores of every published forecast."""
    out = out or table_location(spark, "forecast_scores", folder)
    actuals = mon.series_actuals(sales.Stages(spark, folder).cells)
    mon.forecast_scores(forecast_points(spark, folder), actuals).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def reconciled_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return mon.reconciled(forecast_points(spark, folder))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the delivered CSV files as text, before any cleaning."""
    return cd.drop_records(csv_drops(spark, folder)).drop("line_no", "order_id")

"""Cleaning, breakdown and daily-series jobs over the ``order_lines`` table.

Shared stages (clean lines, the daily series, feature days) are plain lazy
DataFrames; each job is one Spark plan from the Parquet scan to its result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.config import MIN_FORECAST_DAYS, TOTAL_TYPE
from salescast.functions import calendar as cal
from salescast.operators import breakdowns as bd
from salescast.operators import cleaning as cl
from salescast.operators import series as sr
from salescast.operators import splits as sp
from salescast.sources.tables import order_lines

SERIES_KEYS = ("category", "region")


# Shared stages -------------------------------------------------------------

class Stages:
    """The shared stages of a run over one data folder, each computed once.

    The raw lines are shuffled once, into ``cells``: sales per category,
    region and order date, NULL keys kept as their own groups. It is
    checkpointed to the shared folder, and every total a run needs (the
    daily series, the per-series days, category and month breakdowns,
    revenue, category count) is an exact decimal re-aggregation of it. Its
    size is bounded by categories x regions x calendar days, however many
    lines were summed, so no run writes a copy of the clean lines.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.clean = cl.clean_sales(order_lines(spark, folder))
        self._cells = None
        self._daily = None
        self._series = None

    @property
    def cells(self) -> DataFrame:
        """``category, region, date, total_sales`` of the clean lines."""
        if self._cells is None:
            self._cells = bd.daily_sales(self.clean, keys=SERIES_KEYS, drop_null_keys=False).checkpoint(eager=True)
        return self._cells

    @property
    def daily(self) -> DataFrame:
        if self._daily is None:
            self._daily = bd.daily_sales(self.cells, date_col="date", value_col="total_sales").checkpoint(eager=True)
        return self._daily

    @property
    def series_daily(self) -> DataFrame:
        if self._series is None:
            # The roll-up already has one row per series and day; only lines
            # with a NULL key are left out of the series, as in daily_sales.
            self._series = self.cells.na.drop(subset=list(SERIES_KEYS)).checkpoint(eager=True)
        return self._series

    def revenue(self) -> DataFrame:
        """One row: ``total_revenue`` over all clean lines."""
        return self.cells.agg(F.sum("total_sales").cast(TOTAL_TYPE).alias("total_revenue"))

    def category_sales(self) -> DataFrame:
        return bd.dimension_sales(self.cells, "category", value_col="total_sales")

    def monthly_category_sales(self) -> DataFrame:
        return bd.monthly_category_sales(self.cells, date_col="date", value_col="total_sales")

    def category_count(self) -> DataFrame:
        return bd.category_count(self.cells)

    def features(self, mode: str = "inclusive") -> DataFrame:
        return sr.feature_matrix(self.daily, mode=mode)

    def series_features(self) -> DataFrame:
        return sr.feature_matrix(self.series_daily, keys=SERIES_KEYS)


def clean_lines(spark: SparkSession, folder: str, columns: Sequence[str] = ()) -> DataFrame:
    return cl.clean_sales(order_lines(spark, folder), columns=columns)


def daily(spark: SparkSession, folder: str) -> DataFrame:
    return bd.daily_sales(clean_lines(spark, folder, columns=("order_date", "sales")))


def features(spark: SparkSession, folder: str, mode: str = "inclusive") -> DataFrame:
    return sr.feature_matrix(daily(spark, folder), mode=mode)


def featured_days(spark: SparkSession, folder: str) -> DataFrame:
    return sr.feature_days(daily(spark, folder))


def series_daily(spark: SparkSession, folder: str) -> DataFrame:
    return bd.daily_sales(clean_lines(spark, folder), keys=SERIES_KEYS)


# Cleaning ------------------------------------------------------------------

def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    return cl.parse_dates(order_lines(spark, folder))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return cl.coerce_numeric(order_lines(spark, folder))


def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cl.dedupe_rows(order_lines(spark, folder))


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    return cl.drop_missing(order_lines(spark, folder))


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return clean_lines(spark, folder)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return cl.table_shape(clean_lines(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cl.preview_rows(clean_lines(spark, folder))


# Breakdowns ----------------------------------------------------------------

def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return daily(spark, folder)


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return bd.category_sales(clean_lines(spark, folder))


def region_sales(spark: SparkSession, folder: str) -> DataFrame:
    return bd.region_sales(clean_lines(spark, folder))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return bd.monthly_sales(featured_days(spark, folder))


def monthly_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return bd.monthly_category_sales(clean_lines(spark, folder))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    return bd.weekday_profile(featured_days(spark, folder))


def weekday_spine(spark: SparkSession, folder: str) -> DataFrame:
    return bd.weekday_spine(featured_days(spark, folder))


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_lines(spark, folder)
    return bd.total_revenue(clean, sr.feature_days(bd.daily_sales(clean)))


def avg_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    d = daily(spark, folder)
    return bd.avg_daily_sales(d, sr.feature_days(d))


def category_count(spark: SparkSession, folder: str) -> DataFrame:
    return bd.category_count(clean_lines(spark, folder))


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    return bd.distinct_categories(clean_lines(spark, folder))


def ranked_totals(spark: SparkSession, folder: str) -> DataFrame:
    return bd.ranked_totals(category_sales(spark, folder))


def top_category(spark: SparkSession, folder: str) -> DataFrame:
    return bd.top_category(category_sales(spark, folder))


def value_labels(spark: SparkSession, folder: str) -> DataFrame:
    return bd.value_labels(category_sales(spark, folder))


def holiday_season_flag(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_sales(spark, folder).withColumn(
        "is_holiday_season", cal.holiday_season_flag("year_month")
    )


# Calendar parts of observed days ------------------------------------------

def _days(spark: SparkSession, folder: str) -> DataFrame:
    return daily(spark, folder).select("date")


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    return _days(spark, folder).select("date", *[c.alias(n) for n, c in cal.calendar_parts().items()])


def iso_week(spark: SparkSession, folder: str) -> DataFrame:
    return _days(spark, folder).select("date", cal.iso_week().alias("weekofyear"))


def weekend_flag(spark: SparkSession, folder: str) -> DataFrame:
    return _days(spark, folder).select("date", cal.weekend_flag().alias("is_weekend"))


def month_cycle(spark: SparkSession, folder: str) -> DataFrame:
    cyc = cal.month_cycle(F.month("date"))
    return _days(spark, folder).select("date", *[c.alias(n) for n, c in cyc.items()])


def year_month(spark: SparkSession, folder: str) -> DataFrame:
    return _days(spark, folder).select("date", cal.year_month().alias("year_month"))


def day_name(spark: SparkSession, folder: str) -> DataFrame:
    return _days(spark, folder).select("date", cal.day_name().alias("day_name"))


# The daily series and its features -----------------------------------------

def chronological_order(spark: SparkSession, folder: str) -> DataFrame:
    return sr.chronological_order(daily(spark, folder))


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    return sr.lag_features(daily(spark, folder))


def rolling_means(spark: SparkSession, folder: str) -> DataFrame:
    return sr.rolling_means(daily(spark, folder))


def rolling_std(spark: SparkSession, folder: str) -> DataFrame:
    return sr.rolling_std(daily(spark, folder))


def trend_index(spark: SparkSession, folder: str) -> DataFrame:
    return sr.trend_index(daily(spark, folder))


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return features(spark, folder)


def causal_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return features(spark, folder, mode="causal")


def drop_warmup(spark: SparkSession, folder: str) -> DataFrame:
    return featured_days(spark, folder)


def last_observed_date(spark: SparkSession, folder: str) -> DataFrame:
    return sr.last_observed_date(daily(spark, folder)).select("first_date", "last_date")


def recent_history(spark: SparkSession, folder: str) -> DataFrame:
    return sr.recent_history(featured_days(spark, folder))


def recent_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return sr.recent_volatility(recent_history(spark, folder)).select("recent_std", "recent_days")


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return sr.moving_average(recent_history(spark, folder))


def split_by_fraction(spark: SparkSession, folder: str) -> DataFrame:
    return sp.split_by_fraction(features(spark, folder)).select("date", "split")


def split_by_days(spark: SparkSession, folder: str) -> DataFrame:
    return sp.split_by_days(features(spark, folder)).select("date", "split")


# Many series at once ------------------------------------------------------

def series_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return series_daily(spark, folder)


def series_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return sr.feature_matrix(series_daily(spark, folder), keys=SERIES_KEYS)


def series_last_observed_date(spark: SparkSession, folder: str) -> DataFrame:
    return sr.last_observed_date(series_daily(spark, folder), keys=SERIES_KEYS).withColumn(
        "forecastable", F.col("observed_days") >= MIN_FORECAST_DAYS
    )


def series_recent_volatility(spark: SparkSession, folder: str) -> DataFrame:
    feats = series_feature_matrix(spark, folder).select(*SERIES_KEYS, "date", "total_sales")
    recent = sr.recent_history(feats, keys=SERIES_KEYS)
    return sr.recent_volatility(recent, keys=SERIES_KEYS).select(
        *SERIES_KEYS, "recent_days", "recent_std"
    )

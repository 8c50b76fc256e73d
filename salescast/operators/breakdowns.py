"""Sales totals by day, category, region, month and weekday, and the
headline figures built from them.

Totals are exact DECIMAL sums; means are the exact sum cast to DOUBLE and
divided by the count, so no result depends on partition order. Every
aggregation is a partial (map-side) aggregate followed by one exchange on
the grouping keys, so a hot key is combined before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.config import TOTAL_TYPE
from salescast.functions.calendar import day_name_of_weekday, weekday, year_month
from salescast.operators.scalars import with_row


def daily_sales(clean: DataFrame, keys: Sequence[str] = (), date_col: str = "order_date",
                value_col: str = "sales", drop_null_keys: bool = True) -> DataFrame:
    """One row per key and observed day: ``date, total_sales``; gaps stay gaps.

    With ``keys`` (e.g. category and region) each key value is its own
    series; lines with a NULL key are left out of keyed series.
    """
    src = clean
    if keys and drop_null_keys:
        src = src.na.drop(subset=list(keys))
    return src.groupBy(*keys, F.col(date_col).alias("date")).agg(
        F.sum(value_col).cast(TOTAL_TYPE).alias("total_sales")
    )


def dimension_sales(clean: DataFrame, dim: str, value_col: str = "sales") -> DataFrame:
    """Total sales per non-NULL value of ``dim``, text compared exactly."""
    return clean.where(F.col(dim).isNotNull()).groupBy(dim).agg(
        F.sum(value_col).cast(TOTAL_TYPE).alias("total_sales")
    )


def category_sales(clean: DataFrame) -> DataFrame:
    return dimension_sales(clean, "category")


def region_sales(clean: DataFrame) -> DataFrame:
    return dimension_sales(clean, "region")


def monthly_sales(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Total of a daily series per 'yyyy-MM' month that has a day in it."""
    return series.groupBy(*keys, year_month("date").alias("year_month")).agg(
        F.sum("total_sales").cast(TOTAL_TYPE).alias("total_sales")
    )


def monthly_category_sales(clean: DataFrame, dim: str = "category",
                           date_col: str = "order_date", value_col: str = "sales") -> DataFrame:
    """Total per order month and non-NULL ``dim`` value, in long form."""
    return clean.where(F.col(dim).isNotNull()).groupBy(
        year_month(date_col).alias("year_month"), F.col(dim)
    ).agg(F.sum(value_col).cast(TOTAL_TYPE).alias("total_sales"))


def _mean_of_days() -> F.Column:
    return (F.sum("total_sales").cast("double") / F.count("total_sales").cast("double"))


def weekday_profile(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mean daily total per weekday (Monday = 0) over the days present."""
    return series.groupBy(*keys, weekday("date").alias("dayofweek")).agg(
        _mean_of_days().alias("avg_sales")
    )


def weekday_spine(series: DataFrame) -> DataFrame:
    """Exactly seven rows, Monday to Sunday, with the weekday mean or NULL."""
    spine = series.sparkSession.range(7).select(F.col("id").cast("int").alias("dayofweek"))
    spine = spine.select(
        "dayofweek",
        day_name_of_weekday("dayofweek").alias("day_name"),
        (F.col("dayofweek") >= 5).cast("int").alias("is_weekend"),
    )
    # Both sides have at most seven rows.
    return spine.join(F.broadcast(weekday_profile(series)), "dayofweek", "left").select(
        "dayofweek", "day_name", "is_weekend", "avg_sales"
    )


def total_revenue(clean: DataFrame, feature_days: DataFrame) -> DataFrame:
    """One row: the total over all clean lines and over feature days."""
    all_days = clean.agg(F.sum("sales").cast(TOTAL_TYPE).alias("total_revenue"))
    feat = feature_days.agg(F.sum("total_sales").cast(TOTAL_TYPE).alias("feature_days_revenue"))
    return with_row(all_days, feat)


def avg_daily_sales(daily: DataFrame, feature_days: DataFrame) -> DataFrame:
    """One row: mean per observed day, the same over feature days, and the
    number of observed days (days without sales are not counted)."""
    all_days = daily.agg(
        _mean_of_days().alias("avg_daily_sales"),
        F.count(F.lit(1)).alias("observed_days"),
    )
    feat = feature_days.agg(_mean_of_days().alias("feature_days_avg"))
    return with_row(all_days, feat).select("avg_daily_sales", "feature_days_avg", "observed_days")


def category_count(clean: DataFrame, dim: str = "category") -> DataFrame:
    """One row: the exact number of distinct non-NULL ``dim`` texts."""
    return clean.agg(F.count_distinct(dim).alias("categories"))


def distinct_categories(clean: DataFrame, dim: str = "category") -> DataFrame:
    """Distinct non-NULL values with their 1-based code-point rank."""
    values = clean.where(F.col(dim).isNotNull()).select(dim).distinct()
    return values.withColumn("position", F.row_number().over(Window.orderBy(dim)).cast("int"))


def ranked_totals(totals: DataFrame, dim: str = "category") -> DataFrame:
    """Add ``rank_desc`` (1 = largest) and ``rank_asc`` (1 = smallest).

    Equal totals are ordered by the dimension text ascending in both ranks.
    """
    desc = Window.orderBy(F.col("total_sales").desc(), F.col(dim))
    asc = Window.orderBy(F.col("total_sales").asc(), F.col(dim))
    return totals.select(
        dim, "total_sales",
        F.row_number().over(desc).cast("int").alias("rank_desc"),
        F.row_number().over(asc).cast("int").alias("rank_asc"),
    )


def top_category(totals: DataFrame, dim: str = "category") -> DataFrame:
    """The value with the largest total; ties go to the smallest text."""
    return totals.where(F.col(dim).isNotNull()).orderBy(
        F.col("total_sales").desc(), F.col(dim)
    ).limit(1).select(dim, "total_sales")


def value_labels(totals: DataFrame, dim: str = "category") -> DataFrame:
    """Text labels per total: '$1,234.56', '$1,235', '$1.23M' and '12.3%'.

    All are rounded once, half to even. The share is NULL when the grand total is 0.
    """
    grand = F.nullif(totals.agg(F.sum("total_sales").cast("decimal(28,4)")).scalar(), F.lit(0))
    v = F.col("total_sales")
    part = (F.abs(v) * 1000 * 10000).cast("decimal(38,0)")
    whole = (F.abs(grand) * 10000).cast("decimal(38,0)")
    rest = part % whole
    tenths = ((part - rest) / whole).cast("bigint")
    up = (rest * 2 > whole) | ((rest * 2 == whole) & (tenths % 2 == 1))
    share = (tenths + up.cast("bigint")) * F.signum(v).cast("int") * F.signum(grand).cast("int") / F.lit(10)
    return totals.select(
        dim,
        F.concat(F.lit("$"), F.format_number(v, 2)).alias("dollars"),
        F.concat(F.lit("$"), F.format_number(v, 0)).alias("whole"),
        F.concat(F.lit("$"), F.format_number(v / F.lit(1000000), 2), F.lit("M")).alias("millions"),
        F.concat(F.format_number(share, 1), F.lit("%")).alias("share"),
    )

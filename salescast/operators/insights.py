"""What the sales history says: seasonal uplifts, yearly growth, and how late sales arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.config import CLEAN_COLUMNS, TOTAL_TYPE
from salescast.functions.calendar import weekend_flag, year_month
from salescast.operators.cleaning import drop_missing
from salescast.operators.scalars import with_row

HOLIDAY_MONTHS = (11, 12)
SUMMER_MONTHS = (6, 7, 8)
ARRIVAL_DAYS = (7, 30, 90)


def _uplift(a: Column, b: Column) -> Column:
    """By how many percent ``a`` exceeds ``b``; null if one of them is missing or ``b`` is not positive."""
    return F.when(b > 0, F.lit(100.0) * (a.cast("double") / b.cast("double") - 1))


def _mean(days: Column | None = None) -> Column:
    """Mean daily sales over the days that fulfil a condition; null without any."""
    sales = F.col("total_sales") if days is None else F.when(days, F.col("total_sales"))
    return F.sum(sales).cast("double") / F.nullif(F.count(sales), F.lit(0))


def sales_insights(cells: DataFrame) -> DataFrame:
    """Total, uplifts and yearly growth for every category, and in the row with null category for all sales.

    ``cells`` has ``category, date, total_sales``, several rows a day at will. Sales without a category count in the
    overall row only. Uplifts compare mean daily sales: of November and December, and of June to August, with those of
    all days; of weekends with those of weekdays. Growth compares the last 365 days with the 365 before, for all
    categories up to the last day of all sales. Days without sales do not count.
    """
    category = F.col("category")
    overall = F.struct(F.lit(True).alias("overall"), F.lit(None).cast("string").alias("category"))
    own = F.when(category.isNotNull(), F.struct(F.lit(False).alias("overall"), category.alias("category")))
    levels = F.array_compact(F.array(overall, own))
    days = cells.select(F.inline(levels), "date", "total_sales").groupBy("overall", "category", "date").agg(
        F.sum("total_sales").cast(TOTAL_TYPE).alias("total_sales"))
    days = with_row(days, cells.agg(F.max("date").alias("_last")))
    month, weekend = F.month("date"), weekend_flag("date") == 1
    ago = F.date_diff("_last", "date")

    def total(first: int, last: int) -> Column:
        return F.sum(F.when(ago.between(first, last), F.col("total_sales")))

    return days.groupBy("overall", "category").agg(
        F.sum("total_sales").cast(TOTAL_TYPE).alias("total_sales"),
        _uplift(_mean(month.isin(*HOLIDAY_MONTHS)), _mean()).alias("holiday_uplift"),
        _uplift(_mean(month.isin(*SUMMER_MONTHS)), _mean()).alias("summer_uplift"),
        _uplift(_mean(weekend), _mean(~weekend)).alias("weekend_uplift"),
        _uplift(total(0, 364), total(365, 729)).alias("yearly_growth"),
    ).drop("overall")


def sales_arrival(lines: DataFrame, delays: Sequence[int] = ARRIVAL_DAYS) -> DataFrame:
    """Sales of every month of order dates, and those of them that had arrived so many days after the order.

    ``lines`` are raw. A line arrives when its first copy does, whatever number or date layout the copies use. One that
    arrives before its order date counts as arrived at once.
    """
    clean = drop_missing(lines, keep=("ingested_at",)).repartition(*CLEAN_COLUMNS).groupBy(*CLEAN_COLUMNS).agg(F.min("ingested_at").alias("arrived"))
    late = F.date_diff(F.to_date(F.to_utc_timestamp("arrived", F.current_timezone())), F.col("order_date"))
    return clean.groupBy(year_month("order_date").alias("month")).agg(
        F.sum("sales").cast(TOTAL_TYPE).alias("total_sales"),
        *[F.sum(F.when(late <= d, F.col("sales")).otherwise(0)).cast(TOTAL_TYPE).alias(f"sales_{d}") for d in delays],
    )

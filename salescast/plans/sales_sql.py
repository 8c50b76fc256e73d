r"""DuckDB SQL stating what the cleaning, breakdown and series jobs return.

Each constant is a complete statement over tables registered as views under
their own names (``order_lines``, ``model_predictions`` ...). The tests run
the Spark job and the statement on the same Parquet files and compare.
"""

from __future__ import annotations

_DATE = (
    "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime(trim({c}), '%m/%d/%Y') AS DATE) "
    "WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime(trim({c}), '%Y-%m-%d') AS DATE) END"
)
_NUMBER = (
    r"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\.[0-9]{{0,4}})?([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim({c}) AS DECIMAL(18,4)) END"
)

_TYPED = f"""
typed AS (
  SELECT row_id, order_id,
         {_DATE.format(c='order_date')} AS order_date,
         {_DATE.format(c='ship_date')} AS ship_date,
         ship_mode, customer_id, segment, city, state, region, product_id,
         category, sub_category, product_name,
         {_NUMBER.format(c='sales')} AS sales,
         {_NUMBER.format(c='quantity')} AS quantity,
         {_NUMBER.format(c='discount')} AS discount,
         {_NUMBER.format(c='profit')} AS profit
  FROM order_lines
)"""

_COMPLETE = ("order_date IS NOT NULL AND sales IS NOT NULL AND quantity IS NOT NULL "
             "AND discount IS NOT NULL AND profit IS NOT NULL")

_CLEAN = _TYPED + f""",
clean AS (SELECT DISTINCT * FROM typed WHERE {_COMPLETE})"""

_DAILY = _CLEAN + """,
daily AS (
  SELECT order_date AS date, CAST(SUM(sales) AS DECIMAL(28,4)) AS total_sales
  FROM clean GROUP BY order_date
),
pos AS (SELECT date, total_sales, row_number() OVER (ORDER BY date) AS p FROM daily),
fdays AS (SELECT date, total_sales FROM pos WHERE p > 30)"""

_SERIES = _CLEAN + """,
sdaily AS (
  SELECT category, region, order_date AS date, CAST(SUM(sales) AS DECIMAL(28,4)) AS total_sales
  FROM clean WHERE category IS NOT NULL AND region IS NOT NULL
  GROUP BY category, region, order_date
)"""


def _std(frame: str, size: int | None = None, sample: bool = True, y: str = "total_sales") -> str:
    """Exact-numerator standard deviation, as the Spark jobs compute it."""
    yi = f"CAST({y} * 10000 AS HUGEINT)"
    n = f"COUNT({y}){frame}"
    num = f"CAST({n} * SUM({yi} * {yi}){frame} - SUM({yi}){frame} * SUM({yi}){frame} AS DOUBLE)"
    den = f"CAST({n} * ({n} - 1) AS DOUBLE)" if sample else f"CAST({n} * {n} AS DOUBLE)"
    cond = f"{n} = {size}" if size else (f"{n} >= 2" if sample else f"{n} >= 1")
    return f"CASE WHEN {cond} THEN sqrt({num} / {den}) / 10000.0 END"


def _mean(frame: str, size: int | None = None, y: str = "total_sales") -> str:
    n = f"COUNT({y}){frame}"
    cond = f"{n} = {size}" if size else f"{n} > 0"
    return f"CASE WHEN {cond} THEN CAST(SUM({y}){frame} AS DOUBLE) / CAST({n} AS DOUBLE) END"


def _features(keys: str = "", causal: bool = False, source: str = "daily") -> str:
    part = f"PARTITION BY {keys} " if keys else ""
    w = f" OVER ({part}ORDER BY date ROWS BETWEEN {{a}} PRECEDING AND {{b}})"

    def frame(n: int) -> str:
        return w.format(a=n, b="1 PRECEDING") if causal else w.format(a=n - 1, b="CURRENT ROW")

    key_cols = f"{keys}, " if keys else ""
    return f"""
SELECT {key_cols}date, total_sales, day, month, year, dayofweek, quarter, dayofyear, weekofyear,
       is_weekend, month_sin, month_cos, lag_1, lag_7, lag_30,
       rolling_mean_7, rolling_mean_30, rolling_std_7, trend
FROM (
  SELECT {key_cols}date, total_sales,
         CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
         CAST(year(date) AS INTEGER) AS year, CAST(isodow(date) - 1 AS INTEGER) AS dayofweek,
         CAST(quarter(date) AS INTEGER) AS quarter, CAST(dayofyear(date) AS INTEGER) AS dayofyear,
         CAST(weekofyear(date) AS INTEGER) AS weekofyear,
         CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend,
         sin(2.0 * pi() * month(date) / 12) AS month_sin,
         cos(2.0 * pi() * month(date) / 12) AS month_cos,
         CAST(lag(total_sales, 1) OVER ({part}ORDER BY date) AS DOUBLE) AS lag_1,
         CAST(lag(total_sales, 7) OVER ({part}ORDER BY date) AS DOUBLE) AS lag_7,
         CAST(lag(total_sales, 30) OVER ({part}ORDER BY date) AS DOUBLE) AS lag_30,
         {_mean(frame(7), 7)} AS rolling_mean_7,
         {_mean(frame(30), 30)} AS rolling_mean_30,
         {_std(frame(7), 7)} AS rolling_std_7,
         row_number() OVER ({part}ORDER BY date) - 1 AS trend
  FROM {source}
) WHERE trend >= 30"""


_LINE_COLS = ("row_id, order_id, order_date, ship_date, ship_mode, customer_id, segment, city, "
              "state, region, product_id, category, sub_category, product_name, sales, quantity, "
              "discount, profit")

PARSED_DATES = f"WITH {_TYPED} SELECT row_id, order_date, ship_date FROM typed"
PARSED_NUMBERS = f"WITH {_TYPED} SELECT row_id, sales, quantity, discount, profit FROM typed"
DISTINCT_RAW_LINES = f"""
SELECT {_LINE_COLS}, MIN(ingested_at) AS first_ingested_at
FROM order_lines GROUP BY ALL"""
COMPLETE_LINES = f"WITH {_TYPED} SELECT * FROM typed WHERE {_COMPLETE}"
CLEAN_LINES = f"WITH {_CLEAN} SELECT * FROM clean"
CLEAN_SHAPE = f"WITH {_CLEAN} SELECT COUNT(*) AS rows, CAST(18 AS INTEGER) AS columns FROM clean"
_PREVIEW_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST" for c in ["order_date", "row_id"] + [
        c for c in _LINE_COLS.split(", ") if c not in ("order_date", "row_id")
    ]
)
FIRST_CLEAN_LINES = f"""WITH {_CLEAN}
SELECT *, CAST(row_number() OVER (ORDER BY {_PREVIEW_ORDER}) AS INTEGER) AS position
FROM clean QUALIFY position <= 5"""

DAILY_TOTALS = f"WITH {_DAILY} SELECT date, total_sales FROM daily"
_DIM = """WITH {clean}
SELECT {d}, CAST(SUM(sales) AS DECIMAL(28,4)) AS total_sales FROM clean
WHERE {d} IS NOT NULL GROUP BY {d}"""
CATEGORY_TOTALS = _DIM.format(clean=_CLEAN, d="category")
REGION_TOTALS = _DIM.format(clean=_CLEAN, d="region")
MONTHLY_FEATURE_DAY_TOTALS = f"""WITH {_DAILY}
SELECT strftime(date, '%Y-%m') AS year_month, CAST(SUM(total_sales) AS DECIMAL(28,4)) AS total_sales
FROM fdays GROUP BY 1"""
MONTHLY_CATEGORY_TOTALS = f"""WITH {_CLEAN}
SELECT strftime(order_date, '%Y-%m') AS year_month, category,
       CAST(SUM(sales) AS DECIMAL(28,4)) AS total_sales
FROM clean WHERE category IS NOT NULL GROUP BY 1, 2"""
_WEEKDAY_MEANS = """SELECT CAST(isodow(date) - 1 AS INTEGER) AS dayofweek,
       CAST(SUM(total_sales) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS avg_sales
FROM fdays GROUP BY 1"""
WEEKDAY_MEANS = f"WITH {_DAILY} {_WEEKDAY_MEANS}"
WEEKDAY_SPINE = f"""WITH {_DAILY}, prof AS ({_WEEKDAY_MEANS})
SELECT CAST(s.d AS INTEGER) AS dayofweek, dayname(DATE '2024-01-01' + CAST(s.d AS INTEGER)) AS day_name,
       CAST(s.d >= 5 AS INTEGER) AS is_weekend, prof.avg_sales
FROM range(7) s(d) LEFT JOIN prof ON prof.dayofweek = s.d"""
REVENUE_TOTALS = f"""WITH {_DAILY}
SELECT (SELECT CAST(SUM(sales) AS DECIMAL(28,4)) FROM clean) AS total_revenue,
       (SELECT CAST(SUM(total_sales) AS DECIMAL(28,4)) FROM fdays) AS feature_days_revenue"""
DAILY_MEANS = f"""WITH {_DAILY}
SELECT (SELECT CAST(SUM(total_sales) AS DOUBLE) / COUNT(*) FROM daily) AS avg_daily_sales,
       (SELECT CAST(SUM(total_sales) AS DOUBLE) / COUNT(*) FROM fdays) AS feature_days_avg,
       (SELECT COUNT(*) FROM daily) AS observed_days"""
CATEGORY_COUNT = f"WITH {_CLEAN} SELECT COUNT(DISTINCT category) AS categories FROM clean"
CATEGORY_LIST = f"""WITH {_CLEAN}
SELECT category, CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS position
FROM (SELECT DISTINCT category FROM clean WHERE category IS NOT NULL)"""
RANKED_CATEGORY_TOTALS = f"""WITH t AS ({CATEGORY_TOTALS})
SELECT category, total_sales,
       CAST(row_number() OVER (ORDER BY total_sales DESC, category) AS INTEGER) AS rank_desc,
       CAST(row_number() OVER (ORDER BY total_sales ASC, category) AS INTEGER) AS rank_asc
FROM t"""
TOP_CATEGORY = f"""WITH t AS ({CATEGORY_TOTALS})
SELECT category, total_sales FROM t ORDER BY total_sales DESC, category LIMIT 1"""
HOLIDAY_MONTHS = f"""WITH m AS ({MONTHLY_FEATURE_DAY_TOTALS})
SELECT year_month, total_sales, CAST(split_part(year_month, '-', 2) AS INTEGER) IN (11, 12)
       AS is_holiday_season FROM m"""

CALENDAR_PARTS = f"""WITH {_DAILY}
SELECT date, CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year, CAST(isodow(date) - 1 AS INTEGER) AS dayofweek,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(dayofyear(date) AS INTEGER) AS dayofyear
FROM daily"""
ISO_WEEKS = f"WITH {_DAILY} SELECT date, CAST(weekofyear(date) AS INTEGER) AS weekofyear FROM daily"
WEEKEND_DAYS = f"WITH {_DAILY} SELECT date, CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend FROM daily"
MONTH_CYCLE = f"""WITH {_DAILY}
SELECT date, sin(2.0 * pi() * month(date) / 12) AS month_sin,
       cos(2.0 * pi() * month(date) / 12) AS month_cos FROM daily"""
YEAR_MONTHS = f"WITH {_DAILY} SELECT date, strftime(date, '%Y-%m') AS year_month FROM daily"
DAY_NAMES = f"WITH {_DAILY} SELECT date, dayname(date) AS day_name FROM daily"

POSITIONS = f"WITH {_DAILY} SELECT date, total_sales, p AS position FROM pos"
LAGS = f"""WITH {_DAILY}
SELECT date, CAST(lag(total_sales, 1) OVER (ORDER BY date) AS DOUBLE) AS lag_1,
       CAST(lag(total_sales, 7) OVER (ORDER BY date) AS DOUBLE) AS lag_7,
       CAST(lag(total_sales, 30) OVER (ORDER BY date) AS DOUBLE) AS lag_30 FROM daily"""
_W = " OVER (ORDER BY date ROWS BETWEEN {n} PRECEDING AND CURRENT ROW)"
ROLLING_MEANS = f"""WITH {_DAILY}
SELECT date, {_mean(_W.format(n=6), 7)} AS rolling_mean_7,
       {_mean(_W.format(n=29), 30)} AS rolling_mean_30 FROM daily"""
ROLLING_STD = f"WITH {_DAILY} SELECT date, {_std(_W.format(n=6), 7)} AS rolling_std_7 FROM daily"
TREND = f"WITH {_DAILY} SELECT date, p - 1 AS trend FROM pos"
FEATURES = f"WITH {_DAILY} {_features()}"
CAUSAL_FEATURES = f"WITH {_DAILY} {_features(causal=True)}"
FEATURE_DAYS = f"WITH {_DAILY} SELECT date, total_sales FROM fdays"
SERIES_BOUNDS = f"WITH {_DAILY} SELECT MIN(date) AS first_date, MAX(date) AS last_date FROM daily"
_RECENT = """recent AS (
  SELECT date, total_sales FROM fdays WHERE date >= (SELECT MAX(date) FROM fdays) - 180
)"""
RECENT_DAYS = f"WITH {_DAILY}, {_RECENT} SELECT date, total_sales FROM recent"
RECENT_STD = f"""WITH {_DAILY}, {_RECENT}
SELECT {_std('')} AS recent_std, COUNT(*) AS recent_days FROM recent"""
MOVING_AVERAGE = f"""WITH {_DAILY}, {_RECENT}
SELECT date, total_sales, {_mean(_W.format(n=6))} AS ma_7 FROM recent"""
SPLIT_BY_FRACTION = f"""WITH {_DAILY}, f AS ({_features()})
SELECT date, CASE WHEN row_number() OVER (ORDER BY date) <= floor(COUNT(*) OVER () * 0.8)
                  THEN 'train' ELSE 'test' END AS split FROM f"""
SPLIT_BY_DAYS = f"""WITH {_DAILY}, f AS ({_features()})
SELECT date, CASE WHEN date >= MAX(date) OVER () - 90 THEN 'test' ELSE 'train' END AS split FROM f"""
_FEATURE_LIST = ", ".join(
    f"CAST({c} AS DOUBLE)" for c in (
        "day", "month", "year", "dayofweek", "quarter", "dayofyear", "weekofyear", "is_weekend",
        "month_sin", "month_cos", "lag_1", "lag_7", "lag_30", "rolling_mean_7", "rolling_mean_30",
        "rolling_std_7", "trend")
)
DESIGN_ROWS = f"""WITH {_DAILY}, f AS ({_features()})
SELECT date, [{_FEATURE_LIST}] AS features, CAST(total_sales AS DOUBLE) AS label FROM f"""
HORIZON_DATES = f"""WITH {_DAILY}
SELECT CAST(s.step AS INTEGER) AS step, CAST((SELECT MAX(date) FROM daily) + CAST(s.step AS INTEGER) AS DATE) AS date
FROM range(1, 91) s(step)"""

SERIES_DAILY_TOTALS = f"WITH {_SERIES} SELECT * FROM sdaily"
SERIES_FEATURES = f"WITH {_SERIES} {_features('category, region', source='sdaily')}"
SERIES_BOUNDS_BY_KEY = f"""WITH {_SERIES}
SELECT category, region, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS observed_days,
       COUNT(*) >= 60 AS forecastable
FROM sdaily GROUP BY 1, 2"""
SERIES_RECENT_STD = f"""WITH {_SERIES}, f AS ({_features('category, region', source='sdaily')}),
recent AS (
  SELECT category, region, total_sales FROM f
  QUALIFY date >= MAX(date) OVER (PARTITION BY category, region) - 180
)
SELECT category, region, COUNT(*) AS recent_days, {_std('')} AS recent_std
FROM recent GROUP BY 1, 2"""

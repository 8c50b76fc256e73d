"""DuckDB SQL stating what the jobs around sales data and published forecasts return."""

from __future__ import annotations

from salescast.plans.sales_sql import _CLEAN, _COMPLETE, _TYPED

_COLUMNS = ("order_date", "sales", "quantity", "discount", "profit")
_MISSING = "({c} IS NULL OR lower(trim({c})) IN ('', 'na', 'n/a', 'null', 'nan'))"

REJECTED_VALUES = f"WITH {_TYPED.replace('SELECT row_id, order_id,', 'SELECT row_id, order_id, ingested_at, order_date AS raw_order_date, sales AS raw_sales, quantity AS raw_quantity, discount AS raw_discount, profit AS raw_profit,')} " + " UNION ALL ".join(
    f"SELECT row_id, order_id, ingested_at, '{c}' AS column_name, raw_{c} AS raw_value, "
    f"CASE WHEN {_MISSING.format(c='raw_' + c)} THEN 'missing' ELSE 'unreadable' END AS fault FROM typed WHERE {c} IS NULL"
    for c in _COLUMNS
)

INSIGHTS = f"""
WITH {_CLEAN},
levels AS (
  SELECT true AS overall, NULL AS category, order_date, sales FROM clean
  UNION ALL SELECT false, category, order_date, sales FROM clean WHERE category IS NOT NULL
),
days AS (SELECT overall, category, order_date AS d, SUM(sales) AS s FROM levels GROUP BY ALL),
parts AS (
  SELECT overall, category, SUM(s) AS total, AVG(s) AS every,
         AVG(s) FILTER (month(d) IN (11, 12)) AS holiday, AVG(s) FILTER (month(d) IN (6, 7, 8)) AS summer,
         AVG(s) FILTER (isodow(d) >= 6) AS weekend, AVG(s) FILTER (isodow(d) < 6) AS weekday,
         SUM(s) FILTER (d > l - 365) AS this_year, SUM(s) FILTER (d <= l - 365 AND d > l - 730) AS year_before
  FROM days, (SELECT MAX(order_date) AS l FROM clean) GROUP BY overall, category
)
SELECT category, CAST(total AS DECIMAL(28,4)) AS total_sales,
       CASE WHEN every > 0 THEN 100 * (holiday / every - 1) END AS holiday_uplift,
       CASE WHEN every > 0 THEN 100 * (summer / every - 1) END AS summer_uplift,
       CASE WHEN weekday > 0 THEN 100 * (weekend / weekday - 1) END AS weekend_uplift,
       CASE WHEN year_before > 0 THEN 100 * (CAST(this_year AS DOUBLE) / CAST(year_before AS DOUBLE) - 1) END AS yearly_growth
FROM parts"""

_LINE = "order_id, order_date, ship_date, ship_mode, customer_id, segment, city, state, region, product_id, category, sub_category, product_name, sales, quantity, discount, profit"
ARRIVAL = f"""
WITH {_TYPED.replace('SELECT row_id, order_id,', 'SELECT ingested_at, row_id, order_id,')},
clean AS (SELECT row_id, {_LINE}, MIN(ingested_at) AS arrived FROM typed WHERE {_COMPLETE} GROUP BY ALL),
delays AS (SELECT order_date, sales, CAST(arrived AS DATE) - order_date AS late FROM clean)
SELECT strftime(order_date, '%Y-%m') AS month, CAST(SUM(sales) AS DECIMAL(28,4)) AS total_sales,
       CAST(SUM(CASE WHEN late <= 7 THEN sales ELSE 0 END) AS DECIMAL(28,4)) AS sales_7,
       CAST(SUM(CASE WHEN late <= 30 THEN sales ELSE 0 END) AS DECIMAL(28,4)) AS sales_30,
       CAST(SUM(CASE WHEN late <= 90 THEN sales ELSE 0 END) AS DECIMAL(28,4)) AS sales_90
FROM delays GROUP BY 1"""

FORECAST_SCORES = f"""
WITH {_CLEAN},
actuals AS (
  SELECT 'ALL' AS series, order_date AS date, SUM(sales) AS actual FROM clean GROUP BY ALL
  UNION ALL SELECT category || '|' || region, order_date, SUM(sales) FROM clean
  WHERE category IS NOT NULL AND region IS NOT NULL GROUP BY ALL
),
scored AS (
  SELECT run_id, series, CASE WHEN ok THEN forecasted_sales END AS f, CASE WHEN ok THEN actual END AS a
  FROM (SELECT p.*, a.actual, a.actual IS NOT NULL AND p.forecasted_sales IS NOT NULL AND isfinite(p.forecasted_sales) AS ok
        FROM forecast_points p LEFT JOIN actuals a USING (series, date))
)
SELECT run_id, series, COUNT(*) AS forecast_days, COUNT(f) AS scored_days, SUM(f) AS forecast_total,
       CAST(SUM(a) AS DECIMAL(28,4)) AS actual_total, AVG(abs(CAST(a AS DOUBLE) - f)) AS mae,
       sqrt(AVG((CAST(a AS DOUBLE) - f) ** 2)) AS rmse,
       100 * AVG(CASE WHEN a <> 0 THEN abs(CAST(a AS DOUBLE) - f) / abs(CAST(a AS DOUBLE)) END) AS mape
FROM scored GROUP BY run_id, series"""

RECONCILED = """
WITH v AS (SELECT *, CASE WHEN isfinite(forecasted_sales) THEN forecasted_sales END AS f FROM forecast_points),
sums AS (
  SELECT run_id, date, MAX(f) FILTER (series = 'ALL') AS t, SUM(f) FILTER (series <> 'ALL') AS s FROM v GROUP BY ALL
)
SELECT run_id, series, date, forecasted_sales, CASE WHEN s > 0 THEN f * t / s END AS reconciled_sales
FROM v JOIN sums USING (run_id, date) WHERE series <> 'ALL'"""

_SPELLED = """
{c}_counts AS (
  SELECT trim({c}) AS spelling, COUNT(*) AS n FROM {source} WHERE NOT """ + _MISSING + """ GROUP BY ALL
),
{c}_spelled AS (
  SELECT lower(spelling) AS label, first(spelling ORDER BY n DESC, encode(spelling)) AS spelling FROM {c}_counts GROUP BY ALL
),
{c}_lines AS (SELECT l.* REPLACE (s.spelling AS {c}) FROM {source} l LEFT JOIN {c}_spelled s ON lower(trim(l.{c})) = s.label),
{c}_found AS (
  SELECT {of}, first({c} ORDER BY n DESC, encode({c})) AS found
  FROM (SELECT {of}, {c}, COUNT(*) AS n FROM {c}_lines WHERE {c} IS NOT NULL GROUP BY ALL) GROUP BY ALL
),
{c}_done AS (SELECT l.* REPLACE (coalesce(l.{c}, f.found) AS {c}) FROM {c}_lines l LEFT JOIN {c}_found f USING ({of}))"""

REPAIRED_LINES = f"WITH {_CLEAN}," + _SPELLED.format(c="category", source="clean", of="product_id") + "," + _SPELLED.format(
    c="region", source="category_done", of="order_id") + f" SELECT row_id, {_LINE} FROM region_done"

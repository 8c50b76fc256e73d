"""DuckDB SQL stating what the evaluation jobs over stored predictions return."""

from __future__ import annotations

_USED = ("actual IS NOT NULL AND NOT isnan(actual) "
         "AND prediction IS NOT NULL AND NOT isnan(prediction)")

_SCORES = f"""
scored AS (
  SELECT run_id, series, model, actual, prediction, ({_USED}) AS used,
         AVG(CASE WHEN {_USED} THEN actual END) OVER (PARTITION BY run_id, series, model) AS mean_actual
  FROM model_predictions
),
scores AS (
  SELECT run_id, series, model,
         COUNT(CASE WHEN used THEN 1 END) AS n_rows,
         AVG(CASE WHEN used THEN abs(actual - prediction) END) AS mae,
         sqrt(AVG(CASE WHEN used THEN (actual - prediction) * (actual - prediction) END)) AS rmse,
         100 * AVG(CASE WHEN used AND actual <> 0 THEN abs(actual - prediction) / abs(actual) END) AS mape,
         COUNT(CASE WHEN used AND actual = 0 THEN 1 END) AS zero_actuals,
         SUM(CASE WHEN used THEN (actual - prediction) * (actual - prediction) END) AS sse,
         SUM(CASE WHEN used THEN (actual - mean_actual) * (actual - mean_actual) END) AS sst
  FROM scored GROUP BY run_id, series, model
),
board AS (
  SELECT s.run_id, s.series, s.model, c.model_order, s.n_rows, s.mae, s.rmse, s.mape, s.zero_actuals,
         CASE WHEN s.n_rows < 2 THEN NULL
              WHEN s.sst = 0 THEN CASE WHEN s.sse = 0 THEN 1.0 ELSE 0.0 END
              ELSE 1 - s.sse / s.sst END AS r2
  FROM scores s LEFT JOIN candidate_models c ON c.model = s.model
)"""

MAE_BY_MODEL = f"WITH {_SCORES} SELECT run_id, series, model, n_rows, mae FROM board"
RMSE_BY_MODEL = f"WITH {_SCORES} SELECT run_id, series, model, n_rows, rmse FROM board"
MAPE_BY_MODEL = f"WITH {_SCORES} SELECT run_id, series, model, zero_actuals, mape FROM board"
R2_BY_MODEL = f"WITH {_SCORES} SELECT run_id, series, model, r2 FROM board"
LEADERBOARD = f"""WITH {_SCORES}
SELECT run_id, series, model, model_order, n_rows, mae, rmse, mape, zero_actuals, r2 FROM board"""
ACCURACY_BY_MODEL = f"WITH {_SCORES} SELECT run_id, series, model, 100 - mape AS accuracy FROM board"

_RANK = ("row_number() OVER (PARTITION BY run_id, series{extra} ORDER BY {m} ASC NULLS LAST, "
         "model_order ASC NULLS LAST, model)")
WINNERS = f"""WITH {_SCORES},
r AS (
  SELECT run_id, series, model, rmse, mape,
         {_RANK.format(extra='', m='rmse')} AS r_rmse, {_RANK.format(extra='', m='mape')} AS r_mape
  FROM board
)
SELECT run_id, series,
       MAX(CASE WHEN r_rmse = 1 AND rmse IS NOT NULL THEN model END) AS best_by_rmse, MIN(rmse) AS best_rmse,
       MAX(CASE WHEN r_mape = 1 AND mape IS NOT NULL THEN model END) AS best_by_mape, MIN(mape) AS best_mape
FROM r GROUP BY run_id, series"""
BEST_PER_METRIC = f"""WITH {_SCORES},
all_rows AS (
  SELECT b.run_id, b.series, m.metric, b.model, b.model_order,
         CASE m.metric WHEN 'mae' THEN b.mae WHEN 'rmse' THEN b.rmse ELSE b.mape END AS value
  FROM board b CROSS JOIN (VALUES ('mae'), ('rmse'), ('mape')) m(metric)
)
SELECT run_id, series, metric, model, value,
       ({_RANK.format(extra=', metric', m='value')} = 1 AND value IS NOT NULL) AS is_best
FROM all_rows"""
CLIPPED_PREDICTIONS = """
SELECT prediction_id, CASE WHEN prediction < 0 THEN 0.0 ELSE prediction END AS clipped
FROM model_predictions"""
FORECAST_SUMMARY = """
SELECT run_id, series, COUNT(*) AS days, SUM(forecasted_sales) AS total,
       SUM(forecasted_sales) / COUNT(*) AS mean_per_day, MIN(date) AS first_date,
       MAX(date) AS last_date, CAST(year(MAX(date)) AS INTEGER) AS last_year
FROM forecast_points GROUP BY run_id, series"""
FORECAST_BAND = """
WITH per_day AS (
  SELECT run_id, series, date, AVG(actual) AS actual FROM model_predictions
  WHERE actual IS NOT NULL AND NOT isnan(actual) GROUP BY run_id, series, date
),
sd AS (SELECT run_id, series, stddev_samp(actual) AS sd FROM per_day GROUP BY run_id, series)
SELECT f.run_id, f.series, f.date, f.forecasted_sales,
       f.forecasted_sales - 1.5 * sd.sd AS band_lower, f.forecasted_sales + 1.5 * sd.sd AS band_upper
FROM forecast_points f LEFT JOIN sd ON sd.run_id = f.run_id AND sd.series = f.series"""
FORECAST_POINTS = "SELECT run_id, series, date, forecasted_sales FROM forecast_points"

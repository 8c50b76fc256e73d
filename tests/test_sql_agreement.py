"""Each job agrees with the DuckDB statement that states its result, on the
sf0.01 tables and on the odd tables (nulls, repeats, junk)."""

import pytest

from salescast.plans import evaluation as ev
from salescast.plans import evaluation_sql as evq
from salescast.plans import forecasting as fj
from salescast.plans import publish as pb
from salescast.plans import sales as sa
from salescast.plans import sales_sql as q

from .sqlcheck import duck, same_rows

PAIRS = [
    (sa.parse_dates, q.PARSED_DATES),
    (sa.coerce_numeric, q.PARSED_NUMBERS),
    (sa.dedupe_rows, q.DISTINCT_RAW_LINES),
    (sa.drop_missing, q.COMPLETE_LINES),
    (sa.clean_sales, q.CLEAN_LINES),
    (sa.table_shape, q.CLEAN_SHAPE),
    (sa.preview_rows, q.FIRST_CLEAN_LINES),
    (sa.daily_sales, q.DAILY_TOTALS),
    (sa.category_sales, q.CATEGORY_TOTALS),
    (sa.region_sales, q.REGION_TOTALS),
    (sa.monthly_sales, q.MONTHLY_FEATURE_DAY_TOTALS),
    (sa.monthly_category_sales, q.MONTHLY_CATEGORY_TOTALS),
    (sa.weekday_profile, q.WEEKDAY_MEANS),
    (sa.weekday_spine, q.WEEKDAY_SPINE),
    (sa.total_revenue, q.REVENUE_TOTALS),
    (sa.avg_daily_sales, q.DAILY_MEANS),
    (sa.category_count, q.CATEGORY_COUNT),
    (sa.distinct_categories, q.CATEGORY_LIST),
    (sa.ranked_totals, q.RANKED_CATEGORY_TOTALS),
    (sa.top_category, q.TOP_CATEGORY),
    (sa.holiday_season_flag, q.HOLIDAY_MONTHS),
    (sa.calendar_parts, q.CALENDAR_PARTS),
    (sa.iso_week, q.ISO_WEEKS),
    (sa.weekend_flag, q.WEEKEND_DAYS),
    (sa.month_cycle, q.MONTH_CYCLE),
    (sa.year_month, q.YEAR_MONTHS),
    (sa.day_name, q.DAY_NAMES),
    (sa.chronological_order, q.POSITIONS),
    (sa.lag_features, q.LAGS),
    (sa.rolling_means, q.ROLLING_MEANS),
    (sa.rolling_std, q.ROLLING_STD),
    (sa.trend_index, q.TREND),
    (sa.feature_matrix, q.FEATURES),
    (sa.causal_feature_matrix, q.CAUSAL_FEATURES),
    (sa.drop_warmup, q.FEATURE_DAYS),
    (sa.last_observed_date, q.SERIES_BOUNDS),
    (sa.recent_history, q.RECENT_DAYS),
    (sa.recent_volatility, q.RECENT_STD),
    (sa.moving_average, q.MOVING_AVERAGE),
    (sa.split_by_fraction, q.SPLIT_BY_FRACTION),
    (sa.split_by_days, q.SPLIT_BY_DAYS),
    (sa.series_daily_sales, q.SERIES_DAILY_TOTALS),
    (sa.series_feature_matrix, q.SERIES_FEATURES),
    (sa.series_last_observed_date, q.SERIES_BOUNDS_BY_KEY),
    (sa.series_recent_volatility, q.SERIES_RECENT_STD),
    (ev.metric_mae, evq.MAE_BY_MODEL),
    (ev.metric_rmse, evq.RMSE_BY_MODEL),
    (ev.metric_mape, evq.MAPE_BY_MODEL),
    (ev.metric_r2, evq.R2_BY_MODEL),
    (ev.model_leaderboard, evq.LEADERBOARD),
    (ev.best_model, evq.WINNERS),
    (ev.best_per_metric, evq.BEST_PER_METRIC),
    (ev.forecast_accuracy, evq.ACCURACY_BY_MODEL),
    (ev.clip_non_negative, evq.CLIPPED_PREDICTIONS),
    (ev.forecast_summary, evq.FORECAST_SUMMARY),
    (ev.forecast_band, evq.FORECAST_BAND),
    (fj.design_matrix, q.DESIGN_ROWS),
    (fj.future_dates, q.HORIZON_DATES),
    (pb.clean_lines_job, q.CLEAN_LINES),
    (pb.forecast_csv_sink, evq.FORECAST_POINTS),
    (pb.run_evaluation_job, evq.WINNERS),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    df = job(spark, folder)
    cols, expected = duck(folder, sql)
    assert df.columns == cols
    problem = same_rows([tuple(r) for r in df.collect()], expected, rel=1e-9)
    assert problem is None, problem

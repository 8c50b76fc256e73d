"""Modelling and forecasting jobs over the ``order_lines`` table and the
``candidate_models`` registry: fits, holdout scores, winners, recursive
forecasts, and the report and dashboard runs with their published tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.config import BAND_WIDTH, HORIZON, MIN_FORECAST_DAYS
from salescast.ml import fit as ft
from salescast.ml import recursive as rc
from salescast.ml.candidates import Candidate, load_registry
from salescast.ml.evaluate import CAUSAL, DASHBOARD, REPORT, Evaluation, Preset, evaluate, single_winner
from salescast.operators import breakdowns as bd
from salescast.operators import forecasts as fc
from salescast.operators import series as sr
from salescast.operators.scalars import one_row, with_row
from salescast.plans import sales
from salescast.session import run_folder
from salescast.plans.publish import table_location
from salescast.sources.csv_files import read_csv, write_csv
from salescast.sources.tables import candidate_models

SERIES_KEYS = sales.SERIES_KEYS


def registry(spark: SparkSession, folder: str) -> list[Candidate]:
    return load_registry(candidate_models(spark, folder))


def evaluation_of(st: sales.Stages, preset: Preset = REPORT,
                  families: Sequence[str] | None = None) -> Evaluation:
    reg = registry(st.spark, st.folder)
    if families is not None:
        reg = [c for c in reg if c.family in families]
    return evaluate(st.features(preset.mode), reg, preset)


def evaluation(spark: SparkSession, folder: str, preset: Preset = REPORT,
               families: Sequence[str] | None = None) -> Evaluation:
    return evaluation_of(sales.Stages(spark, folder), preset, families)


def forecast_with(f: ft.Fitted, features: DataFrame, keys: Sequence[str] = (), mode: str = "inclusive",
                  horizon: int = HORIZON, on_short: str = "raise") -> DataFrame:
    """Recursive forecast of every series with one fitted model, on the
    features it was fitted on: ``(*keys, model, step, date, forecasted_sales)``."""
    spark = features.sparkSession
    state = rc.history_state(features, keys, mode, on_short)
    params = ft.export_model(f, spark)
    if params["kind"] == "linear":
        out = rc.linear_rollout(state, params, keys, horizon, mode, f.cols)
        return out.select(*keys, F.lit(f.name).alias("model"), "step", "date", "forecasted_sales")
    return rc.model_rollout(state.withColumn("model", F.lit(f.name)), {f.name: params}, keys, horizon, mode, cols=f.cols)


# Design matrix and single fits ----------------------------------------------

def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ft.design_matrix(sales.features(spark, folder))


def _fit_one(spark: SparkSession, folder: str, family: str) -> DataFrame:
    ev = evaluation(spark, folder, REPORT, families=(family,))
    return ev.predictions.select("date", "actual", "prediction")


def fit_linear(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_one(spark, folder, "linear")


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_one(spark, folder, "forest")


def fit_gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_one(spark, folder, "boosting")


def predict_holdout(spark: SparkSession, folder: str, preset: Preset = REPORT) -> DataFrame:
    ev = evaluation(spark, folder, preset)
    return ev.predictions.select("model", "date", "actual", "prediction", "clipped")


# Forecast building blocks -----------------------------------------------------

def future_dates(spark: SparkSession, folder: str) -> DataFrame:
    origin = sr.last_observed_date(sales.daily(spark, folder))
    return fc.future_dates(origin, HORIZON)


def next_step_features(spark: SparkSession, folder: str) -> DataFrame:
    state = rc.history_state(sales.features(spark, folder))
    return rc.next_step_features(state)


def recursive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    st = sales.Stages(spark, folder)
    ev = evaluation_of(st, REPORT, families=("linear",))
    return forecast_with(ev.fitted[0], st.features()).select("date", "forecasted_sales")


def causal_recursive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    st = sales.Stages(spark, folder)
    ev = evaluation_of(st, CAUSAL, families=("linear",))
    return forecast_with(ev.fitted[0], st.features("causal"), mode="causal").select("date", "forecasted_sales")


def tree_recursive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    st = sales.Stages(spark, folder)
    ev = evaluation_of(st, REPORT, families=("forest", "boosting"))
    state = rc.history_state(st.features())
    exported = {f.name: ft.export_model(f, spark) for f in ev.fitted}
    # One state row per fitted tree model: the registry is fixed and small.
    per_model = state.withColumn("model", F.explode(F.array(*[F.lit(n) for n in exported])))
    out = rc.model_rollout(per_model, exported)
    return out.select("model", "date", "forecasted_sales")


def causal_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The candidates on the report holdout, fitted and scored once on the
    inclusive features and once on the causal ones.

    Inclusive rolling frames contain the day being predicted, so their test
    scores are optimistic; the gap to the causal scores measures that
    leakage. One row per model: both RMSE and MAPE, the gap in RMSE, and
    the causal winner by RMSE (ties to the lower ``model_order``).
    """
    st = sales.Stages(spark, folder)
    inclusive = evaluation_of(st, REPORT).leaderboard.select(
        "model", F.col("rmse").alias("inclusive_rmse"), F.col("mape").alias("inclusive_mape"))
    ev = evaluation_of(st, CAUSAL)
    best = ev.winners.select(F.col("model").alias("_best"))
    causal = with_row(ev.leaderboard, best)
    return causal.join(inclusive, "model", "left").select(
        "model", "model_order",
        F.col("rmse").alias("causal_rmse"), F.col("mape").alias("causal_mape"),
        "inclusive_rmse", "inclusive_mape",
        (F.col("rmse") - F.col("inclusive_rmse")).alias("rmse_gap"),
        F.coalesce(F.col("model") == F.col("_best"), F.lit(False)).alias("is_best"),
    )

# The report run ------------------------------------------------------------------

@dataclass
class ReportRun:
    forecast: DataFrame        # date, forecasted_sales
    metrics: DataFrame         # model, model_order, mae, rmse, mape, r2
    summary: DataFrame         # best_model, total_revenue, avg_daily_sales, top_category
    folder: str


def business_summary_of(st: sales.Stages, best: str) -> DataFrame:
    spark, daily = st.spark, st.daily
    revenue = st.revenue()
    mean = bd.avg_daily_sales(daily, sr.feature_days(daily)).select("avg_daily_sales")
    top = bd.top_category(st.category_sales()).select(F.col("category").alias("top_category"))
    return one_row(spark, revenue, mean, top).select(
        F.lit(best).alias("best_model"), "total_revenue", "avg_daily_sales", "top_category"
    )


def report_run(spark: SparkSession, folder: str, out: str | None = None) -> ReportRun:
    """Clean, features, 80/20 holdout, three fits, pick by RMSE, forecast 90
    days with the winner (not refitted), and publish the metrics table, the
    forecast CSV and the summary row under ``out``."""
    out = out or table_location(spark, "report", folder)
    st = sales.Stages(spark, folder)
    ev = evaluation_of(st, REPORT)
    best = single_winner(ev)
    forecast = forecast_with(best, st.features()).select("date", "forecasted_sales")
    metrics = ev.leaderboard.select("model", "model_order", "mae", "rmse", "mape", "r2")
    metrics.coalesce(1).write.mode("overwrite").parquet(out + "/metrics")
    write_csv(forecast.orderBy("date"), out + "/forecast", single_file=True)
    summary = business_summary_of(st, best.name)
    summary.write.mode("overwrite").parquet(out + "/summary")
    return ReportRun(
        forecast=read_csv(spark, out + "/forecast", "date DATE, forecasted_sales DOUBLE"),
        metrics=spark.read.parquet(out + "/metrics"),
        summary=spark.read.parquet(out + "/summary"),
        folder=out,
    )


def report_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return report_run(spark, folder).forecast


def business_summary(spark: SparkSession, folder: str) -> DataFrame:
    st = sales.Stages(spark, folder)
    return business_summary_of(st, single_winner(evaluation_of(st, REPORT)).name)


# The dashboard run ---------------------------------------------------------------

@dataclass
class DashboardRun:
    forecast: DataFrame        # date, forecasted_sales, band_lower, band_upper
    kpis: DataFrame
    timeline: DataFrame        # series, date, value
    breakdowns: dict
    folder: str


def _dashboard_parts(st: sales.Stages):
    ev = evaluation_of(st, DASHBOARD)
    best = single_winner(ev)
    feats = st.features()
    days = feats.select("date", "total_sales")
    recent = sr.recent_history(days)
    vol = sr.recent_volatility(recent).select(F.col("recent_std").alias("sd"))
    fcst = forecast_with(best, feats).select("date", "forecasted_sales")
    banded = fc.with_band(fcst, vol, width=BAND_WIDTH).select(
        "date", "forecasted_sales", "band_lower", "band_upper"
    )
    return ev, best, feats, days, recent, banded


def kpis_of(st: sales.Stages, ev: Evaluation, best: ft.Fitted, days: DataFrame,
            forecast: DataFrame) -> DataFrame:
    rev = days.agg(
        F.sum("total_sales").cast("decimal(28,4)").alias("total_revenue"),
        (F.sum("total_sales").cast("double") / F.count(F.lit(1)).cast("double")).alias("avg_daily_sales"),
    )
    cats = st.category_count()
    score = ev.leaderboard.where(F.col("model") == best.name).select(
        F.col("model").alias("best_model"), F.col("mape").alias("best_mape"), F.col("r2").alias("best_r2"),
        (F.lit(100.0) - F.col("mape")).alias("accuracy"),
    )
    fsum = forecast.agg(
        F.sum("forecasted_sales").alias("forecast_total"),
        F.min("date").alias("forecast_start"), F.max("date").alias("forecast_end"),
    ).withColumn("forecast_mean", F.col("forecast_total") / F.lit(float(HORIZON)))
    return one_row(st.spark, rev, cats, score, fsum).select(
        "total_revenue", "avg_daily_sales", "categories", "best_model", "best_mape", "best_r2",
        "accuracy", "forecast_total", "forecast_mean", "forecast_start", "forecast_end",
    )


def timeline_of(ev: Evaluation, best: ft.Fitted, days: DataFrame, recent: DataFrame,
                forecast: DataFrame) -> DataFrame:
    """History, moving average, holdout and forecast with band in long form."""
    ma = sr.moving_average(recent)

    def part(df: DataFrame, label: str, col: str) -> DataFrame:
        return df.select(F.lit(label).alias("series"), "date", F.col(col).cast("double").alias("value"))

    test = ev.predictions.where(F.col("model") == best.name)
    parts = [
        part(days, "history", "total_sales"),
        part(ma, "moving_average", "ma_7"),
        part(test, "test_actual", "actual"),
        part(test, "test_prediction", "clipped"),
        # one pass over the forecast gives all three of its lines
        forecast.withColumnRenamed("forecasted_sales", "forecast").select("date", F.explode(F.array(*[
            F.struct(F.lit(c).alias("series"), F.col(c).cast("double").alias("value"))
            for c in ("forecast", "band_lower", "band_upper")
        ])).alias("point")).select("point.series", "date", "point.value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_run(spark: SparkSession, folder: str, out: str | None = None) -> DashboardRun:
    """91-day date holdout, clipped scoring, pick by MAPE, 90-day forecast
    with a band, and the KPI, timeline and breakdown tables, published under
    ``out``."""
    out = out or run_folder(spark, "dashboard")
    st = sales.Stages(spark, folder)
    ev, best, feats, days, recent, banded = _dashboard_parts(st)
    banded.coalesce(1).write.mode("overwrite").parquet(out + "/forecast")
    forecast = spark.read.parquet(out + "/forecast")
    kpis = kpis_of(st, ev, best, days, forecast)
    kpis.write.mode("overwrite").parquet(out + "/kpis")
    timeline = timeline_of(ev, best, days, recent, forecast)
    timeline.write.mode("overwrite").parquet(out + "/timeline")
    breakdowns = {
        "monthly": bd.monthly_sales(days),
        "weekday": bd.weekday_spine(days),
        "category": bd.ranked_totals(st.category_sales()),
        "monthly_category": st.monthly_category_sales(),
    }
    for name, df in breakdowns.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return DashboardRun(
        forecast=forecast,
        kpis=spark.read.parquet(out + "/kpis"),
        timeline=spark.read.parquet(out + "/timeline"),
        breakdowns={n: spark.read.parquet(f"{out}/{n}") for n in breakdowns},
        folder=out,
    )


def dashboard_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard_run(spark, folder).forecast


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    st = sales.Stages(spark, folder)
    ev, best, feats, days, recent, banded = _dashboard_parts(st)
    return kpis_of(st, ev, best, days, banded)


def forecast_timeline(spark: SparkSession, folder: str) -> DataFrame:
    ev, best, feats, days, recent, banded = _dashboard_parts(sales.Stages(spark, folder))
    return timeline_of(ev, best, days, recent, banded)


# Many series ------------------------------------------------------------------------

def series_evaluation(st: sales.Stages) -> Evaluation:
    return evaluate(st.series_features(), registry(st.spark, st.folder), REPORT, keys=SERIES_KEYS)


def series_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    ev = series_evaluation(sales.Stages(spark, folder))
    board = ev.leaderboard.join(ev.winners.select(*SERIES_KEYS, F.col("model").alias("_best")),
                                list(SERIES_KEYS), "left")
    return board.select(
        *SERIES_KEYS, "model", "model_order", "rmse", "mape",
        F.coalesce(F.col("model") == F.col("_best"), F.lit(False)).alias("is_best"),
    )


def series_forecasts(ev: Evaluation) -> DataFrame:
    """``category, region, date, model, forecasted_sales``: 90 days per series
    from its own feature-day history with its own winner.

    Series with fewer than 30 feature days have no state and are left out;
    each fitted model steps only the series it won.
    """
    spark = ev.labelled.sparkSession
    feats = ev.labelled.select(*SERIES_KEYS, "date", "total_sales", "trend")
    state = rc.history_state(feats, SERIES_KEYS, on_short="drop").join(
        ev.winners.select(*SERIES_KEYS, "model"), list(SERIES_KEYS)
    )
    exported = {f.name: ft.export_model(f, spark) for f in ev.fitted}
    parts = []
    for f in ev.fitted:
        rows = state.where(F.col("model") == f.name)
        params = exported[f.name]
        if params["kind"] == "linear":
            part = rc.linear_rollout(rows, params, SERIES_KEYS, cols=f.cols).withColumn("model", F.lit(f.name))
        else:
            part = rc.model_rollout(rows, {f.name: params}, SERIES_KEYS, cols=f.cols)
        parts.append(part.select(*SERIES_KEYS, "date", "model", "forecasted_sales"))
    forecast = parts[0]
    for p in parts[1:]:
        forecast = forecast.unionByName(p)
    return forecast


def series_dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's KPI row for every category and region series at once.

    The dashboard preset on the pooled series: each candidate is fitted once
    on every series' training rows (all but the last 91 calendar days of
    each series), test predictions are floored at zero, and each series'
    winner has the lowest MAPE (ties to the lower ``model_order``). Per
    series: revenue and mean daily sales over its feature days, its winner
    with MAPE, R² and accuracy (100 - MAPE), and the total, mean per day and
    dates of its 90-day forecast. Series too short to forecast keep NULL
    forecast figures. All parts are per-series tables joined on the keys.
    """
    st = sales.Stages(spark, folder)
    keys = list(SERIES_KEYS)
    ev = evaluate(st.series_features(), registry(spark, folder), DASHBOARD, keys=SERIES_KEYS)
    days = ev.labelled.groupBy(*keys).agg(
        F.sum("total_sales").cast("decimal(28,4)").alias("total_revenue"),
        (F.sum("total_sales").cast("double") / F.count(F.lit(1)).cast("double")).alias("avg_daily_sales"),
        F.count(F.lit(1)).alias("feature_days"),
    )
    scores = ev.winners.select(*keys, F.col("model").alias("best_model")).join(
        ev.leaderboard.select(*keys, F.col("model").alias("best_model"),
                              F.col("mape").alias("best_mape"), F.col("r2").alias("best_r2")),
        [*keys, "best_model"], "left",
    ).withColumn("accuracy", F.lit(100.0) - F.col("best_mape"))
    totals = series_forecasts(ev).groupBy(*keys).agg(
        F.sum("forecasted_sales").alias("forecast_total"),
        F.min("date").alias("forecast_start"), F.max("date").alias("forecast_end"),
    ).withColumn("forecast_mean", F.col("forecast_total") / F.lit(float(HORIZON)))
    return days.join(scores, keys, "left").join(totals, keys, "left").select(
        *keys, "total_revenue", "avg_daily_sales", "feature_days", "best_model", "best_mape", "best_r2",
        "accuracy", "forecast_total", "forecast_mean", "forecast_start", "forecast_end",
    )


@dataclass
class SeriesRun:
    forecast: DataFrame    # category, region, date, model, forecasted_sales
    metrics: DataFrame     # per series and model
    skipped: DataFrame     # series too short to forecast
    folder: str


def series_run(spark: SparkSession, folder: str, out: str | None = None) -> SeriesRun:
    """Forecast every category and region series with its own winner.

    Candidates are fitted once on all series pooled; each series is scored
    on its own test rows and forecast from its own feature-day history.
    Series with fewer than 60 observed days are skipped and listed.
    """
    out = out or run_folder(spark, "series")
    st = sales.Stages(spark, folder)
    ev = series_evaluation(st)
    forecast = series_forecasts(ev)
    forecast.write.mode("overwrite").parquet(out + "/forecast")
    ev.leaderboard.write.mode("overwrite").parquet(out + "/metrics")
    bounds = sr.last_observed_date(st.series_daily, keys=SERIES_KEYS)
    bounds.where(F.col("observed_days") < MIN_FORECAST_DAYS).write.mode("overwrite").parquet(out + "/skipped")
    return SeriesRun(
        forecast=spark.read.parquet(out + "/forecast"),
        metrics=spark.read.parquet(out + "/metrics"),
        skipped=spark.read.parquet(out + "/skipped"),
        folder=out,
    )


def series_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return series_run(spark, folder).forecast

"""Backtests, bands, stored models, chosen features and procurement plans, with few trees to a model."""

import dataclasses
import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast.config import FEATURE_COLUMNS, HORIZON, KNOWN_BEFORE
from salescast.functions.parsing import parse_date
from salescast.ml.series_linear import least_squares
from salescast.operators import series as sr
from salescast.plans import backtests as bt
from salescast.plans import forecasting as fj
from salescast.plans import planning as pl
from salescast.plans import sales
from salescast.session import run_folder
from salescast.sources.tables import order_lines, table_path


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    full = fj.registry

    def small(spark, folder):
        return [dataclasses.replace(c, params={**c.params, "n_estimators": 3}) for c in full(spark, folder)]

    for module in (fj, bt, pl):
        monkeypatch.setattr(module, "registry", small)


def known_until(spark, folder, last):
    """A data folder that has the order lines up to a day only."""
    out = run_folder(spark, "test_known")
    lines = order_lines(spark, folder)
    lines.where(parse_date("order_date") <= F.lit(last)).write.parquet(table_path(out, "order_lines"))
    fj.candidate_models(spark, folder).write.parquet(table_path(out, "candidate_models"))
    return out


def values(df, *by):
    return {tuple(r[c] for c in by): r for r in df.collect()}


def test_chosen_features(spark, sf0001):
    run = pl.chosen_features(spark, sf0001)
    made = values(run.forecast, "model", "date")
    assert len(made) == 3 * HORIZON and all(r.forecasted_sales >= 0 for r in made.values())
    best = min(run.metrics.collect(), key=lambda r: (r.rmse, r.model_order)).model
    assert {m for (m, _), r in made.items() if r.is_best} == {best}
    turned = values(pl.chosen_features(spark, sf0001, KNOWN_BEFORE[::-1]).forecast, "model", "date")
    every = values(pl.chosen_features(spark, sf0001, FEATURE_COLUMNS).forecast, "model", "date")
    linear = values(fj.recursive_forecast(spark, sf0001), "date")
    for (model, date), r in made.items():
        if model == "Linear Regression":
            assert turned[model, date].forecasted_sales == pytest.approx(r.forecasted_sales, rel=1e-6)
            assert every[model, date].forecasted_sales == pytest.approx(linear[date,].forecasted_sales, rel=1e-6, abs=1e-6)


@pytest.mark.parametrize("cols", [(), ("day", "sales"), ("lag_1", "day", "lag_1")])
def test_bad_feature_lists_are_refused(spark, cols):
    with pytest.raises(ValueError, match="features"):
        pl.chosen_features(spark, "/no/such/folder", cols)


def test_backtest_knows_the_past_only(spark, sf0001):
    run = bt.rolling_backtest(spark, sf0001)
    made = run.forecast.collect()
    daily = values(sales.daily_sales(spark, sf0001), "date")
    assert len({r.origin for r in made}) + run.skipped.count() == bt.BACKTESTS
    for r in made:
        assert r.origin < r.date <= r.origin + dt.timedelta(days=HORIZON) and r.actual == daily[r.date,].total_sales
    assert all(len({r.model for r in made if r.origin == o and r.picked}) == 1 for o in {r.origin for r in made})
    origin = max(r.origin for r in made)
    then = fj.report_run(spark, known_until(spark, sf0001, origin)).forecast
    for r in then.collect():
        for m in made:
            if m.picked and m.origin == origin and m.date == r.date:
                assert m.forecasted_sales == pytest.approx(r.forecasted_sales, rel=1e-6)


def test_stored_model_forecasts_without_training(spark, sf0001, monkeypatch):
    path = run_folder(spark, "test_model")
    with pytest.raises(ValueError, match="no model is stored"):
        pl.forecast_with_stored(spark, sf0001, path)
    pl.store_winner(spark, sf0001, path)
    monkeypatch.setattr(pl, "evaluate", None)
    made = pl.forecast_with_stored(spark, sf0001, path)
    until = {r.trained_until for r in made.collect()}
    last = sales.last_observed_date(spark, sf0001).first().last_date
    assert len(until) == 1 and made.count() == HORIZON and max(until) <= last - dt.timedelta(days=pl.MODEL_AGE)
    known = known_until(spark, sf0001, until.pop())
    report, stored = (values(df, "date") for df in (fj.report_run(spark, known).forecast, pl.forecast_with_stored(spark, known, path)))
    assert report.keys() == stored.keys()
    assert all(stored[d].forecasted_sales == pytest.approx(r.forecasted_sales, rel=1e-6) for d, r in report.items())


def test_procurement_plan_adds_up(spark, sf0001):
    plan = pl.procurement_plan_job(spark, sf0001).collect()
    total = fj.report_run(spark, sf0001).forecast.agg(F.sum("forecasted_sales")).first()[0]
    assert sum(r.planned_sales for r in plan) == pytest.approx(total)
    ratios = [r.planned_units / float(r.recent_units) for r in plan if r.recent_units]
    assert max(ratios) == pytest.approx(min(ratios))


def test_every_series_gets_its_own_least_squares(spark, sf001):
    run = bt.series_linear(spark, sf001)
    daily = sales.series_daily(spark, sf001)
    made = values(run.forecast, "category", "region", "date")
    rows = sr.feature_matrix(daily, sales.SERIES_KEYS, mode="causal").where("category = 'Furniture' and region = 'West'").orderBy("date").collect()
    X = np.array([[float(r[c]) for c in FEATURE_COLUMNS] for r in rows])
    y = np.array([float(r.total_sales) for r in rows])
    n = int(0.8 * len(y))
    fit, *_ = np.linalg.lstsq(np.column_stack([X[:n], np.ones(n)]), y[:n], rcond=None)
    score = values(run.scores, "category", "region")["Furniture", "West"]
    errors = y[n:] - np.column_stack([X[n:], np.ones(len(y) - n)]) @ fit
    assert score.mae == pytest.approx(np.abs(errors).mean(), rel=1e-5)
    skipped = values(run.skipped, "category", "region")
    assert skipped and not skipped.keys() & {k[:2] for k in made} and all(r.observed_days < 60 for r in skipped.values())


def test_the_smallest_of_equally_good_fits():
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(2, 50))
    coef, intercept = least_squares(np.column_stack([a, 2 * a, np.full(50, 7.0), b * 1e5]), 3 + 5 * a - b)
    assert coef == pytest.approx([1, 2, 0, -1e-5]) and intercept == pytest.approx(3)
    few = rng.normal(size=(4, 9))
    coef, intercept = least_squares(few, few[:, 0])
    centred = few - few.mean(axis=0)
    assert coef == pytest.approx(np.linalg.pinv(centred) @ (few[:, 0] - few[:, 0].mean()))


def test_measured_band(spark, sf0001):
    band = bt.measured_band(spark, sf0001)
    made, plain = values(band.forecast, "date"), values(fj.causal_recursive_forecast(spark, sf0001), "date")
    assert made.keys() == plain.keys() and {r.days_ahead for r in made.values()} == set(range(1, HORIZON + 1))
    for date, r in made.items():
        assert r.forecasted_sales == pytest.approx(plain[date].forecasted_sales, rel=1e-5, abs=1e-4)
        assert r.errors == 0 or r.band_lower <= r.band_upper
    assert all(0 <= r.coverage <= 1 for r in band.coverage.collect())


def test_band_edges_are_errors_that_were_made(spark):
    rows = spark.createDataFrame([(n, [float(i) for i in range(n, 0, -1)]) for n in (1, 39, 40, 41, 104)], "n int, errors array<double>")
    lower, upper = bt._edges(F.col("errors"))
    assert [tuple(r) for r in rows.select("n", lower, upper).collect()] == [(1, 1, 1), (39, 1, 39), (40, 1, 39), (41, 2, 40), (104, 3, 102)]

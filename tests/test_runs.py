"""Run-level summaries over fitted models: the fixed figures agree with
DuckDB, the model-dependent ones obey their invariants."""

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from salescast import session
from salescast.config import HORIZON
from salescast.ml.evaluate import DASHBOARD, REPORT
from salescast.plans import forecasting as fj
from salescast.plans import sales_sql as q

from .sqlcheck import duck


def _one(folder, sql):
    cols, rows = duck(folder, sql)
    assert len(rows) == 1
    return dict(zip(cols, rows[0]))


def _last_date(folder):
    return _one(folder, q.SERIES_BOUNDS)["last_date"]


@pytest.fixture(scope="module")
def report(spark, sf0001):
    return fj.evaluation(spark, sf0001, REPORT)


def test_business_summary(spark, sf0001, report):
    rows = fj.business_summary(spark, sf0001).collect()
    assert len(rows) == 1
    got = rows[0].asDict()
    assert list(got) == ["best_model", "total_revenue", "avg_daily_sales", "top_category"]
    assert got["total_revenue"] == _one(sf0001, q.REVENUE_TOTALS)["total_revenue"]
    assert got["avg_daily_sales"] == pytest.approx(_one(sf0001, q.DAILY_MEANS)["avg_daily_sales"], rel=1e-12)
    assert got["top_category"] == _one(sf0001, q.TOP_CATEGORY)["category"]
    board = {r["model"]: (r["rmse"], r["model_order"]) for r in report.leaderboard.collect()}
    assert got["best_model"] == min(board, key=lambda m: board[m])


def test_dashboard_kpis(spark, sf0001):
    rows = fj.dashboard_kpis(spark, sf0001).collect()
    assert len(rows) == 1
    got = rows[0].asDict()
    fixed = _one(sf0001, q.REVENUE_TOTALS)
    assert got["total_revenue"] == fixed["feature_days_revenue"]
    assert got["avg_daily_sales"] == pytest.approx(_one(sf0001, q.DAILY_MEANS)["feature_days_avg"], rel=1e-12)
    assert got["categories"] == _one(sf0001, q.CATEGORY_COUNT)["categories"]
    last = _last_date(sf0001)
    assert got["forecast_start"] == last + dt.timedelta(days=1)
    assert got["forecast_end"] == last + dt.timedelta(days=HORIZON)
    assert got["forecast_total"] >= 0
    assert got["forecast_mean"] == pytest.approx(got["forecast_total"] / HORIZON, rel=1e-12)
    assert got["accuracy"] == pytest.approx(100.0 - got["best_mape"], rel=1e-12)
    board = {r["model"]: r for r in fj.evaluation(spark, sf0001, DASHBOARD).leaderboard.collect()}
    assert got["best_mape"] == min(r["mape"] for r in board.values() if r["mape"] is not None)
    assert got["best_r2"] == board[got["best_model"]]["r2"]


def test_tree_recursive_forecast(spark, sf0001, report):
    rows = fj.tree_recursive_forecast(spark, sf0001).collect()
    families = {f.name: f.candidate.family for f in report.fitted}
    tree_models = {n for n, fam in families.items() if fam in ("forest", "boosting")}
    assert {r["model"] for r in rows} == tree_models
    last = _last_date(sf0001)
    want = [last + dt.timedelta(days=i) for i in range(1, HORIZON + 1)]
    top_label = report.labelled.where("split = 'train'").agg({"label": "max"}).first()[0]
    for name in tree_models:
        mine = sorted((r for r in rows if r["model"] == name), key=lambda r: r["date"])
        assert [r["date"] for r in mine] == want
        assert all(r["forecasted_sales"] >= 0 for r in mine)
        if families[name] == "forest":
            assert all(r["forecasted_sales"] <= top_label + 1e-9 for r in mine)


def test_causal_model_selection(spark, sf0001, report):
    rows = fj.causal_model_selection(spark, sf0001).collect()
    inclusive = {r["model"]: r["rmse"] for r in report.leaderboard.collect()}
    assert {r["model"] for r in rows} == set(inclusive)
    for r in rows:
        assert r["inclusive_rmse"] == inclusive[r["model"]]
        assert r["rmse_gap"] == pytest.approx(r["causal_rmse"] - r["inclusive_rmse"], rel=1e-12)
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1
    assert best[0]["causal_rmse"] == min(r["causal_rmse"] for r in rows)


def test_threads_ship_the_package_once(spark, monkeypatch):
    """A second archive of the same name can fail while Spark still copies the first."""
    shipped = []
    monkeypatch.setattr(session, "_SHIPPED", set())
    monkeypatch.setattr(type(spark.sparkContext), "addPyFile", lambda self, path: (time.sleep(0.2), shipped.append(path)))
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda _: session.ship_package(spark), range(8)))
    assert len(shipped) == 1

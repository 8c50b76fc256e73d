"""Forecast jobs: the linear recursion against a plain-Python recursion over
the same history and coefficients, and the invariants of the report,
dashboard, timeline and many-series runs."""

import datetime as dt
import glob
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from salescast.config import BAND_WIDTH, FEATURE_COLUMNS, HORIZON, MIN_FORECAST_DAYS
from salescast.ml import fit as ft
from salescast.ml.evaluate import REPORT
from salescast.plans import forecasting as fj
from salescast.plans import sales_sql as q
from salescast.session import local_path

from .sqlcheck import duck


def _rows(folder, sql):
    cols, rows = duck(folder, sql)
    return [dict(zip(cols, r)) for r in rows]


def _last_date(folder):
    return _rows(folder, q.SERIES_BOUNDS)[0]["last_date"]


def _horizon(last):
    return [last + dt.timedelta(days=i) for i in range(1, HORIZON + 1)]


def _features_of(day, h, std_divisor=7):
    """The 17 features of ``day`` from the whole history ``h``."""
    last7 = h[-7:]
    mean7 = sum(last7) / 7
    return {
        "day": day.day, "month": day.month, "year": day.year, "dayofweek": day.weekday(),
        "quarter": (day.month - 1) // 3 + 1, "dayofyear": day.timetuple().tm_yday,
        "weekofyear": day.isocalendar()[1], "is_weekend": int(day.weekday() >= 5),
        "month_sin": math.sin(2 * math.pi * day.month / 12),
        "month_cos": math.cos(2 * math.pi * day.month / 12),
        "lag_1": h[-1], "lag_7": h[-7], "lag_30": h[-30],
        "rolling_mean_7": mean7, "rolling_mean_30": sum(h[-30:]) / 30,
        "rolling_std_7": math.sqrt(sum((v - mean7) ** 2 for v in last7) / std_divisor),
        "trend": len(h),
    }


def _brute_forecast(coef, intercept, history, last, std_divisor=7):
    h = list(history)
    out = []
    for day in _horizon(last):
        f = _features_of(day, h, std_divisor)
        p = intercept + sum(b * f[c] for b, c in zip(coef, FEATURE_COLUMNS))
        p = 0.0 if p < 0 else p
        out.append((day, p))
        h.append(p)
    return out


def test_linear_forecast_matches_plain_recursion(spark, sf0001):
    ev = fj.evaluation(spark, sf0001, REPORT, families=("linear",))
    params = ft.export_linear(ev.fitted[0])
    history = [float(r["total_sales"]) for r in sorted(_rows(sf0001, q.FEATURE_DAYS), key=lambda r: r["date"])]
    want = _brute_forecast([float(c) for c in params["coef"]], params["intercept"], history,
                           _last_date(sf0001))
    got = sorted((r["date"], r["forecasted_sales"]) for r in fj.recursive_forecast(spark, sf0001).collect())
    assert [d for d, _ in got] == [d for d, _ in want]
    for (_, g), (_, w) in zip(got, want):
        assert g == pytest.approx(w, rel=1e-9, abs=1e-6)


def test_report_forecast_job(spark, sf0001):
    run = fj.report_run(spark, sf0001)
    got = sorted(run.forecast.collect(), key=lambda r: r["date"])
    assert [r["date"] for r in got] == _horizon(_last_date(sf0001))
    assert all(r["forecasted_sales"] >= 0 for r in got)
    board = run.metrics.collect()
    assert set(run.metrics.columns) == {"model", "model_order", "mae", "rmse", "mape", "r2"}
    best = min(board, key=lambda r: (r["rmse"] is None, r["rmse"], r["model_order"]))
    assert run.summary.first()["best_model"] == best["model"]
    path = local_path(run.folder + "/forecast")
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    with open(files[0]) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "date,forecasted_sales"
    assert len(lines) == HORIZON + 1


def test_dashboard_forecast_and_timeline(spark, sf0001):
    sd = _rows(sf0001, q.RECENT_STD)[0]["recent_std"]
    last = _last_date(sf0001)
    fc = sorted(fj.dashboard_forecast_job(spark, sf0001).collect(), key=lambda r: r["date"])
    assert [r["date"] for r in fc] == _horizon(last)
    for r in fc:
        assert r["forecasted_sales"] >= 0
        assert r["band_lower"] == pytest.approx(r["forecasted_sales"] - BAND_WIDTH * sd, rel=1e-9, abs=1e-6)
        assert r["band_upper"] == pytest.approx(r["forecasted_sales"] + BAND_WIDTH * sd, rel=1e-9, abs=1e-6)

    series = defaultdict(dict)
    for r in fj.forecast_timeline(spark, sf0001).collect():
        series[r["series"]][r["date"]] = r["value"]
    assert set(series) == {"history", "moving_average", "test_actual", "test_prediction",
                           "forecast", "band_lower", "band_upper"}
    history = {r["date"]: float(r["total_sales"]) for r in _rows(sf0001, q.FEATURE_DAYS)}
    assert series["history"] == pytest.approx(history, rel=1e-12)
    ma = {r["date"]: r["ma_7"] for r in _rows(sf0001, q.MOVING_AVERAGE)}
    assert series["moving_average"] == pytest.approx(ma, rel=1e-9)
    test_days = {r["date"] for r in _rows(sf0001, q.SPLIT_BY_DAYS) if r["split"] == "test"}
    assert set(series["test_actual"]) == test_days == set(series["test_prediction"])
    assert all(series["test_actual"][d] == pytest.approx(history[d], rel=1e-12) for d in test_days)
    assert all(v >= 0 for v in series["test_prediction"].values())
    for name in ("forecast", "band_lower", "band_upper"):
        assert sorted(series[name]) == _horizon(last)
    for d, v in series["forecast"].items():
        assert series["band_upper"][d] - v == pytest.approx(BAND_WIDTH * sd, rel=1e-9)


def test_series_selection_and_forecast(spark, sf0001):
    sel = fj.series_model_selection(spark, sf0001).collect()
    by_series = defaultdict(list)
    for r in sel:
        by_series[(r["category"], r["region"])].append(r)
    winners = {}
    for key, rows in by_series.items():
        best = [r for r in rows if r["is_best"]]
        scored = [r for r in rows if r["rmse"] is not None]
        if not scored:
            assert not best
            continue
        assert len(best) == 1
        assert best[0]["model"] == min(scored, key=lambda r: (r["rmse"], r["model_order"]))["model"]
        winners[key] = best[0]["model"]

    bounds = {(r["category"], r["region"]): r for r in _rows(sf0001, q.SERIES_BOUNDS_BY_KEY)}
    fc = defaultdict(list)
    for r in fj.series_forecast_job(spark, sf0001).collect():
        fc[(r["category"], r["region"])].append(r)
    long_enough = {k for k, b in bounds.items() if b["observed_days"] >= MIN_FORECAST_DAYS and k in winners}
    assert set(fc) == long_enough
    for key, rows in fc.items():
        rows.sort(key=lambda r: r["date"])
        assert [r["date"] for r in rows] == _horizon(bounds[key]["last_date"])
        assert {r["model"] for r in rows} == {winners[key]}
        assert all(r["forecasted_sales"] >= 0 for r in rows)


def _by_fraction(rows):
    rows = sorted(rows, key=lambda r: r["date"])
    n = math.floor(len(rows) * 0.8)
    return rows[:n], rows[n:]


def _lstsq(train):
    X = np.array([[1.0] + [float(r[c]) for c in FEATURE_COLUMNS] for r in train])
    y = np.array([float(r["total_sales"]) for r in train])
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    return [float(b) for b in beta[1:]], float(beta[0])


def test_fit_linear_matches_lstsq(spark, sf0001):
    train, test = _by_fraction(_rows(sf0001, q.FEATURES))
    coef, b0 = _lstsq(train)
    got = {r["date"]: r for r in fj.fit_linear(spark, sf0001).collect()}
    assert set(got) == {r["date"] for r in test}
    for r in test:
        want = b0 + sum(b * float(r[c]) for b, c in zip(coef, FEATURE_COLUMNS))
        assert got[r["date"]]["prediction"] == pytest.approx(want, rel=1e-6, abs=1e-3)
        assert got[r["date"]]["actual"] == pytest.approx(float(r["total_sales"]), rel=1e-12)


def test_causal_forecast_matches_plain_recursion(spark, sf0001):
    train, _ = _by_fraction(_rows(sf0001, q.CAUSAL_FEATURES))
    coef, b0 = _lstsq(train)
    history = [float(r["total_sales"]) for r in sorted(_rows(sf0001, q.DAILY_TOTALS), key=lambda r: r["date"])]
    want = _brute_forecast(coef, b0, history, _last_date(sf0001), std_divisor=6)
    got = sorted((r["date"], r["forecasted_sales"]) for r in fj.causal_recursive_forecast(spark, sf0001).collect())
    assert [d for d, _ in got] == [d for d, _ in want]
    for (_, g), (_, w) in zip(got, want):
        assert g == pytest.approx(w, rel=1e-6, abs=1e-3)


def test_predict_holdout(spark, sf0001):
    _, test = _by_fraction(_rows(sf0001, q.FEATURES))
    actual = {r["date"]: float(r["total_sales"]) for r in test}
    models = {r["model"] for r in _rows(sf0001, "SELECT model FROM candidate_models")}
    rows = fj.predict_holdout(spark, sf0001).collect()
    assert len(rows) == len(test) * len(models)
    assert {(r["model"], r["date"]) for r in rows} == {(m, d) for m in models for d in actual}
    for r in rows:
        assert r["actual"] == pytest.approx(actual[r["date"]], rel=1e-12)
        assert r["clipped"] == (0.0 if r["prediction"] < 0 else r["prediction"])


def test_causal_scores_come_from_causal_fits(spark, sf0001):
    # Run after the inclusive fits of this session, so a fit reused across
    # feature modes would show here.
    train, test = _by_fraction(_rows(sf0001, q.CAUSAL_FEATURES))
    coef, b0 = _lstsq(train)
    errors = [float(r["total_sales"]) - (b0 + sum(b * float(r[c]) for b, c in zip(coef, FEATURE_COLUMNS)))
              for r in test]
    rmse = math.sqrt(sum(e * e for e in errors) / len(errors))
    rows = {r["model"]: r for r in fj.causal_model_selection(spark, sf0001).collect()}
    linear = [m for m, r in rows.items() if r["model_order"] == 1]
    assert len(linear) == 1
    assert rows[linear[0]]["causal_rmse"] == pytest.approx(rmse, rel=1e-6)


def test_series_dashboard_kpis(spark, sf0001):
    per = defaultdict(list)
    for r in _rows(sf0001, q.SERIES_FEATURES):
        per[(r["category"], r["region"])].append(r["total_sales"])
    bounds = {(r["category"], r["region"]): r for r in _rows(sf0001, q.SERIES_BOUNDS_BY_KEY)}
    rows = {(r["category"], r["region"]): r for r in fj.series_dashboard_kpis(spark, sf0001).collect()}
    assert set(rows) == set(per)
    forecast_seen = False
    for key, values in per.items():
        r = rows[key]
        assert r["total_revenue"] == sum(values)
        assert r["feature_days"] == len(values)
        assert r["avg_daily_sales"] == pytest.approx(float(sum(values)) / len(values), rel=1e-12)
        if r["best_mape"] is not None:
            assert r["accuracy"] == pytest.approx(100.0 - r["best_mape"], rel=1e-12)
        if r["forecast_total"] is None:
            assert bounds[key]["observed_days"] < MIN_FORECAST_DAYS or r["best_model"] is None
            continue
        forecast_seen = True
        last = bounds[key]["last_date"]
        assert (r["forecast_start"], r["forecast_end"]) == (last + dt.timedelta(days=1),
                                                            last + dt.timedelta(days=HORIZON))
        assert r["forecast_total"] >= 0
        assert r["forecast_mean"] == pytest.approx(r["forecast_total"] / HORIZON, rel=1e-12)
    assert forecast_seen

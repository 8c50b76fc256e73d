"""Fits, model export and the recursive forecaster."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from salescast.config import FEATURE_COLUMNS
from salescast.ml import fit as ft
from salescast.ml import recursive as rc
from salescast.ml.candidates import Candidate
from salescast.ml.evaluate import REPORT, evaluate
from salescast.operators import series as sr
from salescast.operators.splits import split_by_fraction
from salescast.plans import sales
from salescast.plans.forecasting import forecast_with

from .test_features import ramp


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    feats = split_by_fraction(sales.features(spark, sf001))
    return ft.stable(ft.with_vector(feats))


def _matrix(df):
    pdf = df.select(*FEATURE_COLUMNS, "label").toPandas()
    return pdf[list(FEATURE_COLUMNS)].to_numpy(dtype=float), pdf["label"].to_numpy(dtype=float)


def test_linear_matches_lstsq(labelled):
    train, test = labelled.where("split = 'train'"), labelled.where("split = 'test'").orderBy("date")
    f = ft.fit_candidate(Candidate("Linear Regression", 1, "linear", {"fit_intercept": True}), train)
    got = np.array([r.prediction for r in f.predict(test).orderBy("date").collect()])
    X, y = _matrix(train)
    A = np.column_stack([np.ones(len(X)), X])
    beta = np.linalg.lstsq(A, y, rcond=None)[0]
    Xt, _ = _matrix(test)
    expected = np.column_stack([np.ones(len(Xt)), Xt]) @ beta
    assert np.max(np.abs(got - expected)) < 1e-3
    params = ft.export_linear(f)
    assert np.max(np.abs(ft.predict_exported(params, Xt) - got)) < 1e-6


@pytest.mark.parametrize("family,params", [
    ("forest", {"n_estimators": 15, "max_depth": 6, "random_state": 42}),
    ("boosting", {"n_estimators": 15, "max_depth": 3, "learning_rate": 0.05, "random_state": 42}),
])
def test_exported_trees_match_transform(spark, labelled, family, params):
    train, test = labelled.where("split = 'train'"), labelled.where("split = 'test'").orderBy("date")
    f = ft.fit_candidate(Candidate(family, 2, family, params), train)
    got = np.array([r.prediction for r in f.predict(test).orderBy("date").collect()])
    Xt, _ = _matrix(test)
    exported = ft.export_trees(f, spark)
    assert np.max(np.abs(ft.predict_exported(exported, Xt) - got)) < 1e-6
    if family == "forest":
        _, y = _matrix(train)
        assert got.min() >= y.min() and got.max() <= y.max()


def test_boosting_scales_every_tree(spark, labelled):
    """Three stages equal three library trees fitted by hand to the remainders, each counted at the learning rate."""
    train = labelled.where("split = 'train'")
    settings = {"n_estimators": 3, "max_depth": 2, "learning_rate": 0.05, "random_state": 42}
    f = ft.fit_candidate(Candidate("boosting", 3, "boosting", settings), train)
    assert list(f.model.treeWeights) == [0.05] * 3
    rows = train.select("date", "features", "label").toPandas().sort_values("date", ignore_index=True)
    expected = np.full(len(rows), rows["label"].mean())
    for _ in range(3):
        left = spark.createDataFrame(rows.assign(label=rows["label"] - expected).drop(columns="date")).coalesce(1)
        tree = DecisionTreeRegressor(maxDepth=2, seed=42).fit(left)
        expected += 0.05 * np.array([tree.predict(v) for v in rows["features"]])
    got = np.array([r.prediction for r in f.predict(train).orderBy("date").collect()])
    assert np.allclose(got, expected, rtol=1e-9)


def test_model_on_chosen_features(spark, sf001):
    """A model on two features forecasts 90 days that match a plain recursion on them."""
    features = sales.features(spark, sf001)
    candidate = Candidate("Linear Regression", 1, "linear", {"fit_intercept": True})
    f = evaluate(features, [candidate], REPORT, cols=("lag_1", "trend")).fitted[0]
    params = ft.export_linear(f)
    (on_last, on_trend), days = params["coef"], features.count()
    value, expected = float(features.orderBy(F.desc("date")).first()["total_sales"]), []
    for step in range(90):
        value = max(0.0, params["intercept"] + on_last * value + on_trend * (days + step))
        expected.append(value)
    got = [r.forecasted_sales for r in forecast_with(f, features).orderBy("step").collect()]
    assert got == pytest.approx(expected, rel=1e-9)


def test_oversized_model_is_refused(spark, labelled, monkeypatch):
    f = ft.fit_candidate(Candidate("forest", 2, "forest", {"n_estimators": 2, "max_depth": 2}), labelled)
    monkeypatch.setattr(ft, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="nodes"):
        ft.export_trees(f, spark)


def _state(spark, mode="inclusive", days=70):
    feats = sr.feature_matrix(ramp(spark, days=days), mode=mode)
    return rc.history_state(feats, mode=mode)


def _stub(**weights):
    coef = np.zeros(len(FEATURE_COLUMNS))
    for name, w in weights.items():
        if name != "intercept":
            coef[FEATURE_COLUMNS.index(name)] = w
    return {"kind": "linear", "coef": coef, "intercept": float(weights.get("intercept", 0.0))}


@pytest.mark.parametrize("weights,mode,expected", [
    ({"lag_1": 1.0, "intercept": 1.0}, "inclusive", [71, 72, 73]),
    ({"lag_1": -1.0, "intercept": 50.0}, "inclusive", [0, 50, 0]),
    ({"trend": 1.0}, "inclusive", [40, 41, 42]),
    ({"trend": 1.0}, "causal", [70, 71, 72]),
])
def test_stub_rollouts(spark, weights, mode, expected):
    state = _state(spark, mode)
    params = _stub(**weights)
    sql = rc.linear_rollout(state, params, horizon=3, mode=mode).orderBy("step").collect()
    assert [r.forecasted_sales for r in sql] == expected
    assert [r.date for r in sql] == [dt.date(2021, 2, 5) + dt.timedelta(days=i) for i in range(3)]
    pdf = rc.model_rollout(state.withColumn("model", F.lit("stub")), {"stub": params}, horizon=3, mode=mode)
    assert [r.forecasted_sales for r in pdf.orderBy("step").collect()] == expected


def test_next_step_features(spark):
    r = rc.next_step_features(_state(spark)).first()
    assert (r.date, r.dayofweek, r.weekofyear, r.lag_1, r.lag_7, r.lag_30) == (dt.date(2021, 2, 5), 4, 5, 70, 64, 41)
    assert (r.rolling_mean_7, r.rolling_mean_30, r.trend) == (67, 55.5, 40)
    assert r.rolling_std_7 == pytest.approx(2.0)


def test_fold_and_numpy_rollouts_agree(spark, labelled):
    train = labelled.where("split = 'train'")
    f = ft.fit_candidate(Candidate("Linear Regression", 1, "linear", {}), train)
    params = ft.export_linear(f)
    state = rc.history_state(labelled.drop("features", "label", "split"))
    a = [r.forecasted_sales for r in rc.linear_rollout(state, params).orderBy("step").collect()]
    b = [r.forecasted_sales for r in rc.model_rollout(state.withColumn("model", F.lit("m")), {"m": params})
         .orderBy("step").collect()]
    assert len(a) == 90 and min(a) >= 0
    assert np.max(np.abs(np.array(a) - np.array(b))) < 1e-6 * max(1.0, max(a))


def test_short_history(spark):
    feats = sr.feature_matrix(ramp(spark, days=59))
    with pytest.raises(Exception, match="cannot forecast"):
        rc.history_state(feats).collect()
    assert rc.history_state(feats, on_short="drop").count() == 0
    assert rc.history_state(sr.feature_matrix(ramp(spark, days=60))).count() == 1

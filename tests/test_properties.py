"""Properties: results ignore input order and partitioning, trees learn a
planted signal on held-out rows, and the hot paths run without Python."""

import datetime as dt
import random

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from salescast.config import CLEAN_COLUMNS
from salescast.ml import fit as ft
from salescast.ml import recursive as rc
from salescast.ml.candidates import Candidate
from salescast.operators import breakdowns as bd
from salescast.operators import cleaning as cl
from salescast.operators import series as sr
from salescast.sources.tables import order_lines


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _reshuffled(df, seed, parts):
    return df.orderBy(F.rand(seed)).repartition(parts, F.rand(seed + 1))


def test_results_ignore_order_and_partitioning(spark, sf0001):
    lines = order_lines(spark, sf0001)
    other = _reshuffled(lines, 11, 5)
    for job in (cl.clean_sales, lambda d: bd.daily_sales(cl.clean_sales(d)),
                lambda d: sr.feature_matrix(bd.daily_sales(cl.clean_sales(d), keys=("category", "region")),
                                            keys=("category", "region"))):
        assert _sorted(job(lines)) == _sorted(job(other))


_TEXT = {  # made-up export values, including the junk the cleaning rules reject
    "order_date": ["1/2/2017", "2017-01-02", "01/03/2017", "2017-02-30", "", "n/a"],
    "sales": ["10", "10.00", "2.5", "-3.25", "1e2", "abc", ""],
    "quantity": ["1", "2"],
    "discount": ["0", "0.2"],
    "profit": ["1.5", "-0.5"],
    "category": ["Furniture", "Technology", None],
    "region": ["East", "West"],
}


def _line(rng, row_id):
    base = {c: "x" for c in CLEAN_COLUMNS}
    base.update({k: rng.choice(v) for k, v in _TEXT.items()})
    base["row_id"] = row_id
    base["ship_date"] = base["order_date"]
    return base


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), copies=st.integers(1, 3), parts=st.integers(1, 4))
def test_daily_totals_ignore_repeats_and_order(spark, seed, copies, parts):
    rng = random.Random(seed)
    rows = [_line(rng, rng.randint(1, 6)) for _ in range(12)]
    schema = ", ".join(f"{c} {'BIGINT' if c == 'row_id' else 'STRING'}" for c in CLEAN_COLUMNS)
    once = spark.createDataFrame(rows, schema)
    many = spark.createDataFrame(rows * copies, schema)
    assert _sorted(bd.daily_sales(cl.clean_sales(once))) == \
        _sorted(bd.daily_sales(cl.clean_sales(_reshuffled(many, seed, parts))))


def test_trees_beat_the_mean_on_held_out_rows(spark):
    # Made-up rows with a planted signal: y = 5 * x0 + step(x1) + small noise.
    rng = np.random.default_rng(3)
    X = rng.uniform(0, 10, size=(400, 3))
    y = 5 * X[:, 0] + np.where(X[:, 1] > 5, 20.0, 0.0) + rng.normal(0, 0.5, 400)
    rows = [(Vectors.dense(x.tolist()), float(v)) for x, v in zip(X, y)]
    train = spark.createDataFrame(rows[:300], ["features", "label"])
    test = spark.createDataFrame(rows[300:], ["features", "label"])
    baseline = float(np.sqrt(np.mean((y[300:] - y[:300].mean()) ** 2)))
    for c in (Candidate("forest", 2, "forest", {"n_estimators": 20, "max_depth": 6, "random_state": 1}),
              Candidate("boosting", 3, "boosting", {"n_estimators": 30, "max_depth": 3, "learning_rate": 0.3,
                                                    "random_state": 1})):
        f = ft.fit_candidate(c, train)
        scored = f.predict(test).select("prediction", "label").collect()
        got = np.array([r.prediction for r in scored])
        want = np.array([r.label for r in scored])
        assert float(np.sqrt(np.mean((got - want) ** 2))) < 0.3 * baseline, c.family


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_hot_paths_run_without_python(spark, sf0001):
    daily = bd.daily_sales(cl.clean_sales(order_lines(spark, sf0001)))
    feats = sr.feature_matrix(daily)
    state = rc.history_state(feats)
    params = {"coef": [0.0] * 16 + [1.0], "intercept": 1.0}
    for df in (daily, feats, rc.linear_rollout(state, params)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan
    assert state.first()["last_date"] >= dt.date(2000, 1, 1)

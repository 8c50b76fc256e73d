"""Error metrics and model choice on small hand-made prediction tables."""

import pytest

from salescast.operators import metrics as mt

SCHEMA = "run_id bigint, series string, model string, actual double, prediction double"


def board(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    reg = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "model string, model_order int")
    return mt.model_leaderboard(df, reg)


def one(spark, actual, pred):
    rows = [(1, "s", "A", None if a is None else float(a), None if p is None else float(p))
            for a, p in zip(actual, pred)]
    return board(spark, rows).first()


def test_metric_values(spark):
    r = one(spark, [100, 200, 300, 400], [110, 180, 330, 400])
    assert (r.mae, r.mape, r.r2) == pytest.approx((15, 7.5, 0.972))
    assert r.rmse == pytest.approx(18.708287, abs=1e-6)
    r = one(spark, [0, 100], [10, 90])
    assert (r.mae, r.rmse, r.mape, r.zero_actuals, r.r2) == pytest.approx((10, 10, 10, 1, 0.96))
    r = one(spark, [5, 5], [5, 5])
    assert (r.mae, r.rmse, r.mape, r.r2) == (0, 0, 0, 1)
    r = one(spark, [5, 5], [5, 6])
    assert (r.mae, r.mape, r.r2) == pytest.approx((0.5, 10, 0))
    assert r.rmse == pytest.approx(0.707107, abs=1e-6)


def test_unused_rows(spark):
    r = one(spark, [float("nan"), None, 3.0], [1.0, 2.0, float("nan")])
    assert r.n_rows == 0 and r.mae is None and r.r2 is None


def test_presets_choose_differently(spark):
    rows = [(1, "s", "A", 10.0, 20.0), (1, "s", "A", 1000.0, 1000.0),
            (1, "s", "B", 10.0, 10.0), (1, "s", "B", 1000.0, 900.0)]
    w = mt.best_model(board(spark, rows)).first()
    assert (w.best_by_rmse, w.best_by_mape) == ("A", "B")


def test_ties_and_nulls(spark):
    rows = [(1, "s", m, 10.0, 12.0) for m in ("Z", "C", "B")] + [(1, "s", "A", None, 1.0)]
    w = mt.best_model(board(spark, rows)).first()
    assert w.best_by_rmse == "B"  # equal scores: lower order wins; NULL never wins; unlisted ranks last
    long = mt.best_per_metric(board(spark, rows)).where("metric = 'mae'").collect()
    assert [r.model for r in long if r.is_best] == ["B"]
    rows = [(2, "t", "A", None, 1.0), (2, "t", "B", None, 2.0)]
    w = mt.best_model(board(spark, rows)).first()
    assert w.best_by_rmse is None and w.best_rmse is None
    assert not any(r.is_best for r in mt.best_per_metric(board(spark, rows)).collect())


def test_clip_keeps_null_and_nan(spark):
    from salescast.functions.predictions import clip_non_negative

    df = spark.createDataFrame([(-1.0,), (2.0,), (None,), (float("nan"),)], "p double")
    got = [r[0] for r in df.select(clip_non_negative("p")).collect()]
    assert got[:3] == [0.0, 2.0, None] and got[3] != got[3]


def test_scores_do_not_depend_on_partitions(spark):
    import numpy as np

    from salescast.operators import metrics as mt

    rng = np.random.default_rng(4)
    errors = rng.normal(0, 1000, 60).tolist()
    rows = [(1, "ALL", m, 99.99, 99.99 + e) for m in ("A", "B") for e in errors] + [(1, "ALL", "C", 99.99, 100.99)] * 30
    rows += [(1, "ALL", "D", 5.0, float("inf")), (1, "ALL", "D", 1.0, 1e300)]
    tables = []
    for parts in (1, 3, 8):
        frame = spark.createDataFrame(rows, "run_id long, series string, model string, actual double, prediction double").repartition(parts)
        found = {r.model: r for r in mt.metric_table(frame, ("n_rows", "mae", "rmse", "mape", "r2")).collect()}
        assert found["A"][3:] == found["B"][3:] and found["C"].r2 == 0.0 and found["D"].rmse == float("inf")
        tables.append(found)
    assert tables[0] == tables[1] == tables[2]

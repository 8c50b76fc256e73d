"""Features of a 70-day ramp series, keyed and unkeyed, inclusive and causal."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salescast.operators import series as sr
from salescast.operators import splits as sp


def ramp(spark, days=70, start=dt.date(2020, 11, 27), step=1, key=None, scale=1):
    rows = [(start + dt.timedelta(days=i * step), i + 1) for i in range(days)]
    df = spark.createDataFrame(rows, "date date, v int").select(
        "date", (F.col("v") * scale).cast("decimal(28,4)").alias("total_sales"))
    return df if key is None else df.withColumn("k", F.lit(key))


def test_ramp_features(spark):
    f = {r["date"]: r for r in sr.feature_matrix(ramp(spark)).collect()}
    assert len(f) == 40
    first = f[dt.date(2020, 12, 27)]
    assert (first.dayofweek, first.weekofyear, first.lag_1, first.lag_7, first.lag_30) == (6, 52, 30, 24, 1)
    assert (first.rolling_mean_7, first.rolling_mean_30, first.trend) == (28, 16.5, 30)
    assert first.rolling_std_7 == pytest.approx(2.160247, abs=1e-6)
    ny = f[dt.date(2021, 1, 1)]
    assert (ny.dayofweek, ny.weekofyear, ny.lag_1, ny.rolling_mean_7, ny.trend) == (4, 53, 35, 33, 35)
    last = f[dt.date(2021, 2, 4)]
    assert (last.weekofyear, last.lag_30, last.rolling_mean_30, last.trend) == (5, 40, 55.5, 69)


def test_short_series(spark):
    assert sr.feature_matrix(ramp(spark, days=30)).count() == 0
    assert sr.feature_matrix(ramp(spark, days=31)).count() == 1


def test_rows_not_days(spark):
    a = sr.feature_matrix(ramp(spark)).drop("date").select("lag_1", "lag_7", "rolling_mean_7", "rolling_std_7")
    b = sr.feature_matrix(ramp(spark, step=2)).drop("date").select("lag_1", "lag_7", "rolling_mean_7", "rolling_std_7")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_keys_are_independent(spark):
    both = ramp(spark, key="a").unionByName(ramp(spark, key="b", scale=10))
    keyed = sr.feature_matrix(both, keys=("k",)).where("k = 'a'").drop("k")
    alone = sr.feature_matrix(ramp(spark))
    assert sorted(map(tuple, keyed.collect())) == sorted(map(tuple, alone.collect()))


def test_causal_frames_end_the_day_before(spark):
    f = {r["date"]: r for r in sr.feature_matrix(ramp(spark), mode="causal").collect()}
    first = f[dt.date(2020, 12, 27)]
    assert (first.rolling_mean_7, first.rolling_mean_30) == (27, 15.5)
    assert first.rolling_std_7 == pytest.approx(2.160247, abs=1e-6)


def test_splits(spark):
    feats = sr.feature_matrix(ramp(spark))
    frac = sp.split_by_fraction(feats).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in frac} == {"train": 32, "test": 8}
    days = sp.split_by_days(feats, days=7).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in days} == {"train": 32, "test": 8}
    spl = sp.split_by_fraction(feats).collect()
    assert max(r.date for r in spl if r.split == "train") < min(r.date for r in spl if r.split == "test")


def test_window_plan_is_fused(spark):
    plan = sr.feature_matrix(ramp(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") == 1
    assert "Python" not in plan

"""Recursive multi-day forecasting, parallel over series.

Each step needs the prediction of the step before, so the parallel
dimension is the series, not the horizon. Every series is reduced to one
state row: its last observed day, its history length and its last 30
values (a bounded array, whatever the length of the series). Then:

* a linear model is folded over the horizon inside the JVM with the
  higher-order ``aggregate`` function: its coefficients are literals of
  the expression, and no Python runs;
* tree ensembles are exported as node arrays (bounded by the model
  settings), broadcast, and every task steps a whole batch of series at
  once with NumPy inside ``mapInPandas``.

Each step builds the 17 features of the next calendar day from the history,
predicts, floors the prediction at zero and appends the floored value.

``mode="inclusive"`` (the default) matches those features: the history is
the trimmed feature-day series, the trend restarts at its length, and the
7-day deviation is the population one. ``mode="causal"`` continues the
trend at the full series length and uses the sample deviation, matching
causal training features.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.config import FEATURE_COLUMNS, HORIZON, LAGS, MAX_MODEL_BYTES, MEAN_WINDOWS, STD_WINDOW, WARMUP
from salescast.functions.calendar import calendar_features
from salescast.session import ship_package

TAIL = WARMUP


def history_state(features: DataFrame, keys: Sequence[str] = (), mode: str = "inclusive",
                  on_short: str = "raise") -> DataFrame:
    """One row per series: ``*keys, last_date, n, tail`` from feature rows.

    ``tail`` holds the last 30 values in date order; ``n`` is the history
    length the trend continues from. A series with fewer than 30 feature
    days cannot be forecast: ``on_short="raise"`` fails naming it,
    ``"drop"`` leaves it out.
    """
    desc = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    part = Window.partitionBy(*keys)
    x = features.select(
        *keys, "date", F.col("total_sales").cast("double").alias("y"),
        F.row_number().over(desc).alias("_rn"),
        F.count(F.lit(1)).over(part).alias("_rows"),
        F.max("trend").over(part).alias("_last_trend"),
    ).where(F.col("_rn") <= TAIL)
    state = x.groupBy(*keys).agg(
        F.max("date").alias("last_date"),
        F.first("_rows").alias("_rows"),
        F.first("_last_trend").alias("_last_trend"),
        F.sort_array(F.collect_list(F.struct("date", "y"))).alias("_hist"),
    )
    n = (F.col("_last_trend") + 1) if mode == "causal" else F.col("_rows")
    state = state.select(
        *keys, "last_date", n.cast("bigint").alias("n"),
        F.transform("_hist", lambda s: s["y"]).alias("tail"),
    )
    short = F.size("tail") < TAIL
    if on_short == "drop":
        return state.where(~short)
    name = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys]) if keys \
        else F.lit("the series")
    msg = F.concat(F.lit("cannot forecast "), name, F.lit(": it has "), F.size("tail").cast("string"),
                   F.lit(f" feature days, {TAIL} are needed"))
    return state.withColumn("tail", F.when(short, F.raise_error(msg)).otherwise(F.col("tail")))


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, v: a + v)


def step_features(hist: Column, n: Column, day: Column, mode: str = "inclusive") -> dict[str, Column]:
    """The 17 features of ``day`` from the history array and its length."""
    cols = dict(calendar_features(day))
    for k in LAGS:
        cols[f"lag_{k}"] = F.element_at(hist, -k)
    for w in MEAN_WINDOWS:
        cols[f"rolling_mean_{w}"] = _sum(F.slice(hist, -w, w)) / F.lit(float(w))
    last = F.slice(hist, -STD_WINDOW, STD_WINDOW)
    mean = _sum(last) / F.lit(float(STD_WINDOW))
    ss = F.aggregate(last, F.lit(0.0), lambda a, v: a + (v - mean) * (v - mean))
    divisor = STD_WINDOW - 1 if mode == "causal" else STD_WINDOW
    cols[f"rolling_std_{STD_WINDOW}"] = F.sqrt(ss / F.lit(float(divisor)))
    cols["trend"] = n
    return cols


def next_step_features(state: DataFrame, keys: Sequence[str] = (), mode: str = "inclusive") -> DataFrame:
    """The features of the first day after each series' history."""
    day = F.date_add("last_date", 1)
    cols = step_features(F.col("tail"), F.col("n"), day, mode)
    return state.select(*keys, day.alias("date"), *[cols[c].alias(c) for c in FEATURE_COLUMNS])


def linear_rollout(state: DataFrame, params: dict, keys: Sequence[str] = (), horizon: int = HORIZON,
                   mode: str = "inclusive", cols: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Recursive forecast of a linear model as one JVM-side fold per series.

    Coefficients and intercept are numbers, or columns of ``state`` where each series has its own.
    """
    if horizon < 1:
        raise ValueError("the horizon must be at least one day")
    coef = [c if isinstance(c, Column) else F.lit(float(c)) for c in params["coef"]]
    intercept = params["intercept"] if isinstance(params["intercept"], Column) else F.lit(float(params["intercept"]))

    def step(acc: Column, i: Column) -> Column:
        feats = step_features(acc["h"], acc["n"], F.date_add(F.col("last_date"), i), mode)
        pred = intercept
        for name, b in zip(cols, coef):
            pred = pred + b * feats[name].cast("double")
        kept = F.when(pred < 0, F.lit(0.0)).otherwise(pred)
        return F.struct(
            F.slice(F.concat(acc["h"], F.array(kept)), -TAIL, TAIL).alias("h"),
            (acc["n"] + 1).alias("n"),
            F.concat(acc["out"], F.array(kept)).alias("out"),
        )

    init = F.struct(
        F.col("tail").alias("h"), F.col("n").alias("n"),
        F.array().cast(T.ArrayType(T.DoubleType())).alias("out"),
    )
    folded = state.select(
        *keys, "last_date",
        F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)["out"].alias("_out"),
    )
    # The outer form keeps the optimizer from inferring a non-empty filter on
    # the fold, which would evaluate it twice and ahead of other filters.
    return folded.select(*keys, "last_date", F.posexplode_outer("_out").alias("_pos", "forecasted_sales")).select(
        *keys, (F.col("_pos") + 1).cast("int").alias("step"),
        F.date_add("last_date", F.col("_pos") + 1).alias("date"), "forecasted_sales",
    )


# NumPy rollout for exported tree ensembles ----------------------------------

def _calendar(dates: np.ndarray) -> dict[str, np.ndarray]:
    d = pd.DatetimeIndex(dates)
    month = d.month.to_numpy()
    dow = d.dayofweek.to_numpy()
    return {
        "day": d.day.to_numpy(), "month": month, "year": d.year.to_numpy(), "dayofweek": dow,
        "quarter": d.quarter.to_numpy(), "dayofyear": d.dayofyear.to_numpy(),
        "weekofyear": d.isocalendar().week.to_numpy().astype(np.int64),
        "is_weekend": (dow >= 5).astype(np.int64),
        "month_sin": np.sin(2 * np.pi * month / 12), "month_cos": np.cos(2 * np.pi * month / 12),
    }


def rollout_batch(last_dates: np.ndarray, n: np.ndarray, tails: np.ndarray, models: Sequence[str],
                  exported: dict[str, dict], horizon: int, mode: str,
                  cols: Sequence[str] = FEATURE_COLUMNS) -> np.ndarray:
    """Forecast ``horizon`` steps for a batch of series; returns rows x steps.

    ``tails`` is rows x 30; ``models`` names each row's exported model.
    """
    from salescast.ml.fit import predict_exported

    hist = np.array(tails, dtype=float, copy=True)
    length = np.asarray(n, dtype=np.int64).copy()
    base = np.asarray(last_dates, dtype="datetime64[D]")
    models = np.asarray(models)
    out = np.empty((hist.shape[0], horizon))
    ddof = 1 if mode == "causal" else 0
    for s in range(horizon):
        feats = _calendar(base + np.timedelta64(s + 1, "D"))
        for k in LAGS:
            feats[f"lag_{k}"] = hist[:, -k]
        for w in MEAN_WINDOWS:
            feats[f"rolling_mean_{w}"] = hist[:, -w:].mean(axis=1)
        feats[f"rolling_std_{STD_WINDOW}"] = hist[:, -STD_WINDOW:].std(axis=1, ddof=ddof)
        feats["trend"] = length
        X = np.column_stack([np.asarray(feats[c], dtype=float) for c in cols])
        pred = np.empty(hist.shape[0])
        for name in np.unique(models):
            rows = models == name
            pred[rows] = predict_exported(exported[name], X[rows])
        pred = np.where(pred < 0, 0.0, pred)
        out[:, s] = pred
        hist = np.concatenate([hist[:, 1:], pred[:, None]], axis=1)
        length = length + 1
    return out


def exported_bytes(exported: dict[str, dict]) -> int:
    """Bytes of the arrays of exported models."""
    return sum(int(v.nbytes) for params in exported.values() for v in params.values()
               if isinstance(v, np.ndarray))


def model_rollout(state: DataFrame, exported: dict[str, dict], keys: Sequence[str] = (),
                  horizon: int = HORIZON, mode: str = "inclusive", model_col: str = "model",
                  cols: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Recursive forecast for state rows whose ``model_col`` names an
    exported model; batches of series step together in ``mapInPandas``."""
    if horizon < 1:
        raise ValueError("the horizon must be at least one day")
    spark = state.sparkSession
    size = exported_bytes(exported)
    if size > MAX_MODEL_BYTES:
        raise ValueError(f"exported models take {size} bytes, more than the {MAX_MODEL_BYTES} "
                         "that are shipped to every task; lower the number or depth of trees")
    ship_package(spark)
    shipped = spark.sparkContext.broadcast(exported)
    key_fields = [state.schema[k] for k in keys]
    schema = T.StructType(key_fields + [
        T.StructField("model", T.StringType()), T.StructField("step", T.IntegerType()),
        T.StructField("date", T.DateType()), T.StructField("forecasted_sales", T.DoubleType()),
    ])
    cols = list(cols)

    def run(batches):
        models = shipped.value
        for pdf in batches:
            if pdf.empty:
                continue
            tails = np.vstack([np.asarray(t, dtype=float) for t in pdf["tail"]])
            last = pd.to_datetime(pdf["last_date"]).to_numpy().astype("datetime64[D]")
            values = rollout_batch(last, pdf["n"].to_numpy(), tails, pdf[model_col].to_numpy(),
                                   models, horizon, mode, cols)
            reps = len(pdf)
            out = {k: np.repeat(pdf[k].to_numpy(), horizon) for k in keys}
            out["model"] = np.repeat(pdf[model_col].to_numpy(), horizon)
            out["step"] = np.tile(np.arange(1, horizon + 1, dtype=np.int32), reps)
            out["date"] = (np.repeat(last, horizon)
                           + np.tile(np.arange(1, horizon + 1), reps).astype("timedelta64[D]"))
            out["forecasted_sales"] = values.reshape(-1)
            frame = pd.DataFrame(out)
            frame["date"] = pd.to_datetime(frame["date"]).dt.date
            yield frame

    return state.select(*keys, model_col, "last_date", "n", "tail").mapInPandas(run, schema)

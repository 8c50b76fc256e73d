"""A linear model for every series, all fitted in parallel.

A series has one row a day at most, so its training rows fit into one task however many order lines they sum up. Spark
deals out the series; NumPy solves each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.config import FEATURE_COLUMNS, HORIZON
from salescast.ml import recursive as rc
from salescast.ml.fit import design_matrix, stable
from salescast.operators.metrics import metric_columns
from salescast.operators.splits import apply_split
from salescast.session import ship_package


def least_squares(X: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Coefficients and intercept of the best fit; of several equally good ones, that with the smallest coefficients.

    Columns are centred and scaled, so that their units do not decide which of them count as dependent.
    """
    mean = X.mean(axis=0)
    centred = X - mean
    scale = np.sqrt((centred**2).sum(axis=0))
    # What rounding leaves of a constant column is no information.
    constant = scale <= 1e-12 * np.maximum(1.0, np.abs(mean)) * np.sqrt(len(X))
    scale[constant], centred[:, constant] = 1.0, 0.0
    u, s, vt = np.linalg.svd(centred / scale, full_matrices=len(X) < X.shape[1])
    rank = int((s > 1e-10 * max(s.max(initial=0.0), 1e-300)).sum())
    coef = vt[:rank].T @ ((u[:, :rank].T @ (y - y.mean())) / s[:rank]) / scale
    if rank < X.shape[1]:
        free, _ = np.linalg.qr((vt[rank:] / scale).T)
        coef -= free @ (free.T @ coef)
    return coef, float(y.mean() - mean @ coef)


def fit_each(train: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, coef, intercept)`` from rows with the arrays ``features`` and ``label``."""
    ship_package(train.sparkSession)
    schema = ", ".join(f"{c} {train.schema[c].dataType.simpleString()}" for c in keys) + ", coef array<double>, intercept double"

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        coef, intercept = least_squares(np.vstack(rows["features"]), rows["label"].to_numpy(float))
        return pd.DataFrame([[*key, coef, intercept]], columns=[*keys, "coef", "intercept"])

    return train.select(*keys, "date", "features", "label").groupBy(*keys).applyInPandas(fit, schema)


@dataclass
class SeriesModels:
    forecasts: DataFrame     # *keys, step, date, forecasted_sales
    predictions: DataFrame   # *keys, date, actual, prediction on the test rows

    def scores(self, keys: Sequence[str]) -> DataFrame:
        score = metric_columns()
        return self.predictions.groupBy(*keys).agg(*[score[m].alias(m) for m in ("mae", "rmse", "mape", "r2")])


def linear_models(features: DataFrame, keys: Sequence[str], mode: str = "causal", horizon: int = HORIZON) -> SeriesModels:
    """Fit every series on the first 80% of its feature rows and forecast it from its full history.

    ``features`` must have been built in ``mode``. Series without enough history for a forecast are left out.
    """
    keys = list(keys)
    rows = apply_split(features, "fraction", keys)
    matrix = stable(design_matrix(rows, keys=[*keys, "split", "trend"]))
    models = stable(fit_each(matrix.where("split = 'train'"), keys))
    state = rc.history_state(matrix.withColumn("total_sales", F.col("label")), keys, mode, on_short="drop").join(models, keys)
    params = {"coef": [F.col("coef")[i] for i in range(len(FEATURE_COLUMNS))], "intercept": F.col("intercept")}
    product = F.zip_with("coef", "features", lambda b, x: b * x)
    return SeriesModels(
        rc.linear_rollout(state, params, keys, horizon, mode),
        matrix.where("split = 'test'").join(models, keys).select(
            *keys, "date", F.col("label").alias("actual"),
            F.aggregate(product, F.col("intercept"), lambda total, part: total + part).alias("prediction")),
    )

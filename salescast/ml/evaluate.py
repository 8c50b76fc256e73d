"""Chronological evaluation of the candidates and choice of a winner.

A *preset* fixes the holdout, whether predictions are floored at zero
before scoring, and the metric that picks the winner:

* report: the first 80% of feature rows train, unclipped scores, lowest RMSE;
* dashboard: the last 91 calendar days test, clipped scores, lowest MAPE.

With series keys, each candidate is fitted once on the pooled training rows
of all series and the winner is chosen per series; the driver never loops
over series.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.config import FEATURE_COLUMNS
from salescast.ml.candidates import Candidate
from salescast.ml.fit import Fitted, fit_candidate, holdout_predictions, stable, with_vector
from salescast.operators.metrics import metric_columns, winner
from salescast.operators.splits import apply_split


@dataclass(frozen=True)
class Preset:
    holdout: str          # "fraction" or "days"
    clip_scores: bool     # floor predictions at zero before scoring
    select_by: str        # "rmse" or "mape"
    mode: str = "inclusive"


REPORT = Preset("fraction", False, "rmse")
DASHBOARD = Preset("days", True, "mape")
CAUSAL = Preset("fraction", False, "rmse", mode="causal")

# Fitted models of this application, by candidate and training-set content.
_FITS: dict[tuple, Fitted] = {}


def fingerprint(rows: DataFrame, cols: Sequence[str]) -> tuple:
    """Order-independent content digest of a table: row count and the exact
    sum of 64-bit row hashes. Vector columns are hashed by their values."""
    parts = [vector_to_array(c) if isinstance(rows.schema[c].dataType, VectorUDT) else F.col(c)
             for c in cols]
    r = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*parts).cast("decimal(38,0)")).alias("h"),
    ).first()
    return int(r["n"]), str(r["h"])


def fit_cached(c: Candidate, train: DataFrame, digest: tuple, cols: Sequence[str] = FEATURE_COLUMNS) -> Fitted:
    """Fit ``c`` on ``train``, reusing a fit of this application on equal rows.

    ``digest`` is the :func:`fingerprint` of ``train``, ``cols`` the columns in its feature vector.
    """
    key = (train.sparkSession.sparkContext.applicationId, c.key, tuple(cols), digest)
    if key not in _FITS:
        _FITS[key] = fit_candidate(c, train, digest[0], cols)
    return _FITS[key]


def checked_features(cols: Sequence[str]) -> tuple[str, ...]:
    """The list of features, if it has any and each is known and stands there once."""
    unknown = [c for c in cols if c not in FEATURE_COLUMNS]
    repeated = sorted({c for c in cols if list(cols).count(c) > 1})
    if not cols or unknown or repeated:
        raise ValueError(f"no features to train on; known are {', '.join(FEATURE_COLUMNS)}" if not cols else
                         f"unknown features: {unknown}" if unknown else f"repeated features: {repeated}")
    return tuple(cols)


@dataclass
class Evaluation:
    labelled: DataFrame      # feature rows with split, features vector and label
    fitted: list[Fitted]
    predictions: DataFrame   # *keys, model, model_order, date, actual, prediction, clipped
    leaderboard: DataFrame   # *keys, model, model_order, n_rows, mae, rmse, mape, zero_actuals, r2
    winners: DataFrame       # *keys, model, score
    keys: tuple

    def fitted_by_name(self) -> dict[str, Fitted]:
        return {f.name: f for f in self.fitted}


def evaluate(features: DataFrame, registry: Sequence[Candidate], preset: Preset,
             keys: Sequence[str] = (), cols: Sequence[str] = FEATURE_COLUMNS) -> Evaluation:
    """Fit every candidate on the training rows, score it on the test rows and pick each series' winner.

    ``cols`` chooses the features that the models read, in order.
    """
    keys, cols = tuple(keys), checked_features(cols)
    labelled = stable(with_vector(apply_split(features, preset.holdout, keys), cols))
    train = labelled.where(F.col("split") == "train")
    test = labelled.where(F.col("split") == "test")
    # The digest covers everything a fit reads: two feature modes share
    # dates and labels but not feature values.
    digest_cols = [*keys, "date", "label", "features"]
    rows = train.select(*digest_cols)
    digest = fingerprint(rows, digest_cols)
    # Fits are independent Spark jobs; running them from separate driver
    # threads lets the single-partition boosting fit overlap the others.
    with ThreadPoolExecutor(max_workers=max(1, len(registry))) as pool:
        fitted = list(pool.map(lambda c: fit_cached(c, rows, digest, cols), registry))
    preds = holdout_predictions(fitted, test, keys)
    scored = "clipped" if preset.clip_scores else "prediction"
    m = metric_columns("actual", scored)
    board = preds.groupBy(*keys, "model", "model_order").agg(
        *[m[n].alias(n) for n in ("n_rows", "mae", "rmse", "mape", "zero_actuals", "r2")]
    )
    metric = preset.select_by
    winners = board.groupBy(*keys).agg(
        winner(metric).alias("model"), F.min(metric).alias("score")
    )
    return Evaluation(labelled, fitted, preds, board, winners, keys)


def single_winner(ev: Evaluation) -> Fitted:
    """The winner of an unkeyed evaluation (one row read to the driver)."""
    name = ev.winners.first()["model"]
    if name is None:
        raise ValueError("no candidate has a score on the test rows")
    return ev.fitted_by_name()[name]

"""Design matrices, fitting of the candidates and holdout predictions.

Training sets are small once sales are summed per day (one row per series
and day), so they are written to the shared checkpoint folder before the
fits: every fit then reads a short lineage, and a lost executor recomputes
from the checkpoint rather than from the raw order lines.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.config import FEATURE_COLUMNS, MAX_MODEL_BYTES
from salescast.functions.predictions import clip_non_negative
from salescast.ml.candidates import Candidate, estimator
from salescast.session import run_folder

# Rows per partition that keep the MLlib tree fits busy without paying for
# many tiny tasks on every tree level.
#: Small training sets get up to eight partitions, larger ones as many as keep each below MOST_ROWS.
MOST_ROWS = 50000
ROWS_PER_PARTITION = {"linear": 50000, "forest": 300, "boosting": 5000}


def with_vector(features: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS,
                label: str = "total_sales") -> DataFrame:
    """Add ``features`` (a vector in ``cols`` order) and ``label`` (DOUBLE)."""
    assembled = VectorAssembler(inputCols=list(cols), outputCol="features", handleInvalid="error")
    return assembled.transform(features.withColumn("label", F.col(label).cast("double")))


def design_matrix(features: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS,
                  keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, date, features ARRAY<DOUBLE>, label)`` in feature order."""
    return features.select(
        *keys, "date",
        F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
        F.col("total_sales").cast("double").alias("label"),
    )


@dataclass
class Fitted:
    """A fitted candidate: the MLlib model plus the label offset it was
    trained around (boosting starts from the mean training label) and the
    feature columns it reads, in order."""

    candidate: Candidate
    model: Transformer
    offset: float = 0.0
    cols: tuple[str, ...] = FEATURE_COLUMNS

    @property
    def name(self) -> str:
        return self.candidate.model

    def predict(self, data: DataFrame) -> DataFrame:
        """Add ``prediction`` from the vector column ``features``."""
        out = self.model.transform(data)
        if "_scaled" in out.columns:
            out = out.drop("_scaled")
        if self.offset:
            out = out.withColumn("prediction", F.col("prediction") + F.lit(self.offset))
        return out


def stable(df: DataFrame) -> DataFrame:
    """Write a small intermediate table to the shared checkpoint folder."""
    return df.checkpoint(eager=True)


def _spread(train: DataFrame, rows: int, family: str) -> DataFrame:
    """Training rows dealt out by their values, into as many partitions as their number asks for.

    MLlib draws its samples by partition, so a fit must not depend on the session's cores or on the file layout.
    """
    parts = max(1, min(8, math.ceil(rows / ROWS_PER_PARTITION[family])), math.ceil(rows / MOST_ROWS))
    values = train.select("features", "label", vector_to_array("features").alias("values"))
    return values.repartition(parts, "values", "label").sortWithinPartitions("values", "label").drop("values")


def _boosted(c: Candidate, train: DataFrame) -> tuple[GBTRegressionModel, float]:
    """Boosted trees for the squared error, and the mean label that they start from.

    Each tree is fitted to what the mean and the trees before it leave over, and counts with the learning rate. MLlib's
    own boosting counts its first tree in full, so the trees are fitted one by one here and joined into its model.
    A checkpoint after each tree keeps the next fit's plan short.
    """
    start = float(train.agg(F.avg("label")).first()[0])
    rate = float(c.params.get("learning_rate", 0.1))
    stage, trees = estimator(c), []
    left = train.select("features", (F.col("label") - F.lit(start)).alias("label"))
    for _ in range(int(c.params.get("n_estimators", 100))):
        left = stable(left)
        trees.append(stage.fit(left))
        left = trees[-1].transform(left).select("features", (F.col("label") - F.lit(rate) * F.col("_step")).alias("label"))
    jvm = train.sparkSession.sparkContext._jvm
    joined = JavaWrapper._new_java_obj(
        "org.apache.spark.ml.regression.GBTRegressionModel", f"{stage.uid}_boosted",
        JavaWrapper._new_java_array([t._java_obj for t in trees],
                                    jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel),
        JavaWrapper._new_java_array([rate] * len(trees), jvm.double),
    )
    return GBTRegressionModel(joined), start


def fit_candidate(c: Candidate, train: DataFrame, rows: int | None = None,
                  cols: Sequence[str] = FEATURE_COLUMNS) -> Fitted:
    """Fit one candidate on ``train``: ``features``, a vector of ``cols``, and ``label``."""
    spark = train.sparkSession
    if rows is None:
        rows = train.count()
    data = _spread(train, rows, c.family).cache()
    try:
        model, offset = _boosted(c, data) if c.family == "boosting" else (estimator(c, spark=spark).fit(data), 0.0)
    finally:
        data.unpersist()
    return Fitted(c, model, offset, tuple(cols))


def holdout_predictions(fitted: Sequence[Fitted], test: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, model, model_order, date, actual, prediction, clipped)`` for
    every model on the test rows, scored from their actual features."""
    parts = []
    for f in fitted:
        scored = f.predict(test).select(
            *keys,
            F.lit(f.name).alias("model"),
            F.lit(f.candidate.order).cast("int").alias("model_order"),
            "date",
            F.col("label").alias("actual"),
            F.col("prediction"),
        )
        parts.append(scored)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("clipped", clip_non_negative("prediction"))


# Export for the recursive forecaster ---------------------------------------

#: An exported tree node: feature, threshold, two children and a value of eight bytes each.
NODE_BYTES = 40


def export_linear(f: Fitted) -> dict:
    """Coefficients and intercept on the raw (unscaled) features."""
    scaler, lr = f.model.stages
    mean = np.asarray(scaler.mean.toArray(), dtype=float)
    std = np.asarray(scaler.std.toArray(), dtype=float)
    coef = np.asarray(lr.coefficients.toArray(), dtype=float)
    raw = np.where(std > 0, coef / np.where(std > 0, std, 1.0), 0.0)
    intercept = float(lr.intercept) - float(np.dot(raw, mean)) + f.offset
    return {"kind": "linear", "coef": raw, "intercept": intercept}


def export_trees(f: Fitted, spark: SparkSession) -> dict:
    """Node arrays of a forest or boosted ensemble.

    The saved model's node table has at most ``trees * 2^(depth+1)`` rows,
    a bound set by the model settings, not by the data, so it is read to
    the driver and shipped to the forecasting tasks as a broadcast. A model
    with more than MAX_MODEL_BYTES of nodes is refused before they are read.
    """
    if f.model.totalNumNodes * NODE_BYTES > MAX_MODEL_BYTES:
        raise ValueError(f"{f.name} has {f.model.totalNumNodes} nodes, more than {MAX_MODEL_BYTES} bytes hold; "
                         "lower the number or depth of trees")
    path = run_folder(spark, "models") + "/" + f.candidate.family
    f.model.write().overwrite().save(path)
    nodes = spark.read.parquet(path + "/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
        "nodeData.split.featureIndex", F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("thr"),
    ).toPandas().sort_values(["treeID", "id"], kind="stable")
    trees = sorted(nodes["treeID"].unique())
    sizes = nodes.groupby("treeID")["id"].count().reindex(trees).to_numpy()
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    base = np.repeat(starts, sizes)
    left = nodes["leftChild"].to_numpy()
    right = nodes["rightChild"].to_numpy()
    if f.candidate.family == "forest":
        weights = np.full(len(trees), 1.0 / len(trees))
    else:
        weights = np.asarray(f.model.treeWeights, dtype=float)
    return {
        "kind": "trees",
        "feature": np.where(left >= 0, nodes["featureIndex"].to_numpy(), 0).astype(np.int64),
        "threshold": nodes["thr"].fillna(0.0).to_numpy(dtype=float),
        "left": np.where(left >= 0, left + base, -1).astype(np.int64),
        "right": np.where(right >= 0, right + base, -1).astype(np.int64),
        "value": nodes["prediction"].to_numpy(dtype=float),
        "roots": starts.astype(np.int64),
        "weights": weights,
        "offset": f.offset,
    }


def export_model(f: Fitted, spark: SparkSession) -> dict:
    return export_linear(f) if f.candidate.family == "linear" else export_trees(f, spark)


def predict_exported(params: dict, X: np.ndarray) -> np.ndarray:
    """Evaluate an exported model on a feature matrix (rows x features)."""
    if params["kind"] == "linear":
        return X @ params["coef"] + params["intercept"]
    feature, threshold = params["feature"], params["threshold"]
    left, right, value = params["left"], params["right"], params["value"]
    n = X.shape[0]
    idx = np.repeat(params["roots"][:, None], n, axis=1)  # trees x rows
    rows = np.arange(n)[None, :]
    while (left[idx] >= 0).any():
        go_left = X[rows, feature[idx]] <= threshold[idx]
        idx = np.where(left[idx] < 0, idx, np.where(go_left, left[idx], right[idx]))
    return params["weights"] @ value[idx] + params["offset"]

"""The candidate registry: model name, tie-break order, family and settings.

The registry is a configuration table with one row per candidate, so it is
read to the driver to build the MLlib estimators.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

FAMILIES = ("linear", "forest", "boosting")

# Bounds of the split statistics a forest task may hold per pass (MiB).
FOREST_TASK_MEMORY_MB = (256, 1024)


def _mebibytes(text: str) -> int:
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    text = text.strip().lower().rstrip("b")
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(text)  # a bare number is MiB, as in Spark


def forest_task_memory(spark: SparkSession) -> int:
    """Per-task budget for forest split statistics: a quarter of an
    executor's heap shared by its concurrent tasks, within the bounds.

    Every running task allocates its own budget, so the budget is divided
    by the tasks an executor runs at once; deeper trees then take more
    passes instead of more memory.
    """
    sc = spark.sparkContext
    conf = sc.getConf()
    if sc.master.startswith("local"):
        heap, tasks = conf.get("spark.driver.memory", "1g"), sc.defaultParallelism
    else:
        heap, tasks = conf.get("spark.executor.memory", "1g"), int(conf.get("spark.executor.cores", "1"))
    low, high = FOREST_TASK_MEMORY_MB
    return max(low, min(high, _mebibytes(heap) // (4 * max(1, tasks))))


@dataclass(frozen=True)
class Candidate:
    model: str
    order: int
    family: str
    params: dict = field(default_factory=dict, hash=False, compare=False)

    @property
    def key(self) -> str:
        return f"{self.model}|{self.order}|{self.family}|{json.dumps(self.params, sort_keys=True)}"


def load_registry(candidates: DataFrame) -> list[Candidate]:
    """Read the registry table (one row per candidate) in tie-break order."""
    rows = candidates.select("model", "model_order", "family", "params").orderBy("model_order").collect()
    out = []
    for r in rows:
        if r["family"] not in FAMILIES:
            raise ValueError(f"unknown model family {r['family']!r} for {r['model']!r}")
        out.append(Candidate(r["model"], int(r["model_order"]), r["family"], json.loads(r["params"] or "{}")))
    return out


def estimator(c: Candidate, features: str = "features", label: str = "label",
              spark: SparkSession | None = None) -> Estimator:
    """The MLlib estimator for a candidate.

    * linear: least squares with intercept and no penalty. Features are
      centred and scaled first, which makes the normal equations well
      conditioned without changing the predictions.
    * forest: bootstrap trees, every feature considered at each split.
    * boosting: one stage, a single tree. The caller fits one after another
      to what the stages before leave over.
    """
    p = c.params
    if c.family == "linear":
        scaler = StandardScaler(inputCol=features, outputCol="_scaled", withMean=True, withStd=True)
        lr = LinearRegression(featuresCol="_scaled", labelCol=label, regParam=0.0, elasticNetParam=0.0,
                              fitIntercept=bool(p.get("fit_intercept", True)), solver="auto",
                              standardization=False)
        return Pipeline(stages=[scaler, lr])
    if c.family == "forest":
        return RandomForestRegressor(
            featuresCol=features, labelCol=label, numTrees=int(p.get("n_estimators", 100)),
            maxDepth=int(p.get("max_depth", 5)), seed=int(p.get("random_state", 0)),
            featureSubsetStrategy="all", subsamplingRate=1.0, bootstrap=True,
            maxMemoryInMB=forest_task_memory(spark) if spark else FOREST_TASK_MEMORY_MB[0],
            cacheNodeIds=True,
        )
    if c.family == "boosting":
        return DecisionTreeRegressor(
            featuresCol=features, labelCol=label, predictionCol="_step", maxDepth=int(p.get("max_depth", 3)),
            seed=int(p.get("random_state", 0)),
        )
    raise ValueError(f"unknown model family {c.family!r}")

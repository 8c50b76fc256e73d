"""Fitted models kept between runs, with what a later run must know to forecast with them."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import SparkSession

from salescast.ml.candidates import Candidate
from salescast.ml.fit import Fitted

_MODELS = {"linear": PipelineModel, "forest": RandomForestRegressionModel, "boosting": GBTRegressionModel}
_ABOUT = "model string, model_order int, family string, params string, label_offset double, features array<string>, trained_until date"


@dataclass
class Stored:
    fitted: Fitted
    trained_until: dt.date


def save_model(spark: SparkSession, f: Fitted, trained_until: dt.date, path: str) -> None:
    """Store a model with its name, its features in order and the last day that it was trained on."""
    f.model.write().overwrite().save(f"{path}/model")
    c = f.candidate
    row = (c.model, c.order, c.family, json.dumps(c.params), f.offset, list(f.cols), trained_until)
    spark.createDataFrame([row], _ABOUT).write.mode("overwrite").parquet(f"{path}/about")


def load_model(spark: SparkSession, path: str) -> Stored:
    """The model stored under ``path``; an error if there is none."""
    try:
        row = spark.read.schema(_ABOUT).parquet(f"{path}/about").first()
    except AnalysisException as missing:
        raise ValueError(f"no model is stored under {path}") from missing
    candidate = Candidate(row.model, row.model_order, row.family, json.loads(row.params))
    model = _MODELS[row.family].load(f"{path}/model")
    return Stored(Fitted(candidate, model, row.label_offset, tuple(row.features)), row.trained_until)

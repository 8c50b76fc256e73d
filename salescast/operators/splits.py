"""Chronological train/test splits of feature rows; never random."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.config import HOLDOUT_DAYS, TRAIN_FRACTION
from salescast.operators.series import ordered, whole


def fraction_label(keys: Sequence[str] = (), fraction: float = TRAIN_FRACTION) -> Column:
    """'train' for the first floor(fraction * n) rows of a series, else 'test'."""
    n = F.count(F.lit(1)).over(whole(keys))
    cut = F.floor(n.cast("double") * F.lit(fraction))
    return F.when(F.row_number().over(ordered(keys)) <= cut, "train").otherwise("test")


def days_label(keys: Sequence[str] = (), days: int = HOLDOUT_DAYS) -> Column:
    """'test' on and after the last date minus ``days`` (a span of days + 1)."""
    last = F.max("date").over(whole(keys))
    return F.when(F.col("date") >= F.date_sub(last, days), "test").otherwise("train")


def split_by_fraction(features: DataFrame, keys: Sequence[str] = (),
                      fraction: float = TRAIN_FRACTION) -> DataFrame:
    return features.withColumn("split", fraction_label(keys, fraction))


def split_by_days(features: DataFrame, keys: Sequence[str] = (), days: int = HOLDOUT_DAYS) -> DataFrame:
    return features.withColumn("split", days_label(keys, days))


def apply_split(features: DataFrame, holdout: str, keys: Sequence[str] = ()) -> DataFrame:
    """Label rows by the named holdout: 'fraction' (report) or 'days' (dashboard)."""
    if holdout == "fraction":
        return split_by_fraction(features, keys)
    if holdout == "days":
        return split_by_days(features, keys)
    raise ValueError(f"unknown holdout {holdout!r}")

"""Holdout error metrics, leaderboards and model selection.

A prediction row is *used* when both its actual and its prediction are
present and not NaN. Metrics are conditional aggregates, so a group whose
rows are all unused still yields a row, with NULL scores. Every metric of a
group comes out of one ``groupBy().agg()``: one partial aggregate, one
exchange on the group keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = ("run_id", "series", "model")
METRICS = ("mae", "rmse", "mape")


def _present(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def used(actual: str = "actual", prediction: str = "prediction") -> Column:
    return _present(F.col(actual)) & _present(F.col(prediction))


def exact_sum(x: Column) -> Column:
    """Sum that does not depend on the order of the rows: each value is taken as a decimal.

    Small sums are taken with 30 decimals, larger ones with ten. Values too large for that (or infinite), or so small that
    nothing is left of them, turn the whole sum into one of doubles, so no row is lost.
    """
    def decimal(value: Column, scale: int) -> Column:
        exact = value.try_cast(f"decimal(38,{scale})")
        return F.nullif(F.when(F.count(exact) == F.count(x), F.try_sum(exact).cast("double")), F.lit(0.0))

    return F.coalesce(decimal(x * F.lit(1e12), 18) / F.lit(1e12), decimal(x, 10), F.sum(x))


def metric_columns(actual: str = "actual", prediction: str = "prediction") -> dict[str, Column]:
    """Aggregate expressions: n_rows, mae, rmse, mape, zero_actuals, r2."""
    a, p = F.col(actual), F.col(prediction)
    ok = used(actual, prediction)
    err = F.when(ok, a - p)
    n = F.count(err)
    sse = exact_sum(err * err)
    relative = F.when(ok & (a != 0), F.abs(a - p) / F.abs(a))
    # Total sum of squares from the population variance, which rounding keeps from being 0 for constant actuals.
    kept = F.when(ok, a)
    sst = F.when(F.min(kept) == F.max(kept), F.lit(0.0)).otherwise(F.var_pop(kept) * n)
    r2 = (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(F.max(F.abs(err)) == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )
    return {
        "n_rows": n,
        "mae": exact_sum(F.abs(err)) / F.nullif(n, F.lit(0)),
        "rmse": F.sqrt(sse / F.nullif(n, F.lit(0))),
        "mape": F.lit(100.0) * exact_sum(relative) / F.nullif(F.count(relative), F.lit(0)),
        "zero_actuals": F.count(F.when(ok & (a == 0), F.lit(1))),
        "r2": r2,
    }


def metric_table(predictions: DataFrame, names: Sequence[str], group: Sequence[str] = GROUP,
                 actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    cols = metric_columns(actual, prediction)
    return predictions.groupBy(*group).agg(*[cols[n].alias(n) for n in names])


def metric_mae(predictions: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    return metric_table(predictions, ("n_rows", "mae"), group)


def metric_rmse(predictions: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    return metric_table(predictions, ("n_rows", "rmse"), group)


def metric_mape(predictions: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    return metric_table(predictions, ("zero_actuals", "mape"), group)


def metric_r2(predictions: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    return metric_table(predictions, ("r2",), group)


def with_model_order(scores: DataFrame, candidates: DataFrame) -> DataFrame:
    """Attach ``model_order`` from the candidate registry (NULL if unlisted).

    An ordinary join: adaptive execution broadcasts the registry when its
    measured size is small and shuffles both sides otherwise.
    """
    reg = candidates.select("model", F.col("model_order").cast("int"))
    return scores.join(reg, "model", "left")


def model_leaderboard(predictions: DataFrame, candidates: DataFrame,
                      group: Sequence[str] = GROUP) -> DataFrame:
    """All metrics per group with the candidate's ``model_order``."""
    scores = metric_table(predictions, ("n_rows", "mae", "rmse", "mape", "zero_actuals", "r2"), group)
    return with_model_order(scores, candidates).select(
        *group, "model_order", "n_rows", "mae", "rmse", "mape", "zero_actuals", "r2"
    )


def _ranking(metric: str) -> Column:
    """Sort key: lower score first, NULL scores last, then model_order
    (unlisted models last), then the model name."""
    return F.struct(
        F.col(metric).isNull(), F.col(metric),
        F.col("model_order").isNull(), F.col("model_order"), F.col("model"),
    )


def winner(metric: str) -> Column:
    """Aggregate: the best model by ``metric``, NULL when all scores are NULL."""
    return F.when(F.min(metric).isNotNull(), F.min_by("model", _ranking(metric)))


def best_model(leaderboard: DataFrame, keys: Sequence[str] = ("run_id", "series"),
               metrics: Sequence[str] = ("rmse", "mape")) -> DataFrame:
    """Per key: the winner and best score for each metric."""
    aggs = []
    for m in metrics:
        aggs += [winner(m).alias(f"best_by_{m}"), F.min(m).alias(f"best_{m}")]
    return leaderboard.groupBy(*keys).agg(*aggs)


def flag_best(scores: DataFrame, keys: Sequence[str], metric: str, flag: str = "is_best") -> DataFrame:
    """Mark exactly one best row per key by ``metric`` (none if all NULL)."""
    w = Window.partitionBy(*keys).orderBy(
        F.col(metric).asc_nulls_last(), F.col("model_order").asc_nulls_last(), F.col("model")
    )
    return scores.withColumn(flag, (F.row_number().over(w) == 1) & F.col(metric).isNotNull())


def best_per_metric(leaderboard: DataFrame, keys: Sequence[str] = ("run_id", "series"),
                    metrics: Sequence[str] = METRICS) -> DataFrame:
    """Long form ``(*keys, metric, model, value, is_best)``."""
    long = leaderboard.unpivot(
        [*keys, "model", "model_order"], list(metrics), "metric", "value"
    )
    flagged = flag_best(long, [*keys, "metric"], "value")
    return flagged.select(*keys, "metric", "model", F.col("value").cast("double"), "is_best")


def forecast_accuracy(mape: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """100 minus MAPE; may be negative, NULL when MAPE is NULL."""
    return mape.select(*group, (F.lit(100.0) - F.col("mape")).alias("accuracy"))

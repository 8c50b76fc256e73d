"""Text quality by regularised quadratic discriminant analysis.

Each document is described by a dozen transformed statistics. Both classes get a mean and a covariance that is shrunk
towards its diagonal; a score follows from the difference of the two Gaussian log densities, whose Mahalanobis terms
use Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.common import bucket_of, cut_lineage, prepare_workers, with_python

#: Weight of the diagonal in a shrunk covariance, and the least variance of a statistic.
SHRINKAGE, LEAST_VARIANCE = 0.1, 1e-4
#: Scores from here on predict label 1.
GOOD_SCORE = 0.3

_SPACE, _LOWER, _UPPER, _DIGIT, _STOP, _SYMBOL, _OTHER = range(7)
_CLASS = np.array([
    _SPACE if b in b" \t\n\r\v\f" else _LOWER if 97 <= b <= 122 else _UPPER if 65 <= b <= 90 else _DIGIT if 48 <= b <= 57
    else _STOP if b in b".,;:'\"-()?" else _SYMBOL if b < 128 else _OTHER for b in range(256)
], np.uint8)


def statistics(text: bytes | None) -> list[float]:
    """Transformed statistics of a UTF-8 text; a null text counts as empty.

    Shares are taken as the square root of themselves, sizes as logarithms, which brings them closer to a Gaussian.
    """
    text = text or b""
    words = text.split()
    n, size = len(words), len(text)
    kinds = np.zeros(7)
    for i in range(0, size, 1 << 22):
        kinds += np.bincount(_CLASS[np.frombuffer(text[i : i + (1 << 22)], np.uint8)], minlength=7)
    letters = kinds[_LOWER] + kinds[_UPPER] + kinds[_OTHER]
    distinct = len(set(words))
    echoes = sum(map(bytes.__eq__, words, words[1:]))
    pairs = len(set(zip(words, words[1:])))
    share = lambda a, b: float(np.sqrt(a / b)) if b else 0.0
    return [
        float(np.log1p(n)), float(np.log1p(letters / n)) if n else 0.0, share(kinds[_UPPER], letters), share(kinds[_SYMBOL], size),
        share(kinds[_STOP], size), share(kinds[_DIGIT], size), share(echoes, n), share(n - 1 - pairs, n - 1),
        float(np.log1p(distinct) / np.log1p(n)) if n else 1.0, share(text.count(b"\n"), size),
    ]


STATISTICS = 10


def with_statistics(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """``docs`` with the statistics of its text in the array column ``name``."""
    prepare_workers(docs)

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return with_python(docs, name, of, "array<double>", text, "binary")


@dataclass(frozen=True)
class Discriminant:
    """Log prior, mean, inverse Cholesky factor and log determinant of the classes 0 and 1."""

    prior: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray

    @classmethod
    def from_sums(cls, count: np.ndarray, total: np.ndarray, product: np.ndarray) -> Discriminant:
        """``count`` [2], ``total`` [2, d] and ``product`` [2, d, d] hold the rows, sums and sums of outer products.

        A class without rows takes the mean and covariance of all rows, so that scores then depend on the prior alone.
        """
        d = total.shape[1]
        seen = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], total.sum(0) / max(count.sum(), 1))
        whiten, log_det = np.zeros((2, d, d)), np.zeros(2)
        for c in range(2):
            n, p = (count[c], product[c]) if count[c] else (max(count.sum(), 1), product.sum(0))
            spread = p / n - np.outer(seen[c], seen[c])
            own = np.diag(np.maximum(np.diag(spread), 0) + LEAST_VARIANCE)
            factor = np.linalg.cholesky((1 - SHRINKAGE) * (spread + LEAST_VARIANCE * np.eye(d)) + SHRINKAGE * own)
            whiten[c], log_det[c] = np.linalg.inv(factor), 2 * np.log(np.diag(factor)).sum()
        return cls(np.log((count + 1) / (count.sum() + 2)), seen, whiten, log_det)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = [
            self.prior[c] - 0.5 * (self.log_det[c] + (((rows - self.mean[c]) @ self.whiten[c].T) ** 2).sum(axis=1)) for c in range(2)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(rows: DataFrame) -> Discriminant:
    """Fit from rows of (label, stats); sums are built in Spark and only they reach the driver. Null labels are passed over."""
    d = STATISTICS
    x = [F.col("stats")[i] for i in range(d)]
    sums = [F.count("*"), *map(F.sum, x), *[F.sum(x[i] * x[j]) for i in range(d) for j in range(i, d)]]
    count, total, product = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for label, n, *values in rows.filter("label in (0, 1)").groupBy("label").agg(*sums).collect():
        count[label], total[label] = n, values[:d]
        upper = np.zeros((d, d))
        upper[np.triu_indices(d)] = values[d:]
        product[label] = upper + np.triu(upper, 1).T
    return Discriminant.from_sums(count, total, product)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and prediction for every document; texts are read once, for their statistics.

    Labels of documents in the held-out fifth are not used. A document with several labels counts once for each.
    """
    stats = cut_lineage(with_statistics(docs.select("doc_id", "text"), "stats").select("doc_id", "stats"))
    known = labels.filter(bucket_of("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    model = fit(stats.join(known, "doc_id"))

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield pa.array(model.score(rows.flatten().to_numpy().reshape(-1, STATISTICS)))

    scored = stats.withColumn("score", F.arrow_udf(of, "double").asNondeterministic()(F.col("stats")))
    return scored.select("doc_id", (bucket_of("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))

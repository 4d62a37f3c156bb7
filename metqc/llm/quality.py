"""Text quality by regularised quadratic discriminant analysis.

Each class of labelled documents is a Gaussian over transformed text statistics. Its covariance
is shrunk towards its diagonal, and the Cholesky factor is kept, so that a score needs two
triangular products: the difference of the two log-densities, passed through a logistic curve
that is fitted to the same labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metqc.llm.text_bytes import text_slices, word_hashes

MAX_LABELLED = 200_000
SHRINKAGE = 0.1

_CLASSES = np.zeros((6, 256), bool)
_CLASSES[0, ord("A") : ord("Z") + 1] = True
_CLASSES[1, ord("0") : ord("9") + 1] = True
_CLASSES[2, [ord(c) for c in ".,;:?'\"()-"]] = True
_CLASSES[3, [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:?'\"()-"]] = True
_CLASSES[4, ord("\n")] = True
_CLASSES[5, 128:] = True
N_STATISTICS = len(_CLASSES) + 4


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; null reads as empty.

    Square roots of the shares of capitals, digits, prose punctuation, other symbols, line ends
    and non-ASCII bytes; the logarithms of the number of words and of their mean length; the
    share of distinct words; the square root of the share of white space.
    """
    rows = [np.zeros((0, N_STATISTICS))]
    for _, data, offsets in text_slices(column):
        size = np.diff(offsets)
        shares = [np.diff(np.concatenate(([0], np.cumsum(kind[data])))[offsets]) / np.maximum(size, 1) for kind in _CLASSES]
        words, first = word_hashes(data, offsets)
        count = np.diff(first)
        text = np.repeat(np.arange(len(size)), count)
        order = np.lexsort((words, text))
        new = np.ones(len(words), bool)
        new[1:] = (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])
        distinct = np.bincount(text[order][new], minlength=len(size)) / np.maximum(count, 1)
        rows.append(np.stack([*np.sqrt(shares), np.log1p(count), np.log1p(size / np.maximum(count, 1)), distinct, np.sqrt(count / np.maximum(size, 1))], axis=1))
    return np.concatenate(rows)


@dataclass
class QualityModel:
    """Class means, inverse Cholesky factors and log-determinants, and the logistic curve."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray
    slope: float
    intercept: float

    def log_ratio(self, x: np.ndarray) -> np.ndarray:
        density = []
        for mean, factor, offset in zip(self.means, self.factors, self.offsets):
            density.append(offset - 0.5 * (((x - mean) @ factor.T) ** 2).sum(axis=1))
        return density[1] - density[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        ratio = np.clip(self.log_ratio(x), -_LIMIT, _LIMIT) if len(self.means) else np.zeros(len(x))
        return 1 / (1 + np.exp(-(self.slope * ratio + self.intercept)))


_LIMIT = 50.0


def fit_model(x: np.ndarray, y: np.ndarray, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit on statistics ``x`` and labels ``y`` (0 or 1).

    Without at least two rows of each class every text gets the share of label 1, or 0.5.
    """
    if min((y == 0).sum(), (y == 1).sum()) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
        return QualityModel(np.zeros((0, x.shape[1])), np.zeros((0, 0, 0)), np.zeros(0), 0.0, float(np.log(share / (1 - share))))
    means, factors, offsets = [], [], []
    for label in (0, 1):
        own = x[y == label]
        covariance = np.cov(own.T)
        spread = np.diag(np.diag(covariance)) + 1e-4 * np.eye(x.shape[1])
        lower = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + 1e-6 * np.eye(x.shape[1]))
        means.append(own.mean(axis=0))
        factors.append(np.linalg.inv(lower))
        offsets.append(-np.log(np.diag(lower)).sum())
    model = QualityModel(np.array(means), np.array(factors), np.array(offsets), 1.0, 0.0)
    ratio = np.clip(model.log_ratio(x), -_LIMIT, _LIMIT)
    design = np.stack([ratio, np.ones(len(ratio))], axis=1)
    weights = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ weights))
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        weights += np.linalg.solve(curve, design.T @ (y - p) - 1e-3 * weights)
    model.slope, model.intercept = map(float, weights)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: a fixed quarter by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit on at most ``max_labelled`` labelled documents outside the held-out quarter.

    Beyond that bound the rows with the smallest hashed ids are taken. Rows with a null id or
    label are not used.
    """
    labels = labels.where("quality in (0, 1)").where(~held_out(F.col("doc_id")))
    labels = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_statistics(batch.column("text"))
            ends = np.arange(len(x) + 1, dtype=np.int32) * N_STATISTICS
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(x.ravel()))], ["doc_id", "x"])

    # Only labelled texts are measured; the bound on labels makes them small enough to send to all tasks.
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(labels.select("doc_id")), "doc_id")
    measured = docs.mapInArrow(measure, "doc_id long, x array<double>").dropDuplicates(["doc_id"])
    rows = measured.join(labels, "doc_id").orderBy("doc_id").select("x", "quality").toPandas()
    x = np.array(rows["x"].tolist()).reshape(len(rows), N_STATISTICS)
    return fit_model(x, rows["quality"].to_numpy(np.int64))


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Probability that a text is of good quality, from 0 to 1; null and empty texts have a score too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(texts)))

    return score(F.col(text).cast("string"))

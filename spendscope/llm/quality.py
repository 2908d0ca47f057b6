"""Document quality: a regularised quadratic discriminant over text statistics.

Each class of labelled documents is described by a normal distribution over a
dozen transformed statistics of the text.  Its covariance is shrunk towards the
diagonal, so that classes with few documents keep a usable inverse, and is kept
as a Cholesky factor.  A document's score compares its log densities under the
two classes, that is its Mahalanobis distances and the log determinants.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.common import filtered, known_labels

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = b"0123456789"
SENTENCE_MARKS = b".,;:?'\"()-"
OTHER_MARKS = bytes(c for c in range(33, 127) if c not in UPPER + LOWER + DIGITS + SENTENCE_MARKS)

FEW_WORDS, FEW_CHARACTERS = 10, 60

#: What ``statistics`` measures, in order.
STATISTICS = (
    "log_words", "upper", "sentence_marks", "other_marks", "digits", "non_ascii", "word_length",
    "repeated_neighbours", "distinct_words", "repeated_lines", "marked_words", "short_words",
)


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text; those of an empty or null text describe no words at all."""
    data = (text or "").encode()
    words = data.split()
    # Shares count against some words and characters more, so that one capital in a tiny text says little.
    n, size = len(words) + FEW_WORDS, len(data) + FEW_CHARACTERS
    lines = data.split(b"\n")

    def share(marks: bytes) -> float:
        return math.sqrt((len(data) - len(data.translate(None, marks))) / size)

    ascii_size = len(data) - len(data.translate(None, bytes(range(128))))
    return [
        math.log1p(len(words)),
        share(UPPER),
        share(SENTENCE_MARKS),
        share(OTHER_MARKS),
        share(DIGITS),
        math.sqrt((len(data) - ascii_size) / size),
        math.log1p((sum(map(len, words)) + 6 * FEW_WORDS) / n),
        math.sqrt(sum(map(eq, words, islice(words, 1, None))) / n),
        math.log(len(set(words)) + FEW_WORDS) / math.log(n),
        math.sqrt((len(lines) - len(set(lines))) / (len(lines) + 5)),
        math.sqrt(sum(1 for w in words if w[-1] in OTHER_MARKS) / n),
        math.sqrt(sum(1 for w in words if len(w) < 3) / n),
    ]


def with_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key and ``statistics array<double>``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [statistics(t.as_py()) for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(values, pa.list_(pa.float64()))], names=[key, "statistics"])

    kind = docs.schema[key].dataType
    schema = T.StructType([T.StructField(key, kind), T.StructField("statistics", T.ArrayType(T.DoubleType()))])
    return docs.select(key, text).mapInArrow(run, schema)


@dataclass(frozen=True)
class Normal:
    """A class's normal distribution; ``factor`` is the Cholesky factor of its shrunk covariance."""

    mean: np.ndarray
    factor: np.ndarray
    log_prior: float

    def log_density(self, values: np.ndarray) -> np.ndarray:
        scaled = np.linalg.solve(self.factor, (values - self.mean).T)
        return self.log_prior - 0.5 * (scaled**2).sum(axis=0) - np.log(np.diag(self.factor)).sum()


@dataclass(frozen=True)
class Discriminant:
    """Scores from the difference of two log densities.

    Twelve statistics of one text are far from independent, so the difference
    is divided by their number before it becomes a probability; this keeps the
    scores' order and the class that wins.
    """

    low: Normal
    high: Normal

    def scores(self, values: np.ndarray) -> np.ndarray:
        difference = (self.high.log_density(values) - self.low.log_density(values)) / values.shape[1]
        return 1 / (1 + np.exp(-np.clip(difference, -700, 700)))


def fit(labelled: DataFrame, label: str = "label", shrinkage: float = 0.05, floor: float = 1e-4) -> Discriminant | None:
    """Fit to all rows of ``labelled`` (``statistics`` and a 0/1 label); rows with another label are left out.

    Spark sums the moments of each class; the driver gets one row per class.
    Returns None unless both classes have rows.
    """
    d = len(STATISTICS)
    x = F.col("statistics")
    moments = [F.count(F.lit(1)).alias("n")]
    moments += [F.sum(x[i]).alias(f"s{i}") for i in range(d)]
    moments += [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
    rows = {r["label"]: r for r in labelled.filter(F.col(label).isin(0, 1)).groupBy(F.col(label).alias("label")).agg(*moments).collect()}
    if len(rows) < 2:
        return None
    total = sum(r["n"] for r in rows.values())

    def normal(row) -> Normal:
        n = row["n"]
        mean = np.array([row[f"s{i}"] for i in range(d)]) / n
        second = np.array([[row[f"p{min(i, j)}_{max(i, j)}"] for j in range(d)] for i in range(d)]) / n
        covariance = second - np.outer(mean, mean)
        spread = np.diag(np.diag(covariance).clip(0) + floor)
        return Normal(mean, np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + floor * np.eye(d)), math.log(n / total))

    return Discriminant(normal(rows[0]), normal(rows[1]))


def score(statistics_: DataFrame, model: Discriminant | None, key: str = "doc_id") -> DataFrame:
    """``statistics_`` with ``score`` (0 to 1, higher: class 1 likelier) and ``predicted`` in place of the statistics.

    Without a model every row scores 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("statistics")
            values = column.flatten().to_numpy().reshape(len(column), -1)
            result = model.scores(values) if model and len(column) else np.full(len(column), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(result), pa.array((result >= 0.5).astype("int32"))], names=[key, "score", "predicted"])

    schema = T.StructType([statistics_.schema[key], T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return statistics_.select(key, "statistics").mapInArrow(run, schema)


def train(statistics_: DataFrame, labels: DataFrame, label: str, held_out: Column) -> Discriminant | None:
    """Fit to the labelled documents for which ``held_out`` is false."""
    return fit(statistics_.join(known_labels(labels, label, held_out), "doc_id"))


def keep_good(docs: DataFrame, model: Discriminant | None) -> DataFrame:
    """The rows of ``docs`` that score at least 0.5; all of them without a model."""
    return filtered(docs, lambda: lambda text: not model or bool(model.scores(np.array([statistics(text)]))[0] >= 0.5))

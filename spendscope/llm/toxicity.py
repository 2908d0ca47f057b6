"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes ratios.

A text's character n-grams are hashed to a fixed number of slots.  Spark counts in how many labelled documents of either class each
slot occurs; the log ratio of the two smoothed shares is the slot's weight under
naive Bayes.  The slots whose counts speak most clearly become features, each
scaled by its ratio, and a regularised logistic regression is fitted on top.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.common import filtered, known_labels

SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
SIZES = (3, 4, 5, 6)
FEATURES = 4096
#: At most so many labelled documents are counted, and so many of them fitted to, both chosen by a hash of their id.
#: They can then be sent to the tasks, and no text has to be shuffled to meet its label.
COUNT_DOCUMENTS = 100_000
FIT_DOCUMENTS = 20_000


def text_slots(text: str | None) -> np.ndarray:
    """Sorted distinct slots of a whole text's n-grams; none for an empty or null one.

    Case is ignored and any white space counts as one space, also around the text.
    """
    words = (text or "").lower().split()
    if not words:
        return np.empty(0, np.int64)
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), "<u4")
    present = np.zeros(SLOTS, bool)
    grams = codes  # polynomial hashes of the n-grams, modulo 2**32
    for n in range(2, SIZES[-1] + 1):
        grams = grams[:-1] * np.uint32(16777619) + codes[n - 1 :]
        if n in SIZES:
            present[(grams * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)] = True
    return np.flatnonzero(present)


@dataclass(frozen=True)
class Classifier:
    """``weights`` by slot, zero for slots that are no features."""

    weights: np.ndarray
    intercept: float

    def score(self, slots: np.ndarray) -> float:
        total = self.intercept + float(self.weights[slots].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -700, 700))))


def count_slots(labelled: DataFrame) -> DataFrame:
    """For each slot, the number of documents of class 0 and of class 1 that have it; slot -1 counts all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, SLOTS + 1), np.int64)
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist(), strict=True):
                counts[label, text_slots(text.as_py())] += 1
                counts[label, SLOTS] += 1
        used = np.flatnonzero(counts.any(axis=0))
        slots = np.where(used == SLOTS, -1, used).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[0, used]), pa.array(counts[1, used])], names=["slot", "zeros", "ones"])

    each = labelled.select("text", "label").mapInArrow(run, "slot int, zeros long, ones long")
    return each.groupBy("slot").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))


def _logistic(starts: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, n: int, penalty: float, rounds: int) -> tuple[np.ndarray, float]:
    """Weights and intercept by accelerated gradient steps; row i has columns[starts[i]:starts[i + 1]]."""
    blocks = []  # of documents, so that memory beyond the columns stays small
    for i in range(0, len(labels), 1000):
        part = slice(i, i + 1000)
        sizes = np.diff(starts[i : i + 1001])
        blocks.append((part, columns[starts[i] : starts[i] + sizes.sum()], sizes))

    def by_document(x: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(np.repeat(np.arange(len(sizes)), sizes), x[c], len(sizes)) for _, c, sizes in blocks])

    step = 4 / (by_document(values**2).max(initial=0.0) + 1)
    share = 0.5 / np.maximum(1, np.bincount(labels.astype(int), minlength=2))[labels.astype(int)]  # both classes weigh the same
    w = np.zeros(n + 1)
    ahead, momentum = w.copy(), 1.0
    for _ in range(rounds):
        z = by_document(ahead[:n] * values) + ahead[n]
        error = (1 / (1 + np.exp(-np.clip(z, -700, 700))) - labels) * share
        slope = sum(np.bincount(c, np.repeat(error[part], sizes), n) for part, c, sizes in blocks)
        gradient = np.append(slope * values + penalty * ahead[:n], error.sum())
        new = ahead - step * gradient
        grown = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, w, momentum = new + (momentum - 1) / grown * (new - w), new, grown
    return w[:n] * values, float(w[n])


def fit(docs: DataFrame, known: DataFrame, smoothing: float = 1.0, penalty: float = 1e-5, rounds: int = 300) -> Classifier | None:
    """Fit to the documents with a 0/1 ``label`` in ``known``; None unless both classes occur.

    ``COUNT_DOCUMENTS`` and ``FIT_DOCUMENTS`` bound what is learnt from.
    """
    docs = docs.select("doc_id", "text")
    by_hash = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label")
    rows = count_slots(docs.join(F.broadcast(by_hash.limit(COUNT_DOCUMENTS)), "doc_id")).toArrow()  # at most SLOTS + 1
    table = np.column_stack([rows.column(c).to_numpy() for c in ("slot", "zeros", "ones")]).astype(np.int64)
    everything = table[table[:, 0] == -1]
    if not len(everything) or not everything[0, 1:].all():
        return None
    zeros, ones = everything[0, 1:]
    table = table[table[:, 0] >= 0]
    share_of_ones = (table[:, 2] + smoothing) / (ones + 2 * smoothing)
    share_of_zeros = (table[:, 1] + smoothing) / (zeros + 2 * smoothing)
    ratio = np.log(share_of_ones / share_of_zeros)
    spread = np.sqrt(share_of_ones * (1 - share_of_ones) / ones + share_of_zeros * (1 - share_of_zeros) / zeros)
    strength = np.abs(share_of_ones - share_of_zeros) / spread
    best = np.sort(np.lexsort((table[:, 0], -strength))[:FEATURES])
    number = np.full(SLOTS, -1)
    number[table[best, 0]] = np.arange(len(best))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [number[text_slots(t.as_py())] for t in batch.column("text")]
            packed = [f[f >= 0].astype("<i4").tobytes() for f in features]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column("label")], names=["features", "label"])

    rows = docs.join(F.broadcast(by_hash.limit(FIT_DOCUMENTS)), "doc_id").select("text", "label").mapInArrow(run, "features binary, label int").toArrow()
    features = [np.frombuffer(f.as_buffer(), "<i4") for f in rows.column("features")]
    labels = rows.column("label").to_numpy().astype(float)
    starts = np.cumsum([0, *map(len, features)])
    weights, intercept = _logistic(starts, np.concatenate(features), ratio[best], labels, len(best), penalty, rounds)
    by_slot = np.zeros(SLOTS, np.float32)
    by_slot[table[best, 0]] = weights
    return Classifier(by_slot, intercept)


def score(docs: DataFrame, model: Classifier | None, key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: key, ``score`` (0 to 1, higher: class 1 likelier) and ``predicted``.

    Null and empty texts score by the intercept; without a model every row scores 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(text_slots(t.as_py())) if model else 0.0 for t in batch.column("text")], float)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(scores), pa.array((scores >= 0.5).astype("int32"))], names=[key, "score", "predicted"])

    schema = T.StructType([docs.schema[key], T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return docs.select(key, "text").mapInArrow(run, schema)


def train(docs: DataFrame, labels: DataFrame, label: str, held_out: Column) -> Classifier | None:
    """Fit to the labelled documents for which ``held_out`` is false."""
    return fit(docs, known_labels(labels, label, held_out))


def drop_toxic(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """The rows of ``docs`` that score below 0.5; all of them without a model."""
    return filtered(docs, lambda: lambda text: not model or model.score(text_slots(text)) < 0.5)

"""A learned transaction categorizer: description words and amount to one of ten labels.

It stands in for asking a language model to label each transaction.  Features
are the lower-cased words of the description, hashed into a fixed-width
vector, plus one token for the amount's sign and order of magnitude; a
multinomial naive Bayes model is fitted in a single distributed pass.
Labels are indexed from the fixed list of ten, so no job runs to discover
them, and every prediction is one of the ten.

Rows whose ``txn_id`` is a multiple of five are held out from training and
used to measure accuracy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.policy import KNOWN_CATEGORIES

HOLDOUT_MODULUS = 5
FEATURE_WIDTH = 1 << 18


@dataclass(frozen=True)
class FitResult:
    model: PipelineModel
    heldout_accuracy: float
    heldout_rows: int


def _labels():
    return F.array(*[F.lit(c) for c in KNOWN_CATEGORIES])


def deliveries_with_text(ledger: DataFrame) -> DataFrame:
    """Distinct deliveries that have a description, with their model features."""
    distinct = ledger.dropDuplicates(["txn_id", "loaded_at"]).where(F.col("description").isNotNull())
    words = F.filter(F.split(F.lower(F.col("description")), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    magnitude = F.floor(F.log2(F.abs(F.col("amount")).cast("double") + 1.0)).cast("int")
    amount_token = F.when(
        F.col("amount").isNull(), F.lit("amount:none")
    ).otherwise(F.concat(F.lit("amount:"), F.when(F.col("amount") < 0, "-").otherwise("+"), magnitude.cast("string")))
    labelled = F.array_position(_labels(), F.col("category"))
    return distinct.select(
        "txn_id",
        "loaded_at",
        "account_id",
        "category",
        F.concat(words, F.array(amount_token)).alias("words"),
        F.when(labelled > 0, (labelled - 1).cast("double")).alias("label"),
    )


def is_heldout(txn_id) -> F.Column:
    return F.pmod(txn_id, F.lit(HOLDOUT_MODULUS)) == 0


def fit_classifier(features: DataFrame, smoothing: float = 0.5) -> PipelineModel:
    """Fit on labelled rows that are not held out."""
    training = features.where(F.col("label").isNotNull() & ~is_heldout(F.col("txn_id")))
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="tf", numFeatures=FEATURE_WIDTH),
            NaiveBayes(featuresCol="tf", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        ]
    )
    return pipeline.fit(training)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every featured row with ``predicted_category``, always one of the ten labels."""
    scored = model.transform(features)
    return scored.withColumn(
        "predicted_category", F.element_at(_labels(), F.col("prediction").cast("int") + 1)
    )


def heldout_accuracy(predictions: DataFrame) -> tuple[float, int]:
    """Share of held-out, labelled rows whose prediction equals their category."""
    row = (
        predictions.where(is_heldout(F.col("txn_id")) & F.col("label").isNotNull())
        .agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double")).alias("acc"), F.count(F.lit(1)).alias("n"))
        .first()
    )
    return (float(row["acc"]) if row["acc"] is not None else float("nan"), int(row["n"]))


def learn_and_label(ledger: DataFrame) -> tuple[FitResult, DataFrame]:
    """Fit on the ledger's labelled rows and label every delivery that has a description."""
    features = deliveries_with_text(ledger)
    model = fit_classifier(features)
    predictions = predict(model, features)
    accuracy, n = heldout_accuracy(predictions)
    labels = predictions.select("txn_id", "loaded_at", "account_id", "predicted_category")
    return FitResult(model, accuracy, n), labels

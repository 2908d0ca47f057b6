"""The learned categorizer labels every described delivery and generalizes to held-out rows."""

import numpy as np
from pyspark.sql import functions as F

from spendscope.operators import classifier as clf
from spendscope.policy import KNOWN_CATEGORIES
from spendscope.sources.tables import read_ledger


def test_heldout_accuracy_and_coverage(spark, sf001):
    ledger = read_ledger(spark, sf001)
    result, labels = clf.learn_and_label(ledger)
    assert result.heldout_rows > 1000
    assert result.heldout_accuracy >= 0.85
    expected = ledger.where(F.col("description").isNotNull()).select("txn_id", "loaded_at").distinct().count()
    assert labels.count() == expected
    assert labels.select("txn_id", "loaded_at").distinct().count() == expected
    assert labels.where(~F.col("predicted_category").isin(*KNOWN_CATEGORIES)).count() == 0


def test_heldout_rows_do_not_change_the_model(spark, sf001):
    ledger = read_ledger(spark, sf001)
    base = clf.fit_classifier(clf.deliveries_with_text(ledger)).stages[-1]
    # Relabel every held-out row; a model that never trains on them stays the same.
    relabelled = ledger.withColumn(
        "category", F.when(clf.is_heldout(F.col("txn_id")), F.lit("Others")).otherwise(F.col("category"))
    )
    other = clf.fit_classifier(clf.deliveries_with_text(relabelled)).stages[-1]
    assert np.allclose(base.pi.toArray(), other.pi.toArray())
    assert np.allclose(base.theta.toArray(), other.theta.toArray())

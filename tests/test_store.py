"""Published tables switch versions atomically, and reruns add nothing twice."""

import tempfile
from spendscope.plans.store import TableStore


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="spendscope-store-"))


def test_uncommitted_version_stays_invisible(spark):
    store = _store(spark)
    store.publish(spark.range(3), "t")
    # A writer that stopped after its data files but before its commit marker.
    spark.range(100).write.parquet(f"{store.path('t')}/data/version=99999999999999999999")
    assert store.current("t").count() == 3
    store.publish(spark.range(5), "t")
    assert store.current("t").count() == 5


def test_append_reads_committed_batches_only(spark):
    store = _store(spark)
    assert store.read_all("a") is None
    store.append(spark.range(2), "a")
    store.append(spark.range(3), "a")
    spark.range(50).write.parquet(f"{store.path('a')}/data/version=1")
    assert store.read_all("a").count() == 5

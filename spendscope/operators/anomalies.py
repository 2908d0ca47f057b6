"""Interquartile fences and outlier transactions per account and category.

Exact quartiles need the values at given ranks of a sorted group.  Sorting a
whole group in one task fails when one account holds a large share of all
rows, so every group locates its ranks in three distributed steps:

1. count each distinct amount (in cents) per group, combined map-side;
2. sum the counts into coarse, order-preserving magnitude buckets (at most a
   thousand or so per group) and take running counts over the buckets, so each
   quartile rank is placed in one bucket;
3. take exact running counts only inside the one to four buckets that hold a
   wanted rank, and read the values off.

Quartiles interpolate linearly between the values at the neighbouring ranks
(position ``p × (m − 1)`` over the ``m`` non-null amounts).  In cents every
quartile and fence is a multiple of 1/8, so comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.policy import DEFAULT_POLICY, Policy

_KEYS = ["account_id", "category"]

# Buckets per doubling of magnitude: finer buckets mean fewer values to sort
# in the chosen buckets, coarser ones fewer bucket rows per group.
_BUCKETS_PER_OCTAVE = 8


def _cents(col) -> F.Column:
    return (col * 100).cast("bigint")


def _bucket(cents) -> F.Column:
    """Order-preserving coarse bucket of an amount in cents: sign times log-magnitude step."""
    step = F.floor(F.log2(F.abs(cents).cast("double") + 1.0) * _BUCKETS_PER_OCTAVE) + 1
    return (F.signum(cents).cast("bigint") * step).cast("bigint")


def group_sizes(ledger: DataFrame, policy: Policy = DEFAULT_POLICY, totals: DataFrame | None = None) -> DataFrame:
    """Groups with enough rows for a fence: n counts rows, m non-null amounts.

    When the shared per-month aggregate is at hand the sizes are summed from
    it, which saves a pass over the ledger.
    """
    if totals is not None:
        sizes = totals.where(F.col("category").isNotNull()).groupBy(*_KEYS).agg(
            F.sum("n_rows").alias("n"), F.sum("n_amounts").alias("m")
        )
    else:
        sizes = ledger.where(F.col("category").isNotNull()).groupBy(*_KEYS).agg(
            F.count(F.lit(1)).alias("n"), F.count("amount").alias("m")
        )
    return sizes.where(F.col("n") >= policy.outlier_min_rows)


def _wanted_ranks(sizes: DataFrame) -> DataFrame:
    """Per group with non-null amounts: the 0-based ranks around p·(m−1) for p = 1/4 and 3/4."""
    wanted = sizes.where(F.col("m") > 0).select(
        *_KEYS,
        "m",
        ((F.col("m") - 1) / 4).cast("double").alias("pos1"),
        (3 * (F.col("m") - 1) / 4).cast("double").alias("pos3"),
    )
    return wanted.select(
        *_KEYS,
        "m",
        "pos1",
        "pos3",
        F.floor("pos1").cast("bigint").alias("lo1"),
        F.ceil("pos1").cast("bigint").alias("hi1"),
        F.floor("pos3").cast("bigint").alias("lo3"),
        F.ceil("pos3").cast("bigint").alias("hi3"),
    )


_RANKS = ["lo1", "hi1", "lo3", "hi3"]


def _pick_values(located: DataFrame) -> DataFrame:
    """Per group, the values whose running-count range holds each wanted rank."""

    def value_at(rank):
        hit = (F.col("run_start") <= F.col(rank)) & (F.col(rank) < F.col("run_end"))
        return F.max(F.when(hit, F.col("cents"))).cast("double").alias(f"v_{rank}")

    return located.groupBy(*_KEYS).agg(*[value_at(r) for r in _RANKS])


def _values_at_ranks(values: DataFrame, wanted: DataFrame) -> DataFrame:
    """Running counts only inside the coarse buckets that hold a wanted rank.

    The counted values are dealt by group once, which serves every step.  For
    that the bucket must never be null: a join on a column that may be adds a
    filter to one side only, and the values would be counted again for it.
    """
    bucket = F.coalesce(_bucket(F.col("cents")), F.lit(0))
    keyed = values.repartition(*_KEYS).withColumn("bucket", bucket).hint("merge")
    buckets = keyed.groupBy(*_KEYS, "bucket").agg(F.sum("cnt").alias("bcnt"))
    before = Window.partitionBy(*_KEYS).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("start", F.coalesce(F.sum("bcnt").over(before), F.lit(0)))

    def holds(rank):
        return (F.col("start") <= F.col(rank)) & (F.col(rank) < F.col("start") + F.col("bcnt"))

    chosen = buckets.join(wanted.select(*_KEYS, *_RANKS), _KEYS)
    chosen = chosen.where(holds("lo1") | holds("hi1") | holds("lo3") | holds("hi3")).select(
        *_KEYS, "bucket", "start", *_RANKS
    )
    inside = Window.partitionBy(*_KEYS, "bucket").orderBy("cents").rowsBetween(Window.unboundedPreceding, 0)
    located = (
        keyed.join(chosen, [*_KEYS, "bucket"])
        .withColumn("run_end", F.col("start") + F.sum("cnt").over(inside))
        .withColumn("run_start", F.col("run_end") - F.col("cnt"))
    )
    return _pick_values(located)


def _exact_quartile_cents(ledger: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per group with non-null amounts: q1 and q3 in cents (double), exactly interpolated."""
    values = (
        ledger.where(F.col("category").isNotNull() & F.col("amount").isNotNull())
        .select(*_KEYS, _cents(F.col("amount")).alias("cents"))
        .groupBy(*_KEYS, "cents")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    wanted = _wanted_ranks(sizes)
    picked = _values_at_ranks(values, wanted)
    frac1 = F.col("pos1") - F.col("lo1")
    frac3 = F.col("pos3") - F.col("lo3")
    return picked.join(wanted, _KEYS).select(
        *_KEYS,
        (F.col("v_lo1") + (F.col("v_hi1") - F.col("v_lo1")) * frac1).alias("q1c"),
        (F.col("v_lo3") + (F.col("v_hi3") - F.col("v_lo3")) * frac3).alias("q3c"),
    )


def _with_fence(quartiles: DataFrame, sizes: DataFrame, policy: Policy) -> DataFrame:
    k = float(policy.outlier_iqr_multiplier)
    joined = sizes.join(quartiles, _KEYS, "left")
    fence_c = F.col("q3c") + (F.col("q3c") - F.col("q1c")) * k
    return joined.select(
        *_KEYS,
        "n",
        (F.col("q1c") / 100.0).alias("q1"),
        (F.col("q3c") / 100.0).alias("q3"),
        (fence_c / 100.0).alias("upper_fence"),
        fence_c.alias("fence_cents"),
    )


def iqr_fence_table(ledger: DataFrame, policy: Policy = DEFAULT_POLICY, totals: DataFrame | None = None) -> DataFrame:
    """Exact fences with the fence in cents kept for exact comparisons."""
    sizes = group_sizes(ledger, policy, totals)
    return _with_fence(_exact_quartile_cents(ledger, sizes), sizes, policy)


def iqr_fences(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per account and category with at least three rows: q1, q3 and the upper fence."""
    return iqr_fence_table(ledger, policy).drop("fence_cents")


def approx_iqr_fences(ledger: DataFrame, policy: Policy = DEFAULT_POLICY, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch: bounded memory per group, rank error ≤ m / accuracy."""
    sizes = group_sizes(ledger, policy)
    sketch = (
        ledger.where(F.col("category").isNotNull() & F.col("amount").isNotNull())
        .groupBy(*_KEYS)
        .agg(F.percentile_approx(_cents(F.col("amount")).cast("double"), [0.25, 0.75], accuracy).alias("q"))
        .select(*_KEYS, F.col("q")[0].alias("q1c"), F.col("q")[1].alias("q3c"))
    )
    return _with_fence(sketch, sizes, policy).drop("fence_cents")


def above_fence(ledger: DataFrame, fences: DataFrame) -> DataFrame:
    """Transactions strictly above their group's upper fence, by the exact fences of ``iqr_fence_table``."""
    limits = fences.where(F.col("fence_cents").isNotNull()).select(*_KEYS, "upper_fence", "fence_cents")
    return (
        ledger.where(F.col("amount").isNotNull() & F.col("category").isNotNull())
        .join(limits, _KEYS)
        .where(_cents(F.col("amount")).cast("double") > F.col("fence_cents"))
        .select("account_id", "txn_id", "loaded_at", "date", "amount", "category", "description", "upper_fence")
    )


def with_flagged_count(flagged: DataFrame) -> DataFrame:
    """Flagged transactions with their account's number of them.

    The count is a grouped aggregate joined back, not a window over the
    account, so a large account's outliers are never gathered in one task.
    """
    counts = flagged.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_flagged"))
    return flagged.join(counts, "account_id")


def iqr_anomalies(ledger: DataFrame, fences: DataFrame | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Transactions strictly above their group's upper fence, with the account's flagged count."""
    fences = iqr_fence_table(ledger, policy) if fences is None else fences
    return with_flagged_count(above_fence(ledger, fences))

"""Spending habits of an account: bills that return every month, and months that stand out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.operators.spending import MONEY
from spendscope.policy import DEFAULT_POLICY, Policy

# Days between two payments of a monthly bill, bounds included.
SHORTEST_GAP, LONGEST_GAP = 25, 35
FEWEST_PAYMENTS = 3


def recurring_payments(usable: DataFrame) -> DataFrame:
    """Runs of at least three payments to one merchant, each about a month after the one before.

    ``usable`` holds current transactions fit for analysis.  Merchants are told
    apart by the letters of their description alone, since statements add
    store numbers and dates; transactions without letters or with an amount of
    zero or less are no payments.  Payments of one day to one merchant count as
    one.  A run is active while its next payment may still come: its last one
    lies at most 35 days before the account's latest transaction.
    """
    merchant = F.regexp_replace(F.lower("description"), r"[^\p{L}]", "")
    payments = (
        usable.where(F.col("amount") > 0)
        .select("account_id", merchant.alias("merchant"), "date", "amount")
        .where(F.col("merchant") != "")
        .groupBy("account_id", "merchant", "date")
        .agg(F.sum("amount").cast(MONEY).alias("amount"))
    )
    in_order = Window.partitionBy("account_id", "merchant").orderBy("date")

    def a_month(earlier: Column | str, later: Column | str) -> Column:
        return F.coalesce(F.date_diff(later, earlier).between(SHORTEST_GAP, LONGEST_GAP), F.lit(False))

    series = (
        payments.withColumn("follows", a_month(F.lag("date").over(in_order), "date"))
        .withColumn("followed", a_month("date", F.lead("date").over(in_order)))
        .withColumn("series", F.sum(F.when(F.col("follows"), 0).otherwise(1)).over(in_order))
        # Most purchases stand alone; grouping them would take memory for each.
        .where(F.col("follows") | F.col("followed"))
        .groupBy("account_id", "merchant", "series")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("n_payments"),
            F.sum("amount").cast(MONEY).alias("total"),
            F.max_by("amount", "date").alias("last_amount"),
        )
        .where(F.col("n_payments") >= FEWEST_PAYMENTS)
    )
    latest = usable.groupBy("account_id").agg(F.max("date").alias("latest"))
    is_active = F.date_diff("latest", "last_date") <= LONGEST_GAP
    return series.join(latest, "account_id").withColumn("is_active", is_active).drop("series", "latest")


def spending_spikes(totals: DataFrame, monthly: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Months whose total lies above the account's upper fence, split among its categories.

    ``totals`` are sums per account, month and category, ``monthly`` per account
    and month.  ``usual`` is a category's mean over the other observed months,
    with 0 where it has no rows, so the excesses of a month add up to what it
    lies above the mean of the others.  Rows without a category form one of
    their own.  Sums stay whole cents until the last division.  An account has
    one row a month here, so its quartiles need no distributed ranks.
    """
    cents = (F.col("total") * 100).cast("decimal(38,0)")
    quartiles = F.percentile(cents.cast("double"), F.array(F.lit(0.25), F.lit(0.75)))
    months = monthly.groupBy("account_id").agg(F.count("*").alias("n"), quartiles.alias("q"))
    fence = F.col("q")[1] + (F.col("q")[1] - F.col("q")[0]) * float(policy.outlier_iqr_multiplier)
    fences = months.where(F.col("n") >= policy.outlier_min_rows).select("account_id", "n", fence.alias("fence"))
    spikes = monthly.join(fences, "account_id").where(cents.cast("double") > F.col("fence"))

    by_month = F.map_from_entries(F.collect_list(F.struct("month", cents.alias("cents"))))
    categories = totals.where(F.col("month").isNotNull()).groupBy("account_id", "category").agg(
        F.sum(cents).cast("decimal(38,0)").alias("in_all"), by_month.alias("by_month")
    )
    here = F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0)).cast("decimal(38,0)")
    others = (F.col("n") - 1) * 100.0
    return spikes.join(categories, "account_id").withColumn("here", here).select(
        "account_id",
        "month",
        "category",
        F.col("total").alias("month_total"),
        (F.col("fence") / 100.0).alias("upper_fence"),
        ((F.col("in_all") - F.col("here")).cast("double") / others).alias("usual"),
        ((F.col("here") * F.col("n") - F.col("in_all")).cast("double") / others).alias("excess"),
    )

"""Spending summaries per account, derived from one shared aggregate.

The ledger is grouped once by ``(account_id, month, category)``; category
totals, monthly totals, shares and the account overview are all re-aggregations
of that much smaller table.  Spark combines each group map-side before the
shuffle, so an account with a large share of all rows costs no more than a
small one.  Only the top-transaction report needs individual rows; it keeps at
most ``n`` rows per account and map partition before its shuffle.

Every ledger row counts as given (repeats and refunds included), categories
compare as exact strings, null amounts add nothing and an all-null sum is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.text import with_ratio_half_even

MONEY = "decimal(38,2)"


def month_start(date_col) -> F.Column:
    """First day of the date's month; null for a null date."""
    return F.trunc(date_col, "month")


def account_month_category_totals(ledger: DataFrame) -> DataFrame:
    """The shared aggregate: one row per (account_id, month, category), null keys included.

    Columns: account_id, month, category, total, n_rows, n_amounts, first_date, last_date.
    """
    return ledger.groupBy("account_id", month_start(F.col("date")).alias("month"), "category").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("total"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("amount").alias("n_amounts"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def monthly_summary(totals: DataFrame) -> DataFrame:
    """Per account and calendar month with dated rows: the month's total spend."""
    return (
        totals.where(F.col("month").isNotNull())
        .groupBy("account_id", "month")
        .agg(F.sum("total").cast(MONEY).alias("total"))
    )


def category_totals(totals: DataFrame) -> DataFrame:
    """Per account and non-null category: total, non-null amount count, row count."""
    return (
        totals.where(F.col("category").isNotNull())
        .groupBy("account_id", "category")
        .agg(
            F.sum("total").cast(MONEY).alias("total"),
            F.sum("n_amounts").alias("transactions"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def spending_summary(totals: DataFrame) -> DataFrame:
    """Per account and category: total, transactions with an amount, and mean per transaction."""
    cats = category_totals(totals)
    return cats.select(
        "account_id",
        "category",
        "total",
        "transactions",
        F.when(F.col("transactions") > 0, F.col("total").cast("double") / F.col("transactions")).alias(
            "avg_per_transaction"
        ),
    )


def category_breakdown(totals: DataFrame) -> DataFrame:
    """Each category's total and its share of all the account's spending, in percent.

    The account total includes rows without a category, so shares need not sum
    to 100.  The share is rounded to two decimals, halves to even, from the
    exact decimal totals.
    """
    by_cat = totals.groupBy("account_id", "category").agg(F.sum("total").cast(MONEY).alias("total"))
    account_total = F.sum("total").over(Window.partitionBy("account_id"))
    with_total = by_cat.withColumn("account_total", account_total).where(F.col("category").isNotNull())
    with_total = with_total.withColumn("_hundredfold", F.col("total") * 100)
    shares = with_ratio_half_even(with_total, "_hundredfold", "account_total", "pct", 2)
    return shares.select("account_id", "category", "total", "pct")


def monthly_rollup(totals: DataFrame) -> DataFrame:
    """Per account and month (null month included): total, rows and date range."""
    return totals.groupBy("account_id", "month").agg(
        F.sum("total").cast(MONEY).alias("total"),
        F.sum("n_rows").alias("n_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def expense_overview(totals: DataFrame) -> DataFrame:
    """Per account: date range, total spent, rows, months with spending, mean monthly spend.

    The mean is over observed months only, so gaps are not filled and rows
    without a date are left out of it (they still count in the total).
    """
    months = monthly_rollup(totals)
    dated = F.col("month").isNotNull()
    agg = months.groupBy("account_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("total").cast(MONEY).alias("total_spent"),
        F.sum("n_rows").alias("n_transactions"),
        F.count("month").alias("n_months"),
        F.sum(F.when(dated, F.col("total"))).alias("dated_total"),
    )
    return agg.select(
        "account_id",
        "first_date",
        "last_date",
        "total_spent",
        "n_transactions",
        "n_months",
        F.when(F.col("n_months") > 0, F.col("dated_total").cast("double") / F.col("n_months")).alias("avg_monthly"),
    )


def category_spend(totals: DataFrame, overview: DataFrame | None = None) -> DataFrame:
    """Per account and category: its total, the account's observed months, and the total per such month."""
    overview = expense_overview(totals) if overview is None else overview
    months = overview.where(F.col("n_months") >= 1).select("account_id", "n_months")
    cats = category_totals(totals).select("account_id", "category", "total")
    monthly = F.col("total").cast("double") / F.col("n_months")
    return cats.join(months, "account_id").select("account_id", "category", "total", "n_months", monthly.alias("monthly_actual"))


def category_monthly_average(totals: DataFrame, overview: DataFrame | None = None) -> DataFrame:
    """Category total divided by the account's number of observed months (not the category's)."""
    return category_spend(totals, overview).select("account_id", "category", "monthly_actual")


def top_transactions(ledger: DataFrame, n: int = 5) -> DataFrame:
    """Per account, the ``n`` largest amounts; ties go to the smaller txn_id, then earlier load.

    ``row_number`` with a constant bound lets Spark keep only ``n`` rows per
    account in every map partition before the shuffle, so the sort after it is
    tiny even for the largest account.
    """
    order = Window.partitionBy("account_id").orderBy(F.desc("amount"), F.asc("txn_id"), F.asc("loaded_at"))
    ranked = ledger.where(F.col("amount").isNotNull()).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(
        "account_id", "rank", "txn_id", "date", "amount", "category", "description"
    )


def top_categories(totals: DataFrame, n: int = 3) -> DataFrame:
    """Per account, the ``n`` categories with the largest totals; ties by name in code-point order."""
    cats = category_totals(totals).select("account_id", "category", "total")
    order = Window.partitionBy("account_id").orderBy(F.desc("total"), F.asc("category"))
    return (
        cats.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("account_id", "rank", "category", "total")
    )

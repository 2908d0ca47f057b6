"""What lies behind an account's trend: the categories that drive it, its seasons, and budgets it is heading past.

Slopes and deviations are computed as exact fractions of whole cents and become
doubles only at the end, so a category that doesn't move the trend has a slope
of exactly 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.operators.budget import overspend_threshold
from spendscope.policy import DEFAULT_POLICY, Policy

_BIG = "decimal(38,0)"


def _cents(total: str) -> Column:
    return (F.col(total) * 100).cast(_BIG)


def _position_sums(n: Column) -> tuple[Column, Column]:
    """Sum of the positions 0..n-1, and n² times their variance."""
    n = n.cast(_BIG)
    return (n * (n - 1) / 2).cast(_BIG), (n * n * (n * n - 1) / 12).cast(_BIG)


def trend_drivers(totals: DataFrame, indexed: DataFrame) -> DataFrame:
    """The slope of each account's trend line split among its categories.

    ``totals`` are sums per account, month and category, ``indexed`` the
    account's observed months with their positions.  A category's slope is that
    of its own monthly totals over all of the account's months, with 0 where it
    has no rows.  Slopes of sums are sums of slopes, so they add up to the
    account's.  Rows without a category form one of their own; accounts with
    fewer than two months have no trend.
    """
    months = indexed.groupBy("account_id").agg(F.count("*").alias("n")).where(F.col("n") >= 2)
    placed = totals.join(indexed.select("account_id", "month", "x"), ["account_id", "month"])
    cents = _cents("total")
    sums = placed.groupBy("account_id", "category").agg(
        F.sum(cents).cast(_BIG).alias("sc"), F.sum(F.col("x").cast(_BIG) * cents).cast(_BIG).alias("sxc")
    )
    whole = sums.groupBy("account_id").agg(F.sum("sc").cast(_BIG).alias("all_sc"), F.sum("sxc").cast(_BIG).alias("all_sxc"))
    sx, dx = _position_sums(F.col("n"))

    def slope(sc: str, sxc: str) -> Column:
        covariance = (F.col("n").cast(_BIG) * F.col(sxc) - sx * F.col(sc)).cast(_BIG)
        return covariance.cast("double") / dx.cast("double") / 100.0

    return sums.join(whole.join(months, "account_id"), "account_id").select(
        "account_id", "category", slope("sc", "sxc").alias("slope"), slope("all_sc", "all_sxc").alias("account_slope")
    )


def seasonal_patterns(indexed: DataFrame) -> DataFrame:
    """Calendar months in which an account spends above or below its trend line year after year.

    A month's deviation is its total minus the trend line there.  ``pattern``
    is 'peak' when all years of a calendar month lie at least a cent above the
    line, 'dip' when all lie at least a cent below, else 'none'.  Calendar
    months observed in a single year, and accounts without a line, have no row.
    """
    cents, x = _cents("total"), F.col("x").cast(_BIG)
    sums = indexed.groupBy("account_id").agg(
        F.count("*").alias("n"), F.sum(cents).cast(_BIG).alias("sc"), F.sum(x * cents).cast(_BIG).alias("sxc")
    )
    n = F.col("n").cast(_BIG)
    sx, dx = _position_sums(F.col("n"))
    lines = sums.where(F.col("n") >= 2).select("account_id", "n", "sc", sx.alias("sx"), dx.alias("dx"), (n * F.col("sxc") - sx * F.col("sc")).cast(_BIG).alias("covariance"))
    # Deviations in cents, times the common denominator n * dx.
    above_mean = (F.col("dx") * (n * cents - F.col("sc")).cast(_BIG)).cast(_BIG)
    along_line = (F.col("covariance") * (n * x - F.col("sx")).cast(_BIG)).cast(_BIG)
    unit = (n * F.col("dx")).cast(_BIG)
    deviations = indexed.join(lines, "account_id").select(
        "account_id", F.month("month").alias("month_of_year"), F.year("month").alias("year"), (above_mean - along_line).cast(_BIG).alias("deviation"), unit.alias("unit")
    )
    seasons = deviations.groupBy("account_id", "month_of_year").agg(
        F.count("year").alias("n_years"),
        F.sum("deviation").cast(_BIG).alias("sum"),
        F.min("deviation").alias("least"),
        F.max("deviation").alias("most"),
        F.first("unit").alias("unit"),
    )
    pattern = F.when(F.col("least") >= F.col("unit"), "peak").when(F.col("most") <= -F.col("unit"), "dip").otherwise("none")
    mean = F.col("sum").cast("double") / F.col("unit").cast("double") / F.col("n_years") / 100.0
    return seasons.where(F.col("n_years") >= 2).select(
        "account_id", "month_of_year", "n_years", mean.alias("mean_deviation"), pattern.alias("pattern")
    )


def overspending_outlook(
    profiles: DataFrame, allocations: DataFrame, category_forecast: DataFrame, forecast: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Coming months in which a category's forecast exceeds its budget line, or the account's its income.

    Only an excess above the overspending threshold counts.  A category without
    a line has a budget of 0.  Rows without a category compare the account's
    whole forecast with its income.
    """
    income = profiles.where(F.col("monthly_income").isNotNull()).select("account_id", "monthly_income")
    limits = income.select("account_id", "monthly_income", overspend_threshold(F.col("monthly_income"), policy).alias("threshold"))
    columns = ["account_id", "category", "horizon", "month", "predicted", "recommended"]
    lines = category_forecast.join(allocations.select("account_id", "category", "recommended"), ["account_id", "category"], "left")
    by_category = lines.na.fill(0.0, ["recommended"]).select(*columns).join(limits.drop("monthly_income"), "account_id")
    overall = forecast.join(limits, "account_id").select(
        "account_id", F.lit(None).cast("string").alias("category"), "horizon", "month", "predicted",
        F.col("monthly_income").cast("double").alias("recommended"), "threshold",
    )
    excess = F.col("predicted") - F.col("recommended")
    return by_category.unionByName(overall).where(excess > F.col("threshold")).select(*columns, excess.alias("excess"), "threshold")

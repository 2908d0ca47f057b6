"""The advice stage per account, and population roll-ups across all accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.operators.budget import overspend_threshold, resolved_risk
from spendscope.policy import DEFAULT_POLICY, Policy


def advice_summary(
    savings: DataFrame, investments: DataFrame, overspending: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Savings, overspending threshold and count, investable amount and emergency fund per account."""
    over = overspending.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_overspending"), F.sum("excess").alias("total_excess")
    )
    invest = investments.where(F.col("position") == 1).select("account_id", "risk", "investable_monthly")
    return (
        savings.join(invest, "account_id", "left")
        .join(over, "account_id", "left")
        .select(
            "account_id",
            "monthly_income",
            "avg_monthly",
            "monthly_savings",
            "savings_rate",
            "risk",
            overspend_threshold(F.col("monthly_income"), policy).alias("threshold"),
            F.coalesce(F.col("n_overspending"), F.lit(0).cast("bigint")).alias("n_overspending"),
            F.coalesce(F.col("total_excess"), F.lit(0.0)).alias("total_excess"),
            "investable_monthly",
            (F.col("avg_monthly") * float(policy.emergency_months)).alias("emergency_fund_target"),
        )
    )


def overspending_prevalence(overspending: DataFrame) -> DataFrame:
    """Per category: how many accounts overspend in it, and the total and mean excess."""
    return overspending.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.sum("excess").alias("total_excess"),
    ).withColumn("mean_excess", F.col("total_excess") / F.col("n_accounts"))


def population_kpi_rollup(
    savings: DataFrame, profiles: DataFrame, trends: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Savings health per resolved risk tolerance across all budgeted accounts."""
    risk = profiles.select("account_id", resolved_risk(F.col("risk_tolerance"), policy).alias("risk"))
    rising = trends.where(F.col("trend") == "increasing").select("account_id", F.lit(1).alias("rising"))
    base = savings.join(risk, "account_id").join(rising, "account_id", "left")
    return base.groupBy("risk").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count(F.when(F.col("savings_rate") >= policy.savings_rate_target, 1)).alias("n_on_track"),
        F.count(F.when(F.col("monthly_savings") < 0, 1)).alias("n_in_deficit"),
        F.avg("savings_rate").alias("mean_savings_rate"),
        F.count("rising").alias("n_increasing"),
    )

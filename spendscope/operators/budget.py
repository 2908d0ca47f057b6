"""Goal-aware budgets, savings, overspending and portfolio splits per account.

Profiles carry the scalar inputs (income, goals text, risk tolerance); the
policy constants are inline arrays and maps inside expressions.  An account takes
part in the budget stage when it has a profile with a known income and at
least one month of spending.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.policy import DEFAULT_POLICY, Policy


_EXACT = "decimal(38,6)"


def counted_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles that can be budgeted: those with a known monthly income."""
    return profiles.where(F.col("monthly_income").isNotNull())


def resolved_risk(risk_col, policy: Policy = DEFAULT_POLICY):
    """The risk label if it is exactly a known one, else the default (case and spaces matter)."""
    return F.when(risk_col.isin(*policy.risk_labels), risk_col).otherwise(F.lit(policy.default_risk))


def goal_boost_expr(goals_col, policy: Policy = DEFAULT_POLICY):
    """Sum of the boosts of every goal keyword found in the lower-cased goals text."""
    text = F.lower(F.coalesce(goals_col, F.lit("")))
    total = F.lit(Decimal("0")).cast("decimal(5,4)")
    for keyword, boost in policy.goal_boosts:
        total = total + F.when(text.contains(keyword), F.lit(Decimal(boost))).otherwise(F.lit(Decimal("0")))
    return total.cast("decimal(5,4)")


def goal_savings_boost(profiles: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per counted profile: the goal boost and the extra monthly savings it means."""
    boosted = counted_profiles(profiles).select(
        "account_id", "monthly_income", goal_boost_expr(F.col("financial_goals"), policy).alias("boost")
    )
    return boosted.select(
        "account_id",
        "boost",
        (F.col("boost") * F.col("monthly_income")).cast("decimal(38,6)").alias("boost_amount"),
    )


def exact_allocations(profiles: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per counted profile, the nine budget lines with the savings share raised by the boost.

    With a positive boost ``b`` the savings share becomes ``min(base + b, cap)``
    and each funding line ``max(base − b/3, floor)``; other lines keep their
    base share.  The nine lines are an inline array exploded per profile, so
    no join is needed.  ``thrice`` is three times the recommended amount as an
    exact decimal, for comparisons in which a tie must be a tie.
    """
    boosted = counted_profiles(profiles).select(
        "account_id",
        "monthly_income",
        goal_boost_expr(F.col("financial_goals"), policy).alias("boost"),
        F.inline(policy.budget_lines()),
    )
    b, base = F.col("boost"), F.col("base_share")
    is_savings = F.col("category") == F.lit(policy.savings_category)
    # Three times the share is a finite decimal, so a line of 15.72 is exactly that and not a little less.
    thrice = (
        F.when(b <= 0, base * 3)
        .when(is_savings, F.least(base + b, F.lit(Decimal(policy.savings_cap))) * 3)
        .when(F.col("funds_boost"), F.greatest(base * 3 - b, F.lit(Decimal(policy.funding_floor)) * 3))
        .otherwise(base * 3)
    )

    def third(amount):
        return (amount.cast("decimal(38,16)") / 3).cast("double")

    return boosted.withColumn("thrice", thrice).select(
        "account_id",
        "category",
        third(F.col("thrice")).alias("share"),
        third(F.col("monthly_income") * F.col("thrice")).alias("recommended"),
        (F.col("monthly_income") * F.col("thrice")).cast(_EXACT).alias("thrice"),
    )


def goal_aware_allocations(profiles: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per counted profile, the nine recommended budget lines: share of income and amount."""
    return exact_allocations(profiles, policy).drop("thrice")


def budget_targets(profiles: DataFrame, allocations: DataFrame | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Needs, wants and savings targets of the 50/30/20 rule, with the boosted savings line."""
    allocations = goal_aware_allocations(profiles, policy) if allocations is None else allocations
    savings = allocations.where(F.col("category") == policy.savings_category).select(
        "account_id", F.col("recommended").alias("savings_budget")
    )
    income = counted_profiles(profiles).select("account_id", "monthly_income")
    return income.join(savings, "account_id").select(
        "account_id",
        "monthly_income",
        (F.col("monthly_income") * F.lit(Decimal(policy.needs_share))).cast("double").alias("needs_budget"),
        (F.col("monthly_income") * F.lit(Decimal(policy.wants_share))).cast("double").alias("wants_budget"),
        "savings_budget",
    )


def eligible_accounts(overview: DataFrame, profiles: DataFrame) -> DataFrame:
    """Accounts in the budget stage: counted profile and at least one observed month."""
    months = overview.where(F.col("n_months") >= 1).select("account_id", "n_months", "avg_monthly")
    return months.join(counted_profiles(profiles).select("account_id", "monthly_income"), "account_id")


def exact_variance(spend: DataFrame, allocations: DataFrame, eligible: DataFrame) -> DataFrame:
    """Monthly actual against recommended over the union of spent and budgeted categories.

    Built as a union and one grouped aggregate rather than a full outer join,
    so each side is shuffled once and combined map-side.  ``over`` is the excess
    over all of the account's months, times three, as an exact decimal: doubles
    of an average and a line that are equal need not be.
    """
    months = eligible.select("account_id", "n_months")
    actual = spend.drop("n_months").join(months, "account_id").select(
        "account_id", "category", "n_months", "monthly_actual", (F.col("total") * 3).cast(_EXACT).alias("over"), F.lit(None).cast("double").alias("recommended")
    )
    line = (F.col("thrice") * F.col("n_months")).cast(_EXACT)
    budgeted = allocations.join(months, "account_id").select(
        "account_id", "category", "n_months", F.lit(None).cast("double").alias("monthly_actual"), (-line).alias("over"), "recommended"
    )
    merged = actual.unionByName(budgeted).groupBy("account_id", "category").agg(
        F.coalesce(F.max("monthly_actual"), F.lit(0.0)).alias("monthly_actual"),
        F.coalesce(F.max("recommended"), F.lit(0.0)).alias("recommended"),
        F.sum("over").cast(_EXACT).alias("over"),
        F.max("n_months").alias("n_months"),
    )
    return merged.withColumn("delta", F.col("monthly_actual") - F.col("recommended"))


def budget_variance(variance: DataFrame) -> DataFrame:
    """Per account and category, monthly actual, recommended amount and their difference."""
    return variance.select("account_id", "category", "monthly_actual", "recommended", "delta")


def budget_vs_actual(variance: DataFrame, allocations: DataFrame) -> DataFrame:
    """Each budget line beside its monthly actual, flagged when actual exceeds it."""
    return allocations.select("account_id", "category").join(variance, ["account_id", "category"]).select(
        "account_id",
        "category",
        F.col("recommended").alias("budget"),
        F.col("monthly_actual").alias("actual"),
        (F.col("over") > 0).alias("over_budget"),
    )


def savings_metrics(eligible: DataFrame) -> DataFrame:
    """Monthly savings after mean spending, the savings rate in percent, and annual savings."""
    income = F.col("monthly_income").cast("double")
    savings = income - F.col("avg_monthly")
    return eligible.select(
        "account_id",
        "monthly_income",
        "avg_monthly",
        savings.alias("monthly_savings"),
        F.when(F.col("monthly_income") == 0, F.lit(0.0)).otherwise(savings / income * 100.0).alias("savings_rate"),
        (savings * 12.0).alias("annual_savings"),
    )


def emergency_fund_target(overview: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Six months of mean spending, for every account with an observed month."""
    return overview.where(F.col("n_months") >= 1).select(
        "account_id", (F.col("avg_monthly") * float(policy.emergency_months)).alias("emergency_fund_target")
    )


def _exact_threshold(income_col, policy: Policy):
    share = (income_col * F.lit(Decimal(policy.overspend_income_share))).cast(_EXACT)
    return F.greatest(share, F.lit(Decimal(str(policy.overspend_floor))).cast(_EXACT))


def overspend_threshold(income_col, policy: Policy = DEFAULT_POLICY):
    """1% of income, at least 10."""
    return _exact_threshold(income_col, policy).cast("double")


def exact_overspending(variance: DataFrame, eligible: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Overspent categories with their excess also as the exact ``over`` of ``exact_variance``."""
    income = eligible.select("account_id", "monthly_income")
    limit = _exact_threshold(F.col("monthly_income"), policy) * 3 * F.col("n_months")
    over = variance.join(income, "account_id").where(F.col("over") > limit)
    order = Window.partitionBy("account_id").orderBy(F.desc("over"), F.asc("category"))
    return over.select(
        "account_id",
        "category",
        "monthly_actual",
        "recommended",
        F.col("delta").alias("excess"),
        overspend_threshold(F.col("monthly_income"), policy).alias("threshold"),
        F.row_number().over(order).alias("rank"),
        "over",
    )


def overspending_categories(overspending: DataFrame) -> DataFrame:
    """Categories whose excess is strictly above the threshold, ranked by excess, then name."""
    return overspending.drop("over")


def savings_plan(
    overspending: DataFrame, monthly: DataFrame, eligible: DataFrame, allocations: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Which overspent categories to cut, and by how much, until the savings line is met.

    Takes exact overspending and exact allocations.  Categories are cut in the
    order of their excess, the last one only by what is still missing; savings
    themselves are never cut.  Accounts on target, or with nothing to cut, have
    no rows.  All comparisons are made on exact sums over the account's months,
    times three, like ``over``.
    """
    spent = monthly.groupBy("account_id").agg(F.sum("total").cast(_EXACT).alias("spent"))
    line = allocations.where(F.col("category") == policy.savings_category).select("account_id", "thrice")
    saved = ((F.col("monthly_income") * F.col("n_months") - F.col("spent")) * 3).cast(_EXACT)
    missing = (
        eligible.join(spent, "account_id")
        .join(line, "account_id")
        .select(
            "account_id",
            (F.col("n_months") * 3.0).alias("unit"),
            saved.alias("saved"),
            ((F.col("thrice") * F.col("n_months")).cast(_EXACT) - saved).cast(_EXACT).alias("gap"),
            (F.col("avg_monthly") * float(policy.emergency_months)).alias("fund"),
        )
        .where(F.col("gap") > 0)
    )
    by_rank = Window.partitionBy("account_id").orderBy("rank")
    earlier = F.sum("over").over(by_rank.rowsBetween(Window.unboundedPreceding, -1))
    steps = (
        overspending.where(F.col("category") != policy.savings_category)
        .withColumn("before", F.coalesce(earlier, F.lit(0)).cast(_EXACT))
        .withColumn("step", F.row_number().over(by_rank))
        .join(missing, "account_id")
        .where(F.col("before") < F.col("gap"))
        .withColumn("exact_cut", F.least(F.col("over"), (F.col("gap") - F.col("before")).cast(_EXACT)))
        .withColumn("cut", F.col("exact_cut").cast("double") / F.col("unit"))
        .withColumn("after", (F.col("before") + F.col("exact_cut")).cast(_EXACT))
        .withColumn("savings_after", (F.col("saved") + F.col("after")).cast("double") / F.col("unit"))
    )
    whole = F.col("exact_cut") == F.col("over")
    return steps.select(
        "account_id",
        "step",
        "category",
        "cut",
        F.when(whole, F.col("recommended")).otherwise(F.col("monthly_actual") - F.col("cut")).alias("monthly_limit"),
        "savings_after",
        ((F.col("gap") - F.col("after")).cast("double") / F.col("unit")).alias("gap_left"),
        F.when(F.col("savings_after") > 0, F.col("fund") / F.col("savings_after")).alias("months_to_fund"),
    )


def investment_allocation(savings: DataFrame, profiles: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """70% of positive monthly savings split over the portfolio of the resolved risk.

    The portfolios are an inline map from risk label to its three positions,
    so each account's rows are generated in place, without a join.
    """
    risk = profiles.select("account_id", resolved_risk(F.col("risk_tolerance"), policy).alias("risk"))
    investable = savings.join(risk, "account_id").select(
        "account_id",
        "risk",
        F.greatest(F.col("monthly_savings") * policy.investable_share, F.lit(0.0)).alias("investable_monthly"),
    )
    positions = investable.select("*", F.inline(F.element_at(policy.portfolio_lookup(), F.col("risk"))))
    return positions.select(
        "account_id",
        "position",
        "risk",
        "asset",
        "weight",
        "investable_monthly",
        (F.col("investable_monthly") * F.col("weight")).alias("monthly_amount"),
    )


def budget_utilization(
    monthly_average: DataFrame, targets: DataFrame, savings: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Share of the needs, wants and savings targets in use, capped at one; 0 for a zero target."""
    cat = F.col("category")
    sums = monthly_average.groupBy("account_id").agg(
        F.sum(F.when(cat.isin(*policy.needs), F.col("monthly_actual"))).alias("needs_actual"),
        F.sum(F.when(cat.isin(*policy.wants), F.col("monthly_actual"))).alias("wants_actual"),
    )
    base = (
        savings.select("account_id", "monthly_savings")
        .join(targets.select("account_id", "needs_budget", "wants_budget", "savings_budget"), "account_id")
        .join(sums, "account_id", "left")
    )

    def ratio(actual, budget, floor_zero: bool):
        value = F.try_divide(actual, budget)
        if floor_zero:
            value = F.greatest(value, F.lit(0.0))
        return F.when(budget == 0, F.lit(0.0)).otherwise(F.least(value, F.lit(1.0)))

    needs = F.coalesce(F.col("needs_actual"), F.lit(0.0))
    wants = F.coalesce(F.col("wants_actual"), F.lit(0.0))
    rows = F.array(
        F.struct(F.lit("needs").alias("bucket"), needs.alias("actual"), F.col("needs_budget").alias("budget"),
                 ratio(needs, F.col("needs_budget"), False).alias("utilization")),
        F.struct(F.lit("wants").alias("bucket"), wants.alias("actual"), F.col("wants_budget").alias("budget"),
                 ratio(wants, F.col("wants_budget"), False).alias("utilization")),
        F.struct(F.lit("savings").alias("bucket"), F.col("monthly_savings").alias("actual"),
                 F.col("savings_budget").alias("budget"),
                 ratio(F.col("monthly_savings"), F.col("savings_budget"), True).alias("utilization")),
    )
    return base.select("account_id", F.inline(rows))


def budget_plan(savings: DataFrame, boost: DataFrame, targets: DataFrame, overspending: DataFrame) -> DataFrame:
    """The budget stage as one row per account."""
    counts = overspending.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_over_budget"))
    return (
        savings.select("account_id", "monthly_income", "avg_monthly", "monthly_savings", "savings_rate")
        .join(boost, "account_id")
        .join(targets.select("account_id", "needs_budget", "wants_budget", "savings_budget"), "account_id")
        .join(counts, "account_id", "left")
        .select(
            "account_id",
            "monthly_income",
            "avg_monthly",
            "monthly_savings",
            "savings_rate",
            "boost",
            "boost_amount",
            "needs_budget",
            "wants_budget",
            "savings_budget",
            F.coalesce(F.col("n_over_budget"), F.lit(0).cast("bigint")).alias("n_over_budget"),
        )
    )


def monthly_budget_history(current_ledger: DataFrame, allocations: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per account, month and budget line: that month's spend against the recommended monthly line.

    Built from current transaction versions, so it is the batch view of what
    the streaming overspending alerts watch: ``over_budget`` marks the months
    in which a line's spend is strictly above its recommended amount.  Only
    months with spending in the line appear; unbudgeted labels are left out.
    """
    budgeted = [c for c, _ in policy.budget_shares]
    spend = (
        current_ledger.where(F.col("date").isNotNull() & F.col("category").isin(*budgeted))
        .groupBy("account_id", F.trunc("date", "month").alias("month"), "category")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("month_total"))
    )
    return spend.join(allocations.select("account_id", "category", "recommended"), ["account_id", "category"]).select(
        "account_id",
        "month",
        "category",
        "month_total",
        "recommended",
        (F.col("month_total").cast("double") > F.col("recommended")).alias("over_budget"),
    )

"""One place that wires the operators together over a ledger and its profiles.

Each stage is built once per ``Analysis`` and shared by everything that needs
it, so a combined result re-uses the same shuffles instead of recomputing the
shared aggregate for every field.  Attributes are lazy: building one result
plans only the stages it needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from spendscope.operators import advice as adv
from spendscope.operators import anomalies as anom
from spendscope.operators import budget as bud
from spendscope.operators import forecast as fc
from spendscope.operators import spending as sp
from spendscope.policy import DEFAULT_POLICY, Policy
from spendscope.session import ensure_checkpoint_dir


class Analysis:
    """Lazily built stage tables for a ledger, optionally with profiles.

    With ``keep_stages``, the stages that others build on are computed once and
    checkpointed.  A result that joins many of them by account would otherwise
    do all their grouping and sorting side by side in each task, and every one
    of these steps holds memory of its own.
    """

    def __init__(
        self,
        ledger: DataFrame,
        profiles: DataFrame | None = None,
        policy: Policy = DEFAULT_POLICY,
        totals: DataFrame | None = None,
        keep_stages: bool = False,
    ):
        self.ledger = ledger
        self.profiles = profiles
        self.policy = policy
        self._totals = totals
        self.keep_stages = keep_stages

    def kept(self, stage: DataFrame) -> DataFrame:
        """``stage``, checkpointed if stages are kept; it is then joined by sorting, never by broadcast."""
        if not self.keep_stages:
            return stage
        ensure_checkpoint_dir(stage.sparkSession)
        return stage.checkpoint().hint("merge")

    # -- expense stage -------------------------------------------------
    @cached_property
    def totals(self) -> DataFrame:
        if self._totals is not None:
            return self._totals
        return sp.account_month_category_totals(self.ledger)

    @cached_property
    def monthly(self) -> DataFrame:
        return sp.monthly_summary(self.totals)

    @cached_property
    def overview(self) -> DataFrame:
        return self.kept(sp.expense_overview(self.totals))

    @cached_property
    def category_spend(self) -> DataFrame:
        return sp.category_spend(self.totals, self.overview)

    @cached_property
    def monthly_average(self) -> DataFrame:
        return self.category_spend.select("account_id", "category", "monthly_actual")

    @cached_property
    def fence_table(self) -> DataFrame:
        return anom.iqr_fence_table(self.ledger, self.policy, self.totals)

    @cached_property
    def outliers(self) -> DataFrame:
        return self.kept(anom.above_fence(self.ledger, self.fence_table))

    @cached_property
    def anomalies(self) -> DataFrame:
        return anom.with_flagged_count(self.outliers)

    # -- budget stage --------------------------------------------------
    def _need_profiles(self) -> DataFrame:
        if self.profiles is None:
            raise ValueError("this result needs the profiles table")
        return self.profiles

    @cached_property
    def boost(self) -> DataFrame:
        return bud.goal_savings_boost(self._need_profiles(), self.policy)

    @cached_property
    def exact_allocations(self) -> DataFrame:
        return bud.exact_allocations(self._need_profiles(), self.policy)

    @cached_property
    def allocations(self) -> DataFrame:
        return self.exact_allocations.drop("thrice")

    @cached_property
    def targets(self) -> DataFrame:
        return bud.budget_targets(self._need_profiles(), self.allocations, self.policy)

    @cached_property
    def eligible(self) -> DataFrame:
        return self.kept(bud.eligible_accounts(self.overview, self._need_profiles()))

    @cached_property
    def exact_variance(self) -> DataFrame:
        return bud.exact_variance(self.category_spend, self.exact_allocations, self.eligible)

    @cached_property
    def variance(self) -> DataFrame:
        return bud.budget_variance(self.exact_variance)

    @cached_property
    def vs_actual(self) -> DataFrame:
        return bud.budget_vs_actual(self.exact_variance, self.allocations)

    @cached_property
    def savings(self) -> DataFrame:
        return bud.savings_metrics(self.eligible)

    @cached_property
    def exact_overspending(self) -> DataFrame:
        return self.kept(bud.exact_overspending(self.exact_variance, self.eligible, self.policy))

    @cached_property
    def overspending(self) -> DataFrame:
        return bud.overspending_categories(self.exact_overspending)

    @cached_property
    def savings_plan(self) -> DataFrame:
        return bud.savings_plan(self.exact_overspending, self.monthly, self.eligible, self.exact_allocations, self.policy)

    @cached_property
    def investments(self) -> DataFrame:
        return bud.investment_allocation(self.savings, self._need_profiles(), self.policy)

    @cached_property
    def utilization(self) -> DataFrame:
        return bud.budget_utilization(self.monthly_average, self.targets, self.savings, self.policy)

    @cached_property
    def plan(self) -> DataFrame:
        return bud.budget_plan(self.savings, self.boost, self.targets, self.overspending)

    @cached_property
    def advice(self) -> DataFrame:
        return adv.advice_summary(self.savings, self.investments, self.overspending, self.policy)

    # -- forecast stage ------------------------------------------------
    @cached_property
    def indexed(self) -> DataFrame:
        return fc.month_index(self.monthly)

    @cached_property
    def fit(self) -> DataFrame:
        return self.kept(fc.account_fit(self.indexed))

    @cached_property
    def trends(self) -> DataFrame:
        return fc.trend_classification(self.fit, self.policy)

    @cached_property
    def forecast(self) -> DataFrame:
        return fc.spend_forecast(self.fit, self.policy)

    @cached_property
    def forecast_stage(self) -> DataFrame:
        return fc.forecast_overview(self.fit, self.policy)

"""Budget, portfolio and alert policy.

The defaults are the standard budgeting rules below.  A caller can build a
different ``Policy`` and pass it to any operator.  Policy tables are a handful
of rows, so operators use them as inline arrays and maps inside expressions
rather than as joined tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten known category labels, in their standard order.
KNOWN_CATEGORIES = (
    "Housing",
    "Food & Dining",
    "Transportation",
    "Entertainment",
    "Healthcare",
    "Utilities",
    "Shopping",
    "Education",
    "Savings",
    "Others",
)

# Recommended share of monthly income per budget line (Others has no line).
BUDGET_SHARES = (
    ("Housing", "0.25"),
    ("Food & Dining", "0.12"),
    ("Transportation", "0.10"),
    ("Utilities", "0.05"),
    ("Healthcare", "0.05"),
    ("Entertainment", "0.08"),
    ("Shopping", "0.10"),
    ("Education", "0.05"),
    ("Savings", "0.20"),
)

# Budget lines cut to fund a goal-driven savings boost.
BOOST_FUNDING_CATEGORIES = ("Food & Dining", "Entertainment", "Shopping")

# Goal keywords and the savings share each adds when found in the goals text.
GOAL_BOOSTS = (
    ("emergency fund", "0.05"),
    ("retirement", "0.05"),
    ("invest", "0.03"),
)

# Spending buckets of the 50/30/20 rule; Education and other labels are in neither.
NEEDS_CATEGORIES = ("Housing", "Transportation", "Utilities", "Healthcare")
WANTS_CATEGORIES = ("Food & Dining", "Entertainment", "Shopping", "Others")

# Portfolio per risk tolerance: (position, asset, weight), in position order.
PORTFOLIOS = (
    ("conservative", 1, "High-Yield Savings/CDs", "0.50"),
    ("conservative", 2, "Bond Index Funds", "0.40"),
    ("conservative", 3, "Stock Index Funds", "0.10"),
    ("moderate", 1, "Stock Index Funds", "0.60"),
    ("moderate", 2, "Bond Index Funds", "0.30"),
    ("moderate", 3, "Cash Reserve", "0.10"),
    ("aggressive", 1, "Growth ETFs", "0.70"),
    ("aggressive", 2, "Individual Stocks", "0.20"),
    ("aggressive", 3, "Alternatives", "0.10"),
)
DEFAULT_RISK = "moderate"


@dataclass(frozen=True)
class Policy:
    """Every tunable constant of the analyses, with the standard defaults."""

    budget_shares: tuple = BUDGET_SHARES
    boost_funding: tuple = BOOST_FUNDING_CATEGORIES
    goal_boosts: tuple = GOAL_BOOSTS
    needs: tuple = NEEDS_CATEGORIES
    wants: tuple = WANTS_CATEGORIES
    portfolios: tuple = PORTFOLIOS
    default_risk: str = DEFAULT_RISK
    known_categories: tuple = KNOWN_CATEGORIES
    savings_category: str = "Savings"
    savings_cap: str = "0.40"
    funding_floor: str = "0.02"
    needs_share: str = "0.50"
    wants_share: str = "0.30"
    overspend_income_share: str = "0.01"
    overspend_floor: float = 10.0
    investable_share: float = 0.70
    emergency_months: int = 6
    outlier_min_rows: int = 3
    outlier_iqr_multiplier: float = 1.5
    horizon: int = 3
    trend_cutoff: float = 30.0
    band_sigmas: float = 1.5
    band_fallback: float = 0.10
    savings_rate_target: float = 20.0

    def budget_lines(self) -> Column:
        """The budget lines as an inline array of structs (category, base_share, funds_boost)."""
        return F.array(
            *[
                F.struct(
                    F.lit(c).alias("category"),
                    F.lit(Decimal(s)).cast("decimal(5,4)").alias("base_share"),
                    F.lit(c in self.boost_funding).alias("funds_boost"),
                )
                for c, s in self.budget_shares
            ]
        )

    def portfolio_lookup(self) -> Column:
        """Map from risk label to its positions as an array of structs (position, asset, weight)."""
        entries = []
        for risk in self.risk_labels:
            rows = [
                F.struct(F.lit(p).alias("position"), F.lit(a).alias("asset"), F.lit(float(w)).alias("weight"))
                for r, p, a, w in self.portfolios
                if r == risk
            ]
            entries += [F.lit(risk), F.array(*rows)]
        return F.create_map(*entries)

    @property
    def risk_labels(self) -> tuple:
        seen = []
        for risk, *_ in self.portfolios:
            if risk not in seen:
                seen.append(risk)
        return tuple(seen)


DEFAULT_POLICY = Policy()

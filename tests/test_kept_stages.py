"""Results that join many stages by account find them computed, so that no task does all their steps side by side."""

import pytest

from spendscope.operators.anomalies import iqr_fence_table
from spendscope.operators.reports import executive_report, full_analysis
from spendscope.plans.analysis import Analysis

LEDGER = [
    "id AS txn_id", "id % 3 AS account_id", "add_months(date'2026-01-01', CAST(id % 4 AS int)) AS date",
    "CAST(100 + id * id AS decimal(18,2)) AS amount", "'Housing' AS category", "'rent' AS description", "timestamp_ntz'2026-06-01' AS loaded_at",
]
PROFILES = [
    "id AS account_id", "CAST(3000 AS decimal(18,2)) AS monthly_income", "'travel' AS financial_goals",
    "'medium' AS risk_tolerance", "timestamp_ntz'2026-06-01' AS updated_at",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("result", [full_analysis, executive_report])
def test_last_stage_joins_computed_stages(spark, result):
    ledger, profiles = spark.range(60).selectExpr(*LEDGER), spark.range(2).selectExpr(*PROFILES)
    kept = result(Analysis(ledger, profiles, keep_stages=True))
    plan = _plan(kept)
    assert "Window" not in plan and plan.count("Aggregate(") <= 4  # overspent categories are still gathered per account
    assert sorted(map(str, kept.collect())) == sorted(map(str, result(Analysis(ledger, profiles)).collect()))


def test_amounts_are_not_broadcast_for_their_quartiles(spark):
    ledger = spark.range(60).selectExpr(*LEDGER).hint("merge")
    plan = _plan(iqr_fence_table(ledger))
    amounts = [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "bucket" in line]
    assert "SortMergeJoin" in plan and not amounts

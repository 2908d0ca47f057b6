"""Nearly unique ledger rows are dealt to tasks before they are grouped, so no task holds its whole share of the files."""

import re

import pytest

from spendscope.operators.anomalies import iqr_fences
from spendscope.operators.habits import recurring_payments
from spendscope.streaming.ledger_stream import latest_per_txn


def _ledger(spark):
    return spark.range(3).selectExpr(
        "id AS txn_id", "id AS account_id", "date'2026-01-01' + CAST(id AS int) AS date", "CAST(id AS decimal(18,2)) AS amount",
        "CAST(id AS string) AS category", "CAST(id AS string) AS description", "timestamp_ntz'2026-01-02' AS loaded_at",
    )


def test_quartiles_count_and_deal_amounts_once(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows what is reused before it runs
    try:
        plan = iqr_fences(_ledger(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert re.search(r"ReusedExchange \[[^\]]*cents#", plan)


def test_single_purchases_are_dropped_before_payments_are_grouped_into_series(spark):
    plan = recurring_payments(_ledger(spark))._jdf.queryExecution().executedPlan().toString()
    above_windows = plan.split("Window [")[0]
    assert "Filter" in above_windows[above_windows.rindex("Aggregate") :]


@pytest.mark.parametrize("operator", [ latest_per_txn])
def test_nothing_is_grouped_before_the_first_shuffle(spark, operator):
    ledger = spark.range(3).selectExpr(
        "id AS txn_id", "id AS account_id", "date'2026-01-01' AS date", "1.00 AS amount", "'Housing' AS category",
        "'rent' AS description", "timestamp_ntz'2026-01-02' AS loaded_at",
    )
    plan = operator(ledger)._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.split("Exchange")[-1]
    assert "Exchange" in plan and "Aggregate" not in before_shuffle

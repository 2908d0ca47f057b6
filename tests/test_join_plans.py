"""Tables whose files are much smaller than their rows are joined by sorting, not by broadcast."""

import tempfile

from spendscope.operators.budget import goal_aware_allocations
from spendscope.sources.tables import PROFILES_SCHEMA, read_profiles


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_budget_lines_are_not_broadcast(spark):
    folder = tempfile.mkdtemp(prefix="spendscope-plans-")
    spark.createDataFrame([], PROFILES_SCHEMA).write.parquet(f"{folder}/profiles.parquet")
    lines = goal_aware_allocations(read_profiles(spark, folder))
    plan = _plan(spark.range(10).withColumnRenamed("id", "account_id").join(lines, "account_id"))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

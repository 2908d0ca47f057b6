"""Streaming jobs end equal to the batch results over the same deliveries, across restarts."""

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

import pandas as pd
import pytest
from spendscope.sources.tables import LEDGER_SCHEMA, PROFILES_SCHEMA, RULES_SCHEMA
from spendscope.streaming import jobs as sj
from spendscope.streaming import ledger_stream

D = Decimal
T0 = dt.datetime(2025, 1, 1)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


# Made-up deliveries for this test, in three files read as three micro-batches:
# a corrected amount that also moves month, an exact repeat, a null amount, an
# undated row, a category change, and an old version that arrives after a newer one.
FILES = [
    [
        (1, 10, dt.date(2025, 1, 5), D("100.00"), "Housing", "rent", at(1)),
        (2, 10, dt.date(2025, 1, 9), D("50.00"), "Food & Dining", "grocery store", at(2)),
        (5, 11, dt.date(2025, 1, 2), D("900.00"), "Shopping", "megamart", at(3)),
    ],
    [
        (1, 10, dt.date(2025, 2, 1), D("1400.00"), "Housing", "rent", at(10)),
        (2, 10, dt.date(2025, 1, 9), D("50.00"), "Food & Dining", "grocery store", at(2)),
        (3, 10, dt.date(2025, 1, 20), None, "Food & Dining", "cafe", at(11)),
        (5, 11, dt.date(2025, 1, 2), D("10.00"), "Shopping", "megamart", at(12)),
    ],
    [
        (1, 10, dt.date(2025, 1, 5), D("80.00"), "Housing", "rent", at(5)),
        (4, 11, None, D("7.00"), None, "gas station", at(20)),
        (6, 11, dt.date(2025, 1, 3), D("30.00"), "Entertainment", "cinema", at(21)),
        (6, 11, dt.date(2025, 1, 3), D("3000.00"), "Shopping", "cinema", at(22)),
    ],
]
PROFILES = [
    (10, D("2000.00"), "", "moderate", at(0)),
    (11, D("3000.00"), "retirement", "aggressive", at(0)),
]
RULES = [
    (1, "rent", None, None, "Housing"),
    (2, "gas", None, D("150.00"), "Transportation"),
    (3, "store", None, None, "Food & Dining"),
    (4, "cinema", None, None, "Entertainment"),
]


def _write_folder(spark, root, n_files):
    for i in range(n_files):
        spark.createDataFrame(FILES[i], LEDGER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{root}/batch{i}")
        part = [p for p in os.listdir(f"{root}/batch{i}") if p.endswith(".parquet")][0]
        shutil.copyfile(f"{root}/batch{i}/{part}", f"{root}/ledger-{i:03d}.parquet")
    spark.createDataFrame(PROFILES, PROFILES_SCHEMA).write.mode("overwrite").parquet(f"{root}/profiles.parquet")
    spark.createDataFrame(RULES, RULES_SCHEMA).write.mode("overwrite").parquet(f"{root}/category_rules.parquet")


@pytest.fixture()
def stream_folder(spark):
    return tempfile.mkdtemp(prefix="spendscope-stream-")


def _all_rows(spark):
    return spark.createDataFrame([r for f in FILES for r in f], LEDGER_SCHEMA)


def test_alerts_match_batch_rule(spark, stream_folder):
    _write_folder(spark, stream_folder, 1)
    first = sj.stream_overspending_alerts(spark, stream_folder, files_per_batch=1)
    # After the first file alone, the 900 Shopping purchase is over its line.
    assert [(r["account_id"], r["category"]) for r in first.collect()] == [(11, "Shopping")]
    _write_folder(spark, stream_folder, 3)
    sj.stream_overspending_alerts(spark, stream_folder, files_per_batch=1)
    got = sj.stream_overspending_alerts(spark, stream_folder, files_per_batch=1)
    keys = sorted((r["account_id"], str(r["month"]), r["category"], r["month_total"]) for r in got.collect())
    # Account 10: Housing February 1400 > 25% of 2000; the January 100 moved away.
    # Account 11: Shopping January 10 + 3000 > 10% of 3000 after the boost cut; the 900 was corrected to 10.
    assert keys == [(10, "2025-02-01", "Housing", D("1400.00")), (11, "2025-01-01", "Shopping", D("3010.00"))]
    assert all(r["alerted_at"] is not None for r in got.collect())


def test_alerts_follow_a_changed_income(spark, stream_folder):
    _write_folder(spark, stream_folder, 1)

    def alerts(income):
        # A made-up income; no new delivery arrives between the runs.
        rows = [(11, D(income), "", "moderate", at(0))]
        spark.createDataFrame(rows, PROFILES_SCHEMA).write.mode("overwrite").parquet(f"{stream_folder}/profiles.parquet")
        return [(r["account_id"], r["category"]) for r in sj.stream_overspending_alerts(spark, stream_folder).collect()]

    assert alerts("3000.00") == [(11, "Shopping")]
    assert alerts("90000.00") == []
    assert alerts("3000.00") == [(11, "Shopping")]


def test_alerts_are_the_over_budget_months(spark, sf0001):
    from spendscope.plans import jobs

    alerts = sj.stream_overspending_alerts(spark, sf0001)
    history = jobs.monthly_budget_history(spark, sf0001).where("over_budget")
    got = sorted((r["account_id"], r["month"], r["category"], r["month_total"]) for r in alerts.collect())
    want = sorted((r["account_id"], r["month"], r["category"], r["month_total"]) for r in history.collect())
    assert got == want and len(got) > 0


def _totals(rows):
    return sorted((r["account_id"], str(r["month"]), r["total"], r["n_transactions"]) for r in rows.collect())


def test_results_are_current_within_a_run_and_after_a_replay(spark, stream_folder, monkeypatch):
    """Read results between micro-batches, replay the last one, and merge snapshots with a clock running backwards."""
    monkeypatch.setattr(ledger_stream, "MERGE_EVERY", 1)
    clock = iter(range(10**6, 0, -1))
    monkeypatch.setattr("spendscope.plans.store.time.time_ns", lambda: next(clock))
    _write_folder(spark, stream_folder, 3)
    seen = []
    finish = ledger_stream.StreamFolders.finish_batch

    def look(folders, batch_id):
        finish(folders, batch_id)
        seen.append(_totals(sj.monthly_totals(spark, stream_folder)))

    monkeypatch.setattr(ledger_stream.StreamFolders, "finish_batch", look)
    final = _totals(sj.stream_monthly_totals(spark, stream_folder, files_per_batch=1))
    assert seen[0] == [(10, "2025-01-01", D("150.00"), 2), (11, "2025-01-01", D("900.00"), 1)]
    assert len(seen) == 3 and seen[-1] == final and seen[1] != seen[0]
    # The stream stopped after the last batch was written but before it was noted as done.
    commits = f"{ledger_stream.StreamFolders(spark, 'monthly_totals', stream_folder).checkpoint}/commits"
    for name in ("2", ".2.crc"):
        os.remove(f"{commits}/{name}")
    assert _totals(sj.stream_monthly_totals(spark, stream_folder, files_per_batch=1)) == final
    assert len(seen) == 4

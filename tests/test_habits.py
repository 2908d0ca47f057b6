"""Monthly bills, months that stand out, savings plans and refreshed reports, on small made-up ledgers."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from spendscope.operators import habits
from spendscope.operators.reports import changed_reports, executive_report
from spendscope.plans import jobs
from spendscope.plans.analysis import Analysis
from spendscope.plans.store import TableStore
from spendscope.sources import report_files
from spendscope.sources.tables import LEDGER_SCHEMA, PROFILES_SCHEMA, read_ledger, read_profiles

START = dt.date(2024, 1, 1)
LOADED = dt.datetime(2025, 6, 1)


def _ledger(spark, rows):
    """Made-up transactions from (account, day number, amount, category, description)."""
    made = [(i, a, START + dt.timedelta(days=d), Decimal(str(m)), c, t, LOADED) for i, (a, d, m, c, t) in enumerate(rows)]
    return spark.createDataFrame(made, LEDGER_SCHEMA)


def test_bills_run_as_long_as_gaps_stay_within_bounds(spark):
    days = [0, 25, 60, 96, 121, 146]  # gaps of 25, 35, 36, 25 and 25 days
    rows = [(1, d, 10 + d, "x", f"Stream-TV #{d}") for d in days] + [(1, 146, 1, "x", "STREAM tv")]
    rows += [(1, 181, -5, "x", "refund"), (1, 0, 3, "x", "123"), (1, 30, 3, "x", "123"), (1, 60, 3, "x", "123")]
    found = habits.recurring_payments(_ledger(spark, rows)).orderBy("first_date").collect()
    assert [(r["merchant"], r["n_payments"], r["total"], r["last_amount"], r["is_active"]) for r in found] == [
        ("streamtv", 3, Decimal("115.00"), Decimal("70.00"), False),
        ("streamtv", 3, Decimal("394.00"), Decimal("157.00"), True),
    ]


def test_excesses_of_a_spike_add_up(spark):
    rows = [(1, 31 * m, 100, "a", "t") for m in range(6)] + [(1, 95, 500, None, "t"), (1, 2, 0, "b", "t"), (2, 0, 9, "a", "t"), (2, 40, 999, "a", "t")]
    a = Analysis(_ledger(spark, rows))
    found = {r["category"]: r for r in habits.spending_spikes(a.totals, a.monthly).collect()}
    assert {c: (r["usual"], r["excess"]) for c, r in found.items()} == {"a": (100.0, 0.0), None: (0.0, 500.0), "b": (0.0, 0.0)}
    assert {r["month_total"] for r in found.values()} == {Decimal("600.00")}


def test_cuts_stop_exactly_at_the_savings_line(spark):
    profiles = spark.createDataFrame([(1, Decimal("1000.00"), None, None, LOADED), (2, Decimal("0.00"), None, None, LOADED)], PROFILES_SCHEMA)
    # 900 a month are spent; saving 200 of 1000 takes cuts of 100, of which Pets alone gives 60.
    rows = [(1, 0, 60, "Pets", "t"), (1, 1, 170, "Food & Dining", "t"), (1, 2, 670, "Savings", "t"), (2, 0, 50, "Pets", "t")]
    plan = Analysis(_ledger(spark, rows), profiles).savings_plan.orderBy("account_id", "step").collect()
    assert [tuple(r) for r in plan] == [
        (1, 1, "Pets", 60.0, 0.0, 160.0, 40.0, 900 * 6 / 160),
        (1, 2, "Food & Dining", 40.0, 130.0, 200.0, 0.0, 900 * 6 / 200),
        (2, 1, "Pets", 50.0, 0.0, 0.0, 0.0, None),
    ]


def test_refreshed_reports_equal_a_new_export(spark, sf0001):
    last_run = "2025-10-01 00:00:00"
    changed = jobs.refresh_reports(spark, sf0001, last_run)
    ledger, profiles = read_ledger(spark, sf0001), read_profiles(spark, sf0001)

    def reports(rows):
        return {r["account_id"]: r["report"] for r in executive_report(Analysis(rows, profiles)).collect()}

    before, now = reports(ledger.where(F.col("loaded_at") < F.lit(last_run).cast("timestamp_ntz"))), reports(ledger)
    expected = {(a, before.get(a), text) for a, text in now.items() if before.get(a) != text}
    assert expected and {tuple(r) for r in changed.collect()} == expected
    assert len(expected) < len(now)
    store = TableStore.for_session(spark)
    folders = [f"{store.path(n)}/data/version={store.current_version(n)}" for n in ("report_export", "report_updates")]
    assert {r["account_id"]: r["report"] for r in report_files.newest_reports(spark, *folders).collect()} == now


def test_new_and_altered_reports_are_listed(spark):
    schema = "account_id long, report string"
    previous = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], schema)
    reports = spark.createDataFrame([(1, "a"), (2, "b "), (4, "d")], schema)
    assert {tuple(r) for r in changed_reports(previous, reports).collect()} == {(2, "b", "b "), (4, None, "d")}

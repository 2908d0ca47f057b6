"""Inputs in other shapes: tables as folders of part files, long fields, stray line ends, missing columns."""

import datetime as dt
from decimal import Decimal

import pytest

from spendscope.plans import jobs
from spendscope.plans.analysis import Analysis
from spendscope.operators import reports
from spendscope.sources.expense_csv import read_expense_csv
from spendscope.sources.tables import LEDGER_SCHEMA, PROFILES_SCHEMA
from spendscope.streaming.ledger_stream import read_ledger_stream


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_every_part_file(spark, sf0001, tmp_path, parts):
    ledger = spark.read.parquet(f"{sf0001}/ledger.parquet")
    ledger.repartition(parts).write.parquet(str(tmp_path / "tables" / "ledger.parquet"))
    query = read_ledger_stream(spark, str(tmp_path / "tables")).writeStream.format("memory").queryName(f"parts{parts}")
    query = query.option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table(f"parts{parts}").count() == ledger.count() > 0


def test_csv_keeps_quoted_line_breaks_and_refuses_mixed_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text('date,amount,category,description\n2025-01-02,3.50,Food,"two\nlines"\n')
    assert [r["description"] for r in read_expense_csv(spark, str(tmp_path)).collect()] == ["two\nlines"]
    (tmp_path / "two.csv").write_text("date,amount,description,category\n2025-01-02,3.50,shop,Food\n")
    with pytest.raises(Exception, match="header"):
        read_expense_csv(spark, str(tmp_path)).collect()


def test_full_analysis_names_missing_columns(spark, sf0001, tmp_path):
    ledger = spark.read.parquet(f"{sf0001}/ledger.parquet")
    ledger.drop("amount", "date").write.parquet(str(tmp_path / "a" / "ledger.parquet"))
    ledger.filter("false").write.parquet(str(tmp_path / "b" / "ledger.parquet"))
    with pytest.raises(ValueError, match="^Missing required columns: amount, date$"):
        jobs.full_analysis(spark, str(tmp_path / "a"))
    with pytest.raises(ValueError, match="^File contains no data rows.$"):
        jobs.full_analysis(spark, str(tmp_path / "b"))


def test_digests_hold_their_facts_in_order(spark):
    from datetime import date, datetime
    from decimal import Decimal

    at = datetime(2025, 3, 1)
    rows = [(i, 1, date(2025, m, 5), Decimal(a), c, f"shop {i}", at) for i, (m, a, c) in enumerate([(1, "900", "Housing"), (1, "1200.5", "Shopping"), (2, "900", "Housing")])]
    profile = [(1, Decimal(4000), "save for retirement", "moderate", at)]
    analysis = Analysis(spark.createDataFrame(rows, LEDGER_SCHEMA), spark.createDataFrame(profile, PROFILES_SCHEMA))

    def in_order(table, *facts):
        text, place = table.first()["digest"], 0
        for fact in facts:
            place = text.index(fact, place) + len(fact)

    in_order(
        reports.expense_digest(analysis), "2025-01-05; 2025-02-05", "$3,000.50; 2", "$1,500.25", "purchases = 3", "Housing; $1,800.00; 2; $900.00",
        "Shopping; $1,200.50; 1", "2025-01; $2,100.50", "2025-02; $900.00", "Housing; 59.99", "1; 2025-01-05; $1,200.50; Shopping; shop 1", "outliers = 0", "(none)",
    )
    in_order(reports.budget_digest(analysis), "$4,000.00", "$1,500.25", "62.5", "save for retirement", "%; $", "needs, wants, savings = $", "Education; $0.00; $", "Housing; $900.00; $")
    in_order(reports.advice_digest(analysis), "$4,000.00", "$1,500.25", "$2,499.75; 62.5", "risk = moderate", "save for retirement", "1; Shopping; $600.25; $", "[portfolio", "%; $", "emergency fund = $")
    in_order(reports.forecast_digest(analysis), "2025-01; $2,100.50", "2025-02; $900.00", "$1,500.25; $", "2025-01; $2,100.50", "2025-02; $900.00", "trend", "2025-03; $", "mean predicted", "predicted change = ")


def test_spending_exactly_on_a_budget_line_is_not_over(spark):
    # Made-up accounts: 12% of an income of 131 is exactly 15.72.
    day, loaded = dt.date(2025, 1, 5), dt.datetime(2025, 1, 6)
    spent = [(i, i, day, Decimal(x), "Food & Dining", "food", loaded) for i, x in ((1, "15.72"), (2, "15.73"))]
    profiles = [(i, Decimal("131.00"), "", "moderate", loaded) for i in (1, 2)]
    a = Analysis(spark.createDataFrame(spent, LEDGER_SCHEMA), spark.createDataFrame(profiles, PROFILES_SCHEMA))
    rows = a.vs_actual.where("category = 'Food & Dining'").collect()
    assert {r["account_id"]: r["over_budget"] for r in rows} == {1: False, 2: True}


def test_digest_lines_joined_in_order_are_the_digest(spark):
    from datetime import date, datetime
    from decimal import Decimal

    at = datetime(2025, 3, 1)
    # Made-up purchases: most of them small, every fifth an outlier, some alike in every value.
    rows = [(i // 2, i % 3, date(2025, 1 + i % 2, 5), Decimal(900 + i % 7 if i % 5 == 0 else i % 9), "Shopping", f"shop {i % 4}\nline two", at) for i in range(600)]
    rows.append((9999, 77, date(2025, 1, 1), Decimal(5), "Housing", "no outlier", at))
    analysis = Analysis(spark.createDataFrame(rows, LEDGER_SCHEMA))
    lines: dict = {}
    for r in reports.expense_digest_lines(analysis).collect():
        lines.setdefault(r["account_id"], []).append((r["line_no"], r["line"]))
    digests = {r["account_id"]: r["digest"] for r in reports.expense_digest(analysis).collect()}
    outliers = analysis.anomalies.groupBy("account_id").count().collect()
    assert sum(r["count"] for r in outliers) > 50
    for account, numbered in lines.items():
        assert sorted(n for n, _ in numbered) == list(range(len(numbered)))
        assert "\n".join(line for _, line in sorted(numbered)) == digests[account]
        amounts = [float(line.split("; ")[1].strip("$").replace(",", "")) for n, line in sorted(numbered) if n]
        assert amounts == sorted(amounts, reverse=True)
    assert {r["account_id"]: r["count"] for r in outliers} == {a: len(n) - 1 for a, n in lines.items() if len(n) > 1}
    assert digests[77].endswith("(none)")

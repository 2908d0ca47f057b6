"""One-account golden sample and small edge cases, built in the test."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from spendscope.operators import anomalies as anom
from spendscope.plans.analysis import Analysis
from spendscope.sources import report_files
from spendscope.sources.tables import LEDGER_SCHEMA, PROFILES_SCHEMA

# Published sample data of one household: amounts per category and month (April to June 2025).
SAMPLE = {
    "Housing": [[1500], [1500], [1500]],
    "Food & Dining": [[280, 65, 35, 220], [295, 85, 40, 250], [310, 95, 45, 275]],
    "Shopping": [[120, 180], [210, 95], [250, 145]],
    "Transportation": [[85, 25, 95], [90, 35, 95], [95, 30, 95]],
    "Utilities": [[120, 65], [135, 65], [145, 65]],
    "Entertainment": [["15.99", "9.99", 30], ["15.99", "9.99", 75], ["15.99", "9.99", 120]],
    "Healthcare": [[45], [150, 45], [45]],
    "Education": [["29.99"], ["24.99"], ["49.99"]],
    "Others": [[], [], [80]],
}
LOADED = dt.datetime(2025, 7, 1)


def sample_rows(account=1):
    rows, txn = [], 1
    for month_index, month in enumerate((4, 5, 6)):
        for category, per_month in SAMPLE.items():
            for day, amount in enumerate(per_month[month_index], 1):
                rows.append((txn, account, dt.date(2025, month, day), D(str(amount)), category, f"item {txn}", LOADED))
                txn += 1
    return rows


def analysis(spark, rows, income="5000", goals="Build an emergency fund and save for a vacation", risk="moderate", account=1):
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    profiles = spark.createDataFrame([(account, None if income is None else D(income), goals, risk, LOADED)], PROFILES_SCHEMA)
    return Analysis(ledger, profiles)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


@pytest.fixture(scope="module")
def golden(spark):
    return analysis(spark, sample_rows())


def test_sample_totals_and_savings(golden):
    ov = one(golden.overview)
    assert ov["total_spent"] == D("9507.91") and ov["n_months"] == 3 and ov["n_transactions"] == 53
    assert ov["avg_monthly"] == pytest.approx(3169.30333, abs=1e-4)
    sv = one(golden.savings)
    assert sv["savings_rate"] == pytest.approx(36.6139, abs=1e-4)
    assert sv["monthly_savings"] == pytest.approx(1830.6967, abs=1e-4)
    assert sv["annual_savings"] == pytest.approx(21968.36, abs=1e-2)


def test_sample_forecast(golden):
    fit = one(golden.fit)
    assert fit["slope"] == pytest.approx(225.0) and fit["intercept"] == pytest.approx(2944.3033, abs=1e-4)
    assert fit["confidence_std"] == pytest.approx(32.9983, abs=1e-4)
    assert fit["std_dev"] == pytest.approx(186.6518, abs=1e-4)
    preds = [r["predicted"] for r in golden.forecast.orderBy("horizon").collect()]
    assert preds == pytest.approx([3619.3033, 3844.3033, 4069.3033], abs=1e-4)
    trend = one(golden.trends)
    assert trend["trend"] == "increasing" and trend["trend_pct"] == pytest.approx(7.0994, abs=1e-4)
    assert (fit["max_month"], fit["min_month"]) == (dt.date(2025, 6, 1), dt.date(2025, 4, 1))


def test_sample_anomalies_and_overspending(golden):
    flagged = sorted((r["category"], r["amount"]) for r in golden.anomalies.collect())
    assert flagged == [("Entertainment", D("75.00")), ("Entertainment", D("120.00")), ("Healthcare", D("150.00"))]
    over = [(r["category"], round(r["excess"], 4)) for r in golden.overspending.orderBy("rank").collect()]
    assert over == [("Housing", 250.0), ("Food & Dining", 148.3333)]
    assert one(golden.overspending.where("rank = 1"))["threshold"] == 50.0


def test_sample_fences(golden, spark):
    fences = {r["category"]: (r["q1"], r["q3"], r["upper_fence"]) for r in golden.fence_table.collect()}
    assert fences["Food & Dining"] == pytest.approx((60.0, 276.25, 600.625))
    assert fences["Education"] == pytest.approx((27.49, 39.99, 58.74))
    assert "Others" not in fences


def test_sample_budget_and_portfolio(golden):
    assert float(one(golden.boost)["boost"]) == 0.05
    t = one(golden.targets)
    assert (t["needs_budget"], t["wants_budget"], t["savings_budget"]) == (2500.0, 1500.0, 1250.0)
    amounts = [r["monthly_amount"] for r in golden.investments.orderBy("position").collect()]
    assert amounts == pytest.approx([768.8926, 384.4463, 128.1488], abs=1e-4)
    util = {r["bucket"]: r["utilization"] for r in golden.utilization.collect()}
    assert util == pytest.approx({"needs": 0.8033, "wants": 0.7507, "savings": 1.0}, abs=1e-4)
    alloc = golden.allocations.agg(F.sum("recommended")).first()[0]
    assert alloc == pytest.approx(5000.0)


def monthly(spark, totals_by_month, **kw):
    rows = [(i + 1, 1, dt.date(2025, m, 1), D(str(v)), "Food & Dining", "x", LOADED) for i, (m, v) in enumerate(totals_by_month)]
    return analysis(spark, rows, **kw)


def test_month_gaps_close_up(spark):
    a = monthly(spark, [(1, 100), (3, 200), (6, 300)])
    assert one(a.fit)["slope"] == pytest.approx(100.0)
    rows = a.forecast.orderBy("horizon").collect()
    assert [r["predicted"] for r in rows] == pytest.approx([400.0, 500.0, 600.0])
    assert [r["month"] for r in rows] == [dt.date(2025, 7, 1), dt.date(2025, 8, 1), dt.date(2025, 9, 1)]


def test_perfect_and_imperfect_fits(spark):
    from spendscope.operators import forecast as fc

    perfect = monthly(spark, [(1, 100), (2, 200)])
    assert one(perfect.fit)["confidence_std"] == 0.0
    band = {r["horizon"]: r for r in fc.forecast_band(perfect.fit).collect()}
    assert band[1]["upper"] - band[1]["value"] == pytest.approx(50.0) and band[1]["band_kind"] == "fallback"
    imperfect = monthly(spark, [(1, 110), (2, 220), (3, 300)])
    fit = one(imperfect.fit)
    assert fit["slope"] == pytest.approx(95.0) and fit["confidence_std"] == pytest.approx(7.0711, abs=1e-4)
    band = {r["horizon"]: r for r in fc.forecast_band(imperfect.fit).collect()}
    assert band[2]["upper"] - band[2]["value"] == pytest.approx(10.6066, abs=1e-4)


def test_zero_clamp_and_trend_boundaries(spark):
    falling = monthly(spark, [(1, 500), (2, 300), (3, 100)])
    assert [r["predicted"] for r in falling.forecast.collect()] == [0.0, 0.0, 0.0]
    assert one(falling.trends)["trend"] == "decreasing"
    for series in ([(1, 100), (2, 130), (3, 160)], [(1, 160), (2, 130), (3, 100)]):
        assert one(monthly(spark, series).trends)["trend"] == "stable"
    assert one(monthly(spark, [(1, 0), (2, 0), (3, 0)]).trends)["trend_pct"] == 0.0


def test_one_month_has_no_forecast(spark):
    a = monthly(spark, [(1, 100)])
    assert a.forecast.count() == 0 and a.overview.count() == 1


def fences_of(spark, amounts):
    rows = [(i + 1, 1, dt.date(2025, 1, 1), D(str(v)), "Shopping", "x", LOADED) for i, v in enumerate(amounts)]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    fence = one(anom.iqr_fences(ledger))["upper_fence"]
    flagged = sorted(float(r["amount"]) for r in anom.iqr_anomalies(ledger).collect())
    return fence, flagged


def test_fence_cases(spark):
    assert fences_of(spark, [1, 1, 1000]) == (1249.75, [])
    assert fences_of(spark, [10, 10, 10, 100]) == (66.25, [100.0])
    assert fences_of(spark, [10, 20, 30, 40, 70]) == (70.0, [])
    assert fences_of(spark, [10, 20, 30, 40, "70.01"])[1] == [70.01]


def test_null_keys_and_refunds(spark):
    rows = [
        (1, 1, dt.date(2025, 1, 1), D("75"), "Housing", "x", LOADED),
        (2, 1, dt.date(2025, 1, 2), D("25"), None, "x", LOADED),
        (3, 1, None, D("50"), "Housing", "x", LOADED),
        (4, 1, dt.date(2025, 1, 3), D("100"), "Pets", "x", LOADED),
        (5, 1, dt.date(2025, 1, 4), D("-40"), "Pets", "x", LOADED),
    ]
    a = analysis(spark, rows)
    ov = one(a.overview)
    assert ov["total_spent"] == D("210.00") and ov["n_months"] == 1 and ov["avg_monthly"] == pytest.approx(160.0)
    from spendscope.operators import spending as sp

    pets = one(sp.spending_summary(a.totals).where("category = 'Pets'"))
    assert (pets["total"], pets["transactions"], pets["avg_per_transaction"]) == (D("60.00"), 2, 30.0)
    shares = {r["category"]: r["pct"] for r in sp.category_breakdown(a.totals).collect()}
    assert shares == {"Housing": 59.52, "Pets": 28.57}


def test_goal_keywords(spark):
    from spendscope.operators import budget as bud

    cases = {
        "Emergency Fund, retirement, investing": 0.13,
        "invest, investigate": 0.03,
        "vacation travel": 0.0,
        "no retirement": 0.05,
        None: 0.0,
    }
    rows = [(i, D("5000"), g, "moderate", LOADED) for i, g in enumerate(cases)]
    boosts = {r["account_id"]: float(r["boost"]) for r in bud.goal_savings_boost(spark.createDataFrame(rows, PROFILES_SCHEMA)).collect()}
    assert boosts == {i: v for i, v in enumerate(cases.values())}
    shares = {
        r["category"]: r["share"]
        for r in bud.goal_aware_allocations(spark.createDataFrame(rows[:1], PROFILES_SCHEMA)).collect()
    }
    assert shares["Savings"] == pytest.approx(0.33)


def test_unbudgeted_threshold_and_income_cases(spark):
    pets = [(m, 1, dt.date(2025, m, 1), D("50"), "Pets", "x", LOADED) for m in (1, 2)]
    assert analysis(spark, pets, goals="").overspending.count() == 0
    pets_over = [(m, 1, dt.date(2025, m, 1), D("50.01"), "Pets", "x", LOADED) for m in (1, 2)]
    assert one(analysis(spark, pets_over, goals="").overspending)["category"] == "Pets"
    small = analysis(spark, pets, income="500", goals="")
    assert one(small.overspending.where("category = 'Pets'"))["threshold"] == 10.0
    deficit = analysis(spark, [(1, 1, dt.date(2025, 1, 1), D("1200"), "Housing", "x", LOADED)], income="1000", goals="")
    sv = one(deficit.savings)
    assert sv["savings_rate"] == pytest.approx(-20.0)
    assert {r["investable_monthly"] for r in deficit.investments.collect()} == {0.0}
    assert one(deficit.utilization.where("bucket = 'savings'"))["utilization"] == 0.0
    zero = analysis(spark, pets, income="0", goals="")
    assert one(zero.savings)["savings_rate"] == 0.0
    assert {r["utilization"] for r in zero.utilization.collect()} == {0.0}


@pytest.mark.parametrize("risk", ["Aggressive", None, " moderate"])
def test_unknown_risk_is_moderate(spark, risk):
    a = analysis(spark, sample_rows(), risk=risk)
    assert [r["asset"] for r in a.investments.orderBy("position").collect()] == [
        "Stock Index Funds", "Bond Index Funds", "Cash Reserve"
    ]


def test_adding_an_account_changes_no_other(spark):
    alone = analysis(spark, sample_rows())
    other = [(1000 + r[0], 2, r[2], r[3] * 3, r[4], r[5], r[6]) for r in sample_rows()]
    ledger = spark.createDataFrame(sample_rows() + other, LEDGER_SCHEMA)
    profiles = spark.createDataFrame(
        [(1, D("5000"), "Build an emergency fund", "moderate", LOADED), (2, D("900"), "", "aggressive", LOADED)],
        PROFILES_SCHEMA,
    )
    together = Analysis(ledger, profiles)
    from spendscope.operators import reports as rep

    assert one(rep.full_analysis(alone)) == one(rep.full_analysis(together).where("account_id = 1"))


def test_repartitioning_changes_nothing(spark):
    from spendscope.operators import reports as rep

    rows = sample_rows() + [(1000 + r[0], 2, r[2], r[3] * 2, r[4], r[5], r[6]) for r in sample_rows()]
    base = spark.createDataFrame(rows, LEDGER_SCHEMA)
    profiles = spark.createDataFrame([(1, D("5000"), "", "moderate", LOADED), (2, D("7000"), "invest", "x", LOADED)], PROFILES_SCHEMA)
    a = sorted(rep.expense_digest(Analysis(base.repartition(1), profiles)).collect())
    b = sorted(rep.expense_digest(Analysis(base.repartition(7, "txn_id"), profiles)).collect())
    assert a == b


def test_optional_prose_is_whole(golden, spark):
    from spendscope.operators import reports as rep

    # Made-up stage texts for this test.
    texts = spark.createDataFrame([(1, "e" * 300, "a" * 300, "f" * 300)], "account_id long, expense_text string, advice_text string, forecast_text string")
    report = one(rep.executive_report(golden, texts))["report"].split("\n")
    assert report[-4:] == ["INSIGHTS", "  Expenses: " + "e" * 300, "  Advice: " + "a" * 300, "  Forecast: " + "f" * 300]
    prose = spark.createDataFrame([(1, "x" * 500, "b" * 500)], "account_id long, expense_text string, budget_text string")
    digest = one(rep.advice_digest(golden, prose))["digest"].split("\n")
    assert digest[-2:] == ["on expenses = " + "x" * 500, "on the budget = " + "b" * 500]
    plain = one(rep.executive_report(golden))["report"].split("\n")
    assert plain[-1].startswith("  Next Month Estimate: $3,619.30")


def _spending(amount, months=3, category="Food & Dining"):
    """Made-up transactions of one amount in each of several months."""
    return [(m, 1, dt.date(2025, m, 3), D(amount), category, "shop", LOADED) for m in range(1, months + 1)]


def test_spending_exactly_on_a_budget_line_is_not_over_it(spark):
    def over(amount):
        rows = analysis(spark, _spending(amount), income="501", goals="").vs_actual.collect()
        return {r["category"]: r["over_budget"] for r in rows}["Food & Dining"]

    assert not over("60.12") and over("60.13") and not over("60.11")


def test_an_excess_equal_to_the_threshold_does_not_count(spark):
    def names(amount, months):
        return [r["category"] for r in analysis(spark, _spending(amount, months), income="501", goals="").overspending.collect()]

    assert names("70.12", 1) == names("70.12", 3) == [] and names("70.13", 3) == ["Food & Dining"]


def test_reports_of_negative_account_ids_read_back(spark, tmp_path):
    reports = spark.createDataFrame([(-5, "one\ntwo"), (7, "three")], "account_id long, report string")
    report_files.write_reports(reports, str(tmp_path / "reports"))
    assert sorted(tuple(r) for r in report_files.read_reports(spark, str(tmp_path / "reports")).collect()) == [(-5, "one\ntwo"), (7, "three")]

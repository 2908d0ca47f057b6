"""Per-account combined results and text: scorecard, full analysis, digests and reports.

Everything here is a join on ``account_id`` of stage tables that are already
grouped by account, so Spark lines the joins up on one hash partitioning.
Text is assembled with ``format_number``, ``concat_ws`` and sorted
``collect_list`` arrays, so the same input gives the same text however the
data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.text import money, percent1, signed_percent1
from spendscope.operators import budget as bud
from spendscope.operators import forecast as fc
from spendscope.operators import spending as sp
from spendscope.plans.analysis import Analysis
from spendscope.session import ensure_checkpoint_dir

NO_ANALYSIS_NOTICE = "Please run the full analysis first."


def _num(value: Column, decimals: int = 2) -> Column:
    return F.format_number(value, decimals)


def _signed_money(value: Column) -> Column:
    """``$+1,234.50`` / ``$-1,234.50``."""
    text = _num(value)
    return F.concat(F.lit("$"), F.when(text.startswith("-"), text).otherwise(F.concat(F.lit("+"), text)))


def _ym(date_col: Column) -> Column:
    return F.date_format(date_col, "yyyy-MM")


def _sorted_lines(sort_key: list[Column], line: Column) -> Column:
    """Aggregate: the lines of a group joined by LF, ordered by ``sort_key`` then the line."""
    entry = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(sort_key)], line.alias("line"))
    return F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["line"]), "\n")


# -- combined tables ---------------------------------------------------------


def kpi_scorecard(a: Analysis) -> DataFrame:
    """Headline figures per ledger account; stage fields an account lacks are null."""
    next_month = a.forecast.where(F.col("horizon") == 1).select("account_id", F.col("predicted").alias("next_month_forecast"))
    target = float(a.policy.savings_rate_target)
    return (
        a.overview.select("account_id", "total_spent", "n_months", "avg_monthly")
        .join(a.savings.select("account_id", "savings_rate"), "account_id", "left")
        .join(next_month, "account_id", "left")
        .join(a.trends.select("account_id", "trend"), "account_id", "left")
        .select(
            "account_id",
            "total_spent",
            "n_months",
            "avg_monthly",
            "savings_rate",
            (F.col("savings_rate") >= target).alias("on_track"),
            "next_month_forecast",
            "trend",
            (F.col("trend") == "increasing").alias("trend_alert"),
        )
    )


def full_analysis(a: Analysis) -> DataFrame:
    """Every stage for every ledger account, one row per account."""
    profiles = bud.counted_profiles(a.profiles).select("account_id", "monthly_income", F.lit(True).alias("_counted"))
    next_month = a.forecast.where(F.col("horizon") == 1).select("account_id", F.col("predicted").alias("next_month_forecast"))
    summary = fc.forecast_summary(a.fit, a.policy).select("account_id", "avg_predicted", "predicted_change")
    fit = a.fit.where(F.col("n_months") >= 2).select("account_id", "slope", "intercept", "confidence_std")
    anomalies = a.kept(a.anomalies.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_anomalies")))
    over = a.overspending.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_over"))
    invest = a.investments.where(F.col("position") == 1).select("account_id", "investable_monthly")
    emergency = bud.emergency_fund_target(a.overview, a.policy)
    budgeted = (
        a.overview.select("account_id", "total_spent", "n_transactions", "n_months", "avg_monthly")
        .join(profiles, "account_id", "left")
        .join(a.boost.select("account_id", "boost"), "account_id", "left")
        .join(a.savings.select("account_id", "monthly_savings", "savings_rate", "annual_savings"), "account_id", "left")
        .join(invest, "account_id", "left")
    )
    joined = (
        a.kept(budgeted)
        .join(emergency, "account_id", "left")
        .join(fit, "account_id", "left")
        .join(a.trends.select("account_id", "trend", "trend_pct"), "account_id", "left")
        .join(summary, "account_id", "left")
        .join(next_month, "account_id", "left")
        .join(anomalies, "account_id", "left")
        .join(over, "account_id", "left")
    )
    return joined.select(
        "account_id",
        "total_spent",
        "n_transactions",
        "n_months",
        "avg_monthly",
        "monthly_income",
        "boost",
        "monthly_savings",
        "savings_rate",
        "annual_savings",
        "emergency_fund_target",
        "slope",
        "intercept",
        "confidence_std",
        "trend",
        "trend_pct",
        "avg_predicted",
        "predicted_change",
        "next_month_forecast",
        "investable_monthly",
        F.coalesce(F.col("n_anomalies"), F.lit(0).cast("bigint")).alias("n_anomalies"),
        F.when(F.col("_counted"), F.coalesce(F.col("n_over"), F.lit(0).cast("bigint")))
        .cast("bigint")
        .alias("n_overspending"),
    )


ONE_ACCOUNT_COLUMNS = [
    "account_id",
    "total_spent",
    "n_months",
    "avg_monthly",
    "savings_rate",
    "trend",
    "next_month_forecast",
    "n_anomalies",
    "n_overspending",
]


def analyze_one_account(ledger: DataFrame, profiles: DataFrame, account_id: int, policy=None) -> DataFrame:
    """The full analysis of one account, from that account's rows alone.

    The filter on ``account_id`` is pushed into the parquet scans, so only the
    account's row groups are read.
    """
    mine = ledger.where(F.col("account_id") == F.lit(account_id))
    its_profile = profiles.where(F.col("account_id") == F.lit(account_id))
    a = Analysis(mine, its_profile) if policy is None else Analysis(mine, its_profile, policy)
    return full_analysis(a).select(*ONE_ACCOUNT_COLUMNS)


def _joined_names(overspending: DataFrame) -> DataFrame:
    entry = F.struct(F.col("rank").alias("rank"), F.col("category").alias("category"))
    return overspending.groupBy("account_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["category"]), ", ").alias("overspent")
    )


def analysed_accounts(a: Analysis) -> DataFrame:
    """Accounts with ledger rows, a profile with income, and at least two observed months."""
    two = a.overview.where(F.col("n_months") >= 2).select("account_id")
    return two.join(bud.counted_profiles(a.profiles).select("account_id"), "account_id")


def report_facts(a: Analysis) -> DataFrame:
    """The figures the executive report and the question context print, per analysed account.

    Only the stages those texts use are joined, so the outlier pipeline and
    the portfolio split are not computed for them.
    """
    next_month = a.forecast.where(F.col("horizon") == 1).select("account_id", F.col("predicted").alias("next_month_forecast"))
    return (
        analysed_accounts(a)
        .join(a.overview.select("account_id", "total_spent", "n_months", "avg_monthly"), "account_id")
        .join(a.savings.select("account_id", "monthly_income", "monthly_savings", "savings_rate"), "account_id")
        .join(a.targets.select("account_id", "savings_budget"), "account_id")
        .join(a.trends.select("account_id", "trend", "trend_pct"), "account_id")
        .join(next_month, "account_id")
        .join(bud.emergency_fund_target(a.overview, a.policy), "account_id")
        .join(_joined_names(a.overspending), "account_id", "left")
    )


def executive_report(a: Analysis, insights: DataFrame | None = None) -> DataFrame:
    """The executive summary text of every analysed account, in a fixed layout.

    ``insights`` optionally supplies stage texts per account (``account_id,
    expense_text, advice_text, forecast_text``); they are added whole as a
    last block.
    """
    base = report_facts(a)
    lines = [
        F.lit("EXPENSE SNAPSHOT"),
        F.concat(F.lit("  Total Spent: $"), _num(F.col("total_spent")), F.lit(" over "), F.col("n_months").cast("string"), F.lit(" months")),
        F.concat(F.lit("  Avg Monthly: $"), _num(F.col("avg_monthly"))),
        F.concat(F.lit("  Monthly Income: $"), _num(F.col("monthly_income"))),
        F.concat(F.lit("  Savings Rate: "), percent1(F.col("savings_rate")), F.lit("%")),
        F.lit(""),
        F.lit("BUDGET STATUS"),
        F.concat(F.lit("  Target Savings: $"), _num(F.col("savings_budget")), F.lit("/month")),
        F.concat(F.lit("  Actual Savings: $"), _num(F.col("monthly_savings")), F.lit("/month")),
        F.concat(F.lit("  Overspending Categories: "), F.coalesce(F.col("overspent"), F.lit("None"))),
        F.lit(""),
        F.lit("FORECAST"),
        F.concat(F.lit("  Trend: "), F.col("trend"), F.lit(" ("), signed_percent1(F.col("trend_pct")), F.lit("%/month)")),
        F.concat(F.lit("  Next Month Estimate: $"), _num(F.col("next_month_forecast"))),
    ]
    if insights is not None:
        base = base.join(insights.select("account_id", "expense_text", "advice_text", "forecast_text"), "account_id", "left")

        def insight(label, column):
            return F.concat(F.lit(f"  {label}: "), F.coalesce(F.col(column), F.lit("")))

        lines += [
            F.lit(""),
            F.lit("INSIGHTS"),
            insight("Expenses", "expense_text"),
            insight("Advice", "advice_text"),
            insight("Forecast", "forecast_text"),
        ]
    return base.select("account_id", F.concat_ws("\n", *lines).alias("report"))


def changed_reports(previous: DataFrame, reports: DataFrame) -> DataFrame:
    """The ``reports`` that differ from the account's previous one in any character, or have none."""
    old = previous.select("account_id", F.col("report").alias("previous_report"))
    differs = ~F.col("report").eqNullSafe(F.col("previous_report"))
    return reports.join(old, "account_id", "left").where(differs).select("account_id", "previous_report", "report")


def question_context(a: Analysis, questions: DataFrame) -> DataFrame:
    """Each chat question with its account's seven facts, or a fixed notice without an analysis."""
    top = sp.top_categories(a.totals, 3)
    top_names = top.groupBy("account_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "category"))), lambda e: e["category"]), ", "
        ).alias("top")
    )
    facts = report_facts(a).join(top_names, "account_id", "left")
    lines = [
        F.concat(F.lit("Monthly Income: $"), _num(F.col("monthly_income"))),
        F.concat(F.lit("Avg Monthly Spending: $"), _num(F.col("avg_monthly"))),
        F.concat(F.lit("Savings Rate: "), percent1(F.col("savings_rate")), F.lit("%")),
        F.concat(F.lit("Spending Trend: "), F.col("trend"), F.lit(" ("), signed_percent1(F.col("trend_pct")), F.lit("%/month)")),
        F.concat(F.lit("Top Spending Categories: "), F.coalesce(F.col("top"), F.lit(""))),
        F.concat(F.lit("Overspending Areas: "), F.coalesce(F.col("overspent"), F.lit("None"))),
        F.concat(F.lit("Emergency Fund Target: $"), _num(F.col("emergency_fund_target"), 0)),
    ]
    context = facts.select("account_id", F.concat_ws("\n", *lines).alias("context"))
    joined = questions.join(context, "account_id", "left")
    return joined.select(
        "question_id",
        "account_id",
        "question",
        F.col("context").isNotNull().alias("has_analysis"),
        F.coalesce(F.col("context"), F.lit(NO_ANALYSIS_NOTICE)).alias("context"),
    )


# -- digests -----------------------------------------------------------------
#
# A digest is a list of named facts for a writer: "name = value; value", and for
# tables a "[name: columns]" line with one "value; value" line for each row.


def _values(*values: Column) -> Column:
    """Values in one line; a missing one is a dash."""
    return F.concat_ws("; ", *(F.coalesce(v.cast("string"), F.lit("-")) for v in values))


def _fact(name: str, *values: Column) -> Column:
    return F.concat(F.lit(f"{name} = "), _values(*values))


def _table(name: str, columns: str, rows: str) -> Column:
    return F.concat(F.lit(f"[{name}: {columns}]\n"), F.coalesce(F.col(rows), F.lit("(none)")))


def _rows(table: DataFrame, order: list[Column], name: str, *values: Column) -> DataFrame:
    """Each account's rows of ``table`` as lines in the column ``name``."""
    return table.groupBy("account_id").agg(_sorted_lines(order, _values(*values)).alias(name))


def _digest(base: DataFrame, tables: list[DataFrame], facts: list[Column]) -> DataFrame:
    for table in tables:
        base = base.join(table, "account_id", "left")
    return base.select("account_id", F.concat_ws("\n", *facts).alias("digest"))


def _numbered_outliers(a: Analysis) -> DataFrame:
    """Each account's outliers as digest lines, with their number, the largest amount first.

    Outliers are sorted over all tasks together, and each gets its place in its
    task plus what earlier tasks hold of its account.  So the outliers of one
    account may spread over any number of tasks.
    """
    line = _values(F.col("date"), money(F.col("amount")), F.col("category"), F.col("description"))
    order = ["account_id", F.desc("amount"), "txn_id", "loaded_at", "line"]
    spread = a.anomalies.withColumn("line", line).repartitionByRange(*order).sortWithinPartitions(*order)
    # Where a row lies can only be read once the rows stay where they are.
    ensure_checkpoint_dir(spread.sparkSession)
    placed = spread.select("account_id", "line", F.monotonically_increasing_id().alias("at")).checkpoint()
    task = F.shiftright("at", 33)
    parts = placed.groupBy("account_id", task.alias("task")).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    earlier = Window.partitionBy("account_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("account_id", "task", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    joined = placed.withColumn("task", task).join(parts, ["account_id", "task"])
    return joined.select("account_id", (F.col("at") - F.col("first") + F.col("before") + 1).alias("number"), "line")


def expense_digest_lines(a: Analysis) -> DataFrame:
    """The expense digest as a table of lines: ``account_id, line_no, line``.

    Joined by ``line_no``, an account's lines are its digest.  An account with
    very many outliers has as many lines, but no single row or task that holds
    them all.
    """
    largest_first = [-F.col("total"), F.col("category")]
    purchase = [F.col("date"), money(F.col("amount")), F.col("category"), F.col("description")]
    outliers = _numbered_outliers(a)
    tables = [
        _rows(sp.spending_summary(a.totals), largest_first, "categories", F.col("category"), money(F.col("total")),
              F.col("transactions"), money(F.col("avg_per_transaction"))),
        _rows(a.monthly, [F.col("month")], "months", _ym(F.col("month")), money(F.col("total"))),
        _rows(sp.category_breakdown(a.totals), largest_first, "shares", F.col("category"), _num(F.col("pct"))),
        _rows(sp.top_transactions(a.ledger, 5), [F.col("rank")], "largest", F.col("rank"), *purchase),
        outliers.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_outliers")),
    ]
    head = _digest(a.overview, tables, [
        _fact("dates", F.col("first_date"), F.col("last_date")),
        _fact("spent, months", money(F.col("total_spent")), F.col("n_months")),
        _fact("spent per month", money(F.col("avg_monthly"))),
        _fact("purchases", F.col("n_transactions")),
        _table("categories", "name; spent; purchases; mean", "categories"),
        _table("months", "month; spent", "months"),
        _table("shares", "category; percent", "shares"),
        _table("largest purchases", "rank; date; amount; category; text", "largest"),
        _fact("outliers", F.coalesce("n_outliers", F.lit(0))),
        F.concat(F.lit("[outliers: date; amount; category; text]"), F.when(F.col("n_outliers").isNull(), "\n(none)").otherwise("")),
    ])
    return head.select("account_id", F.lit(0).cast("long").alias("line_no"), F.col("digest").alias("line")).unionByName(
        outliers.select("account_id", F.col("number").alias("line_no"), "line")
    )


def expense_digest(a: Analysis) -> DataFrame:
    """Per ledger account, the expense facts a writer needs, as one text.

    Every outlier of the account is listed, so an account's text grows with
    their number; ``expense_digest_lines`` gives the same lines one by one.
    """
    return expense_digest_lines(a).groupBy("account_id").agg(_sorted_lines([F.col("line_no")], F.col("line")).alias("digest"))


def _goals(a: Analysis) -> DataFrame:
    return a.profiles.select("account_id", F.coalesce("financial_goals", F.lit("")).alias("goals"))


def budget_digest(a: Analysis) -> DataFrame:
    """Per budgeted account: income, spending, savings rate, goals, boost, targets, and each budget line."""
    lines = _rows(a.variance, [F.col("category")], "lines", F.col("category"), money(F.col("monthly_actual")),
                  money(F.col("recommended")), _signed_money(F.col("delta")))
    boost = _fact("added to savings for these goals", F.concat(F.format_number(F.col("boost") * 100, 0), F.lit("%")), money(F.col("boost_amount")))
    return _digest(a.plan, [_goals(a), lines], [
        _fact("income per month", money(F.col("monthly_income"))),
        _fact("spent per month", money(F.col("avg_monthly"))),
        _fact("percent saved", percent1(F.col("savings_rate"))),
        _fact("goals", F.coalesce("goals", F.lit(""))),
        F.when(F.col("boost") > 0, boost),
        _fact("targets for needs, wants, savings", money(F.col("needs_budget")), money(F.col("wants_budget")), money(F.col("savings_budget"))),
        _table("budget lines", "category; spent; planned; difference", "lines"),
    ])


def advice_digest(a: Analysis, prose: DataFrame | None = None) -> DataFrame:
    """Per advised account: savings, risk, goals, threshold, ranked overspending, portfolio, emergency fund.

    ``prose`` optionally supplies earlier stage texts per account
    (``account_id, expense_text, budget_text``); they follow whole.
    """
    over = _rows(a.overspending, [F.col("rank")], "over", F.col("rank"), F.col("category"), money(F.col("monthly_actual")),
                 money(F.col("recommended")), money(F.col("excess")))
    portfolio = _rows(a.investments, [F.col("position")], "portfolio", F.col("asset"),
                      F.concat(F.format_number(F.col("weight") * 100, 0), F.lit("%")), money(F.col("monthly_amount")))
    tables = [_goals(a), over, portfolio]
    facts = [
        _fact("income per month", money(F.col("monthly_income"))),
        _fact("spent per month", money(F.col("avg_monthly"))),
        _fact("saved per month, percent", money(F.col("monthly_savings")), percent1(F.col("savings_rate"))),
        _fact("risk", F.col("risk")),
        _fact("goals", F.coalesce("goals", F.lit(""))),
        _fact("overspending counts from", money(F.col("threshold"))),
        _table("over budget", "rank; category; spent; planned; excess", "over"),
        _table("portfolio", "asset; share; per month", "portfolio"),
        _fact("emergency fund", money(F.col("emergency_fund_target"))),
    ]
    if prose is not None:
        tables.append(prose.select("account_id", "expense_text", "budget_text"))
        facts += [F.when(F.col(c).isNotNull(), _fact(name, F.col(c))) for name, c in (("on expenses", "expense_text"), ("on the budget", "budget_text"))]
    return _digest(a.advice, tables, facts)


def forecast_digest(a: Analysis) -> DataFrame:
    """Per forecast account: monthly history, statistics, trend, predictions and predicted change."""
    stage = a.forecast_stage.select("account_id", "trend", "trend_pct", "avg_predicted", "predicted_change")
    tables = [
        _rows(a.monthly, [F.col("month")], "history", _ym(F.col("month")), money(F.col("total"))),
        _rows(a.forecast, [F.col("horizon")], "ahead", _ym(F.col("month")), money(F.col("predicted"))),
    ]
    return _digest(stage.join(fc.monthly_statistics(a.fit), "account_id"), tables, [
        _table("months so far", "month; spent", "history"),
        _fact("mean, standard deviation", money(F.col("avg_historical")), money(F.col("std_dev"))),
        _fact("highest month", _ym(F.col("max_month")), money(F.col("max_total"))),
        _fact("lowest month", _ym(F.col("min_month")), money(F.col("min_total"))),
        _fact("trend, percent per month", F.col("trend"), signed_percent1(F.col("trend_pct"))),
        _table("months ahead", "month; predicted", "ahead"),
        _fact("mean predicted", money(F.col("avg_predicted"))),
        _fact("predicted change", _signed_money(F.col("predicted_change"))),
    ])

"""Runnable jobs: each reads the input tables from a folder and returns its result.

Every job has the signature ``job(spark, folder) -> DataFrame``, where
``folder`` holds ``ledger.parquet``, ``profiles.parquet`` and the other input
tables.  Jobs that produce a table other jobs build on publish it to the
session's shared work folder (see ``TableStore``) and return the published
copy, so downstream work reads a short lineage from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators import advice as adv
from spendscope.operators import anomalies as anom
from spendscope.operators import budget as bud
from spendscope.operators import categorize as cat
from spendscope.operators import cleaning
from spendscope.operators import classifier as clf
from spendscope.operators import forecast as fc
from spendscope.operators import habits
from spendscope.operators import ledger as led
from spendscope.operators import patterns
from spendscope.operators import reconcile
from spendscope.operators import reports as rep
from spendscope.operators import rule_learning
from spendscope.operators import spending as sp
from spendscope.plans import ingest
from spendscope.plans.analysis import Analysis
from spendscope.plans.store import TableStore
from spendscope.session import ensure_checkpoint_dir
from spendscope.sources import expense_csv
from spendscope.sources import report_files as files
from spendscope.sources import uploads as upl
from spendscope.sources.tables import read_ledger, read_profiles, read_questions, read_rules, read_statement_uploads, read_uploads


def _analysis(spark: SparkSession, folder: str, with_profiles: bool = True, shared: bool = False) -> Analysis:
    """The wiring over the folder's tables.

    With ``shared``, the per-account, month and category aggregate is computed
    once and checkpointed to the session's checkpoint folder, so a job that
    derives several results from it reads it back instead of aggregating the
    ledger again for each of them (Spark does not reuse the aggregate across
    branches whose columns were pruned differently).
    """
    ledger = read_ledger(spark, folder)
    profiles = read_profiles(spark, folder) if with_profiles else None
    if not shared:
        return Analysis(ledger, profiles)
    ensure_checkpoint_dir(spark)
    totals = sp.account_month_category_totals(ledger).checkpoint(eager=True)
    return Analysis(ledger, profiles, totals=totals, keep_stages=True)


# -- expense stage -----------------------------------------------------------


def account_month_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The shared per-account, month and category aggregate, published for reuse."""
    totals = sp.account_month_category_totals(read_ledger(spark, folder))
    return TableStore.for_session(spark).publish(totals, "account_month_category_totals")


def spending_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and category: total spent, transactions with an amount, and mean per transaction."""
    return sp.spending_summary(_analysis(spark, folder, False).totals)


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, total spending in each calendar month that has dated rows."""
    return _analysis(spark, folder, False).monthly


def category_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, each category's total and its share of all the account's spending."""
    return sp.category_breakdown(_analysis(spark, folder, False).totals)


def expense_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: date range, total spent, rows, months with spending and mean monthly spend."""
    return _analysis(spark, folder, False).overview


def top_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, the five largest transactions."""
    return sp.top_transactions(read_ledger(spark, folder), 5)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, the three categories with the largest totals."""
    return sp.top_categories(_analysis(spark, folder, False).totals, 3)


def category_monthly_average(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and category, the total divided by the account's months with spending."""
    return _analysis(spark, folder, False).monthly_average


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles and upper outlier fence per account and category with at least three rows."""
    return anom.iqr_fences(read_ledger(spark, folder))


def approx_iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and fences from a bounded-memory quantile sketch, for very large groups."""
    return anom.approx_iqr_fences(read_ledger(spark, folder))


def iqr_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions strictly above their account and category's upper fence, with the account's count."""
    return _analysis(spark, folder, False).anomalies


# -- budget and advice stages ------------------------------------------------


def goal_savings_boost(spark: SparkSession, folder: str) -> DataFrame:
    """Per profile, the savings share earned by goal keywords and its monthly amount."""
    return _analysis(spark, folder).boost


def goal_aware_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """Per profile, the nine recommended budget lines after the goal boost."""
    return _analysis(spark, folder).allocations


def budget_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Per profile, the needs, wants and savings targets of the 50/30/20 rule."""
    return _analysis(spark, folder).targets


def budget_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Per budgeted account and category, monthly actual against recommended."""
    return _analysis(spark, folder).variance


def budget_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Per budgeted account, each budget line beside its monthly actual, flagged when over."""
    return _analysis(spark, folder).vs_actual


def budget_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Per budgeted account, the share of the needs, wants and savings targets in use."""
    return _analysis(spark, folder).utilization


def savings_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per budgeted account, monthly savings, savings rate and annual savings."""
    return _analysis(spark, folder).savings


def emergency_fund_target(spark: SparkSession, folder: str) -> DataFrame:
    """Per account with spending, six months of mean spending."""
    return bud.emergency_fund_target(_analysis(spark, folder, False).overview)


def overspending_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Per budgeted account, categories over their line by more than the threshold, ranked."""
    return _analysis(spark, folder).overspending


def savings_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per account below its savings line, the categories to cut, by how much, and how soon its emergency fund is full."""
    return _analysis(spark, folder).savings_plan


def investment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Per budgeted account, 70% of positive savings split over the risk's portfolio."""
    return _analysis(spark, folder).investments


def budget_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The budget stage, published as a table."""
    return TableStore.for_session(spark).publish(_analysis(spark, folder, shared=True).plan, "budget_plan")


def advice_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The advice stage, published as a table."""
    return TableStore.for_session(spark).publish(_analysis(spark, folder, shared=True).advice, "advice_summary")


def overspending_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Across accounts, how many overspend in each category and by how much."""
    return adv.overspending_prevalence(_analysis(spark, folder).overspending)


def population_kpi_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Across accounts, savings health per resolved risk tolerance."""
    a = _analysis(spark, folder)
    return adv.population_kpi_rollup(a.savings, a.profiles, a.trends, a.policy)


# -- forecast stage ----------------------------------------------------------


def month_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's observed months numbered in order, gaps closed up, with its last month."""
    return _analysis(spark, folder, False).indexed


def linear_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of each account's monthly totals against month position."""
    return fc.linear_trend(_analysis(spark, folder, False).fit)


def residual_std(spark: SparkSession, folder: str) -> DataFrame:
    """Population standard deviation of each account's trend-line residuals."""
    return fc.residual_std(_analysis(spark, folder, False).fit)


def monthly_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, mean and spread of monthly totals and the highest and lowest month."""
    return fc.monthly_statistics(_analysis(spark, folder, False).fit)


def trend_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, increasing / decreasing / stable by the slope cut-off, with slope as % of mean."""
    return _analysis(spark, folder, False).trends


def spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, the next three months along the trend line, never below zero."""
    return _analysis(spark, folder, False).forecast


def forecast_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, the mean forecast and its change from the historical mean."""
    return fc.forecast_summary(_analysis(spark, folder, False).fit)


def forecast_band(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, the last actual month and three forecasts with lower and upper bands."""
    return fc.forecast_band(_analysis(spark, folder, False).fit)


def forecast_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast stage alone (no profiles needed), published as a table."""
    stage = _analysis(spark, folder, False).forecast_stage
    return TableStore.for_session(spark).publish(stage, "forecast_overview")


def category_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and category, three months ahead on the category's own trend line."""
    return fc.category_forecast(_analysis(spark, folder, False).totals)


def category_forecast_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Category forecasts with months as rows and one column per known category."""
    return fc.category_forecast_pivot(fc.category_forecast(_analysis(spark, folder, False).totals))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well each prefix of months would have predicted the next observed month."""
    return fc.forecast_backtest(_analysis(spark, folder, False).indexed)


def trend_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The slope of each account's trend line split among its categories."""
    a = _analysis(spark, folder, False)
    return patterns.trend_drivers(a.totals, a.indexed)


def seasonal_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar months that lie above or below an account's trend line year after year."""
    return patterns.seasonal_patterns(_analysis(spark, folder, False).indexed)


def overspending_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Coming months and categories whose forecast spending exceeds the budget."""
    a = _analysis(spark, folder, shared=True)
    return patterns.overspending_outlook(a.profiles, a.allocations, fc.category_forecast(a.totals), a.forecast)


def recurring_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's monthly bills and subscriptions, what they have cost, and which are still running."""
    return habits.recurring_payments(cleaning.usable(led.dedupe_ledger(read_ledger(spark, folder))))


def spending_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Months of unusually high spending, split among the categories behind them."""
    a = _analysis(spark, folder, False)
    return habits.spending_spikes(a.totals, a.monthly, a.policy)


# -- ledger hygiene and categories -------------------------------------------


def dedupe_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every transaction, published as the current-ledger table."""
    current = led.dedupe_ledger(read_ledger(spark, folder))
    return TableStore.for_session(spark).publish(current, "ledger_current")


def clean_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger made fit for analysis, published as a table; unusable transactions go to one of their own."""
    store = TableStore.for_session(spark)
    current = store.publish(led.dedupe_ledger(read_ledger(spark, folder)), "ledger_current")
    store.publish(cleaning.quarantined(current), "ledger_quarantine")
    return store.publish(cleaning.clean_ledger(current, read_rules(spark, folder)), "ledger_clean")


def ledger_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, counts of repeats, superseded versions, nulls, unknown labels, late and future rows."""
    return led.ledger_quality_checks(read_ledger(spark, folder))


def profile_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each profile against the form's limits, and whether its account has ledger rows."""
    return led.profile_validation(read_profiles(spark, folder), read_ledger(spark, folder))


def categorize_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Rule labels for every delivery, published as a table."""
    labels = cat.categorize_transactions(read_ledger(spark, folder), read_rules(spark, folder))
    return TableStore.for_session(spark).publish(labels, "transaction_labels")


def rule_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Words that would make new rules, with the category people give where no rule matches yet."""
    labels = rule_learning.unruled_labels(led.dedupe_ledger(read_ledger(spark, folder)), read_rules(spark, folder))
    return rule_learning.rule_candidates(TableStore.for_session(spark).publish(labels, "unruled_labels"))


# -- uploaded expense files --------------------------------------------------


def validate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every uploaded file, published as a table."""
    verdicts = upl.validate_uploads(read_uploads(spark, folder))
    return TableStore.for_session(spark).publish(verdicts, "upload_verdicts")


def load_expense_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every accepted upload; new ones are appended to the uploaded-ledger table.

    Rejected uploads go to a quarantine table with their message.  Both tables
    only ever receive uploads they do not hold yet, and a batch becomes
    visible only when it is complete, so a rerun after a stop loads no upload
    twice.
    """
    store = TableStore.for_session(spark)
    parsed = upl.parse_uploads(read_uploads(spark, folder))
    rows = upl.upload_rows(parsed)
    ingest.append_new_uploads(store, rows, parsed)
    return rows.drop("uploaded_at")


def replace_account_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with each uploading account's transactions replaced by its latest accepted upload."""
    merged = ingest.replace_account_ledgers(read_ledger(spark, folder), upl.parse_uploads(read_uploads(spark, folder)))
    return TableStore.for_session(spark).publish(merged, "ledger_merged")


def _parsed_statements(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Both kinds of uploads parsed, each published once so that verdicts and rows don't parse them again."""
    store = TableStore.for_session(spark)
    tables = {"uploads": read_uploads(spark, folder), "statements": read_statement_uploads(spark, folder)}
    return [store.publish(upl.parse_uploads(t, line_breaks=True), f"parsed_{name}") for name, t in tables.items()]


def upload_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each row of an account's latest accepted upload paired with a ledger transaction, or found missing there."""
    uploaded = upl.latest_rows(*_parsed_statements(spark, folder))
    return reconcile.reconcile_uploads(uploaded, led.dedupe_ledger(read_ledger(spark, folder)))


def analyze_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """The full analysis and executive report of what each account uploaded last, published as a table.

    The rows of an account's latest accepted upload take the place of its
    ledger, as transactions of their own.  Rejected uploads are recorded with
    their message.
    """
    store = TableStore.for_session(spark)
    parsed = _parsed_statements(spark, folder)
    for rows in parsed:
        ingest.quarantine_rejected(store, rows)
    uploaded = store.publish(upl.latest_rows(*parsed), "latest_uploads")
    # Sorted for joins: the files are so much smaller than their rows that Spark would broadcast them.
    ledger = uploaded.withColumnsRenamed({"line_no": "txn_id", "uploaded_at": "loaded_at"}).hint("merge")
    totals = store.publish(sp.account_month_category_totals(ledger), "upload_totals")
    analysis = Analysis(ledger, read_profiles(spark, folder), totals=totals, keep_stages=True)
    owners = uploaded.hint("merge").select("account_id", "upload_id").distinct()
    found = owners.join(analysis.kept(rep.full_analysis(analysis)), "account_id").join(rep.executive_report(analysis), "account_id", "left")
    return store.publish(found, "upload_analysis")


# -- combined results and text -----------------------------------------------

def check_ledger(ledger: DataFrame) -> None:
    """Fail like an upload verdict when the ledger lacks a required column or has no rows."""
    verdict = expense_csv.validate_ledger(ledger).first()
    if not verdict["is_valid"]:
        raise ValueError(verdict["message"])


def kpi_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger account, the headline figures and alerts."""
    return rep.kpi_scorecard(_analysis(spark, folder, shared=True))


def full_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the ledger, run every stage for every account, and publish the combined table.

    The shared aggregate is published first, so every stage reads it back from
    storage rather than carrying the ledger scan in its lineage.
    """
    check_ledger(spark.read.parquet(f"{folder}/ledger.parquet"))  # before columns are selected by name
    ledger = read_ledger(spark, folder)
    store = TableStore.for_session(spark)
    totals = store.publish(sp.account_month_category_totals(ledger), "account_month_category_totals")
    analysis = Analysis(ledger, read_profiles(spark, folder), totals=totals, keep_stages=True)
    return store.publish(rep.full_analysis(analysis), "full_analysis")


def most_active_account(ledger: DataFrame) -> int:
    """The account with the most ledger rows (smallest id on a tie)."""
    counts = ledger.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), "account_id").first()["account_id"]


def analyze_one_account(spark: SparkSession, folder: str, account_id: int | None = None) -> DataFrame:
    """The full analysis of one account (by default the most active one), from its rows alone."""
    ledger = read_ledger(spark, folder)
    account = most_active_account(ledger) if account_id is None else account_id
    return rep.analyze_one_account(ledger, read_profiles(spark, folder), account)


def expense_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger account, the expense facts as one text block."""
    return rep.expense_digest(_analysis(spark, folder, False, shared=True))


def expense_digest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The expense digests line by line, published as a table."""
    lines = rep.expense_digest_lines(_analysis(spark, folder, False, shared=True))
    return TableStore.for_session(spark).publish(lines, "expense_digest_lines")


def budget_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per budgeted account, the budget facts as one text block."""
    return rep.budget_digest(_analysis(spark, folder, shared=True))


def advice_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per advised account, the advice facts as one text block."""
    return rep.advice_digest(_analysis(spark, folder, shared=True))


def forecast_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per forecast account, the forecast facts as one text block."""
    return rep.forecast_digest(_analysis(spark, folder, False, shared=True))


def executive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per analysed account, the executive summary text."""
    return rep.executive_report(_analysis(spark, folder, shared=True))


def export_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write every executive report as text under a new folder version, and read them back."""
    reports = rep.executive_report(_analysis(spark, folder, shared=True))
    path = TableStore.for_session(spark).publish_with("exported_reports", lambda p: files.write_reports(reports, p))
    return files.read_reports(spark, path)


def refresh_reports(spark: SparkSession, folder: str, last_run: str = "2026-01-01 00:00:00") -> DataFrame:
    """Bring exported executive reports up to date with what was delivered since ``last_run``; lists old and new text.

    The export holds the reports as of ``last_run``.  Only accounts with later
    deliveries are analysed again, and only reports that differ are written, to
    files of their own beside the earlier ones; ``report_files.newest_reports``
    reads both.  Each step publishes whole folders, so a rerun after a stop
    gives the same files.
    """
    store = TableStore.for_session(spark)
    ledger, profiles = read_ledger(spark, folder), read_profiles(spark, folder)
    known = F.col("loaded_at") < F.lit(last_run).cast("timestamp_ntz")

    def reports_of(rows: DataFrame, name: str) -> DataFrame:
        totals = store.publish(sp.account_month_category_totals(rows), name)
        return rep.executive_report(Analysis(rows, profiles, totals=totals, keep_stages=True))

    before = reports_of(ledger.where(known), "totals_at_last_run")
    exported = store.publish_with("report_export", lambda path: files.write_reports(before, path))
    touched = ledger.where(~known).select("account_id").distinct()
    now = reports_of(ledger.join(touched, "account_id", "left_semi"), "totals_of_touched_accounts")
    changed = store.publish(rep.changed_reports(files.read_reports(spark, exported), now), "changed_reports")
    store.publish_with("report_updates", lambda path: files.write_reports(changed, path))
    return changed


def question_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each chat question with its account's seven facts, or a notice without an analysis."""
    return rep.question_context(_analysis(spark, folder, shared=True), read_questions(spark, folder))


# -- learned categories ------------------------------------------------------


def learn_category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the transaction categorizer, save it, record its held-out accuracy, and label every delivery.

    Features are published once and read back, so fitting, scoring and
    measuring do not repeat the ledger's deduplication.
    """
    store = TableStore.for_session(spark)
    features = store.publish(clf.deliveries_with_text(read_ledger(spark, folder)), "classifier_features")
    model = clf.fit_classifier(features)
    store.publish_with("category_classifier", lambda path: model.write().save(path))
    predictions = clf.predict(model, features)
    accuracy, n = clf.heldout_accuracy(predictions)
    metrics = spark.createDataFrame([(accuracy, n)], "heldout_accuracy double, heldout_rows long")
    store.publish(metrics.withColumn("measured_at", F.localtimestamp()), "classifier_metrics")
    labels = predictions.select("txn_id", "loaded_at", "account_id", "predicted_category")
    return store.publish(labels, "learned_labels")


def monthly_budget_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each budget line's spend per month over current transaction versions, against its line."""
    current = led.dedupe_ledger(read_ledger(spark, folder))
    allocations = _analysis(spark, folder).allocations
    return bud.monthly_budget_history(current, allocations)


def duplicate_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Current transactions with the same account, date and amount as another txn_id: possible double entries."""
    return led.duplicate_suspects(led.dedupe_ledger(read_ledger(spark, folder)))

"""Streaming jobs over ledger deliveries, each runnable as ``job(spark, folder)``.

Each job takes in everything available in the folder's ledger files and returns
its result table.  Checkpoints and outputs live under the session's shared work
folder, one set per input folder, so a second run resumes where the first
stopped instead of starting over.

Every result also has a reader (``current_ledger``, ``monthly_totals``,
``open_alerts``, ``transaction_labels``) that runs no stream: it gives the
result after the last finished micro-batch, also while a stream is at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators.budget import goal_aware_allocations
from spendscope.operators.categorize import RuleIndex
from spendscope.policy import DEFAULT_POLICY, Policy
from spendscope.sources.tables import read_profiles, read_rules
from spendscope.streaming.ledger_stream import BatchTable, LedgerVersions, StreamFolders, follow_ledger, latest_per_txn

LEDGER_COLUMNS = ["txn_id", "account_id", "date", "amount", "category", "description", "loaded_at"]


# -- current-version table ---------------------------------------------------


def current_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every transaction taken in so far."""
    return LedgerVersions(StreamFolders(spark, "ledger_ingest", folder)).read().select(*LEDGER_COLUMNS)


def stream_ledger_ingest(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep a current-version table of transactions from the stream of deliveries."""
    follow_ledger(StreamFolders(spark, "ledger_ingest", folder), folder, lambda changes, batch_id: None, [], files_per_batch)
    return current_ledger(spark, folder)


# -- monthly totals ----------------------------------------------------------


def _summed(*keys: str):
    """Deltas of several batches added up per key."""

    def merge(rows: DataFrame) -> DataFrame:
        cents = F.coalesce(F.sum("cents"), F.lit(0)).cast("long").alias("cents")
        return rows.groupBy(*keys).agg(cents, F.sum("n").cast("long").alias("n"))

    return merge


def _deltas(changes: DataFrame, *keys: str) -> DataFrame:
    """What change rows add to the cents and the number of transactions of each month and further ``keys``."""
    cents = (F.col("change") * F.col("amount") * 100).cast("long")
    dated = changes.where(F.col("date").isNotNull()).withColumn("month", F.trunc("date", "month"))
    return dated.groupBy("account_id", "month", *keys).agg(
        F.coalesce(F.sum(cents), F.lit(0)).alias("cents"), F.sum("change").cast("long").alias("n")
    )


def _money(cents: str):
    return (F.col(cents).cast("decimal(38,0)") / 100).cast("decimal(38,2)")


def _month_table(spark: SparkSession, folder: str) -> BatchTable:
    folders = StreamFolders(spark, "monthly_totals", folder)
    return BatchTable(folders, "totals", "account_id long, month date, cents long, n long", _summed("account_id", "month"))


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Spending and transactions per account and month over the current versions taken in so far."""
    totals = _month_table(spark, folder).read().where(F.col("n") > 0)
    return totals.select("account_id", "month", _money("cents").alias("total"), F.col("n").alias("n_transactions"))


def stream_monthly_totals(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Monthly totals per account over current versions, moved by each micro-batch's changes."""
    table = _month_table(spark, folder)
    follow_ledger(table.folders, folder, lambda changes, batch_id: table.write(_deltas(changes), batch_id), [table], files_per_batch)
    return monthly_totals(spark, folder)


# -- overspending alerts -----------------------------------------------------

_KEYS = ["account_id", "month", "category"]


def _last_events(rows: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("event", "at", "batch"), "batch").alias("last")
    return rows.groupBy(*_KEYS).agg(last).select(*_KEYS, "last.*")


def _alert_tables(spark: SparkSession, folder: str) -> tuple[BatchTable, BatchTable]:
    """Totals per account, month and budget line, and the last event of each: an alert raised or withdrawn."""
    folders = StreamFolders(spark, "overspending_alerts", folder)
    keys = "account_id long, month date, category string"
    totals = BatchTable(folders, "totals", f"{keys}, cents long, n long", _summed(*_KEYS))
    events = BatchTable(folders, "events", f"{keys}, event string, at timestamp_ntz, batch long", _last_events)
    return totals, events


def _events(totals: DataFrame, last: DataFrame, recommended: DataFrame, batch_id: int) -> DataFrame:
    """The last event of each total held against its line: a new one where the alert's state changes."""
    over = F.coalesce(F.col("cents") / 100.0 > F.col("recommended"), F.lit(False))
    event = F.when(over, F.lit("raised")).when(F.col("event").isNotNull(), F.lit("withdrawn"))
    judged = totals.join(recommended, ["account_id", "category"], "left").join(last, _KEYS, "left")
    same = F.coalesce(F.col("event") == event, F.lit(False))
    at = F.when(same, F.col("at")).otherwise(F.localtimestamp())
    batch = F.when(same, F.col("batch")).otherwise(F.lit(batch_id))
    return judged.select(*_KEYS, event.alias("event"), at.alias("at"), batch.cast("long").alias("batch")).where(F.col("event").isNotNull())


def open_alerts(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Alerts that stand after the last finished micro-batch."""
    totals, events = _alert_tables(spark, folder)
    recommended = goal_aware_allocations(read_profiles(spark, folder), policy).select("account_id", "category", "recommended")
    raised = events.read().where(F.col("event") == "raised")
    return raised.join(totals.read(), _KEYS).join(recommended, ["account_id", "category"]).select(
        *_KEYS, _money("cents").alias("month_total"), "recommended", F.col("at").alias("alerted_at")
    )


def stream_overspending_alerts(
    spark: SparkSession, folder: str, files_per_batch: int | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Alerts for account-month-category spending above the recommended line, raised and withdrawn as data streams in.

    Each micro-batch holds only the totals that it touched against their lines.
    At the end of a run all totals are, since a changed income or goal moves
    lines that no new delivery touches.
    """
    totals, events = _alert_tables(spark, folder)
    budgeted = [c for c, _ in policy.budget_shares]
    recommended = goal_aware_allocations(read_profiles(spark, folder), policy).select("account_id", "category", "recommended")

    def judge(changes: DataFrame, batch_id: int) -> None:
        touched = totals.write(_deltas(changes.where(F.col("category").isin(*budgeted)), "category"), batch_id).select(*_KEYS)
        now = totals.read(before=batch_id + 1).join(touched, _KEYS, "left_semi")
        last = events.read(before=batch_id).join(touched, _KEYS, "left_semi")
        events.write(_events(now, last, recommended, batch_id), batch_id)

    follow_ledger(totals.folders, folder, judge, [totals, events], files_per_batch)
    last_batch = totals.folders.last_batch()
    events.save_snapshot(_events(totals.read(), events.read(), recommended, last_batch), last_batch)
    return open_alerts(spark, folder, policy)


# -- categories --------------------------------------------------------------


def _label_table(spark: SparkSession, folder: str) -> BatchTable:
    folders = StreamFolders(spark, "categorize", folder)
    return BatchTable(folders, "labels", "txn_id long, account_id long, loaded_at timestamp_ntz, predicted_category string", latest_per_txn)


def transaction_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The label of every transaction taken in so far."""
    return _label_table(spark, folder).read().select("txn_id", "account_id", "loaded_at", "predicted_category")


def stream_categorize_transactions(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Rule labels for each transaction's current version, written per micro-batch.

    The rule table is read and indexed once when the run starts, and labels
    each batch the same way as the batch job labels the whole ledger.
    """
    table = _label_table(spark, folder)
    rules = RuleIndex(read_rules(spark, folder))

    def label(changes: DataFrame, batch_id: int) -> None:
        labelled = rules.label(changes.where(F.col("change") == 1))
        table.write(labelled.select("txn_id", "account_id", "loaded_at", "predicted_category"), batch_id)

    follow_ledger(table.folders, folder, label, [table], files_per_batch)
    return transaction_labels(spark, folder)

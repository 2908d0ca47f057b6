"""Ledger deliveries as a stream, upserted into a current-version table by every micro-batch.

Each micro-batch looks up the current versions of its own transactions, keeps
only deliveries that are newer, and writes them as change rows: the new version
(``change`` 1) and the one that it replaces (-1).  Totals therefore move by
exact deltas, late and corrected rows included.

All results are ``BatchTable``s: one folder per micro-batch, merged into a
snapshot every few batches.  They can be read at any time, also while a stream
runs, and then hold every finished batch.  Order comes from batch ids alone, so
no result depends on a clock.  A batch that is replayed after a stop reads only
the batches before it and overwrites its own folders, so it gives the same rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.plans.store import TableStore
from spendscope.session import work_dir
from spendscope.sources.tables import LEDGER_SCHEMA

VERSION_FIELDS = ["loaded_at", "account_id", "date", "amount", "category", "description"]
CHANGE_SCHEMA = (
    "txn_id long, change int, loaded_at timestamp_ntz, account_id long, date date, amount decimal(18,2), "
    "category string, description string"
)

# Bumped whenever the output layout changes, so a new plan never resumes from
# folders written by an incompatible one.
LAYOUT = "v3"

# Micro-batches between two snapshots.
MERGE_EVERY = 20

# A snapshot's version is its last batch times this, plus its number among those after the same batch.
SNAPSHOTS_A_BATCH = 1_000_000


def read_ledger_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ledger table's files read as a stream with the fixed ledger schema."""
    reader = spark.readStream.schema(LEDGER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/ledger*.parquet")  # single files and folders of part files


def _read_or_none(read: Callable[[], DataFrame]) -> DataFrame | None:
    try:
        return read()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None  # nothing written yet
        raise


class StreamFolders:
    """Checkpoint and output folders of one streaming job over one input folder."""

    def __init__(self, spark: SparkSession, job: str, input_folder: str, root: str | None = None):
        tag = hashlib.sha1(input_folder.rstrip("/").encode()).hexdigest()[:12]
        base = root or f"{work_dir(spark)}/spendscope/streams"
        self.spark = spark
        self.root = f"{base}/{job}/{LAYOUT}/{tag}"
        self.checkpoint = f"{self.root}/checkpoint"

    def finish_batch(self, batch_id: int) -> None:
        """Make a batch visible to readers, once all its tables are written."""
        self.spark.range(1).select(F.lit("done").alias("value")).write.mode("overwrite").text(f"{self.root}/finished/batch_id={batch_id}")

    def last_batch(self) -> int:
        """The newest finished batch, -1 before the first."""
        finished = _read_or_none(lambda: self.spark.read.text(f"{self.root}/finished"))
        return -1 if finished is None else finished.agg(F.max("batch_id")).first()[0]


class BatchTable:
    """A table to which every micro-batch adds rows.

    ``merge`` reduces rows of several batches to what the table holds, such as
    the latest row or the sum per key; it must give the same result whether it
    is applied at once or in steps.
    """

    def __init__(self, folders: StreamFolders, name: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.folders, self.name, self.schema, self.merge = folders, name, schema, merge
        self.spark = folders.spark
        self.path = f"{folders.root}/{name}"
        self.store = TableStore(self.spark, f"{folders.root}/snapshots")

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows, in place of those of an earlier try, and return them read back."""
        path = f"{self.path}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def _snapshot(self) -> tuple[DataFrame | None, int]:
        """The newest snapshot and the last batch that it includes."""
        version = self.store.current_version(self.name)
        return (None, -1) if version is None else (self.store.current(self.name), version // SNAPSHOTS_A_BATCH)

    def read(self, before: int | None = None) -> DataFrame:
        """The table after all finished batches, or after those with an id below ``before``."""
        before = self.folders.last_batch() + 1 if before is None else before
        snapshot, as_of = self._snapshot()
        written = _read_or_none(lambda: self.spark.read.schema(f"{self.schema}, batch_id int").parquet(self.path))
        parts = [] if snapshot is None else [snapshot]
        if written is not None:
            parts.append(written.where((F.col("batch_id") > as_of) & (F.col("batch_id") < before)).drop("batch_id"))
        rows = self.spark.createDataFrame([], self.schema) if not parts else parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return self.merge(rows)

    def save_snapshot(self, rows: DataFrame, as_of: int) -> None:
        """Make ``rows`` what the table holds after batch ``as_of``."""
        newest = self.store.current_version(self.name)
        self.store.publish(rows, self.name, version=max(as_of * SNAPSHOTS_A_BATCH, -1 if newest is None else newest + 1))

    def merge_if_due(self, batch_id: int) -> None:
        """At the start of a batch, merge the ones before it when enough have gathered."""
        _, as_of = self._snapshot()
        if batch_id - 1 - as_of >= MERGE_EVERY:
            self.save_snapshot(self.read(before=batch_id), batch_id - 1)


def latest_per_txn(rows: DataFrame) -> DataFrame:
    """One row per transaction: that with the greatest ``loaded_at``.

    Rows are dealt by transaction before they are grouped.  Most transactions
    have one row, so combining them first would only sort each task's whole
    share of the files in memory.
    """
    others = [c for c in rows.columns if c != "txn_id"]
    latest = rows.repartition("txn_id").groupBy("txn_id").agg(F.max_by(F.struct(*others), "loaded_at").alias("row"))
    return latest.select("txn_id", *[F.col(f"row.{c}").alias(c) for c in others])


def version_changes(deliveries: DataFrame, held: DataFrame) -> DataFrame:
    """Change rows for the ``deliveries`` that are newer than the versions ``held`` of their transactions."""
    new = latest_per_txn(deliveries).select("txn_id", F.struct(*VERSION_FIELDS).alias("new"))
    old = held.select("txn_id", F.struct(*VERSION_FIELDS).alias("old"))
    newer = new.join(old, "txn_id", "left").where(F.col("old").isNull() | (F.col("new.loaded_at") > F.col("old.loaded_at")))

    def row(change: int, version: str):
        return F.struct(F.lit(change).alias("change"), *[F.col(f"{version}.{c}").alias(c) for c in VERSION_FIELDS])

    rows = F.array_compact(F.array(row(1, "new"), F.when(F.col("old").isNotNull(), row(-1, "old"))))
    return newer.select("txn_id", F.inline(rows))


class LedgerVersions(BatchTable):
    """The current version of every transaction, kept as change rows."""

    def __init__(self, folders: StreamFolders):
        super().__init__(folders, "versions", CHANGE_SCHEMA, lambda rows: latest_per_txn(rows.where(F.col("change") == 1)))

    def upsert(self, deliveries: DataFrame, batch_id: int) -> DataFrame:
        """Take in a batch of deliveries and return its change rows."""
        ids = deliveries.agg(F.min("txn_id"), F.max("txn_id")).first()
        # Snapshots are sorted by transaction, so a range of ids skips most of an old table.
        held = self.read(before=batch_id).where(F.col("txn_id").between(*ids))
        return self.write(version_changes(deliveries, held), batch_id)

    def save_snapshot(self, rows: DataFrame, as_of: int) -> None:
        super().save_snapshot(rows.repartitionByRange("txn_id").sortWithinPartitions("txn_id"), as_of)


def follow_ledger(
    folders: StreamFolders, folder: str, handle: Callable[[DataFrame, int], None], tables: list[BatchTable], files_per_batch: int | None = None
) -> None:
    """Take in all deliveries that ``folder`` has now, micro-batch by micro-batch.

    ``handle`` gets each batch's change rows and its id, after the
    current-version table has taken them in; ``tables`` are those it writes.
    """
    versions = LedgerVersions(folders)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        for table in (versions, *tables):
            table.merge_if_due(batch_id)
        handle(versions.upsert(batch, batch_id), batch_id)
        folders.finish_batch(batch_id)

    stream = read_ledger_stream(folders.spark, folder, files_per_batch).writeStream.foreachBatch(take_in)
    query = stream.option("checkpointLocation", folders.checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))

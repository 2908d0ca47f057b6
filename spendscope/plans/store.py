"""Written tables with atomic publishing, under the shared work folder.

A table is a folder of immutable versions.  ``publish`` writes a complete new
version next to the old ones and only then adds a one-row commit marker, so a
reader sees either the whole old version or the whole new one, and a job that
stops half way leaves nothing visible: its rerun simply publishes again.
``append`` adds a batch the same way; an append table's content is the union
of its committed batches.

Layout::

    <root>/<name>/data/version=<v>/part-*.parquet
    <root>/<name>/commits/version=<v>/part-*.txt

Versions are nanosecond clock readings, or one more than the newest when the
clock was set back, so the newest committed one is the greatest.  Old versions
stay until someone removes them on purpose.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.session import work_dir


class TableStore:
    """Publish and read versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession, subfolder: str = "spendscope") -> "TableStore":
        """The store in the session's shared work folder (``spark.checkpoint.dir``)."""
        return cls(spark, f"{work_dir(spark)}/{subfolder}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commit(self, name: str, version: int) -> None:
        marker = self.spark.createDataFrame([(str(uuid.uuid4()),)], "value string")
        marker.coalesce(1).write.mode("overwrite").text(f"{self.path(name)}/commits/version={version}")

    def _committed(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.text(f"{self.path(name)}/commits").select("version")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None  # nothing committed yet
            raise

    def next_version(self, name: str) -> int:
        """A version above all committed ones, whatever the clock says."""
        return max(time.time_ns(), (self.current_version(name) or 0) + 1)

    def publish(self, df: DataFrame, name: str, partition_by: list[str] | None = None, version: int | None = None) -> DataFrame:
        """Write ``df`` as the new current version of ``name`` and return it read back.

        A given ``version`` must be above the current one; what a stopped try
        left under it is written again.
        """

        def write(path: str) -> None:
            writer = df.write.mode("errorifexists" if version is None else "overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)

        return self.spark.read.schema(df.schema).parquet(self.publish_with(name, write, version))

    def publish_with(self, name: str, write, version: int | None = None) -> str:
        """Publish a version written by ``write(path)``, any format; returns the version's folder."""
        version = self.next_version(name) if version is None else version
        path = f"{self.path(name)}/data/version={version}"
        write(path)
        self._commit(name, version)
        return path

    def current_version(self, name: str) -> int | None:
        commits = self._committed(name)
        if commits is None:
            return None
        row = commits.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def current(self, name: str) -> DataFrame:
        """The newest committed version of a published table."""
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(f"{self.path(name)}/data/version={version}")

    def append(self, df: DataFrame, name: str) -> int:
        """Add ``df`` as one committed batch of an append table; returns the batch version."""
        version = self.next_version(name)
        df.write.mode("errorifexists").parquet(f"{self.path(name)}/data/version={version}")
        self._commit(name, version)
        return version

    def read_all(self, name: str, schema=None) -> DataFrame | None:
        """All committed batches of an append table, or ``None`` before the first."""
        commits = self._committed(name)
        if commits is None:
            return None
        data = self.spark.read.parquet(f"{self.path(name)}/data")
        kept = data.join(commits.distinct(), "version", "left_semi").drop("version")
        return kept if schema is None else kept.select(*[f.name for f in schema.fields])

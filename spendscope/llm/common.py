"""Helpers shared by the text operators."""

from __future__ import annotations

import os
import string
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.session import work_dir


BATCH_ROWS = 1000  # rows that a Python worker gets at a time


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no more than its running tasks.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, a query's shuffle files go when the query ends: once its table is written, nobody needs them."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of ``folder``, with the session made ready for the text operators.

    Python workers then also look for this package where the driver found it,
    and get texts in batches of fewer rows, since a text may be long.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    root = str(Path(__file__).parents[2])
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, known]))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def crc_remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def known_labels(labels: DataFrame, label: str, held_out: Column) -> DataFrame:
    """``doc_id`` and 0/1 ``label`` of the documents that are not held out; repeated rows once, other labels not at all."""
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    return rows.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out).distinct()


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer file in ``folder``, by default the one named by ``TOKENIZER_DIR``.

    The driver reads the file once and ships its few megabytes with the tasks,
    so executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


LONGEST_CACHED = 64  # words beyond this length hardly repeat


class WordCache(dict):
    """Results of ``make(word)`` for at most ``limit`` words.

    When half of them are new, the older half goes, but for words used since.
    Frequent words so stay, while the many that come once take little memory.
    """

    def __init__(self, make: Callable, limit: int = 600_000):
        super().__init__()
        self.make = make
        self.half = limit // 2
        self.older: dict = {}

    def __missing__(self, word):
        value = self.older[word] if word in self.older else self.make(word)
        if len(word) > LONGEST_CACHED:
            return value
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value


def filtered(docs: DataFrame, keep: Callable[[], Callable[[str | None], bool]]) -> DataFrame:
    """The rows of ``docs`` whose text passes the test that ``keep()`` makes in each task, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = keep()
        for batch in batches:
            yield batch.filter(pa.array([passes(t.as_py()) for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

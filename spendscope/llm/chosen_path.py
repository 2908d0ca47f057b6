"""Near duplicates by a chosen-path join on word shingles.

A document is the set of its runs of five words.  Documents with the same set
are one class member; the join runs over the distinct sets.  Each run of the
join sends every set down one path: at each step a shingle of the set, sampled by
min-hash so that similar sets mostly choose the same one, picks the bucket to go
to.  Each bucket has a min-hash of its own, so runs miss a pair independently.
A bucket with few sets is compared by brute force; a crowded one is split
by the next step.  One run misses some similar pairs, so runs are repeated until
the wanted share of pairs at the threshold is found.

A pair may meet in several buckets.  Every set knows its buckets of all runs,
so each bucket counts only the pairs for which it is the first in common, and
pairs never have to be written out.  Buckets with the same members are one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import WordCache, materialize
from spendscope.llm.components import connected_components

WORDS = 5
SIMILARITY = (4, 5)  # shared shingles per shingle of either set
RECALL = 0.999
DEPTH = 4  # steps of the longest path
SMALL = 64  # sets of a bucket that isn't split further
BLOCK = 1000  # sets compared in one task; larger buckets are dealt over pairs of blocks
#: A pair at the threshold takes DEPTH common steps with this chance; shallower buckets find more.
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - (SIMILARITY[0] / SIMILARITY[1]) ** DEPTH))
BAND = 128  # rows of a block's pairs weighed at once
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


@cache
def _hashes() -> WordCache:
    from xxhash import xxh64_digest

    return WordCache(xxh64_digest, 100_000)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words, ASCII case ignored.

    A text of fewer words is one shingle; a null text or one without words has none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.frombuffer(b"".join(map(_hashes().__getitem__, words)), "<u8")
    size = min(WORDS, len(words))
    if not size:
        return hashes
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = _mixed(runs + hashes[i : len(words) - size + 1 + i])
    return np.unique(runs)


def paths(sets: np.ndarray) -> np.ndarray:
    """Bucket after each step (columns) of each run (rows) for one set of shingles."""
    at = _mixed(np.arange(1, RUNS + 1, dtype=np.uint64) * MIX)
    steps = []
    for _ in range(DEPTH):
        least = np.array([(sets * m).min() for m in at | np.uint64(1)])
        at = _mixed(at + _mixed(least))
        steps.append(at)
    return np.array(steps, np.uint64).T


def _mark(found: np.ndarray) -> bytes | None:
    """128 bits that tell a set of shingles from others; None for an empty set."""
    return np.array([_mixed(found).sum(), _mixed(found + MIX).sum()]).tobytes() if len(found) else None


def _sets(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, mark, paths`` of every row; a document without words has neither mark nor paths.

    Only rows without an id have a ``text_key``, by which their text is found again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t.as_py()) for t in batch.column("text")]
            marks = pa.array([_mark(f) for f in found], pa.binary())
            ways = pa.array([paths(f).view(np.int64).ravel() if len(f) else None for f in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), marks, ways], names=["doc_id", "text_key", "mark", "paths"])

    text_key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text_key")
    return docs.select(F.col("doc_id").cast("long"), text_key, "text").mapInArrow(run, "doc_id long, text_key long, mark binary, paths array<long>")


def _buckets(sets: DataFrame) -> DataFrame:
    """``mark, run, bucket, size``: where each set ends up together with others."""
    step = F.slice("paths", F.col("run") * DEPTH + 1, DEPTH)
    live = sets.select("mark", "paths", F.explode(F.sequence(F.lit(0), F.lit(RUNS - 1))).alias("run")).select("mark", "run", step.alias("path"))
    members = [F.bit_xor(F.xxhash64("mark")).alias("x"), F.bit_xor(F.xxhash64("mark", F.lit(1))).alias("y")]
    ended = []
    for depth in range(DEPTH):
        live = live.withColumn("bucket", F.col("path")[depth])
        sizes = live.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), *members).filter("size > 1")
        met = materialize(live.join(sizes, "bucket"), "buckets")
        done = F.lit(depth == DEPTH - 1) | (F.col("size") <= SMALL)
        ended.append(met.filter(done).select("mark", "run", F.xxhash64("size", "x", "y").alias("bucket"), "size"))
        live = met.filter(~done).select("mark", "run", "path")
    return reduce(DataFrame.union, ended)


def compare(marks: list[bytes], sets: list[np.ndarray], buckets: np.ndarray, bucket: int, side: np.ndarray) -> pd.DataFrame:
    """Links between the sets of one bucket for which it is their first in common.

    ``buckets`` has a row for each set and a column for each run.  With two
    values in ``side`` only pairs across them count.  Returns, for each set
    with links, their number and the smallest mark that links within the bucket
    lead to.  ``marks`` must be sorted.
    """
    n = len(marks)
    # Pairs of a block fill square matrices: one-byte ones, and wider numbers for a band of rows at a time.
    bands = [slice(start, start + BAND) for start in range(0, n, BAND)]
    linked, same = np.zeros((n, n), bool), np.empty((n, n), bool)
    for column in buckets.T:
        np.equal(column[:, None], column[None, :], out=same)
        same &= ((column != 0) & (column < bucket))[:, None]
        linked |= same  # so far: they met in an earlier bucket
    np.logical_not(linked, out=linked)
    if side.min() != side.max():
        linked &= np.not_equal(side[:, None], side[None, :], out=same)
    np.fill_diagonal(linked, False)
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(n), sizes)
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
    row, column = row[column >= 0], column[column >= 0]
    shared = np.zeros((n, n), np.float32)
    width = max(1, (1 << 22) // n)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, (start, start + width))
        table = np.zeros((n, min(width, column[b - 1] - start + 1)), np.float32)
        table[row[a:b], column[a:b] - start] = 1
        shared += table @ table.T
    for band in bands:
        either = sizes[band, None] + sizes[None, :] - shared[band]
        linked[band] &= SIMILARITY[1] * shared[band] >= SIMILARITY[0] * either
    root, before = np.arange(n), None
    while before is None or (root != before).any():
        before = root
        least = [np.where(linked[band], before[None, :], n).min(axis=1) for band in bands]
        root = np.minimum(before, np.concatenate(least))
    links = linked.sum(axis=1)
    return pd.DataFrame({"mark": marks, "root": [marks[r] for r in root], "links": links})[links > 0]


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, class_id, n_links, n_copies``.

    ``class_id`` is the smallest id of the documents that links of at least 0.8
    lead to, exact copies included.  ``n_links`` counts the other distinct
    shingle sets that the document's own is linked to, ``n_copies`` the
    documents with its own set.  A document without words (null, empty or white
    space) is a class of its own.  Rows that repeat an id are each compared;
    rows without an id are too, but name no class.
    """
    sets = materialize(_sets(docs), "shingle-sets")
    known = sets.filter("mark IS NOT NULL")
    key = F.coalesce(F.min("doc_id"), F.min("text_key")).alias("key")
    distinct = known.groupBy("mark").agg(F.min("doc_id").alias("doc_id"), key, F.count(F.lit(1)).alias("n_copies"), F.any_value("paths").alias("paths"))
    distinct = materialize(distinct, "distinct-sets")
    links = materialize(_links(docs, distinct), "links")
    roots = connected_components(links.select(F.col("mark").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "mark")
    counts = links.groupBy("mark").agg(F.sum("links").alias("n_links")).join(roots, "mark", "left")
    linked = counts.select("mark", "n_links", F.coalesce("root", "mark").alias("root")).join(distinct.select("mark", "doc_id"), "mark")
    least = linked.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    linked = linked.join(least, "root").select("mark", "n_links", "class_id")
    classes = distinct.select("mark", F.col("doc_id").alias("own"), "n_copies").join(linked, "mark", "left")
    classes = classes.select("mark", F.coalesce("class_id", "own").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    alone = sets.filter("mark IS NULL").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(1).cast("long").alias("n_copies"))
    return known.select("doc_id", "mark").join(classes, "mark").drop("mark").union(alone)


def _links(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """``mark, root, links``: partial counts of each set's links, and where they lead."""
    by_run = [F.coalesce(F.max(F.when(F.col("run") == r, F.col("bucket"))), F.lit(0)) for r in range(RUNS)]
    places = F.collect_set(F.struct("bucket", "size"))
    met = _buckets(distinct).groupBy("mark").agg(F.array(*by_run).alias("buckets"), places.alias("places"))
    met = met.join(distinct.select("mark", "key"), "mark").withColumnRenamed("mark", "wanted")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t.as_py()) for t in batch.column("text")]
            # Rows that share a key may have other texts; they are not this set.
            keep = pa.array([_mark(f) == w.as_py() for f, w in zip(found, batch.column("wanted"), strict=True)], pa.bool_())
            columns = [batch.column("wanted"), pa.array([f.tobytes() for f in found], pa.binary()), batch.column("buckets"), batch.column("places")]
            yield pa.RecordBatch.from_arrays(columns, names=["mark", "shingles", "buckets", "places"]).filter(keep)

    named = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("key"), "text")
    unnamed = docs.filter("doc_id IS NULL").select("text").distinct().select(F.xxhash64("text").alias("key"), "text")
    texts = named.union(unnamed).join(met, "key").select("text", "wanted", "buckets", "places")
    members = texts.mapInArrow(with_sets, "mark binary, shingles binary, buckets array<long>, places array<struct<bucket:bigint,size:bigint>>")
    # A bucket of several blocks is dealt over all pairs of them.
    members = members.select("mark", "shingles", "buckets", F.explode("places").alias("place")).select("mark", "shingles", "buckets", "place.*")
    blocks = F.ceil(F.col("size") / BLOCK)
    members = members.withColumn("side", F.pmod(F.xxhash64("mark"), blocks))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    members = members.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")})

    def linked(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("mark").sort_values("mark")
        sets = [np.frombuffer(s, "<u8") for s in rows["shingles"]]
        return compare(rows["mark"].tolist(), sets, np.array(rows["buckets"].tolist()), key[0], rows["side"].to_numpy())

    return members.groupBy("bucket", "low", "high").applyInPandas(linked, "mark binary, root binary, links long")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each class of near duplicates, with all columns of ``docs``.

    Rows that repeat an id and a text are copies, of which one stays.  Rows
    without an id belong to no class and all stay.
    """
    kept = near_duplicates(docs).filter("doc_id = class_id").select("doc_id").distinct()
    unique = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return unique.select(docs.columns).union(docs.filter("doc_id IS NULL"))

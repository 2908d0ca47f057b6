"""Benchmark decontamination with a broadcast set of normalised word windows.

Benchmark items are cut into windows of 13 words (an item of fewer words is one
window).  The windows are shipped to the tasks in blocks of bounded size, and
each document is scanned for them.  Any stretch of 13 words holds a run of
eight words that starts at a multiple of six, so the scan looks up one run in
six positions and compares whole windows only around the runs it finds.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 13
RUN, STEP = 8, 6  # RUN + STEP - 1 == WINDOW: every window holds a whole run
SHARE = 20  # contaminated: one word in 20 or more lies in a window
ITEMS_PER_BLOCK = 20_000
BYTES_PER_BLOCK = 16 << 20

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Lower case for A-Z, a space for every byte that is in no word.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of digits, letters and non-ASCII characters."""
    return (text or "").encode().translate(NORMAL).split()


class Windows:
    """Lookup tables for the windows of some benchmark items."""

    def __init__(self, items: Iterable[tuple[object, str | None]]):
        self.items: dict[bytes, set[str]] = defaultdict(set)  # window -> ids of its items
        self.runs: set[bytes] = set()
        self.short: dict[bytes, set[int]] = defaultdict(set)  # first word -> lengths of short windows
        for item, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
                window = words[i : i + WINDOW]
                self.items[b" ".join(window)].add(str(item))
                if len(window) < WINDOW:
                    self.short[window[0]].add(len(window))
                else:
                    self.runs.update(b" ".join(window[k : k + RUN]) for k in range(STEP))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """Start, end and item ids of every window that occurs in ``words``."""
        last = len(words) - WINDOW
        tried = -1
        for i in range(0, len(words) - RUN + 1, STEP):
            if b" ".join(words[i : i + RUN]) in self.runs:
                for start in range(max(tried + 1, i + RUN - WINDOW, 0), min(i, last) + 1):
                    tried = start
                    if found := self.items.get(b" ".join(words[start : start + WINDOW])):
                        yield start, start + WINDOW, found
        if self.short and not self.short.keys().isdisjoint(words):
            for start, word in enumerate(words):
                for size in self.short.get(word, ()):
                    if start + size <= len(words) and (found := self.items.get(b" ".join(words[start : start + size]))):
                        yield start, start + size, found


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(benchmark: DataFrame, item: str) -> Iterator[Windows]:
    """The benchmark's windows in blocks of bounded size, one on the driver at a time."""
    block, size = [], 0
    for row in benchmark.select(item, "text").distinct().toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if len(block) >= ITEMS_PER_BLOCK or size >= BYTES_PER_BLOCK:
            yield Windows(block)
            block, size = [], 0
    yield Windows(block)


SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])


def find_windows(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """``docs`` with what benchmark windows were found in each whole text.

    Added columns: ``n_words``, ``spans`` (merged word ranges inside windows),
    ``n_hit`` (words in them), ``items`` (ids whose windows occur, sorted as
    strings) and ``contaminated`` (at least one word in 20 is hit).  Null and
    empty texts have no words and no hits; an empty benchmark finds nothing.
    Columns of ``docs`` with those names are replaced; repeated rows stay.
    """
    added = [
        T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(SPAN)), T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())), T.StructField("contaminated", T.BooleanType()),
    ]
    names = [f.name for f in added]
    kept = [c for c in docs.columns if c not in names]
    schema = T.StructType([docs.schema[c] for c in kept] + added)
    context = docs.sparkSession.sparkContext
    result, first = docs.select(*kept), True
    for windows in _blocks(benchmark, item):
        shipped = context.broadcast((dict(windows.items), windows.runs, dict(windows.short)))

        def run(batches: Iterator[pa.RecordBatch], shipped=shipped, first=first) -> Iterator[pa.RecordBatch]:
            table = Windows(())
            table.items, table.runs, table.short = shipped.value
            for batch in batches:
                rows = []
                earlier = [None] * batch.num_rows if first else zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist(), strict=True)
                for value, before in zip(batch.column(text), earlier, strict=True):
                    words = words_of(value.as_py())
                    spans = [(s["start"], s["end"]) for s in before[0]] if before else []
                    items = set(before[1]) if before else set()
                    for start, end, ids in table.find(words):
                        spans.append((start, end))
                        items |= ids
                    spans = merged(spans)
                    hit = sum(end - start for start, end in spans)
                    rows.append((len(words), [{"start": s, "end": e} for s, e in spans], hit, sorted(items), hit > 0 and SHARE * hit >= len(words)))
                columns = [batch.column(c) for c in kept]
                kinds = [pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.int64(), pa.list_(pa.string()), pa.bool_()]
                columns += [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=kept + names)

        result, first = result.mapInArrow(run, schema), False
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their own columns."""
    found = find_windows(docs.select(F.struct(*docs.columns).alias("row"), F.col("text")), benchmark)
    return found.filter(~F.col("contaminated")).select("row.*")


def cut_spans(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """``text`` without the words in ``spans``, the characters between them included."""
    if not text or not spans:
        return text
    data = text.encode()
    words = [m.span() for m in WORD.finditer(data.translate(NORMAL))]
    for start, end in sorted(spans, reverse=True):
        data = data[: words[start][0]] + data[words[end - 1][1] :]
    return data.decode()


def remove_spans(found: DataFrame, text: str = "text") -> DataFrame:
    """``find_windows``' result with the found word ranges cut out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[(s["start"], s["end"]) for s in x or ()] for x in batch.column("spans").to_pylist()]
            cut = [cut_spans(t.as_py(), s) for t, s in zip(batch.column(text), spans, strict=True)]
            yield batch.set_column(batch.schema.names.index(text), text, pa.array(cut, pa.string()))

    return found.mapInArrow(run, found.schema)


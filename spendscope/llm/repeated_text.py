"""Removal of passages that an earlier document already holds, byte for byte.

A byte goes when it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  Such strings are found on Burrows-Wheeler
transforms: breadth-first backward extension splits all intervals of suffixes
by one more byte at a time, so common prefixes come out by increasing length,
and it stops at ``length``.  What is then still together shares that many bytes.

One transform of a whole corpus would not fit anywhere, so it is cut into many
that can't miss a match:

* Each string belongs to the smallest hash of its substrings of ``ANCHOR``
  bytes.  Equal strings have equal anchors, and neighbours mostly share one, so
  runs of some twenty strings travel as one piece of text.
* First only the anchors are compared.  Text whose anchors occur in a single
  document, which is most of it, goes no further.
* Pieces are dealt by anchor, and each deal gets a transform of its own.
  Strings of very common anchors travel one by one, dealt by their own hash.

Documents that meet in one batch settle what they share there, and only the
first of them asks the others.  A passage in a third of all documents so sends
one piece a batch, not one a document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import freed_shuffles, materialize

LENGTH = 50
ANCHOR = 16  # bytes
SLICE = 2**21  # bytes whose hashes are in memory at once
SETTLED_BYTES = 12 * 2**20  # text of documents that settle among themselves
LONGEST_RUN = 4096  # strings in one piece of text
ASKED_BYTES = 32 * 2**20  # text whose anchors are compared in one group
ASKED_GROUPS = 32  # at least, so that small input is spread as well
DEALT_BYTES = 16 * 2**20  # text whose shared pieces are compared in one group
SHARES = 64  # transforms of a group; small ones fit into a processor's cache
COMMON = 100_000  # documents that make an anchor common

_FACTOR = 0x9E3779B97F4A7C15
_SEPARATOR = 255  # no byte of UTF-8
_NO_ID = -(2**63)

_PIECES = "bucket long, ids array<long>, marks array<int>, starts array<long>, sizes array<long>, shares array<byte>, texts binary"
_SPANS = "id long, mark int, start long, stop long"


def _rolling_hash(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every substring of ``size`` bytes, ``size`` a power of two."""
    value = data.astype(np.uint64) + np.uint64(1)
    step = 1
    while step < size:
        value = value[:-step] * np.uint64(pow(_FACTOR, step, 2**64)) + value[step:]
        step *= 2
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(29))


def _anchors(data: np.ndarray, length: int) -> np.ndarray:
    """The smallest hash among the substrings of each string of ``length`` bytes."""
    least, span, wanted = _rolling_hash(data, ANCHOR), 1, length - ANCHOR + 1
    while 2 * span <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[: len(least) - (wanted - span)], least[wanted - span :])


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: first and last start, document and anchor.  Documents lie one after another."""
    found = []
    for begin in range(0, len(data) - length + 1, SLICE):
        anchors = _anchors(data[begin : begin + SLICE + length - 1], length)
        cuts = np.r_[True, anchors[1:] != anchors[:-1]]
        cuts[::LONGEST_RUN] = True
        inside = offsets[(offsets > begin) & (offsets < begin + len(anchors))]
        cuts[inside - begin] = True
        first = np.flatnonzero(cuts)
        last = np.r_[first[1:], len(anchors)] - 1
        doc = np.searchsorted(offsets, first + begin, "right") - 1
        last = np.minimum(last + begin, offsets[doc + 1] - length)
        keep = last >= first + begin
        found.append((first[keep] + begin, last[keep], doc[keep], anchors[first[keep]].view(np.int64)))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a batch one after another, and where each begins and ends."""
    column = batch.column("text").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Larger batches, so that more documents settle among themselves what they share."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.column("text").nbytes
        if size >= SETTLED_BYTES:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _groups(values: np.ndarray) -> np.ndarray:
    """Where each group of equal neighbours begins, and the length."""
    return np.r_[np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)]), len(values)]


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))


# Which anchors do documents share? ---------------------------------------------


def _ask(length: int, n_buckets: int) -> Callable:
    """Anchors of each batch, dealt into buckets.  ``uses`` counts the batch's documents; one use waits for an answer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            ids = batch.column("id").to_numpy()
            _, _, doc, anchor = _runs(*_texts(batch), length)
            if not len(doc):
                continue
            order = np.lexsort((doc, anchor))
            doc, anchor = doc[order], anchor[order]
            new = np.r_[True, (doc[1:] != doc[:-1]) | (anchor[1:] != anchor[:-1])]
            doc, anchor = doc[new], anchor[new]
            starts = _groups(anchor)
            uses = np.diff(starts)
            settled = np.repeat(uses > 1, uses)
            asked, asker = anchor[starts[:-1]], ids[doc[starts[:-1]]]
            bucket = (asked.view(np.uint64) % np.uint64(n_buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            begin = _groups(bucket[order])
            columns = [bucket[order][begin[:-1]], _lists(asked[order], begin), _lists(asker[order], begin), _lists(uses[order].astype(np.int32), begin)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "anchors", "ids", "uses"])
            if settled.any():
                # What the batch has settled passes through the same shuffle, in buckets below zero.
                one = np.array([0, settled.sum()])
                columns = [[-1 - int(bucket[0])], _lists(anchor[settled], one), _lists(ids[doc[settled]], one), _lists(np.ones(one[1], np.int32), one)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "anchors", "ids", "uses"])

    return run


def _answer(common: int) -> Callable:
    """For each document of a bucket the anchors that others hold too; the common ones once more, without an id."""

    def run(table: pa.Table) -> pa.Table:
        anchor, ids, uses = (table[c].combine_chunks().flatten().to_numpy() for c in ("anchors", "ids", "uses"))
        frequent = anchor[:0]
        if table["bucket"][0].as_py() >= 0:
            order = np.argsort(anchor, kind="stable")
            anchor, ids, uses = anchor[order], ids[order], uses[order]
            starts = _groups(anchor)
            total = np.add.reduceat(uses, starts[:-1], dtype=np.int64)
            frequent = anchor[starts[:-1]][total > common]
            told = np.repeat(total > 1, np.diff(starts)) & (uses == 1)
            anchor, ids = anchor[told], ids[told]
        order = np.argsort(ids, kind="stable")
        starts = _groups(ids[order])
        answers = pa.table([pa.array(ids[order][starts[:-1]]), _lists(anchor[order], starts)], ["id", "anchors"])
        if len(frequent):
            answers = pa.concat_tables([answers, pa.table([pa.array([None], pa.int64()), _lists(frequent, np.array([0, len(frequent)]))], ["id", "anchors"])])
        return answers

    return run


# Which strings do they share? --------------------------------------------------


def _cut_pieces(length: int, n_buckets: int, common: np.ndarray) -> Callable:
    """Pieces of text with shared anchors, dealt into buckets, and spans settled within a batch, in buckets below zero."""
    powers = np.array([pow(_FACTOR, i, 2**64) for i in range(length)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            data, offsets = _texts(batch)
            ids, marks = batch.column("id").to_numpy(), batch.column("mark").to_numpy()
            first, last, doc, anchor = _runs(data, offsets, length)
            told = batch.column("anchors")
            # An anchor mixed with its document; a rare clash only sends a piece in vain.
            owner = np.repeat(np.arange(len(ids)), np.diff(told.offsets.to_numpy()))
            mixed = told.flatten().to_numpy().view(np.uint64) ^ (owner.astype(np.uint64) * np.uint64(_FACTOR))
            kept = np.isin(anchor.view(np.uint64) ^ (doc.astype(np.uint64) * np.uint64(_FACTOR)), mixed)
            first, last, doc, key = first[kept], last[kept], doc[kept], anchor[kept].view(np.uint64)
            alone = np.isin(key, common)
            if alone.any():
                size = np.where(alone, last - first + 1, 1)
                place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                alone, key, doc = (np.repeat(a, size) for a in (alone, key, doc))
                first, last = np.repeat(first, size) + place, np.where(alone, np.repeat(first, size) + place, np.repeat(last, size))
                strings = np.lib.stride_tricks.sliding_window_view(data, length)
                for i in range(0, len(key), SLICE // length):
                    part = np.flatnonzero(alone[i : i + SLICE // length]) + i
                    key[part] = (strings[first[part]] * powers).sum(1) >> np.uint64(8)
            if not len(first):
                continue
            stop = last + length
            pieces = [data[a:b].tobytes() for a, b in zip(first, stop)]
            same = pa.array(pieces, pa.binary()).dictionary_encode().indices.to_numpy()
            order = np.lexsort((ids[doc], same))
            starts = _groups(same[order])
            earliest = np.repeat(ids[doc[order[starts[:-1]]]], np.diff(starts))
            later = ids[doc[order]] > earliest
            repeats, asks = order[later], order[~later]
            bucket = (key % np.uint64(n_buckets)).astype(np.int64)
            share = (key // np.uint64(n_buckets) % np.uint64(SHARES)).astype(np.int8)
            begin = offsets[doc]

            def rows(chosen: np.ndarray, deal: np.ndarray, stops: np.ndarray, with_text: bool) -> pa.RecordBatch:
                """One row for each bucket, with the texts of its pieces compressed together."""
                order = np.argsort(deal, kind="stable")
                chosen, deal, stops = chosen[order], deal[order], stops[order]
                heads = _groups(deal)
                texts = [pa.compress(b"".join(pieces[i] for i in chosen[a:b]), "zstd", asbytes=True) if with_text else None for a, b in zip(heads, heads[1:])]
                lists = [ids[doc[chosen]], marks[doc[chosen]], first[chosen] - begin[chosen], stops - first[chosen], share[chosen]]
                columns = [pa.array(deal[heads[:-1]]), *(_lists(v, heads) for v in lists), pa.array(texts, pa.binary())]
                return pa.RecordBatch.from_arrays(columns, ["bucket", "ids", "marks", "starts", "sizes", "shares", "texts"])

            yield rows(asks, bucket[asks], stop[asks], True)
            if len(repeats):
                # Neighbouring spans of a document become one.
                repeats = np.sort(repeats)
                joined = np.r_[False, (doc[repeats][1:] == doc[repeats][:-1]) & (first[repeats][1:] <= stop[repeats][:-1])]
                heads = np.flatnonzero(~joined)
                yield rows(repeats[heads], -1 - bucket[repeats[heads]], np.maximum.reduceat(stop[repeats], heads), False)

    return run


def _suffix_order(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``text`` in the order of at least ``length`` bytes from there, and where in it the first 8 bytes change."""
    n = len(text)
    ring = np.resize(text, n + 8).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | ring[i : n + i]
    order = np.arange(n, dtype=np.int32)
    # Numpy sorts 16 bits at a time in linear time, so each key is sorted in such digits, the lowest first.
    for shift in (0, 16, 32, 48):
        digit = (key >> np.uint64(shift)).astype(np.uint16)
        order = order[np.argsort(digit[order], kind="stable")]
    ranked = key[order]
    starts = np.r_[True, ranked[1:] != ranked[:-1]]
    new, covered = starts, 8
    while covered < length:
        ranked = np.cumsum(new, dtype=np.int32)
        rank = np.empty(n, np.int32)
        rank[order] = ranked
        # Moved back by the bytes covered so far, the order is already right for the bytes after them.
        order = order - np.int32(covered % n)
        order[order < 0] += n
        for shift in range(0, int(ranked[-1]).bit_length(), 16):
            digit = (rank >> shift).astype(np.uint16)
            order = order[np.argsort(digit[order], kind="stable")]
        after = order + np.int32(covered % n)
        after[after >= n] -= n
        second = rank[after]
        new = np.r_[True, (ranked[1:] != ranked[:-1]) | (second[1:] != second[:-1])]
        covered *= 2
    return order, starts


def common_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``text`` in suffix order, and where in it a new prefix of ``length`` bytes begins.

    ``text`` counts as a ring.  ``length`` is at least 8.
    """
    order, starts = _suffix_order(text, length)
    before = text[order - 1]  # the transform
    # Where the suffix at each place of the order continues after its first byte.
    follow = np.argsort(before, kind="stable").astype(np.int32)
    joined = np.flatnonzero(~starts)
    here, above = follow[joined], follow[joined - 1]
    for _ in range(length - 8):
        interval = np.cumsum(starts, dtype=np.int32)
        parted = interval[here] != interval[above]
        if not parted.any():
            break
        starts[joined[parted]] = True
        joined, here, above = joined[~parted], here[~parted], above[~parted]
    return order, starts


def _earliest(pieces: list[bytes], ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id of any piece that holds it, for every string of every piece; and where each piece's strings begin."""
    text = np.frombuffer(bytes([_SEPARATOR]).join([*pieces, b""]), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    strings = sizes - length + 1
    begin = np.cumsum(strings) - strings
    places = np.arange(strings.sum()) + np.repeat(np.cumsum(sizes + 1) - sizes - 1 - begin, strings)
    order, new = common_prefixes(text, length)
    owner = np.full(len(text), np.iinfo(np.int64).max)
    owner[places] = np.repeat(ids, strings)
    heads = np.flatnonzero(new)
    least = np.empty_like(owner)
    least[order] = np.repeat(np.minimum.reduceat(owner[order], heads), np.diff(np.r_[heads, len(text)]))
    return least[places], begin


def _match_pieces(length: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        """Spans of a bucket's pieces that start in an earlier document, too."""
        names = ("ids", "marks", "starts", "sizes", "shares")
        ids, marks, starts, sizes, shares = (table[c].combine_chunks().flatten().to_numpy() for c in names)
        if table["bucket"][0].as_py() < 0:
            return pa.table([pa.array(s) for s in (ids, marks, starts, starts + sizes)], ["id", "mark", "start", "stop"])
        rows = np.r_[0, np.cumsum(table["sizes"].combine_chunks().value_lengths().to_numpy())]
        ends = np.r_[0, np.cumsum(sizes)]
        texts = zip(table["texts"].to_pylist(), np.diff(ends[rows]))
        data = b"".join(pa.decompress(text, int(size), "zstd", asbytes=True) for text, size in texts)
        buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
        found = []
        for share in range(SHARES):
            mine = np.flatnonzero(shares == share)
            if not len(mine):
                continue
            coded = pieces.take(pa.array(mine)).dictionary_encode()
            which = coded.indices.to_numpy()
            first = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
            np.minimum.at(first, which, ids[mine])
            least, begin = _earliest(coded.dictionary.to_pylist(), first, length)
            # Each piece's strings against its own document, then neighbours together.
            strings = sizes[mine] - length + 1
            row = np.repeat(np.arange(len(mine)), strings)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
            hit = least[begin[which][row] + inside] < ids[mine][row]
            row, inside = row[hit], inside[hit]
            heads = np.r_[True, (np.diff(row) != 0) | (np.diff(inside) != 1)][: len(row)]
            tails = np.r_[heads[1:], True][: len(row)]
            owner = mine[row[heads]]
            found.append((ids[owner], marks[owner], starts[owner] + inside[heads], starts[owner] + inside[tails] + length))
        return pa.table([pa.array(np.concatenate(s)) for s in zip(*found)], ["id", "mark", "start", "stop"])

    return run


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its spans, and how much they took."""
    for batch in batches:
        kept, removed, merged = [], [], []
        for text, mark, spans in zip(*(batch.column(c).to_pylist() for c in ("text", "mark", "spans"))):
            data, parts, at, n_spans, gone = text.encode(), [], 0, 0, 0
            stop = -1
            for start, end in sorted((s["start"], s["stop"]) for s in spans or [] if s["mark"] == mark):
                if start > stop:
                    parts.append(data[at:start])
                    n_spans += 1
                gone += max(0, end - max(start, stop))
                stop = at = max(stop, end)
            kept.append(b"".join([*parts, data[at:]]))
            removed.append(gone)
            merged.append(n_spans)
        columns = [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(merged, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document's ``kept`` bytes, ``n_removed`` bytes and ``n_spans`` runs of removed bytes.

    ``docs`` has ``doc_id`` and ``text``; other columns play no part.  A null
    text counts as an empty one.  Strings are judged on the texts as given, not
    on what is left of them.  Rows without an id come before all others.  Rows
    with equal ids are judged each, and never against each other.  ``length``
    is at least 31, so that every string holds enough substrings for an anchor.
    """
    if not 2 * ANCHOR - 1 <= length <= 64:
        raise ValueError(f"length must be from {2 * ANCHOR - 1} to 64")
    text = F.coalesce("text", F.lit(""))
    # Both joins below read the same columns, so Spark shuffles the texts once for the two.
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.hash(text).alias("mark"), text.alias("text"))
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    asked = rows.select("id", "text").mapInArrow(_ask(length, max(ASKED_GROUPS, n_bytes // ASKED_BYTES)), "bucket long, anchors array<long>, ids array<long>, uses array<int>")
    # A higher count for more text keeps the common anchors below a million, whatever the input.
    answers = asked.groupBy("bucket").applyInArrow(_answer(max(COMMON, n_bytes // 2**24)), "id long, anchors array<long>")
    with freed_shuffles(docs.sparkSession):
        shared = materialize(answers, "shared-anchors")
    frequent = [a for r in shared.filter("id is null").collect() for a in r["anchors"]]
    common = np.array(frequent, np.int64).view(np.uint64)

    by_doc = shared.filter("id is not null").groupBy("id").agg(F.flatten(F.collect_list("anchors")).alias("anchors"))
    pieces = rows.join(by_doc, "id").select("id", "mark", "text", "anchors").mapInArrow(_cut_pieces(length, n_bytes // DEALT_BYTES + 1, common), _PIECES)
    spans = pieces.groupBy("bucket").applyInArrow(_match_pieces(length), _SPANS)
    by_doc = spans.groupBy("id").agg(F.collect_list(F.struct("mark", "start", "stop")).alias("spans"))
    found = rows.join(by_doc, "id", "left").select(F.nullif("id", F.lit(_NO_ID)).alias("doc_id"), "mark", "text", "spans")
    return found.mapInArrow(_strip, "doc_id long, kept binary, n_removed long, n_spans long")

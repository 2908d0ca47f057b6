"""Token ids in compressed binary blocks: an adaptive context-mixing range coder.

A file row is a segment: some whole documents in id order, their token counts,
and their ids in blocks of equal length.  Every block starts from the same
initial model and carries a checksum of its ids, so that blocks can be read,
checked and repaired one by one.

The coder predicts each id from three contexts.  Order 0 counts the ids of the
block so far and renews its frequencies each time the block has grown fourfold.  Orders
1 and 2 remember which id last followed the last one and two ids.  The mixture
gives each remembered id as much probability as predictions of its order and
past success have earned in this block, and the rest to order 0; the range
coder then narrows its interval to the id's share.  All blocks of a segment
are coded in step, as NumPy vectors with one element for each block.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOTAL_BITS = 22
TOTAL = 1 << TOTAL_BITS  # resolution of the mixture's shares
LEAST = 8  # order-0 share of any id, so that the mixture leaves each at least one
DIGIT_BITS = 24
DIGIT = (1 << DIGIT_BITS) - 1
LANES = 384  # blocks coded in step
BLOCK_IDS = (1024, 16384)  # a segment's blocks have at least and at most so many ids
SEGMENT_IDS = LANES * BLOCK_IDS[1]
FIRST_RENEWAL = 128
RENEWAL_GROWTH = 4
STRETCH = 64
SLOTS = 1 << 12  # remembered contexts of each order
TRUST_BITS = 16
MOST_TRUST = (49152, 32768)  # of order 2, and of order 1 in what that leaves


class Mixture:
    """The adaptive model of ``lanes`` blocks over ids below ``vocabulary``."""

    def __init__(self, lanes: int, vocabulary: int):
        self.lane = np.arange(lanes)
        self.vocabulary = vocabulary
        # Ids are numbered by falling frequency in most vocabularies, which makes a fair first guess.
        self.prior = (1 / (np.arange(vocabulary) + 100.0)).astype(np.float32)
        self.prior *= 64 / self.prior.sum()
        # Shares summed up to each id, with the lane above them, so that one sorted search serves all lanes;
        # it finds a stretch of ids first.
        self.summed = np.empty((lanes, -(-(vocabulary + 1) // STRETCH) * STRETCH), np.uint32)
        self.lane_bits = (self.lane << (TOTAL_BITS + 1)).astype(np.int64)
        self.base = self.lane * self.summed.shape[1]
        self.lane_slots, self.lane_levels = self.lane * SLOTS, self.lane * 4
        # For each context the id that came last, times four, plus how often in a row it was right.
        self.remembered = [np.zeros(lanes * SLOTS, np.int64) for _ in MOST_TRUST]
        self.trust = [np.full(lanes * 4, 1 << (TRUST_BITS - 4), np.int64) for _ in MOST_TRUST]
        self.history: list[np.ndarray] = []
        self.last = np.zeros(lanes, np.int64)
        self.before_last = np.zeros(lanes, np.int64)
        self.next_renewal = FIRST_RENEWAL
        self._renew()

    def _renew(self) -> None:
        room = TOTAL - LEAST * self.vocabulary
        history = np.array(self.history, np.int64).reshape(-1, len(self.lane)).T
        for i, ids in enumerate(history):
            weights = np.bincount(ids, minlength=self.vocabulary).astype(np.float32) + self.prior
            shares = (weights * np.float32(room * 0.9999 / weights.sum())).astype(np.uint32) + np.uint32(LEAST)
            self.summed[i, 0] = 0
            np.cumsum(shares, out=self.summed[i, 1 : self.vocabulary + 1])
            self.summed[i, self.vocabulary :] = TOTAL
            self.summed[i] += np.uint32(i << (TOTAL_BITS + 1))
        self.stretches = np.ascontiguousarray(self.summed[:, ::STRETCH]).ravel()

    def mix(self) -> None:
        """Set the mixture for the next id of every lane."""
        contexts = (self.before_last * 40503 + self.last * 30011, self.last * 30011)
        self.slot = [self.lane_slots + ((c >> 3 ^ c) & (SLOTS - 1)) for c in contexts]
        held = [r[s] for r, s in zip(self.remembered, self.slot, strict=True)]
        self.guess = [h >> 2 for h in held]
        self.success = [h & 3 for h in held]
        self.level = [s + self.lane_levels for s in self.success]
        second = np.minimum(self.trust[0][self.level[0]], MOST_TRUST[0]) << (TOTAL_BITS - TRUST_BITS)
        first = (TOTAL - second) * np.minimum(self.trust[1][self.level[1]], MOST_TRUST[1]) >> TRUST_BITS
        first *= self.guess[0] != self.guess[1]
        self.extra = (second, first)
        self.rest = TOTAL - second - first

    def start(self, ids: np.ndarray) -> np.ndarray:
        """Where the share of each lane's id begins."""
        summed = self.summed.ravel()[self.base + ids] - self.lane_bits
        return (summed * self.rest >> TOTAL_BITS) + self.extra[0] * (self.guess[0] < ids) + self.extra[1] * (self.guess[1] < ids)

    def find(self, at: np.ndarray) -> np.ndarray:
        """The id whose share holds ``at``, in each lane."""
        plain = at.copy()
        found = []
        for guess, extra in zip(self.guess, self.extra, strict=True):
            begin, end = self.start(guess), self.start(guess + 1)
            plain -= extra * (at >= end)
            found.append((guess, (begin <= at) & (at < end)))
        wanted = (((plain + 1) << TOTAL_BITS) - 1) // self.rest
        wanted = (np.minimum(wanted, TOTAL - 1) + self.lane_bits).astype(np.uint32)
        place = (np.searchsorted(self.stretches, wanted, "right") - 1) * STRETCH
        summed, step = self.summed.ravel(), STRETCH // 2
        while step:
            place += step * (summed[place + step] <= wanted)
            step //= 2
        ids = place - self.base
        for guess, inside in found:
            ids = np.where(inside, guess, ids)
        return ids

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids that came."""
        for order in (0, 1):
            hit = self.guess[order] == ids
            level, trust = self.level[order], self.trust[order]
            before = trust[level]
            trust[level] = before + ((hit * ((1 << TRUST_BITS) - 1) - before) >> 5)
            self.remembered[order][self.slot[order]] = (ids << 2) + np.minimum(self.success[order] + 1, 3) * hit
        self.before_last, self.last = self.last, ids
        self.history.append(ids)
        if len(self.history) == self.next_renewal:
            self._renew()
            self.next_renewal *= RENEWAL_GROWTH


def compress(ids: np.ndarray, vocabulary: int) -> list[bytes]:
    """Each row of ``ids`` (int, below ``vocabulary``) as one block."""
    lanes, length = ids.shape
    model = Mixture(lanes, vocabulary)
    low, width = np.zeros(lanes, np.int64), np.full(lanes, 1 << 2 * DIGIT_BITS, np.int64) - 1
    digits, ready = np.empty((length + 2, lanes), np.int32), np.ones((length + 2, lanes), bool)
    columns = np.ascontiguousarray(ids.T).astype(np.int64)
    for i, now in enumerate(columns):
        model.mix()
        begin, end = model.start(now), model.start(now + 1)
        width >>= TOTAL_BITS
        low += begin * width
        width *= end - begin
        small = width <= DIGIT
        digits[i], ready[i] = low >> DIGIT_BITS, small
        low = np.where(small, (low & DIGIT) << DIGIT_BITS, low)
        width <<= small * DIGIT_BITS
        model.learn(now)
    digits[length], digits[length + 1] = low >> DIGIT_BITS, low & DIGIT
    flat = digits.T[ready.T]  # lane after lane
    while (carry := flat >> DIGIT_BITS).any():
        flat &= DIGIT
        flat[:-1] += carry[1:]
    packed = flat.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : DIGIT_BITS // 8].tobytes()
    ends = np.cumsum(ready.sum(axis=0)) * (DIGIT_BITS // 8)
    return [packed[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def decompress(blocks: list[bytes], length: int, vocabulary: int) -> np.ndarray:
    """The ids of ``blocks`` that each hold ``length`` of them, one row a block."""
    lanes, size = len(blocks), DIGIT_BITS // 8
    model = Mixture(lanes, vocabulary)
    raw = np.frombuffer(b"".join(blocks) + bytes(4 * size), np.uint8).reshape(-1, size).astype(np.int64)
    digits = raw[:, 0] | raw[:, 1] << 8 | raw[:, 2] << 16
    at = np.cumsum([0, *(len(b) // size for b in blocks[:-1])])
    value = digits[at] << DIGIT_BITS | digits[at + 1]
    at += 2
    width = np.full(lanes, 1 << 2 * DIGIT_BITS, np.int64) - 1
    out = np.empty((length, lanes), np.int32)
    for i in range(length):
        model.mix()
        width >>= TOTAL_BITS
        now = model.find(np.minimum(value // width, TOTAL - 1))
        begin, end = model.start(now), model.start(now + 1)
        value -= begin * width
        width *= end - begin
        small = width <= DIGIT
        value = np.where(small, value << DIGIT_BITS | digits[np.minimum(at, len(digits) - 1)], value)
        at += small
        width <<= small * DIGIT_BITS
        model.learn(now)
        out[i] = now
    return out.T


BLOCKS = "array<struct<crc32:bigint,data:binary>>"
SEGMENT = f"part int, segment int, n_ids long, docs array<struct<doc_id:bigint,n_ids:bigint>>, block_ids int, blocks {BLOCKS}"


def _segment(docs: list[tuple[int | None, bytes]], vocabulary: int) -> dict:
    ids = np.frombuffer(b"".join(d[1] for d in docs), "<u4")
    least, most = BLOCK_IDS
    length = min(most, max(least, -(-len(ids) // LANES)))
    lanes = -(-len(ids) // length)
    length = -(-len(ids) // lanes)
    rows = np.zeros(lanes * length, np.int64)  # zeros fill the last block
    rows[: len(ids)] = ids
    rows = rows.reshape(lanes, length)
    data = [block for i in range(0, lanes, LANES) for block in compress(rows[i : i + LANES], vocabulary)]
    blocks = [{"crc32": zlib.crc32(row.astype("<u4").tobytes()), "data": b} for row, b in zip(rows, data, strict=True)]
    return {"n_ids": len(ids), "docs": [{"doc_id": k, "n_ids": len(d) // 4} for k, d in docs], "block_ids": length, "blocks": blocks}


def segment_ids(segment: dict, vocabulary: int) -> np.ndarray:
    """All ids of a segment; raises ValueError naming the block whose checksum differs."""
    blocks = segment["blocks"]
    out = []
    for i in range(0, len(blocks), LANES):
        some = blocks[i : i + LANES]
        rows = decompress([b["data"] for b in some], segment["block_ids"], vocabulary)
        for k, (row, block) in enumerate(zip(rows, some, strict=True)):
            if zlib.crc32(row.astype("<u4").tobytes()) != block["crc32"]:
                raise ValueError(f"block {i + k} is damaged")
        out.append(np.ascontiguousarray(rows).ravel())
    return np.concatenate(out)[: segment["n_ids"]]


def write_ids(docs: DataFrame, tokenize: Callable[[list[str]], list[bytes]], vocabulary: int, path: str) -> None:
    """Write the ids of every whole text of ``docs`` to the files of a new folder ``path``, in ascending order of ``doc_id``.

    ``tokenize`` turns texts into little-endian unsigned 32-bit ids below
    ``vocabulary``.  A null text is empty; a null id comes first; rows that
    repeat an id all stay.  Spark writes the segments as Parquet rows, so files
    appear only when complete, and in any store that Spark can write to.
    """
    kinds = pa.schema([
        ("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()),
        ("docs", pa.list_(pa.struct([("doc_id", pa.int64()), ("n_ids", pa.int64())]))), ("block_ids", pa.int32()),
        ("blocks", pa.list_(pa.struct([("crc32", pa.int64()), ("data", pa.binary())]))),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number, waiting, size = TaskContext.get().partitionId(), 0, [], 0

        def flushed() -> pa.RecordBatch:
            row = {"part": part, "segment": number, **_segment(waiting, vocabulary)}
            return pa.RecordBatch.from_pylist([row], kinds)

        for batch in batches:
            packed = tokenize([t or "" for t in batch.column("text").to_pylist()])
            for key, ids in zip(batch.column("doc_id").to_pylist(), packed, strict=True):
                if waiting and size + len(ids) // 4 > SEGMENT_IDS:
                    yield flushed()
                    number, waiting, size = number + 1, [], 0
                waiting.append((key, ids))
                size += len(ids) // 4
        if waiting:
            yield flushed()

    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(run, SEGMENT).write.parquet(path)


def read_ids(segments: DataFrame, vocabulary: int) -> DataFrame:
    """Every document of the written files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` as packed 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                data = segment_ids(segment, vocabulary).astype("<u4").tobytes()
                ends = np.cumsum([0, *(d["n_ids"] for d in segment["docs"])])
                ids = pa.array([data[4 * a : 4 * b] for a, b in zip(ends, ends[1:], strict=False)], pa.binary())
                columns = [pa.array([segment["part"]] * len(ids), pa.int32()), pa.array([segment["segment"]] * len(ids), pa.int32())]
                columns += [pa.array([d["doc_id"] for d in segment["docs"]], pa.int64()), pa.array(ends[:-1], pa.int64()), ids]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "segment", "doc_id", "within", "ids"])

    # One short row for each segment of millions of ids.
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = segments.select("part", "segment", before.alias("before"))
    docs = segments.mapInArrow(run, "part int, segment int, doc_id long, within long, ids binary")
    return docs.join(starts, ["part", "segment"]).select("doc_id", (F.col("before") + F.col("within")).alias("start"), "ids")

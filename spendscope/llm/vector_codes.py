"""Vectors as short codes: each part of a vector by the nearest entry of a codebook.

Components become whole numbers, so that distances, means and ties are exact.
Lloyd's rounds fit one codebook for each part position.  In every task, blocks
of vectors are assigned by two trees, one over the block's parts and one over
the codebook's entries.  Pairs of their nodes are followed down together:

* A pair goes when its parts lie farther from its entries than from some other
  entry, by the boxes around both nodes.  Single entries also go when another
  is closer to every corner of the parts' box.
* A node of parts left with one entry is assigned as a whole, and adds its
  cached sum and count.
* Parts that reach a leaf with several entries left are compared in integers.

A round sends only sums and counts, one per part position and entry, and the
codebooks are as small whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import materialize

PARTS = 16
ENTRIES = 64  # of each codebook; at most 256, since a code has two hex digits a part
ROUNDS = 2
STEPS = 256  # whole steps to a unit
BLOCK_VECTORS = 16_384
LEAF_PARTS = 4
LARGEST = 2**28  # a component beyond it, in steps, could overflow a squared distance

_NOWHERE = np.iinfo(np.int64).max


def _to_steps(vectors: pa.Array, parts: int, steps: int) -> np.ndarray:
    """Whole components of vectors, as (part position, vector, component)."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * steps)
    width = len(flat) // len(vectors)
    if width % parts or not (np.diff(vectors.offsets.to_numpy()) == width).all():
        raise ValueError(f"every vector must have the same number of components, a multiple of {parts}")
    if abs(flat).max(initial=0) > LARGEST:
        raise ValueError(f"a component is larger than {LARGEST // steps}")
    return flat.astype(np.int64).reshape(len(vectors), parts, -1).transpose(1, 0, 2)


class _Tree:
    """A balanced tree over each part position's points: all boxes of a level in one array.

    Points are halved along the widest side of their box until ``leaf`` remain.
    ``members`` gives each leaf's points; places left over repeat the last
    point and have no weight.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        positions, n, width = points.shape
        self.depth = max(0, int(np.ceil(np.log2(n / leaf))))
        size = -(-n // 2**self.depth) * 2**self.depth
        order = np.broadcast_to(np.minimum(np.arange(size), n - 1), (positions, size))
        weight = np.broadcast_to(np.arange(size) < n, (positions, size))
        for level in range(self.depth):
            nodes = (positions, 2**level, -1)
            held = np.take_along_axis(points, order[..., None], 1).reshape(*nodes, width)
            side = np.argmax(held.max(2) - held.min(2), axis=-1)
            halves = np.argsort(np.take_along_axis(held, side[..., None, None], 3)[..., 0], axis=2)
            order, weight = (np.take_along_axis(a.reshape(nodes), halves, 2).reshape(positions, size) for a in (order, weight))
        held = np.take_along_axis(points, order[..., None], 1).reshape(positions, 2**self.depth, -1, width)
        real = weight.reshape(held.shape[:3])
        self.members = np.where(real, order.reshape(real.shape), -1)
        self.low, self.high = [held.min(2)], [held.max(2)]
        self.sums, self.counts = [(held * real[..., None]).sum(2)], [real.sum(2)]
        for _ in range(self.depth):
            for levels, merged in ((self.low, np.minimum), (self.high, np.maximum), (self.sums, np.add), (self.counts, np.add)):
                levels.insert(0, merged(levels[0][:, ::2], levels[0][:, 1::2]))


def assign(points: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[str, int]]:
    """Nearest entry of every part, with each entry's sum and count of parts, and how the parts were settled.

    ``points`` is (position, vector, component), ``codebooks`` (position, entry,
    component).  Equally near entries go to the lower index.
    """
    positions, n, width = points.shape
    codes = np.zeros((positions, n), np.int64)
    sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
    parts, entries = _Tree(points, LEAF_PARTS), _Tree(codebooks, 1)
    at_part = at_entry = 0
    book = np.arange(positions)
    node = entry = np.zeros(positions, np.int64)
    settled = {"whole": 0, "compared": 0, "pruned_pairs": 0, "distances": 0}

    def give(book: np.ndarray, node: np.ndarray, index: np.ndarray) -> None:
        """Assign whole nodes: their cached sums, and the code of every part under them."""
        np.add.at(sums, (book, index), parts.sums[at_part][book, node])
        np.add.at(counts, (book, index), parts.counts[at_part][book, node])
        below = parts.members.reshape(positions, 2**at_part, -1)[book, node]
        row, column = np.nonzero(below >= 0)
        codes[book[row], below[row, column]] = index[row]
        settled["whole"] += len(row)

    while True:
        low, high = parts.low[at_part][book, node], parts.high[at_part][book, node]
        entry_low, entry_high = entries.low[at_entry][book, entry], entries.high[at_entry][book, entry]
        nearest = (np.maximum(0, np.maximum(entry_low - high, low - entry_high)) ** 2).sum(1)
        farthest = (np.maximum(high - entry_low, entry_high - low) ** 2).sum(1)
        place = book * 2**at_part + node
        bound = np.full(positions * 2**at_part, _NOWHERE)
        np.minimum.at(bound, place, farthest)
        kept = nearest <= bound[place]
        settled["pruned_pairs"] += int((~kept).sum())
        book, node, entry, place = book[kept], node[kept], entry[kept], place[kept]
        if at_entry == entries.depth:
            # Single entries are also weighed against the one that ends nearest: all over the box, which is closer?
            farthest = farthest[kept]
            order = np.lexsort((farthest, place))
            leader = np.zeros(len(bound), np.int64)
            leader[place[order][::-1]] = entry[order][::-1]
            here, lead = entries.low[at_entry][book, entry], entries.low[at_entry][book, leader[place]]
            low, high = parts.low[at_part][book, node], parts.high[at_part][book, node]
            corner = np.where(here > lead, high, low)
            kept = ((corner - lead) ** 2).sum(1) >= ((corner - here) ** 2).sum(1)
            settled["pruned_pairs"] += int((~kept).sum())
            book, node, entry, place = book[kept], node[kept], entry[kept], place[kept]
            alone = np.bincount(place, minlength=len(bound))[place] == 1
            give(book[alone], node[alone], entries.members[book[alone], entry[alone], 0])
            book, node, entry = book[~alone], node[~alone], entry[~alone]
            if at_part == parts.depth or not len(book):
                break
        if at_entry < entries.depth and (at_entry <= at_part or at_part == parts.depth):
            at_entry += 1
            book, node, entry = np.tile(book, 2), np.tile(node, 2), np.concatenate([2 * entry, 2 * entry + 1])
        else:
            at_part += 1
            book, node, entry = np.tile(book, 2), np.concatenate([2 * node, 2 * node + 1]), np.tile(entry, 2)

    if len(book):
        # Each uncertain leaf against its remaining entries, the lower index first among equals.
        index = entries.members[book, entry].max(1)
        real = index >= 0
        book, node, index = book[real], node[real], index[real]
        order = np.lexsort((index, node, book))
        book, node, index = book[order], node[order], index[order]
        below = parts.members[book, node]
        gaps = points[book[:, None], below] - codebooks[book, index][:, None]
        distance = (gaps**2).sum(-1)
        start = np.flatnonzero(np.r_[True, (np.diff(book) != 0) | (np.diff(node) != 0)])
        least = np.repeat(np.minimum.reduceat(distance, start), np.diff(np.r_[start, len(book)]), axis=0)
        best = np.minimum.reduceat(np.where(distance == least, index[:, None], codebooks.shape[1]), start)
        row, column = np.nonzero(below[start] >= 0)
        owner, member, chosen = book[start][row], below[start][row, column], best[row, column]
        codes[owner, member] = chosen
        np.add.at(sums, (owner, chosen), points[owner, member])
        np.add.at(counts, (owner, chosen), 1)
        settled["compared"] += len(row)
        settled["distances"] += distance.size
    return codes, sums, counts, settled


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in blocks large enough for a tree."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held += [batch] if batch.num_rows else []
        if sum(b.num_rows for b in held) >= BLOCK_VECTORS:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _vectors(block: pa.Table, parts: int, steps: int) -> np.ndarray:
    return _to_steps(block["vector"].combine_chunks(), parts, steps)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, steps: int = STEPS) -> np.ndarray:
    """Codebooks (position, entry, component) after ``rounds`` of Lloyd's method, from the vectors of the lowest ids.

    ``vectors`` has ``vec_id`` and ``vector``, without nulls.  Rows with equal
    ids start in the order of their components.
    """
    first = vectors.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = np.ascontiguousarray(_to_steps(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), parts, steps))

    def gather(codebooks: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
            for block in _blocks(batches):
                _, more, members, _ = assign(_vectors(block, parts, steps), codebooks)
                sums, counts = sums + more, counts + members
            book, entry = np.nonzero(counts)
            columns = [book, entry, counts[book, entry], pa.array(list(sums[book, entry]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["book", "entry", "members", "sums"])

        return run

    for _ in range(rounds):
        found = vectors.select("vector").mapInArrow(gather(codebooks), "book long, entry long, members long, sums array<long>")
        width = codebooks.shape[2]
        means = [F.sum(F.col("sums")[i]).alias(f"sum_{i}") for i in range(width)]
        codebooks = codebooks.copy()
        for row in found.groupBy("book", "entry").agg(F.sum("members").alias("members"), *means).collect():
            codebooks[row["book"], row["entry"]] = [row[f"sum_{i}"] // row["members"] for i in range(width)]
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray, steps: int = STEPS) -> DataFrame:
    """``vectors`` with ``code``, two hex digits for each part, and ``error``, the squared distance in steps, for ``vector``.

    Other columns stay; ``code`` and ``error`` replace columns of those names.
    """
    rest = [f for f in vectors.schema.fields if f.name not in ("vector", "code", "error")]
    columns = [f.name for f in rest]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            points = _vectors(block, len(codebooks), steps)
            codes, _, _, _ = assign(points, codebooks)
            nearest = codebooks[np.arange(len(codebooks))[:, None], codes]
            digits = codes.T.astype(np.uint8).tobytes().hex()
            width = 2 * len(codebooks)
            table = block.select(columns)
            table = table.append_column("code", pa.array([digits[i : i + width] for i in range(0, len(digits), width)], pa.string()))
            yield from table.append_column("error", pa.array(((points - nearest) ** 2).sum((0, 2)))).to_batches()

    kept = vectors.select(*columns, "vector")
    schema = vectors.select(*columns, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return kept.mapInArrow(run, schema)


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by position, entry and place, joined with commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(embeddings: DataFrame) -> DataFrame:
    """The code and error of every embedding, with the summed error of its label and a digest of the codebooks.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; other columns
    play no part.  Rows whose vector is null, or holds a null or a component
    that is not finite, are left out.  Rows without a label form one label.
    Repeated rows are coded each.  With fewer vectors than entries, there are
    fewer entries.  Vectors of different lengths, or components too large for
    exact distances, raise an error.
    """
    x = F.col("embedding")
    whole = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    vectors = embeddings.filter(whole).select("vec_id", "label", x.cast("array<double>").alias("vector"))
    codebooks = fit_codebooks(vectors)
    coded = materialize(encode(vectors, codebooks), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(errors, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))

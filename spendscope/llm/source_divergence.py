"""How differently the sources of each language use their common terms.

Terms are runs of letters.  A language keeps those that enough of its documents
hold.  Each source's share of a term is its smoothed count there, in whole
billionths, so that all results are exact.

A share depends only on the term's count in the source.  Each (source, count)
therefore gets a bitmap of the terms with that count.  For two sources, AND and
a population count give the number of terms in every joint cell of counts, and
each cell adds its size times the difference of the two shares.  Terms that a
source lacks are the complement of its bitmaps and need none of their own.

The terms of a language are dealt over blocks of a few hundred.  Cells of
different blocks only add up, so blocks are compared in parallel, and neither a
large vocabulary nor a source with most of the documents meets in one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.common import materialize

MIN_DOCS = 30  # documents of a language that must hold a kept term
ADDED = 5  # added to every count
SCALE = 1_000_000_000
TOP_TERMS = 50
BLOCK_TERMS = 512
PENDING = 300_000  # counts that a task gathers before it passes them on

# Bytes of a term as they are, A-Z in lower case, every other byte a space. All bytes from 128 on belong to letters beyond ASCII.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()

_COUNTS = "lang string, source string, term string, n long, docs long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed over many documents."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def gathered() -> pa.RecordBatch:
        rows = [(*group, term, n, docs[term]) for group, (uses, docs) in counts.items() for term, n in uses.items()]
        lang, source, term, n, docs = zip(*rows) if rows else [()] * 5
        columns = [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()).cast(pa.string())]
        columns += [pa.array(n, pa.int64()), pa.array(docs, pa.int64())]
        counts.clear()
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            uses, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            terms = text.encode().translate(_TERM_BYTES).split()
            uses.update(terms)
            docs.update(set(terms))
        if sum(len(uses) for uses, _ in counts.values()) > PENDING:
            yield gathered()
    yield gathered()


class _Levels:
    """The bitmaps of a group's counts over a block of terms, and the share that each count means."""

    def __init__(self, counts: np.ndarray, total: int, n_kept: int, added: int):
        levels = np.unique(counts[counts > 0])
        self.sizes = (counts == levels[:, None]).sum(1)
        self.bits = np.packbits(counts == levels[:, None], axis=1, bitorder="little").view(np.uint64)
        # Python's integers: counts times the scale may pass 64 bits. The first share is that of absent terms.
        self.shares = np.array([1 + SCALE * (c + added) // (total + added * n_kept) for c in [0, *levels.tolist()]], np.int64)


def _joint_cells(a: _Levels, b: _Levels, n_terms: int) -> np.ndarray:
    """Number of terms for each pair of counts in ``a`` and ``b``; row and column 0 stand for absent terms."""
    cells = np.zeros((len(a.sizes) + 1, len(b.sizes) + 1), np.int64)
    cells[1:, 1:] = np.bitwise_count(a.bits[:, None] & b.bits[None]).sum(-1, dtype=np.int64)
    cells[1:, 0] = a.sizes - cells[1:, 1:].sum(1)
    cells[0, 1:] = b.sizes - cells[1:, 1:].sum(0)
    cells[0, 0] = n_terms - cells.sum()
    return cells


def _leading_terms(group: _Levels, whole: _Levels, cells: np.ndarray, terms: list[str], top: int) -> list[tuple[str, int]]:
    """The block's ``top`` terms that the group uses more than its language does, by difference, then name."""
    gaps = group.shares[1:, None] - whole.shares[None, 1:]
    cells = np.where(gaps > 0, cells[1:, 1:], 0)
    rows, columns = np.nonzero(cells)
    order = np.argsort(-gaps[rows, columns], kind="stable")
    found: list[tuple[str, int]] = []
    for i, j in zip(rows[order], columns[order]):
        gap = int(gaps[i, j])
        if len(found) >= top and gap < found[-1][1]:
            break
        both = np.unpackbits((group.bits[i] & whole.bits[j]).view(np.uint8), bitorder="little")
        found += [(terms[t], gap) for t in np.flatnonzero(both)]
    return sorted(found, key=lambda f: (-f[1], f[0]))[:top]


def _compare_block(added: int, top: int):
    def compare(uses: pa.Table, groups: pa.Table) -> pa.Table:
        """Differences between the sources of one language over one block of its terms."""
        names = groups["source"].to_pylist()
        totals, n_kept = groups["total"].to_pylist(), groups["n_kept"][0].as_py()
        terms = sorted(set(uses["term"].to_pylist()))
        counts = np.zeros((len(names), -(-len(terms) // 64) * 64), np.int64)
        row, column = {s: i for i, s in enumerate(names)}, {t: i for i, t in enumerate(terms)}
        at = [row[s] for s in uses["source"].to_pylist()], [column[t] for t in uses["term"].to_pylist()]
        counts[at] = uses["n"].to_numpy()
        found = []
        if terms:
            levels = [_Levels(c, n, n_kept, added) for c, n in zip(counts, totals)]
            whole = _Levels(counts.sum(0), sum(totals), n_kept, added)
        for i, name in enumerate(names):
            for j in range(i):
                gap = 0
                if terms:
                    cells = _joint_cells(levels[i], levels[j], len(terms))
                    gap = int((cells * abs(levels[i].shares[:, None] - levels[j].shares)).sum())
                found += [(name, "pair", names[j], gap), (names[j], "pair", name, gap)]
            if terms:
                cells = _joint_cells(levels[i], whole, len(terms))
                found += [(name, "term", term, gap) for term, gap in _leading_terms(levels[i], whole, cells, terms, top)]
        source, part, item, value = zip(*found) if found else [()] * 4
        columns = [groups["lang"][:1].to_pylist() * len(found), source, part, item]
        columns = [pa.array(c, pa.string()) for c in columns] + [pa.array(value, pa.int64())]
        return pa.table(columns, ["lang", "source", "part", "item", "value"])

    return compare


def divergence(docs: DataFrame, min_docs: int = MIN_DOCS, added: int = ADDED, top: int = TOP_TERMS) -> DataFrame:
    """Ranked differences of each (``lang``, ``source``) from the other sources, and from the language as a whole.

    ``part`` 'pair': ``item`` is another source of the language, and ``value``
    the sum, over all kept terms, of the differences between the two shares.
    ``part`` 'term': ``item`` is a kept term that the source uses more than the
    language does, ``value`` by how much; the ``top`` largest are given.

    A null text, language or source counts as an empty one.  Repeated rows
    count as documents of their own.  A language without kept terms still has
    its pairs, with value 0; a lone source has no pairs; an empty table gives
    no rows.  Other columns of ``docs`` play no part.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # Dealt by term, the counts of a source are summed and its languages' terms then kept without another shuffle.
    counts = rows.mapInArrow(_count_terms, _COUNTS).repartition("lang", "term")
    by_source = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
    kept = materialize(by_term.filter(F.col("docs") >= min_docs).select("lang", "term", "uses"), "kept-terms")

    uses = kept.select("lang", "term", F.inline("uses"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("n_kept"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.na.fill(0, ["total", "n_kept"])
    n_blocks = F.ceil(F.greatest("n_kept", F.lit(1)) / BLOCK_TERMS)
    dealt = uses.join(sizes, "lang").withColumn("block", F.pmod(F.xxhash64("term"), n_blocks))
    everywhere = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)))
    compared = (
        dealt.select("lang", "block", "term", "source", "n")
        .groupBy("lang", "block")
        .cogroup(everywhere.groupBy("lang", "block"))
        .applyInArrow(_compare_block(added, top), "lang string, source string, part string, item string, value long")
    )
    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top))

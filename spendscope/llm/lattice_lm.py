"""Language-model scores from all subword segmentations of a text.

A word is a path through a lattice whose edges are vocabulary pieces.  The
pieces' scores start from the vocabulary file and are fitted to the corpus; a
word the corpus has is one more edge, weighted with its discounted frequency.
The forward recursion sums the probabilities of all paths in log space, which
gives the word's marginal probability, and no piece crosses a word's border, so
a text's log probability is the sum over its words and its end.

The corpus is counted once.  The most frequent words travel to every task; all
others are joined by Spark, so the vocabulary may grow without bound.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise, repeat
from math import exp, inf, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import LONGEST_CACHED, materialize
from spendscope.llm.sentencepiece_codec import load_vocabulary

DISCOUNT = 0.75  # taken from each word's count and given to spelling
FREQUENT = 400_000  # words of at most LONGEST_CACHED bytes sent to every task
HELD_WORDS = 500_000  # words that a task counts before it passes them on
WORDS_AT_ONCE = 10_000  # words whose lattices are summed together
ROUNDS = 4  # of fitting the pieces' weights


class Lattice:
    """Log probabilities of the vocabulary's pieces.

    A piece that begins a word starts with a space.  Every byte is a piece too,
    so that any word has a path.  A word's first piece, each next one, and the
    stop after one have probabilities that make those of all words add up to 1.
    """

    def __init__(self, uses: dict[bytes, float], words: float = 0.0):
        """``uses`` are the pieces' (expected) numbers of uses in so many words."""
        uses = {piece: uses.get(piece, 0.0) + 0.01 for piece in {*uses, *(bytes([b]) for b in range(256))}}
        first = sum(n for piece, n in uses.items() if piece[:1] == b" ")
        total = sum(uses.values())
        stop = min(0.9, words / total) if words else 0.25
        self.end = log(stop)
        after = log((1 - stop) / (total - first))
        #: None for the beginning of a piece that is none itself.
        self.logs: dict[bytes, float | None] = {piece[:i]: None for piece in uses for i in range(1, len(piece))}
        self.logs |= {piece: log(n) + (-log(first) if piece[:1] == b" " else after) for piece, n in uses.items()}

        # The same pieces as a tree: the node after each node and byte, and the weight of the piece that ends there.
        node = {beginning: i for i, beginning in enumerate(self.logs, 1)} | {b"": 0}
        steps = sorted((node[beginning[:-1]] * 256 + beginning[-1], i) for beginning, i in node.items() if i)
        self.steps, self.nodes = (np.array(column, np.int64) for column in zip(*steps))
        self.weights = np.array([np.nan, *(np.nan if weight is None else weight for weight in self.logs.values())])

    def edges(self, word: bytes) -> Iterator[tuple[int, int, float]]:
        """Start, stop and log probability of every piece in the word, by start."""
        text, find = b" " + word, self.logs.get
        for start in range(len(text)):
            for stop in range(start + 1, len(text) + 1):
                weight = find(text[start:stop], 1.0)
                if weight is None:
                    continue
                if weight > 0:  # nothing begins like this
                    break
                yield start, stop, weight

    def spell(self, word: bytes) -> float:
        """Natural log of the word's probability, summed over all its segmentations."""
        total = [0.0] + [-inf] * (len(word) + 1)
        for start, stop, weight in self.edges(word):
            new, old = total[start] + weight, total[stop]
            total[stop] = new + log1p(exp(old - new)) if old < new else old + log1p(exp(new - old))
        return total[-1] + self.end

    def spell_all(self, words: list[bytes]) -> np.ndarray:
        """``spell`` for many words at once."""
        lattices = Lattices(self, words)
        return lattices.forward()[lattices.last] + self.end

    def expected(self, words: Iterable[bytes]) -> dict[bytes, float]:
        """Each piece's expected number of uses in ``words``."""
        uses = np.zeros(len(self.weights))
        for some in batched(words, WORDS_AT_ONCE):
            lattices = Lattices(self, list(some))
            before, after = lattices.forward(), lattices.backward()
            whole = before[lattices.last][lattices.word]
            share = np.exp(before[lattices.start] + self.weights[lattices.node] + after[lattices.stop] - whole)
            uses += np.bincount(lattices.node, share, len(uses))
        pieces = [b"", *self.logs]
        return {pieces[i]: float(uses[i]) for i in np.flatnonzero(uses)}


class Lattices:
    """The lattices of many words side by side, with one place for each boundary between bytes.

    Edge ``i`` is a piece of the word ``word[i]`` from place ``start[i]`` to
    ``stop[i]``.  The recursions take one step for all words at a time.
    """

    def __init__(self, lattice: Lattice, words: list[bytes]):
        text = np.frombuffer(b"".join(b" " + word for word in words), np.uint8).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(words)), sizes)
        left = np.repeat(ends, sizes) - np.arange(len(text))
        at, node = np.arange(len(text)), np.zeros(len(text), np.int64)
        found = []
        depth = 0
        while len(at):
            key = node * 256 + text[at + depth]
            step = np.minimum(np.searchsorted(lattice.steps, key), len(lattice.steps) - 1)
            known = lattice.steps[step] == key
            at, node = at[known], lattice.nodes[step[known]]
            depth += 1
            whole = ~np.isnan(lattice.weights[node])
            found.append((at[whole], np.full(whole.sum(), depth), node[whole]))
            more = left[at] > depth
            at, node = at[more], node[more]
        start, size, self.node = (np.concatenate(column) for column in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        self.word = owner[start]
        self.start = start + self.word
        self.stop = self.start + size
        self.first = ends - sizes + np.arange(len(words))
        self.last = ends + np.arange(len(words))
        self.weight = lattice.weights[self.node]

    def forward(self) -> np.ndarray:
        """Log of the summed probabilities of all paths from its word's begin to each place."""
        return self._spread(self.start, self.stop, self.stop - self.first[self.word], self.first)

    def backward(self) -> np.ndarray:
        """Log of the summed probabilities of all paths from each place to its word's end."""
        return self._spread(self.stop, self.start, self.last[self.word] - self.start, self.last)

    def _spread(self, source: np.ndarray, target: np.ndarray, distance: np.ndarray, origin: np.ndarray) -> np.ndarray:
        total = np.full(self.last[-1] + 1 if len(self.last) else 0, -inf)
        total[origin] = 0.0
        order = np.lexsort((target, distance))
        source, target, weight, distance = source[order], target[order], self.weight[order], distance[order]
        heads = np.flatnonzero(np.r_[True, target[1:] != target[:-1]][: len(target)])
        counts = np.diff(np.r_[heads, len(target)])
        steps = np.searchsorted(distance[heads], np.arange(1, distance[-1] + 2 if len(distance) else 1))
        for a, b in pairwise(steps):
            if a == b:
                continue
            edges = slice(heads[a], heads[b - 1] + counts[b - 1])
            paths, inner = total[source[edges]] + weight[edges], heads[a:b] - heads[a]
            highest = np.maximum.reduceat(paths, inner)
            total[target[heads[a:b]]] = highest + np.log(np.add.reduceat(np.exp(paths - np.repeat(highest, counts[a:b])), inner))
        return total


@dataclass(frozen=True)
class Model:
    """Corpus totals and fitted piece weights; ``tokens`` and ``distinct`` count ends of documents too."""

    documents: int
    tokens: int
    distinct: int
    lattice: Lattice

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 1) / (self.tokens + self.distinct + 1))

    def words(self, counts: np.ndarray, spelt: np.ndarray) -> np.ndarray:
        """Log10 probability of words with these counts and natural log spelling probabilities."""
        if not self.tokens:
            return np.log10(0.5) + spelt / np.log(10)
        spelling = np.log(DISCOUNT * max(1, self.distinct - 1) / self.tokens) + spelt
        with np.errstate(divide="ignore"):
            whole = np.log(np.maximum(0, counts - DISCOUNT) / self.tokens)
        return np.logaddexp(whole, spelling) / np.log(10)

    def text_end(self) -> float:
        return float(np.log10(self.documents / self.tokens if self.documents else 0.5))


def text_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or "").encode().lower().split()


def count_words(docs: DataFrame, held_out: Column) -> DataFrame:
    """``word, n``: every distinct word of all documents and its count in those not held out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, other = Counter(), set()

        def flushed() -> pa.RecordBatch:
            words = [*known, *other]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array([*known.values(), *repeat(0, len(other))], pa.int64())], names=["word", "n"])

        for batch in batches:
            for text, held in zip(batch.column("text"), batch.column("held").to_pylist(), strict=True):
                (other if held else known).update(text_words(text.as_py()))
                if len(known) + len(other) > HELD_WORDS:
                    yield flushed()
                    known, other = Counter(), set()
        yield flushed()

    each = docs.select("text", held_out.alias("held")).mapInArrow(run, "word binary, n long")
    return each.groupBy("word").agg(F.sum("n").alias("n"))


def _refitted(words: DataFrame, distinct: int, before: Lattice) -> Lattice:
    """Pieces weighted by their expected uses in all ``words``, so many distinct ones, under the weights ``before``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = before.expected(word for batch in batches for word in batch.column("word").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([*uses], pa.binary()), pa.array([*uses.values()], pa.float64())], names=["piece", "uses"])

    uses = words.select("word").mapInArrow(run, "piece binary, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
    return Lattice({r["piece"]: r["uses"] for r in uses.collect()}, distinct)  # one row a piece at most


def fit(words: DataFrame, documents: int, first: Lattice) -> Model:
    """Fit the pieces' weights to the distinct words with counts, each weighed once, as new words are like rare ones.

    Every round covers all of these words.
    """
    known = words.filter("n > 0")
    row = known.agg(F.count(F.lit(1)).alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens")).first()
    lattice = first
    for _ in range(ROUNDS if row["distinct"] else 0):
        lattice = _refitted(known, row["distinct"], lattice)
    return Model(documents, row["tokens"] + documents, row["distinct"] + (documents > 0), lattice)


def _scored_words(words: DataFrame, model: Model) -> DataFrame:
    """``word, n, known, base, score`` of each row of ``words``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(batches, 10):
            table = pa.Table.from_batches(some)
            counts = table["n"].to_numpy()
            score = model.words(counts, model.lattice.spell_all(table["word"].to_pylist()))
            columns = [table["word"], table["n"], pa.array((counts > 0).astype(np.int64)), pa.array(model.base(counts)), pa.array(score)]
            yield from pa.table(columns, ["word", "n", "known", "base", "score"]).to_batches()

    return words.select("word", "n").mapInArrow(run, "word binary, n long, known long, base double, score double")


def score_documents(docs: DataFrame, held_out: Column, vocabulary: Lattice) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the documents for which ``held_out`` is false.  A
    text's tokens are its words and its end; a null or empty text has the end
    only.  ``base_score`` is the log10 probability under add-one word counts,
    ``score`` that under the lattice model.  Repeated rows stay.
    """
    words = materialize(count_words(docs, held_out), "words")
    model = fit(words, docs.filter(~held_out).count(), vocabulary)
    scored = materialize(_scored_words(words, model), "scored-words")
    short = scored.filter((F.octet_length("word") <= LONGEST_CACHED) & (F.col("n") > 0))
    frequent = short.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "known", "base", "score").toArrow()
    place = dict(zip(frequent.column("word").to_pylist(), range(len(frequent)), strict=True))
    values = np.array([*(frequent.column(c).to_numpy() for c in ("known", "base", "score")), np.zeros(len(frequent))], float).T
    shipped = docs.sparkSession.sparkContext.broadcast((place, np.vstack([values, np.zeros((1, 4))])))
    end = (float(model.documents > 0), float(model.base(np.array(model.documents))), model.text_end())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        place, values = shipped.value
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            found: list[tuple] = []
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                words = text_words(text.as_py())
                at = np.fromiter(map(place.get, words, repeat(len(place))), np.int64, len(words))
                known, base, score, _ = values[at].sum(axis=0)
                # No word begins with a space, so the document's own row meets none in the join.
                found.append((row, b" %d" % row, 1, key, len(words) + 1, int(known + end[0]), base + end[1], score + end[2]))
                rare = Counter(words[i] for i in np.flatnonzero(at == len(place)))
                found.extend((row, word, times, None, 0, 0, 0.0, 0.0) for word, times in rare.items())
                row += 1
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
            columns = [pa.array(c, kind) for c, kind in zip(zip(*found, strict=True) if found else [[]] * len(kinds), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "word", "times", "doc_id", "n_tokens", "n_known", "sum_base", "sum_score"])

    kind = "row long, word binary, times long, doc_id long, n_tokens long, n_known long, sum_base double, sum_score double"
    parts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, kind)
    joined = parts.join(scored.drop("n"), "word", "left")

    def total(own: str, of_word: str) -> Column:
        return F.sum(F.col(own) + F.col("times") * F.coalesce(of_word, F.lit(0)))

    result = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), total("n_known", "known").alias("n_known"),
        total("sum_base", "base").alias("base_score"), total("sum_score", "score").alias("score"),
    )
    return result.select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def vocabulary(model_file: bytes) -> Lattice:
    """The pieces of a SentencePiece model file's contents, weighted by its scores.

    Merge ranks become weights by Zipf's law; log probabilities are used as such.
    """
    file = load_vocabulary(model_file)
    scores = {text.encode(): file.scores[number] for text, number in file.ids.items()}
    return Lattice({text: 1 / (10 - score) if file.merges else exp(score) for text, score in scores.items()})

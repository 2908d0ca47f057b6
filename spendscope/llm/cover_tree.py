"""Exact top-k search by inner product with two cover trees.

Queries and data are each indexed in a cover tree: every node has a centre and
a radius that covers its points, and a child's radius is half its parent's.
For a query node and a data node, the inner product of any two of their points
is bounded by that of the centres plus what the radii allow.  A pair whose bound
lies below the worst k-th score found so far in the query node cannot matter and
is skipped with everything under it; pairs with high bounds go first.

Spark deals queries and data into blocks, searches every pair of blocks in its
own task, and keeps the k best of each query's partial results.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 128
TILE = 1024  # queries and data rows multiplied at once; a node without children may hold a whole block
DATA_ROWS, QUERY_ROWS = 16_384, 16_384  # of a block, about


@dataclass
class Node:
    """Points ``start:end`` of a tree's order, all within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    start: int
    end: int
    children: list[Node] = field(default_factory=list)

    def __post_init__(self):
        self.length = float(np.sqrt(self.centre @ self.centre))


def build(points: np.ndarray) -> tuple[Node, np.ndarray]:
    """A cover tree over the rows of ``points`` and the order in which its nodes hold them."""
    order: list[np.ndarray] = []

    def node(members: np.ndarray, centre: np.ndarray, distances: np.ndarray, start: int) -> Node:
        radius = float(distances.max(initial=0.0))
        made = Node(centre, radius, start, start + len(members))
        groups = []
        if len(members) > LEAF and radius > 0:
            left, away, nearest = members, distances, centre
            # Child centres lie further than half the radius from each other.  Many small children
            # would only cost comparisons, so such a node keeps its points.
            while len(left) and len(groups) <= len(members) // 8:
                covered = away <= radius / 2
                groups.append((left[covered], nearest, away[covered]))
                left = left[~covered]
                if len(left):
                    nearest = points[left[int(away[~covered].argmax())]]
                    away = np.sqrt(((points[left] - nearest) ** 2).sum(axis=1))
            if len(left):
                groups = []
        if not groups:
            order.append(members)
        for some, middle, far in groups:
            if len(some):
                made.children.append(node(some, middle, far, start))
                start += len(some)
        return made

    centre = points.mean(axis=0)
    root = node(np.arange(len(points)), centre, np.sqrt(((points - centre) ** 2).sum(axis=1)), 0)
    return root, np.concatenate(order)


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` rows of ``data`` with the highest inner products for each query, ties to the smaller id.

    Vectors hold whole numbers.  A query's own id is no result of it.
    """
    if not len(queries) or not len(data):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
    query_tree, query_order = build(queries)
    data_tree, data_order = build(data)
    queries, query_ids = queries[query_order], query_ids[query_order]
    data, data_ids = data[data_order], data_ids[data_order]
    # A score and its tie-break in one number: the smaller id, the larger the number.
    by_id = np.sort(data_ids)
    n = len(data_ids)
    tie = n - 1 - np.searchsorted(by_id, data_ids)
    nothing = np.iinfo(np.int64).min // 2
    best = np.full((len(queries), k), nothing)

    def bound(q: Node, d: Node) -> float:
        return float(q.centre @ d.centre) + q.radius * d.length + d.radius * q.length + q.radius * d.radius + 1e-6

    def compare(some: slice, others: slice) -> None:
        scores = np.rint(queries[some] @ data[others].T).astype(np.int64) * n + tie[others]
        scores[query_ids[some, None] == data_ids[others]] = nothing
        both = np.hstack([best[some], scores])
        both.partition(both.shape[1] - k, axis=1)
        kept = both[:, -k:]
        kept.sort(axis=1)
        best[some] = kept

    def visit(q: Node, d: Node, most: float) -> None:
        if most < best[q.start : q.end, 0].min() // n:
            return
        if q.children and (q.radius >= d.radius or not d.children):
            pairs = [(bound(c, d), c, d) for c in q.children]
        elif d.children:
            pairs = [(bound(q, c), q, c) for c in d.children]
        else:
            for at in range(q.start, q.end, TILE):
                for start in range(d.start, d.end, TILE):
                    compare(slice(at, min(at + TILE, q.end)), slice(start, min(start + TILE, d.end)))
            return
        for most_, a, b in sorted(pairs, key=lambda p: -p[0]):
            visit(a, b, most_)

    visit(query_tree, data_tree, bound(query_tree, data_tree))
    row, column = np.nonzero(best > nothing)
    score, place = np.divmod(best[row, column], n)
    return pd.DataFrame({"query_id": query_ids[row], "vec_id": by_id[n - 1 - place], "score": score})


def top_k(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best others for each row of ``vectors`` where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers of at
    most 2**20.  Rows with a null id, a null vector or a null element take no
    part.  An id that is repeated counts once, with its smallest vector.
    Vectors are compared with those of the same length.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.filter(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = rows.withColumn("size", F.size("vector"))
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    data_blocks, query_blocks = -(-total // DATA_ROWS) or 1, -(-asked // QUERY_ROWS) or 1

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    data = rows.withColumn("d", block(data_blocks)).withColumn("q", every(query_blocks))
    queries = rows.filter(is_query).withColumn("q", block(query_blocks)).withColumn("d", every(data_blocks))

    def pair(key: tuple, some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        matrices = [np.array(x["vector"].tolist(), float).reshape(len(x), key[0]) for x in (some, others)]
        return search(matrices[0], some["vec_id"].to_numpy("int64"), matrices[1], others["vec_id"].to_numpy("int64"), k)

    keys = ["size", "q", "d"]
    found = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(pair, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

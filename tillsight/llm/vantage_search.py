"""Nearest neighbours by vantage-point trees, one for each shard of the vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.vectors import search_blocks, usable

LEAF_ROWS = 128
PAIRS_AT_ONCE = 1 << 16


@dataclass
class Node:
    """Rows within ``radius`` of the vantage point and the rest; a leaf has only rows."""

    rows: np.ndarray
    vantage: np.ndarray | None = None
    radius: float = 0.0
    inside: Node | None = None
    outside: Node | None = None


def build_tree(vectors: np.ndarray, rows: np.ndarray, draw: np.random.Generator) -> Node:
    """Split ``rows`` at the median distance from a vantage point until few, or equally far, are left."""
    if len(rows) <= LEAF_ROWS:
        return Node(rows)
    vantage = vectors[draw.choice(rows)]
    away = np.linalg.norm(vectors[rows] - vantage, axis=1)
    radius = float(np.median(away))
    within = away <= radius
    if within.all():
        within = away < radius
        if not within.any():
            return Node(rows)
        radius = float(away[within].max())
    return Node(rows, vantage, radius, build_tree(vectors, rows[within], draw), build_tree(vectors, rows[~within], draw))


class TreeSearch:
    """A search of many queries at once for their ``best`` nearest rows."""

    def __init__(self, queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, best: int, factor: float):
        self.queries, self.own, self.vectors, self.factor = queries, own, vectors, factor
        self.rows = np.full((len(queries), best), len(vectors))
        self.away = np.full((len(queries), best), np.inf)

    def leaf(self, asking: np.ndarray, rows: np.ndarray) -> None:
        step = max(1, PAIRS_AT_ONCE // len(rows))
        best = self.rows.shape[1]
        for some in (asking[i:i + step] for i in range(0, len(asking), step)):
            gap = self.queries[some][:, None, :] - self.vectors[rows][None, :, :]
            away = np.sqrt(np.einsum("qrd,qrd->qr", gap, gap))
            away[rows[None, :] == self.own[some][:, None]] = np.inf
            away = np.hstack([self.away[some], away])
            all_rows = np.hstack([self.rows[some], np.broadcast_to(rows, (len(some), len(rows)))])
            order = np.lexsort((all_rows, away), axis=1)[:, :best]
            self.away[some] = np.take_along_axis(away, order, 1)
            self.rows[some] = np.take_along_axis(all_rows, order, 1)

    def visit(self, node: Node, asking: np.ndarray) -> None:
        """Search the nearer side first, then the other side for queries that it could still serve.

        By the triangle inequality no row across the boundary is nearer than the
        query's distance to it.  With a factor above 1 that distance counts for
        more, so fewer sides are searched and a neighbour may be missed.
        """
        if not len(asking):
            return
        if node.vantage is None:
            self.leaf(asking, node.rows)
            return
        to_boundary = np.linalg.norm(self.queries[asking] - node.vantage, axis=1) - node.radius
        for near, far, chosen in ((node.inside, node.outside, to_boundary <= 0), (node.outside, node.inside, to_boundary > 0)):
            some, gap = asking[chosen], np.abs(to_boundary[chosen])
            self.visit(near, some)
            # Rounding must not hide a row that lies on the boundary.
            self.visit(far, some[self.factor * gap <= self.away[some, -1] * (1 + 1e-9)])


def nearest_in_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, best: int,
                     factor: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ``best`` rows of a shard found nearest to each query, its own id left out."""
    place = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
    search = TreeSearch(queries, np.where(ids[place] == query_ids, place, -1), vectors, best, factor)
    search.visit(build_tree(vectors, np.arange(len(ids)), np.random.default_rng(0)), np.arange(len(queries)))
    for query_id, rows, away in zip(query_ids, search.rows, search.away):
        found = np.isfinite(away)
        yield int(query_id), ids[rows[found]], away[found]


def nearest_vectors(df: DataFrame, is_query: Column, best: int = 10, factor: float = 1.0, vector: str = "embedding") -> DataFrame:
    """The ``best`` nearest other rows found for each query row, by Euclidean distance.

    ``factor`` relaxes the pruning of the trees: 1 finds the exact neighbours,
    larger values search less and miss more.  ``is_query`` picks the query rows
    by ``vec_id``.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the distance; ties go to the smaller ``vec_id``.  Rows whose id or
    vector is null, or whose vector is empty, all zero or holds a null or
    non-finite component, take no part; of rows that repeat an id one counts;
    vectors of different lengths do not meet.  Other columns play no part.
    """
    known = usable(F.col(vector)) & F.exists(vector, lambda x: x != 0) & F.col("vec_id").isNotNull()
    vectors = df.where(known).select(F.col("vec_id").cast("long").alias("vec_id"),
                                     F.col(vector).cast("array<double>").alias("vector"))
    return search_blocks(vectors, is_query, lambda *block: nearest_in_shard(*block, best, factor), best, "double", smallest=True)

"""Exact search for the highest inner products by the threshold algorithm over sorted dimension lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.vectors import search_blocks, usable

FIRST_DEPTH = 32


def exact_type(queries: np.ndarray, rows: np.ndarray) -> type:
    """The fastest number type in which every inner product and partial sum of these integers is exact."""
    largest = float(np.abs(queries).max()) * float(np.abs(rows).max()) * rows.shape[1]
    return np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64


def highest_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                     best: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ``best`` rows of a shard with the highest inner product, its own id left out.

    Every dimension has a list of the rows sorted by that component.  The lists
    are read from the end that suits the sign of the query's component, ever
    deeper; rows met for the first time are scored in full.  No unseen row can
    score more than the query against the components at the current depth, so
    reading stops once that bound is below the ``best``-th score.
    """
    number = exact_type(queries, rows)
    queries, rows = queries.astype(number), rows.astype(number)
    lists = np.argsort(rows, axis=0, kind="stable").astype(np.int32).T.copy()
    ordered = np.take_along_axis(rows.T, lists, axis=1)
    n = len(ids)
    for query_id, query in zip(query_ids, queries):
        used = np.flatnonzero(query)
        falling = query[used] > 0
        high, low = used[falling], used[~falling]
        seen = np.zeros(n, bool)
        seen_now, scores = np.zeros(0, np.int64), np.zeros(0, number)
        depth, before = min(FIRST_DEPTH, n), 0
        while True:
            fresh = np.zeros(n, bool)
            fresh[lists[high, n - depth:n - before]] = True
            fresh[lists[low, before:depth]] = True
            if not len(used) or depth == n:
                fresh[:] = True
            new = np.flatnonzero(fresh & ~seen)
            seen |= fresh
            new_scores = rows[new] @ query
            other = ids[new] != query_id
            seen_now = np.concatenate([seen_now, new[other]])
            scores = np.concatenate([scores, new_scores[other]])
            if len(scores) > best:
                # Rows rise by id, so the order below settles ties by the smaller id.
                edge = np.partition(scores, -best)[-best]
                held = scores >= edge
                seen_now, scores = seen_now[held], scores[held]
                order = np.lexsort((seen_now, -scores))[:best]
                seen_now, scores = seen_now[order], scores[order]
            if depth == n or seen.all():
                break
            if len(scores) == best:
                bound = query[high] @ ordered[high, n - depth] + query[low] @ ordered[low, depth - 1]
                if bound < scores.min():
                    break
            before, depth = depth, min(2 * depth, n)
        order = np.lexsort((seen_now, -scores))
        yield int(query_id), ids[seen_now[order]], scores[order]


def top_products(df: DataFrame, is_query: Column, best: int = 5, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``best`` highest inner products of each query row with all other rows, exactly.

    Components x become the integers floor(``scale`` * x).  ``is_query`` picks
    the query rows by ``vec_id``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.  Rows whose id
    or vector is null, or whose vector is empty or holds a null or non-finite
    component, take no part; of rows that repeat an id one counts; vectors of
    different lengths do not meet.  Other columns play no part.
    """
    whole = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    vectors = df.where(usable(F.col(vector)) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    return search_blocks(vectors, is_query, lambda *block: highest_products(*block, best), best, "long", smallest=False)

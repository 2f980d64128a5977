"""Blocks of vectors in which searches compare a stated query set with all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SHARD = 8_192
QUERIES_PER_BLOCK = 4_096

Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def usable(vector: Column) -> Column:
    """True for a vector with at least one component and none that is null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def distinct_rows(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows by rising id; of rows that share an id only the first in component order stays."""
    order = np.argsort(ids, kind="stable")
    if len(ids) > 1 and (ids[order][1:] == ids[order][:-1]).any():
        order = np.lexsort((*rows.T[::-1], ids))
        order = order[np.concatenate([[True], ids[order][1:] != ids[order][:-1]])]
    return ids[order], rows[order]


def search_blocks(vectors: DataFrame, is_query: Column, search: Search, best: int, score_type: str,
                  smallest: bool) -> DataFrame:
    """The ``best`` results of every query row of ``vectors`` (``vec_id`` long, ``vector`` array) over all rows.

    Rows are dealt into shards and queries into blocks, both of bounded size;
    each pair of shard and block is searched by one task, which calls
    ``search(query ids, queries, ids, rows)`` for its local results, and the
    local results of a query are merged.  Vectors meet only vectors of their
    own length.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``;
    ties go to the smaller ``vec_id``.
    """
    sized = vectors.select("vec_id", "vector", is_query.alias("asks"), F.size("vector").alias("width"))
    rows, queries = sized.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = 1 + rows // ROWS_PER_SHARD, 1 + queries // QUERIES_PER_BLOCK
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    candidates = sized.select("vec_id", "vector", "width", F.lit(False).alias("asks"),
                              dealt(shards, 0).alias("shard"), every(blocks).alias("block"))
    asking = sized.where("asks").select("vec_id", "vector", "width", "asks",
                                        every(shards).alias("shard"), dealt(blocks, 1).alias("block"))
    kind = pa.int64() if score_type == "long" else pa.float64()

    def run(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        all_rows = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        asks = table["asks"].to_numpy()
        own, candidates = distinct_rows(ids[asks], all_rows[asks]), distinct_rows(ids[~asks], all_rows[~asks])
        found = [*search(*own, *candidates)] if len(own[0]) and len(candidates[0]) else []
        size = [len(f[1]) for f in found]
        join = lambda parts, dtype: np.concatenate(parts) if parts else np.zeros(0, dtype)
        return pa.table({"query_id": pa.array(np.repeat(np.array([f[0] for f in found], np.int64), size)),
                         "vec_id": pa.array(join([f[1] for f in found], np.int64), pa.int64()),
                         "score": pa.array(join([f[2] for f in found], np.float64), kind)})

    local = (candidates.unionByName(asking).groupBy("width", "shard", "block")
             .applyInArrow(run, f"query_id long, vec_id long, score {score_type}"))
    score = F.asc("score") if smallest else F.desc("score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(score, "vec_id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")

"""Length buckets with the least padding, and token-budget batches inside them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.tables import cell_of

FINE_BITS = 6  # lengths share a histogram bin when they agree in their leading bits


def histogram_bin(length: Column) -> Column:
    """Bins of the length histogram: exact up to 127, then 64 bins for each doubling, so they stay few at any size."""
    scale = F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)))) - FINE_BITS, F.lit(0))
    return F.struct(scale.alias("scale"), F.floor(length / F.pow(F.lit(2.0), scale)).alias("step"))


def best_boundaries(longest: np.ndarray, rows: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that together pad the fewest tokens.

    ``longest`` holds the longest length of each histogram bin in rising order and
    ``rows`` its rows.  Dynamic programming over the bins: the cheapest cover of the
    first j bins by k buckets extends the cheapest cover of some first i bins by k - 1.
    """
    n = len(longest)
    if not n:
        return []
    total = np.concatenate([[0], np.cumsum(rows, dtype=float)])
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        # Padded size of each cover: all rows of bins i to j - 1 take the length of bin j - 1.
        cover = cost[:, None] + (total[None, 1:] - total[:, None]) * longest[None, :]
        cover[np.arange(n + 1)[:, None] > np.arange(n)[None, :]] = np.inf
        cuts.append(cover.argmin(axis=0))
        cost = np.concatenate([[0], cover.min(axis=0)])
    found, at = [], n
    for cut in reversed(cuts):
        if not at:
            break
        found.append(int(longest[at - 1]))
        at = int(cut[at - 1])
    return found[::-1]


def pack(df: DataFrame, length: Column, keys: tuple[str, ...], buckets: int = 16, budget: int = 1 << 18,
         rows_per_cell: int = 2_000) -> DataFrame:
    """Place every row in a batch of similar length that holds at most ``budget`` tokens, padding included.

    Adds ``length`` (null counts as 0), ``bucket`` (from 0), ``padded_length``
    (the bucket's longest length), ``batch`` (text, unique over all buckets) and
    ``slot`` (from 0 in the batch).  A row longer than the budget is a batch of
    its own; nothing is cut or dropped.  Batches form inside hash cells of about
    ``rows_per_cell`` rows of a bucket, so a bucket with most rows is shared by
    many tasks at the price of one part-filled batch a cell.  ``keys`` decide a
    row's cell and order; equal rows are interchangeable.  An empty table stays
    empty.  Columns named like the added ones are replaced.
    """
    measured = df.withColumn("length", F.coalesce(length.cast("long"), F.lit(0).cast("long")))
    bins = (measured.groupBy(histogram_bin(F.col("length")).alias("bin"))
            .agg(F.max("length").alias("longest"), F.count("*").alias("rows")).orderBy("longest").collect())
    longest, rows = np.array([b.longest for b in bins], float), np.array([b.rows for b in bins], float)
    tops = best_boundaries(longest, rows, buckets)
    held = [int(rows[(longest <= top) & (longest > below)].sum()) for below, top in zip([-1, *tops], tops)]

    def by_bucket(values: list[int]) -> Column:
        return F.element_at(F.array(*[F.lit(v).cast("long") for v in values or [0]]), F.col("bucket") + 1)

    bucket = F.lit(0)
    for number, top in enumerate(tops[:-1], 1):
        bucket = F.when(F.col("length") > top, number).otherwise(bucket)
    placed = (measured.withColumn("bucket", bucket)
              .withColumn("padded_length", by_bucket(tops))
              .withColumn("__cell", cell_of((*keys, "length"), by_bucket([max(1, h // rows_per_cell) for h in held]))))
    inside = F.row_number().over(Window.partitionBy("bucket", "__cell").orderBy(*keys, "length")) - 1
    fits = F.greatest(F.floor(F.lit(budget) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    return (placed.withColumn("__inside", inside)
            .withColumn("batch", F.concat_ws("-", "bucket", "__cell", F.floor(F.col("__inside") / fits)))
            .withColumn("slot", (F.col("__inside") % fits).cast("int"))
            .drop("__cell", "__inside"))

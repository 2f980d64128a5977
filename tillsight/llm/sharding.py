"""Reproducible global shuffle into shards by a keyed permutation of row numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import with_row_numbers

ROUNDS = 6


def permute(numbers: np.ndarray, rows: int, seed: int) -> np.ndarray:
    """A permutation of 0 to ``rows - 1`` applied to ``numbers``.

    A balanced Feistel network permutes the smallest even-bit range that holds
    ``rows``; numbers that land outside walk along their cycle until they are
    back inside, which takes fewer than four steps on average.
    """
    half = np.uint64(max(1, (max(rows - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)
    found = np.asarray(numbers).astype(np.uint64)
    outside = np.ones(len(found), bool)
    while outside.any():
        left, right = found[outside] >> half, found[outside] & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        found[outside] = (left << half) | right
        outside = found >= np.uint64(rows)
    return found.astype(np.int64)


def shard_rows(df: DataFrame, keys: tuple[str, ...], shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0) to every row.

    Shard sizes differ by one row at most.  A row's place follows from its
    number, the row count and the seed alone, so any place can be computed
    without the data.  ``keys`` order the rows; rows equal in all of them are
    interchangeable, and null keys are keys like any other.  An empty table
    stays empty.  Columns named like the added ones are replaced.
    """
    rows = df.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), rows, seed))

    numbered = with_row_numbers(df, keys, "row_number").withColumn("__place", place("row_number"))
    return (numbered.withColumn("shard", (F.col("__place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("__place") / shards)).drop("__place"))

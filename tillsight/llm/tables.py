"""Intermediate tables and gapless row numbers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.plans.workspace import new_run_folder


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder in the session's shared checkpoint directory and read it back.

    Later jobs start from the files, so a lost executor costs a reread and not
    a recomputation, and joins see a plain scan whose skewed keys Spark can split.
    """
    spark: SparkSession = df.sparkSession
    folder = new_run_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def cell_of(keys: Sequence[str | Column], cells: int | Column) -> Column:
    """Deal rows into ``cells`` cells by a hash of ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(cells)).cast("long")


def with_row_numbers(df: DataFrame, keys: Sequence[str], name: str, rows_per_cell: int = 2_000) -> DataFrame:
    """Add ``name``, a gapless number from 0 over all rows, the same on every run over the same rows.

    Rows are dealt into hash cells of about ``rows_per_cell``, numbered inside
    their cell by ``keys`` and shifted by the rows of the cells before it, so
    no task ever sorts more than a few cells.  Rows equal in all ``keys`` are
    interchangeable.
    """
    cells = max(1, df.count() // rows_per_cell)
    dealt = df.withColumn("__cell", cell_of(keys, cells))
    before = (dealt.groupBy("__cell").count()
              .select(F.col("__cell").alias("__c"),
                      (F.sum("count").over(Window.orderBy("__cell")) - F.col("count")).alias("__before")))
    inside = F.row_number().over(Window.partitionBy("__cell").orderBy(*keys))
    return (dealt.withColumn("__inside", inside)
            .join(before, F.col("__cell") == F.col("__c"))
            .withColumn(name, F.col("__before") + F.col("__inside") - 1)
            .drop("__cell", "__c", "__before", "__inside"))

"""Table profiling: schema, missing values, shape, preview and correlations.

Each profile is one aggregate pass per table that computes every column's
figure at once, then unpivots to one row per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.marketing import safe_corr


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _per_column(name: str, df: DataFrame, agg_of, value_name: str) -> DataFrame:
    cols = df.columns
    one_row = df.agg(*[agg_of(c).cast("bigint").alias(f"c{i}") for i, c in enumerate(cols)])
    names = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"),
                               F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                               F.col(f"c{i}").alias(value_name)) for i, c in enumerate(cols)])
    return one_row.select(F.lit(name).alias("table_name"), F.explode(names).alias("s")).select(
        "table_name", "s.column_name", "s.ordinal", "s.data_type", f"s.{value_name}")


def schema_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Name, 1-based position, simple type name and non-NULL count of every column."""
    return _union_all([_per_column(n, df, lambda c: F.count(F.col(c)), "non_null")
                       for n, df in tables.items()])


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL cells per column; empty strings and 'N/A' text are values."""
    frames = [_per_column(n, df, lambda c: F.count_if(F.col(c).isNull()), "nulls")
              for n, df in tables.items()]
    return _union_all(frames).select("table_name", "column_name", "nulls")


def table_has_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """Whether any cell of each table is NULL (false for an empty table)."""
    frames = [df.agg(F.coalesce(F.bool_or(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])),
                                F.lit(False)).alias("has_nulls"))
              .select(F.lit(n).alias("table_name"), "has_nulls")
              for n, df in tables.items()]
    return _union_all(frames)


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows (repeats included) and stored columns of each table."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))
              for n, df in tables.items()]
    return _union_all(frames)


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order (ascending, NULLs last), numbered by ``position``.

    Spark plans ``orderBy`` + ``limit`` as a distributed top-n; only ``n`` rows
    per task reach the final merge.
    """
    keys = [F.col(c).asc_nulls_last() for c in order_by]
    top = df.orderBy(*keys).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*keys)).cast("int").alias("position"), *df.columns)


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, on rows where both are present.

    All pairs come from one aggregate.  The diagonal is exactly 1 unless the
    column is constant or has fewer than two values.
    """
    aggs, cells = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            name = f"r{i}_{j}"
            if i == j:
                var = F.regr_sxx(F.col(a).cast("double"), F.col(a).cast("double"))
                aggs.append(F.when(var > 0, F.lit(1.0)).alias(name))
            else:
                aggs.append(safe_corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(name))
    one_row = df.agg(*aggs)
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            name = f"r{min(i, j)}_{max(i, j)}"
            cells.append(F.struct(F.lit(a).alias("var1"), F.lit(b).alias("var2"),
                                  F.col(name).alias("correlation")))
    return one_row.select(F.explode(F.array(*cells)).alias("s")).select("s.*")

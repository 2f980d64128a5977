"""Report grids: every (row label, column label) pair of an aggregate, zero where a pair has no rows.

Grids are computed in long form.  The label set is gathered with a window over
the aggregated result, which holds one row per present pair, and each row label
is expanded by ``explode``; no join of two full tables is needed.

``write_wide`` lays a grid out as a table with a column for each label found in
the data.  Table columns must differ beyond case and can't hold every character,
so labels get column names of their own and a second table tells which is whose.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MOST_COLUMNS = 5_000  # beyond this a grid is no longer a report


def filled_pairs(long_df: DataFrame, row: str, column: str, value: str, fill=0) -> DataFrame:
    """All pairs of a present row label and a present column label, ``fill`` where absent."""
    everywhere = Window.partitionBy()
    expanded = (long_df
                .select(row, F.collect_set(column).over(everywhere).alias("_labels"))
                .dropDuplicates([row])
                .select(row, F.explode("_labels").alias(column)))
    value_type = long_df.schema[value].dataType
    return (expanded.join(long_df.select(row, column, value), [row, column], "left")
            .withColumn(value, F.coalesce(F.col(value), F.lit(fill).cast(value_type))))


def column_names(labels: list[str | None]) -> dict[str | None, str]:
    """A readable column name for each label; names that would be equal but for case get a number."""
    names, taken = {}, {"row_label"}
    for label in sorted(labels, key=lambda label: (label is None, label or "")):
        stem = "missing" if label is None else re.sub(r"\W+", "_", label).strip("_") or "blank"
        name, number = stem, 1
        while name.lower() in taken:
            number += 1
            name = f"{stem}_{number}"
        taken.add(name.lower())
        names[label] = name
    return names


def write_wide(cells: DataFrame, folder: str) -> None:
    """Write text ``cells`` (``row_label``, ``column_label``, ``cell``) as a wide table and the labels of its columns.

    ``<folder>/table`` has a row for each row label and a column for each column
    label, NULL where a pair is missing; ``<folder>/labels`` names the columns'
    labels exactly.  Labels beyond ``MOST_COLUMNS`` raise an error.
    """
    cells = cells.persist()
    try:
        labels = [r.column_label for r in cells.select("column_label").distinct().limit(MOST_COLUMNS + 1).collect()]
        if len(labels) > MOST_COLUMNS:
            raise ValueError(f"a grid of more than {MOST_COLUMNS} columns")
        names = column_names(labels)
        known = cells.sparkSession.createDataFrame([(name, label) for label, name in names.items()], "name string, label string")
        named = cells.join(F.broadcast(known), F.col("column_label").eqNullSafe(F.col("label")))
        wide = named.groupBy("row_label").pivot("name", [*names.values()]).agg(F.first("cell"))
        wide.coalesce(1).sortWithinPartitions("row_label").write.parquet(f"{folder}/table")
        known.coalesce(1).write.parquet(f"{folder}/labels")
    finally:
        cells.unpersist()


def read_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The cells of a table that ``write_wide`` wrote, every row label with every column label."""
    table, labels = spark.read.parquet(f"{folder}/table"), spark.read.parquet(f"{folder}/labels")
    columns = [c for c in table.columns if c != "row_label"]
    if not columns:
        return spark.createDataFrame([], "row_label string, column_label string, cell string")
    return (table.unpivot("row_label", columns, "name", "cell").join(F.broadcast(labels), "name")
            .select("row_label", F.col("label").alias("column_label"), "cell"))

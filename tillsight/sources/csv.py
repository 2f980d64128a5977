"""Comma-separated exports with a header row, read into typed tables.

The shop's exports are read with their declared schemas (no inference pass
over the data); ``infer=True`` is there for exploring an unknown file.  Rows
that do not fit the schema are kept apart with their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillsight.sources.tables import SCHEMAS

MISFIT = "_misfit"


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a field of the CSV files at ``path`` may hold a line break, found in one pass over their lines.

    There is none where each line is whole: without its quoted fields it has no
    quote left.  Lines with stray quotes or mixed line ends count as not whole.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    returned = F.col("value").endswith("\r")
    line = F.when(returned, F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    unquoted = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), '(^|,)"[^"]*"(?=,|$)', "$1")
    # Blank lines are skipped either way, but lines of blanks only if Spark splits the file.
    broken = unquoted.contains('"') | line.contains("\r") | ((line != "") & (F.trim(line) == ""))
    found = lines.agg(F.bool_or(broken), F.bool_or(returned) & F.bool_or(~returned)).first()
    return any(found)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, infer: bool = False,
             null_value: str = "", line_breaks: bool | None = None) -> DataFrame:
    """Read headed CSV files at ``path`` (a file, folder or glob).

    Quoted fields may hold commas, line breaks and doubled quotes.  A file whose
    fields hold line breaks is read by one task; Spark splits large files without
    any.  Which it is, a first pass over the files finds out, unless
    ``line_breaks`` tells.  Fields keep their
    text exactly (no trimming).  ``null_value`` is the text that stands for a
    missing value; with the default, empty fields are NULL, and an export that
    must keep empty text apart from NULL writes its NULLs as another marker
    such as ``\\N``.  With neither ``schema`` nor ``infer`` every column is text.
    """
    if line_breaks is None:
        line_breaks = has_line_breaks(spark, path)
    reader = (spark.read.option("header", "true").option("mode", "PERMISSIVE").option("nullValue", null_value)
              .option("multiLine", str(line_breaks).lower()).option("quote", '"').option("escape", '"')
              .option("columnNameOfCorruptRecord", MISFIT).option("columnPruning", "false")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def split_export_csv(spark: SparkSession, path: str, table: str, null_value: str = "",
                     line_breaks: bool | None = None) -> tuple[DataFrame, DataFrame]:
    """One of the shop's exports from CSV: its typed rows, and a quarantine of rows that do not fit its schema.

    The quarantine has the ``row`` as text and, as ``reason``, the columns without a usable value.
    """
    schema = SCHEMAS[table]
    rows = read_csv(spark, path, StructType([*schema.fields, StructField(MISFIT, StringType())]), null_value=null_value, line_breaks=line_breaks)
    unusable = F.concat_ws(", ", *[F.when(F.col(c).isNull(), c) for c in schema.names])
    reason = F.when(unusable == "", "more fields than columns").otherwise(F.concat(F.lit("no usable value: "), unusable))
    # Spark refuses to tell misfits in a query that reads no other column, such as a count; this reads them all.
    parsed = unusable >= ""
    return (rows.filter(F.col(MISFIT).isNull() & parsed).select(*schema.names),
            rows.filter(F.col(MISFIT).isNotNull() & parsed).select(reason.alias("reason"), F.col(MISFIT).alias("row")))


def read_export_csv(spark: SparkSession, path: str, table: str, null_value: str = "", line_breaks: bool | None = None) -> DataFrame:
    """The typed rows of one of the shop's exports (``online_sales``, ``discount_coupon``, ...)."""
    return split_export_csv(spark, path, table, null_value, line_breaks)[0]


def read_export_folder(spark: SparkSession, folder: str, tables: list[str],
                       null_value: str = "", line_breaks: bool | None = None) -> dict[str, DataFrame]:
    """Exports stored as ``<folder>/<table>.csv`` (a file or a folder of part files)."""
    return {t: read_export_csv(spark, f"{folder.rstrip('/')}/{t}.csv", t, null_value, line_breaks) for t in tables}

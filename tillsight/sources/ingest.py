"""Validation of raw exports: typed tables plus a quarantine of unusable rows.

``split_*`` functions return ``(clean, quarantine)`` from one lazy plan; the
quarantine keeps the original columns and adds ``reason``.

``write_*`` jobs persist both in a single pass over the input: every row is
flagged with ``status`` (``valid`` or ``quarantined``) and the output is
partitioned by it, so ``<folder>/status=valid`` holds the typed table and
``<folder>/status=quarantined`` the rejected rows with their original text.
``read_*`` functions pick a side with a partition filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from tillsight.functions.dates import US_DATE_PATTERN, parse_us_date
from tillsight.sources.tables import CUSTOMERS_SCHEMA, SALES_SCHEMA, SPEND_SCHEMA

VALID, QUARANTINED = "valid", "quarantined"
SALES_COLUMNS = SALES_SCHEMA.fieldNames()
SPEND_COLUMNS = ["Date", "Offline_Spend", "Online_Spend", "Marketing_Spend_Total"]


def date_problem(text_col: str) -> F.Column:
    """Why a month/day/year date text is unusable, or NULL when it is a real day."""
    text = F.col(text_col)
    return (F.when(text.isNull(), F.lit("missing date"))
            .when(text == "", F.lit("empty date"))
            .when(~text.rlike(US_DATE_PATTERN), F.lit("not month/day/year text"))
            .when(parse_us_date(text).isNull(), F.lit("not a calendar day")))


def _status(reason: F.Column) -> F.Column:
    return F.when(reason.isNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINED))


# ---------------------------------------------------------------- sales


def flag_sales(raw_sales: DataFrame) -> DataFrame:
    """Every raw row with its parsed date, the original date text, ``reason`` and ``status``."""
    return (raw_sales
            .withColumn("Transaction_Date_text", F.col("Transaction_Date"))
            .withColumn("reason", date_problem("Transaction_Date"))
            .withColumn("Transaction_Date", parse_us_date("Transaction_Date"))
            .withColumn("status", _status(F.col("reason"))))


def split_sales(raw_sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed sales lines with a real ``Transaction_Date``, and the quarantined rest.

    Repeated rows are kept once per occurrence, text is kept exactly, and the
    two outputs together hold every input row.
    """
    parsed = parse_us_date("Transaction_Date")
    clean = raw_sales.withColumn("Transaction_Date", parsed).filter(F.col("Transaction_Date").isNotNull())
    quarantine = raw_sales.filter(parsed.isNull()).withColumn("reason", date_problem("Transaction_Date"))
    return clean, quarantine


def valid_sales(raw_sales: DataFrame) -> DataFrame:
    """Sales lines whose date text is a real month/day/year date, with the date parsed."""
    return split_sales(raw_sales)[0]


def flagged_sales_schema() -> StructType:
    fields = [StructField(f.name, DateType() if f.name == "Transaction_Date" else f.dataType)
              for f in SALES_SCHEMA.fields]
    return StructType(fields + [StructField("Transaction_Date_text", StringType()),
                                StructField("reason", StringType()), StructField("status", StringType())])


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes that start inside keep a file open for each side instead of sorting a task's rows by it.

    The sort would hold all rows of a task in memory.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "8")  # more than there are sides
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_flagged(flagged: DataFrame, folder: str) -> None:
    """Write flagged rows partitioned by ``status``; the folder must not exist yet."""
    with unsorted_writes(flagged.sparkSession):
        flagged.write.mode("errorifexists").partitionBy("status").parquet(folder)


def read_side(spark: SparkSession, folder: str, schema: StructType, status: str) -> DataFrame:
    """One side of a flagged table by partition filter; an empty side reads as no rows."""
    return spark.read.schema(schema).parquet(folder).filter(F.col("status") == status).drop("status")


def write_sales(raw_sales: DataFrame, folder: str) -> None:
    """Validate and write the sales export in one pass: typed lines and quarantine."""
    write_flagged(flag_sales(raw_sales), folder)


def read_typed_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_side(spark, folder, flagged_sales_schema(), VALID).select(*SALES_COLUMNS)


def read_sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_side(spark, folder, flagged_sales_schema(), QUARANTINED)
    return rows.select(*[F.col("Transaction_Date_text").alias(c) if c == "Transaction_Date" else F.col(c)
                         for c in SALES_COLUMNS], "reason")

# ---------------------------------------------------------------- spend


def flag_spend(raw_spend: DataFrame) -> DataFrame:
    """Daily spend rows flagged: unusable date text, or a day that appears more than once.

    Both rows of a repeated day are quarantined, since neither can be trusted
    over the other.  The repeat check is a grouped count joined back on the
    day (the table holds one row per calendar day).
    """
    parsed = raw_spend.withColumn("_date", parse_us_date("Date"))
    copies = (parsed.filter(F.col("_date").isNotNull()).groupBy("_date")
              .agg(F.count(F.lit(1)).alias("_copies")))
    reason = F.coalesce(date_problem("Date"),
                        F.when(F.col("_copies") > 1, F.lit("date appears more than once")))
    return (parsed.join(copies, "_date", "left")
            .withColumn("Date_text", F.col("Date"))
            .withColumn("reason", reason)
            .withColumn("Date", F.col("_date"))
            .withColumn("Marketing_Spend_Total", F.col("Offline_Spend") + F.col("Online_Spend"))
            .withColumn("status", _status(F.col("reason")))
            .drop("_date", "_copies"))


def split_spend(raw_spend: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed daily spend with ``Marketing_Spend_Total``, and the quarantined rest."""
    flagged = flag_spend(raw_spend)
    clean = flagged.filter(F.col("status") == VALID).select(*SPEND_COLUMNS)
    quarantine = flagged.filter(F.col("status") == QUARANTINED).select(
        F.col("Date_text").alias("Date"), "Offline_Spend", "Online_Spend", "reason")
    return clean, quarantine


def valid_spend(raw_spend: DataFrame) -> DataFrame:
    return split_spend(raw_spend)[0]


def flagged_spend_schema() -> StructType:
    return StructType([StructField("Date", DateType()), SPEND_SCHEMA["Offline_Spend"], SPEND_SCHEMA["Online_Spend"],
                       StructField("Date_text", StringType()), StructField("reason", StringType()),
                       StructField("Marketing_Spend_Total", DoubleType()), StructField("status", StringType())])


def write_spend(raw_spend: DataFrame, folder: str) -> None:
    write_flagged(flag_spend(raw_spend), folder)


def read_typed_spend(spark: SparkSession, folder: str) -> DataFrame:
    return read_side(spark, folder, flagged_spend_schema(), VALID).select(*SPEND_COLUMNS)


def read_spend_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return read_side(spark, folder, flagged_spend_schema(), QUARANTINED).select(
        F.col("Date_text").alias("Date"), "Offline_Spend", "Online_Spend", "reason")

# ---------------------------------------------------------------- customers


def flag_customers(raw_customers: DataFrame) -> DataFrame:
    """Register rows flagged when the key is missing or repeated.

    The key check is a grouped count joined back on the key, so it stays a
    distributed aggregate however large the register grows.
    """
    key_counts = (raw_customers.filter(F.col("CustomerID").isNotNull())
                  .groupBy("CustomerID").agg(F.count(F.lit(1)).alias("_copies")))
    reason = (F.when(F.col("CustomerID").isNull(), F.lit("missing CustomerID"))
              .when(F.col("_copies") > 1, F.lit("repeated CustomerID")))
    return (raw_customers.join(key_counts, "CustomerID", "left")
            .withColumn("reason", reason).withColumn("status", _status(F.col("reason")))
            .drop("_copies"))


def split_customers(raw_customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers whose key is present and unique, and the quarantined rest."""
    flagged = flag_customers(raw_customers)
    cols = CUSTOMERS_SCHEMA.fieldNames()
    return (flagged.filter(F.col("status") == VALID).select(*cols),
            flagged.filter(F.col("status") == QUARANTINED).select(*cols, "reason"))


def flagged_customers_schema() -> StructType:
    return StructType(CUSTOMERS_SCHEMA.fields + [StructField("reason", StringType()),
                                                 StructField("status", StringType())])


def write_customers(raw_customers: DataFrame, folder: str) -> None:
    write_flagged(flag_customers(raw_customers), folder)


def read_typed_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_side(spark, folder, flagged_customers_schema(), VALID).select(*CUSTOMERS_SCHEMA.fieldNames())


def read_customers_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return read_side(spark, folder, flagged_customers_schema(), QUARANTINED).select(
        *CUSTOMERS_SCHEMA.fieldNames(), "reason")

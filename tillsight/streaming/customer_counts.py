"""Monthly active, new and one-time customers maintained from a stream of sales files.

Spark's state store counts lines per customer and month, without a watermark.
That is all that the reports need: a customer is new in the first of their
months, and a one-time customer while all their months together have one line.
So a line that arrives late, however late, moves its customer's first month or
ends their being a one-time customer, and corrects months already reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructType

from tillsight.sources.ingest import VALID
from tillsight.streaming import keyed_table
from tillsight.streaming.priced_lines import priced_stream

CUSTOMER_MONTHS = StructType().add("CustomerID", LongType()).add("Month", DateType()).add("lines", LongType())
KEYS = ["CustomerID", "Month"]


def start_customer_counts(spark: SparkSession, landing: str, table: str, checkpoint: str, tax: DataFrame, coupons: DataFrame,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start to count the lines of every file that has arrived."""
    lines = priced_stream(spark, landing, tax, coupons, max_files_per_trigger).filter(F.col("status") == VALID)
    return (lines.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("lines"))
            .writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda changed, batch_id: keyed_table.append_changes(changed, f"{table}/customer_months", batch_id))
            .trigger(availableNow=True).start())


def monthly_counts(customer_months: DataFrame) -> DataFrame:
    """``active_customers``, ``new_customers`` and ``one_time_customers`` of every month with lines.

    A customer has one row a month, so the window over each stays small.
    """
    customer = Window.partitionBy("CustomerID")
    is_first = F.col("Month") == F.col("first_month")
    return (customer_months
            .withColumn("first_month", F.min("Month").over(customer)).withColumn("all_lines", F.sum("lines").over(customer))
            .groupBy("Month").agg(F.count(F.lit(1)).alias("active_customers"), F.count_if(is_first).alias("new_customers"),
                                  F.count_if(is_first & (F.col("all_lines") == 1)).alias("one_time_customers")))


def run_customer_counts(spark: SparkSession, landing: str, table: str, checkpoint: str, tax: DataFrame, coupons: DataFrame,
                        max_files_per_trigger: int | None = None) -> None:
    """Count every file that has arrived, write the monthly counts anew, and stop."""
    start_customer_counts(spark, landing, table, checkpoint, tax, coupons, max_files_per_trigger).awaitTermination()
    keyed_table.fold(spark, f"{table}/customer_months", CUSTOMER_MONTHS, KEYS)
    counts = monthly_counts(keyed_table.read_current(spark, f"{table}/customer_months", CUSTOMER_MONTHS, KEYS))
    keyed_table.replace(counts, f"{table}/counts")


def read_customer_counts(spark: SparkSession, table: str) -> DataFrame:
    """The monthly counts as of the last complete run."""
    return keyed_table.read_replaced(spark, f"{table}/counts")

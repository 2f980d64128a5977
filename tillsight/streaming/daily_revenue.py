"""Daily revenue maintained from a stream of sales files, with late lines updating their own day.

The stream is priced as in ``priced_lines`` and aggregated per
``Transaction_Date`` with Spark's state store, without a watermark: a line
dated long before the others still adds to its own day, and state holds one
row per calendar day, so it stays small.  Each micro-batch emits the days it
changed (update mode) to a ``keyed_table``, where totals are neither lost nor
doubled by restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StructType

from tillsight.sources.ingest import VALID
from tillsight.streaming import keyed_table
from tillsight.streaming.priced_lines import priced_stream

TOTALS = StructType().add("Transaction_Date", DateType()).add("Total_Invoice", DoubleType()).add("lines", LongType())
KEYS = ["Transaction_Date"]


def daily_totals_stream(spark: SparkSession, landing: str, tax: DataFrame, coupons: DataFrame,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming per-day totals (Invoice sum and line count) of the valid priced lines."""
    lines = priced_stream(spark, landing, tax, coupons, max_files_per_trigger).filter(F.col("status") == VALID)
    return lines.groupBy("Transaction_Date").agg(F.sum("Invoice").alias("Total_Invoice"),
                                                 F.count(F.lit(1)).alias("lines"))


def start_daily_revenue(spark: SparkSession, landing: str, table: str, checkpoint: str, tax: DataFrame, coupons: DataFrame,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start to fold every file that has arrived into the daily totals."""
    stream = daily_totals_stream(spark, landing, tax, coupons, max_files_per_trigger)
    return (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda changed, batch_id: keyed_table.append_changes(changed, table, batch_id))
            .trigger(availableNow=True).start())


def run_daily_revenue(spark: SparkSession, landing: str, table: str, checkpoint: str, tax: DataFrame, coupons: DataFrame,
                      max_files_per_trigger: int | None = None) -> None:
    """Fold every file that has arrived into the daily totals, tidy the table of changes, and stop."""
    start_daily_revenue(spark, landing, table, checkpoint, tax, coupons, max_files_per_trigger).awaitTermination()
    keyed_table.fold(spark, table, TOTALS, KEYS)


def read_daily_revenue(spark: SparkSession, table: str) -> DataFrame:
    """Current revenue and number of lines of each day."""
    return keyed_table.read_current(spark, table, TOTALS, KEYS)

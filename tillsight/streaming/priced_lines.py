"""Incremental pricing: new sales files become priced lines exactly once, across stops and restarts.

A file stream source reads new Parquet files from a landing folder; each line
is validated and priced against the tax and coupon lookups (a stream-static
join with small tables) and appended to a Parquet file sink partitioned by
``status``.  The source's checkpoint records which files each micro-batch
took, and the sink's commit log records which batches were written, so after
a restart unfinished batches are redone and finished ones are never added
again.  Readers of the sink folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.operators.pricing import PRICED_COLUMNS, price_flagged_lines
from tillsight.sources.ingest import QUARANTINED, SALES_COLUMNS, VALID, flag_sales, unsorted_writes
from tillsight.sources.tables import SALES_SCHEMA

SINK_COLUMNS = PRICED_COLUMNS + ["Transaction_Date_text", "reason", "status"]


def priced_stream(spark: SparkSession, landing: str, tax: DataFrame, coupons: DataFrame,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of flagged, priced lines from Parquet files anywhere under ``landing``."""
    reader = spark.readStream.schema(SALES_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.parquet(landing)
    return price_flagged_lines(flag_sales(raw), tax, coupons).select(*SINK_COLUMNS)


def start_incremental_pricing(spark: SparkSession, landing: str, table: str, checkpoint: str, tax: DataFrame, coupons: DataFrame,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start to price every file that has arrived in ``landing``."""
    with unsorted_writes(spark):
        return (priced_stream(spark, landing, tax, coupons, max_files_per_trigger)
                .writeStream.format("parquet").partitionBy("status")
                .option("path", table).option("checkpointLocation", checkpoint)
                .outputMode("append").trigger(availableNow=True).start())


def run_incremental_pricing(spark: SparkSession, landing: str, table: str, checkpoint: str,
                            tax: DataFrame, coupons: DataFrame,
                            max_files_per_trigger: int | None = None) -> None:
    """Process every file that has arrived in ``landing`` and stop (one catch-up run).

    Call it after each delivery, or after a crash; progress lives in
    ``checkpoint`` so each file is applied at most once.
    """
    start_incremental_pricing(spark, landing, table, checkpoint, tax, coupons, max_files_per_trigger).awaitTermination()


def read_priced_lines(spark: SparkSession, table: str) -> DataFrame:
    """The priced lines committed to the sink so far."""
    rows = spark.read.parquet(table)
    return rows.filter(F.col("status") == VALID).select(*PRICED_COLUMNS)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Rows with unusable dates, with their original columns and the reason."""
    rows = spark.read.parquet(table).filter(F.col("status") == QUARANTINED)
    return rows.select(*[F.col("Transaction_Date_text").alias(c) if c == "Transaction_Date" else F.col(c)
                         for c in SALES_COLUMNS], "reason")

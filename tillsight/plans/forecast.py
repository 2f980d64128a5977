"""Which customers are likely to buy again, for campaign targeting."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import forecast as ops
from tillsight.plans.workspace import current_run, new_run_folder, record_complete
from tillsight.sources.ingest import valid_sales
from tillsight.sources.tables import read_sales

REPURCHASE_FORECAST = "repurchase_forecast"


def repurchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer by how likely they are to buy again within 90 days, now and 90 days ago.

    ``bought`` tells for the earlier scores who did, and is NULL for the current
    ones.  The run also writes ``quality``: how well the earlier scores order the
    customers, beside ordering them by their number of orders.
    """
    sales = valid_sales(read_sales(spark, data_dir)).select("CustomerID", "Transaction_ID", "Transaction_Date")
    latest = sales.agg(F.max("Transaction_Date")).first()[0]
    folder = new_run_folder(spark, REPURCHASE_FORECAST)
    columns = "as_of date, CustomerID bigint, score double, order_count bigint, bought boolean"
    if latest is None:
        scores = spark.createDataFrame([], columns)
    else:
        test = latest - timedelta(days=ops.HORIZON_DAYS)
        days = [latest, test, test - timedelta(days=ops.HORIZON_DAYS)]
        ops.customer_states(sales, days).write.parquet(f"{folder}/states")
        states = spark.read.parquet(f"{folder}/states")
        now = ops.repurchase_scores(states, latest).withColumn("bought", F.lit(None).cast("boolean"))
        scores = now.unionByName(ops.repurchase_scores(states, test))
    scores.write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    quality = [ops.roc_area(scores, column, "bought").select(F.lit(column).alias("ordered_by"), F.col("area").alias("roc_area"))
               for column in ("score", "order_count")]
    quality[0].unionByName(quality[1]).coalesce(1).write.parquet(f"{folder}/quality")
    record_complete(spark, REPURCHASE_FORECAST, folder)
    return scores.drop("order_count")


def current_forecast_quality(spark: SparkSession) -> DataFrame:
    """``roc_area`` of the newest forecast's test scores, and of ordering customers by their number of orders."""
    return spark.read.parquet(f"{current_run(spark, REPURCHASE_FORECAST)}/quality")

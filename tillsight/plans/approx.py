"""Fast estimates for very large histories: sketch-based distinct counts and quantiles.

Both aggregates merge fixed-size sketches (HyperLogLog and Greenwald-Khanna
summaries) across tasks, so memory per month stays bounded however many lines
it holds, unlike exact distinct counts and percentiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.plans.inputs import priced_lines

# 2^14 registers: about 0.8% standard error, and as good as exact for the few customers of a small month.
DISTINCT_LOG_REGISTERS = 14
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return (priced_lines(spark, data_dir).groupBy("Month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("CustomerID", DISTINCT_LOG_REGISTERS)).alias("active_customers_estimate")))


def approx_invoice_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    q = F.percentile_approx("Invoice", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (priced_lines(spark, data_dir).groupBy("Month")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("Month", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q75")))

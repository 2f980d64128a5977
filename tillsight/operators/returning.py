"""How many customers of one period came back in another, from small summaries saved once per month.

A summary is a theta sketch: the customers with the smallest hashes, which can be
merged and intersected.  It is exact for up to 32,768 customers.  Beyond that the
number that two periods share is off by less than 0.3 % of the customers active in
either, as a standard error, so 2 % is over seven of these.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import month_start

LOG_ENTRIES = 15


def monthly_summaries(sales: DataFrame) -> DataFrame:
    """``Month`` and ``customers``, the mergeable summary of the customers with a line in it."""
    return sales.groupBy(month_start("Transaction_Date").alias("Month")).agg(F.theta_sketch_agg("CustomerID", LOG_ENTRIES).alias("customers"))


def returning_by_month(summaries: DataFrame) -> DataFrame:
    """For each two months, the estimated number of customers active in both."""
    numbered = summaries.withColumn("at", F.row_number().over(Window.orderBy("Month")))  # a row per calendar month
    later = numbered.select(F.col("at").alias("later_at"), F.col("Month").alias("later_month"), F.col("customers").alias("later"))
    earlier = (numbered.withColumn("last", F.max("at").over(Window.partitionBy())).where("at < last")
               .withColumn("later_at", F.explode(F.sequence(F.col("at") + 1, F.col("last")))))
    both = F.theta_sketch_estimate(F.theta_intersection("customers", "later"))
    return earlier.join(later, "later_at").select(F.col("Month").alias("earlier_month"), "later_month", both.alias("returning_customers"))


def returning_between(summaries: DataFrame, earlier: Sequence[date], later: Sequence[date]) -> DataFrame:
    """One row with the customers of the ``earlier`` and of the ``later`` months, and those active in both periods."""
    def merged(months: Sequence[date]):
        return F.theta_union_agg(F.when(F.col("Month").isin(*months), F.col("customers")), LOG_ENTRIES)

    periods = summaries.agg(merged(earlier).alias("a"), merged(later).alias("b"))
    return periods.select(F.theta_sketch_estimate("a").alias("earlier_customers"), F.theta_sketch_estimate("b").alias("later_customers"),
                          F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("returning_customers"))

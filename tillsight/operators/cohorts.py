"""Acquisition cohorts: customers grouped by the month of their first purchase.

Lines are rolled up to one row per customer and month before the cohort is
attached, so the per-customer window sees at most one row per month even for
the largest buyer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import month_start
from tillsight.operators.grids import filled_pairs


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """``(CustomerID, CohortMonth)``: first day of the month of the earliest purchase."""
    return lines.groupBy("CustomerID").agg(month_start(F.min("Transaction_Date")).alias("CohortMonth"))


def customer_months(lines: DataFrame) -> DataFrame:
    """One row per (customer, month) with lines and revenue, plus the customer's ``CohortMonth``."""
    months = lines.groupBy("CustomerID", "Month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Invoice").alias("revenue"))
    return months.withColumn("CohortMonth", F.min("Month").over(Window.partitionBy("CustomerID")))


def cohort_activity(lines: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort, calendar month)."""
    return (customer_months(lines).groupBy("CohortMonth", "Month")
            .agg(F.count(F.lit(1)).alias("customers")))


def cohort_revenue(lines: DataFrame) -> DataFrame:
    """Lines, revenue and revenue per active customer per (cohort, calendar month)."""
    return (customer_months(lines).groupBy("CohortMonth", "Month")
            .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"),
                 F.count(F.lit(1)).alias("_customers"))
            .withColumn("revenue_per_customer", F.col("revenue") / F.col("_customers"))
            .drop("_customers"))


def cohort_matrix(lines: DataFrame) -> DataFrame:
    """Every cohort against every calendar month with sales, 0 where the cohort was inactive."""
    return filled_pairs(cohort_activity(lines), "CohortMonth", "Month", "customers", 0)


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Each matrix cell as a percent of the cohort's size (its count in its own month)."""
    matrix = cohort_matrix(lines)
    size = F.max(F.when(F.col("Month") == F.col("CohortMonth"), F.col("customers"))).over(
        Window.partitionBy("CohortMonth"))
    return matrix.select("CohortMonth", "Month",
                         F.try_divide(F.col("customers") * 100.0, size).alias("retention_pct"))


def cohort_retention_first_period(lines: DataFrame) -> DataFrame:
    """Matrix cells as a percent of the cohort's count in the grid's first month.

    This is the shop's original denominator: it is 0 for every cohort but the
    first, whose rows are therefore NULL.
    """
    matrix = cohort_matrix(lines)
    first_month = F.min("Month").over(Window.partitionBy())
    base = F.max(F.when(F.col("Month") == F.col("_first"), F.col("customers"))).over(
        Window.partitionBy("CohortMonth"))
    pct = F.when(F.col("_base") != 0, F.col("customers") * 100.0 / F.col("_base"))
    return (matrix.withColumn("_first", first_month).withColumn("_base", base)
            .select("CohortMonth", "Month", pct.alias("retention_pct")))

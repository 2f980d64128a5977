"""Sales lines rolled up once, as input for many reports.

A rolled-up row stands for as many lines as its column ``lines`` says and holds
their sums and first day.  Reports that add up amounts or
look for distinct customers take it in place of lines.  Those
that also count lines are told the column as ``weight``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_count(weight: str | None = None, where: Column | None = None) -> Column:
    """Number of lines (matching ``where``); with ``weight`` each input row stands for that many."""
    if weight is None:
        return F.count(F.lit(1)) if where is None else F.count_if(where)
    return F.sum(weight) if where is None else F.sum(F.when(where, F.col(weight)).otherwise(0))


def customer_months(lines: DataFrame) -> DataFrame:
    """One row per customer and month, with the smallest order id."""
    return lines.groupBy("CustomerID", "Month").agg(
        line_count().alias("lines"), F.min("Transaction_Date").alias("Transaction_Date"),
        F.min("Transaction_ID").alias("Transaction_ID"), F.sum("Invoice").alias("Invoice"))


def product_months(lines: DataFrame) -> DataFrame:
    """One row per product description, category, coupon status and month."""
    return lines.groupBy("Month", "Product_Category", "Product_Description", "Coupon_Status").agg(
        line_count().alias("lines"), F.min("Transaction_Date").alias("Transaction_Date"),
        F.sum("Quantity").alias("Quantity"), F.sum("Invoice").alias("Invoice"))

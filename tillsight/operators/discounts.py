"""Coupon and discount reports.

Two splits appear: by coupon *status* (``Used``, ``Not Used``, ``Clicked``,
compared as exact text) and by *active discount* (a ``Used`` line whose
month and category had no coupon is undiscounted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.customers import customer_day_rollup
from tillsight.operators.grids import filled_pairs
from tillsight.operators.pricing import invoice_expr
from tillsight.operators.rollups import line_count


def invoice_by_coupon_status(lines: DataFrame) -> DataFrame:
    return (lines.filter(F.col("Coupon_Status").isNotNull()).groupBy("Coupon_Status")
            .agg(F.sum("Invoice").alias("total_invoice")))


def mean_invoice_by_coupon_status(lines: DataFrame) -> DataFrame:
    return (lines.filter(F.col("Coupon_Status").isNotNull()).groupBy("Coupon_Status")
            .agg(F.avg("Invoice").alias("mean_invoice"), F.count(F.lit(1)).alias("lines")))


def coupon_order_comparison(lines: DataFrame, weight: str | None = None) -> DataFrame:
    """Monthly lines without (``Not Used``) and with (``Used``) a coupon; other statuses count in neither."""
    status = F.col("Coupon_Status")
    return lines.groupBy("Month").agg(
        line_count(weight, status == "Not Used").alias("Order_Without_Coupon"),
        line_count(weight, status == "Used").alias("Order_With_Coupon"))


def discount_label(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "Discount", F.when(F.col("Discount_pct_active") > 0, F.lit("With Discount"))
        .otherwise(F.lit("Without Discount")))


def invoice_by_discount_label(lines: DataFrame) -> DataFrame:
    return (discount_label(lines).groupBy("Month", "Discount")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("Invoice").alias("total_invoice"),
                 F.avg("Invoice").alias("mean_invoice")))


def new_customer_share_by_coupon(lines: DataFrame) -> DataFrame:
    """Per month and status, the share of lines bought on the customer's first day.

    Lines are rolled up per customer, day and status first, so the first-day
    window never holds more than a few rows per customer and day.  Lines
    without a status are in no share, but their day can be the first.
    """
    days = customer_day_rollup(lines, "Month", "Coupon_Status", lines=F.count(F.lit(1))).filter(
        F.col("Coupon_Status").isNotNull())
    shares = days.groupBy("Month", "Coupon_Status").agg(
        (F.sum(F.when(F.col("is_first_day"), F.col("lines")).otherwise(0)) / F.sum("lines"))
        .alias("new_share"))
    return filled_pairs(shares, "Month", "Coupon_Status", "new_share", 0.0)


def discount_cost_by_month_category(lines: DataFrame) -> DataFrame:
    """Revenue given up to coupons per month and category, beside gross and net invoice."""
    gross = invoice_expr("_no_discount")
    costed = lines.withColumn("_no_discount", F.lit(0)).withColumn("_gross", gross)
    out = costed.groupBy("Month", "Product_Category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("Discount_pct_active") > 0).alias("discounted_lines"),
        F.sum("Invoice").alias("invoice"),
        F.sum("_gross").alias("gross_invoice"))
    return out.withColumn("discount_value", F.greatest(F.col("gross_invoice") - F.col("invoice"), F.lit(0.0)))


def coupon_usage_by_category(sales: DataFrame) -> DataFrame:
    """Lines per category and coupon status, and each status's share of the category."""
    counts = (sales.filter(F.col("Coupon_Status").isNotNull())
              .groupBy("Product_Category", "Coupon_Status").agg(F.count(F.lit(1)).alias("lines")))
    total = F.sum("lines").over(Window.partitionBy("Product_Category"))
    return counts.withColumn("share", F.col("lines") / total)


def distinct_months(lines: DataFrame) -> DataFrame:
    return lines.select("Month").distinct()

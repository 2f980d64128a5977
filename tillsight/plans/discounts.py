"""Coupon and discount reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import month_start
from tillsight.operators import discounts as ops
from tillsight.plans.inputs import priced_lines
from tillsight.plans.sql_common import VALID_SALES_CTE, with_lines
from tillsight.sources.ingest import valid_sales
from tillsight.sources.tables import read_sales


def total_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand total of invoice value, rounded to cents half to even."""
    return priced_lines(spark, data_dir).agg(F.bround(F.sum("Invoice"), 2).alias("total_invoice"))


TOTAL_INVOICE_SQL = with_lines("SELECT round_even(sum(Invoice), 2) AS total_invoice FROM lines")


def invoice_by_coupon_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.invoice_by_coupon_status(priced_lines(spark, data_dir))


INVOICE_BY_COUPON_STATUS_SQL = with_lines(
    "SELECT Coupon_Status, sum(Invoice) AS total_invoice FROM lines WHERE Coupon_Status IS NOT NULL GROUP BY 1")


def mean_invoice_by_coupon_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.mean_invoice_by_coupon_status(priced_lines(spark, data_dir))


MEAN_INVOICE_BY_COUPON_STATUS_SQL = with_lines(
    "SELECT Coupon_Status, avg(Invoice) AS mean_invoice, count(*) AS lines FROM lines "
    "WHERE Coupon_Status IS NOT NULL GROUP BY 1")


def coupon_order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.coupon_order_comparison(priced_lines(spark, data_dir))


COUPON_ORDER_COMPARISON_SQL = with_lines("""
SELECT Month, count(*) FILTER (WHERE Coupon_Status = 'Not Used') AS Order_Without_Coupon,
       count(*) FILTER (WHERE Coupon_Status = 'Used') AS Order_With_Coupon
FROM lines GROUP BY Month""")


def invoice_by_discount_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.invoice_by_discount_label(priced_lines(spark, data_dir))


INVOICE_BY_DISCOUNT_LABEL_SQL = with_lines("""
SELECT Month, CASE WHEN Discount_pct_active > 0 THEN 'With Discount' ELSE 'Without Discount' END AS Discount,
       count(*) AS lines, sum(Invoice) AS total_invoice, avg(Invoice) AS mean_invoice
FROM lines GROUP BY 1, 2""")


def new_customer_share_by_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.new_customer_share_by_coupon(priced_lines(spark, data_dir))


NEW_CUSTOMER_SHARE_BY_COUPON_SQL = with_lines("").rstrip() + """,
flagged AS (
  SELECT * FROM (
    SELECT *, Transaction_Date = min(Transaction_Date) OVER (PARTITION BY CustomerID) AS is_new FROM lines)
  WHERE Coupon_Status IS NOT NULL
)
SELECT m.Month, s.Coupon_Status,
       coalesce(avg(CASE WHEN f.is_new THEN 1.0 ELSE 0.0 END), 0.0) AS new_share
FROM (SELECT DISTINCT Month FROM flagged) m CROSS JOIN (SELECT DISTINCT Coupon_Status FROM flagged) s
LEFT JOIN flagged f ON f.Month = m.Month AND f.Coupon_Status = s.Coupon_Status
GROUP BY 1, 2"""


def discount_cost_by_month_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.discount_cost_by_month_category(priced_lines(spark, data_dir))


DISCOUNT_COST_BY_MONTH_CATEGORY_SQL = with_lines("""
SELECT Month, Product_Category, count(*) AS lines,
       count(*) FILTER (WHERE Discount_pct_active > 0) AS discounted_lines,
       sum(Invoice) AS invoice,
       sum(Quantity * Avg_Price * (1 - 0 / 100) * (1 + GST) + Delivery_Charges) AS gross_invoice,
       greatest(sum(Quantity * Avg_Price * (1 - 0 / 100) * (1 + GST) + Delivery_Charges) - sum(Invoice), 0.0)
         AS discount_value
FROM lines GROUP BY 1, 2""")


def coupon_usage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.coupon_usage_by_category(valid_sales(read_sales(spark, data_dir)))


COUPON_USAGE_BY_CATEGORY_SQL = f"""WITH {VALID_SALES_CTE}
SELECT Product_Category, Coupon_Status, count(*) AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY Product_Category) AS share
FROM valid WHERE Coupon_Status IS NOT NULL GROUP BY 1, 2"""


def distinct_months(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = valid_sales(read_sales(spark, data_dir))
    return sales.select(month_start("Transaction_Date").alias("Month")).distinct()


DISTINCT_MONTHS_SQL = f"""WITH {VALID_SALES_CTE}
SELECT DISTINCT CAST(date_trunc('month', Transaction_Date) AS DATE) AS Month FROM valid"""

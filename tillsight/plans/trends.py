"""Revenue over time, weekday, category, region and season; best-selling products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.formatting import dollar_text
from tillsight.operators import trends as ops
from tillsight.operators.grids import filled_pairs
from tillsight.operators.regression import seasonal_parts
from tillsight.plans.inputs import customers, priced_lines
from tillsight.plans.sql_common import with_lines

_SEASON_SQL = ("CASE WHEN month(Transaction_Date) IN (12, 1, 2) THEN 'Winter' "
               "WHEN month(Transaction_Date) IN (3, 4, 5) THEN 'Spring' "
               "WHEN month(Transaction_Date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END")


def invoice_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.invoice_trend(priced_lines(spark, data_dir))


INVOICE_TREND_SQL = with_lines("SELECT Transaction_Date, Invoice FROM lines")


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weekday_sales(priced_lines(spark, data_dir))


WEEKDAY_SALES_SQL = with_lines("""
SELECT strftime(Transaction_Date, '%A') AS Day_of_Week, CAST(isodow(Transaction_Date) AS INTEGER) AS day_order,
       sum(Invoice) AS Invoice, count(DISTINCT Transaction_ID) AS Transactions
FROM lines GROUP BY 1, 2""")


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_by_category(priced_lines(spark, data_dir))


REVENUE_BY_CATEGORY_SQL = with_lines("""
SELECT m.Month, c.Product_Category, coalesce(sum(l.Invoice), 0.0) AS revenue
FROM (SELECT DISTINCT Month FROM lines) m CROSS JOIN (SELECT DISTINCT Product_Category FROM lines) c
LEFT JOIN lines l ON l.Month = m.Month AND l.Product_Category = c.Product_Category
GROUP BY 1, 2""")


def revenue_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's daily revenue as trend, weekday part, time-of-year part and remainder.

    Every category has a row for each day on which the shop sold anything.
    """
    lines = priced_lines(spark, data_dir)
    daily = lines.groupBy("Transaction_Date", "Product_Category").agg(F.sum("Invoice").alias("revenue"))
    grid = filled_pairs(daily, "Transaction_Date", "Product_Category", "revenue", 0.0)
    return seasonal_parts(grid, "Product_Category", "Transaction_Date", "revenue")


def revenue_by_category_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = ops.revenue_by_category(priced_lines(spark, data_dir))
    return grid.select("Month", "Product_Category", dollar_text(F.col("revenue")).alias("revenue_text"))


REVENUE_BY_CATEGORY_FORMATTED_SQL = with_lines("""
SELECT Month, Product_Category, '$' || format('{:,.2f}', revenue) AS revenue_text FROM (
SELECT m.Month, c.Product_Category, coalesce(sum(l.Invoice), 0.0) AS revenue
FROM (SELECT DISTINCT Month FROM lines) m CROSS JOIN (SELECT DISTINCT Product_Category FROM lines) c
LEFT JOIN lines l ON l.Month = m.Month AND l.Product_Category = c.Product_Category
GROUP BY 1, 2)""")


def revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_by_location(priced_lines(spark, data_dir), customers(spark, data_dir))


def revenue_by_location_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month by region revenue grid as dollar text."""
    grid = revenue_by_location(spark, data_dir)
    return grid.select("Month", "Location", dollar_text(F.col("revenue")).alias("revenue_text"))


_LOCATED = """,
located AS (
  SELECT l.*, c.Location FROM lines l JOIN customer_data c ON l.CustomerID = c.CustomerID
  WHERE c.Location IS NOT NULL
)"""

REVENUE_BY_LOCATION_SQL = with_lines("").rstrip() + _LOCATED + """
SELECT m.Month, g.Location, coalesce(sum(l.Invoice), 0.0) AS revenue
FROM (SELECT DISTINCT Month FROM located) m CROSS JOIN (SELECT DISTINCT Location FROM located) g
LEFT JOIN located l ON l.Month = m.Month AND l.Location = g.Location
GROUP BY 1, 2"""

REVENUE_BY_LOCATION_FORMATTED_SQL = (
    "SELECT Month, Location, '$' || format('{:,.2f}', revenue) AS revenue_text FROM (" + REVENUE_BY_LOCATION_SQL + ")")


def monthly_kpis_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_kpis_by_location(priced_lines(spark, data_dir), customers(spark, data_dir))


MONTHLY_KPIS_BY_LOCATION_SQL = with_lines("").rstrip() + _LOCATED + """
SELECT Month, Location, count(DISTINCT CustomerID) AS total_cust, count(*) AS total_trans,
       sum(Invoice) AS total_invoice
FROM located GROUP BY 1, 2"""


def category_season_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_season_revenue(priced_lines(spark, data_dir))


CATEGORY_SEASON_REVENUE_SQL = with_lines(f"""
SELECT {_SEASON_SQL} AS Season, Product_Category, count(*) AS lines, sum(Quantity) AS quantity,
       sum(Invoice) AS revenue
FROM lines GROUP BY 1, 2""")


def season_product_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.season_product_appearances(priced_lines(spark, data_dir))


SEASON_PRODUCT_APPEARANCES_SQL = with_lines(f"""
SELECT {_SEASON_SQL} AS Season, Product_Description, count(*) AS appearances FROM lines GROUP BY 1, 2""")


def season_product_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.season_product_quantity(priced_lines(spark, data_dir))


SEASON_PRODUCT_QUANTITY_SQL = with_lines(f"""
SELECT {_SEASON_SQL} AS Season, Product_Description, sum(Quantity) AS quantity FROM lines GROUP BY 1, 2""")


def top_products_by_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_products_by_appearance(priced_lines(spark, data_dir))


TOP_PRODUCTS_BY_APPEARANCE_SQL = with_lines(f"""
SELECT Season, CAST(Rank AS INTEGER) AS Rank, Product_Description, appearances FROM (
  SELECT *, row_number() OVER (PARTITION BY Season ORDER BY appearances DESC,
                                Product_Description COLLATE "C" ASC) AS Rank
  FROM (SELECT {_SEASON_SQL} AS Season, Product_Description, count(*) AS appearances FROM lines GROUP BY 1, 2))
WHERE Rank <= 5""")


def top_products_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_products_by_quantity(priced_lines(spark, data_dir))


TOP_PRODUCTS_BY_QUANTITY_SQL = with_lines(f"""
SELECT Season, CAST(Rank AS INTEGER) AS Rank, Product_Description, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY Season ORDER BY quantity DESC,
                                Product_Description COLLATE "C" ASC) AS Rank
  FROM (SELECT {_SEASON_SQL} AS Season, Product_Description, sum(Quantity) AS quantity FROM lines GROUP BY 1, 2))
WHERE Rank <= 5""")


def top_products_by_revenue_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_products_by_revenue_per_category(priced_lines(spark, data_dir))


TOP_PRODUCTS_BY_REVENUE_PER_CATEGORY_SQL = with_lines("""
SELECT Product_Category, CAST(Rank AS INTEGER) AS Rank, Product_Description, revenue, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY Product_Category ORDER BY revenue DESC,
                                Product_Description COLLATE "C" ASC) AS Rank
  FROM (SELECT Product_Category, Product_Description, sum(Invoice) AS revenue, count(*) AS lines
        FROM lines GROUP BY 1, 2))
WHERE Rank <= 10""")


def sku_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sku_sales_summary(priced_lines(spark, data_dir))


SKU_SALES_SUMMARY_SQL = with_lines("""
SELECT Product_SKU, count(*) AS lines, sum(Quantity) AS quantity, sum(Invoice) AS revenue,
       count(DISTINCT CustomerID) AS customers, min(Transaction_Date) AS first_date,
       max(Transaction_Date) AS last_date, count(DISTINCT Product_Description) AS descriptions
FROM lines GROUP BY Product_SKU""")

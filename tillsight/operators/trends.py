"""Revenue over time, by weekday, category, region and season, and the best-selling products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import season, weekday_name, weekday_number
from tillsight.operators.grids import filled_pairs
from tillsight.operators.rollups import line_count


def invoice_trend(lines: DataFrame) -> DataFrame:
    """Date and invoice of every line: the points of the revenue-over-time chart."""
    return lines.select("Transaction_Date", "Invoice")


def weekday_sales(lines: DataFrame) -> DataFrame:
    """Revenue and distinct orders per weekday, with ``day_order`` 1 (Monday) to 7."""
    return (lines.groupBy(weekday_name("Transaction_Date").alias("Day_of_Week"),
                          weekday_number("Transaction_Date").alias("day_order"))
            .agg(F.sum("Invoice").alias("Invoice"),
                 F.count_distinct("Transaction_ID").alias("Transactions"))
            .withColumn("day_order", F.col("day_order").cast("int")))


def revenue_by_category(lines: DataFrame) -> DataFrame:
    """Month by category revenue in long form, 0 where a category sold nothing that month."""
    long_df = lines.groupBy("Month", "Product_Category").agg(F.sum("Invoice").alias("revenue"))
    return filled_pairs(long_df, "Month", "Product_Category", "revenue", 0.0)


def attach_location(lines_or_rollup: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join of the customer's ``Location``; customers absent or without one drop out."""
    regions = customers.select("CustomerID", "Location").filter(F.col("Location").isNotNull())
    return lines_or_rollup.join(regions, "CustomerID", "inner")


def customer_month_rollup(lines: DataFrame) -> DataFrame:
    """Lines rolled up to (customer, month): what region reports join to the register."""
    return lines.groupBy("CustomerID", "Month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Invoice").alias("invoice"))


def revenue_by_location(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Month by region revenue in long form, 0 where a region bought nothing that month.

    Lines are rolled up per customer and month before the register join, so
    the join moves one row per active customer-month instead of every line.
    """
    located = attach_location(customer_month_rollup(lines), customers)
    long_df = located.groupBy("Month", "Location").agg(F.sum("invoice").alias("revenue"))
    return filled_pairs(long_df, "Month", "Location", "revenue", 0.0)


def monthly_kpis_by_location(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month and region: distinct customers, lines and revenue."""
    located = attach_location(customer_month_rollup(lines), customers)
    return located.groupBy("Month", "Location").agg(
        F.count(F.lit(1)).alias("total_cust"),
        F.sum("lines").alias("total_trans"),
        F.sum("invoice").alias("total_invoice"))


def with_season(lines: DataFrame) -> DataFrame:
    return lines.withColumn("Season", season("Transaction_Date"))


def category_season_revenue(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per season and category, years pooled."""
    return (with_season(lines).groupBy("Season", "Product_Category")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("quantity"),
                 F.sum("Invoice").alias("revenue")))


def season_product_appearances(lines: DataFrame, weight: str | None = None) -> DataFrame:
    """Lines per season and product description (exact text), years pooled."""
    return (with_season(lines).groupBy("Season", "Product_Description")
            .agg(line_count(weight).alias("appearances")))


def season_product_quantity(lines: DataFrame) -> DataFrame:
    """Units per season and product description, years pooled."""
    return (with_season(lines).groupBy("Season", "Product_Description")
            .agg(F.sum("Quantity").alias("quantity")))


def top_k_per_group(df: DataFrame, by: str, metric: str, tie_break: str, k: int) -> DataFrame:
    """Rows ranked 1..k within ``by`` by ``metric`` descending, ties to the smaller ``tie_break``.

    ``row_number`` gives no shared places.  Spark plans the filter on the rank
    as a group limit that keeps only the top k rows per group on each task
    before the shuffle.
    """
    w = Window.partitionBy(by).orderBy(F.col(metric).desc(), F.col(tie_break).asc())
    return (df.withColumn("Rank", F.row_number().over(w))
            .filter(F.col("Rank") <= k)
            .withColumn("Rank", F.col("Rank").cast("int")))


def top_products_by_appearance(lines: DataFrame, k: int = 5, weight: str | None = None) -> DataFrame:
    ranked = top_k_per_group(season_product_appearances(lines, weight), "Season", "appearances",
                             "Product_Description", k)
    return ranked.select("Season", "Rank", "Product_Description", "appearances")


def top_products_by_quantity(lines: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k_per_group(season_product_quantity(lines), "Season", "quantity",
                             "Product_Description", k)
    return ranked.select("Season", "Rank", "Product_Description", "quantity")


def top_products_by_revenue_per_category(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-revenue product descriptions of each category."""
    products = lines.groupBy("Product_Category", "Product_Description").agg(
        F.sum("Invoice").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    ranked = top_k_per_group(products, "Product_Category", "revenue", "Product_Description", k)
    return ranked.select("Product_Category", "Rank", "Product_Description", "revenue", "lines")


def sku_sales_summary(lines: DataFrame) -> DataFrame:
    """Per product code: lines, units, revenue, buyers, sales period and description variants."""
    return lines.groupBy("Product_SKU").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("quantity"),
        F.sum("Invoice").alias("revenue"), F.count_distinct("CustomerID").alias("customers"),
        F.min("Transaction_Date").alias("first_date"), F.max("Transaction_Date").alias("last_date"),
        F.count_distinct("Product_Description").alias("descriptions"))

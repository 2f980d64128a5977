"""Pricing: attach tax and the month's coupon to each sales line and compute its invoice value.

``Invoice = Quantity * Avg_Price * (1 - Discount_pct_active / 100) * (1 + GST) + Delivery_Charges``

Delivery is charged on every line, untaxed and undiscounted.  A coupon only
counts when the line's status is exactly ``Used``; ``Clicked`` earns nothing.
Lines without a tax rate or coupon are still priced, with 0 for the missing
rate.  Coupons recur every year, so they join on the month name alone; a month
and category offered under two codes prices the line once per code.

Both lookups are small, fixed-size tables read from files, so the planner
knows their size and broadcasts them under ``spark.sql.autoBroadcastJoinThreshold``
(adaptive execution re-checks with runtime sizes).  The sales lines are then
never shuffled to price them; a lookup that outgrew the threshold would fall
back to a shuffle join instead of exhausting executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import month_number_of_abbrev, month_start

PRICED_COLUMNS = ["CustomerID", "Transaction_ID", "Transaction_Date", "Product_SKU",
                  "Product_Description", "Product_Category", "Quantity", "Avg_Price",
                  "Delivery_Charges", "Coupon_Status", "GST", "Coupon_Code", "Discount_pct",
                  "Discount_pct_active", "Invoice", "Month"]


def attach_tax(lines: DataFrame, tax: DataFrame) -> DataFrame:
    """Left join of the tax rate on exact ``Product_Category``; no rate means 0."""
    rates = tax.select("Product_Category", "GST")
    return (lines.join(rates, "Product_Category", "left")
            .withColumn("GST", F.coalesce(F.col("GST"), F.lit(0.0))))


def attach_coupons(lines: DataFrame, coupons: DataFrame) -> DataFrame:
    """Left join of the month's coupon on (month, exact category).

    Offers name their month as ``Jan``..``Dec``; that text is turned into the
    month number on the small coupon side, so the lines join on
    ``month(Transaction_Date)`` without formatting a name for every line.  A
    line with no offer gets a NULL ``Coupon_Code`` and ``Discount_pct`` 0.
    """
    offers = coupons.select(month_number_of_abbrev("Month").alias("_coupon_month"), "Product_Category",
                            "Coupon_Code", "Discount_pct")
    keyed = lines.withColumn("_coupon_month", F.month("Transaction_Date"))
    return (keyed.join(offers, ["_coupon_month", "Product_Category"], "left")
            .drop("_coupon_month")
            .withColumn("Discount_pct", F.coalesce(F.col("Discount_pct"), F.lit(0))))


def active_discount(lines: DataFrame) -> DataFrame:
    """``Discount_pct_active``: the coupon's percent when the coupon was used, else 0."""
    return lines.withColumn(
        "Discount_pct_active",
        F.when(F.col("Coupon_Status") == "Used", F.col("Discount_pct")).otherwise(F.lit(0)))


def invoice_expr(discount_col: str = "Discount_pct_active") -> F.Column:
    return (F.col("Quantity") * F.col("Avg_Price") * (1 - F.col(discount_col) / 100)
            * (1 + F.col("GST")) + F.col("Delivery_Charges"))


def line_invoice(lines: DataFrame) -> DataFrame:
    """Invoice value of each line, unrounded."""
    return lines.withColumn("Invoice", invoice_expr())


def fill_missing_amounts(lines: DataFrame, only_where: F.Column | None = None) -> DataFrame:
    """Missing quantities, prices and delivery charges count as 0 (on rows matching ``only_where``)."""
    def fill(c: str, zero: F.Column) -> F.Column:
        filled = F.coalesce(F.col(c), zero)
        return filled if only_where is None else F.when(only_where, filled).otherwise(F.col(c))
    return (lines.withColumn("Quantity", fill("Quantity", F.lit(0).cast("bigint")))
            .withColumn("Avg_Price", fill("Avg_Price", F.lit(0.0)))
            .withColumn("Delivery_Charges", fill("Delivery_Charges", F.lit(0.0))))


def price_flagged_lines(flagged: DataFrame, tax: DataFrame, coupons: DataFrame) -> DataFrame:
    """Priced columns for every flagged row (see ``flag_sales``), keeping ``status`` and the raw text.

    Quarantined rows keep their amounts as stored and carry NULL dates and no
    coupon, so one pass over new sales files yields both sides.
    """
    return (flagged
            .transform(lambda df: fill_missing_amounts(df, F.col("status") == "valid"))
            .transform(lambda df: attach_tax(df, tax))
            .transform(lambda df: attach_coupons(df, coupons))
            .transform(active_discount)
            .transform(line_invoice)
            .withColumn("Month", month_start("Transaction_Date")))


def price_lines(sales: DataFrame, tax: DataFrame, coupons: DataFrame) -> DataFrame:
    """Priced lines from typed sales lines (``Transaction_Date`` already a date)."""
    return (sales
            .transform(fill_missing_amounts)
            .transform(lambda df: attach_tax(df, tax))
            .transform(lambda df: attach_coupons(df, coupons))
            .transform(active_discount)
            .transform(line_invoice)
            .withColumn("Month", month_start("Transaction_Date"))
            .select(*PRICED_COLUMNS))

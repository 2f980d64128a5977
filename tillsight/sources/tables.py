"""Declared schemas of the shop's five exports and a reader for them.

The exports keep the shop's own column spelling.  Dates arrive as
month/day/year text and are parsed by the ingest step, not by the reader, so
that rows with unusable dates can be quarantined instead of silently lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

SALES_SCHEMA = StructType([
    StructField("CustomerID", LongType()),
    StructField("Transaction_ID", LongType()),
    StructField("Transaction_Date", StringType()),
    StructField("Product_SKU", StringType()),
    StructField("Product_Description", StringType()),
    StructField("Product_Category", StringType()),
    StructField("Quantity", LongType()),
    StructField("Avg_Price", DoubleType()),
    StructField("Delivery_Charges", DoubleType()),
    StructField("Coupon_Status", StringType()),
])

CUSTOMERS_SCHEMA = StructType([
    StructField("CustomerID", LongType()),
    StructField("Gender", StringType()),
    StructField("Location", StringType()),
    StructField("Tenure_Months", LongType()),
])

TAX_SCHEMA = StructType([
    StructField("Product_Category", StringType()),
    StructField("GST", DoubleType()),
])

COUPONS_SCHEMA = StructType([
    StructField("Month", StringType()),
    StructField("Product_Category", StringType()),
    StructField("Coupon_Code", StringType()),
    StructField("Discount_pct", IntegerType()),
])

SPEND_SCHEMA = StructType([
    StructField("Date", StringType()),
    StructField("Offline_Spend", LongType()),
    StructField("Online_Spend", DoubleType()),
])

# Table name -> declared schema, in the order reports list the tables.
SCHEMAS: dict[str, StructType] = {
    "online_sales": SALES_SCHEMA,
    "customer_data": CUSTOMERS_SCHEMA,
    "tax_amount": TAX_SCHEMA,
    "discount_coupon": COUPONS_SCHEMA,
    "marketing_spend": SPEND_SCHEMA,
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one export from ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "online_sales")


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_data")


def read_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tax_amount")


def read_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "discount_coupon")


def read_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "marketing_spend")

"""Shared inputs of the report plans: the five exports and the priced lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.pricing import price_lines
from tillsight.sources.ingest import valid_sales, valid_spend
from tillsight.sources.tables import (TABLE_NAMES, read_coupons, read_customers, read_sales,
                                      read_spend, read_tax, table_path)


def stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five exports with the columns and types that their files have."""
    return {name: spark.read.parquet(table_path(data_dir, name)) for name in TABLE_NAMES}


def priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales lines priced with tax, coupon and delivery (lazy; each report prunes columns)."""
    return price_lines(valid_sales(read_sales(spark, data_dir)), read_tax(spark, data_dir),
                       read_coupons(spark, data_dir))


def spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_spend(read_spend(spark, data_dir))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer register as stored (the promise is one row per customer)."""
    return read_customers(spark, data_dir)

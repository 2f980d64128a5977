"""Profiles of the five exports: schema, missing values, shape, preview, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import profiling as ops
from tillsight.plans.inputs import stored_tables
from tillsight.sources.tables import SCHEMAS, read_sales

SALES_PREVIEW_ORDER = ["Transaction_ID", "Product_SKU", "Product_Description", "Quantity", "Avg_Price",
                       "Delivery_Charges", "Coupon_Status", "Transaction_Date", "CustomerID"]
SALES_NUMERIC_COLUMNS = ["CustomerID", "Transaction_ID", "Quantity", "Avg_Price", "Delivery_Charges"]
SALES_CORRELATION_COLUMNS = ["CustomerID", "Avg_Price", "Quantity", "Delivery_Charges"]


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.schema_profile(stored_tables(spark, data_dir))


def _per_column_sql(value_sql: str, value_name: str, with_type: bool) -> str:
    parts = []
    for table, schema in SCHEMAS.items():
        for i, field in enumerate(schema.fields):
            extra = f", {i + 1} AS ordinal, '{field.dataType.simpleString()}' AS data_type" if with_type else ""
            parts.append(f"SELECT '{table}' AS table_name, '{field.name}' AS column_name{extra}, "
                         f"{value_sql.format(c=field.name)} AS {value_name} FROM {table}")
    return "\nUNION ALL\n".join(parts)


SCHEMA_PROFILE_SQL = _per_column_sql("count({c})", "non_null", True)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.null_counts(stored_tables(spark, data_dir))


NULL_COUNTS_SQL = _per_column_sql("count(*) - count({c})", "nulls", False)


def table_has_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.table_has_nulls(stored_tables(spark, data_dir))


TABLE_HAS_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, coalesce(bool_or({' OR '.join(f.name + ' IS NULL' for f in s.fields)}), false) "
    f"AS has_nulls FROM {t}" for t, s in SCHEMAS.items())


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.table_shape(stored_tables(spark, data_dir))


TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, {len(s.fields)} AS columns FROM {t}"
    for t, s in SCHEMAS.items())


def preview_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.preview(read_sales(spark, data_dir), SALES_PREVIEW_ORDER, 5)


PREVIEW_SALES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {', '.join(c + ' ASC NULLS LAST' for c in SALES_PREVIEW_ORDER)})
            AS INTEGER) AS position, *
FROM (SELECT * FROM online_sales
      ORDER BY {', '.join(c + ' COLLATE "C" ASC NULLS LAST' if c in ('Product_SKU', 'Product_Description',
                'Coupon_Status', 'Transaction_Date') else c + ' ASC NULLS LAST' for c in SALES_PREVIEW_ORDER)}
      LIMIT 5)"""


def sales_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.correlation_matrix(read_sales(spark, data_dir), SALES_CORRELATION_COLUMNS)


SALES_CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS var1, '{b}' AS var2, "
    + (f"CASE WHEN var_pop({a}) > 0 THEN 1.0 END" if a == b else
       f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
       f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END")
    + " AS correlation FROM online_sales"
    for a in SALES_CORRELATION_COLUMNS for b in SALES_CORRELATION_COLUMNS)

"""Data-quality reports on the raw sales export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import quality as ops
from tillsight.plans.sql_common import VALID_DATE_SQL, VALID_SALES_CTE
from tillsight.sources.ingest import valid_sales
from tillsight.sources.tables import read_coupons, read_customers, read_sales, read_tax


def repeated_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.repeated_rows(read_sales(spark, data_dir))


_SALES_COLS = ("CustomerID, Transaction_ID, Transaction_Date, Product_SKU, Product_Description, "
               "Product_Category, Quantity, Avg_Price, Delivery_Charges, Coupon_Status")

REPEATED_SALES_ROWS_SQL = f"""
SELECT {_SALES_COLS}, count(*) AS occurrences FROM online_sales
GROUP BY {_SALES_COLS} HAVING count(*) > 1"""


def lookup_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.lookup_coverage(valid_sales(read_sales(spark, data_dir)), read_tax(spark, data_dir),
                               read_coupons(spark, data_dir))


LOOKUP_COVERAGE_REPORT_SQL = f"""WITH {VALID_SALES_CTE},
offers AS (SELECT Product_Category, Month, count(*) AS n FROM discount_coupon GROUP BY 1, 2)
SELECT v.Product_Category, count(*) AS lines,
       v.Product_Category IN (SELECT Product_Category FROM tax_amount) AS has_tax,
       CAST((SELECT count(*) FROM offers o WHERE o.Product_Category = v.Product_Category) AS INTEGER)
         AS coupon_months,
       CAST((SELECT count(*) FROM offers o WHERE o.Product_Category = v.Product_Category AND o.n > 1) AS INTEGER)
         AS doubled_coupon_months,
       count(*) FILTER (WHERE v.Coupon_Status = 'Used' AND NOT EXISTS (
         SELECT 1 FROM offers o WHERE o.Product_Category = v.Product_Category
           AND o.Month = strftime(v.Transaction_Date, '%b'))) AS used_lines_without_coupon
FROM valid v GROUP BY v.Product_Category"""


def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_quality_report(read_sales(spark, data_dir), read_customers(spark, data_dir),
                                    read_tax(spark, data_dir))


SALES_QUALITY_REPORT_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE Transaction_Date IS NULL OR NOT ({VALID_DATE_SQL.format(c='Transaction_Date')}))
         AS invalid_date_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM online_sales)) AS extra_repeated_rows,
       count(*) FILTER (WHERE Avg_Price IS NULL) AS null_avg_price,
       count(*) FILTER (WHERE Delivery_Charges IS NULL) AS null_delivery_charges,
       count(*) FILTER (WHERE Coupon_Status IS NULL) AS null_coupon_status,
       (SELECT count(DISTINCT CustomerID) FROM online_sales
        WHERE CustomerID NOT IN (SELECT CustomerID FROM customer_data WHERE CustomerID IS NOT NULL))
         AS unknown_customers,
       count(*) FILTER (WHERE ({VALID_DATE_SQL.format(c='Transaction_Date')})
                          AND Product_Category NOT IN (SELECT Product_Category FROM tax_amount)) AS lines_without_tax
FROM online_sales"""

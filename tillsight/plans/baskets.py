"""What sells together, for cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import baskets as ops
from tillsight.sources.tables import read_sales


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share an order, over all raw sales lines, whatever their date text."""
    return ops.products_bought_together(read_sales(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT Transaction_ID, Product_SKU FROM online_sales),
     totals AS (SELECT Product_SKU, count(*) AS n FROM baskets GROUP BY 1)
SELECT a.Product_SKU AS product_a, b.Product_SKU AS product_b, count(*) AS together,
       any_value(x.n) AS baskets_a, any_value(y.n) AS baskets_b,
       count(*) * (SELECT count(DISTINCT Transaction_ID) FROM baskets)::DOUBLE / (any_value(x.n) * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.Transaction_ID = b.Transaction_ID AND a.Product_SKU < b.Product_SKU
JOIN totals x ON x.Product_SKU = a.Product_SKU JOIN totals y ON y.Product_SKU = b.Product_SKU
GROUP BY 1, 2"""

"""Products that sell together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and how much more often than by chance.

    An order's basket is the set of its distinct products, so repeated lines and
    quantities count once.  Pairs form inside each basket and are counted before
    they are shuffled; a basket has as many products as an order has lines.
    Product and order totals are joined to the counted pairs, not to the lines.
    ``lift`` is ``together * orders / (baskets_a * baskets_b)``.
    """
    baskets = (sales.where(F.col("Transaction_ID").isNotNull()).groupBy("Transaction_ID")
               .agg(F.array_sort(F.collect_set("Product_SKU")).alias("products")))
    later = F.transform("products", lambda a, i: F.transform(
        F.slice("products", i + 2, F.size("products")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    pairs = (baskets.select(F.explode(F.flatten(later)).alias("pair")).select("pair.*")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("together")))
    counted = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("baskets"))
    orders = baskets.select(F.count("*").cast("double")).scalar()

    def of(side: str) -> DataFrame:
        return counted.select(F.col("product").alias(f"product_{side}"), F.col("baskets").alias(f"baskets_{side}"))

    return (pairs.join(of("a"), "product_a").join(of("b"), "product_b")
            .select("product_a", "product_b", "together", "baskets_a", "baskets_b",
                    (F.col("together") * orders / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))

"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import written


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Each link ``u``, ``v`` with ``m``, the least of ``u`` and all that it is linked with."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("of"), F.least("u", "m").alias("m"))
    return links.join(least, F.col("u") == F.col("of")).select("u", "v", "m")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node of the links ``a``, ``b``.

    Rounds of large and small stars: every node hands its larger neighbours, then
    its smaller ones, to the least node it knows, until each component is one
    star.  A node's links are only ever aggregated or joined, never gathered.
    """
    star = written(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                   "components")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    now, before = star.select(mark).first()[0], None
    while now[0] and now != before:
        both = star.unionByName(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _least_neighbour(large)
        star = written(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionByName(small.select("u", F.col("m").alias("v"))).where("u != v").distinct(), "components")
        before, now = now, star.select(mark).first()[0]
    return star.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        star.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())

"""How likely each customer is to buy again soon, and how well such scores order the customers who did.

Every score rests on purchases up to its own day.  The model for a day learns
from the state one horizon earlier and from who bought in between, so a score
for a past day can be tested on what happened after it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.ranks import value_ranks

HORIZON_DAYS = 90
FEATURES = ["orders", "recent_orders", "recency", "tenure", "days_per_order"]


def customer_states(sales: DataFrame, days: list[date], horizon: int = HORIZON_DAYS) -> DataFrame:
    """What is known of each customer on each of ``days``, and whether they buy within ``horizon`` days after it.

    ``sales`` has ``CustomerID``, ``Transaction_ID`` and ``Transaction_Date``.  One
    row per day and customer with a line on or before the day.  Counts and day
    spans come as logarithms, which evens out wholesale buyers.
    """
    orders = sales.groupBy("CustomerID", "Transaction_ID").agg(F.min("Transaction_Date").alias("day"), F.max("Transaction_Date").alias("last_day"))

    def state(day: date) -> list[F.Column]:
        until = F.lit(day)
        known, bought = F.col("day") <= until, (F.col("last_day") > until) & (F.col("day") <= F.date_add(until, horizon))
        return [F.count_if(known).alias(f"n_{day}"), F.count_if(known & (F.col("day") > F.date_sub(until, horizon))).alias(f"recent_{day}"),
                F.max(F.when(known, F.col("day"))).alias(f"last_{day}"), F.max(bought).alias(f"bought_{day}")]

    # One row per customer holds all days, so tasks keep fewer groups in memory than with a row for each day.
    wide = orders.groupBy("CustomerID").agg(F.min("day").alias("first"), *[column for day in days for column in state(day)])
    states = F.array(*[F.struct(F.lit(day).alias("as_of"), *[F.col(f"{name}_{day}").alias(name) for name in ("n", "recent", "last", "bought")])
                       for day in days])
    per_customer = wide.select("CustomerID", "first", F.inline(states)).where("n > 0")
    until = F.col("as_of")
    tenure = F.datediff(until, "first")
    return per_customer.select(
        "as_of", "CustomerID", F.col("n").alias("order_count"), "bought", F.log1p("n").alias("orders"), F.log1p("recent").alias("recent_orders"),
        F.log1p(F.datediff(until, "last")).alias("recency"), F.log1p(tenure).alias("tenure"),
        F.log1p((tenure + 1) / F.col("n")).alias("days_per_order"))


def repurchase_scores(states: DataFrame, day: date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """``as_of``, ``CustomerID``, ``score`` from 0 to 1, ``order_count`` and ``bought`` for the customers known on ``day``.

    A logistic regression learns from the states one ``horizon`` before ``day``.
    Where these hold no one, or all or none of them bought, customers are ordered
    by their number of orders.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    earlier = states.where(F.col("as_of") == F.lit(day - timedelta(days=horizon)))
    now = states.where(F.col("as_of") == F.lit(day))
    outcomes = earlier.agg(F.count_if("bought").alias("yes"), F.count_if(~F.col("bought")).alias("no")).first()
    if outcomes.yes and outcomes.no:
        model = LogisticRegression(regParam=1e-4, maxIter=100, labelCol="label").fit(
            assembler.transform(earlier.withColumn("label", F.col("bought").cast("double"))))
        now = model.transform(assembler.transform(now)).withColumn("score", vector_to_array("probability")[1])
    else:
        now = now.withColumn("score", F.col("order_count") / (F.col("order_count") + 1))
    return now.select("as_of", "CustomerID", "score", "order_count", "bought")


def roc_area(df: DataFrame, score: str, outcome: str) -> DataFrame:
    """One row with ``area``: the share of pairs of a true and a false ``outcome`` that ``score`` orders rightly, ties half.

    It follows from the ranks of the true rows, which are computed in parallel.
    NULL if all outcomes are alike.
    """
    ranks = value_ranks(df.where(F.col(outcome).isNotNull()), score, extra={"hits": F.count_if(outcome)})
    sums = ranks.agg(F.sum("hits").alias("hits"), F.max("n").alias("n"),
                     F.sum(F.col("hits") * (F.col("below") + (F.col("c") + 1) / 2)).alias("ranks"))
    return sums.select(F.try_divide(F.col("ranks") - F.col("hits") * (F.col("hits") + 1) / 2,
                                    F.col("hits") * (F.col("n") - F.col("hits"))).alias("area"))

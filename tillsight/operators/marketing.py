"""Marketing impact: daily revenue against daily spend, return on spend and lagged correlations.

Daily revenue is aggregated before it meets the spend table, so the join is
between two calendar-sized tables (one row per day) whatever the volume of
sales lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import month_start

SPEND_CHANNELS = ["Online_Spend", "Offline_Spend", "Marketing_Spend_Total"]


def daily_revenue(lines: DataFrame) -> DataFrame:
    """``Total_Invoice`` per date with at least one line."""
    return lines.groupBy("Transaction_Date").agg(F.sum("Invoice").alias("Total_Invoice"))


def safe_percent_return(revenue: F.Column, spend: F.Column) -> F.Column:
    """``(revenue - spend) / spend * 100``; NULL when spend is 0."""
    return F.try_divide(revenue - spend, spend) * 100


def daily_roi(lines: DataFrame, spend: DataFrame) -> DataFrame:
    """Days present on both sides: revenue, spend and return on spend in percent.

    ``spend`` is typed daily spend with ``Marketing_Spend_Total``.  Both sides
    hold one row per day, so the planner broadcasts the smaller one.
    """
    days = spend.select(F.col("Date").alias("Transaction_Date"), "Offline_Spend", "Online_Spend",
                        "Marketing_Spend_Total")
    joined = daily_revenue(lines).join(days, "Transaction_Date", "inner")
    return joined.withColumn("roi_pct", safe_percent_return(F.col("Total_Invoice"),
                                                            F.col("Marketing_Spend_Total")))


def monthly_roi(roi: DataFrame) -> DataFrame:
    """Mean of the daily returns per month (days with zero spend skipped), and the day count."""
    return roi.groupBy(month_start("Transaction_Date").alias("Month")).agg(
        F.avg("roi_pct").alias("roi_pct"), F.count(F.lit(1)).alias("days"))


def monthly_revenue_and_spend(roi: DataFrame) -> DataFrame:
    """Revenue and spend summed per month over days with both, and the return of the sums."""
    out = roi.groupBy(month_start("Transaction_Date").alias("Month")).agg(
        F.sum("Total_Invoice").alias("revenue"), F.sum("Offline_Spend").alias("offline_spend"),
        F.sum("Online_Spend").alias("online_spend"), F.sum("Marketing_Spend_Total").alias("total_spend"))
    return out.withColumn("roi_of_sums_pct", safe_percent_return(F.col("revenue"), F.col("total_spend")))


def safe_corr(x: F.Column | str, y: F.Column | str) -> F.Column:
    """Pearson correlation over rows where both are present; NULL for a constant side or < 2 rows."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def lagged_correlation(roi: DataFrame, target: str = "Total_Invoice",
                       variables: list[str] = SPEND_CHANNELS, order_by: str = "Transaction_Date",
                       max_lag: int = 20) -> DataFrame:
    """``(Lag, Variable, Correlation)`` of ``target`` with each variable 1..max_lag rows earlier.

    Lags count rows, not days.  Rows are numbered once in date order (the
    daily table has one row per day); each row is paired with the row ``Lag``
    places earlier by an equi-join on the row number, so there are
    ``max_lag`` pairs per day, and a lag with no earlier row yields a NULL
    correlation.  The channels are unpivoted to long form and all
    correlations come from one grouped aggregate.
    """
    numbered = roi.select(F.row_number().over(Window.orderBy(order_by)).alias("_i"),
                          F.col(target).cast("double").alias("y"),
                          *[F.col(v).cast("double").alias(v) for v in variables])
    earlier = numbered.select(F.col("_i").alias("_j"), *variables)
    targets = numbered.select("_i", "y", F.explode(F.sequence(F.lit(1), F.lit(max_lag))).alias("Lag"))
    pairs = (targets.join(earlier, F.col("_j") == F.col("_i") - F.col("Lag"), "left")
             .select("Lag", "y", *variables))
    long_df = pairs.unpivot(["Lag", "y"], variables, "Variable", "x")
    return long_df.groupBy("Lag", "Variable").agg(safe_corr("x", "y").alias("Correlation"))


def lagged_correlation_grid(correlations: DataFrame) -> DataFrame:
    """Lag by channel grid of ``lagged_correlation``."""
    return (correlations.groupBy("Lag").pivot("Variable", sorted(SPEND_CHANNELS))
            .agg(F.first("Correlation")))

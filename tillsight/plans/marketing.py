"""Marketing spend against revenue: daily and monthly return on spend, lagged correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import marketing as ops
from tillsight.plans.inputs import priced_lines, spend
from tillsight.plans.sql_common import with_lines, with_roi


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_revenue(priced_lines(spark, data_dir))


DAILY_REVENUE_SQL = with_lines(
    "SELECT Transaction_Date, sum(Invoice) AS Total_Invoice FROM lines GROUP BY Transaction_Date")


def daily_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_roi(priced_lines(spark, data_dir), spend(spark, data_dir))


DAILY_ROI_SQL = with_roi("SELECT * FROM roi")


def monthly_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_roi(daily_roi(spark, data_dir))


MONTHLY_ROI_SQL = with_roi("""
SELECT CAST(date_trunc('month', Transaction_Date) AS DATE) AS Month, avg(roi_pct) AS roi_pct, count(*) AS days
FROM roi GROUP BY 1""")


def monthly_revenue_and_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_revenue_and_spend(daily_roi(spark, data_dir))


MONTHLY_REVENUE_AND_SPEND_SQL = with_roi("""
SELECT Month, revenue, offline_spend, online_spend, total_spend,
       CASE WHEN total_spend <> 0 THEN (revenue - total_spend) / total_spend * 100 END AS roi_of_sums_pct
FROM (SELECT CAST(date_trunc('month', Transaction_Date) AS DATE) AS Month, sum(Total_Invoice) AS revenue,
             sum(Offline_Spend) AS offline_spend, sum(Online_Spend) AS online_spend,
             sum(Marketing_Spend_Total) AS total_spend
      FROM roi GROUP BY 1)""")


def lagged_spend_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.lagged_correlation(daily_roi(spark, data_dir))


_LAGGED = """,
numbered AS (SELECT *, row_number() OVER (ORDER BY Transaction_Date) AS i FROM roi),
lags AS (SELECT CAST(range AS INTEGER) AS Lag FROM range(1, 21)),
vars AS (SELECT unnest(['Online_Spend', 'Offline_Spend', 'Marketing_Spend_Total']) AS Variable),
pairs AS (
  SELECT g.Lag, v.Variable, a.Total_Invoice AS y,
         CASE v.Variable WHEN 'Online_Spend' THEN b.Online_Spend
                         WHEN 'Offline_Spend' THEN CAST(b.Offline_Spend AS DOUBLE)
                         ELSE b.Marketing_Spend_Total END AS x
  FROM lags g CROSS JOIN vars v JOIN numbered a ON TRUE JOIN numbered b ON b.i = a.i - g.Lag
),
corr AS (
  SELECT g.Lag, v.Variable,
         (SELECT CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
                      THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END
          FROM pairs p WHERE p.Lag = g.Lag AND p.Variable = v.Variable) AS Correlation
  FROM lags g CROSS JOIN vars v
)"""

LAGGED_SPEND_CORRELATION_SQL = with_roi("").rstrip() + _LAGGED + \
    "\nSELECT * FROM corr"


def lagged_spend_correlation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.lagged_correlation_grid(lagged_spend_correlation(spark, data_dir))


LAGGED_SPEND_CORRELATION_GRID_SQL = with_roi("").rstrip() + _LAGGED + """
SELECT Lag, max(Correlation) FILTER (WHERE Variable = 'Marketing_Spend_Total') AS Marketing_Spend_Total,
       max(Correlation) FILTER (WHERE Variable = 'Offline_Spend') AS Offline_Spend,
       max(Correlation) FILTER (WHERE Variable = 'Online_Spend') AS Online_Spend
FROM corr GROUP BY Lag"""

"""Acquisition cohort reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import cohorts as ops
from tillsight.plans.inputs import priced_lines
from tillsight.plans.sql_common import with_lines


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_cohorts(priced_lines(spark, data_dir))


CUSTOMER_COHORTS_SQL = with_lines(
    "SELECT CustomerID, CAST(date_trunc('month', min(Transaction_Date)) AS DATE) AS CohortMonth "
    "FROM lines GROUP BY CustomerID")

_ACTIVITY = """,
cohort_of AS (SELECT CustomerID, min(Month) AS CohortMonth FROM lines GROUP BY CustomerID),
activity AS (
  SELECT c.CohortMonth, l.Month, count(DISTINCT l.CustomerID) AS customers
  FROM lines l JOIN cohort_of c ON l.CustomerID = c.CustomerID GROUP BY 1, 2
),
matrix AS (
  SELECT k.CohortMonth, m.Month, coalesce(a.customers, 0) AS customers
  FROM (SELECT DISTINCT CohortMonth FROM cohort_of) k CROSS JOIN (SELECT DISTINCT Month FROM lines) m
  LEFT JOIN activity a ON a.CohortMonth = k.CohortMonth AND a.Month = m.Month
)"""


def _cohort_sql(select_sql: str) -> str:
    return with_lines("").rstrip() + _ACTIVITY + "\n" + select_sql


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cohort_activity(priced_lines(spark, data_dir))


COHORT_ACTIVITY_SQL = _cohort_sql("SELECT * FROM activity")


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cohort_matrix(priced_lines(spark, data_dir))


COHORT_MATRIX_SQL = _cohort_sql("SELECT * FROM matrix")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cohort_retention(priced_lines(spark, data_dir))


COHORT_RETENTION_SQL = _cohort_sql("""
SELECT m.CohortMonth, m.Month, m.customers * 100.0 / s.customers AS retention_pct
FROM matrix m JOIN matrix s ON s.CohortMonth = m.CohortMonth AND s.Month = s.CohortMonth""")


def cohort_retention_first_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cohort_retention_first_period(priced_lines(spark, data_dir))


COHORT_RETENTION_FIRST_PERIOD_SQL = _cohort_sql("""
SELECT m.CohortMonth, m.Month,
       CASE WHEN b.customers <> 0 THEN m.customers * 100.0 / b.customers END AS retention_pct
FROM matrix m JOIN matrix b ON b.CohortMonth = m.CohortMonth AND b.Month = (SELECT min(Month) FROM lines)""")


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cohort_revenue(priced_lines(spark, data_dir))


COHORT_REVENUE_SQL = _cohort_sql("""
SELECT c.CohortMonth, l.Month, count(*) AS lines, sum(l.Invoice) AS revenue,
       sum(l.Invoice) / count(DISTINCT l.CustomerID) AS revenue_per_customer
FROM lines l JOIN cohort_of c ON l.CustomerID = c.CustomerID GROUP BY 1, 2""")

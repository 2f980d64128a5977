"""Customer acquisition, retention and KPI reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.dates import month_start, parse_us_date
from tillsight.operators import customers as ops
from tillsight.plans.inputs import customers as register
from tillsight.plans.inputs import priced_lines
from tillsight.plans.sql_common import VALID_SALES_CTE, with_lines
from tillsight.sources.ingest import valid_sales
from tillsight.sources.tables import read_sales, table_path


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly customers, lines, revenue, and lines and revenue per customer."""
    return ops.monthly_kpis(priced_lines(spark, data_dir))


MONTHLY_KPIS_SQL = with_lines("""
SELECT Month, count(DISTINCT CustomerID) AS total_cust, count(*) AS total_trans,
       sum(Invoice) AS total_invoice,
       count(*) / count(DISTINCT CustomerID) AS avg_trans_per_client,
       sum(Invoice) / count(DISTINCT CustomerID) AS avg_invoice_per_client
FROM lines GROUP BY Month""")


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_active_customers(priced_lines(spark, data_dir))


MONTHLY_ACTIVE_CUSTOMERS_SQL = with_lines(
    "SELECT Month, count(DISTINCT CustomerID) AS active_customers FROM lines GROUP BY Month")


def monthly_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of first purchase, over valid-date sales rows."""
    sales = valid_sales(read_sales(spark, data_dir)).withColumn("Month", month_start("Transaction_Date"))
    return ops.monthly_new_customers(sales)


MONTHLY_NEW_CUSTOMERS_SQL = f"""WITH {VALID_SALES_CTE}
SELECT CAST(date_trunc('month', first_date) AS DATE) AS Month, count(*) AS new_customers
FROM (SELECT CustomerID, min(Transaction_Date) AS first_date FROM valid GROUP BY CustomerID)
GROUP BY 1"""


def flag_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = ops.flag_new_customers(priced_lines(spark, data_dir))
    return flagged.select("CustomerID", "Transaction_ID", "Transaction_Date", "Product_SKU", "Invoice",
                          "Min_Transaction_Date", "Is_New_Customer")


FLAG_NEW_CUSTOMERS_SQL = with_lines("""
SELECT CustomerID, Transaction_ID, Transaction_Date, Product_SKU, Invoice,
       min(Transaction_Date) OVER (PARTITION BY CustomerID) AS Min_Transaction_Date,
       Transaction_Date = min(Transaction_Date) OVER (PARTITION BY CustomerID) AS Is_New_Customer
FROM lines""")


def first_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.first_purchase_lines(priced_lines(spark, data_dir))


FIRST_PURCHASE_LINES_SQL = with_lines("""
SELECT l.CustomerID, f.first_date, min(l.Transaction_ID) AS first_transaction_id,
       count(*) AS first_day_lines, sum(l.Invoice) AS first_day_invoice
FROM lines l JOIN (SELECT CustomerID, min(Transaction_Date) AS first_date FROM lines GROUP BY 1) f
  ON l.CustomerID = f.CustomerID AND l.Transaction_Date = f.first_date
GROUP BY l.CustomerID, f.first_date""")


def one_time_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.one_time_customers(priced_lines(spark, data_dir))


ONE_TIME_CUSTOMERS_SQL = with_lines("""
SELECT CustomerID, min(Transaction_ID) AS Transaction_ID, min(Transaction_Date) AS Transaction_Date,
       min(Invoice) AS Invoice
FROM lines GROUP BY CustomerID HAVING count(*) = 1""")


def monthly_one_time_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_one_time_customers(priced_lines(spark, data_dir))


MONTHLY_ONE_TIME_CUSTOMERS_SQL = with_lines("""
SELECT min(Month) AS Month, count(*) AS one_time_customers FROM (
  SELECT CustomerID, min(Month) AS Month FROM lines GROUP BY CustomerID HAVING count(*) = 1)
GROUP BY Month""")


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_retention(priced_lines(spark, data_dir))


_RETENTION_BODY = """
months AS (
  SELECT a.Month, a.curr, coalesce(o.n, 0) AS once FROM
    (SELECT Month, count(DISTINCT CustomerID) AS curr FROM lines GROUP BY Month) a
  LEFT JOIN (SELECT Month, count(*) AS n FROM
               (SELECT CustomerID, min(Month) AS Month FROM lines GROUP BY CustomerID HAVING count(*) = 1)
             GROUP BY Month) o ON a.Month = o.Month
),
lagged AS (
  SELECT Month, curr, coalesce(lag(curr) OVER (ORDER BY Month), 0) AS prev,
         coalesce(lag(once) OVER (ORDER BY Month), 0) AS once_prev FROM months
),
retention AS (
  SELECT Month, curr AS customers_curr_month, prev AS customers_prev_month, once_prev AS one_time_prev_month,
         round_even(CASE WHEN prev <> 0 THEN (prev - once_prev) / curr * 100 ELSE 0 END, 2) AS CRR,
         round_even(CASE WHEN prev <> 0 THEN (curr / prev - 1) * 100 ELSE 0 END, 2) AS customer_growth_pct
  FROM lagged
)"""

MONTHLY_RETENTION_SQL = with_lines("").rstrip() + "," + _RETENTION_BODY + "\nSELECT * FROM retention"


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weekly_retention(priced_lines(spark, data_dir))


WEEKLY_RETENTION_SQL = with_lines("").rstrip() + """,
once AS (
  SELECT date_trunc('week', min(Transaction_Date))::DATE AS Week FROM lines GROUP BY CustomerID HAVING count(*) = 1),
weeks AS (
  SELECT date_trunc('week', Transaction_Date)::DATE AS Week, count(DISTINCT CustomerID) AS curr FROM lines GROUP BY 1),
steps AS (
  SELECT w.Week, curr, lag(curr, 1, 0) OVER (ORDER BY w.Week) AS prev, lag(n, 1, 0) OVER (ORDER BY w.Week) AS one
  FROM (SELECT w.Week, curr, (SELECT count(*) FROM once o WHERE o.Week = w.Week) AS n FROM weeks w) w)
SELECT Week, curr AS customers_curr_week, prev AS customers_prev_week, one AS one_time_prev_week,
       CASE WHEN prev = 0 THEN 0.0 ELSE round_even((prev - one) / curr * 100, 2) END AS CRR,
       CASE WHEN prev = 0 THEN 0.0 ELSE round_even((curr / prev - 1) * 100, 2) END AS customer_growth_pct
FROM steps"""


def monthly_retention_with_closing_row(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = priced_lines(spark, data_dir)
    return ops.with_closing_row(ops.monthly_retention(lines), lines)


MONTHLY_RETENTION_WITH_CLOSING_ROW_SQL = with_lines("").rstrip() + "," + _RETENTION_BODY + """
SELECT * FROM retention
UNION ALL
SELECT DATE '9999-01-01', 0, curr, once, 0.0, 0.0 FROM months WHERE Month = (SELECT max(Month) FROM months)"""


def monthly_new_customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_new_customer_kpis(priced_lines(spark, data_dir))


MONTHLY_NEW_CUSTOMER_KPIS_SQL = with_lines("""
SELECT Month, count(DISTINCT CustomerID) AS total_new_cust, count(*) AS total_trans,
       sum(Invoice) AS total_invoice, count(*) / count(DISTINCT CustomerID) AS avg_trans_per_client,
       sum(Invoice) / count(DISTINCT CustomerID) AS avg_invoice_per_client
FROM (SELECT *, min(Transaction_Date) OVER (PARTITION BY CustomerID) AS first_date FROM lines)
WHERE Transaction_Date = first_date GROUP BY Month""")


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.new_vs_returning_revenue(priced_lines(spark, data_dir))


NEW_VS_RETURNING_REVENUE_SQL = with_lines("""
SELECT Month, count(*) FILTER (WHERE is_new) AS new_lines,
       coalesce(sum(Invoice) FILTER (WHERE is_new), 0.0) AS new_revenue,
       count(*) FILTER (WHERE NOT is_new) AS returning_lines,
       coalesce(sum(Invoice) FILTER (WHERE NOT is_new), 0.0) AS returning_revenue
FROM (SELECT *, Transaction_Date = min(Transaction_Date) OVER (PARTITION BY CustomerID) AS is_new FROM lines)
GROUP BY Month""")


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_lifetime_summary(priced_lines(spark, data_dir), register(spark, data_dir))


CUSTOMER_LIFETIME_SUMMARY_SQL = with_lines("""
SELECT p.*, CAST(date_trunc('month', p.first_date) AS DATE) AS CohortMonth, c.Location
FROM (SELECT CustomerID, min(Transaction_Date) AS first_date, max(Transaction_Date) AS last_date,
             count(*) AS lines, count(DISTINCT Transaction_ID) AS transactions, sum(Invoice) AS revenue
      FROM lines GROUP BY CustomerID) p
LEFT JOIN customer_data c ON p.CustomerID = c.CustomerID""")


def signup_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sign-up month, how many went on to buy and the median days until they did.

    Sign-ups before the shop's earliest sale are left out: what those customers
    bought first is not known.
    """
    signups = spark.read.parquet(table_path(data_dir, "customer_signups")).select(
        "CustomerID", parse_us_date("Signup_Date").alias("signup"))
    firsts = ops.first_purchase_dates(valid_sales(read_sales(spark, data_dir)))
    return ops.signup_lags(signups.where("signup is not null"), firsts)


SIGNUP_TO_FIRST_PURCHASE_SQL = f"""WITH {VALID_SALES_CTE},
firsts AS (SELECT CustomerID, min(Transaction_Date) AS first FROM valid GROUP BY 1),
signups AS (
  SELECT CustomerID, CAST(try_strptime(Signup_Date, '%m/%d/%Y') AS DATE) AS signup FROM customer_signups
  WHERE regexp_full_match(Signup_Date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}'))
SELECT CAST(date_trunc('month', signup) AS DATE) AS SignupMonth, count(*) AS signups,
       count(*) FILTER (first < signup) AS bought_before, count(*) FILTER (first >= signup) AS bought_since,
       median(first - signup) FILTER (first >= signup) AS median_lag_days
FROM signups LEFT JOIN firsts USING (CustomerID)
WHERE signup >= (SELECT min(first) FROM firsts) GROUP BY 1"""

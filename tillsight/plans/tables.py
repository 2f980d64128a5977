"""Jobs that write tables: typed exports with quarantines, and the priced lines.

Each run writes into a new run folder under the session's checkpoint
directory (see ``workspace``) and returns the table it wrote, read back from
storage.  Running a job again writes a new complete version; it never appends
to or deletes an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import returning
from tillsight.operators.pricing import PRICED_COLUMNS, price_flagged_lines
from tillsight.plans.sql_common import PRICED_CTE, SPEND_CTE, VALID_SALES_CTE, with_lines
from tillsight.plans.workspace import current_run, new_run_folder, record_complete
from tillsight.sources import ingest
from tillsight.sources.tables import read_coupons, read_customers, read_sales, read_spend, read_tax

PRICED_LINES = "priced_lines"
MONTHLY_CUSTOMERS = "monthly_customers"
SALES, SPEND, CUSTOMERS = "sales", "spend", "customers"


def ingest_online_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales lines written with their quarantine; returns the typed lines."""
    folder = new_run_folder(spark, SALES)
    ingest.write_sales(read_sales(spark, data_dir), folder)
    record_complete(spark, SALES, folder)
    return ingest.read_typed_sales(spark, folder)


def ingest_marketing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily spend with its total, written with its quarantine; returns the typed table."""
    folder = new_run_folder(spark, SPEND)
    ingest.write_spend(read_spend(spark, data_dir), folder)
    record_complete(spark, SPEND, folder)
    return ingest.read_typed_spend(spark, folder)


def ingest_customer_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer register with a checked key, written with its quarantine; returns the typed table."""
    folder = new_run_folder(spark, CUSTOMERS)
    ingest.write_customers(read_customers(spark, data_dir), folder)
    record_complete(spark, CUSTOMERS, folder)
    return ingest.read_typed_customers(spark, folder)


def current_sales(spark: SparkSession) -> DataFrame:
    """Typed sales lines of the newest complete ``ingest_online_sales`` run."""
    return ingest.read_typed_sales(spark, current_run(spark, SALES))


def current_spend(spark: SparkSession) -> DataFrame:
    """Typed daily spend of the newest complete ``ingest_marketing_spend`` run."""
    return ingest.read_typed_spend(spark, current_run(spark, SPEND))


def current_customers(spark: SparkSession) -> DataFrame:
    """Typed customer register of the newest complete ``ingest_customer_data`` run."""
    return ingest.read_typed_customers(spark, current_run(spark, CUSTOMERS))


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check and price the sales export and write the priced lines table, with its quarantine.

    One pass over the export writes both sides.  The run then becomes the
    current version, which ``current_priced_lines`` reads.
    """
    folder = new_run_folder(spark, PRICED_LINES)
    flagged = ingest.flag_sales(read_sales(spark, data_dir))
    priced = price_flagged_lines(flagged, read_tax(spark, data_dir), read_coupons(spark, data_dir))
    ingest.write_flagged(priced.select(*PRICED_COLUMNS, "Transaction_Date_text", "reason", "status"), folder)
    record_complete(spark, PRICED_LINES, folder)
    return _valid_lines(spark, folder)


def _valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).where(F.col("status") == ingest.VALID).select(*PRICED_COLUMNS)


def current_priced_lines(spark: SparkSession) -> DataFrame:
    """The priced lines of the newest complete ``enrich_sales`` run, as input for any operator.

    A shop that runs many reports prices its lines once this way.
    """
    return _valid_lines(spark, current_run(spark, PRICED_LINES))


def returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each two months, how many customers bought in both, estimated from one saved summary per month."""
    folder = new_run_folder(spark, MONTHLY_CUSTOMERS)
    sales = ingest.valid_sales(read_sales(spark, data_dir))
    returning.monthly_summaries(sales).write.parquet(folder)
    record_complete(spark, MONTHLY_CUSTOMERS, folder)
    return returning.returning_by_month(current_monthly_customers(spark))


def current_monthly_customers(spark: SparkSession) -> DataFrame:
    """The newest saved customer summaries, for ``returning.returning_between`` and other periods."""
    return spark.read.parquet(current_run(spark, MONTHLY_CUSTOMERS))


INGEST_ONLINE_SALES_SQL = f"""WITH {VALID_SALES_CTE}
SELECT * FROM valid"""

INGEST_MARKETING_SPEND_SQL = f"""WITH {PRICED_CTE},
{SPEND_CTE}
SELECT * FROM spend"""

INGEST_CUSTOMER_DATA_SQL = """
SELECT * FROM customer_data
WHERE CustomerID IN (SELECT CustomerID FROM customer_data WHERE CustomerID IS NOT NULL
                     GROUP BY CustomerID HAVING count(*) = 1)"""

ENRICH_SALES_SQL = with_lines("""
SELECT CustomerID, Transaction_ID, Transaction_Date, Product_SKU, Product_Description, Product_Category,
       Quantity, Avg_Price, Delivery_Charges, Coupon_Status, GST, Coupon_Code, Discount_pct,
       Discount_pct_active, Invoice, Month
FROM lines""")

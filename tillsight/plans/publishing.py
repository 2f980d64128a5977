"""Jobs that publish a set of reports together, all from the same priced lines.

A job writes every report of a run into one new folder.  The run becomes the
current one only when all of it is written, so readers see either the previous
set or the new one, and a run that fails changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.formatting import dollar_text
from tillsight.operators import cohorts, customers, discounts, grids, marketing, rollups, stats, trends
from tillsight.plans import inputs
from tillsight.plans.stats import discount_test
from tillsight.plans.tables import enrich_sales
from tillsight.plans.workspace import current_run, new_run_folder, record_complete

REPORT_GRIDS = "report_grids"
NIGHTLY_REPORTS = "nightly_reports"


def _cells(long_df: DataFrame, row: str, column: str, cell: F.Column) -> DataFrame:
    def label(name: str) -> F.Column:
        dated = long_df.schema[name].dataType.typeName() == "date"
        return F.date_format(name, "yyyy-MM") if dated else F.col(name).cast("string")

    return long_df.select(label(row).alias("row_label"), label(column).alias("column_label"), cell.cast("string").alias("cell"))


def publish_report_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shop's report grids as wide tables and return their cells, read back from these.

    Months, ranks or cohorts go down; categories, regions, seasons or months go
    across, one column for each exact label.
    """
    lines = enrich_sales(spark, data_dir)
    dollars = dollar_text(F.col("revenue"))
    layouts = {
        "revenue_by_category": _cells(trends.revenue_by_category(lines), "Month", "Product_Category", dollars),
        "revenue_by_location": _cells(trends.revenue_by_location(lines, inputs.customers(spark, data_dir)), "Month", "Location", dollars),
        "top_products_by_appearance": _cells(trends.top_products_by_appearance(lines), "Rank", "Season", F.col("Product_Description")),
        "top_products_by_quantity": _cells(trends.top_products_by_quantity(lines), "Rank", "Season", F.col("Product_Description")),
        "cohort_matrix": _cells(cohorts.cohort_matrix(lines), "CohortMonth", "Month", F.col("customers")),
    }
    folder = new_run_folder(spark, REPORT_GRIDS)
    for name, cells in layouts.items():
        grids.write_wide(cells, f"{folder}/{name}")
    record_complete(spark, REPORT_GRIDS, folder)
    return reduce(DataFrame.unionByName, [grids.read_wide(spark, f"{folder}/{name}").select(F.lit(name).alias("grid"), "*")
                                          for name in layouts])


def current_report_grid(spark: SparkSession, name: str) -> DataFrame:
    """The wide table of grid ``name`` from the newest complete run."""
    return spark.read.parquet(f"{current_run(spark, REPORT_GRIDS)}/{name}/table")


#: The column of a report that says how much revenue it covers.
REVENUE_COLUMNS = {
    "monthly_kpis": "total_invoice", "monthly_new_customer_kpis": "total_invoice", "invoice_by_coupon_status": "total_invoice",
    "weekday_sales": "Invoice", "revenue_by_category": "revenue", "revenue_by_location": "revenue"}


def nightly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every report of the shop's analysis and return, for each, its rows and how much revenue it covers.

    ``share_pct`` is that revenue in percent of all priced lines, NULL for reports
    without revenue and where the lines have none.
    """
    lines = enrich_sales(spark, data_dir)
    # Several reports read each of these, so they are made once and stay on the executors' disks until all reports are written.
    shared = [table.persist(StorageLevel.DISK_ONLY) for table in (
        rollups.customer_months(lines), rollups.product_months(lines), marketing.daily_roi(lines, inputs.spend(spark, data_dir)))]
    buyers, products, roi = shared
    try:
        reports = {
            "monthly_kpis": customers.monthly_kpis(buyers, weight="lines"),
            "monthly_new_customer_kpis": customers.monthly_new_customer_kpis(lines),
            "invoice_by_coupon_status": discounts.invoice_by_coupon_status(products),
            "weekday_sales": trends.weekday_sales(lines),
            "revenue_by_category": trends.revenue_by_category(products),
            "revenue_by_location": trends.revenue_by_location(buyers, inputs.customers(spark, data_dir)),
            "monthly_retention": customers.monthly_retention(buyers, weight="lines"),
            "cohort_retention": cohorts.cohort_retention(buyers),
            "coupon_order_comparison": discounts.coupon_order_comparison(products, weight="lines"),
            "monthly_discount_test": discount_test(lines),
            "top_products_by_appearance": trends.top_products_by_appearance(products, weight="lines"),
            "top_products_by_quantity": trends.top_products_by_quantity(products),
            "monthly_roi": marketing.monthly_roi(roi),
            "spend_revenue_regression": stats.ols_coefficients(roi, "Total_Invoice", "Marketing_Spend_Total"),
        }
        folder = new_run_folder(spark, NIGHTLY_REPORTS)
        for name, report in reports.items():
            report.write.parquet(f"{folder}/{name}")
    finally:
        for table in shared:
            table.unpersist()
    record_complete(spark, NIGHTLY_REPORTS, folder)

    def written(name: str) -> DataFrame:
        return spark.read.schema(reports[name].schema).parquet(f"{folder}/{name}")

    def coverage(name: str) -> DataFrame:
        column = REVENUE_COLUMNS.get(name)
        revenue = F.coalesce(F.sum(column).cast("double"), F.lit(0.0)) if column else F.lit(None).cast("double")
        return written(name).agg(F.count(F.lit(1)).alias("row_count"), revenue.alias("revenue")).select(F.lit(name).alias("report"), "*")

    covered = reduce(DataFrame.unionByName, map(coverage, reports))
    total = written("monthly_kpis").agg(F.sum("total_invoice")).scalar()  # every line has a month
    return covered.withColumn("share_pct", F.try_divide(F.col("revenue"), total) * 100)


def current_report(spark: SparkSession, name: str) -> DataFrame:
    """Report ``name`` from the newest complete nightly run."""
    return spark.read.parquet(f"{current_run(spark, NIGHTLY_REPORTS)}/{name}")

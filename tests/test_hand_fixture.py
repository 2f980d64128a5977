"""A nine-line shop built by the test, covering the edge cases of pricing and the customer reports.

Customer 4 is missing from the register, Toys has no tax rate or coupon, and
March has no sales.  Expected values follow from the report definitions.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillsight.operators import baskets, cohorts, customers, discounts, marketing, pricing, trends
from tillsight.operators.stats import mann_whitney
from tillsight.sources.ingest import valid_sales, valid_spend
from tillsight.sources.tables import COUPONS_SCHEMA, CUSTOMERS_SCHEMA, SALES_SCHEMA, SPEND_SCHEMA, TAX_SCHEMA

SALES = [
    (1, 100, "1/1/2019", "A-1", "Shirt", "Apparel", 2, 50.0, 6.0, "Used"),
    (1, 100, "1/1/2019", "O-1", "Pen", "Office", 10, 2.0, 6.0, "Clicked"),
    (2, 101, "1/2/2019", "O-1", "Pen", "Office", 5, 2.0, 6.0, "Not Used"),
    (1, 102, "1/15/2019", "A-2", "Cap", "Apparel", 1, 50.0, 6.0, "Not Used"),
    (1, 103, "2/1/2019", "A-1", "Shirt", "Apparel", 1, 50.0, 6.0, "Used"),
    (3, 104, "2/1/2019", "T-1", "Kite", "Toys", 1, 22.0, 6.0, "Used"),
    (3, 104, "2/1/2019", "O-1", "Pen", "Office", 10, 2.0, 6.0, "Clicked"),
    (4, 105, "2/2/2019", "O-1", "Pen", "Office", 5, 2.0, 6.0, "Not Used"),
    (4, 106, "4/1/2019", "O-1", "Pen", "Office", 10, 2.0, 6.0, "Used"),
]
JAN, FEB, APR = dt.date(2019, 1, 1), dt.date(2019, 2, 1), dt.date(2019, 4, 1)


@pytest.fixture(scope="module")
def shop(spark):
    sales = spark.createDataFrame(SALES, SALES_SCHEMA)
    tax = spark.createDataFrame([("Apparel", 0.18), ("Office", 0.10)], TAX_SCHEMA)
    coupons = spark.createDataFrame(
        [(m, c, f"SAVE{p}", p) for c in ("Apparel", "Office") for m, p in (("Jan", 10), ("Feb", 20), ("Apr", 10))],
        COUPONS_SCHEMA)
    register = spark.createDataFrame([(1, "F", "North", 3), (2, "M", "South", 5), (3, "F", "North", 1)],
                                     CUSTOMERS_SCHEMA)
    spend = spark.createDataFrame([("1/1/2019", 60, 40.0), ("1/2/2019", 10, 10.0), ("1/3/2019", 10, 5.0),
                                   ("2/1/2019", 0, 0.0), ("2/2/2019", 5, 5.0)], SPEND_SCHEMA)
    lines = pricing.price_lines(valid_sales(sales), tax, coupons).cache()
    return {"lines": lines, "customers": register, "spend": valid_spend(spend)}


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_invoices_and_total(shop):
    invoices = [round(r.Invoice, 2) for r in shop["lines"].orderBy("Transaction_ID", "Product_SKU").collect()]
    assert invoices == [112.2, 28.0, 17.0, 65.0, 53.2, 28.0, 28.0, 17.0, 25.8]
    assert round(shop["lines"].agg(F.sum("Invoice")).first()[0], 2) == 374.20


def test_new_and_one_time_customers(shop):
    assert rows(customers.monthly_new_customers(shop["lines"]), "Month", "new_customers") == [(JAN, 2), (FEB, 2)]
    assert [r.CustomerID for r in customers.one_time_customers(shop["lines"]).collect()] == [2]


def test_monthly_kpis_count_lines(shop):
    got = rows(customers.monthly_kpis(shop["lines"]), "Month", "total_cust", "total_trans", "total_invoice")
    assert [(m, c, t, round(v, 2)) for m, c, t, v in got] == [(JAN, 2, 4, 222.2), (FEB, 3, 4, 126.2),
                                                              (APR, 1, 1, 25.8)]


def test_new_customer_kpis_use_first_day_only(shop):
    got = rows(customers.monthly_new_customer_kpis(shop["lines"]), "Month", "total_new_cust", "total_trans",
               "total_invoice")
    assert [(m, c, t, round(v, 2)) for m, c, t, v in got] == [(JAN, 2, 3, 157.2), (FEB, 2, 3, 73.0)]


def test_retention_skips_empty_months(shop):
    got = rows(customers.monthly_retention(shop["lines"]), "Month", "CRR", "customer_growth_pct")
    assert got == [(JAN, 0.0, 0.0), (FEB, 33.33, 50.0), (APR, 300.0, -66.67)]
    closing = customers.with_closing_row(customers.monthly_retention(shop["lines"]), shop["lines"])
    last = closing.filter(F.col("Month") == dt.date(9999, 1, 1)).first()
    assert (last.customers_curr_month, last.customers_prev_month, last.one_time_prev_month) == (0, 1, 0)


def test_cohort_matrix_and_retention(shop):
    matrix = rows(cohorts.cohort_matrix(shop["lines"]), "CohortMonth", "Month", "customers")
    assert matrix == [(JAN, JAN, 2), (JAN, FEB, 1), (JAN, APR, 0), (FEB, JAN, 0), (FEB, FEB, 2), (FEB, APR, 1)]
    pct = rows(cohorts.cohort_retention(shop["lines"]), "CohortMonth", "Month", "retention_pct")
    assert [p for _, _, p in pct] == [100.0, 50.0, 0.0, 0.0, 100.0, 50.0]
    first = rows(cohorts.cohort_retention_first_period(shop["lines"]), "CohortMonth", "Month", "retention_pct")
    assert [p for c, _, p in first if c == FEB] == [None, None, None]


def test_coupon_comparison_drops_clicked(shop):
    got = rows(discounts.coupon_order_comparison(shop["lines"]), "Month", "Order_Without_Coupon", "Order_With_Coupon")
    assert got == [(JAN, 2, 1), (FEB, 1, 2), (APR, 0, 1)]


def test_revenue_by_location_drops_unknown_customers(shop):
    got = rows(trends.revenue_by_location(shop["lines"], shop["customers"]), "Month", "Location", "revenue")
    assert [(m, loc, round(v, 2)) for m, loc, v in got] == [(JAN, "North", 205.2), (JAN, "South", 17.0),
                                                           (FEB, "North", 109.2), (FEB, "South", 0.0)]


def test_top_products_break_ties_by_name(shop):
    got = trends.top_products_by_appearance(shop["lines"]).filter(F.col("Season") == "Winter").orderBy("Rank")
    assert [r.Product_Description for r in got.collect()] == ["Pen", "Shirt", "Cap", "Kite"]


def test_weekday_counts_distinct_orders(shop):
    tuesday = trends.weekday_sales(shop["lines"]).filter(F.col("Day_of_Week") == "Tuesday").first()
    assert (round(tuesday.Invoice, 2), tuesday.Transactions, tuesday.day_order) == (205.2, 2, 2)


def test_products_bought_together_count_baskets(spark):
    twice = spark.createDataFrame(SALES + [SALES[0]], SALES_SCHEMA)
    got = rows(baskets.products_bought_together(twice), "product_a", "product_b", "together", "baskets_a", "baskets_b", "lift")
    assert got == [("A-1", "O-1", 1, 2, 5, 0.7), ("O-1", "T-1", 1, 5, 1, 1.4)]
    assert baskets.products_bought_together(twice.limit(0)).count() == 0


def test_monthly_mann_whitney_with_tiny_samples(shop):
    """January has no ties (exact p); February ties two 28.00 lines (normal approximation)."""
    lines = shop["lines"].withColumn("discounted", F.col("Discount_pct_active") > 0)
    got = rows(mann_whitney(lines, "Invoice", F.col("discounted"), ["Month"]), "Month", "U", "method")
    assert got == [(JAN, 3.0, "exact"), (FEB, 3.0, "normal")]


def test_monthly_roi_is_mean_of_daily_returns(shop):
    roi = marketing.daily_roi(shop["lines"], shop["spend"])
    zero_day = roi.filter(F.col("Transaction_Date") == FEB).first()
    assert zero_day.roi_pct is None
    got = rows(marketing.monthly_roi(roi), "Month", "roi_pct")
    assert [(m, round(v, 2)) for m, v in got] == [(JAN, 12.6), (FEB, 70.0)]

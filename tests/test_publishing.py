"""Published grids, nightly reports and the repurchase forecast on rows made up here."""

from __future__ import annotations

import tempfile
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import same_rows
from tests.test_plans import plan_text
from tillsight.operators import cohorts, customers, discounts, grids, rollups
from tillsight.operators import forecast as forecast_ops
from tillsight.operators import trends as trend_ops
from tillsight.plans import forecast, publishing, trends
from tillsight.sources.tables import SALES_SCHEMA


def test_labels_that_differ_in_case_or_spaces_stay_apart(spark):
    labels = ["Texas", "texas", "Texas ", " ", "", "Zürich & Bern", "row_label", None]
    names = grids.column_names(labels)
    assert len({name.lower() for name in names.values()}) == len(labels) and names["Texas"] == "Texas"
    cells = [(str(r), label, f"{r}{label}") for r in range(3) for label in labels if not (r == 2 and label == "texas")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/grid"
    grids.write_wide(spark.createDataFrame(cells, "row_label string, column_label string, cell string"), folder)
    got = {(r.row_label, r.column_label): r.cell for r in grids.read_wide(spark, folder).collect()}
    assert got == {(r, label): cell for r, label, cell in cells} | {("2", "texas"): None}


def test_published_grids_hold_every_cell(spark, small_dir):
    got = publishing.publish_report_grids(spark, small_dir)
    cells = {(r.grid, r.row_label, r.column_label): r.cell for r in got.collect()}
    assert len(cells) == got.count()
    expected = {("revenue_by_category", f"{r.Month:%Y-%m}", r.Product_Category): r.revenue_text
                for r in trends.revenue_by_category_formatted(spark, small_dir).collect()}
    assert {k: v for k, v in cells.items() if k[0] == "revenue_by_category"} == expected
    assert {k[1] for k in cells if k[0] == "top_products_by_quantity"} == set("12345")
    wide = publishing.current_report_grid(spark, "cohort_matrix")
    assert wide.count() * (len(wide.columns) - 1) == sum(k[0] == "cohort_matrix" for k in cells)


def test_nightly_reports_switch_over_together(spark, small_dir, monkeypatch):
    got = {r.report: r for r in publishing.nightly_reports(spark, small_dir).collect()}
    assert len(got) == 14
    for name in ("monthly_kpis", "weekday_sales", "revenue_by_category"):
        assert got[name].share_pct == pytest.approx(100)
    assert got["revenue_by_location"].share_pct <= 100 and got["monthly_roi"].revenue is None
    before = publishing.current_run(spark, publishing.NIGHTLY_REPORTS)
    assert publishing.current_report(spark, "monthly_kpis").count() == got["monthly_kpis"].row_count

    def fails(*_):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(publishing.marketing, "monthly_roi", fails)
    with pytest.raises(RuntimeError):
        publishing.nightly_reports(spark, small_dir)
    assert publishing.current_run(spark, publishing.NIGHTLY_REPORTS) == before


def test_nightly_reports_read_the_priced_lines_six_times(spark, small_dir, monkeypatch):
    enrich, read = publishing.enrich_sales, spark.sparkContext.accumulator(0)
    sizes = []

    def counted(order):
        read.add(1)
        return True

    def watched(*args):
        lines = enrich(*args)
        sizes.append(lines.count())
        return lines.filter(F.udf(counted, "boolean")("Transaction_ID"))

    monkeypatch.setattr(publishing, "enrich_sales", watched)
    assert publishing.nightly_reports(spark, small_dir).count() == 14
    assert read.value == 6 * sizes[0]


def test_rolled_up_lines_give_the_same_reports(spark):
    # Made-up lines: repeated rows, a customer of one line, lines without a customer, status, category or value.
    rows = [(c, t, date(2020, m, d), date(2020, m, 1), p, g, s, q, v) for c, t, m, d, p, g, s, q, v in [
        (1, 1, 1, 5, "pen", "Office", "Used", 2, 4.0), (1, 1, 1, 5, "pen", "Office", "Used", 2, 4.0), (1, 2, 1, 9, "cap", None, "Clicked", 1, 3.0),
        (1, 3, 2, 1, "cap", "Wear", "Not Used", 1, None), (2, 4, 2, 3, "pen", "Office", None, 5, 9.5), (None, 5, 2, 3, "mug", "Wear", "Used", 3, 1.5),
        (3, 6, 1, 31, None, "Wear", "Not Used", 1, 2.0), (3, 7, 2, 29, "mug", "Wear", "Not Used", 0, 0.5)]]
    lines = spark.createDataFrame(rows, "CustomerID long, Transaction_ID long, Transaction_Date date, Month date, Product_Description string, "
                                        "Product_Category string, Coupon_Status string, Quantity long, Invoice double")
    buyers, products = rollups.customer_months(lines), rollups.product_months(lines)
    counts = [(customers.monthly_kpis, buyers), (customers.one_time_customers, buyers),
              (customers.monthly_retention, buyers), (discounts.coupon_order_comparison, products), (trend_ops.top_products_by_appearance, products)]
    sums = [(cohorts.cohort_retention, buyers), (discounts.invoice_by_coupon_status, products), (trend_ops.revenue_by_category, products), (trend_ops.top_products_by_quantity, products)]
    for report, rolled in [(r, {"weight": "lines", "lines": x}) for r, x in counts] + [(r, {"lines": x}) for r, x in sums]:
        ok, why = same_rows([tuple(r) for r in report(**rolled).collect()], [tuple(r) for r in report(lines).collect()])
        assert ok, f"{report.__name__}: {why}"
    assert [tuple(r) for r in customers.one_time_customers(lines).orderBy("CustomerID").collect()] == [
        (None, 5, date(2020, 2, 3), 1.5), (2, 4, date(2020, 2, 3), 9.5)]


def sales(spark, rows):
    """Sales lines of (customer, order, day), all else alike."""
    days = [(c, t, f"{d.month}/{d.day}/{d.year}", "S", "D", "Books", 1, 1.0, 0.0, "Used") for c, t, d in rows]
    return spark.createDataFrame(days, SALES_SCHEMA)


def made_up_orders(seed=4, customers=600):
    draw, start, rows = np.random.default_rng(seed), date(2020, 1, 1), []
    for customer in range(customers):
        gap = draw.choice([10, 40, 200])
        day = int(draw.integers(0, 200))
        while day <= 400:
            rows.append((customer, len(rows), start + timedelta(days=day)))
            day += 1 + int(draw.exponential(gap))
    return [*rows, (9_999, 0, start + timedelta(days=400))]


def test_forecast_orders_customers_well_and_sees_no_later_line(spark):
    rows = made_up_orders()
    latest = max(r[2] for r in rows)
    test_day = latest - timedelta(days=90)

    def run(rows):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        sales(spark, rows).write.parquet(f"{folder}/online_sales.parquet")
        return {(r.as_of, r.CustomerID): r for r in forecast.repurchase_forecast(spark, folder).collect()}

    got = run(rows)
    assert {k for k in got} == {(d, c) for d in (latest, test_day) for c, _, day in rows if day <= d}
    assert all(0 <= r.score <= 1 and (r.bought is None) == (r.as_of == latest) for r in got.values())
    bought = {c for c, _, day in rows if day > test_day}
    assert all(r.bought == (c in bought) for (d, c), r in got.items() if d == test_day)
    quality = {r.ordered_by: r.roc_area for r in forecast.current_forecast_quality(spark).collect()}
    assert quality["score"] >= quality["order_count"] > 0.5
    # Other customers buy after the test day: no test score moves.
    changed = run([r for r in rows if r[2] <= test_day or r[0] == 9_999] + [(c, 5_000 + c, latest) for c in range(0, 600, 7)])
    assert all(changed[k].score == pytest.approx(r.score, abs=1e-9) for k, r in got.items() if k[0] == test_day)


def test_roc_area_counts_ties_half(spark):
    rows = [(0.1, False), (0.5, True), (0.5, False), (0.9, True), (0.2, True), (0.7, None)]
    df = spark.createDataFrame(rows, "score double, bought boolean")
    pairs = [(a > b) + (a == b) / 2 for a, x in rows for b, y in rows if x and y is False]
    assert forecast_ops.roc_area(df, "score", "bought").first().area == pytest.approx(sum(pairs) / len(pairs))
    assert forecast_ops.roc_area(df.where("bought"), "score", "bought").first().area is None


def test_customer_states_keep_one_group_per_customer(spark):
    # Made-up orders; order 2 has lines on two days.
    sales = spark.createDataFrame([(1, 1, date(2020, 1, 1)), (1, 2, date(2020, 3, 1)), (1, 2, date(2020, 5, 1)), (2, 3, date(2020, 4, 1))],
                                  "CustomerID long, Transaction_ID long, Transaction_Date date")
    states = forecast_ops.customer_states(sales, [date(2020, 4, 15), date(2020, 2, 1)])
    tree = plan_text(states).split("\n\n")[0]
    assert tree.index("Generate (") < tree.index("HashAggregate (") and tree.count("Generate (") == 1
    assert sorted((r.as_of, r.CustomerID, r.order_count, r.bought) for r in states.collect()) == [
        (date(2020, 2, 1), 1, 1, True), (date(2020, 4, 15), 1, 2, True), (date(2020, 4, 15), 2, 1, False)]

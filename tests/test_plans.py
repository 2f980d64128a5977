"""Physical plan checks: joins, pruning and the absence of per-row Python in the reports."""

from __future__ import annotations

import contextlib
import io
import re
import tempfile

import pytest
from tillsight.plans import approx, stats


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def node_count(text: str, node: str) -> int:
    """Operators of one kind in the plan tree (each also has a numbered detail entry below the tree)."""
    return len(re.findall(rf"^[^(\n]*\b{node}\b[^\n]*\(\d+\)$", text, flags=re.M))


def test_python_only_for_exact_mann_whitney_p(spark, small_dir):
    text = plan_text(stats.monthly_discount_mann_whitney(spark, small_dir))
    assert node_count(text, "ArrowEvalPython") == 1


def test_pricing_broadcasts_lookups_and_prunes_columns(spark, small_dir):
    from tillsight.plans import customers
    text = plan_text(customers.monthly_kpis(spark, small_dir))
    assert node_count(text, "BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text
    sales_scan = [line for line in text.splitlines() if "ReadSchema" in line and "Transaction_Date" in line][0]
    assert "Product_SKU" not in sales_scan and "Product_Description" not in sales_scan


def test_first_day_reports_window_over_rollups(spark, small_dir):
    from tillsight.plans import customers
    text = plan_text(customers.monthly_new_customer_kpis(spark, small_dir))
    tree = text.split("\n\n")[0]
    window_at = tree.index("Window (")
    assert "HashAggregate" in tree[window_at:], "the per-customer window runs after the customer-day rollup"


def test_first_dates_are_joined_without_sorting_the_lines(spark):
    from tillsight.operators.customers import flag_new_customers
    lines = spark.range(1000).selectExpr("id % 7 AS CustomerID", "date_add(date'2019-01-01', cast(id % 300 AS int)) AS Transaction_Date")
    text = plan_text(flag_new_customers(lines))
    assert node_count(text, "ShuffledHashJoin") == 1
    assert node_count(text, "Sort") == 0


def test_discount_tests_share_one_count_of_the_lines(spark):
    # Made-up lines; some have no month.
    lines = spark.range(600).selectExpr("if(id % 51 = 0, null, add_months(date'2020-01-01', cast(id % 3 AS int))) AS Month",
                                        "cast(id % 2 * 10 AS int) AS Discount_pct_active", "cast(id * 7 % 101 AS double) AS Invoice")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lines"
    lines.write.parquet(folder)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows reused shuffles before it runs
    try:
        result = stats.discount_test(spark.read.parquet(folder))
        assert node_count(plan_text(result), "Scan parquet") == 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sorted((str(r.Month), r.test) for r in result.collect()) == [
        (month, "Mann-Whitney") for month in ("2020-01-01", "2020-02-01", "2020-03-01", "None")]

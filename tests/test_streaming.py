"""Streaming jobs over deliveries of sales files built by the test, with restarts."""

from __future__ import annotations

import tempfile
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tests.helpers import same_rows
from tests.test_plans import node_count, plan_text
from tillsight.operators import customers
from tillsight.operators.marketing import daily_revenue
from tillsight.operators.pricing import price_lines
from tillsight.sources.ingest import valid_sales
from tillsight.sources.tables import read_coupons, read_sales, read_tax
from tillsight.streaming import customer_counts, keyed_table
from tillsight.streaming import daily_revenue as streamed_daily
from tillsight.streaming import priced_lines as streamed_lines


def _deliver(raw, landing, k, parts=3):
    raw.filter(F.pmod(F.xxhash64(*raw.columns), F.lit(parts)) == k).write.parquet(f"{landing}/d{k}")


def test_incremental_pricing_survives_reruns(spark, small_dir):
    raw, tax, coupons = read_sales(spark, small_dir), read_tax(spark, small_dir), read_coupons(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, ckpt = f"{folder}/landing", f"{folder}/table", f"{folder}/ckpt"
    _deliver(raw, landing, 0)
    streamed_lines.run_incremental_pricing(spark, landing, table, ckpt, tax, coupons, max_files_per_trigger=1)
    streamed_lines.run_incremental_pricing(spark, landing, table, ckpt, tax, coupons)
    _deliver(raw, landing, 1)
    _deliver(raw, landing, 2)
    streamed_lines.run_incremental_pricing(spark, landing, table, ckpt, tax, coupons)
    streamed_lines.run_incremental_pricing(spark, landing, table, ckpt, tax, coupons)
    got = streamed_lines.read_priced_lines(spark, table)
    expected = price_lines(valid_sales(raw), tax, coupons)
    ok, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert ok, why
    assert streamed_lines.read_quarantine(spark, table).count() == raw.count() - valid_sales(raw).count()


def test_streamed_daily_revenue_matches_batch(spark, small_dir):
    raw, tax, coupons = read_sales(spark, small_dir), read_tax(spark, small_dir), read_coupons(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, ckpt = f"{folder}/landing", f"{folder}/table", f"{folder}/ckpt"
    for k in range(2):
        _deliver(raw, landing, k)
    streamed_daily.run_daily_revenue(spark, landing, table, ckpt, tax, coupons, max_files_per_trigger=1)
    _deliver(raw, landing, 2)
    streamed_daily.run_daily_revenue(spark, landing, table, ckpt, tax, coupons)
    streamed_daily.run_daily_revenue(spark, landing, table, ckpt, tax, coupons)
    got = streamed_daily.read_daily_revenue(spark, table)
    lines = price_lines(valid_sales(raw), tax, coupons)
    expected = daily_revenue(lines).join(lines.groupBy("Transaction_Date").agg(F.count(F.lit(1)).alias("lines")),
                                         "Transaction_Date")
    ok, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert ok, why


def test_streamed_customer_counts_match_batch_in_any_order(spark, small_dir):
    raw, tax, coupons = read_sales(spark, small_dir), read_tax(spark, small_dir), read_coupons(spark, small_dir)
    lines = price_lines(valid_sales(raw), tax, coupons)
    expected = {r.Month: [r.active_customers, 0, 0] for r in customers.monthly_active_customers(lines).collect()}
    for at, report in ((1, customers.monthly_new_customers(lines)), (2, customers.monthly_one_time_customers(lines))):
        for row in report.collect():
            expected[row.Month][at] = row[1]
    for order in ((0, 1, 2), (2, 0, 1)):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        job = (spark, f"{folder}/landing", f"{folder}/table", f"{folder}/ckpt", tax, coupons)
        for k in order:
            _deliver(raw, f"{folder}/landing", k)
            customer_counts.run_customer_counts(*job)
        customer_counts.run_customer_counts(*job)  # nothing new
        got = customer_counts.read_customer_counts(spark, f"{folder}/table").collect()
        assert {r.Month: [*r[1:]] for r in got} == expected and len(got) == len(expected)


def test_monthly_counts_read_the_customer_months_once(spark):
    # Made-up months; one row has no customer.
    jan, feb, mar = (date(2020, m, 1) for m in (1, 2, 3))
    rows = [(1, jan, 1), (1, mar, 1), (2, jan, 1), (3, mar, 2), (None, feb, 1), (4, feb, 1)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/months"
    spark.createDataFrame(rows, customer_counts.CUSTOMER_MONTHS).write.parquet(folder)
    counts = customer_counts.monthly_counts(spark.read.parquet(folder))
    assert node_count(plan_text(counts), "Scan parquet") == 1
    assert sorted(tuple(r) for r in counts.collect()) == [(jan, 2, 2, 1), (feb, 2, 2, 2), (mar, 2, 1, 0)]
    assert customer_counts.monthly_counts(spark.createDataFrame([], customer_counts.CUSTOMER_MONTHS)).count() == 0


def test_folding_keeps_values_and_bounds_what_is_read(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    schema, keys = StructType().add("k", LongType()).add("v", LongType()), ["k"]
    assert keyed_table.read_current(spark, table, schema, keys).count() == 0 and not keyed_table.fold(spark, table, schema, keys)
    expected, folds = {}, 0
    for batch in range(12):
        changed = [(k, batch * 100 + k) for k in range(batch % 5, 10, 3)]
        expected |= dict(changed)
        for _ in range(2 if batch % 4 == 1 else 1):  # some batches are replayed
            keyed_table.append_changes(spark.createDataFrame(changed, schema).coalesce(1), table, batch)
        before = keyed_table.read_current(spark, table, schema, keys)
        folds += keyed_table.fold(spark, table, schema, keys)
        now = keyed_table.read_current(spark, table, schema, keys)
        # A reader that began before the fold still sees its own version.
        assert {r.k: r.v for r in now.collect()} == {r.k: r.v for r in before.collect()} == expected
        assert len(now.inputFiles()) <= spark.sparkContext.defaultParallelism + 8
    assert 3 <= folds < 12
    # A batch that was folded already and is replayed after a restart changes nothing.
    keyed_table.append_changes(spark.createDataFrame(changed, schema), table, batch)
    assert {r.k: r.v for r in keyed_table.read_current(spark, table, schema, keys).collect()} == expected

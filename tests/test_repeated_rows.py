"""Repeated rows: found by hashes first, and only these compared in full."""

from __future__ import annotations

from collections import Counter

from tests.test_plans import plan_text
from tillsight.operators import quality
from tillsight.sources.tables import CUSTOMERS_SCHEMA, SALES_SCHEMA, TAX_SCHEMA


def test_repeats_of_odd_values_are_found(spark):
    # Made-up rows: NULLs in either column, both zeros, not-a-number, text that differs only in case or spaces.
    nan = float("nan")
    rows = [("a", 0.0), ("a", -0.0), (None, 1.0), (None, 1.0), ("b", None), ("b", None), ("b", None), (None, None), ("c", nan), ("c", nan),
            ("C", nan), ("c ", nan), ("once", 1.0)]
    found = quality.repeated_rows(spark.createDataFrame(rows, "name string, amount double")).collect()
    assert sorted((str(r.name), str(r.amount), r.occurrences) for r in found) == [
        ("None", "1.0", 2), ("a", "0.0", 2), ("b", "None", 3), ("c", "nan", 2)]


def test_rows_that_occur_once_are_mostly_left_out_before_whole_rows_are_grouped(spark):
    ids = [*range(20_000), *range(0, 20_000, 100)]
    df = spark.createDataFrame([(i, f"row {i}") for i in ids], "id long, name string")
    kept = Counter(r.id for r in quality.possibly_repeated(df).collect())
    assert all(kept[i] == 2 for i in range(0, 20_000, 100))
    assert len(kept) < 300
    assert quality.possibly_repeated(df.where("id % 100 != 0")).count() == 0


def test_quality_report_counts_repeats_by_hash_first(spark):
    # Made-up export rows: one comes three times, one twice, one once.
    line = (1, 10, "1/5/2019", "A-1", "Tee", "Apparel", 1, 5.0, 6.0, None)
    sales = spark.createDataFrame([line] * 3 + [(2, *line[1:])] * 2 + [(3, *line[1:])], SALES_SCHEMA)
    register = spark.createDataFrame([(1, "F", "Texas", 3)], CUSTOMERS_SCHEMA)
    report = quality.sales_quality_report(sales, register, spark.createDataFrame([("Apparel", 0.1)], TAX_SCHEMA))
    assert "xxhash64" in plan_text(report)
    row = report.first()
    assert (row.total_rows, row.extra_repeated_rows, row.unknown_customers) == (6, 3, 2)
    none = quality.sales_quality_report(sales.limit(0), register, spark.createDataFrame([], TAX_SCHEMA)).first()
    assert (none.total_rows, none.extra_repeated_rows) == (0, 0)

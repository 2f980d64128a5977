"""Returning customers from saved summaries against exact sets made up here."""

from __future__ import annotations

from datetime import date

import numpy as np

from tillsight.operators import returning
from tillsight.plans import tables
from tillsight.sources.ingest import valid_sales
from tillsight.sources.tables import read_sales


def test_estimates_stay_within_two_percent_of_both_months(spark):
    draw = np.random.default_rng(6)
    active = {date(2020, m, 1): set(draw.choice(200_000, size, replace=False).tolist())
              for m, size in ((1, 150_000), (2, 60_000), (4, 90_000), (5, 80), (6, 30))}
    active[date(2020, 5, 1)] |= set(list(active[date(2020, 6, 1)])[:20])
    rows = spark.createDataFrame([(c, m.replace(day=1 + c % 28)) for m, ids in active.items() for c in ids], "CustomerID long, Transaction_Date date")
    summaries = returning.monthly_summaries(rows.unionByName(rows.limit(1000))).persist()
    got = {(r.earlier_month, r.later_month): r.returning_customers for r in returning.returning_by_month(summaries).collect()}
    assert set(got) == {(a, b) for a in active for b in active if a < b}
    for (a, b), estimate in got.items():
        either = len(active[a] | active[b])
        assert abs(estimate - len(active[a] & active[b])) <= (0.02 * either if either > 100 else 1)
    first, second = [*active][:2], [*active][2:4]
    row = returning.returning_between(summaries, first, second).first()
    a, b = (set().union(*(active[m] for m in months)) for months in (first, second))
    assert abs(row.returning_customers - len(a & b)) <= 0.02 * len(a | b) and abs(row.earlier_customers - len(a)) <= 0.02 * len(a)


def test_small_shops_are_exact(spark, small_dir):
    months = {}
    for r in valid_sales(read_sales(spark, small_dir)).select("CustomerID", "Transaction_Date").distinct().collect():
        months.setdefault(r.Transaction_Date.replace(day=1), set()).add(r.CustomerID)
    got = {tuple(r)[:2]: r.returning_customers for r in tables.returning_customers(spark, small_dir).collect()}
    assert got == {(a, b): len(months[a] & months[b]) for a in months for b in months if a < b}
    assert tables.current_monthly_customers(spark).count() == len(months)

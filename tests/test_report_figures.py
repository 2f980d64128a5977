"""Reports without a SQL statement against plain recomputations of the sample exports."""

from __future__ import annotations

from collections import defaultdict
from statistics import fmean

import pytest

from tillsight.plans import approx, stats
from tillsight.plans.inputs import priced_lines


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return priced_lines(spark, small_dir).select("CustomerID", "Month", "Product_Category", "Coupon_Status", "Invoice").collect()


def test_coupon_uplift_compares_used_with_unused(spark, small_dir, lines):
    groups = defaultdict(lambda: ([], []))
    for r in lines:
        if r.Coupon_Status in ("Used", "Not Used"):
            groups[r.Month, r.Product_Category][r.Coupon_Status == "Not Used"].append(r.Invoice)
    groups = {k: v for k, v in groups.items() if all(v)}
    got = {(r.Month, r.Product_Category): r for r in stats.coupon_uplift_by_category(spark, small_dir).collect()}
    assert set(got) == set(groups)
    for k, (used, unused) in groups.items():
        row = got[k]
        assert (row.n_used, row.n_not_used) == (len(used), len(unused)) and 0 <= row.p_value <= 1
        assert (row.mean_used, row.mean_not_used) == (pytest.approx(fmean(used)), pytest.approx(fmean(unused)))


def test_estimates_stay_within_their_bounds(spark, small_dir, lines):
    months = defaultdict(lambda: (set(), []))
    for r in lines:
        months[r.Month][0].add(r.CustomerID)
        months[r.Month][1].append(r.Invoice)
    for r in approx.approx_monthly_active_customers(spark, small_dir).collect():
        exact = len(months[r.Month][0])
        assert abs(r.active_customers_estimate - exact) <= max(1, 0.03 * exact)
    quartiles = approx.approx_invoice_quartiles(spark, small_dir).collect()
    assert len(quartiles) == len(months)
    for r in quartiles:
        values = months[r.Month][1]
        assert r.n == len(values)
        for share, value in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            below, upto = sum(v < value for v in values), sum(v <= value for v in values)
            slack = 1 + len(values) / approx.QUANTILE_ACCURACY
            assert below - slack <= share * len(values) <= upto + slack

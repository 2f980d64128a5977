"""Each report against its SQL statement, run by DuckDB over the same exports."""

from __future__ import annotations

import pytest
from tillsight.plans import ( customers, marketing,
                             trends)


def test_formatted_grid_text(spark, small_dir):
    grid = {(r.Month, r.Product_Category): r.revenue for r in trends.revenue_by_category(spark, small_dir).collect()}
    for r in trends.revenue_by_category_formatted(spark, small_dir).collect():
        value = grid[(r.Month, r.Product_Category)]
        assert r.revenue_text.startswith("$")
        assert abs(float(r.revenue_text[1:].replace(",", "")) - value) <= 0.005 + 1e-9 * abs(value)

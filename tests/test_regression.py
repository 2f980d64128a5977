"""Regression on several predictors and seasonal parts against plain least squares on rows made up here."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from tillsight.operators.regression import PARTS, fit_several, seasonal_parts


def table(spark, *columns):
    return spark.createDataFrame([tuple(map(float, row)) for row in zip(*columns)], "y double, a double, b double")


def test_coefficients_and_errors_equal_the_textbook_solution(spark):
    draw = np.random.default_rng(2)
    a = 5_000 + draw.normal(size=60) * 40
    b = 0.6 * a + draw.normal(size=60) * 30
    y = 7 + 2 * a - 3 * b + draw.normal(size=60) * 10
    x = np.column_stack([np.ones(60), a, b])
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    errors = np.sqrt(np.sum((y - x @ coef) ** 2) / 57 * np.diag(np.linalg.inv(x.T @ x)))
    got = {r.term: r for r in fit_several(table(spark, y, a, b), "y", ["a", "b"]).collect()}
    critical = 2.002465459291  # of Student's t with 57 degrees of freedom, two-sided 5 %
    vif = 1 / (1 - np.corrcoef(a, b)[0, 1] ** 2)
    for term, c, e in zip(("const", "a", "b"), coef, errors):
        row = got[term]
        assert (row.coef, row.std_err, row.t) == (pytest.approx(c, rel=1e-7), pytest.approx(e, rel=1e-7), pytest.approx(c / e, rel=1e-7))
        assert (row.ci_low, row.ci_high) == (pytest.approx(c - critical * e, rel=1e-6), pytest.approx(c + critical * e, rel=1e-6))
        assert row.vif == (None if term == "const" else pytest.approx(vif, rel=1e-7)) and 0 <= row.p_value <= 1


@pytest.mark.parametrize("a, b", [([1, 2, 3, 4, 5], [2, 2, 2, 2, 2]), ([1, 2, 3, 4, 5], [7, 9, 11, 13, 15]), ([1, 2, 4], [3, 1, 1]), ([], [])])
def test_predictors_that_cannot_be_told_apart_give_no_figures(spark, a, b):
    got = fit_several(table(spark, [3, 1, 4, 1, 5][:len(a)], a, b), "y", ["a", "b"]).collect()
    assert [r.term for r in got] == ["const", "a", "b"] and all(v is None for r in got for v in tuple(r)[1:])


def test_an_exact_fit_has_no_t(spark):
    got = fit_several(table(spark, [0] * 5, [1, 2, 3, 4, 5], [1, 0, 2, 0, 3]), "y", ["a", "b"]).collect()
    assert all(r.coef == 0 and r.std_err == 0 and r.t is None and r.p_value is None for r in got)


def test_seasonal_parts_are_recovered_and_add_up(spark):
    week = np.array([5.0, -1, 0, 2, 1, -3, -4])
    year = np.array([3.0, 1, -2, 0, 4, -1, -5, 2, 2, -3, 1, -2])
    days = [date(2019, 1, 1) + timedelta(days=i) for i in range(731) if i % 90 != 7]  # with gaps
    rows = [("plain", d, float(10 + (d - days[0]).days * 0.05 + week[d.weekday()] + year[d.month - 1])) for d in days]
    rows += [("short", d, float(i)) for i, d in enumerate(days[:5])]
    got = seasonal_parts(spark.createDataFrame(rows, "name string, day date, revenue double"), "name", "day", "revenue").collect()
    assert len(got) == len(rows)
    for r in got:
        if r.name == "short":
            assert all(r[p] is None for p in PARTS)  # five weekdays and a line explain five days in many ways
        else:
            assert (r.weekday_part, r.yearly_part, r.remainder) == (
                pytest.approx(week[r.day.weekday()], abs=1e-8), pytest.approx(year[r.day.month - 1], abs=1e-8), pytest.approx(0, abs=1e-8))
            assert sum(r[p] for p in PARTS) == pytest.approx(r.revenue)

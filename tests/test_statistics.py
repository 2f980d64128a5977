"""Statistics against known answers and brute-force versions on rows built by the tests."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillsight.operators import stats


def frame(spark, groups):
    return spark.createDataFrame([(g, float(v)) for g, vals in groups.items() for v in vals], "g string, v double")


def test_anova_known_answer(spark):
    r = stats.anova_oneway(frame(spark, {"a": [1, 2, 3], "b": [4, 5, 6], "c": [7, 8, 9]}), "v", "g").first()
    assert (r.groups, r.n) == (3, 9)
    assert r.F == pytest.approx(27.0)
    assert r.p_value == pytest.approx(0.001, rel=1e-9)


def test_anova_undefined_when_no_spread(spark):
    r = stats.anova_oneway(frame(spark, {"a": [1, 1], "b": [2, 2]}), "v", "g").first()
    assert r.F is None and r.p_value is None


@pytest.mark.parametrize("values,w,p", [
    ([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236], 0.788815, 0.006704),
    ([1, 2, 4], 0.964286, 0.636887),
])
def test_shapiro_wilk_known_answers(spark, values, w, p):
    r = stats.shapiro_wilk(frame(spark, {"x": values}), "v").first()
    assert r.W == pytest.approx(w, abs=1e-6)
    assert r.p_value == pytest.approx(p, abs=1e-6)


def test_shapiro_wilk_constant_sample(spark):
    r = stats.shapiro_wilk(frame(spark, {"x": [5, 5, 5, 5]}), "v").first()
    assert (r.W, r.p_value) == (1.0, 1.0)


def test_mann_whitney_exact_and_tied(spark):
    exact = stats.mann_whitney(frame(spark, {"a": [1, 2, 3], "b": [4, 5, 6]}), "v", F.col("g") == "a").first()
    assert (exact.U, exact.method) == (0.0, "exact")
    assert exact.p_value == pytest.approx(0.1)
    tied = stats.mann_whitney(frame(spark, {"a": [1, 2, 2], "b": [2, 3, 4]}), "v", F.col("g") == "a").first()
    assert (tied.U, tied.method) == (1.0, "normal")
    assert tied.p_value == pytest.approx(0.164160, abs=1e-6)


def test_exact_mann_whitney_distribution_sums_to_one():
    for n1, n2 in [(1, 1), (3, 5), (8, 8), (2, 30)]:
        probs = [stats._exact_mw_upper(u, n1, n2) - stats._exact_mw_upper(u + 1, n1, n2) for u in range(n1 * n2 + 1)]
        assert sum(probs) == pytest.approx(1.0)
        assert probs == pytest.approx(probs[::-1])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 30), min_size=2, max_size=40), st.lists(st.integers(0, 30), min_size=1, max_size=40))
def test_mann_whitney_u_values_are_complementary(spark, a, b):
    df = frame(spark, {"a": a, "b": b})
    u1 = stats.mann_whitney(df, "v", F.col("g") == "a").first().U
    u2 = stats.mann_whitney(df, "v", F.col("g") == "b").first().U
    assert u1 + u2 == pytest.approx(len(a) * len(b))
    ranks = pd.Series(a + b).rank()
    assert u1 == pytest.approx(ranks[: len(a)].sum() - len(a) * (len(a) + 1) / 2)


def test_regression_known_answer(spark):
    pts = spark.createDataFrame([(1, 1.0, 1.0), (2, 2.0, 3.0), (3, 3.0, 2.0), (4, 4.0, 4.0)], "d int, x double, y double")
    coef = {r.term: r for r in stats.ols_coefficients(pts, "y", "x").collect()}
    assert coef["x"].coef == pytest.approx(0.8) and coef["x"].std_err == pytest.approx(0.424264, abs=1e-6)
    assert coef["const"].coef == pytest.approx(0.5) and coef["const"].std_err == pytest.approx(1.161895, abs=1e-6)
    assert coef["x"].ci_high - coef["x"].coef == pytest.approx(4.302653 * 0.424264, abs=1e-5)
    fit = stats.ols_fit_statistics(pts, "y", "x").first()
    pearson = stats.pearson_test(pts, "x", "y").first()
    assert fit.f_statistic == pytest.approx(coef["x"].t ** 2)
    assert fit.r_squared == pytest.approx(pearson.r ** 2)
    assert pearson.r == pytest.approx(0.8) and pearson.p_value == pytest.approx(0.2)
    diag = stats.ols_residual_diagnostics(pts, "y", "x", "d").first()
    assert diag.durbin_watson == pytest.approx(3.4)
    assert diag.condition_number == pytest.approx(7.468740, abs=1e-6)
    assert diag.omnibus is None


def test_counted_input_gives_the_same_tests(spark):
    # Made-up values with ties, a one-row side and a NULL, counted once and passed with weights.
    rows = [("m1", True, 5.0), ("m1", True, 5.0), ("m1", True, 7.5), ("m1", True, 9.0), ("m1", False, 5.0),
            ("m1", False, 12.0), ("m1", False, 12.0), ("m1", False, 3.0), ("m1", False, None),
            ("m2", True, 1.0), ("m2", False, 2.0), ("m2", False, 2.5), ("m2", False, 4.0), ("m2", False, 4.0)]
    lines = spark.createDataFrame(rows, "Month string, discounted boolean, Invoice double")
    counted = lines.groupBy("Month", "discounted", "Invoice").agg(F.count(F.lit(1)).alias("_rows"))

    def same(a, b, keys):
        left = {tuple(r[k] for k in keys): r.asDict() for r in a.collect()}
        right = {tuple(r[k] for k in keys): r.asDict() for r in b.collect()}
        assert left.keys() == right.keys()
        for key, row in left.items():
            for name, value in row.items():
                if isinstance(value, float):
                    assert right[key][name] == pytest.approx(value, rel=1e-9, abs=1e-12), (key, name)
                else:
                    assert right[key][name] == value, (key, name)

    same(stats.anova_oneway(lines, "Invoice", "discounted", ["Month"]),
         stats.anova_oneway(counted, "Invoice", "discounted", ["Month"], weight="_rows"), ["Month"])
    same(stats.mann_whitney(lines, "Invoice", F.col("discounted"), ["Month"]),
         stats.mann_whitney(counted, "Invoice", F.col("discounted"), ["Month"], weight="_rows"), ["Month"])
    same(stats.shapiro_wilk(lines, "Invoice", ["Month", "discounted"]),
         stats.shapiro_wilk(counted, "Invoice", ["Month", "discounted"], weight="_rows"), ["Month", "discounted"])


def test_monthly_discount_test_follows_its_parts(spark, small_dir):
    from tillsight.plans import stats as plans
    anova = {r.Month: r for r in plans.monthly_discount_anova(spark, small_dir).collect()}
    mw = {r.Month: r for r in plans.monthly_discount_mann_whitney(spark, small_dir).collect()}
    normal = {}
    for r in plans.monthly_invoice_normality(spark, small_dir).collect():
        normal[r.Month] = normal.get(r.Month, 0) + (r.p_value is not None and r.p_value > 0.05)
    out = plans.monthly_discount_test(spark, small_dir).collect()
    assert {r.Month for r in out} == set(mw)
    for r in out:
        if normal.get(r.Month, 0) == 2:
            assert r.test == "ANOVA"
            assert r.statistic == pytest.approx(anova[r.Month].F) and r.p_value == pytest.approx(anova[r.Month].p_value)
        else:
            assert r.test == "Mann-Whitney"
            assert r.statistic == pytest.approx(mw[r.Month].U) and r.p_value == pytest.approx(mw[r.Month].p_value)
        assert r.significant == (r.p_value < 0.05)


def test_score_sums_equal_those_of_single_ranks(spark):
    n, normal = 6_000, NormalDist()
    scores = [normal.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    ends = [0, 1, 5, 40, 63, 64, 65, 66, 300, 2500, 2501, 5000, 5935, 5936, 5937, 5999, 6000]
    runs = spark.createDataFrame([(a, b - a, n, a) for a, b in zip(ends, ends[1:])], "below long, c long, n long, run long")
    got = stats._with_score_sums(runs).groupBy("run").agg(F.sum("_m").alias("m"), F.sum("_m2").alias("m2")).collect()
    assert len(got) == len(ends) - 1
    for row in got:
        own = scores[row.run:ends[ends.index(row.run) + 1]]
        assert row.m == pytest.approx(math.fsum(own), abs=1e-9)
        assert row.m2 == pytest.approx(math.fsum(m * m for m in own), abs=1e-9)

"""Statistics without a defined value, quoted CSV fields, stored schemas and very large buyers."""

from __future__ import annotations

import datetime
import os
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from tillsight.functions.distributions import with_normal_quantile
from tillsight.operators import stats
from tillsight.operators.customers import flag_new_customers
from tillsight.operators.discounts import new_customer_share_by_coupon
from tillsight.plans import profiling
from tillsight.sources.csv import split_export_csv
from tillsight.sources.tables import SCHEMAS

POINTS = "x double, y double, day int"


@pytest.mark.parametrize("points", [[], [(1.0, 2.0, 1)], [(1.0, 2.0, 1), (3.0, 5.0, 2)],
                                    [(4.0, 2.0, 1), (4.0, 5.0, 2), (4.0, 6.0, 3)]])
def test_regression_without_enough_points_or_spread_is_null(spark, points):
    df = spark.createDataFrame(points, POINTS)
    for row in stats.ols_coefficients(df, "y", "x").collect():
        assert [row.coef, row.std_err, row.t, row.p_value, row.ci_low, row.ci_high] == [None] * 6
    fit = stats.ols_fit_statistics(df, "y", "x").first()
    assert fit.r_squared is None and fit.f_statistic is None and fit.aic is None
    stats.ols_residual_diagnostics(df, "y", "x", "day").collect()
    r = stats.pearson_test(df, "x", "y").first()
    assert r.p_value is None and (r.r is None or len(points) == 2)


def test_weighted_and_plain_anova_agree_on_constant_samples(spark):
    rows = [("a", 0.1)] * 7 + [("b", 0.3)] * 11
    plain = stats.anova_oneway(spark.createDataFrame(rows, "side string, v double"), "v", "side").first()
    counted = spark.createDataFrame([("a", 0.1, 7), ("b", 0.3, 11)], "side string, v double, n long")
    weighted = stats.anova_oneway(counted, "v", "side", weight="n").first()
    assert plain.F is None and weighted.F is None


def test_exact_rank_probabilities_are_never_negative():
    assert stats._exact_mw_upper(8 * 1000, 8, 1000) == pytest.approx(3.9e-20, rel=0.05)
    assert stats._exact_mw_upper(0, 3, 4) == pytest.approx(1.0)
    assert stats._exact_mw_upper(12, 3, 4) == pytest.approx(1 / 35)


def test_normal_quantile_matches_the_standard_library(spark):
    q = [1e-12, 1e-4, 0.02, 0.074, 0.076, 0.3, 0.5, 0.7, 0.93, 0.999, 1 - 1e-9]
    got = with_normal_quantile(spark.createDataFrame([(v,) for v in q], "q double"), "z", F.col("q")).collect()
    for row in got:
        assert row.z == pytest.approx(statistics.NormalDist().inv_cdf(row.q), rel=1e-9, abs=1e-12)


def test_csv_keeps_quoted_fields_and_quarantines_misfits(spark):
    # Made-up export: a comma, a doubled quote and a line break inside quotes, and a word for a number.
    text = ('CustomerID,Transaction_ID,Transaction_Date,Product_SKU,Product_Description,Product_Category,Quantity,'
            'Avg_Price,Delivery_Charges,Coupon_Status\n'
            '1,10,1/5/2019,A-1,"7"" Dog Frisbee, red",Apparel,2,5.5,6.0,Used\n'
            '2,11,1/6/2019,A-2,"two\nlines",Apparel,1,5.0,6.0,Used\n'
            '3,12,1/7/2019,A-3,Tee,Apparel,two,5.0,6.0,Used\n')
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "sales.csv")
    with open(path, "w") as file:
        file.write(text)
    good, misfits = split_export_csv(spark, path, "online_sales")
    assert [(r.Product_Description, r.Quantity) for r in good.orderBy("CustomerID").collect()] == [
        ('7" Dog Frisbee, red', 2), ("two\nlines", 1)]
    assert [(r.row[:4], r.reason) for r in misfits.collect()] == [("3,12", "no usable value: Quantity")]
    assert good.count() == 2


def test_profiles_show_what_is_stored(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([("Books", "5%", 1)], "Product_Category string, GST string, Since int").write.mode(
        "overwrite").parquet(f"{folder}/tax_amount.parquet")
    found = profiling.schema_profile(spark, folder).filter("table_name = 'tax_amount'").collect()
    assert {(r.column_name, r.data_type) for r in found} == {("Product_Category", "string"), ("GST", "string"), ("Since", "int")}


def test_a_first_day_without_coupon_status_still_counts(spark):
    day = datetime.date
    lines = spark.createDataFrame(
        [(1, day(2019, 1, 2), day(2019, 1, 1), None, 5.0), (1, day(2019, 1, 9), day(2019, 1, 1), "Used", 5.0),
         (2, day(2019, 1, 3), day(2019, 1, 1), "Used", 5.0)],
        "CustomerID long, Transaction_Date date, Month date, Coupon_Status string, Invoice double")
    assert [r.new_share for r in new_customer_share_by_coupon(lines).collect()] == [0.5]


def test_a_very_large_buyer_is_split_across_tasks(spark):
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        lines = spark.range(0, 200_000, 1, 16).select(
            F.when(F.col("id") % 10 < 6, 0).otherwise(F.col("id")).alias("CustomerID"),
            F.date_add(F.lit("2019-01-01").cast("date"), (F.col("id") % 300).cast("int")).alias("Transaction_Date"))
        flagged = flag_new_customers(lines)
        assert flagged.count() == 200_000
        flagged.write.format("noop").mode("overwrite").save()
        plan = flagged._jdf.queryExecution().executedPlan()
        flagged.collect()
        assert "skew=true" in plan.toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)

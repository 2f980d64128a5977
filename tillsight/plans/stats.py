"""Significance of discounts, and the regression of daily revenue on marketing spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import stats as ops
from tillsight.operators.ranks import describe, value_counts
from tillsight.operators.regression import fit_several
from tillsight.plans.inputs import priced_lines
from tillsight.plans.marketing import daily_roi
from tillsight.plans.sql_common import with_lines
from tillsight.sources.tables import read_sales


def _discounted() -> F.Column:
    return F.col("Discount_pct_active") > 0


def coupon_status_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """ANOVA of line invoice value across coupon statuses, with a verdict at the 5% level."""
    res = ops.anova_oneway(priced_lines(spark, data_dir), "Invoice", "Coupon_Status")
    return res.select("groups", "n", "F", "p_value", (F.col("p_value") < 0.05).alias("significant"))


def _discount_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return priced_lines(spark, data_dir).withColumn("discounted", _discounted())


def _sample_sizes(lines: DataFrame) -> DataFrame:
    return lines.groupBy("Month").agg(F.count_if("discounted").alias("n_discounted"),
                                      F.count_if(~F.col("discounted")).alias("n_undiscounted"))


def monthly_discount_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, ANOVA of invoice value between discounted and undiscounted lines."""
    lines = _discount_samples(spark, data_dir)
    res = ops.anova_oneway(lines, "Invoice", "discounted", ["Month"]).filter(F.col("groups") == 2)
    return (res.join(_sample_sizes(lines), "Month", "inner")
            .select("Month", "n_discounted", "n_undiscounted", "F", "p_value"))


def monthly_discount_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, Mann-Whitney U of discounted against undiscounted line invoice values."""
    res = ops.mann_whitney(_discount_samples(spark, data_dir), "Invoice", F.col("discounted"), ["Month"])
    return res.select("Month", F.col("n1").alias("n_discounted"), F.col("n2").alias("n_undiscounted"),
                      "U", "p_value", "method")


def monthly_invoice_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk of invoice value per month, separately for discounted and undiscounted lines."""
    return ops.shapiro_wilk(_discount_samples(spark, data_dir), "Invoice", ["Month", "discounted"])


def monthly_discount_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, whether discounted lines differ in invoice value from others."""
    return discount_test(priced_lines(spark, data_dir))


def discount_test(lines: DataFrame) -> DataFrame:
    """Per month: ANOVA when both samples look normal (Shapiro-Wilk p > 0.05), else Mann-Whitney.

    A side with fewer than 3 lines has no normality p-value and counts as
    not normal.  All three tests are grouped aggregates over all months,
    joined on the month.  They share one counted table of (month, side,
    invoice value), so the sales lines are read and shuffled once.
    """
    lines = lines.withColumn("discounted", _discounted())
    # Rows every test leaves out are dropped before counting, so the tests' own filters are
    # implied and all three read the same counted subplan (one shuffle, reused).
    usable = lines.filter(F.col("Invoice").isNotNull() & ~F.isnan("Invoice") & F.col("discounted").isNotNull())
    counted = value_counts(usable, "Invoice", ["Month", "discounted"])
    normality = ops.shapiro_wilk(counted, "Invoice", ["Month", "discounted"], weight="_rows")
    normal_months = (normality.groupBy("Month")
                     .agg(F.count_if(F.col("p_value") > 0.05).alias("_normal_sides")))
    anova = (ops.anova_oneway(counted, "Invoice", "discounted", ["Month"], weight="_rows")
             .filter(F.col("groups") == 2))
    mw = ops.mann_whitney(counted, "Invoice", F.col("discounted"), ["Month"], weight="_rows")
    both = (mw.select("Month", F.col("U"), F.col("p_value").alias("_mw_p"))
            .join(anova.select("Month", "F", F.col("p_value").alias("_anova_p")), "Month", "left")
            .join(normal_months, "Month", "left"))
    use_anova = F.coalesce(F.col("_normal_sides"), F.lit(0)) == 2
    p = F.when(use_anova, F.col("_anova_p")).otherwise(F.col("_mw_p"))
    return both.select(
        "Month", F.when(use_anova, F.lit("ANOVA")).otherwise(F.lit("Mann-Whitney")).alias("test"),
        F.when(use_anova, F.col("F")).otherwise(F.col("U")).alias("statistic"),
        p.alias("p_value"), (p < 0.05).alias("significant"))


def coupon_uplift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and category, mean invoice of used-coupon lines against not-used ones, with a Mann-Whitney test.

    Values are compared after rounding to 6 decimals, so that float noise does not break ties.
    """
    by = ["Month", "Product_Category"]
    used = F.col("Coupon_Status") == "Used"
    lines = (priced_lines(spark, data_dir).filter(F.col("Coupon_Status").isin("Used", "Not Used"))
             .withColumn("_value", F.round("Invoice", 6)))
    means = lines.groupBy(*by).agg(F.avg(F.when(used, F.col("Invoice"))).alias("mean_used"),
                                   F.avg(F.when(~used, F.col("Invoice"))).alias("mean_not_used"))
    return (ops.mann_whitney(lines, "_value", used, by).join(means, by)
            .select(*by, F.col("n1").alias("n_used"), F.col("n2").alias("n_not_used"), "mean_used", "mean_not_used", "p_value"))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_roi(spark, data_dir)


def spend_revenue_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of daily revenue on total marketing spend, with an intercept."""
    return ops.ols_coefficients(_points(spark, data_dir), "Total_Invoice", "Marketing_Spend_Total")


def spend_revenue_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ols_fit_statistics(_points(spark, data_dir), "Total_Invoice", "Marketing_Spend_Total")


def spend_revenue_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ols_residual_diagnostics(_points(spark, data_dir), "Total_Invoice", "Marketing_Spend_Total",
                                        "Transaction_Date")


def spend_revenue_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.pearson_test(_points(spark, data_dir), "Marketing_Spend_Total", "Total_Invoice")


def spend_channel_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue on offline and online spend together, and how far the two can be told apart."""
    return fit_several(_points(spark, data_dir), "Total_Invoice", ["Offline_Spend", "Online_Spend"])


def describe_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of line invoice value."""
    return describe(priced_lines(spark, data_dir), "Invoice")


DESCRIBE_INVOICE_SQL = with_lines("""
SELECT count(Invoice) AS count, avg(Invoice) AS mean, stddev_samp(Invoice) AS std, min(Invoice) AS min,
       quantile_cont(Invoice, 0.25) AS q25, quantile_cont(Invoice, 0.5) AS median,
       quantile_cont(Invoice, 0.75) AS q75, max(Invoice) AS max
FROM lines""")


def invoice_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice summary statistics per month and active discount percent."""
    return describe(priced_lines(spark, data_dir), "Invoice", ["Month", "Discount_pct_active"])


INVOICE_DISTRIBUTION_SQL = with_lines("""
SELECT Month, Discount_pct_active, count(Invoice) AS count, avg(Invoice) AS mean,
       stddev_samp(Invoice) AS std, min(Invoice) AS min, quantile_cont(Invoice, 0.25) AS q25,
       quantile_cont(Invoice, 0.5) AS median, quantile_cont(Invoice, 0.75) AS q75, max(Invoice) AS max
FROM lines GROUP BY 1, 2""")

SALES_NUMERIC_COLUMNS = ["CustomerID", "Transaction_ID", "Quantity", "Avg_Price", "Delivery_Charges"]


def describe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each numeric column of the raw sales lines, one row per column."""
    sales = read_sales(spark, data_dir)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                      for c in SALES_NUMERIC_COLUMNS])
    long_df = sales.select(F.explode(cells).alias("s")).select("s.*")
    return describe(long_df, "value", ["column_name"])


DESCRIBE_SALES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM online_sales"
    for c in SALES_NUMERIC_COLUMNS)

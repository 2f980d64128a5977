"""Data-quality checks on the raw sales export, run before reporting.

They make visible what pricing would otherwise hide: lines whose category has
no tax rate, months whose coupon is missing or offered twice, repeated export
rows, unusable dates and buyers missing from the register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import month_number_of_abbrev
from tillsight.sources.ingest import date_problem


SLOTS = 1 << 20  # of 64 marks each


def possibly_repeated(df: DataFrame) -> DataFrame:
    """The rows of ``df`` without most of those that occur only once.

    Rows are first counted by a hash of all columns, which is far smaller than
    the rows.  Hashes that occur again set a mark each, and rows with a mark
    stay.  There are at most ``SLOTS`` numbers with 64 marks each, however large
    the table, so every task can hold them all.
    """
    digest = F.xxhash64(*df.columns)
    slot, mark = F.pmod("_digest", F.lit(SLOTS)), F.expr("shiftleft(1L, cast(pmod(shiftright(_digest, 20), 64) AS int))")
    marks = (df.select(digest.alias("_digest")).groupBy("_digest").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
             .groupBy(slot.alias("_slot")).agg(F.bit_or(mark).alias("_marks")))
    return (df.withColumn("_digest", digest).join(F.broadcast(marks), slot == F.col("_slot"))
            .where(F.col("_marks").bitwiseAND(mark) != 0).select(*df.columns))


def repeated_rows(df: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once, with ``occurrences``; NULLs compare equal."""
    return (possibly_repeated(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def lookup_coverage(valid_lines: DataFrame, tax: DataFrame, coupons: DataFrame) -> DataFrame:
    """Per category of valid lines: tax present, coupon months, doubled months, unmatched ``Used`` lines."""
    per_month = valid_lines.groupBy("Product_Category", F.month("Transaction_Date").alias("Month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("Coupon_Status") == "Used").alias("used"))
    offer_months = (coupons.filter(month_number_of_abbrev("Month").isNotNull())
                    .groupBy("Product_Category", month_number_of_abbrev("Month").alias("Month"))
                    .agg(F.count(F.lit(1)).alias("offers")))
    with_offers = per_month.join(offer_months, ["Product_Category", "Month"], "left")
    per_category = with_offers.groupBy("Product_Category").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(F.col("offers").isNull(), F.col("used")).otherwise(0)).cast("bigint")
        .alias("used_lines_without_coupon"))
    text_months = coupons.groupBy("Product_Category", "Month").agg(F.count(F.lit(1)).alias("offers"))
    coupon_stats = text_months.groupBy("Product_Category").agg(
        F.count(F.lit(1)).cast("int").alias("coupon_months"),
        F.count_if(F.col("offers") > 1).cast("int").alias("doubled_coupon_months"))
    taxed = tax.select("Product_Category").distinct().withColumn("_taxed", F.lit(True))
    return (per_category
            .join(coupon_stats, "Product_Category", "left")
            .join(taxed, "Product_Category", "left")
            .select("Product_Category", "lines",
                    F.coalesce("_taxed", F.lit(False)).alias("has_tax"),
                    F.coalesce("coupon_months", F.lit(0)).alias("coupon_months"),
                    F.coalesce("doubled_coupon_months", F.lit(0)).alias("doubled_coupon_months"),
                    "used_lines_without_coupon"))


def _as_metrics(df: DataFrame) -> DataFrame:
    """One-row frame of bigint figures -> ``(metric, value)`` rows."""
    cells = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("bigint").alias("value")) for c in df.columns]
    return df.select(F.explode(F.array(*cells)).alias("m")).select("m.*")


def _one_row(parts: list[DataFrame], names: list[str]) -> DataFrame:
    """Single-row result from one-row frames, by union and pivot rather than joins."""
    long_df = _as_metrics(parts[0])
    for part in parts[1:]:
        long_df = long_df.unionByName(_as_metrics(part))
    return long_df.groupBy().pivot("metric", names).agg(F.first("value")).select(*names)


def sales_quality_report(raw_sales: DataFrame, customers: DataFrame, tax: DataFrame) -> DataFrame:
    """One-row quality summary of the raw export."""
    taxed = tax.select("Product_Category").distinct().withColumn("_taxed", F.lit(True))
    scan = raw_sales.withColumn("_invalid", date_problem("Transaction_Date").isNotNull()).join(
        taxed, "Product_Category", "left")
    main = scan.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("_invalid").alias("invalid_date_rows"),
        F.count_if(F.col("Avg_Price").isNull()).alias("null_avg_price"),
        F.count_if(F.col("Delivery_Charges").isNull()).alias("null_delivery_charges"),
        F.count_if(F.col("Coupon_Status").isNull()).alias("null_coupon_status"),
        F.count_if(~F.col("_invalid") & F.col("_taxed").isNull()).alias("lines_without_tax"))
    extra = repeated_rows(raw_sales).agg(F.coalesce(F.sum(F.col("occurrences") - 1), F.lit(0)).alias("extra_repeated_rows"))
    unknown = (raw_sales.select("CustomerID").filter(F.col("CustomerID").isNotNull()).distinct()
               .join(customers.select("CustomerID"), "CustomerID", "left_anti")
               .agg(F.count(F.lit(1)).alias("unknown_customers")))
    report = _one_row([main, extra, unknown], main.columns + ["extra_repeated_rows", "unknown_customers"])
    return report.select(
        "total_rows", "invalid_date_rows", "extra_repeated_rows", "null_avg_price", "null_delivery_charges", "null_coupon_status", "unknown_customers",
        "lines_without_tax")

"""Customer acquisition and retention.

"New" means bought on the customer's first purchase *day*: every line of that
day is new, even across several orders, and a second visit later in the same
month is not.  "Transactions" count lines, not distinct orders, and a
one-time customer has exactly one priced line in all history.

Per-customer work is grouped, never windowed over raw lines: a wholesale buyer
can hold a large share of all lines, and a grouped aggregate combines each
task's rows before the shuffle, while a window would send all of that buyer's
lines to one task.  Where a report needs the first day on every line, lines are
first rolled up to one row per customer and day (a few hundred rows even for
the largest buyer) and the window runs on that rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import month_start
from tillsight.operators.ranks import exact_quantiles
from tillsight.operators.rollups import line_count


def first_purchase_dates(lines: DataFrame) -> DataFrame:
    """``(CustomerID, Min_Transaction_Date)``: each customer's earliest date."""
    return lines.groupBy("CustomerID").agg(F.min("Transaction_Date").alias("Min_Transaction_Date"))


def flag_new_customers(lines: DataFrame) -> DataFrame:
    """Every line with its customer's first date and ``Is_New_Customer``.

    The key is wrapped in a struct so that the join shuffles both sides for
    itself instead of reusing the partitions of the grouped first dates; only
    then can adaptive execution split the partition of a very large buyer.  A
    task holds only the first dates in memory; the lines pass by unsorted.
    """
    firsts = first_purchase_dates(lines).withColumnRenamed("CustomerID", "_buyer").hint("shuffle_hash")
    return (lines.join(firsts, F.struct(F.col("CustomerID").alias("id")) == F.struct(F.col("_buyer").alias("id")), "inner")
            .drop("_buyer")
            .withColumn("Is_New_Customer", F.col("Transaction_Date") == F.col("Min_Transaction_Date")))


def customer_day_rollup(df: DataFrame, *keys: str, **aggs: F.Column) -> DataFrame:
    """Lines rolled up to (customer, day, *keys), flagged with ``is_first_day``.

    ``aggs`` name the aggregates to keep (defaults: line count and invoice
    sum).  The first-day window runs over the rollup, where one customer has
    at most one row per day and key.
    """
    aggs = aggs or {"lines": F.count(F.lit(1)), "invoice": F.sum("Invoice")}
    rolled = df.groupBy("CustomerID", "Transaction_Date", *keys).agg(
        *[expr.alias(name) for name, expr in aggs.items()])
    first = F.min("Transaction_Date").over(Window.partitionBy("CustomerID"))
    return rolled.withColumn("is_first_day", F.col("Transaction_Date") == first)


def monthly_active_customers(lines: DataFrame) -> DataFrame:
    """Distinct customers per month."""
    return lines.groupBy("Month").agg(F.count_distinct("CustomerID").alias("active_customers"))


def monthly_new_customers(lines: DataFrame) -> DataFrame:
    """Customers counted in the month of their first purchase."""
    return (first_purchase_dates(lines)
            .groupBy(month_start("Min_Transaction_Date").alias("Month"))
            .agg(F.count(F.lit(1)).alias("new_customers")))


def first_purchase_lines(lines: DataFrame) -> DataFrame:
    """One row per customer: first day, its smallest order id, its line count and value.

    Two grouped aggregates and no join: lines are rolled up per customer and
    day, then each customer keeps its earliest day (the struct minimum orders
    by date first).
    """
    days = lines.groupBy("CustomerID", "Transaction_Date").agg(
        F.min("Transaction_ID").alias("first_transaction_id"),
        F.count(F.lit(1)).alias("first_day_lines"),
        F.sum("Invoice").alias("first_day_invoice"))
    first = days.groupBy("CustomerID").agg(
        F.min(F.struct("Transaction_Date", "first_transaction_id", "first_day_lines",
                       "first_day_invoice")).alias("d"))
    return first.select("CustomerID", F.col("d.Transaction_Date").alias("first_date"),
                        "d.first_transaction_id", "d.first_day_lines", "d.first_day_invoice")


def one_time_customers(lines: DataFrame, weight: str | None = None) -> DataFrame:
    """Customers with exactly one priced line, with that line's order, date and value.

    The minimum of a single line is the line itself, so each column has its own
    and a report reads only those that it needs.
    """
    per_customer = lines.groupBy("CustomerID").agg(
        line_count(weight).alias("_lines"), *[F.min(c).alias(c) for c in ("Transaction_ID", "Transaction_Date", "Invoice")])
    return per_customer.filter(F.col("_lines") == 1).drop("_lines")


def monthly_one_time_customers(lines: DataFrame, weight: str | None = None) -> DataFrame:
    """One-time customers counted in the month of their only line."""
    return (one_time_customers(lines, weight)
            .groupBy(month_start("Transaction_Date").alias("Month"))
            .agg(F.count(F.lit(1)).alias("one_time_customers")))


def previous_row(col: str, order_by: str) -> F.Column:
    """The previous row's value in ``order_by`` order, 0 for the first row.

    The window has no partition key; it is only used on month-level results,
    which hold one row per calendar month.
    """
    return F.coalesce(F.lag(col).over(Window.orderBy(order_by)), F.lit(0))


def guarded_percent(num: F.Column, den: F.Column, guard: F.Column) -> F.Column:
    """``num / den * 100``, or 0 when ``guard`` is 0."""
    return F.when(guard != 0, F.try_divide(num, den) * 100).otherwise(F.lit(0.0))


def monthly_retention(lines: DataFrame, weight: str | None = None) -> DataFrame:
    """Month-on-month retention rate ``CRR`` and customer growth, as the shop defines them.

    ``CRR = (prev - one_time_prev) / curr * 100`` and growth is
    ``(curr / prev - 1) * 100``; both are 0 when ``prev`` is 0 and are rounded
    half to even.  "Previous" is the previous month with sales.  No customer
    sets are intersected, so CRR can exceed 100; cohort retention is the
    set-based measure.
    """
    active = monthly_active_customers(lines).withColumnRenamed("active_customers", "customers_curr_month")
    once = monthly_one_time_customers(lines, weight)
    months = (active.join(once, "Month", "left")
              .withColumn("one_time", F.coalesce(F.col("one_time_customers"), F.lit(0)).cast("bigint")))
    return retention_rates(months)


def weekly_retention(lines: DataFrame) -> DataFrame:
    """``monthly_retention`` by week, named by its Monday; "previous" is the previous week with sales."""
    week = lambda date: F.date_trunc("week", date).cast("date").alias("Week")
    active = lines.groupBy(week("Transaction_Date")).agg(F.count_distinct("CustomerID").alias("customers_curr_week"))
    once = (lines.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("lines"), F.min("Transaction_Date").alias("date"))
            .filter(F.col("lines") == 1).groupBy(week("date")).agg(F.count(F.lit(1)).alias("once")))
    curr, prev = F.col("customers_curr_week"), F.col("customers_prev_week")
    return (active.join(once, "Week", "left").withColumn("once", F.coalesce("once", F.lit(0)))
            .withColumn("customers_prev_week", previous_row("customers_curr_week", "Week").cast("bigint"))
            .withColumn("one_time_prev_week", previous_row("once", "Week").cast("bigint"))
            .select("Week", "customers_curr_week", "customers_prev_week", "one_time_prev_week",
                    F.bround(guarded_percent(prev - F.col("one_time_prev_week"), curr, prev), 2).alias("CRR"),
                    F.bround(guarded_percent(curr - prev, prev, prev), 2).alias("customer_growth_pct")))


def retention_rates(months: DataFrame) -> DataFrame:
    """Rates from ``(Month, customers_curr_month, one_time)`` month rows."""
    with_prev = (months
                 .withColumn("customers_prev_month", previous_row("customers_curr_month", "Month").cast("bigint"))
                 .withColumn("one_time_prev_month", previous_row("one_time", "Month").cast("bigint")))
    curr, prev, once = (F.col("customers_curr_month"), F.col("customers_prev_month"),
                        F.col("one_time_prev_month"))
    crr = guarded_percent(prev - once, curr, prev)
    growth = F.when(prev != 0, (F.try_divide(curr, prev) - 1) * 100).otherwise(F.lit(0.0))
    return with_prev.select(
        "Month", "customers_curr_month", "customers_prev_month", "one_time_prev_month",
        F.bround(crr.cast("double"), 2).alias("CRR"),
        F.bround(growth.cast("double"), 2).alias("customer_growth_pct"))


def with_closing_row(retention: DataFrame, lines: DataFrame, closing_month: str = "9999-01-01") -> DataFrame:
    """The retention table plus the shop's closing row that carries the last month forward.

    The closing row has no customers of its own, takes the last real month's
    customers and one-time buyers as "previous", and reports both rates as 0.
    """
    active = monthly_active_customers(lines).withColumnRenamed("active_customers", "c")
    once = monthly_one_time_customers(lines)
    last = (active.join(once, "Month", "left")
            .agg(F.max_by(F.struct("c", F.coalesce("one_time_customers", F.lit(0)).alias("o")), "Month").alias("l")))
    closing = last.select(
        F.lit(closing_month).cast("date").alias("Month"),
        F.lit(0).cast("bigint").alias("customers_curr_month"),
        F.col("l.c").cast("bigint").alias("customers_prev_month"),
        F.col("l.o").cast("bigint").alias("one_time_prev_month"),
        F.lit(0.0).alias("CRR"), F.lit(0.0).alias("customer_growth_pct"))
    return retention.unionByName(closing.filter(F.col("customers_prev_month").isNotNull()))


def monthly_kpis(lines: DataFrame, customers_name: str = "total_cust", weight: str | None = None) -> DataFrame:
    """Per month: distinct customers, lines, revenue, lines and revenue per customer."""
    monthly = lines.groupBy("Month").agg(
        F.count_distinct("CustomerID").alias(customers_name),
        line_count(weight).alias("total_trans"),
        F.sum("Invoice").alias("total_invoice"))
    return (monthly
            .withColumn("avg_trans_per_client", F.col("total_trans") / F.col(customers_name))
            .withColumn("avg_invoice_per_client", F.col("total_invoice") / F.col(customers_name)))


def monthly_new_customer_kpis(lines: DataFrame) -> DataFrame:
    """``monthly_kpis`` over first-purchase-day lines only."""
    days = customer_day_rollup(lines, "Month").filter("is_first_day")
    monthly = days.groupBy("Month").agg(
        F.count_distinct("CustomerID").alias("total_new_cust"),
        F.sum("lines").alias("total_trans"),
        F.sum("invoice").alias("total_invoice"))
    return (monthly
            .withColumn("avg_trans_per_client", F.col("total_trans") / F.col("total_new_cust"))
            .withColumn("avg_invoice_per_client", F.col("total_invoice") / F.col("total_new_cust")))


def new_vs_returning_revenue(lines: DataFrame) -> DataFrame:
    """Monthly lines and revenue of first-purchase-day lines against all later lines."""
    days = customer_day_rollup(lines, "Month")
    new = F.col("is_first_day")
    return days.groupBy("Month").agg(
        F.sum(F.when(new, F.col("lines")).otherwise(0)).cast("bigint").alias("new_lines"),
        F.coalesce(F.sum(F.when(new, F.col("invoice"))), F.lit(0.0)).alias("new_revenue"),
        F.sum(F.when(~new, F.col("lines")).otherwise(0)).cast("bigint").alias("returning_lines"),
        F.coalesce(F.sum(F.when(~new, F.col("invoice"))), F.lit(0.0)).alias("returning_revenue"))


def customer_lifetime_summary(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per buying customer: first and last date, lines, orders, revenue, cohort, region.

    The register join happens after the per-customer aggregate, so it joins
    one row per customer rather than every line.
    """
    per_customer = lines.groupBy("CustomerID").agg(
        F.min("Transaction_Date").alias("first_date"),
        F.max("Transaction_Date").alias("last_date"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("Transaction_ID").alias("transactions"),
        F.sum("Invoice").alias("revenue"))
    regions = customers.select("CustomerID", "Location")
    return (per_customer.withColumn("CohortMonth", month_start("first_date"))
            .join(regions, "CustomerID", "left"))


def signup_lags(signups: DataFrame, firsts: DataFrame) -> DataFrame:
    """Per month of ``signup``: sign-ups, how many had bought before, how many have since, and the median days these took.

    ``signups`` has ``CustomerID`` and ``signup``, ``firsts`` is
    ``first_purchase_dates``.  Sign-ups before the earliest purchase are left out.
    """
    start = firsts.agg(F.min("Min_Transaction_Date")).scalar()
    lag = F.datediff("Min_Transaction_Date", "signup")
    known = (signups.where(F.col("signup") >= start).join(firsts, "CustomerID", "left")
             .select(month_start("signup").alias("SignupMonth"), lag.alias("lag")))
    since = exact_quantiles(known.where("lag >= 0"), "lag", ["SignupMonth"], {"median_lag_days": 0.5}).drop("n")
    return (known.groupBy("SignupMonth").agg(F.count(F.lit(1)).alias("signups"), F.count_if(F.col("lag") < 0).alias("bought_before"),
                                             F.count_if(F.col("lag") >= 0).alias("bought_since"))
            .join(since, "SignupMonth", "left"))

"""SQL building blocks stating the priced lines over the five exports registered as views."""

VALID_DATE_SQL = ("regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
                  "AND try_strptime({c}, '%m/%d/%Y') IS NOT NULL")

# Valid sales lines with the date parsed.
VALID_SALES_CTE = f"""valid AS (
  SELECT CustomerID, Transaction_ID,
         CAST(try_strptime(Transaction_Date, '%m/%d/%Y') AS DATE) AS Transaction_Date,
         Product_SKU, Product_Description, Product_Category, Quantity, Avg_Price,
         Delivery_Charges, Coupon_Status
  FROM online_sales
  WHERE {VALID_DATE_SQL.format(c='Transaction_Date')}
)"""

# Priced lines: tax and month coupon attached, invoice computed.
PRICED_CTE = VALID_SALES_CTE + """,
priced AS (
  SELECT v.CustomerID, v.Transaction_ID, v.Transaction_Date, v.Product_SKU,
         v.Product_Description, v.Product_Category,
         coalesce(v.Quantity, 0) AS Quantity, coalesce(v.Avg_Price, 0.0) AS Avg_Price,
         coalesce(v.Delivery_Charges, 0.0) AS Delivery_Charges, v.Coupon_Status,
         coalesce(t.GST, 0.0) AS GST, c.Coupon_Code, coalesce(c.Discount_pct, 0) AS Discount_pct,
         CASE WHEN v.Coupon_Status = 'Used' THEN coalesce(c.Discount_pct, 0) ELSE 0 END AS Discount_pct_active,
         CAST(date_trunc('month', v.Transaction_Date) AS DATE) AS Month
  FROM valid v
  LEFT JOIN tax_amount t ON v.Product_Category = t.Product_Category
  LEFT JOIN discount_coupon c
    ON strftime(v.Transaction_Date, '%b') = c.Month AND v.Product_Category = c.Product_Category
),
lines AS (
  SELECT *, Quantity * Avg_Price * (1 - Discount_pct_active / 100) * (1 + GST) + Delivery_Charges AS Invoice
  FROM priced
)"""

SPEND_CTE = f"""spend AS (
  SELECT CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) AS Date, Offline_Spend, Online_Spend,
         Offline_Spend + Online_Spend AS Marketing_Spend_Total
  FROM marketing_spend
  WHERE {VALID_DATE_SQL.format(c='Date')}
    AND CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) IN (
      SELECT CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) FROM marketing_spend
      WHERE {VALID_DATE_SQL.format(c='Date')}
      GROUP BY 1 HAVING count(*) = 1)
),
daily AS (
  SELECT Transaction_Date, sum(Invoice) AS Total_Invoice FROM lines GROUP BY Transaction_Date
),
roi AS (
  SELECT d.Transaction_Date, d.Total_Invoice, s.Offline_Spend, s.Online_Spend, s.Marketing_Spend_Total,
         CASE WHEN s.Marketing_Spend_Total <> 0
              THEN (d.Total_Invoice - s.Marketing_Spend_Total) / s.Marketing_Spend_Total * 100 END AS roi_pct
  FROM daily d JOIN spend s ON d.Transaction_Date = s.Date
)"""


def with_lines(select_sql: str) -> str:
    """A query over the priced ``lines`` relation."""
    return f"WITH {PRICED_CTE}\n{select_sql}"


def with_roi(select_sql: str) -> str:
    """A query over the ``roi`` relation (days with both sales and spend)."""
    return f"WITH {PRICED_CTE},\n{SPEND_CTE}\n{select_sql}"

"""Reference SQL (DuckDB dialect) of the revenue checks."""

from saleskiln.plans import valid_sales_sql as V

DOUBLE_COUNTED_REVENUE_SQL = "WITH " + V.SILVER_SQL + """,
copies AS (
  SELECT order_year, order_month, net_amount, count(*) AS n, count(DISTINCT _source_file) AS f
  FROM silver
  GROUP BY order_year, order_month, net_amount, transaction_id, order_date, ship_date, customer_id, product_id, product_category, quantity,
    unit_price, city, state, payment_type, order_status, gender_clean, customer_age_clean, age_band,
    discount_pct_clean, gross_amount, shipping_delay_days
)
SELECT order_year, order_month, CAST(sum(n) AS BIGINT) AS line_count, CAST(sum(n - f) AS BIGINT) AS repeated_lines,
  CAST(sum(f - 1) AS BIGINT) AS resent_lines,
  CAST(coalesce(sum(n * net_amount), 0) AS DECIMAL(24,2)) AS net_revenue,
  CAST(coalesce(sum((n - 1) * net_amount), 0) AS DECIMAL(24,2)) AS double_counted_net
FROM copies GROUP BY order_year, order_month"""

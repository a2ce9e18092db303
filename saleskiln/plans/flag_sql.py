"""Reference SQL (DuckDB dialect) for the flag-profile queries."""

from saleskiln.plans.known_age_sql import _DATE, _DEC, _INT
from saleskiln.plans.valid_sales_sql import mean_half_up_sql

_CUR = """
cur_files AS (
  SELECT file_id, file_name, arrived_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC, file_id DESC) AS rn
    FROM landing_files) WHERE rn = 1
),
cur_lines AS (SELECT l.*, f.arrived_at AS _ingested_at FROM sales_landing l JOIN cur_files f USING (file_id))"""

SILVER_SQL = _CUR + """,
typed AS (
  SELECT """ + _INT.format(c="transaction_id", t="BIGINT") + """ AS transaction_id,
    """ + _DATE.format(c="order_date") + """ AS order_date,
    """ + _DATE.format(c="ship_date") + """ AS ship_date,
    customer_id, """ + _INT.format(c="customer_age", t="INT") + """ AS customer_age,
    gender, product_id, product_category,
    """ + _INT.format(c="quantity", t="INT") + """ AS quantity,
    """ + _DEC.format(c="unit_price", t="DECIMAL(10,2)") + """ AS unit_price,
    """ + _DEC.format(c="discount_pct", t="DECIMAL(5,2)") + """ AS discount_pct,
    city, state, payment_type, order_status, _ingested_at
  FROM cur_lines
),
silver AS (
  SELECT transaction_id, order_date, ship_date, customer_id, customer_age,
    CASE WHEN upper(trim(gender)) IN ('M', 'MALE') THEN 'M'
         WHEN upper(trim(gender)) IN ('F', 'FEMALE') THEN 'F' ELSE 'Unknown' END AS gender,
    product_id, product_category, quantity, unit_price, discount_pct,
    trim(city) AS city, upper(trim(state)) AS state, payment_type, order_status,
    CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price * (100 - coalesce(discount_pct, 0)) * 0.01
         AS DECIMAL(34,2)) AS net_amount,
    CASE WHEN unit_price IS NULL OR unit_price < 0 OR quantity <= 0 THEN false ELSE true END AS is_valid_amount,
    coalesce(customer_age BETWEEN 0 AND 110, false) AS is_valid_age,
    (CASE WHEN unit_price IS NULL OR unit_price < 0 OR quantity <= 0 THEN false ELSE true END) = false
      OR NOT coalesce(customer_age BETWEEN 0 AND 110, false)
      OR customer_id IS NULL OR product_id IS NULL AS has_data_quality_issue,
    _ingested_at
  FROM typed
)"""

CLEAN_FLAG_SQL = "WITH " + SILVER_SQL + "\nSELECT * EXCLUDE (_ingested_at) FROM silver"

_FACT_COLS = ["order_date", "ship_date", "customer_id", "product_id", "product_category", "city",
              "state", "payment_type", "order_status", "quantity", "unit_price", "discount_pct",
              "net_amount", "is_valid_amount", "has_data_quality_issue"]

FACT_SQL = SILVER_SQL + """,
fact AS (
  SELECT transaction_id, """ + ", ".join(_FACT_COLS) + """ FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _ingested_at DESC, """ + ", ".join(
    f"{c} DESC NULLS LAST" for c in _FACT_COLS) + """) AS rn
    FROM silver WHERE transaction_id IS NOT NULL) WHERE rn = 1
)"""

FACT_FLAGGED_LATEST_SQL = "WITH " + FACT_SQL + "\nSELECT * FROM fact"

CATEGORY_MONTH_STATUS_COUNTS_SQL = "WITH " + FACT_SQL + """,
cur_cat AS (
  SELECT product_id, product_category AS cat FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY _ingested_at DESC,
      product_category DESC NULLS LAST) AS rn FROM silver WHERE product_id IS NOT NULL) WHERE rn = 1
)
SELECT CAST(date_trunc('month', f.order_date) AS TIMESTAMP) AS order_month, c.cat AS product_category,
  count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(sum(net_amount) AS DECIMAL(38,2)) AS total_revenue,
  """ + mean_half_up_sql("discount_pct", 2, "DECIMAL(6,2)") + """ AS avg_discount_pct,
  count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders,
  count(*) FILTER (WHERE order_status = 'Returned') AS returned_orders,
  count(*) FILTER (WHERE order_status = 'Delivered') AS delivered_orders
FROM fact f JOIN cur_cat c USING (product_id)
GROUP BY ALL"""

CUSTOMER_SEGMENT_SALES_SQL = "WITH " + FACT_SQL + """,
cust AS (
  SELECT customer_id, CASE WHEN customer_age BETWEEN 0 AND 110 THEN customer_age END AS age,
    gender AS g, state AS st FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at DESC,
      customer_age DESC NULLS LAST, gender DESC NULLS LAST, city DESC NULLS LAST,
      state DESC NULLS LAST) AS rn FROM silver WHERE customer_id IS NOT NULL) WHERE rn = 1
)
SELECT c.g AS gender,
  CASE WHEN c.age IS NULL THEN 'Unknown' WHEN c.age < 25 THEN 'Under 25' WHEN c.age < 40 THEN '25-39'
       WHEN c.age < 60 THEN '40-59' ELSE '60+' END AS age_bracket,
  c.st AS state, count(*) AS order_count, count(DISTINCT f.customer_id) AS distinct_customers,
  CAST(sum(net_amount) AS DECIMAL(38,2)) AS total_revenue,
  """ + mean_half_up_sql("net_amount", 2, "DECIMAL(38,2)") + """ AS avg_order_value,
  count(*) FILTER (WHERE order_status = 'Returned') AS returned_orders
FROM fact f JOIN cust c USING (customer_id)
GROUP BY ALL"""

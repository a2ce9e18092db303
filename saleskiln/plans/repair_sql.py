"""Reference SQL (DuckDB dialect) for the repair-profile queries."""

from saleskiln.plans.quality_reports_sql import _pct
from saleskiln.plans.valid_sales_sql import TYPED_LINES_SQL, mean_half_up_sql

_TYPED = TYPED_LINES_SQL.replace("AS DECIMAL(6,2)) END AS discount_pct",
                                 "AS DECIMAL(5,2)) END AS discount_pct")

SILVER_SQL = _TYPED + """,
kept AS (
  SELECT *, CASE WHEN discount_pct BETWEEN 0 AND 100 THEN discount_pct ELSE 0 END AS d
  FROM typed
  WHERE transaction_id IS NOT NULL AND order_date IS NOT NULL
    AND customer_id IS NOT NULL AND customer_id <> '' AND product_id IS NOT NULL AND product_id <> ''
    AND quantity > 0 AND unit_price > 0
),
silver AS (
  SELECT transaction_id, order_date,
    CASE WHEN ship_date >= order_date THEN ship_date END AS ship_date,
    customer_id,
    CASE WHEN customer_age BETWEEN 18 AND 95 THEN customer_age END AS customer_age,
    CASE WHEN upper(trim(gender)) IN ('M', 'MALE') THEN 'M'
         WHEN upper(trim(gender)) IN ('F', 'FEMALE') THEN 'F' END AS gender,
    product_id, product_category, quantity, unit_price,
    CAST(CASE WHEN discount_pct IS NULL THEN 0 WHEN discount_pct BETWEEN 0 AND 100 THEN discount_pct END
         AS DECIMAL(5,2)) AS discount_pct,
    city, state, coalesce(payment_type, 'Unknown') AS payment_type, order_status,
    CAST(quantity * unit_price AS DECIMAL(14,2)) AS gross_amount,
    CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price * d * 0.01 AS DECIMAL(14,2)) AS discount_amount,
    CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price * (100 - d) * 0.01 AS DECIMAL(14,2)) AS net_amount,
    CASE WHEN ship_date >= order_date THEN CAST(ship_date - order_date AS INT) END AS days_to_ship,
    CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month
  FROM kept
)"""

CLEAN_REPAIR_SQL = "WITH " + SILVER_SQL + "\nSELECT * FROM silver"

_FACT_COLS = ["order_date", "ship_date", "customer_id", "product_id", "product_category", "city",
              "state", "payment_type", "order_status", "quantity", "unit_price", "discount_pct",
              "gross_amount", "discount_amount", "net_amount", "days_to_ship", "order_year",
              "order_month"]

FACT_SQL = SILVER_SQL + """,
fact AS (
  SELECT transaction_id, """ + ", ".join(_FACT_COLS) + """ FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY """ + ", ".join(
    f"{c} DESC NULLS LAST" for c in _FACT_COLS) + """) AS rn FROM silver) WHERE rn = 1
)"""

FACT_LATEST_TRANSACTION_SQL = "WITH " + FACT_SQL + "\nSELECT * FROM fact"

CUSTOMER_DEMOGRAPHICS_SQL = "WITH " + FACT_SQL + """,
cust AS (
  SELECT customer_id, gender AS g, customer_age AS a FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST,
      transaction_id DESC NULLS LAST, gender DESC NULLS LAST, customer_age DESC NULLS LAST) AS rn
    FROM silver) WHERE rn = 1
),
j AS (
  SELECT f.state, f.customer_id, f.net_amount, f.order_status,
    coalesce(c.g, 'Unknown') AS gender,
    CASE WHEN c.a IS NULL THEN 'Unknown' WHEN c.a < 25 THEN '18-24' WHEN c.a < 35 THEN '25-34'
         WHEN c.a < 50 THEN '35-49' WHEN c.a < 65 THEN '50-64' ELSE '65+' END AS age_band
  FROM fact f LEFT JOIN cust c USING (customer_id)
),
g AS (
  SELECT state, gender, age_band, count(DISTINCT customer_id) AS distinct_customers,
    count(*) AS total_orders, CAST(sum(net_amount) AS DECIMAL(24,2)) AS net_revenue,
    """ + mean_half_up_sql("net_amount", 2, "DECIMAL(15,2)") + """ AS avg_order_value,
    count(*) FILTER (WHERE order_status = 'Returned') AS ret,
    count(*) FILTER (WHERE order_status = 'Cancelled') AS can
  FROM j GROUP BY ALL
)
SELECT state, gender, age_band, distinct_customers, total_orders, net_revenue, avg_order_value,
  """ + _pct("ret", "total_orders") + " AS return_rate_pct, " + _pct("can", "total_orders") + \
    """ AS cancellation_rate FROM g"""

MONTHLY_CATEGORY_STATE_SALES_SQL = "WITH " + FACT_SQL + """,
g AS (
  SELECT order_year, order_month, product_category, state,
    count(*) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity,
    CAST(sum(gross_amount) AS DECIMAL(24,2)) AS gross_revenue,
    CAST(sum(discount_amount) AS DECIMAL(24,2)) AS total_discount,
    CAST(sum(net_amount) AS DECIMAL(24,2)) AS net_revenue,
    """ + mean_half_up_sql("net_amount", 2, "DECIMAL(15,2)") + """ AS avg_order_value,
    """ + mean_half_up_sql("discount_pct", 2, "DECIMAL(6,2)") + """ AS avg_discount_pct,
    count(*) FILTER (WHERE order_status = 'Delivered') AS delivered_orders,
    count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders,
    count(*) FILTER (WHERE order_status = 'Returned') AS returned_orders,
    """ + mean_half_up_sql("days_to_ship", 1, "DOUBLE") + """ AS avg_days_to_ship
  FROM fact GROUP BY ALL
)
SELECT * FROM g"""

LOCATION_REGION_HISTORY_SQL = "WITH " + SILVER_SQL + """
SELECT s.city, s.state, coalesce(r.region, 'Other') AS region, min(s.order_date) AS __START_AT,
  CAST(NULL AS DATE) AS __END_AT
FROM silver s LEFT JOIN state_regions r ON s.state = r.state_code
GROUP BY s.city, s.state, r.region"""

PAYMENT_TYPE_HISTORY_SQL = "WITH " + SILVER_SQL + """
SELECT payment_type,
  CASE WHEN payment_type IN ('Card', 'UPI', 'Crypto') THEN 'Digital'
       WHEN payment_type = 'COD' THEN 'Cash on Delivery' ELSE 'Unknown' END AS payment_group,
  min(order_date) AS __START_AT, CAST(NULL AS DATE) AS __END_AT
FROM silver GROUP BY ALL"""

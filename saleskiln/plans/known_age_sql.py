"""Reference SQL (DuckDB dialect) for the known-age star schema and its reports."""

from saleskiln.plans.valid_sales_sql import CURRENT_LINES_SQL

_INT = "CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') THEN TRY_CAST(trim({c}) AS {t}) END"
_DEC = "CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim({c}) AS {t}) END"
_DATE = "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(trim({c}) AS DATE) END"


def _key(key: str, start: str) -> str:
    """63-bit surrogate key: the first 16 hex digits of MD5 of key, '|' and start, halved."""
    return f"CAST(CAST(('0x' || substr(md5({key} || '|' || strftime({start}, '%Y-%m-%d')), 1, 16)) AS UBIGINT) // 2 AS BIGINT)"


SILVER_SQL = CURRENT_LINES_SQL + """,
typed AS (
  SELECT """ + _INT.format(c="transaction_id", t="BIGINT") + """ AS transaction_id,
    """ + _DATE.format(c="order_date") + """ AS order_date,
    """ + _DATE.format(c="ship_date") + """ AS ship_date,
    customer_id, """ + _INT.format(c="customer_age", t="INT") + """ AS customer_age,
    gender, product_id, product_category,
    """ + _INT.format(c="quantity", t="INT") + """ AS quantity,
    """ + _DEC.format(c="unit_price", t="DECIMAL(10,2)") + """ AS unit_price,
    """ + _DEC.format(c="discount_pct", t="DECIMAL(5,2)") + """ AS discount_pct,
    city, state, payment_type, order_status
  FROM cur_lines
),
silver AS (
  SELECT transaction_id, order_date, ship_date, customer_id, customer_age,
    CASE WHEN upper(trim(gender)) IN ('M', 'MALE') THEN 'Male'
         WHEN upper(trim(gender)) IN ('F', 'FEMALE') THEN 'Female' ELSE 'Unknown' END AS gender,
    product_id, product_category, quantity, unit_price, discount_pct,
    CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(21,2)) AS gross_amount,
    CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price * discount_pct * 0.01 AS DECIMAL(31,8)) AS discount_amount,
    CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price * (100 - discount_pct) * 0.01 AS DECIMAL(32,8)) AS net_amount,
    CAST(ship_date - order_date AS INT) AS days_to_ship,
    city, state, coalesce(payment_type, 'Unknown') AS payment_type, order_status
  FROM typed
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND order_date IS NOT NULL AND ship_date IS NOT NULL AND quantity >= 0 AND unit_price > 0
    AND customer_age BETWEEN 0 AND 120
)"""

CLEAN_KNOWN_AGE_SQL = "WITH " + SILVER_SQL + "\nSELECT * FROM silver"

CUSTOMER_HISTORY_CTE = """,
c_day AS (
  SELECT customer_id, order_date, customer_age, gender, city, state FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, order_date ORDER BY
      customer_age DESC NULLS LAST, gender DESC NULLS LAST, city DESC NULLS LAST,
      state DESC NULLS LAST) AS rn FROM silver) WHERE rn = 1
),
c_mark AS (
  SELECT *, lag(struct_pack(customer_age, gender, city, state)) OVER w AS prev,
    row_number() OVER w AS pos
  FROM c_day WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
),
c_open AS (
  SELECT * FROM c_mark
  WHERE pos = 1 OR prev IS DISTINCT FROM struct_pack(customer_age, gender, city, state)
),
customer_history AS (
  SELECT """ + _key("customer_id", "order_date") + """ AS customer_key, customer_id,
    customer_age, gender, city, state, order_date AS __START_AT,
    lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS __END_AT
  FROM c_open
)"""

PRODUCT_HISTORY_CTE = """,
p_day AS (
  SELECT product_id, order_date, max(product_category) AS product_category
  FROM silver GROUP BY ALL
),
p_mark AS (
  SELECT *, lag(product_category) OVER w AS prev, row_number() OVER w AS pos
  FROM p_day WINDOW w AS (PARTITION BY product_id ORDER BY order_date)
),
product_history AS (
  SELECT """ + _key("product_id", "order_date") + """ AS product_key, product_id, product_category,
    order_date AS __START_AT,
    lead(order_date) OVER (PARTITION BY product_id ORDER BY order_date) AS __END_AT
  FROM p_mark WHERE pos = 1 OR prev IS DISTINCT FROM product_category
)"""

DIMS_CTE = CUSTOMER_HISTORY_CTE + PRODUCT_HISTORY_CTE + """,
dates AS (
  SELECT DISTINCT d AS date_value FROM (
    SELECT order_date AS d FROM silver UNION ALL SELECT ship_date FROM silver) WHERE d IS NOT NULL
),
date_dimension AS (
  SELECT CAST(strftime(date_value, '%Y%m%d') AS INT) AS date_key, date_value,
    CAST(year(date_value) AS INT) AS year, CAST(quarter(date_value) AS INT) AS quarter,
    CAST(month(date_value) AS INT) AS month, strftime(date_value, '%B') AS month_name,
    CAST(day(date_value) AS INT) AS day, CAST(dayofweek(date_value) + 1 AS INT) AS day_of_week,
    strftime(date_value, '%A') AS day_name, dayofweek(date_value) IN (0, 6) AS is_weekend
  FROM dates
),
location_numbering AS (
  SELECT CAST(row_number() OVER (ORDER BY state, city) AS BIGINT) AS location_key, city, state
  FROM (SELECT DISTINCT city, state FROM silver WHERE city IS NOT NULL AND state IS NOT NULL)
),
fact AS (
  SELECT s.transaction_id, c.customer_key, p.product_key,
    CAST(strftime(s.order_date, '%Y%m%d') AS INT) AS order_date_key,
    CAST(strftime(s.ship_date, '%Y%m%d') AS INT) AS ship_date_key, l.location_key,
    s.quantity, s.unit_price, s.discount_pct, s.gross_amount, s.discount_amount, s.net_amount,
    s.days_to_ship, s.payment_type, s.order_status, s.order_date, s.ship_date
  FROM silver s
  JOIN customer_history c ON s.customer_id = c.customer_id AND c.__END_AT IS NULL
  JOIN product_history p ON s.product_id = p.product_id AND p.__END_AT IS NULL
  JOIN date_dimension od ON od.date_key = CAST(strftime(s.order_date, '%Y%m%d') AS INT)
  JOIN date_dimension sd ON sd.date_key = CAST(strftime(s.ship_date, '%Y%m%d') AS INT)
  JOIN location_numbering l ON s.city = l.city AND s.state = l.state
),
daily AS (
  SELECT f.order_date AS date_value, p.product_category, count(*) AS transaction_count,
    CAST(sum(quantity) AS BIGINT) AS total_quantity,
    CAST(sum(gross_amount) AS DECIMAL(31,2)) AS total_gross_sales,
    CAST(sum(discount_amount) AS DECIMAL(38,8)) AS total_discounts,
    CAST(sum(net_amount) AS DECIMAL(38,8)) AS total_net_sales,
    <avg_net> AS avg_transaction_value
  FROM fact f JOIN product_history p ON f.product_key = p.product_key AND p.__END_AT IS NULL
  GROUP BY ALL
),
lifetime AS (
  SELECT c.customer_id, c.customer_age, c.gender, c.city, c.state,
    count(*) AS total_transactions, CAST(sum(quantity) AS BIGINT) AS total_items_purchased,
    CAST(sum(net_amount) AS DECIMAL(38,8)) AS lifetime_value,
    <avg_net> AS avg_order_value,
    min(order_date) AS first_purchase_date, max(order_date) AS last_purchase_date,
    CAST(max(order_date) - min(order_date) AS INT) AS customer_tenure_days
  FROM fact f JOIN customer_history c ON f.customer_key = c.customer_key AND c.__END_AT IS NULL
  GROUP BY ALL
)"""


def _avg_scale12(col: str) -> str:
    """Mean of a decimal column with 8 places, rounded half up to 12 places, exactly."""
    num = f"CAST(sum({col}) * 100000000 AS HUGEINT)"
    den = f"CAST(count({col}) AS HUGEINT)"
    # mean * 10^12 = num * 10^4 / den, rounded half up (away from zero)
    r = (f"CASE WHEN {num} >= 0 THEN (2 * {num} * 10000 + {den}) // (2 * {den}) "
         f"ELSE -((-2 * {num} * 10000 + {den}) // (2 * {den})) END")
    return f"CAST(CAST({r} AS DECIMAL(38,0)) * 0.000000000001 AS DECIMAL(36,12))"


_DIMS = DIMS_CTE.replace("<avg_net>", _avg_scale12("net_amount"))
_BASE = "WITH " + SILVER_SQL + _DIMS

CUSTOMER_HISTORY_SQL = _BASE + "\nSELECT * FROM customer_history"
PRODUCT_HISTORY_SQL = _BASE + "\nSELECT * FROM product_history"
DATE_DIMENSION_SQL = _BASE + "\nSELECT * FROM date_dimension"
LOCATION_NUMBERING_SQL = _BASE + "\nSELECT * FROM location_numbering"
FACT_STAR_KEYS_SQL = _BASE + "\nSELECT * FROM fact"
DAILY_CATEGORY_SALES_SQL = _BASE + "\nSELECT * FROM daily"
CUSTOMER_LIFETIME_METRICS_SQL = _BASE + "\nSELECT * FROM lifetime"

REVENUE_RECONCILIATION_SQL = _BASE + """,
t AS (
  SELECT 'fact_star_keys' AS object_name, CAST(sum(net_amount) AS DECIMAL(38,8)) AS total_net FROM fact
  UNION ALL SELECT 'daily_category_sales', CAST(sum(total_net_sales) AS DECIMAL(38,8)) FROM daily
  UNION ALL SELECT 'customer_lifetime_metrics', CAST(sum(lifetime_value) AS DECIMAL(38,8)) FROM lifetime
)
SELECT object_name, total_net, (SELECT total_net FROM t WHERE object_name = 'fact_star_keys') AS fact_total,
  coalesce(total_net = (SELECT total_net FROM t WHERE object_name = 'fact_star_keys'), false) AS matches
FROM t"""

GENDER_SUMMARY_SQL = "WITH " + SILVER_SQL + """
SELECT gender, count(*) AS transaction_count, """ + _avg_scale12("net_amount") + """ AS avg_net_amount
FROM silver GROUP BY ALL"""

MONTHLY_CATEGORY_REPORT_SQL = _BASE + """
SELECT d.year, d.month, d.month_name, p.product_category,
  CAST(sum(f.net_amount) AS DECIMAL(38,8)) AS net_sales, count(DISTINCT f.transaction_id) AS transactions
FROM fact f JOIN date_dimension d ON f.order_date_key = d.date_key
JOIN product_history p ON f.product_key = p.product_key AND p.__END_AT IS NULL
GROUP BY ALL"""

LATEST_DAILY_SALES_TOP_SQL = _BASE + """
SELECT date_value, product_category, transaction_count, total_net_sales FROM daily
ORDER BY date_value DESC, total_net_sales DESC NULLS LAST, product_category ASC NULLS LAST LIMIT 20"""

TOP_CUSTOMERS_SQL = _BASE + """
SELECT customer_id, total_transactions, lifetime_value, first_purchase_date, last_purchase_date
FROM lifetime ORDER BY lifetime_value DESC NULLS LAST, customer_id LIMIT 20"""

CUSTOMER_AS_OF_SQL = _BASE + """
SELECT customer_id, customer_age, gender, city, state, __START_AT, __END_AT FROM customer_history
WHERE __START_AT <= DATE '2025-01-01' AND (__END_AT IS NULL OR __END_AT > DATE '2025-01-01')"""

CUSTOMER_VERSION_LIST_SQL = _BASE + """
SELECT CAST(row_number() OVER (ORDER BY __START_AT) AS INT) AS version_no, __START_AT AS valid_from,
  __END_AT AS valid_to, customer_age, gender, city, state
FROM customer_history WHERE customer_id = 'CUST1'"""

"""Reference SQL (DuckDB dialect) stating what the default-profile queries return.

The tests run these over the landed tables registered as views under their own names
and compare them with the Spark plans.  Money stays decimal throughout: division is
done as multiplication by 0.01 and rounded means as exact integer arithmetic.
"""

# Lines of the newest version of each file name, with the file name.
CURRENT_LINES_SQL = """
cur_files AS (
  SELECT file_id, file_name FROM (
    SELECT file_id, file_name, row_number() OVER (
      PARTITION BY file_name ORDER BY modified_at DESC, file_id DESC) AS rn
    FROM landing_files) WHERE rn = 1
),
cur_lines AS (
  SELECT l.*, f.file_name AS _source_file FROM sales_landing l JOIN cur_files f USING (file_id)
)"""

# Typed lines of the default profile: strict shapes, else NULL.
TYPED_LINES_SQL = CURRENT_LINES_SQL + """,
typed AS (
  SELECT
    CASE WHEN regexp_full_match(trim(transaction_id), '-?[0-9]+') THEN TRY_CAST(trim(transaction_id) AS BIGINT) END AS transaction_id,
    CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(order_date) AS DATE) END AS order_date,
    CASE WHEN regexp_full_match(trim(ship_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(ship_date) AS DATE) END AS ship_date,
    trim(customer_id) AS customer_id,
    CASE WHEN regexp_full_match(trim(customer_age), '-?[0-9]+') THEN TRY_CAST(trim(customer_age) AS INT) END AS customer_age,
    trim(gender) AS gender,
    trim(product_id) AS product_id,
    trim(product_category) AS product_category,
    CASE WHEN regexp_full_match(trim(quantity), '-?[0-9]+') THEN TRY_CAST(trim(quantity) AS INT) END AS quantity,
    CASE WHEN regexp_full_match(trim(unit_price), '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(unit_price) AS DECIMAL(12,2)) END AS unit_price,
    CASE WHEN regexp_full_match(trim(discount_pct), '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(discount_pct) AS DECIMAL(6,2)) END AS discount_pct,
    trim(city) AS city, trim(state) AS state, trim(payment_type) AS payment_type,
    trim(order_status) AS order_status,
    CASE WHEN regexp_full_match(trim(ingestion_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(ingestion_date) AS DATE) END AS ingestion_date,
    _source_file, file_id
  FROM cur_lines
)"""

SILVER_SQL = TYPED_LINES_SQL + """,
silver AS (
  SELECT transaction_id, order_date, ship_date, customer_id, product_id, product_category,
    quantity, unit_price, city, state, payment_type, order_status, ingestion_date,
    CASE WHEN gender IN ('M', 'Male') THEN 'Male' WHEN gender IN ('F', 'Female') THEN 'Female'
         ELSE 'Unknown' END AS gender_clean,
    CASE WHEN customer_age BETWEEN 0 AND 120 THEN customer_age END AS customer_age_clean,
    CASE WHEN customer_age IS NULL OR customer_age NOT BETWEEN 0 AND 120 THEN 'Unknown'
         WHEN customer_age < 18 THEN '<18' WHEN customer_age < 30 THEN '18-29'
         WHEN customer_age < 45 THEN '30-44' WHEN customer_age < 60 THEN '45-59' ELSE '60+' END AS age_band,
    CAST(CASE WHEN discount_pct BETWEEN 0 AND 100 THEN discount_pct ELSE 0 END AS DECIMAL(6,2)) AS discount_pct_clean,
    CAST(quantity * unit_price AS DECIMAL(14,2)) AS gross_amount,
    CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price
         * (100 - CASE WHEN discount_pct BETWEEN 0 AND 100 THEN discount_pct ELSE 0 END) * 0.01
         AS DECIMAL(14,2)) AS net_amount,
    CAST(ship_date - order_date AS INT) AS shipping_delay_days,
    CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month,
    _source_file
  FROM typed
  WHERE transaction_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 AND unit_price > 0
)"""

CLEAN_VALID_SALES_SQL = "WITH " + SILVER_SQL + "\nSELECT * FROM silver"

FACT_SQL = SILVER_SQL + """,
fact AS (
  SELECT transaction_id, order_status, payment_type, customer_id, product_id, product_category,
    md5(concat_ws('|', city, state)) AS location_id, order_date, ship_date, order_year, order_month,
    quantity, unit_price, discount_pct_clean, gross_amount, net_amount, shipping_delay_days
  FROM silver
)"""

FACT_SALES_ROWS_SQL = "WITH " + FACT_SQL + "\nSELECT * FROM fact"


def mean_half_up_sql(col: str, scale: int, as_type: str) -> str:
    """Exact mean of a decimal column rounded half up, via scaled integers."""
    m = 10 ** scale
    num = f"CAST(sum({col}) * {m} AS HUGEINT)"
    den = f"CAST(count({col}) AS HUGEINT)"
    rounded = (f"CASE WHEN {num} >= 0 THEN (2 * {num} + {den}) // (2 * {den}) "
               f"ELSE -((-2 * {num} + {den}) // (2 * {den})) END")
    return f"CAST(CAST({rounded} AS DECIMAL(38,0)) * {1 / m} AS {as_type})"


CATEGORY_MONTH_SALES_SQL = "WITH " + FACT_SQL + """
SELECT product_category, order_year, order_month,
  count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS total_units,
  CAST(sum(gross_amount) AS DECIMAL(24,2)) AS total_gross,
  CAST(sum(net_amount) AS DECIMAL(24,2)) AS total_net,
  <avg_disc> AS avg_discount_pct,
  <avg_net> AS avg_order_value,
  count(DISTINCT customer_id) AS distinct_customers
FROM fact GROUP BY ALL"""

LOCATION_HISTORY_SQL = "WITH " + SILVER_SQL + """
SELECT md5(concat_ws('|', city, state)) AS location_id, city, state,
  min(order_date) AS __START_AT, CAST(NULL AS DATE) AS __END_AT
FROM silver WHERE city IS NOT NULL AND state IS NOT NULL GROUP BY ALL"""

CATEGORY_HISTORY_SQL = "WITH " + SILVER_SQL + """
SELECT product_category, min(order_date) AS __START_AT, CAST(NULL AS DATE) AS __END_AT
FROM silver WHERE product_category IS NOT NULL GROUP BY ALL"""

CUSTOMER_LATEST_SQL = "WITH " + SILVER_SQL + """
SELECT customer_id, customer_age_clean, gender_clean, age_band, order_date AS last_order_date FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST,
    customer_age_clean DESC NULLS LAST, gender_clean DESC NULLS LAST, age_band DESC NULLS LAST) AS rn
  FROM silver WHERE customer_id IS NOT NULL) WHERE rn = 1"""

PRODUCT_LATEST_SQL = "WITH " + SILVER_SQL + """
SELECT product_id, product_category, order_date AS last_order_date FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date DESC NULLS LAST,
    product_category DESC NULLS LAST) AS rn
  FROM silver WHERE product_id IS NOT NULL) WHERE rn = 1"""

STATE_STATUS_SALES_SQL = "WITH " + FACT_SQL + """,
loc AS (SELECT DISTINCT md5(concat_ws('|', city, state)) AS location_id, state
        FROM silver WHERE city IS NOT NULL AND state IS NOT NULL)
SELECT l.state, f.order_status, count(*) AS order_count,
  CAST(sum(quantity) AS BIGINT) AS total_units,
  CAST(sum(net_amount) AS DECIMAL(24,2)) AS total_net,
  <avg_net> AS avg_order_value,
  count(DISTINCT customer_id) AS distinct_customers
FROM fact f JOIN loc l USING (location_id) GROUP BY ALL"""


def _fill(sql: str) -> str:
    return (sql.replace("<avg_disc>", mean_half_up_sql("discount_pct_clean", 2, "DECIMAL(7,2)"))
            .replace("<avg_net>", mean_half_up_sql("net_amount", 2, "DECIMAL(15,2)")))


CATEGORY_MONTH_SALES_SQL = _fill(CATEGORY_MONTH_SALES_SQL)
STATE_STATUS_SALES_SQL = _fill(STATE_STATUS_SALES_SQL)

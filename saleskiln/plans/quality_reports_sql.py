"""Reference SQL (DuckDB dialect) for the quality reports and dashboard queries."""

from saleskiln.plans.valid_sales_sql import FACT_SQL, SILVER_SQL, TYPED_LINES_SQL, mean_half_up_sql


def _pct(part: str, whole: str) -> str:
    """round(100 * part / whole, 2) half up, exactly, as a double."""
    num = f"(CAST({part} AS HUGEINT) * 100)"
    den = f"CAST(NULLIF({whole}, 0) AS HUGEINT)"
    cents = f"((2 * {num} * 100 + {den}) // (2 * {den}))"
    return f"CAST({cents} AS DOUBLE) / 100"


QUARANTINE_REJECTS_SQL = "WITH " + TYPED_LINES_SQL.replace(
    "    _source_file, file_id\n  FROM cur_lines",
    "    _source_file, file_id, transaction_id AS r_tid, order_date AS r_od, customer_id AS r_cid,\n"
    "    product_id AS r_pid, quantity AS r_q, unit_price AS r_up\n  FROM cur_lines") + """
SELECT r_tid AS transaction_id, r_od AS order_date, r_cid AS customer_id, r_pid AS product_id,
  r_q AS quantity, r_up AS unit_price, file_id,
  list_filter([CASE WHEN transaction_id IS NULL THEN 'valid_transaction' END,
               CASE WHEN order_date IS NULL THEN 'valid_order_date' END,
               CASE WHEN coalesce(quantity > 0, false) THEN NULL ELSE 'positive_quantity' END,
               CASE WHEN coalesce(unit_price > 0, false) THEN NULL ELSE 'positive_price' END],
              lambda x: x IS NOT NULL) AS failed_rules
FROM typed
WHERE NOT (transaction_id IS NOT NULL AND order_date IS NOT NULL
           AND coalesce(quantity > 0, false) AND coalesce(unit_price > 0, false))"""

_RULES = [
    ("valid_transaction", "transaction_id IS NOT NULL"),
    ("valid_order_date", "order_date IS NOT NULL"),
    ("positive_quantity", "quantity > 0"),
    ("positive_price", "unit_price > 0"),
    ("known_gender", "gender IN ('M', 'Male', 'F', 'Female')"),
    ("valid_age", "customer_age BETWEEN 0 AND 120"),
    ("valid_discount", "discount_pct IS NULL OR discount_pct BETWEEN 0 AND 100"),
    ("ship_after_order", "ship_date IS NULL OR ship_date >= order_date"),
]

EXPECTATION_METRICS_SQL = "WITH " + TYPED_LINES_SQL + ",\nc AS (SELECT count(*) AS checked, " + ", ".join(
    f"count(*) FILTER (WHERE NOT coalesce({p}, false)) AS {n}" for n, p in _RULES) + " FROM typed)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{n}' AS rule, checked, {n} AS failed, {_pct(n, 'checked')} AS failed_pct FROM c"
        for n, _ in _RULES)

PASS_RATE_SQL = "WITH " + TYPED_LINES_SQL + """,
c AS (SELECT count(*) AS bronze_rows,
  count(*) FILTER (WHERE transaction_id IS NOT NULL AND order_date IS NOT NULL
                   AND quantity > 0 AND unit_price > 0) AS silver_rows FROM typed)
SELECT bronze_rows, silver_rows, """ + _pct("silver_rows", "bronze_rows") + " AS pass_pct FROM c"

_CRITICAL = ["transaction_id", "order_date", "ship_date", "customer_id", "product_id",
             "product_category", "city", "state", "payment_type", "order_status",
             "customer_age_clean"]

NULL_COUNTS_SQL = "WITH " + SILVER_SQL + ",\nc AS (SELECT count(*) AS row_count, " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _CRITICAL) + " FROM silver)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, row_count, {c} AS null_count, {_pct(c, 'row_count')} AS null_pct FROM c"
        for c in _CRITICAL)

_CODED = ["gender", "product_category", "city", "state", "payment_type", "order_status"]

VALUE_FREQUENCIES_SQL = "WITH " + TYPED_LINES_SQL.split(",\ntyped AS")[0] + ",\n" + \
    "long AS (" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {c} AS value FROM cur_lines" for c in _CODED) + """),
counts AS (SELECT column_name, value, count(*) AS cnt FROM long GROUP BY ALL),
tot AS (SELECT column_name, sum(cnt) AS rows_ FROM counts GROUP BY ALL),
ranked AS (SELECT c.column_name, value, cnt, rows_, row_number() OVER (
  PARTITION BY c.column_name ORDER BY cnt DESC, value ASC) AS rk
  FROM counts c JOIN tot USING (column_name) WHERE value IS NOT NULL)
SELECT column_name, CAST(rk AS INT) AS rank, value, cnt AS count, """ + _pct("cnt", "rows_") + """ AS share_pct
FROM ranked WHERE rk <= 5"""

_DEFECTS = [
    ("null_age", "customer_age IS NULL"),
    ("null_gender", "gender IS NULL"),
    ("null_unit_price", "unit_price IS NULL"),
    ("null_discount", "discount_pct IS NULL"),
    ("null_payment_type", "payment_type IS NULL"),
    ("age_out_of_range", "customer_age NOT BETWEEN 0 AND 120"),
    ("quantity_not_positive", "quantity <= 0"),
    ("price_not_positive", "unit_price <= 0"),
    ("discount_over_100", "discount_pct > 100"),
    ("short_gender_code", "gender IN ('M', 'F')"),
    ("ship_before_order", "ship_date < order_date"),
    ("future_order_date", "order_date > ingestion_date"),
]

DEFECT_PROFILE_SQL = "WITH " + TYPED_LINES_SQL + ",\nc AS (SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {p}) AS {n}" for n, p in _DEFECTS) + " FROM typed),\n" + \
    """rep AS (SELECT coalesce(sum(n), 0) AS n FROM (SELECT transaction_id, count(*) AS n FROM typed
  WHERE transaction_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1))
SELECT 'repeated_transaction_id' AS defect, CAST(n AS BIGINT) AS lines FROM rep
UNION ALL
""" + "\nUNION ALL\n".join(f"SELECT '{n}', {n} FROM c" for n, _ in _DEFECTS)

EXECUTIVE_KPIS_SQL = "WITH " + FACT_SQL + """,
k AS (SELECT order_year, order_month, CAST(sum(net_amount) AS DECIMAL(24,2)) AS net_revenue,
  count(DISTINCT transaction_id) AS orders, count(*) AS lines,
  count(DISTINCT customer_id) AS customers,
  count(*) FILTER (WHERE order_status = 'Returned') AS ret,
  count(*) FILTER (WHERE order_status = 'Cancelled') AS can
  FROM fact GROUP BY ALL)
SELECT order_year, order_month, net_revenue, orders, lines,
  CAST(CASE WHEN net_revenue >= 0
       THEN (2 * CAST(net_revenue * 100 AS HUGEINT) + orders) // (2 * orders)
       ELSE -((-2 * CAST(net_revenue * 100 AS HUGEINT) + orders) // (2 * orders)) END AS DOUBLE) / 100
    AS avg_order_value,
  customers, """ + _pct("ret", "lines") + " AS return_rate_pct, " + _pct("can", "lines") + \
    " AS cancellation_rate_pct FROM k"

GEO_SALES_METRICS_SQL = "WITH " + SILVER_SQL + """
SELECT state, city, count(*) AS order_count, count(DISTINCT customer_id) AS distinct_customers,
  CAST(sum(net_amount) AS DECIMAL(24,2)) AS total_net,
  """ + mean_half_up_sql("net_amount", 2, "DECIMAL(15,2)") + """ AS avg_order_value,
  count(*) FILTER (WHERE order_status = 'Delivered') AS delivered_orders,
  count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders,
  count(*) FILTER (WHERE order_status = 'Returned') AS returned_orders
FROM silver GROUP BY ALL"""

CUSTOMER_COHORTS_SQL = "WITH " + FACT_SQL + """,
f AS (SELECT customer_id, date_trunc('month', order_date) AS m, net_amount FROM fact
      WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort_month FROM f GROUP BY ALL),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
  CAST(date_diff('month', c.cohort_month, f.m) AS INT) AS months_since,
  s.cohort_size, count(DISTINCT f.customer_id) AS active_customers,
  CAST(sum(net_amount) AS DECIMAL(24,2)) AS net_revenue
FROM f JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, f.m, s.cohort_size"""

REVENUE_FORECAST_SQL = "WITH " + FACT_SQL + """,
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
  CAST(sum(net_amount) AS DECIMAL(24,2)) AS actual_net
  FROM fact WHERE order_date IS NOT NULL GROUP BY ALL),
fit AS (SELECT regr_slope(CAST(actual_net AS DOUBLE), CAST(year(month) * 12 + month(month) AS DOUBLE)) AS b,
  regr_intercept(CAST(actual_net AS DOUBLE), CAST(year(month) * 12 + month(month) AS DOUBLE)) AS a,
  avg(CAST(actual_net AS DOUBLE)) AS ybar, min(month) AS m0, max(month) AS m1 FROM m),
months AS (SELECT CAST(unnest(generate_series(m0, m1 + INTERVAL 6 MONTH, INTERVAL 1 MONTH)) AS DATE) AS month,
  a, b, ybar FROM fit)
SELECT months.month, m.actual_net,
  coalesce(a + b * CAST(year(months.month) * 12 + month(months.month) AS DOUBLE), ybar) AS fitted_net
FROM months LEFT JOIN m USING (month)"""

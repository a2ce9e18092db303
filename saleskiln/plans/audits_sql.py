"""Reference SQL (DuckDB dialect) for the audits, composed from the per-table SQL."""

from saleskiln.plans import known_age_sql as K
from saleskiln.plans import quality_reports_sql as Q
from saleskiln.plans import valid_sales_sql as V

BRONZE_SQL = "WITH " + V.CURRENT_LINES_SQL + "\nSELECT * FROM cur_lines"

_TABLES = [
    ("bronze", "streaming_table", "bronze_sales_transactions", BRONZE_SQL, False),
    ("silver", "streaming_table", "silver_sales_transactions", V.CLEAN_VALID_SALES_SQL, False),
    ("gold", "streaming_table", "dim_customer", V.CUSTOMER_LATEST_SQL, False),
    ("gold", "streaming_table", "dim_product", V.PRODUCT_LATEST_SQL, False),
    ("gold", "streaming_table", "dim_location", V.LOCATION_HISTORY_SQL, True),
    ("gold", "streaming_table", "dim_category", V.CATEGORY_HISTORY_SQL, True),
    ("gold", "materialized_view", "fact_sales", V.FACT_SALES_ROWS_SQL, False),
    ("gold", "materialized_view", "agg_sales_by_category_month", V.CATEGORY_MONTH_SALES_SQL, False),
    ("gold", "materialized_view", "agg_sales_by_state_status", V.STATE_STATUS_SALES_SQL, False),
]

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, '{kind}' AS object_type, '{name}' AS object_name, "
    f"(SELECT count(*) FROM ({sql})) AS row_count, "
    + (f"(SELECT count(*) FROM ({sql}) WHERE __END_AT IS NULL)" if hist else "CAST(NULL AS BIGINT)")
    + " AS current_rows"
    for layer, kind, name, sql, hist in _TABLES)

_KEYED = [
    ("customer_latest", V.CUSTOMER_LATEST_SQL, ["customer_id"]),
    ("product_latest", V.PRODUCT_LATEST_SQL, ["product_id"]),
    ("customer_history", K.CUSTOMER_HISTORY_SQL, ["customer_id", "__START_AT"]),
    ("customer_history", K.CUSTOMER_HISTORY_SQL, ["customer_key"]),
    ("fact_sales_rows", V.FACT_SALES_ROWS_SQL, ["transaction_id"]),
]

KEY_UNIQUENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS object_name, '{', '.join(keys)}' AS key_columns, r AS row_count, "
    f"d AS distinct_keys, r - d AS duplicate_rows FROM "
    f"(SELECT (SELECT count(*) FROM ({sql})) AS r, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM ({sql}))) AS d)"
    for name, sql, keys in _KEYED)

_ORPHANS = [
    ("customer", "customer_id", V.CUSTOMER_LATEST_SQL, ""),
    ("product", "product_id", V.PRODUCT_LATEST_SQL, ""),
    ("location", "location_id", V.LOCATION_HISTORY_SQL, " AND d.__END_AT IS NULL"),
]

ORPHAN_FACTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{dim}' AS dimension, (SELECT count(*) FROM ({V.FACT_SALES_ROWS_SQL})) AS fact_rows, "
    f"(SELECT count(*) FROM ({V.FACT_SALES_ROWS_SQL}) f WHERE NOT EXISTS "
    f"(SELECT 1 FROM ({sql}) d WHERE d.{key} = f.{key}{extra})) AS orphan_rows"
    for dim, key, sql, extra in _ORPHANS)

MULTI_VERSION_KEYS_SQL = f"""
SELECT customer_id, count(*) AS versions, count(*) FILTER (WHERE __END_AT IS NULL) AS open_versions
FROM ({K.CUSTOMER_HISTORY_SQL}) GROUP BY customer_id HAVING count(*) > 1
ORDER BY versions DESC, customer_id"""


def _history_audit(name: str, sql: str, key: str) -> str:
    return f"""
SELECT '{name}' AS history_name, count(*) AS total_versions, count(DISTINCT {key}) AS distinct_keys,
  count(*) FILTER (WHERE __END_AT IS NULL) AS current_rows,
  count(*) FILTER (WHERE __END_AT IS NOT NULL) AS historical_rows,
  (SELECT count(*) FROM (
     SELECT {key} FROM (
       SELECT {key}, __END_AT, lead(__START_AT) OVER (PARTITION BY {key} ORDER BY __START_AT) AS nxt
       FROM ({sql}))
     GROUP BY {key}
     HAVING count(*) FILTER (WHERE __END_AT IS NULL) <> 1
        OR count(*) FILTER (WHERE __END_AT IS DISTINCT FROM nxt) > 0)) AS broken_keys
FROM ({sql})"""


HISTORY_AUDIT_SQL = (_history_audit("customer_history", K.CUSTOMER_HISTORY_SQL, "customer_id")
                     + "\nUNION ALL\n"
                     + _history_audit("product_history", K.PRODUCT_HISTORY_SQL, "product_id"))

AUDIT_THRESHOLDS_SQL = f"""
WITH s AS ({V.CLEAN_VALID_SALES_SQL}),
p AS ({Q.PASS_RATE_SQL}),
o AS ({ORPHAN_FACTS_SQL}),
h AS ({HISTORY_AUDIT_SQL}),
c AS (
  SELECT 'silver_rows_positive' AS check_name, CAST(count(*) AS DOUBLE) AS observed, '> 0' AS limit_text FROM s
  UNION ALL SELECT 'invalid_pct', 100.0 - pass_pct, '< 10' FROM p
  UNION ALL SELECT 'null_key_pct',
    count(*) FILTER (WHERE customer_id IS NULL OR product_id IS NULL) * 100.0 / nullif(count(*), 0), '< 1' FROM s
  UNION ALL SELECT 'orphan_rows', CAST(sum(orphan_rows) AS DOUBLE), '= 0' FROM o
  UNION ALL SELECT 'broken_history_keys', CAST(sum(broken_keys) AS DOUBLE), '= 0' FROM h
)
SELECT check_name, observed, limit_text,
  coalesce(CASE limit_text WHEN '> 0' THEN observed > 0 WHEN '< 10' THEN observed < 10
                           WHEN '< 1' THEN observed < 1 ELSE observed = 0 END, false) AS passed
FROM c"""

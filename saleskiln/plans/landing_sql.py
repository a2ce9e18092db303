"""Reference SQL (DuckDB dialect) for the landing reports and the refresh schedule."""

_STD16 = ("['transaction_id', 'order_date', 'ship_date', 'customer_id', 'customer_age', 'gender', "
          "'product_id', 'product_category', 'quantity', 'unit_price', 'discount_pct', 'city', "
          "'state', 'payment_type', 'order_status', 'ingestion_date']")

LANDING_SCHEMA_DRIFT_SQL = f"""
WITH f AS (
  SELECT file_id, file_name, arrived_at,
    NOT (header_columns = {_STD16} OR header_columns = list_concat({_STD16}, ['coupon_code'])) AS reordered,
    unnest(list_distinct(header_columns)) AS column_name
  FROM landing_files
)
SELECT column_name, CAST(min(arrived_at) AS TIMESTAMP) AS first_arrived_at,
  arg_min(file_name, (arrived_at, file_name)) AS first_file_name,
  count(*) AS files, count(*) FILTER (WHERE reordered) AS reordered_files
FROM f GROUP BY column_name"""

FULL_REFRESH_SQL = """
WITH cur AS (
  SELECT file_name, file_id, CAST(len(header_columns) AS INT) AS header_width FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC, file_id DESC) AS rn
    FROM landing_files) WHERE rn = 1
)
SELECT c.file_name, c.file_id, c.header_width, count(l.file_id) AS lines,
  count(l.file_id) FILTER (WHERE l.n_fields <> c.header_width) AS malformed_lines
FROM cur c LEFT JOIN sales_landing l USING (file_id)
GROUP BY c.file_name, c.file_id, c.header_width"""

INCREMENTAL_REFRESH_SQL = """
WITH done AS (
  SELECT run_id, requested_at, full_refresh,
    lag(requested_at) OVER (ORDER BY run_id) AS prev_req
  FROM refresh_runs WHERE outcome = 'COMPLETED'
),
firsts AS (
  SELECT file_name, arg_min(file_id, (arrived_at, file_id)) AS file_id, min(arrived_at) AS arrived_at
  FROM landing_files GROUP BY file_name
),
inc AS (
  SELECT d.run_id, f.file_id FROM firsts f JOIN done d
    ON NOT d.full_refresh AND f.arrived_at <= d.requested_at
   AND (d.prev_req IS NULL OR f.arrived_at > d.prev_req)
),
full_reads AS (
  SELECT d.run_id, arg_max(v.file_id, (v.modified_at, v.file_id)) AS file_id
  FROM landing_files v JOIN done d ON d.full_refresh AND v.arrived_at <= d.requested_at
  GROUP BY d.run_id, v.file_name
),
reads AS (SELECT * FROM inc UNION ALL SELECT * FROM full_reads),
per_file AS (SELECT file_id, count(*) AS n FROM sales_landing GROUP BY file_id),
per_run AS (
  SELECT r.run_id, count(*) AS files_read, coalesce(sum(p.n), 0) AS rows_read
  FROM reads r LEFT JOIN per_file p USING (file_id) GROUP BY r.run_id
),
rep AS (
  SELECT d.run_id, d.full_refresh, coalesce(p.files_read, 0) AS files_read,
    CAST(coalesce(p.rows_read, 0) AS BIGINT) AS rows_read,
    sum(CAST(d.full_refresh AS INT)) OVER (ORDER BY d.run_id) AS epoch
  FROM done d LEFT JOIN per_run p USING (run_id)
)
SELECT run_id, files_read, rows_read,
  CAST(sum(rows_read) OVER (PARTITION BY epoch ORDER BY run_id) AS BIGINT) AS bronze_rows
FROM rep"""

"""How every order line's status changed, as later files correct earlier ones.

A correction repeats an order line with the same order date, so the date alone does not say
which status came later.  Histories here are ordered by date, then by the arrival of the file,
then by its number; versions start and end at such a triple.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleskiln.operators.history import history
from saleskiln.plans.valid_sales import typed
from saleskiln.sources.landing import Landing

RESENT = "_resend.csv"       # ending of the names of files that repeat other files


def build_status_changes(lines: DataFrame) -> DataFrame:
    """Status history of each order line, from landed ``lines`` with their file lineage."""
    lines = lines.where(~F.col("_source_file").endswith(RESENT))
    known = typed(lines, carry=[F.col("_ingested_at").alias("arrived_at")]).withColumn("order_status", F.initcap("order_status"))
    known = known.where("transaction_id is not null and order_date is not null and product_id <> '' and order_status <> ''")
    sequence = F.struct("order_date", "arrived_at", "file_id")
    return history(known.withColumn("sequence", sequence), ["transaction_id", "product_id"], "sequence", ["order_status"])


def order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status history of every order line over all landed file versions."""
    return build_status_changes(Landing(spark, data_dir).all_lines())


ORDER_STATUS_CHANGES_SQL = """
WITH typed AS (
  SELECT
    CASE WHEN regexp_full_match(trim(transaction_id), '-?[0-9]+') THEN TRY_CAST(trim(transaction_id) AS BIGINT) END AS transaction_id,
    CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(order_date) AS DATE) END AS order_date,
    trim(product_id) AS product_id, upper(trim(order_status)[1]) || lower(trim(order_status)[2:]) AS order_status, arrived_at, file_id
  FROM sales_landing JOIN landing_files USING (file_id) WHERE file_name NOT LIKE '%\\_resend.csv' ESCAPE '\\'
), once AS (
  SELECT transaction_id, product_id, {'order_date': order_date, 'arrived_at': arrived_at, 'file_id': file_id} AS seq, max(order_status) AS order_status
  FROM typed WHERE transaction_id IS NOT NULL AND order_date IS NOT NULL AND product_id <> '' AND order_status <> '' GROUP BY ALL
), marked AS (
  SELECT *, lag(order_status) OVER (PARTITION BY transaction_id, product_id ORDER BY seq) AS before FROM once
)
SELECT transaction_id, product_id, order_status, seq AS __START_AT,
  lead(seq) OVER (PARTITION BY transaction_id, product_id ORDER BY seq) AS __END_AT
FROM marked WHERE before IS DISTINCT FROM order_status"""

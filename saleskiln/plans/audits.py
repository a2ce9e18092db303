"""Audits of the published tables: counts, keys, orphans, histories and thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleskiln.operators import audit as A
from saleskiln.operators import history as H
from saleskiln.plans import known_age as K
from saleskiln.plans import repair as R
from saleskiln.plans import valid_sales as V
from saleskiln.plans.quality_reports import build_pass_rate
from saleskiln.session import shared_table
from saleskiln.sources.landing import Landing


def _checkpointed(df: DataFrame) -> DataFrame:
    """Write a table that several audits read once, as Parquet in the shared folder."""
    return shared_table(df, "audit_input")


def build_table_row_counts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows of every default-profile table, with open versions for the histories."""
    locations = V.build_location_history(silver)
    categories = V.build_category_history(silver)
    fact = V.build_fact(silver)
    n = F.count(F.lit(1)).alias("row_count")
    none = F.lit(None).cast("bigint").alias("current_rows")
    cur = F.count_if(F.col(H.END).isNull()).alias("current_rows")
    rows = [
        ("bronze", "streaming_table", "bronze_sales_transactions", bronze, none),
        ("silver", "streaming_table", "silver_sales_transactions", silver, none),
        ("gold", "streaming_table", "dim_customer", V.build_customer_latest(silver), none),
        ("gold", "streaming_table", "dim_product", V.build_product_latest(silver), none),
        ("gold", "streaming_table", "dim_location", locations, cur),
        ("gold", "streaming_table", "dim_category", categories, cur),
        ("gold", "materialized_view", "fact_sales", fact, none),
        ("gold", "materialized_view", "agg_sales_by_category_month",
         V.build_category_month_sales(fact), none),
        ("gold", "materialized_view", "agg_sales_by_state_status",
         V.build_state_status_sales(fact, locations), none),
    ]
    frames = [A.labelled(df.agg(n, c), layer=layer, object_type=kind, object_name=name)
              for layer, kind, name, df, c in rows]
    return A.union_all(frames)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = Landing(spark, data_dir).current_lines(lineage=False)
    silver = _checkpointed(V.build_silver(bronze))
    return build_table_row_counts(bronze, silver)


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows against distinct keys of each keyed table; only the line fact may repeat."""
    lines = Landing(spark, data_dir).current_lines(lineage=False)
    valid = _checkpointed(V.build_silver(lines))
    customers = _checkpointed(K.build_customer_history(K.build_silver(lines)))
    checks = [
        ("customer_latest", V.build_customer_latest(valid), ["customer_id"]),
        ("product_latest", V.build_product_latest(valid), ["product_id"]),
        ("fact_latest_transaction", R.build_fact(R.build_silver(lines)), ["transaction_id"]),
        ("customer_history", customers, ["customer_id", H.START]),
        ("customer_history", customers, ["customer_key"]),
        ("fact_sales_rows", V.build_fact(valid), ["transaction_id"]),
    ]
    frames = [A.labelled(A.key_counts(df, keys), object_name=name,
                         key_columns=", ".join(keys)) for name, df, keys in checks]
    return A.union_all(frames)


def build_orphan_facts(silver: DataFrame) -> DataFrame:
    fact = V.build_fact(silver)
    current_locations = V.current_locations(silver)
    checks = [
        ("customer", A.orphan_count(fact, "customer_id", V.build_customer_latest(silver))),
        ("product", A.orphan_count(fact, "product_id", V.build_product_latest(silver))),
        ("location", A.orphan_count(fact, "location_id", current_locations)),
    ]
    frames = [A.labelled(df, dimension=name) for name, df in checks]
    return A.union_all(frames).select("dimension", "fact_rows", "orphan_rows")


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_orphan_facts(_checkpointed(V.silver(spark, data_dir)))


def build_multi_version_keys(history: DataFrame) -> DataFrame:
    per_key = history.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col(H.END).isNull()).alias("open_versions"))
    return per_key.filter(F.col("versions") > 1).orderBy(F.desc("versions"), "customer_id")


def multi_version_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_multi_version_keys(K.customer_history(spark, data_dir))


def build_history_audit(customers: DataFrame, products: DataFrame) -> DataFrame:
    return A.union_all([
        A.labelled(A.history_summary(customers, ["customer_id"]), history_name="customer_history"),
        A.labelled(A.history_summary(products, ["product_id"]), history_name="product_history"),
    ])


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _checkpointed(K.build_silver(Landing(spark, data_dir).current_lines(lineage=False)))
    return build_history_audit(K.build_customer_history(silver), K.build_product_history(silver))


def audit_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail the published data against fixed quality limits."""
    lines = Landing(spark, data_dir).current_lines(lineage=False)
    silver = _checkpointed(V.build_silver(lines))
    ka = _checkpointed(K.build_silver(lines))
    silver_stats = silver.agg(
        F.count(F.lit(1)).cast("double").alias("silver_rows_positive"),
        (F.count_if(F.col("customer_id").isNull() | F.col("product_id").isNull()) * 100.0
         / F.nullif(F.count(F.lit(1)), F.lit(0))).alias("null_key_pct"))
    checks = [
        silver_stats.select(F.lit("silver_rows_positive").alias("check_name"),
                            F.col("silver_rows_positive").alias("observed"),
                            F.lit("> 0").alias("limit_text")),
        build_pass_rate(lines).select(F.lit("invalid_pct").alias("check_name"),
                                      (F.lit(100.0) - F.col("pass_pct")).alias("observed"),
                                      F.lit("< 10").alias("limit_text")),
        silver_stats.select(F.lit("null_key_pct").alias("check_name"),
                            F.col("null_key_pct").alias("observed"),
                            F.lit("< 1").alias("limit_text")),
        build_orphan_facts(silver).agg(F.sum("orphan_rows").cast("double").alias("observed"))
        .select(F.lit("orphan_rows").alias("check_name"), "observed", F.lit("= 0").alias("limit_text")),
        build_history_audit(K.build_customer_history(ka), K.build_product_history(ka))
        .agg(F.sum("broken_keys").cast("double").alias("observed"))
        .select(F.lit("broken_history_keys").alias("check_name"), "observed",
                F.lit("= 0").alias("limit_text")),
    ]
    out = A.union_all(checks)
    o = F.col("observed")
    passed = (F.when(F.col("limit_text") == "> 0", o > 0)
              .when(F.col("limit_text") == "< 10", o < 10)
              .when(F.col("limit_text") == "< 1", o < 1)
              .otherwise(o == 0))
    return out.withColumn("passed", F.coalesce(passed, F.lit(False)))

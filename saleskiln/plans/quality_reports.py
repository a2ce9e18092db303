"""Quality reports on the landed lines and the default-profile silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleskiln.functions.parse import trimmed
from saleskiln.operators import quality as Q
from saleskiln.plans import valid_sales as V
from saleskiln.sources.landing import Landing

# Coded text columns whose raw spellings are profiled.
CODED_COLUMNS = ["gender", "product_category", "city", "state", "payment_type", "order_status"]

# Numeric columns of the silver table that are profiled.
NUMERIC_COLUMNS = ["quantity", "unit_price", "discount_pct_clean", "gross_amount",
                   "net_amount", "customer_age_clean", "shipping_delay_days"]

# Critical silver columns whose NULLs are counted.
CRITICAL_COLUMNS = ["transaction_id", "order_date", "ship_date", "customer_id", "product_id",
                    "product_category", "city", "state", "payment_type", "order_status",
                    "customer_age_clean"]


def warn_rules() -> dict[str, F.Column]:
    """The drop rules of the default profile plus the warn-only rules, on typed lines."""
    rules = dict(V.rule_predicates())
    c = F.col
    rules.update({
        "known_gender": c("gender").isin("M", "Male", "F", "Female"),
        "valid_age": c("customer_age").between(0, 120),
        "valid_discount": c("discount_pct").isNull() | c("discount_pct").between(0, 100),
        "ship_after_order": c("ship_date").isNull() | (c("ship_date") >= c("order_date")),
    })
    return rules


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.build_quarantine(Landing(spark, data_dir).current_lines(lineage=False))


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per drop or warn-only rule over the current lines, none dropped."""
    typed = V.typed(Landing(spark, data_dir).current_lines(lineage=False))
    return Q.rule_metrics(typed, warn_rules())


def build_pass_rate(lines: DataFrame) -> DataFrame:
    """Input lines, lines kept by the default cleanser, and the kept share."""
    typed = V.typed(lines)
    out = typed.agg(F.count(F.lit(1)).alias("bronze_rows"),
                    F.count_if(V.keep_predicate()).alias("silver_rows"))
    pct = (F.col("silver_rows").cast("decimal(20,0)") * 100
           / F.nullif(F.col("bronze_rows"), F.lit(0)).cast("decimal(20,0)"))
    return out.select("bronze_rows", "silver_rows", F.round(pct, 2).cast("double").alias("pass_pct"))


def pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_pass_rate(Landing(spark, data_dir).current_lines(lineage=False))


def build_null_counts(silver: DataFrame) -> DataFrame:
    counts = silver.agg(F.count(F.lit(1)).alias("row_count"),
                        *[F.count_if(F.col(c).isNull()).alias(c) for c in CRITICAL_COLUMNS])
    long = counts.unpivot("row_count", CRITICAL_COLUMNS, "column_name", "null_count")
    pct = (F.col("null_count").cast("decimal(20,0)") * 100
           / F.nullif(F.col("row_count"), F.lit(0)).cast("decimal(20,0)"))
    return long.select("column_name", "row_count", F.col("null_count").cast("bigint"),
                       F.round(pct, 2).cast("double").alias("null_pct"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_null_counts(V.silver(spark, data_dir))


def build_column_profile(silver: DataFrame, columns=NUMERIC_COLUMNS,
                         accuracy: int = 1000) -> DataFrame:
    """Per numeric column: counts, distinct values, range, mean, deviation, quartiles.

    The table is unpivoted to (column, value) and aggregated by column.  Every measure
    is partially aggregated before the shuffle (quartiles through mergeable quantile
    sketches with relative rank error 1/accuracy), and the distinct count shuffles on
    (column, value), so no column's values are gathered into one task.
    """
    long = silver.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "v")
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
    stats = long.groupBy("column_name").agg(
        F.count("v").alias("non_null"),
        F.count_if(F.col("v").isNull()).alias("null_count"),
        F.min("v").alias("min_value"), F.max("v").alias("max_value"),
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        q.alias("_q"))
    # Distinct values as two grouped counts: (column, value) first, then per column.
    distinct = (long.filter(F.col("v").isNotNull()).select("column_name", "v").distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    out = stats.join(distinct, "column_name", "left")
    return out.select("column_name", "non_null", "null_count",
                      F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
                      "min_value", "max_value", "mean", "stddev", F.col("_q")[0].alias("q1"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_column_profile(V.silver(spark, data_dir))


def build_value_frequencies(lines: DataFrame, k: int = 5, columns=CODED_COLUMNS) -> DataFrame:
    """The ``k`` most frequent raw values of each coded column, with their share.

    Counting is a grouped count by (column, value) with map-side partial counts; only
    the per-column lists of distinct spellings are ranked.
    """
    long = lines.select(*columns).unpivot([], list(columns), "column_name", "value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    per_col = Window.partitionBy("column_name")
    ranked = (counts.withColumn("_rows", F.sum("count").over(per_col))
              .filter(F.col("value").isNotNull())
              .withColumn("rank", F.row_number().over(
                  per_col.orderBy(F.desc("count"), F.asc("value"))))
              .filter(F.col("rank") <= k))
    pct = (F.col("count").cast("decimal(20,0)") * 100 / F.col("_rows").cast("decimal(20,0)"))
    return ranked.select("column_name", F.col("rank").cast("int"), "value", "count",
                         F.round(pct, 2).cast("double").alias("share_pct"))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_value_frequencies(Landing(spark, data_dir).current_lines(lineage=False))


def defect_rules() -> dict[str, F.Column]:
    c = F.col
    return {
        "null_age": c("customer_age").isNull(),
        "null_gender": c("gender").isNull(),
        "null_unit_price": c("unit_price").isNull(),
        "null_discount": c("discount_pct").isNull(),
        "null_payment_type": c("payment_type").isNull(),
        "age_out_of_range": ~c("customer_age").between(0, 120),
        "quantity_not_positive": c("quantity") <= 0,
        "price_not_positive": c("unit_price") <= 0,
        "discount_over_100": c("discount_pct") > 100,
        "short_gender_code": trimmed("gender").isin("M", "F"),
        "ship_before_order": c("ship_date") < c("order_date"),
        "future_order_date": c("order_date") > c("ingestion_date"),
    }


def build_defect_profile(lines: DataFrame) -> DataFrame:
    """Lines showing each documented defect, before any cleaning."""
    typed = V.typed(lines)
    rules = defect_rules()
    flat = typed.agg(*[F.count_if(p).alias(n) for n, p in rules.items()])
    flat = flat.unpivot([], list(rules), "defect", "lines")
    repeated = (typed.filter(F.col("transaction_id").isNotNull())
                .groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                     .cast("bigint").alias("lines"))
                .select(F.lit("repeated_transaction_id").alias("defect"), "lines"))
    return repeated.unionByName(flat.select("defect", F.col("lines").cast("bigint")))


def defect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_defect_profile(Landing(spark, data_dir).current_lines(lineage=False))

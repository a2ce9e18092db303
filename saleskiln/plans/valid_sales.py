"""Default profile: keep only lines that can be a real sale.

Silver keeps lines with a transaction id, an order date, a positive quantity and a
positive price (tested after rounding to cents), and never deduplicates.  Gold holds
type-1 customer and product dimensions, type-2 location and category histories
sequenced by order date, a line-grain fact and two aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleskiln.functions.codes import band, gender_case_sensitive, md5_key
from saleskiln.operators import history as H
from saleskiln.operators.measures import mean_of_total, total
from saleskiln.operators.quality import quarantine
from saleskiln.plans.typed import typed_lines
from saleskiln.session import new_run_dir
from saleskiln.sources.landing import Landing
from saleskiln.sources.tables import write_table

PRICE = (12, 2)
DISCOUNT = (6, 2)

# Age bands of the default profile: (exclusive upper bound, label).
AGE_BANDS = [(18, "<18"), (30, "18-29"), (45, "30-44"), (60, "45-59")]

# Raw text fields kept on a quarantined line.
QUARANTINE_FIELDS = ["transaction_id", "order_date", "customer_id", "product_id",
                     "quantity", "unit_price"]

# Names of the drop rules, in the order they are reported.
RULES = ["valid_transaction", "valid_order_date", "positive_quantity", "positive_price"]

SILVER_COLUMNS = [
    "transaction_id", "order_date", "ship_date", "customer_id", "product_id",
    "product_category", "quantity", "unit_price", "city", "state", "payment_type",
    "order_status", "ingestion_date", "gender_clean", "customer_age_clean", "age_band",
    "discount_pct_clean", "gross_amount", "net_amount", "shipping_delay_days",
    "order_year", "order_month", "_source_file",
]


def typed(lines: DataFrame, carry=()) -> DataFrame:
    return typed_lines(lines, PRICE, DISCOUNT, trim_text=True, carry=carry)


def rule_predicates() -> dict[str, F.Column]:
    """The drop rules as predicates on typed lines; NULL counts as a failure."""
    return {
        "valid_transaction": F.col("transaction_id").isNotNull(),
        "valid_order_date": F.col("order_date").isNotNull(),
        "positive_quantity": F.coalesce(F.col("quantity") > 0, F.lit(False)),
        "positive_price": F.coalesce(F.col("unit_price") > 0, F.lit(False)),
    }


def keep_predicate() -> F.Column:
    preds = list(rule_predicates().values())
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def enrich(t: DataFrame) -> DataFrame:
    """Derived columns of the default profile on typed lines."""
    age = F.col("customer_age")
    age_ok = age.between(0, 120)
    disc = F.col("discount_pct")
    disc_clean = F.when(disc.between(0, 100), disc).otherwise(F.lit(0).cast("decimal(6,2)"))
    gross = F.col("quantity") * F.col("unit_price")
    net = gross * (F.lit(100) - F.col("discount_pct_clean")) * F.lit(0.01).cast("decimal(2,2)")
    return (t.withColumn("gender_clean", gender_case_sensitive("gender"))
            .withColumn("customer_age_clean", F.when(age_ok, age))
            .withColumn("age_band", band(F.when(age_ok, age), AGE_BANDS, "60+"))
            .withColumn("discount_pct_clean", disc_clean.cast("decimal(6,2)"))
            .withColumn("gross_amount", gross.try_cast("decimal(14,2)"))
            .withColumn("net_amount", net.try_cast("decimal(14,2)"))
            .withColumn("shipping_delay_days", F.datediff("ship_date", "order_date"))
            .withColumn("order_year", F.year("order_date"))
            .withColumn("order_month", F.month("order_date")))


def build_silver(lines: DataFrame) -> DataFrame:
    """Typed, repaired and enriched lines that pass every drop rule.

    ``_source_file`` is carried when the lines have it and NULL otherwise.
    """
    t = typed(lines)
    if "_source_file" not in t.columns:
        t = t.withColumn("_source_file", F.lit(None).cast("string"))
    return enrich(t.filter(keep_predicate())).select(*SILVER_COLUMNS)


def build_quarantine(lines: DataFrame) -> DataFrame:
    """Lines the drop rules reject, raw text kept, with every rule each one fails."""
    carry = [F.col(f).alias(f"_raw_{f}") for f in QUARANTINE_FIELDS]
    keep = [F.col(f"_raw_{f}").alias(f) for f in QUARANTINE_FIELDS] + ["file_id"]
    return quarantine(typed(lines, carry=carry), rule_predicates(), keep)


def build_fact(silver: DataFrame) -> DataFrame:
    """Line-grain fact: every silver row with the hashed location id."""
    return silver.select(
        "transaction_id", "order_status", "payment_type", "customer_id", "product_id",
        "product_category", md5_key("city", "state").alias("location_id"),
        "order_date", "ship_date", "order_year", "order_month", "quantity", "unit_price",
        "discount_pct_clean", "gross_amount", "net_amount", "shipping_delay_days")


def build_customer_latest(silver: DataFrame) -> DataFrame:
    """Type-1 customer dimension sequenced by order date."""
    latest = H.latest_per_key(
        silver.filter(F.col("customer_id").isNotNull()), ["customer_id"],
        ["order_date", "customer_age_clean", "gender_clean", "age_band"])
    return latest.select("customer_id", "customer_age_clean", "gender_clean", "age_band",
                         F.col("order_date").alias("last_order_date"))


def build_product_latest(silver: DataFrame) -> DataFrame:
    latest = H.latest_per_key(silver.filter(F.col("product_id").isNotNull()),
                              ["product_id"], ["order_date", "product_category"])
    return latest.select("product_id", "product_category",
                         F.col("order_date").alias("last_order_date"))


def build_location_history(silver: DataFrame) -> DataFrame:
    """Type-2 locations keyed by the MD5 of city and state; the stored columns are the
    key's own parts, so each key has one open version starting at its first order."""
    located = (silver.filter(F.col("city").isNotNull() & F.col("state").isNotNull())
               .withColumn("location_id", md5_key("city", "state")))
    hist = H.history(located, ["location_id"], "order_date", ["city", "state"])
    return hist.select("location_id", "city", "state", H.START, H.END)


def current_locations(silver: DataFrame) -> DataFrame:
    """Values of each location's open version, computed without the history."""
    located = (silver.filter(F.col("city").isNotNull() & F.col("state").isNotNull())
               .withColumn("location_id", md5_key("city", "state")))
    return H.current_values(located, ["location_id"], "order_date", ["city", "state"])


def build_category_history(silver: DataFrame) -> DataFrame:
    cats = silver.filter(F.col("product_category").isNotNull())
    hist = H.history(cats, ["product_category"], "order_date", [])
    return hist.select("product_category", H.START, H.END)


def category_month_parts(fact: DataFrame) -> DataFrame:
    """Partial sums per category, month and customer; parts of different lines add up."""
    return fact.groupBy("product_category", "order_year", "order_month", "customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("quantity").cast("bigint").alias("total_units"),
        F.sum("gross_amount").cast("decimal(24,2)").alias("total_gross"),
        F.sum("net_amount").cast("decimal(24,2)").alias("total_net"), F.count("net_amount").alias("_priced"),
        F.sum("discount_pct_clean").cast("decimal(24,2)").alias("_discount"))


def category_month_totals(parts: DataFrame) -> DataFrame:
    out = parts.groupBy("product_category", "order_year", "order_month").agg(
        *[total(parts, c) for c in ("order_count", "total_units", "total_gross", "total_net", "_priced", "_discount")],
        F.count_distinct("customer_id").alias("distinct_customers"))
    return out.select(
        "product_category", "order_year", "order_month", "order_count", "total_units", "total_gross", "total_net",
        mean_of_total("_discount", "order_count", 2, "decimal(7,2)").alias("avg_discount_pct"),
        mean_of_total("total_net", "_priced", 2, "decimal(15,2)").alias("avg_order_value"), "distinct_customers")


def build_category_month_sales(fact: DataFrame) -> DataFrame:
    return category_month_totals(category_month_parts(fact))


def state_status_parts(fact: DataFrame) -> DataFrame:
    """Partial sums per location, status and customer; parts of different lines add up."""
    return fact.groupBy("location_id", "order_status", "customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("quantity").cast("bigint").alias("total_units"),
        F.sum("net_amount").cast("decimal(24,2)").alias("total_net"), F.count("net_amount").alias("_priced"))


def state_status_totals(parts: DataFrame, locations: DataFrame) -> DataFrame:
    """Sales by the current location version's state and order status.

    ``locations`` is the location history or its current values.
    """
    if H.END in locations.columns:
        locations = H.current_rows(locations)
    out = parts.join(locations.select("location_id", "state"), "location_id").groupBy("state", "order_status").agg(
        *[total(parts, c) for c in ("order_count", "total_units", "total_net", "_priced")],
        F.count_distinct("customer_id").alias("distinct_customers"))
    return out.select("state", "order_status", "order_count", "total_units", "total_net",
                      mean_of_total("total_net", "_priced", 2, "decimal(15,2)").alias("avg_order_value"),
                      "distinct_customers")


def build_state_status_sales(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """The fact meets the locations reduced to one row per location, status and customer."""
    return state_status_totals(state_status_parts(fact), locations)


# Query functions: (spark, data_dir) -> DataFrame over the current file versions.

def silver(spark: SparkSession, data_dir: str, lineage: bool = False) -> DataFrame:
    """Silver over the current files; ``lineage`` fills ``_source_file``."""
    return build_silver(Landing(spark, data_dir).current_lines(lineage=lineage))


def clean_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver(spark, data_dir, lineage=True)


def fact_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_fact(silver(spark, data_dir))


def category_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_category_month_sales(fact_sales_rows(spark, data_dir))


def state_status_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver(spark, data_dir)
    return build_state_status_sales(build_fact(s), current_locations(s))


def customer_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_customer_latest(silver(spark, data_dir))


def product_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_product_latest(silver(spark, data_dir))


def location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_location_history(silver(spark, data_dir))


def category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_category_history(silver(spark, data_dir))


def run_refresh(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Full refresh of every default-profile table into ``out_dir``.

    Bronze is the current lines with their file lineage; silver, the rejected lines, the four dimensions,
    the fact (clustered by order date and category so readers skip files on either)
    and both aggregates are each written and read back before the tables built on
    them.  Returns the monthly category sales.  Rerunning on the same files rewrites
    identical tables.
    """
    bronze = write_table(Landing(spark, data_dir).current_lines(), f"{out_dir}/bronze_sales_transactions")
    silver_t = write_table(build_silver(bronze), f"{out_dir}/silver_sales_transactions",
                           cluster_by=["order_date", "product_category"])
    write_table(build_quarantine(bronze), f"{out_dir}/quarantine_sales_transactions")
    write_table(build_customer_latest(silver_t), f"{out_dir}/dim_customer")
    write_table(build_product_latest(silver_t), f"{out_dir}/dim_product")
    locations = write_table(build_location_history(silver_t), f"{out_dir}/dim_location")
    write_table(build_category_history(silver_t), f"{out_dir}/dim_category")
    fact = write_table(build_fact(silver_t), f"{out_dir}/fact_sales",
                       cluster_by=["order_date", "product_category"])
    write_table(build_state_status_sales(fact, locations), f"{out_dir}/agg_sales_by_state_status")
    return write_table(build_category_month_sales(fact), f"{out_dir}/agg_sales_by_category_month")


def valid_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_refresh(spark, data_dir, new_run_dir(spark, "valid_sales_refresh"))

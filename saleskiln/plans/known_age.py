"""Known-age profile: a star schema with surrogate-keyed histories.

Silver keeps lines with a transaction id, customer and product ids, two real dates,
a non-negative quantity, a positive price and a known age in 0-120; the discount is
neither defaulted nor checked, so a missing discount gives missing amounts.  Gold
holds type-2 customer and product histories with surrogate keys, a calendar of the
observed dates, numbered locations, a star fact keyed to the current versions, daily
category sales and customer lifetime metrics, plus reports over them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleskiln.functions.codes import date_key, gender_folded, version_key
from saleskiln.operators import history as H
from saleskiln.operators import quality as Q
from saleskiln.operators.audit import key_counts
from saleskiln.operators.numbering import number_rows
from saleskiln.plans.typed import typed_lines
from saleskiln.session import new_run_dir, shared_table
from saleskiln.sources.landing import Landing
from saleskiln.sources.tables import write_table

PRICE = (10, 2)
DISCOUNT = (5, 2)

SILVER_COLUMNS = [
    "transaction_id", "order_date", "ship_date", "customer_id", "customer_age", "gender",
    "product_id", "product_category", "quantity", "unit_price", "discount_pct",
    "gross_amount", "discount_amount", "net_amount", "days_to_ship", "city", "state",
    "payment_type", "order_status",
]

CUSTOMER_ATTRS = ["customer_age", "gender", "city", "state"]


def rules() -> dict[str, F.Column]:
    """The eight validity rules on typed lines; the silver filter requires all."""
    c = F.col
    return {
        "valid_transaction_id": c("transaction_id").isNotNull(),
        "valid_customer_id": c("customer_id").isNotNull(),
        "valid_product_id": c("product_id").isNotNull(),
        "valid_quantity": c("quantity") >= 0,
        "valid_unit_price": c("unit_price") > 0,
        "valid_customer_age": c("customer_age").between(0, 120),
        "valid_order_date": c("order_date").isNotNull(),
        "valid_ship_date": c("ship_date").isNotNull(),
    }


def typed(lines: DataFrame) -> DataFrame:
    return typed_lines(lines, PRICE, DISCOUNT, trim_text=False)


def build_silver(lines: DataFrame) -> DataFrame:
    t = typed(lines).filter(Q.all_pass(rules()))
    c = F.col
    gross = c("quantity") * c("unit_price")
    discount = gross * (c("discount_pct") / F.lit(100))
    return t.select(
        "transaction_id", "order_date", "ship_date", "customer_id", "customer_age",
        gender_folded("gender", "Male", "Female", "Unknown").alias("gender"),
        "product_id", "product_category", "quantity", "unit_price", "discount_pct",
        gross.alias("gross_amount"), discount.alias("discount_amount"),
        (gross - discount).alias("net_amount"),
        F.datediff("ship_date", "order_date").alias("days_to_ship"),
        "city", "state", F.coalesce(c("payment_type"), F.lit("Unknown")).alias("payment_type"),
        "order_status")


def build_customer_history(silver: DataFrame) -> DataFrame:
    hist = H.history(silver, ["customer_id"], "order_date", CUSTOMER_ATTRS)
    return hist.select(version_key("customer_id", H.START).alias("customer_key"),
                       Q.require_not_null("customer_id").alias("customer_id"),
                       *CUSTOMER_ATTRS, H.START, H.END)


def build_product_history(silver: DataFrame) -> DataFrame:
    hist = H.history(silver, ["product_id"], "order_date", ["product_category"])
    return hist.select(version_key("product_id", H.START).alias("product_key"),
                       Q.require_not_null("product_id").alias("product_id"),
                       "product_category", H.START, H.END)


def build_date_dimension(silver: DataFrame) -> DataFrame:
    """One row per date that occurs as an order or ship date, with calendar attributes."""
    dates = (silver.select(F.explode(F.array("order_date", "ship_date")).alias("date_value"))
             .filter(F.col("date_value").isNotNull()).distinct())
    d = F.col("date_value")
    dow = F.dayofweek(d)
    return dates.select(
        date_key(d).alias("date_key"), d.alias("date_value"),
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"), F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(1, 7).alias("is_weekend")).orderBy("date_key")


def build_location_numbering(silver: DataFrame) -> DataFrame:
    pairs = (silver.filter(F.col("city").isNotNull() & F.col("state").isNotNull())
             .select("city", "state").distinct())
    numbered = number_rows(pairs, ["state", "city"], "location_key")
    return numbered.select("location_key", "city", "state")


def build_fact(silver: DataFrame, customers: DataFrame, products: DataFrame,
               dates: DataFrame, locations: DataFrame) -> DataFrame:
    """Each silver line keyed to the current customer and product versions, its order
    and ship dates and its location; lines missing any lookup drop.

    The date dimension holds one row per calendar day that occurs, so it is broadcast;
    the customer, product and location lookups are left to adaptive execution, which
    broadcasts them only when measured small and splits skewed partitions otherwise.
    """
    cust = H.current_rows(customers).select("customer_id", "customer_key")
    prod = H.current_rows(products).select("product_id", "product_key")
    keys = dates.select("date_key")
    order_keys = F.broadcast(keys.withColumnRenamed("date_key", "order_date_key"))
    ship_keys = F.broadcast(keys.withColumnRenamed("date_key", "ship_date_key"))
    f = (silver.join(cust, "customer_id").join(prod, "product_id")
         .withColumn("order_date_key", date_key("order_date"))
         .withColumn("ship_date_key", date_key("ship_date"))
         .join(order_keys, "order_date_key").join(ship_keys, "ship_date_key")
         .join(locations.select("city", "state", "location_key"), ["city", "state"]))
    return f.select("transaction_id", "customer_key", "product_key", "order_date_key",
                    "ship_date_key", "location_key", "quantity", "unit_price", "discount_pct",
                    "gross_amount", "discount_amount", "net_amount", "days_to_ship",
                    "payment_type", "order_status", "order_date", "ship_date")


def _mean(total: str, count: str, scale: int, as_type: str) -> F.Column:
    """``total / count`` rounded half up at ``scale`` places, as Spark's own avg does."""
    exact = F.col(total).cast(f"decimal(38,{scale})") / F.col(count).cast("decimal(20,0)")
    return F.when(F.col(count) > 0, exact).cast(as_type)


def build_daily_category_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per order date and current product category, newest dates first.

    The fact is first reduced to one row per (date, product version) with partial
    aggregation, and only those rows meet the product dimension.
    """
    per_key = fact.groupBy("order_date", "product_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"),
        F.sum("gross_amount").alias("g"), F.sum("discount_amount").alias("d"),
        F.sum("net_amount").alias("s"), F.count("net_amount").alias("c"))
    cur = H.current_rows(products).select("product_key", "product_category")
    j = per_key.join(cur, "product_key")
    out = j.groupBy(F.col("order_date").alias("date_value"), "product_category").agg(
        F.sum("n").alias("transaction_count"), F.sum("q").cast("bigint").alias("total_quantity"),
        F.sum("g").cast("decimal(31,2)").alias("total_gross_sales"),
        F.sum("d").cast("decimal(38,8)").alias("total_discounts"),
        F.sum("s").cast("decimal(38,8)").alias("total_net_sales"),
        F.sum("c").alias("_c"))
    out = out.withColumn("avg_transaction_value",
                         _mean("total_net_sales", "_c", 12, "decimal(36,12)")).drop("_c")
    return out.orderBy(F.desc("date_value"), F.asc("product_category"))


def build_customer_lifetime_metrics(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: purchases, items, lifetime value, order value, first and last
    purchase and tenure, by lifetime value.

    Aggregated per customer key before the join, so a customer holding a large share of
    the lines is one row when it meets the dimension.
    """
    per_key = fact.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("quantity").cast("bigint").alias("total_items_purchased"),
        F.sum("net_amount").cast("decimal(38,8)").alias("lifetime_value"),
        F.count("net_amount").alias("_c"),
        F.min("order_date").alias("first_purchase_date"),
        F.max("order_date").alias("last_purchase_date"))
    cur = H.current_rows(customers).select("customer_key", "customer_id", *CUSTOMER_ATTRS)
    j = per_key.join(cur, "customer_key")
    out = j.select(
        "customer_id", *CUSTOMER_ATTRS, "total_transactions", "total_items_purchased",
        "lifetime_value", _mean("lifetime_value", "_c", 12, "decimal(36,12)").alias("avg_order_value"),
        "first_purchase_date", "last_purchase_date",
        F.datediff("last_purchase_date", "first_purchase_date").alias("customer_tenure_days"))
    return out.orderBy(F.desc_nulls_last("lifetime_value"), "customer_id")


def build_revenue_reconciliation(fact: DataFrame, daily: DataFrame,
                                 customers: DataFrame) -> DataFrame:
    """Net revenue of the fact against both aggregates; all three must agree exactly."""
    parts = [
        fact.agg(F.sum("net_amount").alias("total_net")).withColumn("object_name", F.lit("fact_star_keys")),
        daily.agg(F.sum("total_net_sales").alias("total_net")).withColumn("object_name", F.lit("daily_category_sales")),
        customers.agg(F.sum("lifetime_value").alias("total_net")).withColumn("object_name", F.lit("customer_lifetime_metrics")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    u = u.select("object_name", F.col("total_net").cast("decimal(38,8)"))
    # three rows, so one window over all of them is cheap
    fact_total = F.max(F.when(F.col("object_name") == "fact_star_keys", F.col("total_net"))).over(
        Window.partitionBy())
    return u.select("object_name", "total_net", fact_total.alias("fact_total"),
                    F.coalesce(F.col("total_net") == fact_total, F.lit(False)).alias("matches"))


def build_gender_summary(silver: DataFrame) -> DataFrame:
    return silver.groupBy("gender").agg(F.count(F.lit(1)).alias("transaction_count"),
                                        F.avg("net_amount").alias("avg_net_amount"))


def build_monthly_category_report(fact: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    cur = H.current_rows(products).select("product_key", "product_category")
    d = F.broadcast(dates.select(F.col("date_key").alias("order_date_key"), "year", "month",
                                 "month_name"))
    j = fact.join(d, "order_date_key").join(cur, "product_key")
    out = j.groupBy("year", "month", "month_name", "product_category").agg(
        F.sum("net_amount").cast("decimal(38,8)").alias("net_sales"),
        F.count_distinct("transaction_id").alias("transactions"))
    return out.orderBy("year", "month", F.desc_nulls_last("net_sales"), "product_category")


def top_daily(daily: DataFrame, k: int = 20) -> DataFrame:
    return (daily.orderBy(F.desc("date_value"), F.desc_nulls_last("total_net_sales"),
                          F.asc_nulls_last("product_category"))
            .limit(k).select("date_value", "product_category", "transaction_count", "total_net_sales"))


def top_by_value(metrics: DataFrame, k: int = 20) -> DataFrame:
    return (metrics.orderBy(F.desc_nulls_last("lifetime_value"), F.asc("customer_id")).limit(k)
            .select("customer_id", "total_transactions", "lifetime_value",
                    "first_purchase_date", "last_purchase_date"))


def versions_as_of(history: DataFrame, t) -> DataFrame:
    return H.as_of(history, t).select("customer_id", *CUSTOMER_ATTRS, H.START, H.END)


def version_list(history: DataFrame, customer: str) -> DataFrame:
    one = history.filter(F.col("customer_id") == F.lit(customer))
    w = Window.partitionBy("customer_id").orderBy(H.START)
    return one.select(F.row_number().over(w).cast("int").alias("version_no"),
                      F.col(H.START).alias("valid_from"), F.col(H.END).alias("valid_to"),
                      *CUSTOMER_ATTRS).orderBy("version_no")


class Star:
    """The known-age tables of one data folder, built lazily from one silver plan."""

    def __init__(self, silver: DataFrame):
        self.silver = silver

    @property
    def customers(self):
        return build_customer_history(self.silver)

    @property
    def products(self):
        return build_product_history(self.silver)

    @property
    def dates(self):
        return build_date_dimension(self.silver)

    @property
    def locations(self):
        return build_location_numbering(self.silver)

    @property
    def fact(self):
        return build_fact(self.silver, self.customers, self.products, self.dates, self.locations)

    @property
    def daily(self):
        return build_daily_category_sales(self.fact, self.products)

    @property
    def lifetime(self):
        return build_customer_lifetime_metrics(self.fact, self.customers)


def star(spark: SparkSession, data_dir: str, shared: bool = True) -> Star:
    """The known-age tables of ``data_dir``; with ``shared`` the silver table is written
    once and every dimension, the fact and the aggregates read it."""
    s = build_silver(Landing(spark, data_dir).current_lines(lineage=False))
    return Star(shared_table(s, "known_age_silver") if shared else s)


# Query functions over the current file versions.

def clean_known_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(spark, data_dir, shared=False).silver


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(spark, data_dir, shared=False).customers


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(spark, data_dir, shared=False).products


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(spark, data_dir, shared=False).dates


def location_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(spark, data_dir, shared=False).locations


def fact_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(spark, data_dir).fact


def daily_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(spark, data_dir).daily


def customer_lifetime_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(spark, data_dir).lifetime


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star(spark, data_dir)
    return build_revenue_reconciliation(s.fact, s.daily, s.lifetime)


def gender_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_gender_summary(star(spark, data_dir, shared=False).silver)


def monthly_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star(spark, data_dir)
    return build_monthly_category_report(s.fact, s.dates, s.products)


def latest_daily_sales_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_daily(star(spark, data_dir).daily)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_by_value(star(spark, data_dir).lifetime)


def customer_as_of(spark: SparkSession, data_dir: str, t: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    return versions_as_of(star(spark, data_dir, shared=False).customers, t)


def customer_version_list(spark: SparkSession, data_dir: str, customer: str = "CUST1") -> DataFrame:
    return version_list(star(spark, data_dir, shared=False).customers, customer)


def require_unique(history: DataFrame, key: str) -> DataFrame:
    """The written ``history``; fails if two of its versions got the same surrogate key."""
    if repeated := key_counts(history, [key]).first()["duplicate_rows"]:
        raise ValueError(f"{repeated} versions share a {key} with another one")
    return history


def run_refresh(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Full refresh of every known-age table into ``out_dir``; returns customer metrics.

    Each table is written and read back before the tables that depend on it.  The
    eight rule counts are taken over the typed landed lines, so they report how many
    lines each rule keeps out of silver.
    """
    lines = Landing(spark, data_dir).current_lines()
    bronze = write_table(lines, f"{out_dir}/bronze_sales")
    write_table(Q.rule_metrics(typed(bronze), rules()), f"{out_dir}/silver_rule_counts")
    silver = write_table(build_silver(bronze), f"{out_dir}/silver_sales",
                         cluster_by=["order_date"])
    customers = require_unique(write_table(build_customer_history(silver), f"{out_dir}/dim_customers"), "customer_key")
    products = require_unique(write_table(build_product_history(silver), f"{out_dir}/dim_products"), "product_key")
    dates = write_table(build_date_dimension(silver), f"{out_dir}/dim_dates")
    locations = write_table(build_location_numbering(silver), f"{out_dir}/dim_locations")
    fact = write_table(build_fact(silver, customers, products, dates, locations),
                       f"{out_dir}/fact_sales", cluster_by=["order_date"])
    daily = write_table(build_daily_category_sales(fact, products),
                        f"{out_dir}/agg_daily_sales_by_category")
    lifetime = write_table(build_customer_lifetime_metrics(fact, customers),
                           f"{out_dir}/agg_customer_metrics")
    write_table(build_revenue_reconciliation(fact, daily, lifetime),
                f"{out_dir}/revenue_reconciliation")
    return lifetime.orderBy(F.desc_nulls_last("lifetime_value"), "customer_id")


def known_age_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_refresh(spark, data_dir, new_run_dir(spark, "known_age_refresh"))

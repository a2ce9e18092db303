"""Writing and publishing tables."""

from pyspark.sql import functions as F

from saleskiln.session import new_run_dir
from saleskiln.sources.tables import publish_table, write_table


def test_clustered_write_keeps_rows(spark):
    df = spark.range(1000).withColumn("d", F.col("id") % 7)
    out = write_table(df, new_run_dir(spark, "table_test"), cluster_by=["d"])
    assert out.count() == 1000 and out.agg(F.sum("id")).first()[0] == sum(range(1000))


def test_files_can_be_skipped_on_every_clustering_column(spark):
    df = spark.range(20_000).select(
        F.expr("date_add(date'2024-01-01', cast(pmod(hash(id), 365) as int))").alias("day"),
        F.expr("concat('city ', char(97 + pmod(hash(id, 1), 26)))").alias("city"),
        F.expr("if(id % 50 = 0, null, cast(pmod(hash(id, 2), 1000) as decimal(9,2)))").alias("price"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"      # would make one file of so few rows
    spark.conf.set(merging, "false")
    try:
        out = write_table(df, new_run_dir(spark, "curve_test"), cluster_by=["day", "city", "price"])
    finally:
        spark.conf.set(merging, "true")
    assert out.exceptAll(df).count() == 0 and out.count() == 20_000
    files = out.groupBy(F.input_file_name()).agg(*[f(c).alias(f"{f.__name__}_{c}") for c in out.columns for f in (F.min, F.max)])
    assert files.count() >= 8
    for column, value in (("day", "date'2024-03-05'"), ("city", "'city x'"), ("price", "17")):
        read = files.where(f"{value} between min_{column} and max_{column}").count()
        assert read <= files.count() * 0.75, column
    assert write_table(df.limit(0), new_run_dir(spark, "curve_test"), cluster_by=["day", "city"]).count() == 0


def test_published_table_is_in_its_layer_with_properties(spark):
    df = spark.range(10).withColumn("v", F.col("id") * 2)
    publish_table(df, new_run_dir(spark, "publish_test"), "gold", "demo_metrics",
                  comment="made-up table for the test", properties={"quality": "gold"})
    assert spark.table("gold.demo_metrics").count() == 10
    props = {r["key"]: r["value"] for r in spark.sql("SHOW TBLPROPERTIES gold.demo_metrics").collect()}
    assert props.get("quality") == "gold"

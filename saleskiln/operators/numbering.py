"""Gap-free numbering of rows in a global order without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: Sequence[str], name: str, partitions: int = 0) -> DataFrame:
    """Number rows 1, 2, 3, ... in ``order`` (ascending, NULLs first).

    Rows are range-partitioned on the order, numbered within each partition, and
    shifted by the row counts of the partitions before them.  The shift table has one
    row per partition, so it is broadcast; no task ever holds more than one range.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_pid").orderBy(*order)))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_pid", "_local", "_offset")

"""Writing published tables.

A table is written whole and read back, which also cuts the lineage of the plan that
built it: downstream tables read the written files instead of recomputing them, and a
lost executor costs only the tasks of the step it was running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CURVE_BITS = 4               # a clustering column is cut into 16 ranges of equal row counts


def is_missing_table(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written at its path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def write_table(df: DataFrame, path: str, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the written table.

    ``cluster_by`` puts rows with similar values of these columns into the same files, so
    that Parquet statistics let readers skip files on each of them, not on the first alone.
    """
    if len(cluster_by) > 1:
        order = ["_curve", *cluster_by]
        df = (df.withColumn("_curve", curve_place(df, cluster_by)).repartitionByRange(*order)
              .sortWithinPartitions(*order).drop("_curve"))
    elif cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _as_number(df: DataFrame, column: str) -> Column:
    """The column as a number in the same order; text counts by its first six bytes."""
    kind = df.schema[column].dataType.typeName()
    if kind == "date":
        return F.unix_date(column).cast("double")
    if kind in ("string", "varchar", "char"):
        start = F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 6)), 12, "0")
        return F.conv(start, 16, 10).cast("double")
    return F.col(column).cast("double")


def curve_place(df: DataFrame, columns: Sequence[str]) -> Column:
    """Where a row lies on a curve that visits rows with similar values of all ``columns`` together.

    Each column is cut at its quantiles, one summary row for the whole table, and the bits of
    the range numbers alternate (a Z-order curve).  NULL lies in the first range.
    """
    values = {c: _as_number(df, c) for c in columns}
    steps = [k / 2**CURVE_BITS for k in range(1, 2**CURVE_BITS)]
    cuts = df.agg(*[F.percentile_approx(v, steps, 1000).alias(c) for c, v in values.items()]).first()
    place = F.lit(0)
    for at, column in enumerate(columns):
        number = F.lit(0)
        for cut in cuts[column] or []:
            number = number + F.coalesce((values[column] > cut).cast("int"), F.lit(0))
        for bit in range(CURVE_BITS):
            one = F.shiftright(number, bit).bitwiseAND(F.lit(1))
            place = place + F.shiftleft(one, bit * len(columns) + len(columns) - 1 - at)
    return place


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` and return the written table.

    For plans that read the same derived table in several branches: each branch then
    scans compact, typed columns (pruned to what it needs) instead of recomputing the
    derivation, and the lineage is cut at the write, so a lost executor never forces
    the derivation to rerun.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_table(df: DataFrame, path: str, layer: str, name: str, comment: str | None = None,
                  properties: dict[str, str] | None = None,
                  cluster_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` at ``path`` and register it as ``layer.name`` in the session catalog.

    The layer is a database (bronze, silver, gold); the table is external, so dropping
    it from the catalog keeps the files.  ``comment`` and ``properties`` are stored as
    table properties, for example ``{"quality": "gold"}``.
    """
    spark = df.sparkSession
    written = write_table(df, path, cluster_by)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{name}`")
    spark.catalog.createTable(f"{layer}.{name}", path=path, source="parquet",
                              description=comment or "")
    props = dict(properties or {})
    if comment:
        props["comment"] = comment
    if props:
        pairs = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        spark.sql(f"ALTER TABLE `{layer}`.`{name}` SET TBLPROPERTIES ({pairs})")
    return written


def publish_view(spark: SparkSession, paths: Sequence[str], layer: str, name: str, comment: str) -> None:
    """Make ``layer.name`` show the Parquet folders ``paths`` as one table.

    The view is replaced in one step, so a reader gets either the old folders or the new.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    rows = " UNION ALL ".join(f"SELECT * FROM parquet.`{p}`" for p in paths)
    text = comment.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` COMMENT '{text}' AS {rows}")

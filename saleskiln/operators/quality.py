"""Data-quality rules: drop, count, flag or quarantine instead of failing.

A rule is a named boolean column.  A rule that evaluates to NULL counts as failed.
Counting rules is one aggregate of ``count_if`` per rule, so it costs one pass with
map-side partial counts; on a stream the same expressions feed ``DataFrame.observe``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def passes(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def all_pass(rules: Mapping[str, Column]) -> Column:
    out = F.lit(True)
    for pred in rules.values():
        out = out & passes(pred)
    return out


def failure_counts(rules: Mapping[str, Column]) -> list[Column]:
    """One ``count_if`` per rule, named after it, plus the number of rows checked."""
    return ([F.count(F.lit(1)).alias("_checked")]
            + [F.count_if(~passes(p)).alias(name) for name, p in rules.items()])


def rule_metrics(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule: rows checked, rows failing, and the failing share in percent."""
    counts = df.agg(*failure_counts(rules))
    names = list(rules)
    long = counts.unpivot("_checked", names, "rule", "failed")
    return long.select(
        "rule", F.col("_checked").alias("checked"), F.col("failed").cast("bigint").alias("failed"),
        F.round(F.col("failed").cast("decimal(20,0)") * 100
                / F.nullif(F.col("_checked"), F.lit(0)).cast("decimal(20,0)"), 2)
        .cast("double").alias("failed_pct"))


def failed_rule_names(rules: Mapping[str, Column]) -> Column:
    """Array of the names of the rules a row fails, in rule order."""
    return F.array_compact(F.array(*[F.when(~passes(p), F.lit(name))
                                     for name, p in rules.items()]))


def quarantine(df: DataFrame, rules: Mapping[str, Column], keep: list) -> DataFrame:
    """Rows failing at least one rule, with the names of every rule they fail."""
    out = df.select(*keep, failed_rule_names(rules).alias("failed_rules"))
    return out.filter(F.size("failed_rules") > 0)


def require_not_null(c: str) -> Column:
    """The column, failing the job with a clear message if any value is NULL."""
    return F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL business key in {c}"))).otherwise(F.col(c))

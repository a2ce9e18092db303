"""Aggregate measures with exact decimal rounding.

Means of decimals are computed as an exact decimal ``sum / count`` and then rounded
half up, rather than through a pre-rounded average, so a mean that sits on a
rounding boundary is never rounded twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_half_up(c, scale: int, as_type: str | None = None) -> Column:
    """Mean of the non-NULL values, rounded half up to ``scale`` places."""
    c = _col(c)
    mean = F.sum(c) / F.count(c).cast("decimal(20,0)")
    out = F.round(mean, scale)
    return out.cast(as_type) if as_type else out


def total(parts: DataFrame, name: str) -> Column:
    """Sum of the partial sums ``parts`` holds in column ``name``, in that column's own type."""
    return F.sum(name).cast(parts.schema[name].dataType).alias(name)


def mean_of_total(sums: str, count: str, scale: int, as_type: str) -> Column:
    """Mean from a column of sums and one of counts, rounded half up; NULL without values."""
    mean = F.col(sums) / F.nullif(F.col(count), F.lit(0)).cast("decimal(20,0)")
    return F.round(mean, scale).cast(as_type)


def count_equal(c, value: str) -> Column:
    return F.count_if(_col(c) == F.lit(value))


def share_pct(part: Column, whole: Column, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half up, as a double; NULL when whole is 0."""
    exact = (part.cast("decimal(20,0)") * F.lit(100)) / F.nullif(whole, F.lit(0)).cast("decimal(20,0)")
    return F.round(exact, scale).cast("double")


def pct_of_rows(predicate: Column, scale: int = 2) -> Column:
    """Percentage of the group's rows meeting ``predicate``, rounded half up."""
    return share_pct(F.count_if(predicate), F.count(F.lit(1)), scale)

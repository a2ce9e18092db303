"""Code normalisation, age bands and keys shared by the cleaning profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gender_case_sensitive(c, male="Male", female="Female", other="Unknown") -> Column:
    """M or Male, F or Female exactly as written; anything else is ``other``."""
    c = _col(c)
    return (F.when(c.isin("M", "Male"), F.lit(male))
            .when(c.isin("F", "Female"), F.lit(female))
            .otherwise(F.lit(other)))


def gender_folded(c, male="M", female="F", other=None) -> Column:
    """Upper-cased trimmed M or MALE, F or FEMALE; anything else is ``other``."""
    u = F.upper(F.trim(_col(c)))
    return (F.when(u.isin("M", "MALE"), F.lit(male))
            .when(u.isin("F", "FEMALE"), F.lit(female))
            .otherwise(F.lit(other)))


def band(c, edges: list[tuple[int, str]], top: str, unknown: str = "Unknown") -> Column:
    """``edges`` is a list of (exclusive upper bound, label) in increasing order."""
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(unknown))
    for bound, label in edges:
        expr = expr.when(c < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(top))


def md5_key(*parts) -> Column:
    """Lower-case hex MD5 of the parts joined with '|' (NULL parts skipped)."""
    return F.md5(F.concat_ws("|", *[_col(p) for p in parts]))


def version_key(key, start) -> Column:
    """A BIGINT surrogate key for one history version: 63 bits of MD5 of key and start.

    Repeatable for the same key and start, needs no global sort, and the last eleven
    characters of the hashed text are always ``|yyyy-MM-dd``, so distinct (key, start)
    pairs hash distinct texts.
    """
    text = F.concat(_col(key), F.lit("|"), F.date_format(_col(start), "yyyy-MM-dd"))
    digest = F.md5(text)
    high, last = (F.conv(F.substring(digest, at, n), 16, 10).cast("bigint") for at, n in ((1, 15), (16, 1)))
    return F.shiftleft(high, 3).bitwiseOR(F.shiftright(last, 1))


def date_key(c) -> Column:
    return F.date_format(_col(c), "yyyyMMdd").cast("int")

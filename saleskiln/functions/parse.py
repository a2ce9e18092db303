"""Strict parsing of landed text fields.

Landed fields are text.  A value parses only when its trimmed text has the exact
expected shape; anything else (``'29.0'`` for an integer, ``'1,299.00'`` or ``'N/A'``
for a price, ``'2024/03/05'`` or ``'2024-02-31'`` for a date) becomes NULL, so bad text
meets the cleaning rules instead of failing the job.  All functions are JVM built-ins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    return F.trim(_col(c))


def parse_long(c) -> Column:
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_int(c) -> Column:
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_decimal(c, precision: int, scale: int) -> Column:
    """Plain decimal text rounded half up to ``scale`` places; NULL when it overflows."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def parse_date(c) -> Column:
    """A real ``yyyy-MM-dd`` calendar date, else NULL.

    The shape test (ten characters, dashes at positions 5 and 8 only, no sign, two
    trailing digits) leaves the cast to reject non-digits and impossible days such as
    ``2024-02-31``.  Together they accept exactly ``^[0-9]{4}-[0-9]{2}-[0-9]{2}$``
    dates and cost a fraction of a regular expression or a pattern-based parser.
    """
    t = trimmed(c)
    shape = ((F.length(t) == 10) & (F.locate("-", t, 1) == 5) & (F.locate("-", t, 6) == 8)
             & ~t.startswith("+") & ~t.startswith("-")
             & F.substring(t, 9, 2).try_cast("int").isNotNull())
    return F.when(shape, t.try_cast("date"))


def blank_to_null(c) -> Column:
    t = trimmed(c)
    return F.when(t != F.lit(""), t)

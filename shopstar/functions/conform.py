"""Type conformance from source types to staging types.

Each function is one explicit, ANSI-safe cast; values that do not fit are
reported by :func:`out_of_range` style checks before the final cast, so a bad
row is quarantined instead of failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..tables import MONEY_LIMIT

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def zip_text(x: str | Column) -> Column:
    """Zip prefix as its plain decimal digits, no padding (1001 gives '1001')."""
    return _c(x).cast("long").cast("string")


def money_rounded(x: str | Column) -> Column:
    """A double rounded half away from zero to cents, as a wide decimal.

    Null when the value cannot be represented at all; the caller then treats it
    as out of bounds.
    """
    return _c(x).try_cast("decimal(38,2)")


def money_out_of_bounds(x: str | Column) -> Column:
    """True when a non-null amount does not fit decimal(10,2) after rounding."""
    r = money_rounded(x)
    return _c(x).isNotNull() & (r.isNull() | (F.abs(r) >= F.lit(MONEY_LIMIT)))


def money(x: str | Column) -> Column:
    """decimal(10,2) amount, rounded half away from zero; null stays null.

    Callers quarantine :func:`money_out_of_bounds` rows first; anything left
    out of range becomes null instead of failing the job.
    """
    return money_rounded(x).try_cast("decimal(10,2)")


def whole_number(x: str | Column) -> Column:
    """Double to int rounded half to even (2.5 gives 2, 3.5 gives 4); null stays null."""
    r = F.bround(_c(x), 0)
    return F.when((r >= INT_MIN) & (r <= INT_MAX), r.cast("int"))


def whole_number_out_of_range(x: str | Column) -> Column:
    """True when a non-null value does not fit an int after rounding half to even."""
    r = F.bround(_c(x), 0)
    return _c(x).isNotNull() & ~((r >= INT_MIN) & (r <= INT_MAX))


def coordinate(x: str | Column) -> Column:
    """Latitude or longitude as decimal(15,10), rounded half away from zero."""
    return _c(x).try_cast("decimal(15,10)")


def over_length(x: str | Column, limit: int) -> Column:
    """True when a non-null text is longer than ``limit`` characters (code points)."""
    return F.coalesce(F.char_length(_c(x)) > limit, F.lit(False))

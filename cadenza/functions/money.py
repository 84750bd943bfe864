"""Exact decimal money.

Revenue stays decimal from the fact's ``LineTotal decimal(18,4)`` to the
report: sums are exact, and a report rounds once, after summing, to cents.
Spark rounds a decimal cast half away from zero; with ANSI mode on, a total
that does not fit the target precision raises instead of turning NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

#: Type of an unrounded revenue total: sum of decimal(18,4).
AMOUNT = DecimalType(28, 4)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: str | Column, precision: int = 14) -> Column:
    """Round a finished total to cents, halves away from zero."""
    return col_of(c).cast(DecimalType(precision, 2))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL when either is NULL or the denominator is 0."""
    n, d = col_of(numerator), col_of(denominator)
    return F.when(d != 0, n.cast("double") / d.cast("double"))

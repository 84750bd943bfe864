"""Sorting reports by revenue with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_by_amount(df: DataFrame, keys: Sequence[str], amount: str = "Amount") -> DataFrame:
    """Highest ``amount`` first, NULL last; ties broken on ``keys`` ascending, NULL last.

    Strings compare by code point, Spark's binary string order.  This is a
    global sort (a range shuffle); every row is returned.
    """
    return df.orderBy(F.desc_nulls_last(amount), *[F.asc_nulls_last(k) for k in keys])

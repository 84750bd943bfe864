"""Joins whose broadcast side is chosen from a measured size.

Spark broadcasts a side on its own only when its plan statistics put it
under ``spark.sql.autoBroadcastJoinThreshold``; a derived table (say, the
keys that match no dimension row) carries no such estimate.
:func:`broadcast_if_small` materialises such a table to the shared
checkpoint folder, counts it and hints the broadcast only when the count is
under a limit; above it, Spark's shuffle join (with adaptive skew splitting)
is left to do the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import ensure_checkpointing

#: Largest number of rows hinted for broadcast after counting.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` materialised, with a broadcast hint when it has at most ``max_rows`` rows."""
    ensure_checkpointing(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def unmatched_keys(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of ``key`` in ``fact`` that no ``dim`` row carries."""
    used = fact.where(F.col(key).isNotNull()).select(key).distinct()
    return used.join(dim.select(key), key, "left_anti")

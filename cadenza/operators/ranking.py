"""Top-k per group with ties, and running totals in a global order.

Top-k uses ``rank()`` over a window partitioned by the group and a filter
``rank <= k``; Spark plans that as a partial ``WindowGroupLimit`` before the
shuffle, so each task forwards at most its own top rows of each group.

Running totals over a global order (positions, cumulative shares) would
otherwise need one window over a single partition.  :func:`running_totals`
cuts the value range into buckets at approximate quantiles, so each bucket
is a contiguous stretch of the order; it computes totals within each bucket
with a window partitioned by bucket and adds the totals of all earlier
buckets, taken from a table with one row per bucket.  A row's bucket is a
function of its own value, so every pass assigns it the same bucket.  The
input is checkpointed first, so the quantile sample, the windows and the
bucket totals all read it once from the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import ensure_checkpointing


def top_k_with_ties(
    df: DataFrame, group: Sequence[str], value: str, k: int, rank_name: str = "rank"
) -> DataFrame:
    """Rows whose ``value`` rank within ``group`` is at most ``k``; ties share a rank.

    rank = 1 + number of rows of the group with a strictly greater value.
    Rows with a NULL value are not ranked.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    ranked = df.where(F.col(value).isNotNull()).withColumn(rank_name, F.rank().over(w))
    return ranked.where(F.col(rank_name) <= k).withColumn(rank_name, F.col(rank_name).cast("int"))


def _bucket_of(value: Column, bounds: list[float]) -> Column:
    """Number of bucket bounds strictly below ``value``: 0 .. len(bounds)."""
    as_double = value.cast("double")
    bucket = F.lit(0)
    for bound in bounds:
        bucket = bucket + (as_double > F.lit(float(bound))).cast("int")
    return bucket


def running_totals(
    df: DataFrame,
    value: str,
    *,
    descending: bool,
    tiebreak: Sequence[str],
    sums: Mapping[str, Column],
    buckets: int = 64,
) -> DataFrame:
    """Add inclusive running totals of ``sums`` in the order of ``value`` then ``tiebreak``.

    ``value`` must be non-NULL and the order total (``tiebreak`` unique).
    ``sums`` maps an output name to an expression summed along the order,
    for instance ``F.lit(1)`` for a 1-based position.
    """
    ensure_checkpointing(df.sparkSession)
    base = df.checkpoint(eager=True)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(base.approxQuantile(value, probs, 0.001))) if buckets > 1 else []
    keyed = base.withColumn("_bucket", _bucket_of(F.col(value), bounds))
    order = [F.col(value).desc() if descending else F.col(value).asc()] + [F.col(t).asc() for t in tiebreak]
    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()

    within = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed.select("*", *[F.sum(e).over(within).alias(f"_local_{n}") for n, e in sums.items()])

    totals = keyed.groupBy("_bucket").agg(*[F.sum(e).alias(f"_total_{n}") for n, e in sums.items()])
    before = Window.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *[F.sum(f"_total_{n}").over(before).alias(f"_offset_{n}") for n in sums]
    )
    joined = local.join(F.broadcast(offsets), "_bucket", "inner")
    added = [
        (F.coalesce(F.col(f"_offset_{n}"), F.lit(0)) + F.col(f"_local_{n}")).alias(n) for n in sums
    ]
    return joined.select(*df.columns, *added)


def top_ranked(
    df: DataFrame, group: Sequence[str], value: str, tiebreak: str, n: int, pos_name: str = "pos"
) -> DataFrame:
    """The first ``n`` rows of each group by ``value`` descending, then ``tiebreak``; 1-based ``pos_name``."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc(), F.col(tiebreak).asc())
    return df.withColumn(pos_name, F.row_number().over(w)).where(F.col(pos_name) <= n)

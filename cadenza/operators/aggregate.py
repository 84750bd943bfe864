"""Aggregation through a star join, with the fact aggregated before the join.

Catalyst joins first and aggregates afterwards.  On a star that means the
whole fact is shuffled on each large dimension's key, and a key that holds a
large share of the rows (a corporate customer, a hit track) lands in one
partition.  :func:`aggregate_star` instead

1. joins the small, fixed-size dimensions (calendar, billing addresses) in
   the map stage, where Spark broadcasts them once their size is known to
   be under the broadcast threshold, and likewise a growing dimension
   (customers, tracks) whose files are small enough to broadcast;
2. totals the fact per key of every large dimension (plus the columns the
   report groups on and, for a distinct count, the counted column); the
   partial aggregate runs map-side, so a hot key is reduced to one row per
   task before anything is shuffled;
3. joins the large dimensions to those totals, now one row per key; and
4. merges the totals per report group.

Every measure must therefore be decomposable: a partial aggregate over fact
rows and a merge over partials.  Distinct counts are exact: the counted
column is part of the pre-aggregation grain and counted distinct at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.money import AMOUNT


@dataclass(frozen=True)
class Measure:
    """A decomposable measure: ``partial`` over fact rows, ``merge`` over partials."""

    name: str
    partial: Column
    merge: Column


def units(name: str = "Units") -> Measure:
    """Sum of Quantity (bigint); NULL when every input is NULL."""
    return Measure(name, F.sum("Quantity").cast("bigint"), F.sum(name).cast("bigint"))


def revenue(name: str = "Amount") -> Measure:
    """Exact sum of LineTotal as decimal(28,4); NULL when every input is NULL."""
    return Measure(name, F.sum("LineTotal").cast(AMOUNT), F.sum(name).cast(AMOUNT))


def lines(name: str = "lines") -> Measure:
    """Number of fact rows, repeats included."""
    return Measure(name, F.count(F.lit(1)), F.sum(name).cast("bigint"))


@dataclass(frozen=True)
class Dim:
    """A dimension joined from the fact on ``key`` (inner join).

    ``columns`` are the attributes the report needs, as names or aliased
    expressions.  ``early`` says when the dimension is joined: True for a
    dimension of bounded size (joined before the fact is aggregated, so its
    attributes can shrink the grain), False to always total the fact per
    ``key`` first, and None to decide by the dimension's present size (see
    :func:`fits_in_broadcast`).
    """

    df: DataFrame
    key: str
    columns: tuple[str | Column, ...] = field(default_factory=tuple)
    early: bool | None = None

    def projected(self) -> DataFrame:
        return self.df.select(self.key, *self.columns)


#: Dimensions of at most this many bytes, as stored, are broadcast and joined before aggregating.
BROADCAST_DIMENSION_BYTES = 16_000_000


def fits_in_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Whether ``df`` takes at most ``max_bytes`` (default :data:`BROADCAST_DIMENSION_BYTES`).

    The size is Spark's own estimate for the plan: that of the files it is
    about to read, scaled to the selected columns.  It is taken anew on every
    call, so a table that has grown is no longer broadcast, and costs no job.
    A plan without an estimate counts as too large.
    """
    limit = BROADCAST_DIMENSION_BYTES if max_bytes is None else max_bytes
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size)) <= limit


def _joins_early(d: Dim) -> bool:
    return d.early if d.early is not None else fits_in_broadcast(d.projected())


def _names(cols: Sequence[str | Column], df: DataFrame) -> list[str]:
    return df.select(*cols).columns


def aggregate_star(
    fact: DataFrame,
    dims: Sequence[Dim],
    by: Sequence[str],
    measures: Sequence[Measure],
    *,
    distinct: str | None = None,
    distinct_name: str | None = None,
) -> DataFrame:
    """Group the star join of ``fact`` and ``dims`` by ``by`` and compute ``measures``.

    Inner-join semantics: fact rows whose key is NULL or matches no
    dimension row are left out.  ``by`` names fact columns or dimension
    attributes; NULL forms its own group.  With ``distinct``, the result
    also has ``distinct_name`` = number of distinct non-NULL values of that
    fact column per group.  Output columns: ``by``, the distinct count, then
    the measures in order.
    """
    decided = [(d, _joins_early(d)) for d in dims]
    early = [d for d, e in decided if e]
    late = [d for d, e in decided if not e]

    rows = fact
    for d in early:
        side = d.projected() if d.early else F.broadcast(d.projected())
        rows = rows.join(side, d.key, "inner")

    finals: list[Column] = []
    if distinct is not None:
        finals.append(F.count_distinct(distinct).alias(distinct_name or distinct))

    if not late:
        direct = [m.partial.alias(m.name) for m in measures]
        if not (finals or direct):
            return rows.select(*by).distinct()
        return rows.groupBy(*by).agg(*(finals + direct))

    late_attrs: set[str] = set()
    for d in late:
        late_attrs.update(_names(d.columns, d.df))
    grain = [c for c in by if c not in late_attrs]
    grain += [d.key for d in late if d.key not in grain]
    if distinct is not None and distinct not in grain and distinct not in late_attrs:
        grain.append(distinct)

    if measures:
        partial = rows.groupBy(*grain).agg(*[m.partial.alias(m.name) for m in measures])
    else:
        partial = rows.select(*grain).distinct()
    for d in late:
        partial = partial.join(d.projected(), d.key, "inner")

    merged = [m.merge.alias(m.name) for m in measures]
    return partial.groupBy(*by).agg(*(finals + merged))

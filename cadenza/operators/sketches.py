"""Mergeable sketches for approximate distinct counts.

A DataSketches HLL sketch is built per key in the map stage, the sketches
are unioned per report group after the dimension join, and the estimate is
read at the end.  Only sketches cross the shuffle, never the counted values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadenza.operators.aggregate import Measure

#: log2 of the HLL sketch's register count; 2^14 registers give a relative
#: standard error of about 0.8%.
HLL_LG_K = 14


def distinct_sketch(column: str, name: str, lg_k: int = HLL_LG_K) -> Measure:
    """A measure holding an HLL sketch of the distinct non-NULL values of ``column``."""
    return Measure(name, F.hll_sketch_agg(column, lg_k), F.hll_union_agg(name, True))


def sketch_estimate(name: str) -> Column:
    """The distinct-count estimate of a sketch column, as a double."""
    return F.hll_sketch_estimate(name).cast("double")

"""A bit map of fixed size over integer keys, to skip rows that a later join would drop.

Built by Spark's bitmap aggregates and small enough to send anywhere (8 MB),
however many keys it covers.  It lets through every key it was built from and,
by collision, some others, so an exact join or comparison must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime just below 2**26.
BITS = 67_108_859


def key_bits(keys: DataFrame, column: str) -> np.ndarray:
    """The packed bit map of a bigint column's values, for ``among``."""
    bit = F.pmod(F.col(column), F.lit(BITS).cast("bigint")) + 1  # the aggregates count buckets from one
    rows = (
        keys.where(F.col(column).isNotNull())
        .select(bit.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
        .collect()
    )
    width = 4096
    out = np.zeros((BITS // (8 * width) + 2) * width, np.uint8)
    for row in rows:
        out[(row["bucket"] - 1) * width : row["bucket"] * width] = np.frombuffer(row["bits"], np.uint8)
    return out


def among(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each int64 key may be one of those the bit map was built from."""
    bit = keys.astype(np.int64) % BITS
    return bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1

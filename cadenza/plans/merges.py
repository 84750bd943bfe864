"""Repeated batch merges of new fact deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.plans.quality import latest_deliveries
from cadenza.streaming.fact_stream import clean_fact_log

#: Runs committed between two rewrites of the clean fact as one base.
COMPACT_EVERY = 32


def merge_new_deliveries(spark: SparkSession, fact: DataFrame, target: str) -> DataFrame:
    """Merge fact rows loaded after the stored high-water mark into the clean fact at ``target``.

    Each run reads only rows with a later LoadedAt (a filter pushed into the
    scan), commits their latest deliveries with the new high-water mark, and
    returns the clean table: one row per InvoiceLineId, latest delivery
    winning.  Every ``COMPACT_EVERY`` runs the table is rewritten as a base,
    so reads stay one aggregation over a bounded number of deltas.  A run repeated after a stop finds nothing newer and changes
    nothing.
    """
    log = clean_fact_log(spark, target)
    mark = log.high_water_mark()
    new = fact
    if mark is not None:
        new = fact.where(F.col("LoadedAt") > F.lit(mark.isoformat(sep=" ")).cast("timestamp_ntz"))
    newest = new.agg(F.max("LoadedAt")).first()[0]
    if newest is not None:
        log.append(latest_deliveries(new), log.last_seq() + 1, newest, compact_every=COMPACT_EVERY)
    return log.table()

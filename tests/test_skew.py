"""A customer holding a third of the fact: results stay exact and the join is split.

The skewed fact is made up for the test from the sf0.01 rows: a third of
them are reassigned to customer key 1.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cadenza.operators import aggregate
from cadenza.plans import reports
from cadenza.sources import Star
from tests.oracle import assert_same

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
    # At a few kilobytes per partition, coalescing would merge every partition
    # before skew is judged; real shuffles are many orders of magnitude larger.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_customer_is_split_across_tasks(spark, sf001, scratch, monkeypatch):
    star = Star(spark, sf001)
    hot = F.pmod(F.xxhash64("InvoiceId"), F.lit(3)) == 0
    skewed = star.fact.withColumn("CustomerKey", F.when(hot, F.lit(1).cast("bigint")).otherwise(F.col("CustomerKey")))
    folder = os.path.join(scratch, "skewed")
    skewed.write.parquet(os.path.join(folder, "fact_sales.parquet"))
    for name in ("dim_customer", "dim_track", "dim_date", "dim_billing_location"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))

    monkeypatch.setattr(aggregate, "BROADCAST_DIMENSION_BYTES", -1)
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        report = reports.sales_by_customer(Star(spark, folder))
        assert_same(report, folder, reports.SALES_BY_CUSTOMER_SQL)
        report.collect()
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert "skew=true" in plan
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)

"""Reports see what a table's files hold now, and customers with several versions."""

from __future__ import annotations

import pytest

from cadenza import jobs
from cadenza.plans import reports
from cadenza.schema import SchemaMismatch
from tests.oracle import assert_same


@pytest.mark.parametrize("change", ["missing", "type"])
def test_rewritten_fact_is_checked_again(spark, sf0001, scratch, change):
    for name in ("fact_sales", "dim_track"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.sales_by_genre(spark, scratch).count() > 0
    fact = spark.read.parquet(f"{sf0001}/fact_sales.parquet")
    fact = fact.drop("Quantity") if change == "missing" else fact.withColumn("Quantity", fact["Quantity"].cast("string"))
    fact.write.mode("overwrite").parquet(f"{scratch}/fact_sales.parquet")
    with pytest.raises(SchemaMismatch):
        jobs.sales_by_genre(spark, scratch)


def test_repeated_ids_fail_even_without_sales_in_the_period(spark, sf0001):
    with pytest.raises(ValueError, match="CustomerId has several dimension rows"):
        jobs.customers_active_in_period(spark, sf0001, "1990-01-01", "1990-12-31")


def test_period_buyers_with_versions_together(spark, sf0001):
    assert_same(jobs.customer_sales_for_period_buyers(spark, sf0001), sf0001, reports.CUSTOMER_SALES_FOR_PERIOD_BUYERS_2009_2010_SQL, ordered=True)

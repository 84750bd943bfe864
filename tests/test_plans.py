"""Physical plans stay on the JVM, prune columns, push filters and avoid pair products."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.operators import aggregate
from cadenza.sources import Star

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

CORE = [
    "sales_by_customer",
    "sales_by_genre",
    "sales_by_artist",
    "sales_by_customer_country",
    "sales_by_billing_country",
    "genre_sales_in_year",
    "billing_country_sales_in_period",
    "period_sales_by_customer",
    "monthly_revenue_by_genre",
    "customer_lifetime_summary",
    "top_artists_per_genre",
    "sales_cube_genre_country_year",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_or_pair_products(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_large_dimension_is_joined_after_the_fact_is_aggregated(spark, sf001, monkeypatch):
    monkeypatch.setattr(aggregate, "BROADCAST_DIMENSION_BYTES", -1)
    plan = plan_of(jobs.sales_by_genre(spark, sf001))
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:], "no aggregate below the join"


def test_small_dimension_is_broadcast_before_aggregating(spark, sf001):
    plan = plan_of(jobs.sales_by_genre(spark, sf001))
    assert "BroadcastHashJoin" in plan
    join_at = plan.index("BroadcastHashJoin")
    assert "HashAggregate" not in plan[join_at:].split("BroadcastExchange")[0]


def test_date_bounds_reach_the_scan(spark, sf001):
    plan = plan_of(jobs.period_sales_by_customer(spark, sf001))
    assert "GreaterThanOrEqual(DateKey,20090101)" in plan
    assert "LessThanOrEqual(DateKey,20101231)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.sales_by_genre(spark, sf001))
    assert "ReadSchema: struct<TrackKey:bigint,Quantity:int,LineTotal:decimal(18,4)>" in plan


def test_top_k_limits_rows_before_the_shuffle(spark, sf001):
    plan = plan_of(jobs.top_artists_per_genre(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_a_dimension_that_has_grown_is_no_longer_broadcast(spark, sf0001, scratch, monkeypatch):
    for table in ("fact_sales", "dim_track"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    tracks = Star(spark, scratch).track.select("TrackKey", "GenreName")
    monkeypatch.setattr(aggregate, "BROADCAST_DIMENSION_BYTES", 2 * sum(f.stat().st_size for f in Path(f"{scratch}/dim_track.parquet").glob("*.parquet")))
    assert aggregate.fits_in_broadcast(tracks)
    before = {tuple(r) for r in jobs.sales_by_genre(spark, scratch).collect()}
    more = spark.read.parquet(f"{sf0001}/dim_track.parquet")
    for i in range(1, 9):  # made-up tracks without sales
        more.withColumn("TrackKey", F.col("TrackKey") + i * 10**9).write.mode("append").parquet(f"{scratch}/dim_track.parquet")
    grown = Star(spark, scratch)
    assert not aggregate.fits_in_broadcast(grown.track)
    assert {tuple(r) for r in jobs.sales_by_genre(spark, scratch).collect()} == before


def test_invoices_are_checked_without_a_row_per_counted_column(spark, sf001):
    assert "Expand" not in plan_of(jobs.invoice_consistency_check(spark, sf001))

"""Inputs are checked against the declared schemas before any report runs."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadenza.schema import SchemaMismatch, conform
from cadenza.sources import Star, read_table


def test_tables_read_with_declared_types(spark, sf0001):
    star = Star(spark, sf0001)
    assert star.fact.schema["LoadedAt"].dataType.simpleString() == "timestamp_ntz"
    assert star.fact.schema["LineTotal"].dataType.simpleString() == "decimal(18,4)"
    assert star.date.columns[:3] == ["DateKey", "Date", "Year"]


def test_missing_column_is_rejected(spark, sf0001):
    fact = spark.read.parquet(os.path.join(sf0001, "fact_sales.parquet")).drop("Quantity")
    with pytest.raises(SchemaMismatch, match="missing column Quantity"):
        conform(fact, "fact_sales")


def test_column_of_another_type_is_rejected(spark, sf0001):
    fact = spark.read.parquet(os.path.join(sf0001, "fact_sales.parquet")).withColumn(
        "LineTotal", F.col("LineTotal").cast("double")
    )
    with pytest.raises(SchemaMismatch, match="LineTotal is double"):
        conform(fact, "fact_sales")


def test_extra_columns_are_dropped(spark, sf0001):
    dim = spark.read.parquet(os.path.join(sf0001, "dim_billing_location.parquet")).withColumn("extra", F.lit(1))
    assert "extra" not in conform(dim, "dim_billing_location").columns


def test_read_table_checks(spark, sf0001):
    assert read_table(spark, sf0001, "dim_track").count() > 0


def test_year_partitioned_fact_prunes_years_and_keeps_results(spark, sf001, scratch):
    from cadenza import jobs
    from cadenza.plans import reports

    jobs.fact_export_by_year(spark, sf001, out_root=scratch)
    plain = Star(spark, sf001)
    pruned = Star(spark, sf001).with_year_partitioned_fact(f"{scratch}/fact_sales_by_year")
    year_report = reports.genre_sales_in_year(pruned, 2010)
    assert year_report.collect() == reports.genre_sales_in_year(plain, 2010).collect()
    plan = year_report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Year" in plan and "(Year#" in plan
    for lo, hi in ((20090101, 20101231), (None, 20100615), (20120101, None)):
        assert Counter(map(tuple, reports.sales_by_customer(pruned, lo, hi).collect())) == Counter(
            map(tuple, reports.sales_by_customer(plain, lo, hi).collect())
        )
    assert reports.billing_country_sales_in_period(pruned).collect() == reports.billing_country_sales_in_period(plain).collect()


def test_star_from_catalog_tables(spark, sf0001):
    from cadenza.plans import reports

    for name in ("fact_sales", "dim_customer", "dim_track", "dim_date", "dim_billing_location"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").createOrReplaceGlobalTempView(name)
    from_catalog = reports.sales_by_genre(Star(spark, database="global_temp"))
    assert Counter(map(tuple, from_catalog.collect())) == Counter(
        map(tuple, reports.sales_by_genre(Star(spark, sf0001)).collect())
    )

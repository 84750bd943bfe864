"""Repeated merges converge on the clean fact; dimension changes open and close versions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cadenza.plans import merges, quality
from cadenza.sources import Star
from tests.oracle import assert_same


def test_incremental_runs_in_any_split_equal_the_clean_fact(spark, sf001, scratch):
    fact = Star(spark, sf001).fact
    seconds = fact.select(F.unix_micros(F.col("LoadedAt").cast("timestamp")).alias("t"))
    cuts = seconds.approxQuantile("t", [0.3, 0.7], 0.01)
    target = os.path.join(scratch, "clean")
    for cut in cuts:
        upto = fact.where(F.unix_micros(F.col("LoadedAt").cast("timestamp")) <= F.lit(int(cut)))
        merges.merge_new_deliveries(spark, upto, target)
    final = merges.merge_new_deliveries(spark, fact, target)
    assert_same(final, sf001, quality.DEDUPLICATED_FACT_SQL)
    commits = merges.clean_fact_log(spark, target).commits().count()
    again = merges.merge_new_deliveries(spark, fact, target)
    assert merges.clean_fact_log(spark, target).commits().count() == commits
    assert_same(again, sf001, quality.DEDUPLICATED_FACT_SQL)


def test_publishing_twice_replaces_the_outputs(spark, sf0001, scratch):
    from cadenza import jobs

    first = {r.view_name: tuple(r) for r in jobs.publish_report_views(spark, sf0001, out_root=scratch).collect()}
    second = {r.view_name: tuple(r) for r in jobs.publish_report_views(spark, sf0001, out_root=scratch).collect()}
    assert first == second and len(first) == 5
    assert spark.read.parquet(f"{scratch}/sales_by_genre").count() == first["sales_by_genre"][1]
    assert spark.table("sales_by_genre").count() == first["sales_by_genre"][1]


def test_exporting_twice_replaces_the_year_folders(spark, sf0001, scratch):
    from cadenza import jobs

    fact_rows = Star(spark, sf0001).fact.count()
    for _ in range(2):
        summary = jobs.fact_export_by_year(spark, sf0001, out_root=scratch)
        assert summary.agg(F.sum("rows")).first()[0] == fact_rows
    assert spark.read.parquet(f"{scratch}/fact_sales_by_year").count() == fact_rows


def test_merges_with_compaction_after_every_run(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(merges, "COMPACT_EVERY", 1)
    fact = Star(spark, sf001).fact
    seconds = fact.select(F.unix_micros(F.col("LoadedAt").cast("timestamp")).alias("t"))
    target = os.path.join(scratch, "clean")
    for cut in seconds.approxQuantile("t", [0.5], 0.01):
        merges.merge_new_deliveries(spark, fact.where(F.unix_micros(F.col("LoadedAt").cast("timestamp")) <= F.lit(int(cut))), target)
    final = merges.merge_new_deliveries(spark, fact, target)
    assert merges.clean_fact_log(spark, target).commits().where("base").count() == 2
    assert_same(final, sf001, quality.DEDUPLICATED_FACT_SQL)

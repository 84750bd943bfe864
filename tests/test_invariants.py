"""Totals that must agree between reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.plans import quality, reports
from cadenza.sources import Star
from tests.star_fixture import FACT_ROWS, fact_rows, make_star


def test_report_units_equal_reconciled_kept_units(spark, sf001):
    rec = {r.report: r for r in jobs.report_reconciliation(spark, sf001).collect()}
    for name in reports.REPORT_VIEWS:
        report = getattr(jobs, name)(spark, sf001)
        units = report.agg(F.sum("Units")).first()[0]
        assert units == rec[name].units, name
        rounded = report.agg(F.sum("Amount")).first()[0]
        assert rounded == rec[name].rounded_total, name
    assert rec["fact_sales"].dropped_rows == 0


def test_years_add_up_to_the_dated_total(spark, sf001):
    star = Star(spark, sf001)
    years = [r.Year for r in star.date.select("Year").distinct().collect()]
    by_year = sum(
        (r.Amount or 0)
        for y in years
        for r in reports.genre_sales_in_year(star, y).collect()
    )
    dated = star.fact.join(star.date, "DateKey").join(star.track, "TrackKey").agg(F.sum("LineTotal")).first()[0]
    assert by_year == dated


def test_period_reports_split_all_time_totals(spark, sf001):
    star = Star(spark, sf001)
    whole = reports.sales_by_genre(star).agg(F.sum("Units")).first()[0]
    before = reports.sales_by_genre(star, None, 20101231).agg(F.sum("Units")).first()[0]
    after = reports.sales_by_genre(star, 20110101, None).agg(F.sum("Units")).first()[0]
    undated = (
        star.fact.where(F.col("DateKey").isNull())
        .join(star.track, "TrackKey")
        .agg(F.sum("Quantity"))
        .first()[0]
        or 0
    )
    assert before + after + undated == whole


def test_reconciliation_holds_totals_beyond_a_trillion(spark):
    large = fact_rows([*FACT_ROWS, (8, 1, 10, 20100615, 20, 1, "5000000000000.0000")])  # made up
    rows = {r.report: r.rounded_total for r in quality.report_reconciliation(make_star(spark, large)).collect()}
    assert len(rows) == 6 and min(rows.values()) > 5 * 10**12

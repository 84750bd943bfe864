"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from cadenza import jobs
from tests.oracle import sql_rows


def test_distinct_customers_within_five_percent(spark, sf001):
    got = {r.Country: r.customers_estimate for r in jobs.approx_distinct_customers_by_country(spark, sf001).collect()}
    exact = dict(
        sql_rows(
            sf001,
            "SELECT c.Country, COUNT(DISTINCT c.CustomerId) FROM fact_sales f "
            "JOIN dim_customer c ON c.CustomerKey = f.CustomerKey GROUP BY c.Country",
        )
    )
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_distinct_invoices_by_genre_within_five_percent(spark, sf001):
    got = {r.GenreName: r for r in jobs.approx_distinct_invoices_by_genre(spark, sf001).collect()}
    exact = sql_rows(
        sf001,
        "SELECT t.GenreName, CAST(SUM(f.Quantity) AS BIGINT), CAST(SUM(f.LineTotal) AS DECIMAL(28,4)), "
        "COUNT(DISTINCT f.InvoiceId) FROM fact_sales f JOIN dim_track t ON t.TrackKey = f.TrackKey GROUP BY t.GenreName",
    )
    assert set(got) == {r[0] for r in exact}
    for genre, units, amount, invoices in exact:
        row = got[genre]
        assert (row.units, row.amount) == (units, amount)
        assert abs(row.invoices_estimate - invoices) <= 0.05 * invoices


def test_invoice_value_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.Country: r for r in jobs.approx_invoice_value_quantiles(spark, sf001).collect()}
    values = sql_rows(
        sf001,
        "SELECT b.Country, CAST(SUM(f.LineTotal) AS DOUBLE) AS v FROM fact_sales f "
        "JOIN dim_billing_location b ON b.BillingLocationKey = f.BillingLocationKey "
        "WHERE f.InvoiceId IS NOT NULL GROUP BY f.InvoiceId, b.Country HAVING SUM(f.LineTotal) IS NOT NULL",
    )
    by_country: dict = {}
    for country, v in values:
        by_country.setdefault(country, []).append(v)
    assert set(got) == set(by_country)
    for country, vs in by_country.items():
        vs.sort()
        n = len(vs)
        assert got[country].invoices == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vs[lo - 1] - 1e-6 <= getattr(got[country], name) <= vs[hi - 1] + 1e-6


def test_top_tracks_within_bounds(spark, sf001):
    got = {r.TrackKey: r.lines_estimate for r in jobs.approx_top_tracks(spark, sf001).collect()}
    counts = dict(sql_rows(sf001, "SELECT TrackKey, COUNT(*) FROM fact_sales WHERE TrackKey IS NOT NULL GROUP BY 1"))
    n = sum(counts.values())
    ck = sorted(counts.values(), reverse=True)[99]
    assert len(got) <= 100
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * n
        assert counts[key] >= ck - 0.002 * n
    for key, c in counts.items():
        if c > ck + 0.002 * n:
            assert key in got

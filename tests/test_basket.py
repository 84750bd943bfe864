"""Frequent genre sets equal a brute-force count over every subset of every basket."""

from __future__ import annotations

import itertools
from collections import Counter

from cadenza import jobs
from tests.oracle import sql_rows


def test_frequent_genre_sets_match_brute_force(spark, sf001):
    got = {tuple(r.genres): (r.invoices, r.support) for r in jobs.frequent_genre_sets(spark, sf001).collect()}
    baskets = sql_rows(
        sf001,
        "SELECT f.InvoiceId, list(DISTINCT t.GenreName) FROM fact_sales f JOIN dim_track t ON t.TrackKey = f.TrackKey "
        "WHERE f.InvoiceId IS NOT NULL AND t.GenreName IS NOT NULL GROUP BY f.InvoiceId",
    )
    n = len(baskets)
    counts: Counter = Counter()
    for _, genres in baskets:
        items = sorted(set(genres))
        for k in range(1, len(items) + 1):
            counts.update(itertools.combinations(items, k))
    want = {s: c for s, c in counts.items() if c * 100 >= n}
    assert set(got) == set(want)
    for s, c in want.items():
        assert got[s][0] == c
        assert abs(got[s][1] - c / n) < 1e-12

"""The eager star aggregation equals a brute-force count on random small stars.

The stars are made up for the test: keys that match nothing, NULL keys and
measures, repeated rows, and customer versions sharing their attributes.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cadenza.operators import aggregate
from cadenza.plans import reports
from cadenza.schema import DIM_BILLING_LOCATION, DIM_CUSTOMER, DIM_DATE, DIM_TRACK, FACT_SALES
from cadenza.sources import Star

LOADED = dt.datetime(2012, 3, 4, 5, 6, 7)

money = st.one_of(st.none(), st.integers(-20000, 200000).map(lambda n: Decimal(n).scaleb(-4)))
fact_row = st.tuples(
    st.integers(1, 6),
    st.one_of(st.none(), st.integers(1, 5)),
    st.one_of(st.none(), st.integers(1, 4)),
    st.one_of(st.none(), st.integers(-3, 9)),
    money,
)
customer_attrs = st.sampled_from([("Ana", "Peru"), ("Ana", "peru"), ("Bo", None), ("Bo", "Peru ")])


def _star(spark, rows, customers):
    facts = [
        (i, inv, ck, tk, 20120101, 1, q, Decimal("1.00"), lt, LOADED)
        for i, (inv, ck, tk, q, lt) in enumerate(rows, start=1)
    ]
    facts += facts[:2]  # repeated deliveries count again
    dims = [
        (key, 100 + (key % 2), name, "X", None, None, None, None, country, None, dt.date(2010, 1, 1), None, True)
        for key, (name, country) in customers
    ]
    tracks = [(k, k, "t", "a", f"artist{k % 2}", None if k == 3 else f"genre{k % 2}", "m", None, 1, Decimal("1.00")) for k in (1, 2, 3)]
    return Star.of(
        spark,
        fact=spark.createDataFrame(facts, FACT_SALES),
        customer=spark.createDataFrame(dims, DIM_CUSTOMER),
        track=spark.createDataFrame(tracks, DIM_TRACK),
        date=spark.createDataFrame([(20120101, dt.date(2012, 1, 1), 2012, 1, 1, "January", 1, 7, "Sunday", True)], DIM_DATE),
        billing=spark.createDataFrame([(1, "a", "b", None, "Peru", None)], DIM_BILLING_LOCATION),
    ), facts, dims, tracks


def _sum(values):
    present = [v for v in values if v is not None]
    return sum(present) if present else None


def _cents(value):
    return None if value is None else value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(fact_row, max_size=25), attrs=st.lists(customer_attrs, min_size=4, max_size=4))
def test_sales_by_customer_and_genre_match_brute_force(spark, rows, attrs):
    _check_customer_and_genre(spark, rows, attrs)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(fact_row, max_size=25), attrs=st.lists(customer_attrs, min_size=4, max_size=4))
def test_pre_aggregated_path_matches_brute_force(spark, rows, attrs):
    previous = aggregate.BROADCAST_DIMENSION_BYTES
    aggregate.BROADCAST_DIMENSION_BYTES = -1
    try:
        _check_customer_and_genre(spark, rows, attrs)
    finally:
        aggregate.BROADCAST_DIMENSION_BYTES = previous


def _check_customer_and_genre(spark, rows, attrs):
    customers = list(zip((1, 2, 3, 4), attrs))
    star, facts, dims, tracks = _star(spark, rows, customers)

    by_key = {d[0]: (d[1], d[2], d[3], d[8]) for d in dims}
    groups: dict = {}
    for f in facts:
        if f[2] in by_key:
            groups.setdefault(by_key[f[2]], []).append(f)
    want = {
        g: (len({f[1] for f in fs if f[1] is not None}), _sum([f[6] for f in fs]), _cents(_sum([f[8] for f in fs])))
        for g, fs in groups.items()
    }
    got = {tuple(r[:4]): tuple(r[4:]) for r in reports.sales_by_customer(star).collect()}
    assert got == want

    genre_of = {t[0]: t[5] for t in tracks}
    genres: dict = {}
    for f in facts:
        if f[3] in genre_of:
            genres.setdefault(genre_of[f[3]], []).append(f)
    want_g = {g: (_sum([f[6] for f in fs]), _cents(_sum([f[8] for f in fs]))) for g, fs in genres.items()}
    got_g = {r[0]: tuple(r[1:]) for r in reports.sales_by_genre(star).collect()}
    assert got_g == want_g

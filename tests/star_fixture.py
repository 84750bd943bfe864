"""A tiny hand-checkable star, made up for the tests.

It holds the awkward cases: a repeated fact row, NULL measures in a non-NULL
group, an all-NULL group, a fact key no dimension carries, a NULL track key,
a refund, a half-cent total, and sales on both edges of the period
2009-01-01 .. 2010-12-31 and in the year 2010.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from cadenza.schema import DIM_BILLING_LOCATION, DIM_CUSTOMER, DIM_DATE, DIM_TRACK, FACT_SALES
from cadenza.sources import Star

LOADED = dt.datetime(2011, 2, 1, 10, 30)

#: (InvoiceId, CustomerKey, TrackKey, DateKey, BillingLocationKey, Quantity, LineTotal)
FACT_ROWS = [
    (1, 1, 10, 20081231, 20, 10, "9.9000"),
    (2, 1, 10, 20090101, 21, 1, "0.5025"),
    (2, 1, 10, 20090101, 21, 1, "0.5025"),
    (3, 2, 11, 20100615, 21, 2, "1.9800"),
    (3, 2, 12, 20100615, 21, None, None),
    (4, 2, 12, 20101231, 22, 1, "1.9800"),
    (5, 3, 13, 20110101, 20, None, None),
    (6, 99, 10, 20100615, 20, 1, "0.9900"),
    (7, 2, None, 20101231, 21, -1, "-0.9900"),
]

CUSTOMERS = [(1, 101, "Ana", "Ruiz", "Peru"), (2, 102, "Ben", "Cole", "Canada"), (3, 103, "Chen", "Li", None), (4, 104, "Dana", "Roy", "Canada")]
TRACKS = [(10, "Rock", "Alpha"), (11, "Rock", "Beta"), (12, "Jazz", "Beta"), (13, None, "Gamma")]
DAYS = [dt.date(2008, 12, 31), dt.date(2009, 1, 1), dt.date(2010, 6, 15), dt.date(2010, 12, 31), dt.date(2011, 1, 1)]
BILLING = [(20, "Peru"), (21, "Canada"), (22, "Peru")]


def _money(text):
    return None if text is None else Decimal(text)


def fact_rows(rows=FACT_ROWS):
    out = []
    for line, (inv, ck, tk, dk, bk, q, total) in enumerate(rows, start=1):
        # Identical repeated rows keep one line id, as a second delivery of one line would.
        line_id = 2 if (inv, dk, total) == (2, 20090101, "0.5025") else line
        out.append((line_id, inv, ck, tk, dk, bk, q, Decimal("0.99"), _money(total), LOADED))
    return out


def customer_rows(rows=CUSTOMERS):
    return [
        (key, cid, first, last, None, None, None, None, country, None, dt.date(2008, 1, 1), None, True)
        for key, cid, first, last, country in rows
    ]


def track_rows():
    return [(key, key, f"Track {key}", "Album", artist, genre, "MPEG", None, 200000, Decimal("0.99")) for key, genre, artist in TRACKS]


def date_rows():
    return [
        (
            d.year * 10000 + d.month * 100 + d.day,
            d,
            d.year,
            (d.month - 1) // 3 + 1,
            d.month,
            d.strftime("%B"),
            d.day,
            d.isoweekday(),
            d.strftime("%A"),
            d.isoweekday() >= 6,
        )
        for d in DAYS
    ]


def billing_rows():
    return [(key, "1 Main St", "Town", None, country, None) for key, country in BILLING]


def make_star(spark: SparkSession, fact=None, customers=None) -> Star:
    return Star.of(
        spark,
        fact=spark.createDataFrame(fact if fact is not None else fact_rows(), FACT_SALES),
        customer=spark.createDataFrame(customers if customers is not None else customer_rows(), DIM_CUSTOMER),
        track=spark.createDataFrame(track_rows(), DIM_TRACK),
        date=spark.createDataFrame(date_rows(), DIM_DATE),
        billing=spark.createDataFrame(billing_rows(), DIM_BILLING_LOCATION),
    )

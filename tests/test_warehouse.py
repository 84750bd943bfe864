"""Repairs of the warehouse: versions day by day, a repaired fact that stays as it is, and agreeing reports."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.plans import quality, warehouse
from cadenza.schema import CUSTOMER_CHANGES, DIM_CUSTOMER
from cadenza.sources import Star
from tests.oracle import assert_same

START = dt.date(2010, 1, 1)


def day(n: int | None) -> dt.date | None:
    return None if n is None else START + dt.timedelta(days=n)


def version(key, customer, country, first, last, current=None):
    return (key, customer, "A", "B", None, None, None, None, country, None, day(first), day(last), last is None if current is None else current)


def change(number, customer, country, effective, received):
    return (number, customer, "A", "B", None, None, None, None, country, None, day(effective), dt.datetime(2011, 1, 1) + dt.timedelta(hours=received))


def made_up_tables(seed: int):
    """Customers with one to three versions, some with gaps, overlaps or reversed ranges, and a feed in random order."""
    rng = random.Random(seed)
    versions, changes = [], []
    for customer in range(60):
        at = rng.randint(0, 10)
        for _ in range(rng.randint(0, 3)):
            last = rng.choice([None, at + rng.randint(-1, 12)])
            versions.append(version(len(versions) + 1, customer, rng.choice("xyz"), at, last, rng.random() < 0.5))
            at += rng.choice([0, 5, 8, 13])
        for _ in range(rng.randint(0, 4)):
            changes.append(change(len(changes) + 1, customer, rng.choice("xyz"), rng.randint(0, 30), rng.randint(0, 5)))
    rng.shuffle(changes)
    return versions, changes


def state_by_day(versions, changes, customer, until=45):
    """What is known of a customer on each day, by going through all days."""
    own = [v for v in versions if v[1] == customer and (v[11] is None or v[11] >= v[10])]
    feed = {}
    for c in sorted((c for c in changes if c[1] == customer), key=lambda c: (c[11], c[0])):
        feed[c[10]] = c[8]
    out, country, end = [], None, None
    for n in range(until):
        today = day(n)
        begun = [v for v in own if v[10] == today]
        if begun:
            newest = max(begun, key=lambda v: v[0])
            country, end, known = newest[8], newest[11], True
        if today in feed:
            country = feed[today]
            end = None if end is not None and end < today else end
        out.append(country if country is not None and (end is None or end >= today) else None)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_every_change_holds_from_its_own_day(spark, seed):
    versions, changes = made_up_tables(seed)
    merged = warehouse.apply_version_changes(spark.createDataFrame(versions, DIM_CUSTOMER), spark.createDataFrame(changes, CUSTOMER_CHANGES)).collect()
    assert len({r.CustomerKey for r in merged}) == len(merged) and {v[0] for v in versions} <= {r.CustomerKey for r in merged}
    for customer in {c[1] for c in changes}:
        rows = [r for r in merged if r.CustomerId == customer]
        for n, country in enumerate(state_by_day(versions, changes, customer)):
            valid = [r.Country for r in rows if r.ValidFrom <= day(n) and (r.ValidTo is None or r.ValidTo >= day(n))]
            assert valid == ([] if country is None else [country]), (customer, n)
        assert all(r.IsCurrent == (r.ValidTo is None) for r in rows)
    untouched = {v for v in versions if v[1] not in {c[1] for c in changes}}
    assert untouched == {tuple(r) for r in merged if r.CustomerId not in {c[1] for c in changes}}


def test_repeated_changes_add_no_version_and_arrival_order_does_not_matter(spark):
    dim = spark.createDataFrame([version(5, 1, "x", 0, 9), version(6, 1, "y", 10, None)], DIM_CUSTOMER)
    feed = [change(1, 1, "x", 4, 0), change(2, 1, "z", 10, 1), change(3, 1, "w", 20, 2), change(4, 1, "w", 25, 0), change(5, 2, "x", 3, 0)]
    got = [
        sorted(tuple(r) for r in warehouse.apply_version_changes(dim, spark.createDataFrame(rows, CUSTOMER_CHANGES)).collect())
        for rows in (feed, feed[::-1])
    ]
    assert got[0] == got[1] == [version(5, 1, "x", 0, 9), version(6, 1, "z", 10, 19), version(7, 1, "w", 20, None), version(8, 2, "x", 3, None)]


def test_conformed_fact_is_complete_and_stays_as_it_is(spark, sf0001, scratch):
    star = Star(spark, sf0001)
    once = warehouse.write_conformed_fact(star, f"{scratch}/once")
    assert_same(once, sf0001, warehouse.CONFORMED_FACT_SQL)
    aside = spark.read.parquet(f"{scratch}/once/quarantined_fact_sales.parquet")
    assert once.count() + aside.count() == star.fact.select("InvoiceLineId").distinct().count()
    assert aside.where(F.size("faults") == 0).isEmpty() and not aside.isEmpty()
    assert aside.select(*quality.FACT_COLUMNS).exceptAll(quality.latest_deliveries(star.fact)).isEmpty()
    again = warehouse.write_conformed_fact(Star.of(spark, fact=once, customer=star.customer, track=star.track, date=star.date, billing=star.billing), f"{scratch}/again")
    assert again.exceptAll(once).isEmpty() and once.exceptAll(again).isEmpty()
    assert spark.read.parquet(f"{scratch}/again/quarantined_fact_sales.parquet").isEmpty()


def test_refreshed_reports_agree_and_a_rerun_replaces_them(spark, sf0001, scratch):
    first = sorted(tuple(r) for r in jobs.warehouse_refresh(spark, sf0001, scratch).collect())
    assert first == sorted(tuple(r) for r in jobs.warehouse_refresh(spark, sf0001, scratch).collect())
    assert len(first) == 5 and len({r[2:] for r in first}) == 1
    for name, rows, units, _ in first:
        report = spark.read.parquet(f"{scratch}/{name}")
        assert (report.count(), report.agg(F.sum("Units")).first()[0]) == (rows, units)


def test_timeline_faults_agree_with_sql(spark, scratch):
    versions, _ = made_up_tables(3)
    versions += [version(900, 70, "x", 0, 3), version(901, 70, "x", 2, 3), version(902, 70, "x", 8, 20), version(903, 70, "x", 9, None), version(904, 70, "x", 30, None)]
    spark.createDataFrame(versions, DIM_CUSTOMER).write.parquet(f"{scratch}/dim_customer.parquet")
    found = jobs.customer_timeline_faults(spark, scratch)
    assert_same(found, scratch, warehouse.CUSTOMER_TIMELINE_FAULTS_SQL)
    assert {(r.fault, r.first_day, r.last_day, r.versions) for r in found.where("CustomerId = 70").collect()} == {
        ("overlap", day(2), day(3), 2), ("gap", day(4), day(7), 0), ("overlap", day(9), day(20), 2), ("overlap", day(30), None, 2)
    }


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_conformed_fact_agrees_with_sql(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    assert_same(jobs.conformed_fact(spark, root, scratch), root, warehouse.CONFORMED_FACT_SQL)

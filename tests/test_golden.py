"""The reports on a tiny hand-checked star, including its awkward rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from cadenza.plans import reports
from tests.star_fixture import CUSTOMERS, FACT_ROWS, customer_rows, fact_rows, make_star


def D(text):
    return None if text is None else Decimal(text)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def star(spark):
    return make_star(spark)


def test_sales_by_customer(star):
    got = sorted(rows(reports.sales_by_customer(star)), key=lambda r: r[0])
    assert got == [
        (101, "Ana", "Ruiz", "Peru", 2, 12, D("10.91")),
        (102, "Ben", "Cole", "Canada", 3, 2, D("2.97")),
        (103, "Chen", "Li", None, 1, None, None),
    ]


def test_customers_ranked_order(spark, star):
    reports.register_report_views(star)
    got = rows(reports.ranked_view(spark, "sales_by_customer"))
    assert [r[0] for r in got] == [101, 102, 103]


def test_genre_and_artist(star):
    assert set(rows(reports.sales_by_genre(star))) == {("Rock", 15, D("13.88")), ("Jazz", 1, D("1.98")), (None, None, None)}
    assert set(rows(reports.sales_by_artist(star))) == {
        ("Alpha", 13, D("11.90")),
        ("Beta", 3, D("3.96")),
        ("Gamma", None, None),
    }


def test_countries(star):
    assert set(rows(reports.sales_by_customer_country(star))) == {
        ("Peru", 12, D("10.91")),
        ("Canada", 2, D("2.97")),
        (None, None, None),
    }
    assert set(rows(reports.sales_by_billing_country(star))) == {("Peru", 12, D("12.87")), ("Canada", 3, D("2.00"))}


def test_ranked_views_put_null_amounts_last(spark, star):
    reports.register_report_views(star)
    assert [r[0] for r in rows(reports.ranked_view(spark, "sales_by_genre"))] == ["Rock", "Jazz", None]
    assert [r[0] for r in rows(reports.ranked_view(spark, "sales_by_customer_country"))] == ["Peru", "Canada", None]


def test_customers_active_in_period_orders_by_period_revenue(star):
    got = rows(reports.customers_active_in_period(star, "2009-01-01", "2010-12-31"))
    assert [r[0] for r in got] == [102, 101]
    assert got[1] == (101, "Ana", "Ruiz", "Peru", 2, 12, D("10.91"))


def test_year_and_period_reports(star):
    assert rows(reports.genre_sales_in_year(star, 2010)) == [("Rock", D("2.9700")), ("Jazz", D("1.9800"))]
    assert rows(reports.artist_sales_in_year(star, 2010)) == [("Beta", D("3.9600")), ("Alpha", D("0.9900"))]
    assert rows(reports.billing_country_sales_in_period(star, "2009-01-01", "2010-12-31")) == [
        ("Peru", D("2.9700")),
        ("Canada", D("1.9950")),
    ]


def test_period_bounds_are_inclusive_date_keys(star):
    got = {r[0]: r for r in rows(reports.sales_by_customer(star, 20090101, 20101231))}
    assert got[101][4:] == (1, 2, D("1.01"))
    assert got[102][4:] == (3, 2, D("2.97"))
    assert 103 not in got
    assert set(rows(reports.sales_by_customer(star, None, None))) == set(rows(reports.sales_by_customer(star)))


def test_several_versions_of_an_id_make_the_period_report_fail(spark):
    customers = customer_rows(CUSTOMERS + [(5, 101, "Ana", "Ruiz", "Canada")])
    fact = fact_rows(FACT_ROWS + [(8, 5, 10, 20100615, 21, 1, "0.9900")])
    star = make_star(spark, fact=fact, customers=customers)
    by_customer = rows(reports.sales_by_customer(star))
    assert sorted(r[:4] for r in by_customer if r[0] == 101) == [
        (101, "Ana", "Ruiz", "Canada"),
        (101, "Ana", "Ruiz", "Peru"),
    ]
    with pytest.raises((PySparkException, CapturedException, Exception), match="several dimension rows"):
        reports.customers_active_in_period(star).collect()


def test_empty_fact_gives_empty_reports_with_their_schema(spark):
    star = make_star(spark, fact=[])
    for name, build in reports.REPORT_BUILDERS.items():
        df = build(star)
        assert df.count() == 0, name
    assert reports.sales_by_customer(star).schema.simpleString() == (
        "struct<CustomerId:bigint,FirstName:string,LastName:string,Country:string,"
        "Invoices:bigint,Units:bigint,Amount:decimal(14,2)>"
    )


def test_amount_that_overflows_cents_precision_raises(spark):
    star = make_star(spark, fact=fact_rows([(1, 1, 10, 20100615, 20, 1, "999999999999.9950")]))
    with pytest.raises(Exception):
        reports.sales_by_customer(star).collect()


def test_equal_amounts_break_ties_on_the_key(spark):
    star = make_star(spark, fact=fact_rows(FACT_ROWS + [(8, 2, 11, 20100615, 21, 1, "7.9400")]))
    reports.register_report_views(star)
    got = rows(reports.ranked_view(spark, "sales_by_customer_country"))
    assert got[:2] == [("Canada", 3, D("10.91")), ("Peru", 12, D("10.91"))]


def test_wider_precision_keeps_amounts_that_overflow_cents(spark):
    star = make_star(spark, fact=fact_rows([(1, 1, 10, 20100615, 20, 1, "999999999999.9950")]))
    got = reports.sales_by_customer(star, precision=18).collect()
    assert got[0].Amount == D("1000000000000.00")
    assert reports.sales_by_customer(star, precision=18).schema["Amount"].dataType.simpleString() == "decimal(18,2)"


def test_versions_of_a_customer_without_sales_do_not_fail_the_period_report(spark):
    customers = customer_rows(CUSTOMERS + [(5, 104, "Dana", "Roy", "Peru")])
    star = make_star(spark, customers=customers)
    got = rows(reports.customers_active_in_period(star, "2009-01-01", "2010-12-31"))
    assert [r[0] for r in got] == [102, 101]

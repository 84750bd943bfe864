"""The sales reports: units and revenue per customer, genre, artist and country.

Five all-time reports group the fact by one dimension's attributes:

* ``sales_by_customer``: distinct invoices, units and revenue per customer
  version's (CustomerId, FirstName, LastName, Country);
* ``sales_by_genre`` and ``sales_by_artist``: per track genre or artist;
* ``sales_by_customer_country``: per customer version's country;
* ``sales_by_billing_country``: per invoice address's country.

All use inner joins (orphan and NULL keys drop out), group on exact text
with NULL as its own group, count every fact row including repeats, and
round revenue once, after summing, to cents (``decimal(14,2)`` unless a
wider ``precision`` is asked for).  Each accepts optional inclusive
``DateKey`` bounds; with none the result is all-time.

Around them: ranked reads (highest revenue first), revenue in one calendar
year or date range from the calendar dimension, the customer report limited
to customers active in a period, and a business-key to surrogate-key lookup
that refuses to guess when a customer has several versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.calendar import as_date, date_literal
from cadenza.functions.money import cents
from cadenza.operators.aggregate import Dim, aggregate_star, revenue, units
from cadenza.operators.ordering import order_by_amount
from cadenza.sources import Star

CUSTOMER_ATTRS = ("CustomerId", "FirstName", "LastName", "Country")

#: Digits of a report's rounded Amount, decimal(14,2) by default.  Totals of
#: a trillion or more need a wider precision; with ANSI mode on (Spark's
#: default) a total that does not fit raises rather than turning NULL.
CENTS_PRECISION = 14

#: View name of each all-time report, in publishing order.
REPORT_VIEWS = (
    "sales_by_customer",
    "sales_by_genre",
    "sales_by_artist",
    "sales_by_customer_country",
    "sales_by_billing_country",
)

#: Group keys of each report, which also break ties when ranking.
REPORT_KEYS = {
    "sales_by_customer": list(CUSTOMER_ATTRS),
    "sales_by_genre": ["GenreName"],
    "sales_by_artist": ["ArtistName"],
    "sales_by_customer_country": ["Country"],
    "sales_by_billing_country": ["Country"],
}


def restrict_period(fact: DataFrame, from_key: int | None = None, to_key: int | None = None) -> DataFrame:
    """Keep fact rows with ``from_key <= DateKey <= to_key``; each bound optional.

    A NULL DateKey fails any given bound.  The predicates reach the Parquet
    scan as pushed filters, so row groups outside the range are skipped.
    """
    if from_key is not None:
        fact = fact.where(F.col("DateKey") >= F.lit(int(from_key)))
    if to_key is not None:
        fact = fact.where(F.col("DateKey") <= F.lit(int(to_key)))
    return fact


def _rounded(df: DataFrame, keys: list[str], with_invoices: bool = False, precision: int = CENTS_PRECISION) -> DataFrame:
    cols = [*keys] + (["Invoices"] if with_invoices else []) + ["Units", cents("Amount", precision).alias("Amount")]
    return df.select(*cols)


def period_fact(star: Star, from_key: int | None = None, to_key: int | None = None) -> DataFrame:
    """The star's fact restricted to inclusive DateKey bounds (see :func:`restrict_period`).

    On a year-partitioned fact, only the years the bounds can reach are read,
    plus rows outside the calendar, whose DateKey may still be in range.
    """
    first = None if from_key is None else int(from_key) // 10000
    last = None if to_key is None else int(to_key) // 10000
    return restrict_period(star.fact_for_years(first, last, undated=True), from_key, to_key)


def sales_by_customer(
    star: Star, from_key: int | None = None, to_key: int | None = None, precision: int = CENTS_PRECISION
) -> DataFrame:
    """Distinct invoices, units and revenue per (CustomerId, FirstName, LastName, Country)."""
    return customer_report(period_fact(star, from_key, to_key), star.customer, precision)


def customer_report(fact: DataFrame, customer: DataFrame, precision: int = CENTS_PRECISION) -> DataFrame:
    """The customer report over fact rows (or per-(CustomerKey, InvoiceId) totals of them).

    ``fact`` needs CustomerKey, InvoiceId, Quantity and LineTotal; totals
    summed per key and invoice give the same result as the rows themselves.
    """
    out = aggregate_star(
        fact,
        [Dim(customer, "CustomerKey", CUSTOMER_ATTRS)],
        by=list(CUSTOMER_ATTRS),
        measures=[units(), revenue()],
        distinct="InvoiceId",
        distinct_name="Invoices",
    )
    return _rounded(out, list(CUSTOMER_ATTRS), with_invoices=True, precision=precision)


def _by_track_attr(star: Star, attr: str, from_key: int | None, to_key: int | None, precision: int) -> DataFrame:
    return track_report(period_fact(star, from_key, to_key), star.track, attr, precision)


def track_report(fact: DataFrame, track: DataFrame, attr: str, precision: int = CENTS_PRECISION) -> DataFrame:
    """Units and rounded revenue per track attribute ``attr`` (GenreName or ArtistName)."""
    out = aggregate_star(fact, [Dim(track, "TrackKey", (attr,))], by=[attr], measures=[units(), revenue()])
    return _rounded(out, [attr], precision=precision)


def sales_by_genre(
    star: Star, from_key: int | None = None, to_key: int | None = None, precision: int = CENTS_PRECISION
) -> DataFrame:
    """Units and revenue per GenreName of the sold track."""
    return _by_track_attr(star, "GenreName", from_key, to_key, precision)


def sales_by_artist(
    star: Star, from_key: int | None = None, to_key: int | None = None, precision: int = CENTS_PRECISION
) -> DataFrame:
    """Units and revenue per ArtistName; same-named artists merge."""
    return _by_track_attr(star, "ArtistName", from_key, to_key, precision)


def sales_by_customer_country(
    star: Star, from_key: int | None = None, to_key: int | None = None, precision: int = CENTS_PRECISION
) -> DataFrame:
    """Units and revenue per Country of the customer version on the fact row."""
    return customer_country_report(period_fact(star, from_key, to_key), star.customer, precision)


def customer_country_report(fact: DataFrame, customer: DataFrame, precision: int = CENTS_PRECISION) -> DataFrame:
    """Units and rounded revenue per Country of the customer version."""
    out = aggregate_star(fact, [Dim(customer, "CustomerKey", ("Country",))], by=["Country"], measures=[units(), revenue()])
    return _rounded(out, ["Country"], precision=precision)


def sales_by_billing_country(
    star: Star, from_key: int | None = None, to_key: int | None = None, precision: int = CENTS_PRECISION
) -> DataFrame:
    """Units and revenue per Country of the invoice's billing address."""
    return billing_country_report(period_fact(star, from_key, to_key), star.billing, precision)


def billing_country_report(fact: DataFrame, billing: DataFrame, precision: int = CENTS_PRECISION) -> DataFrame:
    """Units and rounded revenue per Country of the billing address."""
    out = aggregate_star(
        fact, [Dim(billing, "BillingLocationKey", ("Country",), early=True)], by=["Country"], measures=[units(), revenue()]
    )
    return _rounded(out, ["Country"], precision=precision)


REPORT_BUILDERS = {
    "sales_by_customer": sales_by_customer,
    "sales_by_genre": sales_by_genre,
    "sales_by_artist": sales_by_artist,
    "sales_by_customer_country": sales_by_customer_country,
    "sales_by_billing_country": sales_by_billing_country,
}


def register_report_views(star: Star) -> dict[str, DataFrame]:
    """Register the five all-time reports as temporary views under their names."""
    views = {}
    for name, build in REPORT_BUILDERS.items():
        df = build(star)
        df.createOrReplaceTempView(name)
        views[name] = df
    return views


def ranked_view(spark: SparkSession, view: str) -> DataFrame:
    """A registered report read through its view, highest Amount first."""
    return order_by_amount(spark.table(view), REPORT_KEYS[view])


def genre_sales_in_year(star: Star, year: int = 2010) -> DataFrame:
    """Unrounded revenue per genre in one calendar year, highest first."""
    return _attr_sales_in_year(star, "GenreName", year)


def artist_sales_in_year(star: Star, year: int = 2010) -> DataFrame:
    """Unrounded revenue per artist in one calendar year, highest first."""
    return _attr_sales_in_year(star, "ArtistName", year)


def _attr_sales_in_year(star: Star, attr: str, year: int) -> DataFrame:
    days = Dim(star.date.where(F.col("Year") == F.lit(int(year))), "DateKey", (), early=True)
    track = Dim(star.track, "TrackKey", (attr,))
    out = aggregate_star(star.fact_for_years(year, year), [days, track], by=[attr], measures=[revenue()])
    return order_by_amount(out, [attr])


def billing_country_sales_in_period(
    star: Star, start: str | dt.date = "2009-01-01", end: str | dt.date = "2010-12-31"
) -> DataFrame:
    """Unrounded revenue per billing country between two dates, both inclusive."""
    days = Dim(
        star.date.where(F.col("Date").between(date_literal(start), date_literal(end))), "DateKey", (), early=True
    )
    billing = Dim(star.billing, "BillingLocationKey", ("Country",), early=True)
    fact = star.fact_for_years(as_date(start).year, as_date(end).year)
    out = aggregate_star(fact, [days, billing], by=["Country"], measures=[revenue()])
    return order_by_amount(out, ["Country"])


def customer_key_lookup(customer: DataFrame) -> DataFrame:
    """One row per CustomerId: its number of versions and, when it has one, its CustomerKey."""
    return customer.groupBy("CustomerId").agg(
        F.when(F.count(F.lit(1)) == 1, F.max("CustomerKey")).alias("CustomerKey"),
        F.count(F.lit(1)).alias("Versions"),
    )


def require_single_versions(customer: DataFrame, fact: DataFrame) -> None:
    """Raise if a CustomerId with sales has several versions, and so no single CustomerKey.

    Only the fact's distinct customer keys are read.  Ids without sales are not checked.
    """
    sold = fact.where(F.col("CustomerKey").isNotNull()).select("CustomerKey").distinct()
    buyers = customer.select("CustomerKey", "CustomerId").join(sold, "CustomerKey", "left_semi").select("CustomerId")
    several = customer_key_lookup(customer).where("Versions > 1").join(buyers, "CustomerId", "left_semi").select(F.min("CustomerId")).first()[0]
    if several is not None:
        raise ValueError(f"CustomerId has several dimension rows: {several}")


def customers_active_in_period(
    star: Star, start: str | dt.date = "2009-01-01", end: str | dt.date = "2010-12-31"
) -> DataFrame:
    """All-time customer rows of customers who bought in the period, by period revenue.

    The rows and values are those of :func:`sales_by_customer`.  Each row's
    CustomerId is mapped to its single CustomerKey (the job fails if an id
    has several versions); rows whose key has a sale dated in the period are
    kept, ordered by revenue in the period (not output), then CustomerId.
    """
    require_single_versions(star.customer, star.fact)
    report = sales_by_customer(star)
    days = Dim(
        star.date.where(F.col("Date").between(date_literal(start), date_literal(end))), "DateKey", (), early=True
    )
    dated = star.fact_for_years(as_date(start).year, as_date(end).year)
    in_period = aggregate_star(
        dated.where(F.col("CustomerKey").isNotNull()), [days], by=["CustomerKey"], measures=[revenue("PeriodAmount")]
    )
    keys = star.customer.select("CustomerId", "CustomerKey")
    rows = report.join(keys, "CustomerId").join(in_period, "CustomerKey")
    ordered = rows.orderBy(F.desc_nulls_last("PeriodAmount"), F.asc_nulls_last("CustomerId"))
    return ordered.select(*report.columns)


def customer_sales_for_period_buyers(
    star: Star, start: str | dt.date = "2009-01-01", end: str | dt.date = "2010-12-31"
) -> DataFrame:
    """All-time figures per CustomerId of customers who bought in the period, by revenue in it.

    All versions of a customer count together, so this also works where
    customers have several.  Ordered by period revenue, highest first, then
    CustomerId.
    """
    customer = [Dim(star.customer, "CustomerKey", ("CustomerId",))]
    total = aggregate_star(
        star.fact, customer, by=["CustomerId"], measures=[units(), revenue()], distinct="InvoiceId", distinct_name="Invoices"
    )
    total = _rounded(total, ["CustomerId"], with_invoices=True)
    days = Dim(
        star.date.where(F.col("Date").between(date_literal(start), date_literal(end))), "DateKey", (), early=True
    )
    dated = star.fact_for_years(as_date(start).year, as_date(end).year)
    in_period = aggregate_star(dated, [days, *customer], by=["CustomerId"], measures=[revenue("PeriodAmount")])
    rows = total.join(in_period, "CustomerId")
    return rows.orderBy(F.desc_nulls_last("PeriodAmount"), "CustomerId").select(*total.columns)


def customers_by_period_revenue(
    star: Star, start: str | dt.date = "2009-01-01", end: str | dt.date = "2010-12-31"
) -> DataFrame:
    """Customers who bought in the period, by their revenue in it, beside their all-time figures.

    All versions of a CustomerId are one customer, shown with the name and
    country of the version that began last (then the greatest CustomerKey).
    Ordered by unrounded period revenue, highest first and NULL last, then
    CustomerId.
    """
    customer = [Dim(star.customer, "CustomerKey", ("CustomerId",))]
    shown = F.max_by(F.struct("FirstName", "LastName", "Country"), F.struct("ValidFrom", "CustomerKey")).alias("shown")
    latest = star.customer.groupBy("CustomerId").agg(shown).select("CustomerId", "shown.*")
    total = aggregate_star(
        star.fact, customer, by=["CustomerId"], measures=[units(), revenue()], distinct="InvoiceId", distinct_name="Invoices"
    )
    days = Dim(
        star.date.where(F.col("Date").between(date_literal(start), date_literal(end))), "DateKey", (), early=True
    )
    dated = star.fact_for_years(as_date(start).year, as_date(end).year)
    in_period = aggregate_star(dated, [days, *customer], by=["CustomerId"], measures=[revenue("InPeriod")])
    rows = in_period.join(total, "CustomerId").join(latest, "CustomerId")
    return rows.orderBy(F.desc_nulls_last("InPeriod"), "CustomerId").select(
        "CustomerId", "FirstName", "LastName", "Country", "Invoices", "Units", cents("Amount").alias("Amount"), cents("InPeriod").alias("PeriodAmount")
    )


# DuckDB SQL over views named after the star tables, computing the same rows.

CUSTOMERS_BY_PERIOD_REVENUE_2009_2010_SQL = """
WITH shown AS (
    SELECT CustomerId, FirstName, LastName, Country FROM dim_customer
    QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY ValidFrom DESC, CustomerKey DESC) = 1),
sale AS (
    SELECT c.CustomerId, f.*, coalesce(d.Date BETWEEN DATE '2009-01-01' AND DATE '2010-12-31', FALSE) AS inside
    FROM fact_sales f JOIN dim_customer c ON c.CustomerKey = f.CustomerKey LEFT JOIN dim_date d ON d.DateKey = f.DateKey)
SELECT CustomerId, any_value(s.FirstName) AS FirstName, any_value(s.LastName) AS LastName, any_value(s.Country) AS Country,
       count(DISTINCT InvoiceId) AS Invoices, CAST(sum(Quantity) AS BIGINT) AS Units, CAST(sum(LineTotal) AS DECIMAL(14,2)) AS Amount,
       CAST(sum(LineTotal) FILTER (inside) AS DECIMAL(14,2)) AS PeriodAmount
FROM sale JOIN shown s USING (CustomerId) GROUP BY CustomerId HAVING bool_or(inside)
ORDER BY sum(LineTotal) FILTER (inside) DESC NULLS LAST, CustomerId
"""

CUSTOMER_SALES_FOR_PERIOD_BUYERS_2009_2010_SQL = """
SELECT c.CustomerId, CAST(COUNT(DISTINCT f.InvoiceId) AS BIGINT) AS Invoices,
       CAST(SUM(f.Quantity) AS BIGINT) AS Units, CAST(SUM(f.LineTotal) AS DECIMAL(14,2)) AS Amount
FROM fact_sales f JOIN dim_customer c ON c.CustomerKey = f.CustomerKey LEFT JOIN dim_date d ON d.DateKey = f.DateKey
GROUP BY c.CustomerId
HAVING COUNT(*) FILTER (WHERE d.Date BETWEEN DATE '2009-01-01' AND DATE '2010-12-31') > 0
ORDER BY SUM(f.LineTotal) FILTER (WHERE d.Date BETWEEN DATE '2009-01-01' AND DATE '2010-12-31') DESC NULLS LAST, c.CustomerId NULLS LAST
"""

SALES_BY_CUSTOMER_SQL = """
SELECT c.CustomerId, c.FirstName, c.LastName, c.Country,
       CAST(COUNT(DISTINCT f.InvoiceId) AS BIGINT) AS Invoices,
       CAST(SUM(f.Quantity) AS BIGINT) AS Units,
       CAST(SUM(f.LineTotal) AS DECIMAL(14,2)) AS Amount
FROM fact_sales f JOIN dim_customer c ON c.CustomerKey = f.CustomerKey
GROUP BY c.CustomerId, c.FirstName, c.LastName, c.Country
"""

SALES_BY_GENRE_SQL = """
SELECT t.GenreName, CAST(SUM(f.Quantity) AS BIGINT) AS Units,
       CAST(SUM(f.LineTotal) AS DECIMAL(14,2)) AS Amount
FROM fact_sales f JOIN dim_track t ON t.TrackKey = f.TrackKey
GROUP BY t.GenreName
"""

SALES_BY_ARTIST_SQL = """
SELECT t.ArtistName, CAST(SUM(f.Quantity) AS BIGINT) AS Units,
       CAST(SUM(f.LineTotal) AS DECIMAL(14,2)) AS Amount
FROM fact_sales f JOIN dim_track t ON t.TrackKey = f.TrackKey
GROUP BY t.ArtistName
"""

SALES_BY_CUSTOMER_COUNTRY_SQL = """
SELECT c.Country, CAST(SUM(f.Quantity) AS BIGINT) AS Units,
       CAST(SUM(f.LineTotal) AS DECIMAL(14,2)) AS Amount
FROM fact_sales f JOIN dim_customer c ON c.CustomerKey = f.CustomerKey
GROUP BY c.Country
"""

SALES_BY_BILLING_COUNTRY_SQL = """
SELECT b.Country, CAST(SUM(f.Quantity) AS BIGINT) AS Units,
       CAST(SUM(f.LineTotal) AS DECIMAL(14,2)) AS Amount
FROM fact_sales f JOIN dim_billing_location b ON b.BillingLocationKey = f.BillingLocationKey
GROUP BY b.Country
"""

CUSTOMERS_RANKED_SQL = SALES_BY_CUSTOMER_SQL + """
ORDER BY Amount DESC NULLS LAST, CustomerId NULLS LAST, FirstName NULLS LAST,
         LastName NULLS LAST, Country NULLS LAST
"""
GENRES_RANKED_SQL = SALES_BY_GENRE_SQL + "ORDER BY Amount DESC NULLS LAST, GenreName NULLS LAST\n"
ARTISTS_RANKED_SQL = SALES_BY_ARTIST_SQL + "ORDER BY Amount DESC NULLS LAST, ArtistName NULLS LAST\n"
CUSTOMER_COUNTRIES_RANKED_SQL = SALES_BY_CUSTOMER_COUNTRY_SQL + "ORDER BY Amount DESC NULLS LAST, Country NULLS LAST\n"
BILLING_COUNTRIES_RANKED_SQL = SALES_BY_BILLING_COUNTRY_SQL + "ORDER BY Amount DESC NULLS LAST, Country NULLS LAST\n"

GENRE_SALES_IN_2010_SQL = """
SELECT t.GenreName, CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS Amount
FROM fact_sales f JOIN dim_track t ON t.TrackKey = f.TrackKey
JOIN dim_date d ON d.DateKey = f.DateKey
WHERE d.Year = 2010
GROUP BY t.GenreName
ORDER BY Amount DESC NULLS LAST, t.GenreName NULLS LAST
"""

ARTIST_SALES_IN_2010_SQL = """
SELECT t.ArtistName, CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS Amount
FROM fact_sales f JOIN dim_track t ON t.TrackKey = f.TrackKey
JOIN dim_date d ON d.DateKey = f.DateKey
WHERE d.Year = 2010
GROUP BY t.ArtistName
ORDER BY Amount DESC NULLS LAST, t.ArtistName NULLS LAST
"""

BILLING_COUNTRY_SALES_2009_2010_SQL = """
SELECT b.Country, CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS Amount
FROM fact_sales f JOIN dim_billing_location b ON b.BillingLocationKey = f.BillingLocationKey
JOIN dim_date d ON d.DateKey = f.DateKey
WHERE d.Date BETWEEN DATE '2009-01-01' AND DATE '2010-12-31'
GROUP BY b.Country
ORDER BY Amount DESC NULLS LAST, b.Country NULLS LAST
"""

_PERIOD_2009_2010 = "WHERE f.DateKey >= 20090101 AND f.DateKey <= 20101231"

PERIOD_SALES_BY_CUSTOMER_2009_2010_SQL = SALES_BY_CUSTOMER_SQL.replace(
    "GROUP BY", _PERIOD_2009_2010 + "\nGROUP BY"
)
PERIOD_SALES_BY_GENRE_2009_2010_SQL = SALES_BY_GENRE_SQL.replace("GROUP BY", _PERIOD_2009_2010 + "\nGROUP BY")
PERIOD_SALES_BY_ARTIST_2009_2010_SQL = SALES_BY_ARTIST_SQL.replace("GROUP BY", _PERIOD_2009_2010 + "\nGROUP BY")
PERIOD_SALES_BY_CUSTOMER_COUNTRY_2009_2010_SQL = SALES_BY_CUSTOMER_COUNTRY_SQL.replace(
    "GROUP BY", _PERIOD_2009_2010 + "\nGROUP BY"
)
PERIOD_SALES_BY_BILLING_COUNTRY_2009_2010_SQL = SALES_BY_BILLING_COUNTRY_SQL.replace(
    "GROUP BY", _PERIOD_2009_2010 + "\nGROUP BY"
)

CUSTOMER_KEY_LOOKUP_SQL = """
SELECT CustomerId,
       CAST(CASE WHEN COUNT(*) = 1 THEN MAX(CustomerKey) END AS BIGINT) AS CustomerKey,
       CAST(COUNT(*) AS BIGINT) AS Versions
FROM dim_customer GROUP BY CustomerId
"""

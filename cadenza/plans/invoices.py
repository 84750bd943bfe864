"""Invoice-level reports and the multi-dimensional sales cube.

``InvoiceId`` is a degenerate dimension on the fact: an invoice's lines are
few, so grouping by it spreads evenly, whatever a customer's share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.money import AMOUNT
from cadenza.operators.aggregate import Dim, aggregate_star, revenue, units
from cadenza.sources import Star


def invoice_totals(fact: DataFrame) -> DataFrame:
    """One row per InvoiceId with its least non-NULL keys, lines, units and revenue."""
    return fact.groupBy("InvoiceId").agg(
        F.min("CustomerKey").alias("CustomerKey"),
        F.min("DateKey").alias("DateKey"),
        F.min("BillingLocationKey").alias("BillingLocationKey"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.sum("LineTotal").cast(AMOUNT).alias("amount"),
    )


def invoice_size_distribution(fact: DataFrame) -> DataFrame:
    """How many invoices have each number of distinct invoice lines."""
    sizes = (
        fact.where(F.col("InvoiceId").isNotNull())
        .groupBy("InvoiceId")
        .agg(F.count_distinct("InvoiceLineId").alias("lines"))
    )
    return sizes.groupBy("lines").agg(F.count(F.lit(1)).alias("invoices"))


def invoice_values(star: Star) -> DataFrame:
    """Unrounded value per (InvoiceId, billing Country) over joined rows; NULL when all NULL."""
    billing = Dim(star.billing, "BillingLocationKey", ("Country",), early=True)
    return aggregate_star(
        star.fact.where(F.col("InvoiceId").isNotNull()), [billing], by=["InvoiceId", "Country"], measures=[revenue("value")]
    )


def average_invoice_value_by_country(star: Star) -> DataFrame:
    """Invoices, invoices with a value, and mean invoice value per billing Country."""
    return invoice_values(star).groupBy("Country").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count("value").alias("valued_invoices"),
        F.avg(F.col("value").cast("double")).alias("avg_value"),
    )


def sales_cube_genre_country_year(star: Star) -> DataFrame:
    """Units and revenue for every subset of {GenreName, billing Country, Year}.

    The fact is first reduced to one row per (GenreName, Country, Year), and
    the cube's eight groupings are expanded over those rows rather than over
    every fact row.  grouping_id is 4 for a rolled-up genre, plus 2 for
    country, plus 1 for year.
    """
    base = aggregate_star(
        star.fact,
        [
            Dim(star.date, "DateKey", ("Year",), early=True),
            Dim(star.billing, "BillingLocationKey", ("Country",), early=True),
            Dim(star.track, "TrackKey", ("GenreName",)),
        ],
        by=["GenreName", "Country", "Year"],
        measures=[units("units"), revenue("amount")],
    )
    cube = base.cube("GenreName", "Country", "Year").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("amount").cast(AMOUNT).alias("amount"),
    )
    return cube.select("grouping_id", "GenreName", "Country", "Year", "units", "amount")


INVOICE_TOTALS_SQL = """
SELECT InvoiceId, MIN(CustomerKey) AS CustomerKey, MIN(DateKey) AS DateKey, MIN(BillingLocationKey) AS BillingLocationKey,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(Quantity) AS BIGINT) AS units, CAST(SUM(LineTotal) AS DECIMAL(28,4)) AS amount
FROM fact_sales GROUP BY InvoiceId
"""

INVOICE_SIZE_DISTRIBUTION_SQL = """
SELECT CAST(lines AS BIGINT) AS lines, CAST(COUNT(*) AS BIGINT) AS invoices
FROM (SELECT InvoiceId, COUNT(DISTINCT InvoiceLineId) AS lines FROM fact_sales WHERE InvoiceId IS NOT NULL GROUP BY InvoiceId)
GROUP BY lines
"""

AVERAGE_INVOICE_VALUE_BY_COUNTRY_SQL = """
WITH v AS (
  SELECT f.InvoiceId, b.Country, SUM(f.LineTotal) AS value
  FROM fact_sales f JOIN dim_billing_location b ON b.BillingLocationKey = f.BillingLocationKey
  WHERE f.InvoiceId IS NOT NULL GROUP BY f.InvoiceId, b.Country)
SELECT Country, CAST(COUNT(*) AS BIGINT) AS invoices, CAST(COUNT(value) AS BIGINT) AS valued_invoices,
       AVG(CAST(value AS DOUBLE)) AS avg_value
FROM v GROUP BY Country
"""

SALES_CUBE_GENRE_COUNTRY_YEAR_SQL = """
SELECT CAST(GROUPING(t.GenreName, b.Country, d.Year) AS INTEGER) AS grouping_id, t.GenreName, b.Country, d.Year,
       CAST(SUM(f.Quantity) AS BIGINT) AS units, CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount
FROM fact_sales f JOIN dim_track t ON t.TrackKey = f.TrackKey
JOIN dim_billing_location b ON b.BillingLocationKey = f.BillingLocationKey
JOIN dim_date d ON d.DateKey = f.DateKey
GROUP BY CUBE (t.GenreName, b.Country, d.Year)
"""

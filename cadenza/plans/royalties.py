"""Quarterly royalty accounts of artists."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.money import AMOUNT, cents
from cadenza.operators.aggregate import Dim, aggregate_star, revenue
from cadenza.plans.quality import latest_deliveries
from cadenza.sources import Star


def artist_royalty_statements(star: Star, rate: str = "0.10", minimum: str = "10.00") -> DataFrame:
    """What each artist earned, is paid and carries forward, quarter by quarter.

    Sales count once per invoice line, in its latest delivery.  A quarter's
    royalty is ``rate`` times its revenue, rounded to cents; refunds can make
    it negative.  It adds to what was carried forward, and the balance is
    paid out in full once it reaches ``minimum``.  An artist has a statement
    for every quarter of the calendar from its first sale on.  Columns:
    ArtistName, Year, Quarter, earned, paid, carried.

    An account only depends on itself, and has one entry per calendar
    quarter, so it is folded in order within its row.
    """
    by_quarter = aggregate_star(
        latest_deliveries(star.fact),
        [
            Dim(star.date, "DateKey", ("Year", "Quarter"), early=True),
            Dim(star.track.where("ArtistName IS NOT NULL"), "TrackKey", ("ArtistName",)),
        ],
        by=["ArtistName", "Year", "Quarter"],
        measures=[revenue("revenue")],
    )
    calendar = star.date.select("Year", "Quarter").distinct().orderBy("Year", "Quarter").collect()  # fixed, four a year
    quarters = F.array(*[F.struct(F.lit(q["Year"]).alias("Year"), F.lit(q["Quarter"]).alias("Quarter")) for q in calendar])
    sold = by_quarter.groupBy("ArtistName").agg(
        F.min(F.struct("Year", "Quarter")).alias("first"),
        F.map_from_entries(F.collect_list(F.struct(F.struct("Year", "Quarter"), "revenue"))).alias("revenue"),
    )
    money = "decimal(14,2)"
    zero = F.lit(0).cast(money)

    def book(account, quarter):
        earned = cents(F.coalesce(F.element_at("revenue", quarter), F.lit(0).cast(AMOUNT)) * F.lit(Decimal(rate)))
        balance = (account["carried"] + earned).cast(money)
        paid = F.when(balance >= F.lit(Decimal(minimum)), balance).otherwise(zero)
        entry = F.struct(
            quarter["Year"].alias("Year"), quarter["Quarter"].alias("Quarter"), earned.alias("earned"),
            paid.alias("paid"), (balance - paid).cast(money).alias("carried"),
        )
        return F.struct(entry["carried"].alias("carried"), F.concat(account["entries"], F.array(entry)).alias("entries"))

    nothing = F.struct(
        zero.alias("carried"), F.array().cast(f"array<struct<Year:int,Quarter:int,earned:{money},paid:{money},carried:{money}>>").alias("entries")
    )
    own = F.filter(quarters, lambda q: q >= F.col("first"))
    return sold.select("ArtistName", F.inline(F.aggregate(own, nothing, book, lambda account: account["entries"])))


ARTIST_ROYALTY_STATEMENTS_SQL = """
WITH RECURSIVE line AS (
    SELECT * FROM fact_sales
    QUALIFY row_number() OVER (PARTITION BY InvoiceLineId ORDER BY LoadedAt DESC NULLS LAST, LineTotal DESC NULLS LAST,
        Quantity DESC NULLS LAST, InvoiceId DESC NULLS LAST, CustomerKey DESC NULLS LAST, TrackKey DESC NULLS LAST,
        DateKey DESC NULLS LAST, BillingLocationKey DESC NULLS LAST, UnitPrice DESC NULLS LAST) = 1),
quarters AS (SELECT Year, Quarter, row_number() OVER (ORDER BY Year, Quarter) AS n FROM (SELECT DISTINCT Year, Quarter FROM dim_date)),
sold AS (
    SELECT t.ArtistName, q.n, sum(f.LineTotal) AS r
    FROM line f JOIN dim_track t ON t.TrackKey = f.TrackKey JOIN dim_date d ON d.DateKey = f.DateKey
    JOIN quarters q ON q.Year = d.Year AND q.Quarter = d.Quarter
    WHERE t.ArtistName IS NOT NULL GROUP BY t.ArtistName, q.n),
earned AS (
    SELECT a.ArtistName, q.n, q.Year, q.Quarter, CAST(coalesce(s.r, 0) * 0.10 AS DECIMAL(14,2)) AS earned, q.n = a.first AS opens
    FROM (SELECT ArtistName, min(n) AS first FROM sold GROUP BY ArtistName) a JOIN quarters q ON q.n >= a.first
    LEFT JOIN sold s ON s.ArtistName = a.ArtistName AND s.n = q.n),
account AS (
    SELECT ArtistName, n, Year, Quarter, earned, CAST(earned AS DECIMAL(14,2)) AS balance FROM earned WHERE opens
    UNION ALL
    SELECT e.ArtistName, e.n, e.Year, e.Quarter, e.earned,
           CAST(e.earned + CASE WHEN a.balance >= 10.00 THEN 0.00 ELSE a.balance END AS DECIMAL(14,2))
    FROM account a JOIN earned e ON e.ArtistName = a.ArtistName AND e.n = a.n + 1)
SELECT ArtistName, Year, Quarter, earned, CAST(CASE WHEN balance >= 10.00 THEN balance ELSE 0 END AS DECIMAL(14,2)) AS paid,
       CAST(CASE WHEN balance >= 10.00 THEN 0 ELSE balance END AS DECIMAL(14,2)) AS carried
FROM account
"""

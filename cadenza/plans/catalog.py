"""The catalogue side: albums, media types, price points, genres and artists.

Track attributes are joined after the fact has been totalled per TrackKey,
so a hit track never concentrates fact rows in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.money import AMOUNT, ratio
from cadenza.operators.aggregate import Dim, aggregate_star, lines, revenue, units
from cadenza.operators.ranking import running_totals, top_k_with_ties
from cadenza.sources import Star


def sales_by_album(star: Star) -> DataFrame:
    """Distinct tracks sold, units and revenue per (ArtistName, AlbumTitle)."""
    out = aggregate_star(
        star.fact,
        [Dim(star.track, "TrackKey", ("TrackId", "ArtistName", "AlbumTitle"))],
        by=["ArtistName", "AlbumTitle"],
        measures=[units("units"), revenue("amount")],
        distinct="TrackId",
        distinct_name="tracks_sold",
    )
    return out


def media_type_sales(star: Star) -> DataFrame:
    """Lines, units and revenue per MediaType."""
    return aggregate_star(
        star.fact,
        [Dim(star.track, "TrackKey", ("MediaType",))],
        by=["MediaType"],
        measures=[lines(), units("units"), revenue("amount")],
    )


def price_point_sales(star: Star) -> DataFrame:
    """Lines, units, revenue and discounted lines per UnitPrice charged on the line."""
    f = star.fact
    list_total = F.col("UnitPrice") * F.col("Quantity")
    discounted = F.col("LineTotal").isNotNull() & list_total.isNotNull() & (F.col("LineTotal") != list_total)
    return f.groupBy("UnitPrice").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.sum("LineTotal").cast(AMOUNT).alias("amount"),
        F.count(F.when(discounted, 1)).alias("discounted_lines"),
    )


def tracks_never_sold(star: Star) -> DataFrame:
    """Track versions whose TrackKey appears on no fact row."""
    sold = star.fact.where(F.col("TrackKey").isNotNull()).select("TrackKey").distinct()
    return star.track.join(sold, "TrackKey", "left_anti").select(
        "TrackKey", "TrackId", "TrackName", "ArtistName", "GenreName"
    )


def _with_grand_total(df: DataFrame, value: str, total_name: str) -> DataFrame:
    """Attach the column total of ``value`` to every row, as a scalar subquery."""
    return df.withColumn(total_name, df.agg(F.sum(value)).scalar())


def genre_revenue_share(star: Star) -> DataFrame:
    """Revenue per GenreName and its share of revenue over all joined rows."""
    per_genre = aggregate_star(
        star.fact, [Dim(star.track, "TrackKey", ("GenreName",))], by=["GenreName"], measures=[revenue("amount")]
    )
    withtotal = _with_grand_total(per_genre, "amount", "_total")
    return withtotal.select("GenreName", "amount", ratio("amount", "_total").alias("share"))


def artist_revenue_concentration(star: Star) -> DataFrame:
    """How concentrated revenue is among artists with positive revenue.

    artists_for_80pct is the least n such that the n largest artist totals
    reach 80% of the total; top1_share and top10_share are the shares of the
    largest and of the ten largest.
    """
    per_artist = aggregate_star(
        star.fact.where(F.col("TrackKey").isNotNull()),
        [Dim(star.track.where(F.col("ArtistName").isNotNull()), "TrackKey", ("ArtistName",))],
        by=["ArtistName"],
        measures=[revenue("amount")],
    ).where(F.col("amount") > 0)
    ordered = running_totals(
        per_artist,
        "amount",
        descending=True,
        tiebreak=["ArtistName"],
        sums={"position": F.lit(1), "cumulative": F.col("amount")},
    )
    total = ordered.agg(F.max("cumulative")).scalar()
    eighty = total * F.lit(0.8).cast("decimal(2,1)")
    stats = ordered.agg(
        F.count(F.lit(1)).alias("artists"),
        F.count(F.when(F.col("cumulative") < eighty, 1)).alias("short"),
        F.max("amount").alias("top1"),
        F.sum(F.when(F.col("position") <= 10, F.col("amount"))).alias("top10"),
    )
    return stats.select(
        F.col("artists").cast("bigint").alias("artists"),
        F.when(F.col("artists") > 0, F.col("short") + 1).cast("bigint").alias("artists_for_80pct"),
        ratio(F.col("top1"), total).alias("top1_share"),
        ratio(F.col("top10"), total).alias("top10_share"),
    )


def top_artists_per_genre(star: Star, k: int = 5) -> DataFrame:
    """The k highest-revenue artists within each genre, ties kept."""
    pairs = aggregate_star(
        star.fact,
        [Dim(star.track, "TrackKey", ("GenreName", "ArtistName"))],
        by=["GenreName", "ArtistName"],
        measures=[revenue("amount")],
    )
    return top_k_with_ties(pairs, ["GenreName"], "amount", k)


def top_tracks_per_year(star: Star, k: int = 10) -> DataFrame:
    """The k best-selling tracks (by TrackId, versions together) by units in each year."""
    pairs = aggregate_star(
        star.fact,
        [Dim(star.date, "DateKey", ("Year",), early=True), Dim(star.track, "TrackKey", ("TrackId",))],
        by=["Year", "TrackId"],
        measures=[units("units"), revenue("amount")],
    )
    return top_k_with_ties(pairs, ["Year"], "units", k)


_TRACKED = "FROM fact_sales f JOIN dim_track t ON t.TrackKey = f.TrackKey"

SALES_BY_ALBUM_SQL = f"""
SELECT t.ArtistName, t.AlbumTitle, CAST(COUNT(DISTINCT t.TrackId) AS BIGINT) AS tracks_sold,
       CAST(SUM(f.Quantity) AS BIGINT) AS units, CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount
{_TRACKED} GROUP BY t.ArtistName, t.AlbumTitle
"""

MEDIA_TYPE_SALES_SQL = f"""
SELECT t.MediaType, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(f.Quantity) AS BIGINT) AS units,
       CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount
{_TRACKED} GROUP BY t.MediaType
"""

PRICE_POINT_SALES_SQL = """
SELECT UnitPrice, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(Quantity) AS BIGINT) AS units,
       CAST(SUM(LineTotal) AS DECIMAL(28,4)) AS amount,
       CAST(COUNT(*) FILTER (WHERE LineTotal IS NOT NULL AND UnitPrice * Quantity IS NOT NULL
                              AND LineTotal <> UnitPrice * Quantity) AS BIGINT) AS discounted_lines
FROM fact_sales GROUP BY UnitPrice
"""

TRACKS_NEVER_SOLD_SQL = """
SELECT TrackKey, TrackId, TrackName, ArtistName, GenreName FROM dim_track t
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.TrackKey = t.TrackKey)
"""

GENRE_REVENUE_SHARE_SQL = f"""
WITH g AS (SELECT t.GenreName, CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount {_TRACKED} GROUP BY t.GenreName),
tot AS (SELECT SUM(f.LineTotal) AS total {_TRACKED})
SELECT g.GenreName, g.amount,
       CASE WHEN tot.total <> 0 THEN CAST(g.amount AS DOUBLE) / CAST(tot.total AS DOUBLE) END AS share
FROM g, tot
"""

ARTIST_REVENUE_CONCENTRATION_SQL = f"""
WITH a AS (SELECT t.ArtistName, SUM(f.LineTotal) AS amount {_TRACKED}
           WHERE t.ArtistName IS NOT NULL GROUP BY t.ArtistName HAVING SUM(f.LineTotal) > 0),
o AS (SELECT amount, ROW_NUMBER() OVER (ORDER BY amount DESC, ArtistName) AS pos,
             SUM(amount) OVER (ORDER BY amount DESC, ArtistName ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM a),
t AS (SELECT COUNT(*) AS n, SUM(amount) AS total FROM a)
SELECT CAST(t.n AS BIGINT) AS artists,
       CAST(CASE WHEN t.n > 0 THEN (SELECT COUNT(*) FROM o WHERE o.cum < 0.8 * t.total) + 1 END AS BIGINT) AS artists_for_80pct,
       CAST((SELECT MAX(amount) FROM o) AS DOUBLE) / CAST(t.total AS DOUBLE) AS top1_share,
       CAST((SELECT SUM(amount) FROM o WHERE pos <= 10) AS DOUBLE) / CAST(t.total AS DOUBLE) AS top10_share
FROM t
"""

TOP_ARTISTS_PER_GENRE_SQL = f"""
WITH p AS (SELECT t.GenreName, t.ArtistName, CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount
           {_TRACKED} GROUP BY t.GenreName, t.ArtistName),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY GenreName ORDER BY amount DESC) AS INTEGER) AS rank
      FROM p WHERE amount IS NOT NULL)
SELECT GenreName, ArtistName, amount, rank FROM r WHERE rank <= 5
"""

TOP_TRACKS_PER_YEAR_SQL = f"""
WITH p AS (SELECT d.Year, t.TrackId, CAST(SUM(f.Quantity) AS BIGINT) AS units,
                  CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount
           {_TRACKED} JOIN dim_date d ON d.DateKey = f.DateKey GROUP BY d.Year, t.TrackId),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY Year ORDER BY units DESC) AS INTEGER) AS rank
      FROM p WHERE units IS NOT NULL)
SELECT Year, TrackId, units, amount, rank FROM r WHERE rank <= 10
"""

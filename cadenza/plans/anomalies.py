"""Days whose revenue departs sharply from the weeks before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.money import AMOUNT
from cadenza.operators.aggregate import Dim, aggregate_star, revenue
from cadenza.sources import Star

#: Days compared with, all of which the calendar must hold; and how many times the usual spread counts as sharp.
WINDOW_DAYS = 28
FACTOR = 10


def revenue_anomalies(star: Star, days: int = WINDOW_DAYS, factor: int = FACTOR) -> DataFrame:
    """Days on which a billing country's revenue lies far from that of the ``days`` days before.

    usual is the lower median of those days' revenues, days without sales
    counting as 0, and spread the lower median of their distances from it.  A
    day is reported if its own distance exceeds ``factor`` times the spread;
    a spread of 0 reports nothing.  Medians, unlike means, aren't moved by an
    earlier outlier in the window.  Columns: Country, Date, revenue, usual, spread.
    """
    daily = aggregate_star(
        star.fact,
        [Dim(star.date, "DateKey", ("Date",), early=True), Dim(star.billing, "BillingLocationKey", ("Country",), early=True)],
        by=["Country", "Date"],
        measures=[revenue("revenue")],
    )
    calendar = star.date.agg(F.array_sort(F.collect_set("Date"))).scalar()  # the calendar does not grow with the sales
    quiet = daily.select("Country").distinct().select("Country", F.explode(calendar).alias("Date"), F.lit(0).cast(AMOUNT).alias("revenue"))
    series = daily.unionByName(quiet).groupBy("Country", "Date").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(AMOUNT).alias("revenue"))

    in_order = Window.partitionBy("Country").orderBy("Date")
    past = F.array(*[F.lag("revenue", i).over(in_order) for i in range(1, days + 1)])
    judged = series.select("*", past.alias("past"), F.lag("Date", days).over(in_order).alias("since")).where(F.col("since") == F.date_sub("Date", days))
    middle = F.lit((days - 1) // 2)
    # Exploding arrays of one value keeps Spark from working each median out again wherever it is used.
    judged = judged.select("*", F.explode(F.array(F.get(F.sort_array("past"), middle))).alias("usual"))
    distances = F.transform("past", lambda r: F.abs(r - F.col("usual")))
    judged = judged.select("*", F.explode(F.array(F.get(F.sort_array(distances), middle).cast(AMOUNT))).alias("spread"))
    sharp = (F.col("spread") > 0) & (F.abs(F.col("revenue") - F.col("usual")) > factor * F.col("spread"))
    return judged.where(sharp).select("Country", "Date", "revenue", "usual", "spread")


REVENUE_ANOMALIES_SQL = """
WITH daily AS (
    SELECT b.Country, d.Date, sum(f.LineTotal) AS r
    FROM fact_sales f JOIN dim_date d ON d.DateKey = f.DateKey JOIN dim_billing_location b ON b.BillingLocationKey = f.BillingLocationKey
    GROUP BY b.Country, d.Date),
series AS (
    SELECT c.Country, d.Date, CAST(coalesce(daily.r, 0) AS DECIMAL(28,4)) AS revenue
    FROM (SELECT DISTINCT Country FROM daily) c CROSS JOIN (SELECT DISTINCT Date FROM dim_date) d
    LEFT JOIN daily ON daily.Country IS NOT DISTINCT FROM c.Country AND daily.Date = d.Date),
past AS (
    SELECT *, list(revenue) OVER w AS past, min(Date) OVER w AS since FROM series
    WINDOW w AS (PARTITION BY Country ORDER BY Date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
judged AS (SELECT *, list_sort(past)[14] AS usual FROM past WHERE len(past) = 28 AND since = Date - 28),
spreads AS (
    SELECT Country, Date, revenue, usual, CAST(list_sort(list_transform(past, lambda x: abs(x - usual)))[14] AS DECIMAL(28,4)) AS spread
    FROM judged)
SELECT * FROM spreads WHERE spread > 0 AND abs(revenue - usual) > 10 * spread
"""

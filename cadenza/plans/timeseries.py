"""Revenue over time: per month, quarter, year, day and weekday.

The calendar dimension is small and of fixed size (one row per day), so it
is joined in the map stage, normally as a broadcast, and its attributes
become part of the grain that the fact is pre-aggregated to.  Track and
customer attributes are joined after that pre-aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.money import AMOUNT, ratio
from cadenza.operators.aggregate import Dim, aggregate_star, lines, revenue, units
from cadenza.sources import Star

RUNNING = "decimal(38,4)"


def _calendar(star: Star, *cols: str) -> Dim:
    return Dim(star.date, "DateKey", cols, early=True)


def monthly_revenue(star: Star) -> DataFrame:
    """Invoices, lines, units and revenue per (Year, Month) with sales."""
    return aggregate_star(
        star.fact,
        [_calendar(star, "Year", "Month")],
        by=["Year", "Month"],
        measures=[lines(), units("units"), revenue("amount")],
        distinct="InvoiceId",
        distinct_name="invoices",
    )


def monthly_revenue_by_genre(star: Star) -> DataFrame:
    """Units and revenue per (Year, Month, GenreName)."""
    return aggregate_star(
        star.fact,
        [_calendar(star, "Year", "Month"), Dim(star.track, "TrackKey", ("GenreName",))],
        by=["Year", "Month", "GenreName"],
        measures=[units("units"), revenue("amount")],
    )


def yearly_revenue_by_customer_country(star: Star) -> DataFrame:
    """Invoices, units and revenue per (Year, customer Country)."""
    return aggregate_star(
        star.fact,
        [_calendar(star, "Year"), Dim(star.customer, "CustomerKey", ("Country",))],
        by=["Year", "Country"],
        measures=[units("units"), revenue("amount")],
        distinct="InvoiceId",
        distinct_name="invoices",
    )


def quarterly_revenue_by_billing_country(star: Star) -> DataFrame:
    """Units and revenue per (Year, Quarter, billing Country)."""
    return aggregate_star(
        star.fact,
        [_calendar(star, "Year", "Quarter"), Dim(star.billing, "BillingLocationKey", ("Country",), early=True)],
        by=["Year", "Quarter", "Country"],
        measures=[units("units"), revenue("amount")],
    )


def _add_nullable(a, b):
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def daily_running_revenue(star: Star) -> DataFrame:
    """Revenue per sale day with running all-time and year-to-date totals.

    Windows are partitioned by Year; the all-time running total adds the
    totals of earlier years, computed on the one-row-per-year table, so no
    window gathers every day into one partition.
    """
    days = aggregate_star(star.fact, [_calendar(star, "Date", "Year")], by=["Date", "Year"], measures=[revenue("day_amount")])
    in_year = Window.partitionBy("Year").orderBy("Date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("ytd_amount", F.sum("day_amount").over(in_year).cast(RUNNING))
    years = days.groupBy("Year").agg(F.sum("day_amount").alias("year_amount"))
    earlier = Window.orderBy("Year").rowsBetween(Window.unboundedPreceding, -1)
    years = years.select("Year", F.sum("year_amount").over(earlier).cast(RUNNING).alias("before_year"))
    out = days.join(F.broadcast(years), "Year", "left")
    return out.select(
        "Date",
        F.col("day_amount").cast(AMOUNT).alias("day_amount"),
        _add_nullable(F.col("ytd_amount"), F.col("before_year")).cast(RUNNING).alias("running_amount"),
        F.col("ytd_amount").cast(RUNNING).alias("ytd_amount"),
    )


def genre_year_over_year(star: Star) -> DataFrame:
    """Revenue per (GenreName, Year) beside the same genre's revenue in Year - 1."""
    cur = aggregate_star(
        star.fact,
        [_calendar(star, "Year"), Dim(star.track, "TrackKey", ("GenreName",))],
        by=["GenreName", "Year"],
        measures=[revenue("amount")],
    )
    prev = cur.select(
        F.col("GenreName").alias("p_genre"), (F.col("Year") + 1).alias("p_year"), F.col("amount").alias("prev_amount")
    )
    joined = cur.join(
        prev, cur["GenreName"].eqNullSafe(prev["p_genre"]) & (cur["Year"] == prev["p_year"]), "left"
    )
    return joined.select(
        "GenreName",
        "Year",
        "amount",
        "prev_amount",
        ratio(F.col("amount") - F.col("prev_amount"), F.col("prev_amount")).alias("growth"),
    )


def weekday_sales_pattern(star: Star) -> DataFrame:
    """Invoices, units and revenue per day of the week (1 = Monday)."""
    return aggregate_star(
        star.fact,
        [_calendar(star, "DayOfWeek", "DayName")],
        by=["DayOfWeek", "DayName"],
        measures=[units("units"), revenue("amount")],
        distinct="InvoiceId",
        distinct_name="invoices",
    )


def refunds_by_month(star: Star) -> DataFrame:
    """Refund lines (LineTotal below zero), units and value per (Year, Month)."""
    out = aggregate_star(
        star.fact.where(F.col("LineTotal") < 0),
        [_calendar(star, "Year", "Month")],
        by=["Year", "Month"],
        measures=[lines("refund_lines"), units("refund_units"), revenue("refund_amount")],
    )
    return out


def late_arrival_report(star: Star, late_after_days: int = 7) -> DataFrame:
    """Per load day: rows loaded, rows with a calendar date, late rows and the longest delay."""
    rows = star.fact.select(F.to_date("LoadedAt").alias("load_date"), "DateKey").join(
        star.date.select("DateKey", "Date"), "DateKey", "left"
    )
    delay = F.datediff(F.col("load_date"), F.col("Date"))
    return rows.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("Date").alias("dated_lines"),
        F.count(F.when(delay > late_after_days, 1)).alias("late_lines"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


_DATED = "FROM fact_sales f JOIN dim_date d ON d.DateKey = f.DateKey"

MONTHLY_REVENUE_SQL = f"""
SELECT d.Year, d.Month, CAST(COUNT(DISTINCT f.InvoiceId) AS BIGINT) AS invoices,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(f.Quantity) AS BIGINT) AS units,
       CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount
{_DATED} GROUP BY d.Year, d.Month
"""

MONTHLY_REVENUE_BY_GENRE_SQL = f"""
SELECT d.Year, d.Month, t.GenreName, CAST(SUM(f.Quantity) AS BIGINT) AS units,
       CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount
{_DATED} JOIN dim_track t ON t.TrackKey = f.TrackKey
GROUP BY d.Year, d.Month, t.GenreName
"""

YEARLY_REVENUE_BY_CUSTOMER_COUNTRY_SQL = f"""
SELECT d.Year, c.Country, CAST(COUNT(DISTINCT f.InvoiceId) AS BIGINT) AS invoices,
       CAST(SUM(f.Quantity) AS BIGINT) AS units, CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount
{_DATED} JOIN dim_customer c ON c.CustomerKey = f.CustomerKey
GROUP BY d.Year, c.Country
"""

QUARTERLY_REVENUE_BY_BILLING_COUNTRY_SQL = f"""
SELECT d.Year, d.Quarter, b.Country, CAST(SUM(f.Quantity) AS BIGINT) AS units,
       CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount
{_DATED} JOIN dim_billing_location b ON b.BillingLocationKey = f.BillingLocationKey
GROUP BY d.Year, d.Quarter, b.Country
"""

DAILY_RUNNING_REVENUE_SQL = f"""
WITH days AS (
  SELECT d.Date, d.Year, SUM(f.LineTotal) AS day_amount {_DATED} GROUP BY d.Date, d.Year)
SELECT Date, CAST(day_amount AS DECIMAL(28,4)) AS day_amount,
       CAST(SUM(day_amount) OVER (ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS running_amount,
       CAST(SUM(day_amount) OVER (PARTITION BY Year ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS ytd_amount
FROM days
"""

GENRE_YEAR_OVER_YEAR_SQL = f"""
WITH g AS (
  SELECT t.GenreName, d.Year, CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount
  {_DATED} JOIN dim_track t ON t.TrackKey = f.TrackKey GROUP BY t.GenreName, d.Year)
SELECT g.GenreName, g.Year, g.amount, p.amount AS prev_amount,
       CASE WHEN p.amount <> 0 THEN CAST(g.amount - p.amount AS DOUBLE) / CAST(p.amount AS DOUBLE) END AS growth
FROM g LEFT JOIN g p ON p.GenreName IS NOT DISTINCT FROM g.GenreName AND p.Year = g.Year - 1
"""

WEEKDAY_SALES_PATTERN_SQL = f"""
SELECT d.DayOfWeek, d.DayName, CAST(COUNT(DISTINCT f.InvoiceId) AS BIGINT) AS invoices,
       CAST(SUM(f.Quantity) AS BIGINT) AS units, CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount
{_DATED} GROUP BY d.DayOfWeek, d.DayName
"""

REFUNDS_BY_MONTH_SQL = f"""
SELECT d.Year, d.Month, CAST(COUNT(*) AS BIGINT) AS refund_lines,
       CAST(SUM(f.Quantity) AS BIGINT) AS refund_units, CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS refund_amount
{_DATED} WHERE f.LineTotal < 0 GROUP BY d.Year, d.Month
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(f.LoadedAt AS DATE) AS load_date, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(d.Date) AS BIGINT) AS dated_lines,
       CAST(COUNT(*) FILTER (WHERE date_diff('day', d.Date, CAST(f.LoadedAt AS DATE)) > 7) AS BIGINT) AS late_lines,
       CAST(MAX(date_diff('day', d.Date, CAST(f.LoadedAt AS DATE))) AS INTEGER) AS max_delay_days
FROM fact_sales f LEFT JOIN dim_date d ON d.DateKey = f.DateKey
GROUP BY CAST(f.LoadedAt AS DATE)
"""

HOURLY_LOAD_REVENUE_SQL = """
SELECT date_trunc('hour', LoadedAt) AS window_start, date_trunc('hour', LoadedAt) + INTERVAL 1 HOUR AS window_end,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(LineTotal) AS DECIMAL(28,4)) AS amount
FROM fact_sales GROUP BY 1, 2
"""

GENRE_TOTALS_SQL = """
SELECT t.GenreName, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(f.Quantity) AS BIGINT) AS units,
       CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount
FROM fact_sales f JOIN dim_track t ON t.TrackKey = f.TrackKey GROUP BY t.GenreName
"""

CUSTOMER_RUNNING_TOTALS_SQL = """
SELECT CustomerKey, CAST(COUNT(DISTINCT InvoiceId) AS BIGINT) AS invoices, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(LineTotal) AS DECIMAL(28,4)) AS amount, MAX(LoadedAt) AS last_loaded
FROM fact_sales GROUP BY CustomerKey
"""


def monthly_revenue_restatements(star: Star) -> DataFrame:
    """Revenue of each sale month as known after each load month.

    Lines load days or months after their sale, so a month's revenue keeps
    changing after the month has been reported.  One row per (sale month,
    load month) in which lines of that sale month loaded: the revenue loaded
    that month, the running revenue known by then, the sale month's final
    revenue and the share of it known (NULL when the final is 0 or NULL).
    The windows span one sale month's load months only.
    """
    loaded = star.fact.select(
        "DateKey", "LineTotal", F.year("LoadedAt").alias("LoadYear"), F.month("LoadedAt").alias("LoadMonth")
    )
    per_pair = aggregate_star(
        loaded,
        [_calendar(star, "Year", "Month")],
        by=["Year", "Month", "LoadYear", "LoadMonth"],
        measures=[revenue("loaded_amount")],
    )
    sale_month = Window.partitionBy("Year", "Month")
    so_far = sale_month.orderBy("LoadYear", "LoadMonth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.sum("loaded_amount").over(so_far).cast(RUNNING)
    final = F.sum("loaded_amount").over(sale_month).cast(RUNNING)
    out = per_pair.select(
        "Year", "Month", "LoadYear", "LoadMonth", "loaded_amount", known.alias("known_amount"), final.alias("final_amount")
    )
    return out.withColumn("known_share", ratio("known_amount", "final_amount"))


MONTHLY_REVENUE_RESTATEMENTS_SQL = f"""
WITH p AS (
  SELECT d.Year, d.Month, CAST(year(f.LoadedAt) AS INTEGER) AS LoadYear, CAST(month(f.LoadedAt) AS INTEGER) AS LoadMonth,
         CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS loaded_amount
  {_DATED} GROUP BY 1, 2, 3, 4),
k AS (
  SELECT *, CAST(SUM(loaded_amount) OVER (PARTITION BY Year, Month ORDER BY LoadYear, LoadMonth
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS known_amount,
         CAST(SUM(loaded_amount) OVER (PARTITION BY Year, Month) AS DECIMAL(38,4)) AS final_amount
  FROM p)
SELECT *, CASE WHEN final_amount <> 0 THEN CAST(known_amount AS DOUBLE) / CAST(final_amount AS DOUBLE) END AS known_share
FROM k
"""

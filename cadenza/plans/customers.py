"""Customer analytics: lifetimes, RFM, cohorts, dormancy, affinity and versions.

A customer is a business key (CustomerId) with one or more versions, each
its own surrogate CustomerKey.  Fact rows are first totalled per
CustomerKey (with the date, invoice or genre the report needs), so a
corporate account holding a large share of the lines is reduced map-side
before its rows meet the customer dimension.  Per-customer windows only
ever span one customer's months or genres, which the calendar and the genre
list bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.calendar import date_literal
from cadenza.functions.money import AMOUNT, ratio
from cadenza.functions.text import fold_spaces_and_case
from cadenza.operators.aggregate import Dim, aggregate_star, lines, revenue, units
from cadenza.operators.ranking import running_totals, top_k_with_ties
from cadenza.sources import Star


def _keyed_fact(star: Star) -> DataFrame:
    return star.fact.where(F.col("CustomerKey").isNotNull())


def customer_lifetime_summary(star: Star) -> DataFrame:
    """Per CustomerId: invoices, lines, revenue, keys used, first and last dates, active days."""
    dated = _keyed_fact(star).join(star.date.select("DateKey", "Date"), "DateKey", "left")
    per_invoice = dated.groupBy("CustomerKey", "InvoiceId", "Date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("LineTotal").alias("amount")
    )
    joined = per_invoice.join(star.customer.select("CustomerKey", "CustomerId"), "CustomerKey")
    return joined.groupBy("CustomerId").agg(
        F.count_distinct("InvoiceId").alias("invoices"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("amount").cast(AMOUNT).alias("amount"),
        F.count_distinct("CustomerKey").alias("keys_used"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.count_distinct("Date").alias("active_days"),
    )


def _customer_days(star: Star, as_of: str | dt.date | None = None) -> DataFrame:
    """Per (CustomerId, Date): revenue and invoice ids, from the inner star join."""
    days = star.date.select("DateKey", "Date")
    if as_of is not None:
        days = days.where(F.col("Date") <= date_literal(as_of))
    return aggregate_star(
        star.fact,
        [Dim(days, "DateKey", ("Date",), early=True), Dim(star.customer, "CustomerKey", ("CustomerId",))],
        by=["CustomerId", "Date", "InvoiceId"],
        measures=[revenue("amount")],
    )


def _score(position: Column, n: Column) -> Column:
    return (F.lit(1) + F.floor(F.lit(5) * (position - 1) / n)).cast("int")


def customer_rfm_scores(star: Star, as_of: str | dt.date = "2013-12-31") -> DataFrame:
    """Recency, frequency and monetary values per customer, each scored 1 (worst) to 5 (best)."""
    as_of_col = date_literal(as_of)
    per_customer = _customer_days(star, as_of).groupBy("CustomerId").agg(
        F.datediff(as_of_col, F.max("Date")).cast("int").alias("recency_days"),
        F.count_distinct("InvoiceId").alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT).alias("monetary"),
    )
    r = running_totals(per_customer, "recency_days", descending=True, tiebreak=["CustomerId"], sums={"_pr": F.lit(1)})
    f = running_totals(r, "frequency", descending=False, tiebreak=["CustomerId"], sums={"_pf": F.lit(1)})
    m = running_totals(f, "monetary", descending=False, tiebreak=["CustomerId"], sums={"_pm": F.lit(1)})
    scored = m.withColumn("_n", per_customer.agg(F.count(F.lit(1))).scalar())
    return scored.select(
        "CustomerId",
        "recency_days",
        "frequency",
        "monetary",
        _score(F.col("_pr"), F.col("_n")).alias("r_score"),
        _score(F.col("_pf"), F.col("_n")).alias("f_score"),
        _score(F.col("_pm"), F.col("_n")).alias("m_score"),
    )


def _customer_months(star: Star) -> DataFrame:
    """Per (CustomerId, Year, Month) with a joined row: revenue; plus the customer's first month."""
    months = aggregate_star(
        star.fact,
        [Dim(star.date, "DateKey", ("Year", "Month"), early=True), Dim(star.customer, "CustomerKey", ("CustomerId",))],
        by=["CustomerId", "Year", "Month"],
        measures=[revenue("amount")],
    )
    ym = F.col("Year") * 12 + F.col("Month") - 1
    first = F.min(ym).over(Window.partitionBy("CustomerId"))
    return months.withColumn("ym", ym).withColumn("first_ym", first)


def customer_cohort_retention(star: Star) -> DataFrame:
    """Per first-purchase month cohort and months since: cohort size, active customers, retention."""
    months = _customer_months(star)
    sizes = months.where(F.col("ym") == F.col("first_ym")).groupBy("first_ym").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    active = months.groupBy("first_ym", (F.col("ym") - F.col("first_ym")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active")
    )
    out = active.join(sizes, "first_ym")
    return out.select(
        F.floor(F.col("first_ym") / 12).cast("int").alias("cohort_year"),
        (F.col("first_ym") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("active").cast("bigint").alias("active"),
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def new_vs_returning_customers(star: Star) -> DataFrame:
    """Per (Year, Month): new and returning customers and their revenue."""
    months = _customer_months(star)
    is_new = F.col("ym") == F.col("first_ym")
    return months.groupBy("Year", "Month").agg(
        F.count(F.when(is_new, 1)).alias("new_customers"),
        F.count(F.when(~is_new, 1)).alias("returning_customers"),
        F.sum(F.when(is_new, F.col("amount"))).cast(AMOUNT).alias("new_amount"),
        F.sum(F.when(~is_new, F.col("amount"))).cast(AMOUNT).alias("returning_amount"),
    )


def cross_border_invoices(star: Star) -> DataFrame:
    """Invoice lines billed to another country than the customer's, per invoice and country pair.

    Countries compare after trimming surrounding white space and lower-casing,
    and are reported in that folded form.
    """
    billing = Dim(
        star.billing, "BillingLocationKey", (fold_spaces_and_case("Country").alias("billing_country"),), early=True
    )
    customer = Dim(star.customer, "CustomerKey", (fold_spaces_and_case("Country").alias("customer_country"),))
    per_key = aggregate_star(
        star.fact,
        [billing],
        by=["CustomerKey", "InvoiceId", "billing_country"],
        measures=[revenue("amount"), lines()],
    )
    joined = per_key.join(customer.projected(), "CustomerKey")
    crossing = joined.where(
        F.col("customer_country").isNotNull()
        & F.col("billing_country").isNotNull()
        & (F.col("customer_country") != F.col("billing_country"))
    )
    return crossing.groupBy("InvoiceId", "customer_country", "billing_country").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("amount").cast(AMOUNT).alias("amount")
    )


def customers_without_sales(star: Star) -> DataFrame:
    """Customers none of whose versions appear on a fact row, with their latest version."""
    sold = _keyed_fact(star).select("CustomerKey").distinct().withColumn("_sold", F.lit(True))
    versions = star.customer.join(sold, "CustomerKey", "left")
    latest = F.struct("ValidFrom", "CustomerKey")
    per_id = versions.groupBy("CustomerId").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("_sold").alias("_any_sold"),
        F.max_by("CustomerKey", latest).alias("latest_key"),
        F.max_by("Country", latest).alias("Country"),
    )
    return per_id.where(F.col("_any_sold").isNull()).select("CustomerId", "versions", "latest_key", "Country")


def dormant_customers(star: Star, as_of: str | dt.date = "2013-12-31", days: int = 365) -> DataFrame:
    """Customers whose last purchase on or before ``as_of`` is more than ``days`` days earlier."""
    as_of_col = date_literal(as_of)
    per_customer = _customer_days(star, as_of).groupBy("CustomerId").agg(
        F.max("Date").alias("last_date"), F.sum("amount").cast(AMOUNT).alias("amount")
    )
    out = per_customer.select(
        "CustomerId", "last_date", F.datediff(as_of_col, F.col("last_date")).cast("int").alias("days_since"), "amount"
    )
    return out.where(F.col("days_since") > days)


def customer_genre_affinity(star: Star) -> DataFrame:
    """Per (CustomerId, GenreName): revenue and its share of the customer's revenue."""
    pairs = aggregate_star(
        star.fact,
        [Dim(star.customer, "CustomerKey", ("CustomerId",)), Dim(star.track, "TrackKey", ("GenreName",))],
        by=["CustomerId", "GenreName"],
        measures=[revenue("amount")],
    )
    total = F.sum("amount").over(Window.partitionBy("CustomerId"))
    return pairs.select("CustomerId", "GenreName", "amount", ratio(F.col("amount"), total).alias("share"))


def customer_country_changes(customer: DataFrame) -> DataFrame:
    """Customers whose versions carry more than one Country (NULL counts as a value)."""
    order = F.struct("ValidFrom", "CustomerKey")
    per_id = customer.groupBy("CustomerId").agg(
        F.count(F.lit(1)).alias("versions"),
        (F.count_distinct("Country") + F.max(F.col("Country").isNull().cast("int"))).alias("countries"),
        F.min_by("Country", order).alias("first_country"),
        F.max_by("Country", order).alias("last_country"),
    )
    return per_id.where(F.col("countries") >= 2).select(
        "CustomerId", "versions", F.col("countries").cast("bigint").alias("countries"), "first_country", "last_country"
    )


def current_customer_snapshot(customer: DataFrame) -> DataFrame:
    """One row per CustomerId: the version with the greatest ValidFrom, then CustomerKey.

    IsCurrent and ValidTo are not consulted, since flags can be stale.
    """
    latest = F.max_by(F.struct(*customer.columns), F.struct("ValidFrom", "CustomerKey")).alias("row")
    return customer.groupBy("CustomerId").agg(latest).select("row.*")


def current_country_of_key(customer: DataFrame) -> DataFrame:
    """CustomerKey -> Country of its customer's current version."""
    current = current_customer_snapshot(customer).select("CustomerId", F.col("Country").alias("CurrentCountry"))
    return customer.select("CustomerKey", "CustomerId").join(current, "CustomerId").select("CustomerKey", "CurrentCountry")


def sales_by_current_customer_country(star: Star) -> DataFrame:
    """Units and revenue per country, each sale credited to its customer's current country."""
    out = aggregate_star(
        star.fact,
        [Dim(current_country_of_key(star.customer), "CustomerKey", (F.col("CurrentCountry").alias("Country"),))],
        by=["Country"],
        measures=[units("units"), revenue("amount")],
    )
    return out


YEARS = (2009, 2010, 2011, 2012, 2013)


def customer_yearly_pivot(star: Star, years: tuple[int, ...] = YEARS) -> DataFrame:
    """One row per CustomerId with revenue per calendar year side by side, and the total."""
    per_year = aggregate_star(
        star.fact,
        [Dim(star.date, "DateKey", ("Year",), early=True), Dim(star.customer, "CustomerKey", ("CustomerId",))],
        by=["CustomerId", "Year"],
        measures=[revenue("amount")],
    )
    cols = [F.sum(F.when(F.col("Year") == y, F.col("amount"))).cast(AMOUNT).alias(f"y{y}") for y in years]
    return per_year.groupBy("CustomerId").agg(*cols, F.sum("amount").cast(AMOUNT).alias("total"))


def customer_version_date_mismatch(star: Star) -> DataFrame:
    """Per CustomerKey: fact rows dated outside its version's validity, with dates and revenue."""
    per_day = aggregate_star(
        star.fact,
        [Dim(star.date, "DateKey", ("Date",), early=True)],
        by=["CustomerKey", "Date"],
        measures=[lines(), revenue("amount")],
    )
    versions = star.customer.select("CustomerKey", "CustomerId", "ValidFrom", "ValidTo")
    joined = per_day.join(versions, "CustomerKey")
    outside = (F.col("Date") < F.col("ValidFrom")) | (F.col("ValidTo").isNotNull() & (F.col("Date") > F.col("ValidTo")))
    return joined.where(outside).groupBy("CustomerKey", "CustomerId").agg(
        F.sum("lines").cast("bigint").alias("mismatched_lines"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.sum("amount").cast(AMOUNT).alias("amount"),
    )


def top_customers_per_country(star: Star, k: int = 10) -> DataFrame:
    """The k highest-revenue customers within each customer country, ties kept."""
    pairs = aggregate_star(
        star.fact,
        [Dim(star.customer, "CustomerKey", ("Country", "CustomerId"))],
        by=["Country", "CustomerId"],
        measures=[revenue("amount")],
    )
    return top_k_with_ties(pairs, ["Country"], "amount", k)


def customer_revenue_deciles(star: Star) -> DataFrame:
    """Customers in ten revenue deciles (1 = highest), with size, bounds and revenue."""
    per_customer = aggregate_star(
        star.fact, [Dim(star.customer, "CustomerKey", ("CustomerId",))], by=["CustomerId"], measures=[revenue("amount")]
    ).where(F.col("amount").isNotNull())
    placed = running_totals(per_customer, "amount", descending=True, tiebreak=["CustomerId"], sums={"_r": F.lit(1)})
    placed = placed.withColumn("_n", per_customer.agg(F.count(F.lit(1))).scalar())
    decile = (F.lit(1) + F.floor(F.lit(10) * (F.col("_r") - 1) / F.col("_n"))).cast("int")
    return placed.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.sum("amount").cast("decimal(38,4)").alias("amount"),
    )


def customer_billing_country_matrix(star: Star) -> DataFrame:
    """Invoices, units and revenue per (customer country, billing country)."""
    return aggregate_star(
        star.fact,
        [
            Dim(star.billing, "BillingLocationKey", (F.col("Country").alias("billing_country"),), early=True),
            Dim(star.customer, "CustomerKey", (F.col("Country").alias("customer_country"),)),
        ],
        by=["customer_country", "billing_country"],
        measures=[units("units"), revenue("amount")],
        distinct="InvoiceId",
        distinct_name="invoices",
    )


_CUST = "FROM fact_sales f JOIN dim_customer c ON c.CustomerKey = f.CustomerKey"
_CUST_DATE = _CUST + " JOIN dim_date d ON d.DateKey = f.DateKey"

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
SELECT c.CustomerId, CAST(COUNT(DISTINCT f.InvoiceId) AS BIGINT) AS invoices, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount, CAST(COUNT(DISTINCT f.CustomerKey) AS BIGINT) AS keys_used,
       MIN(d.Date) AS first_date, MAX(d.Date) AS last_date, CAST(COUNT(DISTINCT d.Date) AS BIGINT) AS active_days
{_CUST} LEFT JOIN dim_date d ON d.DateKey = f.DateKey
GROUP BY c.CustomerId
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH k AS (
  SELECT c.CustomerId, CAST(DATE '2013-12-31' - MAX(d.Date) AS INTEGER) AS recency_days,
         CAST(COUNT(DISTINCT f.InvoiceId) AS BIGINT) AS frequency,
         CAST(COALESCE(SUM(f.LineTotal), 0) AS DECIMAL(28,4)) AS monetary
  {_CUST_DATE} WHERE d.Date <= DATE '2013-12-31' GROUP BY c.CustomerId),
n AS (SELECT COUNT(*) AS n FROM k)
SELECT CustomerId, recency_days, frequency, monetary,
  CAST(1 + FLOOR(5 * (ROW_NUMBER() OVER (ORDER BY recency_days DESC, CustomerId) - 1) / n.n) AS INTEGER) AS r_score,
  CAST(1 + FLOOR(5 * (ROW_NUMBER() OVER (ORDER BY frequency, CustomerId) - 1) / n.n) AS INTEGER) AS f_score,
  CAST(1 + FLOOR(5 * (ROW_NUMBER() OVER (ORDER BY monetary, CustomerId) - 1) / n.n) AS INTEGER) AS m_score
FROM k, n
"""

_CUSTOMER_MONTHS = f"""
WITH m AS (
  SELECT c.CustomerId, d.Year, d.Month, d.Year * 12 + d.Month - 1 AS ym, SUM(f.LineTotal) AS amount
  {_CUST_DATE} GROUP BY c.CustomerId, d.Year, d.Month),
m2 AS (SELECT *, MIN(ym) OVER (PARTITION BY CustomerId) AS first_ym FROM m)
"""

CUSTOMER_COHORT_RETENTION_SQL = _CUSTOMER_MONTHS + """
, sizes AS (SELECT first_ym, COUNT(*) AS cohort_size FROM m2 WHERE ym = first_ym GROUP BY first_ym)
SELECT CAST(a.first_ym // 12 AS INTEGER) AS cohort_year, CAST(a.first_ym % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(a.ym - a.first_ym AS INTEGER) AS months_since, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(COUNT(*) AS BIGINT) AS active, CAST(COUNT(*) AS DOUBLE) / s.cohort_size AS retention
FROM m2 a JOIN sizes s ON s.first_ym = a.first_ym
GROUP BY a.first_ym, a.ym - a.first_ym, s.cohort_size
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = _CUSTOMER_MONTHS + """
SELECT Year, Month,
       CAST(COUNT(*) FILTER (WHERE ym = first_ym) AS BIGINT) AS new_customers,
       CAST(COUNT(*) FILTER (WHERE ym > first_ym) AS BIGINT) AS returning_customers,
       CAST(SUM(amount) FILTER (WHERE ym = first_ym) AS DECIMAL(28,4)) AS new_amount,
       CAST(SUM(amount) FILTER (WHERE ym > first_ym) AS DECIMAL(28,4)) AS returning_amount
FROM m2 GROUP BY Year, Month
"""

CROSS_BORDER_INVOICES_SQL = f"""
WITH r AS (
  SELECT f.InvoiceId, lower(regexp_replace(c.Country, '^\\s+|\\s+$', '', 'g')) AS customer_country,
         lower(regexp_replace(b.Country, '^\\s+|\\s+$', '', 'g')) AS billing_country, f.LineTotal
  {_CUST} JOIN dim_billing_location b ON b.BillingLocationKey = f.BillingLocationKey)
SELECT InvoiceId, customer_country, billing_country, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(LineTotal) AS DECIMAL(28,4)) AS amount
FROM r WHERE customer_country IS NOT NULL AND billing_country IS NOT NULL AND customer_country <> billing_country
GROUP BY InvoiceId, customer_country, billing_country
"""

CUSTOMERS_WITHOUT_SALES_SQL = """
SELECT CustomerId, CAST(COUNT(*) AS BIGINT) AS versions,
       arg_max_null(CustomerKey, (ValidFrom, CustomerKey)) AS latest_key,
       arg_max_null(Country, (ValidFrom, CustomerKey)) AS Country
FROM dim_customer c
WHERE CustomerId NOT IN (SELECT c2.CustomerId FROM dim_customer c2 JOIN fact_sales f ON f.CustomerKey = c2.CustomerKey)
GROUP BY CustomerId
"""

DORMANT_CUSTOMERS_SQL = f"""
SELECT * FROM (
  SELECT c.CustomerId, MAX(d.Date) AS last_date, CAST(DATE '2013-12-31' - MAX(d.Date) AS INTEGER) AS days_since,
         CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount
  {_CUST_DATE} WHERE d.Date <= DATE '2013-12-31' GROUP BY c.CustomerId)
WHERE days_since > 365
"""

CUSTOMER_GENRE_AFFINITY_SQL = f"""
WITH p AS (SELECT c.CustomerId, t.GenreName, CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount
           {_CUST} JOIN dim_track t ON t.TrackKey = f.TrackKey GROUP BY c.CustomerId, t.GenreName)
SELECT CustomerId, GenreName, amount,
       CASE WHEN SUM(amount) OVER (PARTITION BY CustomerId) <> 0
            THEN CAST(amount AS DOUBLE) / CAST(SUM(amount) OVER (PARTITION BY CustomerId) AS DOUBLE) END AS share
FROM p
"""

CUSTOMER_COUNTRY_CHANGES_SQL = """
SELECT * FROM (
  SELECT CustomerId, CAST(COUNT(*) AS BIGINT) AS versions,
         CAST(COUNT(DISTINCT Country) + MAX(CASE WHEN Country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS countries,
         arg_min_null(Country, (ValidFrom, CustomerKey)) AS first_country,
         arg_max_null(Country, (ValidFrom, CustomerKey)) AS last_country
  FROM dim_customer GROUP BY CustomerId)
WHERE countries >= 2
"""

CURRENT_CUSTOMER_SNAPSHOT_SQL = """
SELECT CustomerKey, CustomerId, FirstName, LastName, Company, Email, City, State, Country, PostalCode,
       ValidFrom, ValidTo, IsCurrent
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerId ORDER BY ValidFrom DESC, CustomerKey DESC) AS rn
      FROM dim_customer)
WHERE rn = 1
"""

SALES_BY_CURRENT_CUSTOMER_COUNTRY_SQL = f"""
WITH cur AS ({CURRENT_CUSTOMER_SNAPSHOT_SQL})
SELECT cur.Country, CAST(SUM(f.Quantity) AS BIGINT) AS units, CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount
{_CUST} JOIN cur ON cur.CustomerId = c.CustomerId
GROUP BY cur.Country
"""

CUSTOMER_YEARLY_PIVOT_SQL = f"""
SELECT c.CustomerId,
  CAST(SUM(f.LineTotal) FILTER (WHERE d.Year = 2009) AS DECIMAL(28,4)) AS y2009,
  CAST(SUM(f.LineTotal) FILTER (WHERE d.Year = 2010) AS DECIMAL(28,4)) AS y2010,
  CAST(SUM(f.LineTotal) FILTER (WHERE d.Year = 2011) AS DECIMAL(28,4)) AS y2011,
  CAST(SUM(f.LineTotal) FILTER (WHERE d.Year = 2012) AS DECIMAL(28,4)) AS y2012,
  CAST(SUM(f.LineTotal) FILTER (WHERE d.Year = 2013) AS DECIMAL(28,4)) AS y2013,
  CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS total
{_CUST_DATE} GROUP BY c.CustomerId
"""

CUSTOMER_VERSION_DATE_MISMATCH_SQL = f"""
SELECT f.CustomerKey, c.CustomerId, CAST(COUNT(*) AS BIGINT) AS mismatched_lines,
       MIN(d.Date) AS first_date, MAX(d.Date) AS last_date, CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount
{_CUST_DATE}
WHERE d.Date < c.ValidFrom OR (c.ValidTo IS NOT NULL AND d.Date > c.ValidTo)
GROUP BY f.CustomerKey, c.CustomerId
"""

TOP_CUSTOMERS_PER_COUNTRY_SQL = f"""
WITH p AS (SELECT c.Country, c.CustomerId, CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount
           {_CUST} GROUP BY c.Country, c.CustomerId),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY Country ORDER BY amount DESC) AS INTEGER) AS rank
      FROM p WHERE amount IS NOT NULL)
SELECT Country, CustomerId, amount, rank FROM r WHERE rank <= 10
"""

CUSTOMER_REVENUE_DECILES_SQL = f"""
WITH a AS (SELECT c.CustomerId, SUM(f.LineTotal) AS amount {_CUST} GROUP BY c.CustomerId
           HAVING SUM(f.LineTotal) IS NOT NULL),
n AS (SELECT COUNT(*) AS n FROM a),
r AS (SELECT a.*, CAST(1 + FLOOR(10 * (ROW_NUMBER() OVER (ORDER BY amount DESC, CustomerId) - 1) / n.n) AS INTEGER) AS decile
      FROM a, n)
SELECT decile, CAST(COUNT(*) AS BIGINT) AS customers, CAST(MIN(amount) AS DECIMAL(28,4)) AS min_amount,
       CAST(MAX(amount) AS DECIMAL(28,4)) AS max_amount, CAST(SUM(amount) AS DECIMAL(38,4)) AS amount
FROM r GROUP BY decile
"""

CUSTOMER_BILLING_COUNTRY_MATRIX_SQL = f"""
SELECT c.Country AS customer_country, b.Country AS billing_country,
       CAST(COUNT(DISTINCT f.InvoiceId) AS BIGINT) AS invoices, CAST(SUM(f.Quantity) AS BIGINT) AS units,
       CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount
{_CUST} JOIN dim_billing_location b ON b.BillingLocationKey = f.BillingLocationKey
GROUP BY c.Country, b.Country
"""


def sales_by_valid_customer_country(star: Star) -> DataFrame:
    """Units and revenue per country of the customer version valid on each sale's date.

    A fact row may point to a version of its customer that was not valid
    when the sale happened.  Here each sale (inner-joined to the calendar and
    to the version it points to) is credited to the version of the same
    CustomerId whose ValidFrom..ValidTo (ValidTo inclusive, NULL open) holds
    the sale date; of several such versions the one with the greatest
    ValidFrom, then CustomerKey, wins.  A sale no version covers keeps the
    country of the version it points to.  The fact is first totalled per
    (CustomerKey, Date); the versions are then matched with an equi-join on
    CustomerId, which only pairs a sale with its own customer's few versions.
    """
    per_day = aggregate_star(
        star.fact,
        [Dim(star.date, "DateKey", ("Date",), early=True)],
        by=["CustomerKey", "Date"],
        measures=[units("units"), revenue("amount")],
    )
    pointed = per_day.join(
        star.customer.select("CustomerKey", "CustomerId", F.col("Country").alias("pointed_country")), "CustomerKey"
    )
    versions = star.customer.select(
        F.col("CustomerId").alias("v_id"),
        F.col("CustomerKey").alias("v_key"),
        "ValidFrom",
        "ValidTo",
        F.col("Country").alias("v_country"),
    )
    valid = (
        (pointed["CustomerId"] == versions["v_id"])
        & (pointed["Date"] >= versions["ValidFrom"])
        & (versions["ValidTo"].isNull() | (pointed["Date"] <= versions["ValidTo"]))
    )
    matched = pointed.join(versions, valid, "left")
    best = F.max_by(
        F.struct(F.col("v_key").isNotNull().alias("found"), F.col("v_country").alias("country")),
        F.struct("ValidFrom", "v_key"),
    )
    per_sale = matched.groupBy("CustomerKey", "Date").agg(
        best.alias("_v"),
        F.first("pointed_country").alias("pointed_country"),
        F.first("units").alias("units"),
        F.first("amount").alias("amount"),
    )
    credited = per_sale.select(
        F.when(F.col("_v.found"), F.col("_v.country")).otherwise(F.col("pointed_country")).alias("Country"),
        "units",
        "amount",
    )
    return credited.groupBy("Country").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("amount").cast(AMOUNT).alias("amount")
    )


SALES_BY_VALID_CUSTOMER_COUNTRY_SQL = """
WITH s AS (
  SELECT f.CustomerKey, d.Date, c.CustomerId, c.Country AS pointed_country, f.Quantity, f.LineTotal
  FROM fact_sales f JOIN dim_date d ON d.DateKey = f.DateKey JOIN dim_customer c ON c.CustomerKey = f.CustomerKey),
per AS (
  SELECT CustomerKey, Date, ANY_VALUE(CustomerId) AS CustomerId, ANY_VALUE(pointed_country) AS pointed_country,
         SUM(Quantity) AS units, SUM(LineTotal) AS amount
  FROM s GROUP BY CustomerKey, Date),
pick AS (
  SELECT p.*, v.Country AS v_country, v.CustomerKey AS v_key,
         ROW_NUMBER() OVER (PARTITION BY p.CustomerKey, p.Date ORDER BY v.ValidFrom DESC NULLS LAST, v.CustomerKey DESC NULLS LAST) AS rn
  FROM per p LEFT JOIN dim_customer v
    ON v.CustomerId = p.CustomerId AND p.Date >= v.ValidFrom AND (v.ValidTo IS NULL OR p.Date <= v.ValidTo))
SELECT CASE WHEN v_key IS NOT NULL THEN v_country ELSE pointed_country END AS Country,
       CAST(SUM(units) AS BIGINT) AS units, CAST(SUM(amount) AS DECIMAL(28,4)) AS amount
FROM pick WHERE rn = 1
GROUP BY 1
"""

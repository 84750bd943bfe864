"""Entry points: one function per report, taking a session and the star's folder.

``root`` is a folder holding ``fact_sales.parquet``, ``dim_customer.parquet``,
``dim_track.parquet``, ``dim_date.parquet`` and ``dim_billing_location.parquet``
(files or folders of files).  Each function reads only the tables it needs,
checks them against the declared schemas and returns a lazy DataFrame.
Jobs that write tables take an ``out_root``; by default they write under the
session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cadenza.functions.money import AMOUNT
from cadenza.plans import (
    anomalies,
    approximate,
    basket,
    catalog,
    club,
    customers,
    invoices,
    merges,
    models,
    people,
    publish,
    quality,
    reports,
    royalties,
    timeseries,
    warehouse,
)
from cadenza.schema import FACT_SALES
from cadenza.session import output_root
from cadenza.sources import Star
from cadenza.sources.star import read_table, table_path
from cadenza.streaming import fact_stream

#: Example period of the reports' date filters: 2009-01-01 to 2010-12-31.
PERIOD_START = "2009-01-01"
PERIOD_END = "2010-12-31"
PERIOD_FROM_KEY = 20090101
PERIOD_TO_KEY = 20101231
#: Example year of the year filters.
EXAMPLE_YEAR = 2010


def _register(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


# All-time reports, each registered as a view under its own name.

def sales_by_customer(spark: SparkSession, root: str, precision: int = reports.CENTS_PRECISION) -> DataFrame:
    """Distinct invoices, units and revenue per (CustomerId, FirstName, LastName, Country)."""
    return _register(reports.sales_by_customer(Star(spark, root), precision=precision), "sales_by_customer")


def sales_by_genre(spark: SparkSession, root: str, precision: int = reports.CENTS_PRECISION) -> DataFrame:
    """Units and revenue per GenreName of the sold track."""
    return _register(reports.sales_by_genre(Star(spark, root), precision=precision), "sales_by_genre")


def sales_by_artist(spark: SparkSession, root: str, precision: int = reports.CENTS_PRECISION) -> DataFrame:
    """Units and revenue per ArtistName; same-named artists merge."""
    return _register(reports.sales_by_artist(Star(spark, root), precision=precision), "sales_by_artist")


def sales_by_customer_country(spark: SparkSession, root: str, precision: int = reports.CENTS_PRECISION) -> DataFrame:
    """Units and revenue per Country of the customer version on the fact row."""
    return _register(reports.sales_by_customer_country(Star(spark, root), precision=precision), "sales_by_customer_country")


def sales_by_billing_country(spark: SparkSession, root: str, precision: int = reports.CENTS_PRECISION) -> DataFrame:
    """Units and revenue per Country of the invoice's billing address."""
    return _register(reports.sales_by_billing_country(Star(spark, root), precision=precision), "sales_by_billing_country")


# Ranked reads through the registered views.

def customers_ranked(spark: SparkSession, root: str) -> DataFrame:
    """The customer report read through its registered view, highest revenue first."""
    sales_by_customer(spark, root)
    return reports.ranked_view(spark, "sales_by_customer")


def genres_ranked(spark: SparkSession, root: str) -> DataFrame:
    """The genre report read through its registered view, highest revenue first."""
    sales_by_genre(spark, root)
    return reports.ranked_view(spark, "sales_by_genre")


def artists_ranked(spark: SparkSession, root: str) -> DataFrame:
    """The artist report read through its registered view, highest revenue first."""
    sales_by_artist(spark, root)
    return reports.ranked_view(spark, "sales_by_artist")


def customer_countries_ranked(spark: SparkSession, root: str) -> DataFrame:
    """The customer-country report read through its registered view, highest revenue first."""
    sales_by_customer_country(spark, root)
    return reports.ranked_view(spark, "sales_by_customer_country")


def billing_countries_ranked(spark: SparkSession, root: str) -> DataFrame:
    """The billing-country report read through its registered view, highest revenue first."""
    sales_by_billing_country(spark, root)
    return reports.ranked_view(spark, "sales_by_billing_country")


# Reports over a year or a period.

def customers_active_in_period(
    spark: SparkSession, root: str, start: str | dt.date = PERIOD_START, end: str | dt.date = PERIOD_END
) -> DataFrame:
    """All-time customer rows of customers who bought in the period, by period revenue."""
    return reports.customers_active_in_period(Star(spark, root), start, end)


def customer_sales_for_period_buyers(
    spark: SparkSession, root: str, start: str | dt.date = PERIOD_START, end: str | dt.date = PERIOD_END
) -> DataFrame:
    """All-time figures per CustomerId, versions together, of customers who bought in the period."""
    return reports.customer_sales_for_period_buyers(Star(spark, root), start, end)


def genre_sales_in_year(spark: SparkSession, root: str, year: int = EXAMPLE_YEAR) -> DataFrame:
    """Unrounded revenue per genre in one calendar year, highest first."""
    return reports.genre_sales_in_year(Star(spark, root), year)


def artist_sales_in_year(spark: SparkSession, root: str, year: int = EXAMPLE_YEAR) -> DataFrame:
    """Unrounded revenue per artist in one calendar year, highest first."""
    return reports.artist_sales_in_year(Star(spark, root), year)


def billing_country_sales_in_period(
    spark: SparkSession, root: str, start: str | dt.date = PERIOD_START, end: str | dt.date = PERIOD_END
) -> DataFrame:
    """Unrounded revenue per billing country between two dates, both inclusive."""
    return reports.billing_country_sales_in_period(Star(spark, root), start, end)


def period_sales_by_customer(
    spark: SparkSession, root: str, from_key: int | None = PERIOD_FROM_KEY, to_key: int | None = PERIOD_TO_KEY
) -> DataFrame:
    """The customer report over fact rows with from_key <= DateKey <= to_key (each bound optional)."""
    return reports.sales_by_customer(Star(spark, root), from_key, to_key)


def period_sales_by_genre(
    spark: SparkSession, root: str, from_key: int | None = PERIOD_FROM_KEY, to_key: int | None = PERIOD_TO_KEY
) -> DataFrame:
    """The genre report over fact rows with from_key <= DateKey <= to_key (each bound optional)."""
    return reports.sales_by_genre(Star(spark, root), from_key, to_key)


def period_sales_by_artist(
    spark: SparkSession, root: str, from_key: int | None = PERIOD_FROM_KEY, to_key: int | None = PERIOD_TO_KEY
) -> DataFrame:
    """The artist report over fact rows with from_key <= DateKey <= to_key (each bound optional)."""
    return reports.sales_by_artist(Star(spark, root), from_key, to_key)


def period_sales_by_customer_country(
    spark: SparkSession, root: str, from_key: int | None = PERIOD_FROM_KEY, to_key: int | None = PERIOD_TO_KEY
) -> DataFrame:
    """The customer-country report over fact rows with from_key <= DateKey <= to_key (each bound optional)."""
    return reports.sales_by_customer_country(Star(spark, root), from_key, to_key)


def period_sales_by_billing_country(
    spark: SparkSession, root: str, from_key: int | None = PERIOD_FROM_KEY, to_key: int | None = PERIOD_TO_KEY
) -> DataFrame:
    """The billing-country report over fact rows with from_key <= DateKey <= to_key (each bound optional)."""
    return reports.sales_by_billing_country(Star(spark, root), from_key, to_key)


def customer_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One row per CustomerId: its number of versions and, when it has one, its CustomerKey."""
    return reports.customer_key_lookup(Star(spark, root).customer)


def publish_report_views(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write and register the five reports; one summary row per report."""
    out = _state_dir(spark, "report_views", root, out_root)
    return publish.publish_report_views(spark, Star(spark, root), out)


# Revenue over time.

def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Invoices, lines, units and revenue per (Year, Month) with sales."""
    return timeseries.monthly_revenue(Star(spark, root))


def monthly_revenue_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per (Year, Month, GenreName)."""
    return timeseries.monthly_revenue_by_genre(Star(spark, root))


def yearly_revenue_by_customer_country(spark: SparkSession, root: str) -> DataFrame:
    """Invoices, units and revenue per (Year, customer Country)."""
    return timeseries.yearly_revenue_by_customer_country(Star(spark, root))


def quarterly_revenue_by_billing_country(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per (Year, Quarter, billing Country)."""
    return timeseries.quarterly_revenue_by_billing_country(Star(spark, root))


def daily_running_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per sale day with running all-time and year-to-date totals."""
    return timeseries.daily_running_revenue(Star(spark, root))


def genre_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per (GenreName, Year) beside the same genre's revenue in Year - 1."""
    return timeseries.genre_year_over_year(Star(spark, root))


def weekday_sales_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Invoices, units and revenue per day of the week (1 = Monday)."""
    return timeseries.weekday_sales_pattern(Star(spark, root))


def refunds_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Refund lines (LineTotal below zero), units and value per (Year, Month)."""
    return timeseries.refunds_by_month(Star(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per load day: rows loaded, rows with a calendar date, late rows and the longest delay."""
    return timeseries.late_arrival_report(Star(spark, root))


# Catalogue.

def sales_by_album(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tracks sold, units and revenue per (ArtistName, AlbumTitle)."""
    return catalog.sales_by_album(Star(spark, root))


def media_type_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units and revenue per MediaType."""
    return catalog.media_type_sales(Star(spark, root))


def price_point_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units, revenue and discounted lines per UnitPrice charged on the line."""
    return catalog.price_point_sales(Star(spark, root))


def tracks_never_sold(spark: SparkSession, root: str) -> DataFrame:
    """Track versions whose TrackKey appears on no fact row."""
    return catalog.tracks_never_sold(Star(spark, root))


def genre_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per GenreName and its share of revenue over all joined rows."""
    return catalog.genre_revenue_share(Star(spark, root))


def artist_revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    """How concentrated revenue is among artists with positive revenue."""
    return catalog.artist_revenue_concentration(Star(spark, root))


def top_artists_per_genre(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k highest-revenue artists within each genre, ties kept."""
    return catalog.top_artists_per_genre(Star(spark, root), k)


def top_tracks_per_year(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k best-selling tracks (by TrackId, versions together) by units in each year."""
    return catalog.top_tracks_per_year(Star(spark, root), k)


# Customers.

AS_OF = "2013-12-31"


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per CustomerId: invoices, lines, revenue, keys used, first and last dates, active days."""
    return customers.customer_lifetime_summary(Star(spark, root))


def customer_rfm_scores(spark: SparkSession, root: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Recency, frequency and monetary values per customer, each scored 1 (worst) to 5 (best)."""
    return customers.customer_rfm_scores(Star(spark, root), as_of)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per first-purchase month cohort and months since: cohort size, active customers, retention."""
    return customers.customer_cohort_retention(Star(spark, root))


def new_vs_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per (Year, Month): new and returning customers and their revenue."""
    return customers.new_vs_returning_customers(Star(spark, root))


def cross_border_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines billed to another country than the customer's, per invoice and country pair."""
    return customers.cross_border_invoices(Star(spark, root))


def customers_without_sales(spark: SparkSession, root: str) -> DataFrame:
    """Customers none of whose versions appear on a fact row, with their latest version."""
    return customers.customers_without_sales(Star(spark, root))


def dormant_customers(spark: SparkSession, root: str, as_of: str | dt.date = AS_OF, days: int = 365) -> DataFrame:
    """Customers whose last purchase on or before ``as_of`` is more than ``days`` days earlier."""
    return customers.dormant_customers(Star(spark, root), as_of, days)


def customer_genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Per (CustomerId, GenreName): revenue and its share of the customer's revenue."""
    return customers.customer_genre_affinity(Star(spark, root))


def customer_country_changes(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose versions carry more than one Country (NULL counts as a value)."""
    return customers.customer_country_changes(Star(spark, root).customer)


def current_customer_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One row per CustomerId: the version with the greatest ValidFrom, then CustomerKey."""
    return customers.current_customer_snapshot(Star(spark, root).customer)


def sales_by_current_customer_country(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per country, each sale credited to its customer's current country."""
    return customers.sales_by_current_customer_country(Star(spark, root))


def customer_yearly_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per CustomerId with revenue per calendar year side by side, and the total."""
    return customers.customer_yearly_pivot(Star(spark, root))


def customer_version_date_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per CustomerKey: fact rows dated outside its version's validity, with dates and revenue."""
    return customers.customer_version_date_mismatch(Star(spark, root))


def top_customers_per_country(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k highest-revenue customers within each customer country, ties kept."""
    return customers.top_customers_per_country(Star(spark, root), k)


def customer_revenue_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Customers in ten revenue deciles (1 = highest), with size, bounds and revenue."""
    return customers.customer_revenue_deciles(Star(spark, root))


def customer_billing_country_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Invoices, units and revenue per (customer country, billing country)."""
    return customers.customer_billing_country_matrix(Star(spark, root))


# Data quality and the clean fact.

def star_input_check(spark: SparkSession, root: str) -> DataFrame:
    """Eighteen counts of key, orphan, NULL-measure and duplicate-row problems."""
    return quality.star_input_check(Star(spark, root))


def unmatched_fact_rows(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the quarantine table of fact rows the reports' inner joins drop; return it."""
    path = f"{_state_dir(spark, 'quarantine', root, out_root)}/unmatched_fact_rows"
    quality.unmatched_fact_rows(Star(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct fact rows occurring at least twice, with their number of copies."""
    return quality.duplicate_fact_rows(Star(spark, root).fact)


def redelivered_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines present in two or more differing rows, with load times and measure changes."""
    return quality.redelivered_invoice_lines(Star(spark, root).fact)


def deduplicated_fact(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the clean one-row-per-line fact, keyed by InvoiceLineId; return the written table."""
    path = f"{_state_dir(spark, 'clean', root, out_root)}/fact_sales"
    quality.write_keyed_table(quality.latest_deliveries(Star(spark, root).fact), path, "InvoiceLineId")
    return spark.read.schema(FACT_SALES).parquet(path)


def report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept and dropped, units, revenue and rounded totals of each report against the fact."""
    return quality.report_reconciliation(Star(spark, root))


def invoice_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose lines disagree on customer, date or billing location."""
    return quality.invoice_consistency_check(Star(spark, root).fact)


def attribute_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Stored values of grouping attributes sharing a folded form with another stored value."""
    return quality.attribute_spelling_variants(Star(spark, root))


def fact_export_by_year(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the fact partitioned by sale Year (NULL in its own partition); rows and revenue per Year."""
    path = f"{_state_dir(spark, 'export', root, out_root)}/fact_sales_by_year"
    quality.write_by_year(quality.with_sale_year(Star(spark, root)), path)
    written = spark.read.schema(StructType([*FACT_SALES.fields, StructField("Year", IntegerType())])).parquet(path)
    return written.groupBy("Year").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("LineTotal").cast(AMOUNT).alias("amount")
    )


# Invoices and the cube.

def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row per InvoiceId with its least non-NULL keys, lines, units and revenue."""
    return invoices.invoice_totals(Star(spark, root).fact)


def invoice_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many invoices have each number of distinct invoice lines."""
    return invoices.invoice_size_distribution(Star(spark, root).fact)


def average_invoice_value_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Invoices, invoices with a value, and mean invoice value per billing Country."""
    return invoices.average_invoice_value_by_country(Star(spark, root))


def sales_cube_genre_country_year(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue for every subset of {GenreName, billing Country, Year}."""
    return invoices.sales_cube_genre_country_year(Star(spark, root))


# Approximate answers.

def approx_distinct_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying CustomerIds per customer Country."""
    return approximate.approx_distinct_customers_by_country(Star(spark, root))


def approx_distinct_invoices_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Exact units and revenue per genre, with an HLL estimate of its distinct invoices."""
    return approximate.approx_distinct_invoices_by_genre(Star(spark, root))


def approx_invoice_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile invoice value per billing Country."""
    return approximate.approx_invoice_value_quantiles(Star(spark, root))


def approx_top_tracks(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k track keys with most fact rows, with their line counts."""
    return approximate.approx_top_tracks(Star(spark, root).fact, k)


# Market baskets.

def artist_co_purchase_pairs(spark: SparkSession, root: str, min_invoices: int = 3) -> DataFrame:
    """Artist pairs bought together on at least min_invoices invoices."""
    return basket.artist_co_purchase_pairs(Star(spark, root), min_invoices)


def artist_communities(spark: SparkSession, root: str, min_invoices: int = 3) -> DataFrame:
    """Artists linked by repeated co-purchase, grouped into connected components."""
    return basket.artist_communities(Star(spark, root), min_invoices)


def frequent_genre_sets(spark: SparkSession, root: str, min_support: float = 0.01) -> DataFrame:
    """Genre sets contained in at least ``min_support`` of the invoices with a genre."""
    return basket.frequent_genre_sets(Star(spark, root), min_support)


# Repeated merges and streams.  State lives under one folder per job and
# source, so a repeated call resumes where the last one stopped.

def _state_dir(spark: SparkSession, job: str, root: str, out_root: str | None) -> str:
    """``out_root``, or a default folder of the job's own for each source ``root``."""
    if out_root:
        return out_root.rstrip("/")
    return f"{output_root(spark, job)}/{hashlib.sha1(root.encode()).hexdigest()[:16]}"


def incremental_fact_merge(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """One merge run of newly loaded fact rows into the clean fact; returns the clean fact."""
    target = _state_dir(spark, "incremental_fact_merge", root, out_root)
    return merges.merge_new_deliveries(spark, Star(spark, root).fact, target)


def _fact_stream(spark: SparkSession, root: str):
    return fact_stream.read_fact_stream(spark, table_path(root, "fact_sales"))


def streaming_fact_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Stream the fact into the clean one-row-per-line table; return the table."""
    state = _state_dir(spark, "streaming_fact_ingest", root, out_root)
    Star(spark, root).fact  # checks the declared schema before streaming
    query = fact_stream.ingest_clean_fact(_fact_stream(spark, root), f"{state}/table", f"{state}/checkpoint")
    query.awaitTermination()
    return fact_stream.clean_fact_log(spark, f"{state}/table").table()


def streaming_genre_totals(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Stream the fact; running lines, units and revenue per genre (stream-static join to tracks)."""
    state = _state_dir(spark, "streaming_genre_totals", root, out_root)
    query = fact_stream.genre_totals(_fact_stream(spark, root), Star(spark, root).track)
    log = fact_stream.run_aggregate(query, f"{state}/table", f"{state}/checkpoint", fact_stream.GENRE_TOTALS, ["GenreName"])
    return fact_stream.resolved(log)


def streaming_hourly_load_revenue(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Stream the fact; lines and revenue per whole hour of LoadedAt."""
    state = _state_dir(spark, "streaming_hourly_load_revenue", root, out_root)
    query = fact_stream.hourly_load_revenue(_fact_stream(spark, root))
    log = fact_stream.run_aggregate(query, f"{state}/table", f"{state}/checkpoint", fact_stream.HOURLY, ["window_start"])
    return fact_stream.resolved(log)


def streaming_customer_running_totals(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Stream the fact; per CustomerKey, distinct invoices, lines, revenue and latest load time."""
    state = _state_dir(spark, "streaming_customer_running_totals", root, out_root)
    query = fact_stream.customer_invoice_totals(_fact_stream(spark, root))
    log = fact_stream.run_aggregate(
        query, f"{state}/table", f"{state}/checkpoint", fact_stream.CUSTOMER_INVOICES, ["CustomerKey", "InvoiceId"]
    )
    return fact_stream.roll_up_customers(fact_stream.resolved(log))


def streaming_daily_sales_late_cutoff(
    spark: SparkSession, root: str, allowed_lateness: str = "7 days", out_root: str | None = None
) -> DataFrame:
    """Stream the fact; revenue per sale day, each day closed after a lateness allowance."""
    state = _state_dir(spark, "streaming_daily_sales_late_cutoff", root, out_root)
    query = fact_stream.daily_sales_with_cutoff(_fact_stream(spark, root), Star(spark, root).date, allowed_lateness)
    log = fact_stream.run_aggregate(
        query, f"{state}/table", f"{state}/checkpoint", fact_stream.DAILY, ["window_start"], mode="append"
    )
    return fact_stream.resolved(log).select(F.to_date("window_start").alias("Date"), "lines", "amount")


# Models.

def customer_segments(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Cluster customers on recency, frequency, revenue and genre mix (k-means on scaled features)."""
    return models.customer_segments(Star(spark, root), k)


def track_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top k unbought tracks per customer by genre taste times popularity within the genre."""
    return models.track_recommendations(Star(spark, root), k)


def churn_risk(spark: SparkSession, root: str, horizon_days: int = 180) -> DataFrame:
    """Probability that each customer buys nothing in the next ``horizon_days``."""
    return models.churn_risk(Star(spark, root), horizon_days)


def monthly_revenue_forecast(spark: SparkSession, root: str, horizon: int = 6) -> DataFrame:
    """Revenue per genre for the ``horizon`` months after the last month with sales."""
    return models.monthly_revenue_forecast(Star(spark, root), horizon)


def sales_by_valid_customer_country(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per country of the customer version valid on each sale's date."""
    return customers.sales_by_valid_customer_country(Star(spark, root))


def monthly_revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of each sale month as known after each load month, as late lines arrive."""
    return timeseries.monthly_revenue_restatements(Star(spark, root))


def revenue_overcount_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per sale month, revenue over every delivered row versus one row per invoice line."""
    return quality.revenue_overcount_by_month(Star(spark, root))


def revenue_anomalies(spark: SparkSession, root: str, days: int = anomalies.WINDOW_DAYS, factor: int = anomalies.FACTOR) -> DataFrame:
    """Days on which a billing country's revenue departs sharply from the four weeks before."""
    return anomalies.revenue_anomalies(Star(spark, root), days, factor)


def artist_royalty_statements(spark: SparkSession, root: str, rate: str = "0.10", minimum: str = "10.00") -> DataFrame:
    """Earned, paid and carried royalties per artist and quarter."""
    return royalties.artist_royalty_statements(Star(spark, root), rate, minimum)


def customers_by_period_revenue(spark: SparkSession, root: str, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Buyers of a period by their revenue in it, with all-time figures over all their versions."""
    return reports.customers_by_period_revenue(Star(spark, root), start, end)


# Repairs of the warehouse.

def conformed_fact(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write and return the repaired fact; rows beyond repair are written beside it."""
    return warehouse.write_conformed_fact(Star(spark, root), out_root or output_root(spark, "conformed_fact"))


def customer_dimension_merge(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension with every reported change applied from the day it takes effect."""
    return warehouse.apply_version_changes(Star(spark, root).customer, read_table(spark, root, "customer_changes"))


def warehouse_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Apply pending customer changes, repair the fact, rebuild the five reports; their totals side by side."""
    changes = read_table(spark, root, "customer_changes")
    return warehouse.refresh_warehouse(spark, Star(spark, root), changes, out_root or output_root(spark, "warehouse_refresh"))


def customer_timeline_faults(spark: SparkSession, root: str) -> DataFrame:
    """Customer versions that overlap, leave gaps, run backwards or carry a wrong flag."""
    return warehouse.customer_timeline_faults(Star(spark, root).customer)


def shop_customer_merge(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """One row per person from the records of the shops taken over."""
    return people.merge_people(spark, read_table(spark, root, "shop_customers"), out_root or output_root(spark, "shop_customer_merge"))


# The record club.

def club_member_survival(spark: SparkSession, root: str, as_of: str = "2013-12-31", lapse: int = 180) -> DataFrame:
    """The share of club members still buying after each number of days."""
    return club.member_survival(read_table(spark, root, "club_purchases"), as_of, lapse)


def genre_adoption_sequences(spark: SparkSession, root: str, min_support: str = "0.02", min_members: int = 5) -> DataFrame:
    """The orders in which club members take up genres, with their followers."""
    return club.genre_adoption_sequences(read_table(spark, root, "club_purchases"), Star(spark, root).track, min_support, min_members)

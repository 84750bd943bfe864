"""Publishing the five all-time reports as tables and named views.

The fact is scanned once: grouping sets total it per (CustomerKey,
InvoiceId), per TrackKey and per BillingLocationKey, and the five reports
join their dimensions to those totals.  Each report is written as its own
Parquet table under an output folder and
registered as a temporary view over the written files, so later queries
read the stored result instead of recomputing the star join.  Writing
replaces any earlier output of the same report, so a rerun after a stop
neither duplicates nor mixes results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.plans import reports
from cadenza.session import ensure_checkpointing
from cadenza.sources import Star


#: Grains the fact is totalled at for the five reports; the empty grain is the grand total.
_GRAINS = {
    "customer": ["CustomerKey", "InvoiceId"],
    "track": ["TrackKey"],
    "billing": ["BillingLocationKey"],
    "all": [],
}
_KEYS = ["CustomerKey", "InvoiceId", "TrackKey", "BillingLocationKey"]


def key_totals(fact: DataFrame) -> dict[str, DataFrame]:
    """Rows, units and revenue of the fact per (CustomerKey, InvoiceId), per TrackKey,
    per BillingLocationKey and in total, from one scan of the fact (grouping
    sets), checkpointed.

    Each slice keeps the fact's column names, Quantity and LineTotal now
    holding sums (and ``rows`` the number of fact rows), so the reports run on
    it unchanged.
    """
    sets = list(_GRAINS.values())
    rolled = fact.groupingSets(sets, *_KEYS).agg(
        F.grouping_id().alias("_grain"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("Quantity").alias("Quantity"),
        F.sum("LineTotal").alias("LineTotal"),
    )
    ensure_checkpointing(fact.sparkSession)
    rolled = rolled.checkpoint(eager=True)
    slices = {}
    for name, cols in _GRAINS.items():
        gid = sum(1 << (len(_KEYS) - 1 - i) for i, k in enumerate(_KEYS) if k not in cols)
        slices[name] = rolled.where(F.col("_grain") == gid).select(*cols, "rows", "Quantity", "LineTotal")
    return slices


def build_reports(
    star: Star, totals: dict[str, DataFrame] | None = None, precision: int = reports.CENTS_PRECISION
) -> dict[str, DataFrame]:
    """The five all-time reports, computed from one pass over the fact; amounts are decimal(``precision``, 2)."""
    totals = totals or key_totals(star.fact)
    return {
        "sales_by_customer": reports.customer_report(totals["customer"], star.customer, precision),
        "sales_by_genre": reports.track_report(totals["track"], star.track, "GenreName", precision),
        "sales_by_artist": reports.track_report(totals["track"], star.track, "ArtistName", precision),
        "sales_by_customer_country": reports.customer_country_report(totals["customer"], star.customer, precision),
        "sales_by_billing_country": reports.billing_country_report(totals["billing"], star.billing, precision),
    }


def publish_report_views(spark: SparkSession, star: Star, out_root: str) -> DataFrame:
    """Write and register the five reports; one summary row per report.

    Summary columns: view_name, row_count, units (sum of Units) and amount
    (sum of the rounded Amounts), sums skipping NULLs; an empty report gives
    row_count 0 and NULL sums.
    """
    out_root = out_root.rstrip("/")
    summaries = []
    for name, report in build_reports(star).items():
        path = f"{out_root}/{name}"
        report.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        stored.createOrReplaceTempView(name)
        summaries.append(
            stored.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.sum("Units").cast("bigint").alias("units"),
                F.sum("Amount").cast("decimal(24,2)").alias("amount"),
            ).select(F.lit(name).alias("view_name"), "row_count", "units", "amount")
        )
    return reduce(DataFrame.unionByName, summaries)


PUBLISH_REPORT_VIEWS_SQL = """
WITH c AS (
  SELECT CAST(SUM(f.Quantity) AS BIGINT) AS Units, CAST(SUM(f.LineTotal) AS DECIMAL(14,2)) AS Amount
  FROM fact_sales f JOIN dim_customer d ON d.CustomerKey = f.CustomerKey
  GROUP BY d.CustomerId, d.FirstName, d.LastName, d.Country),
g AS (
  SELECT CAST(SUM(f.Quantity) AS BIGINT) AS Units, CAST(SUM(f.LineTotal) AS DECIMAL(14,2)) AS Amount
  FROM fact_sales f JOIN dim_track t ON t.TrackKey = f.TrackKey GROUP BY t.GenreName),
a AS (
  SELECT CAST(SUM(f.Quantity) AS BIGINT) AS Units, CAST(SUM(f.LineTotal) AS DECIMAL(14,2)) AS Amount
  FROM fact_sales f JOIN dim_track t ON t.TrackKey = f.TrackKey GROUP BY t.ArtistName),
cc AS (
  SELECT CAST(SUM(f.Quantity) AS BIGINT) AS Units, CAST(SUM(f.LineTotal) AS DECIMAL(14,2)) AS Amount
  FROM fact_sales f JOIN dim_customer d ON d.CustomerKey = f.CustomerKey GROUP BY d.Country),
bc AS (
  SELECT CAST(SUM(f.Quantity) AS BIGINT) AS Units, CAST(SUM(f.LineTotal) AS DECIMAL(14,2)) AS Amount
  FROM fact_sales f JOIN dim_billing_location b ON b.BillingLocationKey = f.BillingLocationKey GROUP BY b.Country)
SELECT 'sales_by_customer' AS view_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(SUM(Units) AS BIGINT) AS units, CAST(SUM(Amount) AS DECIMAL(24,2)) AS amount FROM c
UNION ALL SELECT 'sales_by_genre', COUNT(*), SUM(Units), SUM(Amount) FROM g
UNION ALL SELECT 'sales_by_artist', COUNT(*), SUM(Units), SUM(Amount) FROM a
UNION ALL SELECT 'sales_by_customer_country', COUNT(*), SUM(Units), SUM(Amount) FROM cc
UNION ALL SELECT 'sales_by_billing_country', COUNT(*), SUM(Units), SUM(Amount) FROM bc
"""

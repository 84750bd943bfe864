"""Approximate answers with bounded error: distinct counts, quantiles, heavy hitters.

Each trades exactness for a single pass whose shuffled state does not grow
with the data: HLL sketches for distinct counts, Greenwald-Khanna summaries
(``percentile_approx``) for quantiles.  The most-sold tracks come from exact
per-track counts, which map-side aggregation already keeps to one row per
track per task; the top-k is then a bounded ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.aggregate import Dim, aggregate_star, revenue, units
from cadenza.operators.sketches import distinct_sketch, sketch_estimate
from cadenza.plans.invoices import invoice_values
from cadenza.sources import Star

#: Relative standard deviation of HyperLogLog++ in approx_count_distinct.
DISTINCT_RSD = 0.01
#: percentile_approx accuracy; the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_country(star: Star) -> DataFrame:
    """Estimated distinct buying CustomerIds per customer Country."""
    buying_keys = star.fact.where(F.col("CustomerKey").isNotNull()).select("CustomerKey").distinct()
    joined = buying_keys.join(star.customer.select("CustomerKey", "CustomerId", "Country"), "CustomerKey")
    return joined.groupBy("Country").agg(
        F.approx_count_distinct("CustomerId", DISTINCT_RSD).cast("double").alias("customers_estimate")
    )


def approx_distinct_invoices_by_genre(star: Star) -> DataFrame:
    """Exact units and revenue per genre, with an HLL estimate of its distinct invoices."""
    out = aggregate_star(
        star.fact,
        [Dim(star.track, "TrackKey", ("GenreName",))],
        by=["GenreName"],
        measures=[units("units"), revenue("amount"), distinct_sketch("InvoiceId", "_invoices")],
    )
    return out.select("GenreName", "units", "amount", sketch_estimate("_invoices").alias("invoices_estimate"))


def approx_invoice_value_quantiles(star: Star) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile invoice value per billing Country."""
    values = invoice_values(star).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_country = values.groupBy("Country").agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q"))
    return per_country.select(
        "Country",
        "invoices",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_top_tracks(fact: DataFrame, k: int = 100) -> DataFrame:
    """The k track keys with most fact rows, with their line counts."""
    counts = fact.where(F.col("TrackKey").isNotNull()).groupBy("TrackKey").agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.desc("_n"), F.asc("TrackKey")).limit(k)
    return top.select("TrackKey", F.col("_n").cast("double").alias("lines_estimate"))

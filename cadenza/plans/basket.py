"""Market-basket analysis: what is bought together on one invoice.

An invoice's basket is its set of distinct artists or genres, taken from
the track rows its lines join to; repeated lines add nothing.  Baskets are
built at (InvoiceId, TrackKey) grain first, so the track join sees each
pair once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.graph import connected_components
from cadenza.sources import Star


def basket_items(star: Star, attr: str) -> DataFrame:
    """Distinct (InvoiceId, item) pairs, item being the track's non-NULL ``attr``."""
    lines = star.fact.where(F.col("InvoiceId").isNotNull() & F.col("TrackKey").isNotNull())
    pairs = lines.select("InvoiceId", "TrackKey").distinct()
    tracks = star.track.where(F.col(attr).isNotNull()).select("TrackKey", F.col(attr).alias("item"))
    return pairs.join(tracks, "TrackKey").select("InvoiceId", "item").distinct()


def artist_co_purchase_pairs(star: Star, min_invoices: int = 3) -> DataFrame:
    """Unordered artist pairs (artist_a < artist_b) found together on at least ``min_invoices`` invoices.

    A pair can only reach ``min_invoices`` if both artists do on their own,
    so baskets are first cut to such artists; pairs are then formed per
    invoice from the remaining items and counted with map-side combining.
    """
    items = basket_items(star, "ArtistName")
    frequent = items.groupBy("item").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_invoices)
    kept = items.join(frequent.select("item"), "item")
    a = kept.select("InvoiceId", F.col("item").alias("artist_a"))
    b = kept.select("InvoiceId", F.col("item").alias("artist_b"))
    pairs = a.join(b, "InvoiceId").where(F.col("artist_a") < F.col("artist_b"))
    counted = pairs.groupBy("artist_a", "artist_b").agg(F.count(F.lit(1)).alias("invoices"))
    return counted.where(F.col("invoices") >= min_invoices)


def artist_communities(star: Star, min_invoices: int = 3) -> DataFrame:
    """Artists linked by repeated co-purchase, grouped into connected components.

    community is the least ArtistName of the component; size its number of
    artists.
    """
    edges = artist_co_purchase_pairs(star, min_invoices)
    components = connected_components(edges, "artist_a", "artist_b")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("ArtistName"), F.col("component").alias("community"), "size"
    )


def frequent_genre_sets(star: Star, min_support: float = 0.01) -> DataFrame:
    """Genre sets contained in at least ``min_support`` of the invoices with a genre.

    Mined with Spark ML's parallel FP-growth, run at a marginally lower
    threshold so floating-point rounding cannot drop a set on the boundary;
    the exact threshold is then applied in decimal arithmetic.
    """
    baskets = basket_items(star, "GenreName").groupBy("InvoiceId").agg(F.collect_list("item").alias("items"))
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "genres array<string>, invoices bigint, support double")
    miner = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9), minConfidence=1.0)
    sets = miner.fit(baskets).freqItemsets
    threshold = F.lit(Decimal(str(min_support))) * F.lit(n)
    return sets.where(F.col("freq") >= threshold).select(
        F.array_sort("items").alias("genres"),
        F.col("freq").cast("bigint").alias("invoices"),
        (F.col("freq") / F.lit(n)).cast("double").alias("support"),
    )


_BASKETS = """
WITH items AS (
  SELECT DISTINCT f.InvoiceId, t.{attr} AS item FROM fact_sales f JOIN dim_track t ON t.TrackKey = f.TrackKey
  WHERE f.InvoiceId IS NOT NULL AND t.{attr} IS NOT NULL)
"""

ARTIST_CO_PURCHASE_PAIRS_SQL = _BASKETS.format(attr="ArtistName") + """
SELECT a.item AS artist_a, b.item AS artist_b, CAST(COUNT(*) AS BIGINT) AS invoices
FROM items a JOIN items b ON a.InvoiceId = b.InvoiceId AND a.item < b.item
GROUP BY a.item, b.item HAVING COUNT(*) >= 3
"""

ARTIST_COMMUNITIES_SQL = _BASKETS.format(attr="ArtistName") + """
, pairs AS (
  SELECT a.item AS x, b.item AS y FROM items a JOIN items b ON a.InvoiceId = b.InvoiceId AND a.item < b.item
  GROUP BY a.item, b.item HAVING COUNT(*) >= 3),
edges AS (SELECT x, y FROM pairs UNION SELECT y, x FROM pairs),
reach AS (
  WITH RECURSIVE r(node, other) AS (
    SELECT x, x FROM edges UNION SELECT r.node, e.y FROM r JOIN edges e ON e.x = r.other)
  SELECT * FROM r)
SELECT node AS ArtistName, MIN(other) AS community, CAST(COUNT(DISTINCT other) AS BIGINT) AS size
FROM reach GROUP BY node
"""

"""cadenza: sales analytics for a music store's star schema, on Spark.

The library reads an invoice-line fact table and its customer, track,
calendar and billing-address dimensions, and builds reports on them as lazy
Spark DataFrames: units and exact decimal revenue per customer, genre,
artist and country, period and year filters, rankings, data-quality checks,
customer analytics, basket analysis and streaming ingestion.

Layout:

* ``cadenza.schema``      declared table schemas and input checks
* ``cadenza.sources``     reading a star from files or the catalog
* ``cadenza.functions``   column expressions (money, text, calendar)
* ``cadenza.operators``   reusable DataFrame operators (eager aggregation,
                          deduplication, top-k, graph, itemsets, sketches)
* ``cadenza.plans``       the reports, one function per report
* ``cadenza.streaming``   Structured Streaming jobs over arriving fact rows
* ``cadenza.jobs``        one entry point per report taking (spark, root)
"""

__version__ = "0.1.0"

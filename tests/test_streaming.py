"""Streaming jobs give the batch answer whatever the arrival order, batching and restarts."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from cadenza.plans import quality, timeseries
from cadenza.sources import Star
from cadenza.streaming import fact_stream
from tests.oracle import assert_same


def _arrive(spark, sf001, folder, part, parts=6):
    """Write one share of the fact rows as separate files, in an order unrelated to load time."""
    fact = Star(spark, sf001).fact
    share = fact.where(F.pmod(F.xxhash64("InvoiceLineId", "LoadedAt"), F.lit(2)) == part)
    share.repartition(parts, F.rand(part)).write.mode("append").parquet(folder)


def test_ingest_survives_restart_and_batching(spark, sf001, scratch):
    source = os.path.join(scratch, "arrivals")
    target, checkpoint = os.path.join(scratch, "clean"), os.path.join(scratch, "ckpt")
    _arrive(spark, sf001, source, 0)
    stream = fact_stream.read_fact_stream(spark, source, max_files_per_trigger=2)
    fact_stream.ingest_clean_fact(stream, target, checkpoint).awaitTermination()
    _arrive(spark, sf001, source, 1)
    stream = fact_stream.read_fact_stream(spark, source, max_files_per_trigger=2)
    fact_stream.ingest_clean_fact(stream, target, checkpoint).awaitTermination()
    fact_stream.ingest_clean_fact(stream, target, checkpoint).awaitTermination()
    table = fact_stream.clean_fact_log(spark, target).table()
    assert_same(table, sf001, quality.DEDUPLICATED_FACT_SQL)


def test_running_aggregates_after_restart(spark, sf001, scratch):
    source = os.path.join(scratch, "arrivals")
    track = Star(spark, sf001).track
    for part in (0, 1):
        _arrive(spark, sf001, source, part)
        stream = fact_stream.read_fact_stream(spark, source, max_files_per_trigger=3)
        genre = fact_stream.run_aggregate(
            fact_stream.genre_totals(stream, track),
            os.path.join(scratch, "genre"),
            os.path.join(scratch, "genre-ckpt"),
            fact_stream.GENRE_TOTALS,
            ["GenreName"],
        )
        hourly = fact_stream.run_aggregate(
            fact_stream.hourly_load_revenue(stream),
            os.path.join(scratch, "hourly"),
            os.path.join(scratch, "hourly-ckpt"),
            fact_stream.HOURLY,
            ["window_start"],
        )
        customers = fact_stream.run_aggregate(
            fact_stream.customer_invoice_totals(stream),
            os.path.join(scratch, "cust"),
            os.path.join(scratch, "cust-ckpt"),
            fact_stream.CUSTOMER_INVOICES,
            ["CustomerKey", "InvoiceId"],
        )
    assert_same(fact_stream.resolved(genre), sf001, timeseries.GENRE_TOTALS_SQL)
    assert_same(fact_stream.resolved(hourly), sf001, timeseries.HOURLY_LOAD_REVENUE_SQL)
    assert_same(
        fact_stream.roll_up_customers(fact_stream.resolved(customers)), sf001, timeseries.CUSTOMER_RUNNING_TOTALS_SQL
    )


def test_daily_cutoff_drops_only_late_rows(spark, sf001, scratch):
    source = os.path.join(scratch, "arrivals")
    star = Star(spark, sf001)
    dated = star.fact.join(star.date.select("DateKey", "Date"), "DateKey").select("LoadedAt", "Date", "LineTotal")
    cuts = dated.select(F.unix_micros(F.col("LoadedAt").cast("timestamp")).alias("t")).approxQuantile(
        "t", [0.25, 0.5, 0.75], 0.001
    )
    bounds = [None, *cuts, None]
    batches = []
    loaded = F.unix_micros(F.col("LoadedAt").cast("timestamp"))
    for i in range(4):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (loaded > F.lit(int(bounds[i])))
        if bounds[i + 1] is not None:
            cond = cond & (loaded <= F.lit(int(bounds[i + 1])))
        # Files arrive in load order, one per micro-batch.
        star.fact.where(cond).coalesce(1).write.mode("append").parquet(source)
        batches.append([r.Date for r in dated.where(cond).select("Date").collect()])
        time.sleep(1.1)
    stream = fact_stream.read_fact_stream(spark, source, max_files_per_trigger=1)
    log = fact_stream.run_aggregate(
        fact_stream.daily_sales_with_cutoff(stream, star.date, "30 days"),
        os.path.join(scratch, "daily"),
        os.path.join(scratch, "daily-ckpt"),
        fact_stream.DAILY,
        ["window_start"],
        mode="append",
    )
    got = {r.window_start.date(): r.lines for r in fact_stream.resolved(log).collect()}

    # The same rules by hand.  A batch drops rows whose day ended at or before the
    # watermark in force for the previous batch, and emits days that end at or before
    # its own watermark: the latest day seen in earlier batches minus the allowance.
    allowance = dt.timedelta(days=30)
    previous, watermark, latest, counts = None, None, None, {}
    for days in batches:
        for day in days:
            if previous is None or day + dt.timedelta(days=1) > previous:
                counts[day] = counts.get(day, 0) + 1
        top = max(days, default=None)
        if top is not None:
            latest = top if latest is None else max(latest, top)
        previous, watermark = watermark, latest - allowance
    want = {d: n for d, n in counts.items() if d + dt.timedelta(days=1) <= watermark}
    assert got == want

"""Streaming jobs over the fact table as its rows arrive.

The source is a Parquet file stream with the declared fact schema.  Every
job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into an :class:`~cadenza.operators.upsert_log.UpsertLog`
keyed by the micro-batch id, so a restart neither loses nor doubles a batch.

* :func:`ingest_clean_fact`: one row per invoice line, latest delivery
  winning; the result does not depend on arrival order or batching.
* :func:`genre_totals`, :func:`hourly_load_revenue`: running aggregates in
  update mode; no row is dropped as late, so their state keeps every group.
* :func:`customer_invoice_totals`: per (CustomerKey, InvoiceId) state, rolled
  up per customer when read, which gives exact distinct invoice counts
  without holding any customer's invoice set in one state entry.
* :func:`daily_sales_with_cutoff`: per sale day, closed once the watermark
  passes the day plus a lateness allowance; rows arriving later are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadenza.functions.money import AMOUNT
from cadenza.operators.upsert_log import UpsertLog
from cadenza.plans.quality import DELIVERY_PRECEDENCE, latest_deliveries
from cadenza.schema import FACT_SALES

SEQ = "_batch"
#: Micro-batches committed between two rewrites of a resolved table as one base.
COMPACT_EVERY = 64


def read_fact_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the fact table at ``path`` (a Parquet file or a folder of them)."""
    reader = spark.readStream.schema(FACT_SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(FACT_SALES).parquet(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        parent = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _run(query: DataFrame, checkpoint: str, mode: str, sink, once: bool = True) -> StreamingQuery:
    writer = query.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Clean fact ingestion.

def clean_fact_log(spark: SparkSession, target: str) -> UpsertLog:
    return UpsertLog(spark, target, FACT_SALES, ["InvoiceLineId"], DELIVERY_PRECEDENCE)


def ingest_clean_fact(stream: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Upsert each micro-batch's latest deliveries into the clean fact at ``target``."""
    log = clean_fact_log(stream.sparkSession, target)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.append(latest_deliveries(batch), batch_id, compact_every=COMPACT_EVERY)

    return _run(stream, checkpoint, "append", upsert, once)


# Running aggregates, emitted in update mode and kept per group.

def _aggregate_log(spark: SparkSession, target: str, schema: T.StructType, key: list[str]) -> UpsertLog:
    with_seq = T.StructType([*schema.fields, T.StructField(SEQ, T.LongType())])
    return UpsertLog(spark, target, with_seq, key, [SEQ])


def _upsert_updates(log: UpsertLog):
    def sink(batch: DataFrame, batch_id: int) -> None:
        log.append(batch.withColumn(SEQ, F.lit(batch_id).cast("bigint")), batch_id, compact_every=COMPACT_EVERY)

    return sink


GENRE_TOTALS = T.StructType(
    [
        T.StructField("GenreName", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("amount", AMOUNT),
    ]
)


def genre_totals(stream: DataFrame, track: DataFrame) -> DataFrame:
    """Lines, units and revenue per GenreName of the arriving rows (stream-static join)."""
    joined = stream.join(track.select("TrackKey", "GenreName"), "TrackKey", "inner")
    return joined.groupBy("GenreName").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.sum("LineTotal").cast(AMOUNT).alias("amount"),
    )


HOURLY = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("lines", T.LongType()),
        T.StructField("amount", AMOUNT),
    ]
)


def hourly_load_revenue(stream: DataFrame) -> DataFrame:
    """Lines and revenue per whole hour of LoadedAt, as stored."""
    per_hour = stream.groupBy(F.window("LoadedAt", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("LineTotal").cast(AMOUNT).alias("amount")
    )
    return per_hour.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines", "amount"
    )


CUSTOMER_INVOICES = T.StructType(
    [
        T.StructField("CustomerKey", T.LongType()),
        T.StructField("InvoiceId", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("amount", AMOUNT),
        T.StructField("last_loaded", T.TimestampNTZType()),
    ]
)


def customer_invoice_totals(stream: DataFrame) -> DataFrame:
    """Lines, revenue and latest load per (CustomerKey, InvoiceId) of the arriving rows."""
    return stream.groupBy("CustomerKey", "InvoiceId").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("LineTotal").cast(AMOUNT).alias("amount"),
        F.max("LoadedAt").alias("last_loaded"),
    )


def roll_up_customers(per_invoice: DataFrame) -> DataFrame:
    """Per CustomerKey: distinct invoices, lines, revenue and latest load."""
    return per_invoice.groupBy("CustomerKey").agg(
        F.count("InvoiceId").alias("invoices"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("amount").cast(AMOUNT).alias("amount"),
        F.max("last_loaded").alias("last_loaded"),
    )


DAILY = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("lines", T.LongType()),
        T.StructField("amount", AMOUNT),
    ]
)


def daily_sales_with_cutoff(stream: DataFrame, date: DataFrame, allowed_lateness: str = "7 days") -> DataFrame:
    """Lines and revenue per sale day, each day emitted once the watermark closes it.

    The event time is the sale date from the calendar; the watermark trails
    the latest sale date seen by ``allowed_lateness``.  Rows whose day has
    already closed when they arrive are dropped; days still open when the
    stream ends are not reported.  Windows align to UTC, so days pass through
    them as day numbers and come out as midnight in the session's time zone.
    """
    dated = stream.join(date.select("DateKey", "Date"), "DateKey", "inner").withColumn(
        "sale_time", F.timestamp_seconds(F.unix_date("Date").cast("bigint") * 86400)
    )
    per_day = (
        dated.withWatermark("sale_time", allowed_lateness)
        .groupBy(F.window("sale_time", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("LineTotal").cast(AMOUNT).alias("amount"))
    )
    day = F.date_from_unix_date((F.unix_seconds("w.start") / 86400).cast("int"))
    return per_day.select(F.to_timestamp(day).alias("window_start"), "lines", "amount")


def run_aggregate(
    query: DataFrame, target: str, checkpoint: str, schema: T.StructType, key: list[str], mode: str = "update"
) -> UpsertLog:
    """Run ``query`` over what has arrived, upserting each batch's groups; return the log."""
    spark = query.sparkSession
    log = _aggregate_log(spark, target, schema, key)
    _run(query.select(*schema.fieldNames()), checkpoint, mode, _upsert_updates(log)).awaitTermination()
    return log


def resolved(log: UpsertLog) -> DataFrame:
    return log.table().drop(SEQ)

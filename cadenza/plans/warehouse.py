"""Repairing the warehouse before reporting: customer versions, the sales fact, and both together.

The reports disagree when the fact holds lines delivered again, keys without
a dimension row, customer versions that were not valid on the sale date, or
several keys for one address.  :func:`conform_fact` repairs all of these and
sets aside the rows it can't.  :func:`apply_version_changes` works a feed of
customer changes into the versioned dimension, however late they came in.
:func:`refresh_warehouse` runs both and rebuilds the reports over the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.money import AMOUNT
from cadenza.operators.ranking import running_totals
from cadenza.plans.publish import build_reports
from cadenza.plans.quality import FACT_COLUMNS, latest_deliveries
from cadenza.schema import DIM_CUSTOMER, DIMENSION_KEYS
from cadenza.session import ensure_checkpointing
from cadenza.sources import Star

CUSTOMER_ATTRIBUTES = ("FirstName", "LastName", "Company", "Email", "City", "State", "Country", "PostalCode")


def _versions_by_key(customer: DataFrame) -> DataFrame:
    """CustomerKey -> all versions of its CustomerId, the preferred one first."""
    versions = customer.groupBy("CustomerId").agg(
        F.sort_array(F.collect_list(F.struct("ValidFrom", F.col("CustomerKey").alias("key"), "ValidTo")), asc=False).alias("_versions")
    )
    return customer.select("CustomerKey", "CustomerId").join(versions, "CustomerId").select("CustomerKey", "_versions")


def _least_location_keys(billing: DataFrame) -> DataFrame:
    """BillingLocationKey -> the least key among addresses equal in every column, NULLs equal too."""
    same = Window.partitionBy(*[c for c in billing.columns if c != "BillingLocationKey"])
    return billing.select("BillingLocationKey", F.min("BillingLocationKey").over(same).alias("_location"))


def conform_fact(star: Star) -> DataFrame:
    """The repaired fact, with the column ``faults``: the keys for which a row must be set aside.

    One row per invoice line is kept, the latest delivery.  A key at fault is
    NULL or missing from its dimension, and such a row stays as delivered.
    In all others, CustomerKey names the customer's version valid on the sale
    date (of several, the one that began last) where there is one, and
    BillingLocationKey the least key of its address.
    """
    dims = {
        "CustomerKey": _versions_by_key(star.customer),
        "TrackKey": star.track.select("TrackKey", F.lit(True).alias("_track")),
        "DateKey": star.date.select("DateKey", "Date"),
        "BillingLocationKey": _least_location_keys(star.billing),
    }
    marks = {"CustomerKey": "_versions", "TrackKey": "_track", "DateKey": "Date", "BillingLocationKey": "_location"}
    rows = latest_deliveries(star.fact)
    for key, dim in dims.items():
        rows = rows.join(dim, key, "left")
    rows = rows.withColumn("faults", F.filter(F.array(*[F.when(F.col(m).isNull(), F.lit(k)) for k, m in marks.items()]), lambda k: k.isNotNull()))

    def valid(version: Column) -> Column:
        return (version["ValidFrom"] <= F.col("Date")) & (version["ValidTo"].isNull() | (version["ValidTo"] >= F.col("Date")))

    sound = F.size("faults") == 0
    repaired = {
        "CustomerKey": F.when(sound, F.coalesce(F.get(F.filter("_versions", valid), F.lit(0))["key"], "CustomerKey")).otherwise(F.col("CustomerKey")),
        "BillingLocationKey": F.when(sound, F.col("_location")).otherwise(F.col("BillingLocationKey")),
    }
    return rows.select(*[repaired.get(c, F.col(c)).alias(c) for c in FACT_COLUMNS], "faults")


def write_conformed_fact(star: Star, out_root: str) -> DataFrame:
    """Write the repaired fact and the quarantined rows under ``out_root``; return the repaired fact.

    ``fact_sales`` has the fact's columns, ``quarantined_fact_sales`` also
    ``faults``.  Both replace what an earlier run wrote.
    """
    spark = star.spark
    ensure_checkpointing(spark)
    rows = conform_fact(star).checkpoint(eager=True)
    path = f"{out_root.rstrip('/')}/fact_sales.parquet"
    rows.where(F.size("faults") > 0).write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/quarantined_fact_sales.parquet")
    rows.where(F.size("faults") == 0).select(*FACT_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.schema(star.fact.schema).parquet(path)


def apply_version_changes(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """The customer dimension with every change applied from the day it takes effect.

    ``changes`` has ChangeId, CustomerId, the descriptive attributes as they
    are afterwards, EffectiveFrom and ReceivedAt.  Of several for one customer
    and day, the last received counts (then the greatest ChangeId).  The
    result doesn't depend on the order in which changes arrive:

    * A change holds until the customer's next version or change begins.  One
      that falls inside a version splits it and ends when that version did.
    * On the first day of a version it corrects that version, whose key stays.
    * One that repeats the attributes already in force adds nothing.
    * A customer not known before gets a first version.

    Customers named in the feed end up with versions that don't overlap and
    with exactly the open version flagged as current; of versions that began
    on one day, the one with the greatest key holds and the others are valid
    on no day, like those whose stored range is reversed.  All other customers stay as they are.  New versions get keys
    above the greatest in ``dim``, by CustomerId and first day.
    """
    ensure_checkpointing(dim.sparkSession)
    attributes = F.struct(*CUSTOMER_ATTRIBUTES)
    last = F.max_by(attributes, F.struct("ReceivedAt", "ChangeId")).alias("change")
    feed = changes.groupBy("CustomerId", F.col("EffectiveFrom").alias("ValidFrom")).agg(last)
    named = feed.select("CustomerId").distinct()
    known = dim.join(named, "CustomerId", "left_semi").select("CustomerKey", "CustomerId", "ValidFrom", "ValidTo", attributes.alias("known"))
    reversed_range = F.coalesce(F.col("ValidTo") < F.col("ValidFrom"), F.lit(False))
    newest = Window.partitionBy("CustomerId", "ValidFrom", reversed_range).orderBy(F.desc("CustomerKey"))
    known = known.withColumn("_place", F.when(reversed_range, 0).otherwise(F.row_number().over(newest)))

    # One row per customer and day on which something begins.
    both = known.where("_place = 1").drop("_place").join(feed, ["CustomerId", "ValidFrom"], "full")
    in_order = Window.partitionBy("CustomerId").orderBy("ValidFrom")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = both.withColumn("now", F.coalesce("change", "known"))
    # The end that was known for the latest version begun by then; a change after that end opens anew.
    version = F.last(F.when(F.col("CustomerKey").isNotNull(), F.struct("ValidTo")), ignorenulls=True).over(so_far)
    both = both.withColumn("_end", version["ValidTo"])
    both = both.withColumn("_end", F.when(F.col("_end") >= F.col("ValidFrom"), F.col("_end")))
    before, before_end = F.lag("now").over(in_order), F.lag("_end").over(in_order)
    in_force = before.isNotNull() & (before_end.isNull() | (before_end >= F.col("ValidFrom")))
    repeats = F.col("CustomerKey").isNull() & in_force & before.eqNullSafe(F.col("now"))
    begun = both.withColumn("_repeats", repeats).where(~F.col("_repeats"))
    next_start = F.lead("ValidFrom").over(in_order)
    timeline = begun.withColumn("ValidTo", F.least("_end", F.date_sub(next_start, 1))).select(
        "CustomerKey", "CustomerId", "now", "ValidFrom", "ValidTo"
    ).checkpoint(eager=True)

    opened = running_totals(
        timeline.where("CustomerKey IS NULL").drop("CustomerKey"), "CustomerId", descending=False, tiebreak=["ValidFrom"], sums={"_pos": F.lit(1)}
    )
    greatest = dim.agg(F.coalesce(F.max("CustomerKey"), F.lit(0))).scalar()
    opened = opened.withColumn("CustomerKey", (greatest + F.col("_pos")).cast("bigint")).select(timeline.columns)
    hidden = known.where("_place <> 1").select(
        "CustomerKey", "CustomerId", F.col("known").alias("now"), "ValidFrom", F.date_sub("ValidFrom", 1).alias("ValidTo")
    )
    rebuilt = timeline.where("CustomerKey IS NOT NULL").unionByName(opened).unionByName(hidden)
    rebuilt = rebuilt.select("*", "now.*", F.col("ValidTo").isNull().alias("IsCurrent"))
    columns = DIM_CUSTOMER.fieldNames()
    return dim.join(named, "CustomerId", "left_anti").select(columns).unionByName(rebuilt.select(columns))


def _covered(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    per_key = fact.groupBy(key).agg(F.sum("Quantity").alias("units"), F.sum("LineTotal").alias("amount"))
    covered = per_key.join(dim.select(key), key, "left_semi")
    return covered.agg(F.sum("units").cast("bigint").alias("units"), F.sum("amount").cast(AMOUNT).alias("amount"))


def refresh_warehouse(spark: SparkSession, star: Star, changes: DataFrame, out_root: str) -> DataFrame:
    """Apply the pending customer changes, repair the fact against them and rebuild the five all-time reports.

    Everything is written under ``out_root`` in place of an earlier run's
    output: ``dim_customer``, the repaired and the quarantined fact, and each
    report under its own name.  Returns one row per report: report,
    row_count, and the units and unrounded amount of the fact rows it covers,
    which agree over a repaired fact.
    """
    out_root = out_root.rstrip("/")
    path = f"{out_root}/dim_customer.parquet"
    apply_version_changes(star.customer, changes).write.mode("overwrite").parquet(path)
    dims = {"customer": spark.read.schema(DIM_CUSTOMER).parquet(path), "track": star.track, "date": star.date, "billing": star.billing}
    fact = write_conformed_fact(Star.of(spark, fact=star.fact, **dims), out_root)
    key_of = {"customer": DIMENSION_KEYS["dim_customer"], "track": DIMENSION_KEYS["dim_track"], "billing": DIMENSION_KEYS["dim_billing_location"]}
    covered = {name: _covered(fact, dims[name], key) for name, key in key_of.items()}
    through = {
        "sales_by_customer": "customer",
        "sales_by_genre": "track",
        "sales_by_artist": "track",
        "sales_by_customer_country": "customer",
        "sales_by_billing_country": "billing",
    }
    summaries = []
    for name, report in build_reports(Star.of(spark, fact=fact, **dims)).items():
        report.write.mode("overwrite").parquet(f"{out_root}/{name}")
        rows = spark.read.schema(report.schema).parquet(f"{out_root}/{name}").count()
        summaries.append(covered[through[name]].select(F.lit(name).alias("report"), F.lit(rows).cast("bigint").alias("row_count"), "units", "amount"))
    return reduce(DataFrame.unionByName, summaries)


def customer_timeline_faults(customer: DataFrame) -> DataFrame:
    """Overlapping, missing, reversed and wrongly flagged customer versions.

    Columns CustomerId, fault, first_day, last_day (NULL: without end) and
    versions.  ``overlap`` and ``gap`` are the longest unbroken runs of days
    on which several versions are valid, or none between the first and last
    valid day.  They come from one sweep over the days on which a customer's
    versions begin or have ended, so no version is compared with another.
    """
    valid = customer.where("ValidTo IS NULL OR ValidTo >= ValidFrom")
    begins = valid.select("CustomerId", F.col("ValidFrom").alias("day"), F.lit(1).alias("change"))
    ended = valid.where("ValidTo IS NOT NULL").select("CustomerId", F.date_add("ValidTo", 1).alias("day"), F.lit(-1).alias("change"))
    steps = begins.unionByName(ended).groupBy("CustomerId", "day").agg(F.sum("change").alias("change")).where("change <> 0")
    in_order = Window.partitionBy("CustomerId").orderBy("day")
    spans = steps.withColumn("versions", F.sum("change").over(in_order)).withColumn("last_day", F.date_sub(F.lead("day").over(in_order), 1))
    kind = F.when(F.col("versions") > 1, F.lit("overlap")).when((F.col("versions") == 0) & F.col("last_day").isNotNull(), F.lit("gap"))
    spans = spans.withColumn("fault", kind)
    run = F.sum((F.col("versions") < 2).cast("int")).over(in_order)  # constant while an overlap goes on; gaps never adjoin
    last_day = F.when(F.max(F.col("last_day").isNull()), None).otherwise(F.max("last_day"))
    runs = (
        spans.withColumn("run", run)
        .where("fault IS NOT NULL")
        .groupBy("CustomerId", "fault", "run")
        .agg(F.min("day").alias("first_day"), last_day.alias("last_day"), F.max("versions").cast("bigint").alias("versions"))
        .drop("run")
    )
    stored = []
    for fault, rule in (("reversed", "ValidTo < ValidFrom"), ("flag", "IsCurrent = (ValidTo IS NOT NULL)")):
        per_range = customer.where(rule).groupBy("CustomerId", F.col("ValidFrom").alias("first_day"), F.col("ValidTo").alias("last_day"))
        stored.append(per_range.agg(F.count("*").alias("versions")).select("CustomerId", F.lit(fault).alias("fault"), "first_day", "last_day", "versions"))
    return reduce(DataFrame.unionByName, [runs, *stored])


CONFORMED_FACT_SQL = """
WITH line AS (
    SELECT * FROM fact_sales
    QUALIFY row_number() OVER (PARTITION BY InvoiceLineId ORDER BY LoadedAt DESC NULLS LAST, LineTotal DESC NULLS LAST,
        Quantity DESC NULLS LAST, InvoiceId DESC NULLS LAST, CustomerKey DESC NULLS LAST, TrackKey DESC NULLS LAST,
        DateKey DESC NULLS LAST, BillingLocationKey DESC NULLS LAST, UnitPrice DESC NULLS LAST) = 1),
address AS (
    SELECT BillingLocationKey, min(BillingLocationKey) OVER (PARTITION BY Address, City, State, Country, PostalCode) AS least
    FROM dim_billing_location)
SELECT f.InvoiceLineId, f.InvoiceId, coalesce(v.CustomerKey, f.CustomerKey) AS CustomerKey, f.TrackKey, f.DateKey,
       a.least AS BillingLocationKey, f.Quantity, f.UnitPrice, f.LineTotal, f.LoadedAt
FROM line f
JOIN dim_customer c ON c.CustomerKey = f.CustomerKey
JOIN dim_track t ON t.TrackKey = f.TrackKey
JOIN dim_date d ON d.DateKey = f.DateKey
JOIN address a ON a.BillingLocationKey = f.BillingLocationKey
LEFT JOIN dim_customer v ON v.CustomerId = c.CustomerId AND v.ValidFrom <= d.Date AND (v.ValidTo IS NULL OR v.ValidTo >= d.Date)
QUALIFY row_number() OVER (
    PARTITION BY f.InvoiceLineId ORDER BY v.ValidFrom DESC NULLS LAST, v.CustomerKey DESC
) = 1
"""

CUSTOMER_TIMELINE_FAULTS_SQL = """
WITH valid AS (SELECT * FROM dim_customer WHERE ValidTo IS NULL OR ValidTo >= ValidFrom),
days AS (
    SELECT DISTINCT CustomerId, day FROM (
        SELECT CustomerId, ValidFrom AS day FROM valid UNION ALL SELECT CustomerId, ValidTo + 1 FROM valid WHERE ValidTo IS NOT NULL)),
spans AS (
    SELECT *, lead(day) OVER (PARTITION BY CustomerId ORDER BY day) - 1 AS last_day,
           (SELECT count(*) FROM valid v WHERE v.CustomerId = days.CustomerId AND v.ValidFrom <= day AND (v.ValidTo IS NULL OR v.ValidTo >= day)) AS n
    FROM days),
numbered AS (
    SELECT *, CASE WHEN n > 1 THEN 'overlap' WHEN n = 0 AND last_day IS NOT NULL THEN 'gap' END AS fault,
           sum(CASE WHEN n > 1 THEN 0 ELSE 1 END) OVER (PARTITION BY CustomerId ORDER BY day) AS run
    FROM spans)
SELECT CustomerId, fault, min(day)::DATE AS first_day,
       CASE WHEN bool_or(last_day IS NULL) THEN NULL ELSE max(last_day) END::DATE AS last_day, max(n)::BIGINT AS versions
FROM numbered WHERE fault IS NOT NULL GROUP BY CustomerId, fault, run
UNION ALL SELECT CustomerId, 'reversed', ValidFrom, ValidTo, count(*) FROM dim_customer WHERE ValidTo < ValidFrom GROUP BY ALL
UNION ALL SELECT CustomerId, 'flag', ValidFrom, ValidTo, count(*) FROM dim_customer
WHERE IsCurrent = (ValidTo IS NOT NULL) GROUP BY ALL
"""

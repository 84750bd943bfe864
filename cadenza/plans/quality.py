"""Data-quality checks on the star before reporting, and the clean fact.

The reports join with inner joins and count every delivered row.  These
jobs make visible what that hides: NULL and orphan keys, duplicate keys,
repeated and re-delivered fact rows, invoices whose lines disagree,
spellings that differ only by case or spacing, and the difference between
each report's totals and the fact's.  They also build the clean fact with
one row per invoice line, the latest delivery winning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.money import AMOUNT, cents
from cadenza.operators.aggregate import Dim, aggregate_star, revenue
from cadenza.functions.text import fold_text
from cadenza.operators.joins import broadcast_if_small, unmatched_keys
from cadenza.operators.upsert_log import resolve_latest
from cadenza.plans.publish import build_reports, key_totals
from cadenza.schema import DIMENSION_KEYS, FACT_SALES
from cadenza.session import ensure_checkpointing
from cadenza.sources import Star

FACT_COLUMNS = FACT_SALES.fieldNames()

#: Precedence of fact columns when choosing among deliveries of one line:
#: the latest load first, then the greatest measures and keys.
DELIVERY_PRECEDENCE = (
    "LoadedAt",
    "LineTotal",
    "Quantity",
    "InvoiceId",
    "CustomerKey",
    "TrackKey",
    "DateKey",
    "BillingLocationKey",
    "UnitPrice",
)

_DIM_OF = {
    "dim_customer": "customer",
    "dim_track": "track",
    "dim_date": "date",
    "dim_billing_location": "billing",
}


def _check_rows(table: str, checks: dict[str, Column], source: DataFrame) -> DataFrame:
    wide = source.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for n, c in checks.items()])
    long = wide.unpivot([], list(checks), "check_name", "violations")
    return long.select(F.lit(table).alias("table_name"), "check_name", "violations")


def star_checks() -> list[tuple[str, str]]:
    """The eighteen (table_name, check_name) pairs :func:`star_input_check` reports."""
    pairs = [(table, check) for table in DIMENSION_KEYS for check in ("null_key", "duplicate_key")]
    for key in DIMENSION_KEYS.values():
        pairs += [("fact_sales", f"null_{key}"), ("fact_sales", f"orphan_{key}")]
    return pairs + [("fact_sales", "null_measure"), ("fact_sales", "duplicate_row")]


def star_input_check(star: Star) -> DataFrame:
    """Eighteen counts of key, orphan, NULL-measure and duplicate-row problems.

    The fact is read twice: once for per-key row counts of all four keys
    (grouping sets, checkpointed) and once for whole-row duplicates.  The
    four dimensions are checked together, tagged by table, and the four fact
    keys are matched against the dimension keys in one join.
    """
    dims = {table: getattr(star, _DIM_OF[table]) for table in DIMENSION_KEYS}
    tagged_dims = reduce(
        DataFrame.unionByName,
        [dims[t].select(F.lit(t).alias("table_name"), F.col(k).cast("bigint").alias("k")) for t, k in DIMENSION_KEYS.items()],
    )
    per_dim_key = tagged_dims.groupBy("table_name", "k").agg(F.count(F.lit(1)).alias("n"))
    dim_checks = per_dim_key.groupBy("table_name").agg(
        F.sum(F.when(F.col("k").isNull(), F.col("n"))).alias("null_key"),
        F.sum(F.when(F.col("k").isNotNull() & (F.col("n") > 1), F.col("n"))).alias("duplicate_key"),
    ).unpivot(["table_name"], ["null_key", "duplicate_key"], "check_name", "violations")

    fact = star.fact
    keys = list(DIMENSION_KEYS.values())
    per_key = fact.groupingSets([[k] for k in keys], *keys).agg(
        F.grouping_id().alias("_grain"),
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("Quantity").isNull() | F.col("LineTotal").isNull(), 1)).alias("null_measure"),
    )
    ensure_checkpointing(fact.sparkSession)
    per_key = per_key.checkpoint(eager=True)
    grains = {k: (1 << len(keys)) - 1 - (1 << (len(keys) - 1 - i)) for i, k in enumerate(keys)}
    fact_keys = reduce(
        DataFrame.unionByName,
        [
            per_key.where(F.col("_grain") == g).select(F.lit(k).alias("key_name"), F.col(k).alias("k"), "n")
            for k, g in grains.items()
        ],
    )
    known = (
        tagged_dims.where(F.col("k").isNotNull())
        .select(F.element_at(F.create_map(*[x for t, k in DIMENSION_KEYS.items() for x in (F.lit(t), F.lit(k))]), F.col("table_name")).alias("key_name"), "k")
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    marked = fact_keys.join(known, ["key_name", "k"], "left")
    key_checks = marked.groupBy("key_name").agg(
        F.sum(F.when(F.col("k").isNull(), F.col("n"))).alias("null_"),
        F.sum(F.when(F.col("k").isNotNull() & F.col("_known").isNull(), F.col("n"))).alias("orphan_"),
    ).unpivot(["key_name"], ["null_", "orphan_"], "prefix", "violations")
    key_checks = key_checks.select(
        F.lit("fact_sales").alias("table_name"), F.concat("prefix", "key_name").alias("check_name"), "violations"
    )
    first = keys[0]
    measure_check = _check_rows(
        "fact_sales", {"null_measure": F.sum("null_measure")}, per_key.where(F.col("_grain") == grains[first])
    )
    copies = fact.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    duplicate_check = _check_rows("fact_sales", {"duplicate_row": F.sum(F.col("n") - 1)}, copies)

    found = reduce(DataFrame.unionByName, [dim_checks, key_checks, measure_check, duplicate_check])
    expected = fact.sparkSession.createDataFrame(star_checks(), "table_name string, check_name string")
    return expected.join(found, ["table_name", "check_name"], "left").select(
        "table_name", "check_name", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )


def unmatched_fact_rows(star: Star) -> DataFrame:
    """One row per fact row and dimension whose inner join would drop it.

    reason is ``null_key`` for a NULL fact key and ``no_match`` for a key no
    dimension row carries.  The unmatched keys of each dimension are found
    at key grain first; the fact is then read once, left-joined to those
    keys (as broadcasts when they are few), and each row yields one output
    row per dimension it fails.
    """
    dims = {"customer": "CustomerKey", "track": "TrackKey", "date": "DateKey", "billing_location": "BillingLocationKey"}
    attrs = {"customer": "customer", "track": "track", "date": "date", "billing_location": "billing"}
    flagged = star.fact.select("InvoiceLineId", "InvoiceId", "LoadedAt", *dims.values())
    failures = []
    for dimension, key in dims.items():
        dim = getattr(star, attrs[dimension])
        marker = f"_orphan_{key}"
        orphans = broadcast_if_small(unmatched_keys(star.fact, dim, key).withColumn(marker, F.lit(True)))
        flagged = flagged.join(orphans, key, "left")
        failures.append(
            F.when(
                F.col(key).isNull() | F.col(marker),
                F.struct(
                    F.lit(dimension).alias("dimension"),
                    F.when(F.col(key).isNull(), F.lit("null_key")).otherwise(F.lit("no_match")).alias("reason"),
                    F.col(key).cast("bigint").alias("key_value"),
                ),
            )
        )
    failed = flagged.select("InvoiceLineId", "InvoiceId", "LoadedAt", F.filter(F.array(*failures), lambda f: f.isNotNull()).alias("_f"))
    exploded = failed.where(F.size("_f") > 0).select("InvoiceLineId", "InvoiceId", "LoadedAt", F.explode("_f").alias("f"))
    return exploded.select("InvoiceLineId", "InvoiceId", "LoadedAt", "f.dimension", "f.reason", "f.key_value")


def duplicate_fact_rows(fact: DataFrame) -> DataFrame:
    """Distinct fact rows occurring at least twice, with their number of copies."""
    return (
        fact.groupBy(*FACT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def redelivered_invoice_lines(fact: DataFrame) -> DataFrame:
    """Invoice lines present in two or more differing rows, with load times and measure changes."""
    distinct_rows = fact.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_line = distinct_rows.groupBy("InvoiceLineId").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("LoadedAt").alias("first_loaded"),
        F.max("LoadedAt").alias("last_loaded"),
        (F.count_distinct(F.struct("Quantity", "LineTotal")) > 1).alias("measures_changed"),
    )
    return per_line.where(F.col("versions") >= 2)


def latest_deliveries(fact: DataFrame) -> DataFrame:
    """One row per InvoiceLineId: the delivery ranking highest by ``DELIVERY_PRECEDENCE``.

    NULL ranks lowest; rows still tied are identical.  The choice is a
    ``max`` over a struct, a mergeable aggregate, so each task forwards one
    candidate per line and no line's deliveries are gathered in one place.
    """
    return resolve_latest(fact.select(*FACT_COLUMNS), ["InvoiceLineId"], DELIVERY_PRECEDENCE)


def write_keyed_table(df: DataFrame, path: str, key: str) -> None:
    """Write ``df`` as Parquet, rows of one key together and sorted by key, replacing ``path``."""
    df.repartition(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def report_reconciliation(star: Star) -> DataFrame:
    """Rows kept and dropped, units, revenue and rounded totals of each report against the fact.

    All figures come from one grouping-sets pass over the fact (totals per
    join key), joined to each report's dimension.
    """
    totals = key_totals(star.fact)
    built = build_reports(star, totals, precision=24)
    grand = totals["all"]
    all_rows = grand.agg(F.coalesce(F.sum("rows"), F.lit(0))).scalar()

    def kept_through(slice_: DataFrame, key: str, dim: DataFrame) -> DataFrame:
        return slice_.join(dim.select(key), key, "inner").agg(
            F.sum("rows").cast("bigint").alias("kept_rows"),
            F.sum("Quantity").cast("bigint").alias("units"),
            F.sum("LineTotal").cast(AMOUNT).alias("amount"),
        )

    fact_row = grand.agg(
        F.sum("rows").cast("bigint").alias("kept_rows"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.sum("LineTotal").cast(AMOUNT).alias("amount"),
        cents(F.sum("LineTotal"), 24).alias("rounded_total"),
    )
    rows = [fact_row.select(F.lit("fact_sales").alias("report"), "*")]
    through = {
        "sales_by_customer": ("customer", "CustomerKey", star.customer),
        "sales_by_customer_country": ("customer", "CustomerKey", star.customer),
        "sales_by_genre": ("track", "TrackKey", star.track),
        "sales_by_artist": ("track", "TrackKey", star.track),
        "sales_by_billing_country": ("billing", "BillingLocationKey", star.billing),
    }
    for report, (grain, key, dim) in through.items():
        kept = kept_through(totals[grain], key, dim)
        rounded_total = built[report].agg(F.sum("Amount").cast("decimal(24,2)")).scalar()
        rows.append(kept.select(F.lit(report).alias("report"), "*", rounded_total.alias("rounded_total")))
    stacked = reduce(DataFrame.unionByName, rows)
    return stacked.select(
        "report",
        F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("kept_rows"),
        (all_rows - F.coalesce("kept_rows", F.lit(0))).cast("bigint").alias("dropped_rows"),
        "units",
        "amount",
        "rounded_total",
    )


def invoice_consistency_check(fact: DataFrame) -> DataFrame:
    """Invoices whose lines disagree on customer, date or billing location (NULL a value of its own).

    The fact is first reduced to its distinct (InvoiceId, CustomerKey,
    DateKey, BillingLocationKey) combinations with their line counts, which
    map-side aggregation brings close to one row per invoice.  Only invoices
    with several combinations can disagree.  Their values are counted in
    sorted rows, which takes less memory than distinct counts: these would
    hold every row once per counted column.
    """
    keys = ["CustomerKey", "DateKey", "BillingLocationKey"]
    combos = fact.groupBy("InvoiceId", *keys).agg(F.count(F.lit(1)).alias("n"))
    several = combos.withColumn("combos", F.count(F.lit(1)).over(Window.partitionBy("InvoiceId"))).where("combos > 1")

    def values(c: str) -> Column:
        """1 in one row of each value of ``c`` in the invoice, 0 in the others."""
        return (F.row_number().over(Window.partitionBy("InvoiceId", c).orderBy("n")) == 1).cast("bigint")

    firsts = several.select("InvoiceId", "n", *(values(c).alias(c) for c in keys))
    per_invoice = firsts.groupBy("InvoiceId").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum("CustomerKey").alias("customer_keys"),
        F.sum("DateKey").alias("date_keys"),
        F.sum("BillingLocationKey").alias("billing_keys"),
    )
    return per_invoice.where(
        (F.col("customer_keys") > 1) | (F.col("date_keys") > 1) | (F.col("billing_keys") > 1)
    )


def attribute_spelling_variants(star: Star) -> DataFrame:
    """Stored values of grouping attributes sharing a folded form with another stored value."""
    sources = [
        ("customer_country", star.customer, "Country"),
        ("billing_country", star.billing, "Country"),
        ("genre", star.track, "GenreName"),
        ("artist", star.track, "ArtistName"),
    ]
    values = reduce(
        DataFrame.unionByName,
        [
            df.where(F.col(c).isNotNull())
            .groupBy(F.col(c).alias("variant"))
            .agg(F.count(F.lit(1)).alias("dim_rows"))
            .select(F.lit(attr).alias("attribute"), "variant", "dim_rows")
            for attr, df, c in sources
        ],
    )
    folded = values.withColumn("normalized", fold_text("variant"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("attribute", "normalized"))
    return (
        folded.withColumn("_spellings", spellings)
        .where(F.col("_spellings") >= 2)
        .select("attribute", "normalized", "variant", "dim_rows")
    )


def write_by_year(rows: DataFrame, path: str) -> None:
    """Write ``rows`` into one folder per Year (NULL in its own), replacing ``path``.

    Rows are range-partitioned on (Year, DateKey, InvoiceLineId): each task
    writes a contiguous stretch of days, so it touches few year folders, and a
    day holding many rows is still split between tasks.  Files come out
    ordered by date, which keeps their min/max statistics selective.
    """
    ranged = rows.repartitionByRange("Year", "DateKey", "InvoiceLineId")
    ranged.write.mode("overwrite").partitionBy("Year").parquet(path)


def with_sale_year(star: Star) -> DataFrame:
    """Every fact row unchanged, plus the calendar Year of its DateKey (NULL when unknown)."""
    return star.fact.join(star.date.select("DateKey", "Year"), "DateKey", "left").select(*FACT_COLUMNS, "Year")


DUPLICATE_FACT_ROWS_SQL = """
SELECT InvoiceLineId, InvoiceId, CustomerKey, TrackKey, DateKey, BillingLocationKey, Quantity, UnitPrice,
       LineTotal, LoadedAt, CAST(COUNT(*) AS BIGINT) AS copies
FROM fact_sales
GROUP BY ALL HAVING COUNT(*) >= 2
"""

REDELIVERED_INVOICE_LINES_SQL = """
WITH d AS (SELECT *, COUNT(*) AS n FROM fact_sales GROUP BY ALL)
SELECT InvoiceLineId, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS versions,
       MIN(LoadedAt) AS first_loaded, MAX(LoadedAt) AS last_loaded,
       COUNT(DISTINCT {'q': Quantity, 'a': LineTotal}) > 1 AS measures_changed
FROM d GROUP BY InvoiceLineId HAVING COUNT(*) >= 2
"""

DEDUPLICATED_FACT_SQL = """
SELECT InvoiceLineId, InvoiceId, CustomerKey, TrackKey, DateKey, BillingLocationKey, Quantity, UnitPrice,
       LineTotal, LoadedAt
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY InvoiceLineId ORDER BY
        LoadedAt DESC NULLS LAST, LineTotal DESC NULLS LAST, Quantity DESC NULLS LAST,
        InvoiceId DESC NULLS LAST, CustomerKey DESC NULLS LAST, TrackKey DESC NULLS LAST,
        DateKey DESC NULLS LAST, BillingLocationKey DESC NULLS LAST, UnitPrice DESC NULLS LAST) AS rn
      FROM fact_sales)
WHERE rn = 1
"""

INVOICE_CONSISTENCY_CHECK_SQL = """
SELECT * FROM (
  SELECT InvoiceId, CAST(COUNT(*) AS BIGINT) AS lines,
    CAST(COUNT(DISTINCT CustomerKey) + MAX(CASE WHEN CustomerKey IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS customer_keys,
    CAST(COUNT(DISTINCT DateKey) + MAX(CASE WHEN DateKey IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS date_keys,
    CAST(COUNT(DISTINCT BillingLocationKey) + MAX(CASE WHEN BillingLocationKey IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS billing_keys
  FROM fact_sales GROUP BY InvoiceId)
WHERE customer_keys > 1 OR date_keys > 1 OR billing_keys > 1
"""

_ORPHAN_COUNTS = """
  SELECT 'fact_sales' AS table_name, 'null_{k}' AS check_name, COUNT(*) FILTER (WHERE f.{k} IS NULL) AS violations FROM fact_sales f
  UNION ALL SELECT 'fact_sales', 'orphan_{k}', COUNT(*) FILTER (WHERE f.{k} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{k} = f.{k})) FROM fact_sales f
  UNION ALL SELECT '{d}', 'null_key', COUNT(*) FILTER (WHERE {k} IS NULL) FROM {d}
  UNION ALL SELECT '{d}', 'duplicate_key', COALESCE(SUM(n) FILTER (WHERE n > 1), 0) FROM (SELECT {k}, COUNT(*) AS n FROM {d} WHERE {k} IS NOT NULL GROUP BY {k})
"""

STAR_INPUT_CHECK_SQL = (
    "SELECT table_name, check_name, CAST(violations AS BIGINT) AS violations FROM (\n"
    + "  UNION ALL\n".join(_ORPHAN_COUNTS.format(k=k, d=d) for d, k in DIMENSION_KEYS.items())
    + """  UNION ALL SELECT 'fact_sales', 'null_measure', COUNT(*) FILTER (WHERE Quantity IS NULL OR LineTotal IS NULL) FROM fact_sales
  UNION ALL SELECT 'fact_sales', 'duplicate_row', (SELECT COUNT(*) FROM fact_sales) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fact_sales)))
"""
)

UNMATCHED_FACT_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT InvoiceLineId, InvoiceId, LoadedAt, '{name}' AS dimension,
       CASE WHEN f.{k} IS NULL THEN 'null_key' ELSE 'no_match' END AS reason, CAST(f.{k} AS BIGINT) AS key_value
FROM fact_sales f WHERE f.{k} IS NULL OR NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{k} = f.{k})"""
    for name, d, k in (
        ("customer", "dim_customer", "CustomerKey"),
        ("track", "dim_track", "TrackKey"),
        ("date", "dim_date", "DateKey"),
        ("billing_location", "dim_billing_location", "BillingLocationKey"),
    )
)

REPORT_RECONCILIATION_SQL = """
WITH a AS (SELECT COUNT(*) AS n FROM fact_sales),
k AS (
  SELECT 'fact_sales' AS report, COUNT(*) AS kept_rows, SUM(Quantity) AS units, SUM(LineTotal) AS amount,
         CAST(SUM(LineTotal) AS DECIMAL(24,2)) AS rounded_total FROM fact_sales
  UNION ALL SELECT 'sales_by_customer', COUNT(*), SUM(f.Quantity), SUM(f.LineTotal),
         (SELECT SUM(Amount) FROM (SELECT CAST(SUM(f2.LineTotal) AS DECIMAL(14,2)) AS Amount FROM fact_sales f2
          JOIN dim_customer c2 ON c2.CustomerKey = f2.CustomerKey GROUP BY c2.CustomerId, c2.FirstName, c2.LastName, c2.Country))
    FROM fact_sales f JOIN dim_customer c ON c.CustomerKey = f.CustomerKey
  UNION ALL SELECT 'sales_by_customer_country', COUNT(*), SUM(f.Quantity), SUM(f.LineTotal),
         (SELECT SUM(Amount) FROM (SELECT CAST(SUM(f2.LineTotal) AS DECIMAL(14,2)) AS Amount FROM fact_sales f2
          JOIN dim_customer c2 ON c2.CustomerKey = f2.CustomerKey GROUP BY c2.Country))
    FROM fact_sales f JOIN dim_customer c ON c.CustomerKey = f.CustomerKey
  UNION ALL SELECT 'sales_by_genre', COUNT(*), SUM(f.Quantity), SUM(f.LineTotal),
         (SELECT SUM(Amount) FROM (SELECT CAST(SUM(f2.LineTotal) AS DECIMAL(14,2)) AS Amount FROM fact_sales f2
          JOIN dim_track t2 ON t2.TrackKey = f2.TrackKey GROUP BY t2.GenreName))
    FROM fact_sales f JOIN dim_track t ON t.TrackKey = f.TrackKey
  UNION ALL SELECT 'sales_by_artist', COUNT(*), SUM(f.Quantity), SUM(f.LineTotal),
         (SELECT SUM(Amount) FROM (SELECT CAST(SUM(f2.LineTotal) AS DECIMAL(14,2)) AS Amount FROM fact_sales f2
          JOIN dim_track t2 ON t2.TrackKey = f2.TrackKey GROUP BY t2.ArtistName))
    FROM fact_sales f JOIN dim_track t ON t.TrackKey = f.TrackKey
  UNION ALL SELECT 'sales_by_billing_country', COUNT(*), SUM(f.Quantity), SUM(f.LineTotal),
         (SELECT SUM(Amount) FROM (SELECT CAST(SUM(f2.LineTotal) AS DECIMAL(14,2)) AS Amount FROM fact_sales f2
          JOIN dim_billing_location b2 ON b2.BillingLocationKey = f2.BillingLocationKey GROUP BY b2.Country))
    FROM fact_sales f JOIN dim_billing_location b ON b.BillingLocationKey = f.BillingLocationKey)
SELECT report, CAST(kept_rows AS BIGINT) AS kept_rows, CAST(a.n - kept_rows AS BIGINT) AS dropped_rows,
       CAST(units AS BIGINT) AS units, CAST(amount AS DECIMAL(28,4)) AS amount,
       CAST(rounded_total AS DECIMAL(24,2)) AS rounded_total
FROM k, a
"""

FACT_EXPORT_BY_YEAR_SQL = """
SELECT d.Year, CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(f.LineTotal) AS DECIMAL(28,4)) AS amount
FROM fact_sales f LEFT JOIN dim_date d ON d.DateKey = f.DateKey
GROUP BY d.Year
"""

_UNICODE_SPACE = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"

ATTRIBUTE_SPELLING_VARIANTS_SQL = f"""
WITH v AS (
  SELECT 'customer_country' AS attribute, Country AS variant, COUNT(*) AS dim_rows FROM dim_customer WHERE Country IS NOT NULL GROUP BY Country
  UNION ALL SELECT 'billing_country', Country, COUNT(*) FROM dim_billing_location WHERE Country IS NOT NULL GROUP BY Country
  UNION ALL SELECT 'genre', GenreName, COUNT(*) FROM dim_track WHERE GenreName IS NOT NULL GROUP BY GenreName
  UNION ALL SELECT 'artist', ArtistName, COUNT(*) FROM dim_track WHERE ArtistName IS NOT NULL GROUP BY ArtistName),
n AS (SELECT *, regexp_replace(lower(nfc_normalize(variant)), '^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$', '', 'g') AS normalized FROM v)
SELECT attribute, normalized, variant, CAST(dim_rows AS BIGINT) AS dim_rows
FROM (SELECT *, COUNT(*) OVER (PARTITION BY attribute, normalized) AS spellings FROM n)
WHERE spellings >= 2
"""


def revenue_overcount_by_month(star: Star) -> DataFrame:
    """Per sale month: revenue over every delivered row, over one row per invoice
    line (latest delivery winning), and the difference.

    The reports count every delivered row, so repeated and re-delivered lines
    inflate them; this shows by how much.  Rows need a calendar date (the
    clean row's date decides its month); sums skip NULLs.
    """
    months = star.date.select("DateKey", "Year", "Month")
    delivered = aggregate_star(
        star.fact, [Dim(months, "DateKey", ("Year", "Month"), early=True)], by=["Year", "Month"],
        measures=[revenue("delivered_amount")],
    )
    clean = aggregate_star(
        latest_deliveries(star.fact), [Dim(months, "DateKey", ("Year", "Month"), early=True)], by=["Year", "Month"],
        measures=[revenue("clean_amount")],
    )
    both = delivered.join(clean, ["Year", "Month"], "full")
    return both.select(
        "Year",
        "Month",
        "delivered_amount",
        "clean_amount",
        (F.coalesce("delivered_amount", F.lit(0)) - F.coalesce("clean_amount", F.lit(0))).cast(AMOUNT).alias("overcount"),
    )


REVENUE_OVERCOUNT_BY_MONTH_SQL = f"""
WITH clean AS ({DEDUPLICATED_FACT_SQL}),
a AS (SELECT d.Year, d.Month, SUM(f.LineTotal) AS delivered_amount FROM fact_sales f JOIN dim_date d ON d.DateKey = f.DateKey GROUP BY 1, 2),
b AS (SELECT d.Year, d.Month, SUM(c.LineTotal) AS clean_amount FROM clean c JOIN dim_date d ON d.DateKey = c.DateKey GROUP BY 1, 2)
SELECT COALESCE(a.Year, b.Year) AS Year, COALESCE(a.Month, b.Month) AS Month,
       CAST(a.delivered_amount AS DECIMAL(28,4)) AS delivered_amount, CAST(b.clean_amount AS DECIMAL(28,4)) AS clean_amount,
       CAST(COALESCE(a.delivered_amount, 0) - COALESCE(b.clean_amount, 0) AS DECIMAL(28,4)) AS overcount
FROM a FULL JOIN b ON a.Year = b.Year AND a.Month = b.Month
"""

"""The star's five tables, read lazily and checked against their schemas.

A ``Star`` only opens the tables a report touches.  Opening a Parquet table
reads file footers, not data; the reports' column selections and filters
are pushed into the scans by Catalyst.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cadenza.schema import FACT_SALES, conform


def table_path(root: str, name: str, layout: str = "{root}/{name}.parquet") -> str:
    """Location of table ``name`` under ``root``; a file or a folder of files."""
    return layout.format(root=root.rstrip("/"), name=name)


def read_table(
    spark: SparkSession, root: str, name: str, *, layout: str = "{root}/{name}.parquet"
) -> DataFrame:
    """Read one star table from Parquet and check the schema its files have now."""
    return conform(spark.read.parquet(table_path(root, name, layout)), name)


def read_catalog_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read one star table registered in the Spark catalog, checked the same way."""
    qualified = f"{database}.{name}" if database else name
    return conform(spark.table(qualified), name)


class Star:
    """The fact table and its four dimensions, opened on first use.

    ``Star(spark, root)`` reads ``root/<table>.parquet``;
    ``Star(spark, database="dw")`` reads catalog tables instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        database: str | None = None,
        layout: str = "{root}/{name}.parquet",
    ) -> None:
        if root is None and database is None:
            raise ValueError("give a root folder or a catalog database")
        self.spark = spark
        self.root = root
        self.database = database
        self.layout = layout

    def table(self, name: str) -> DataFrame:
        if self.root is None and self.database is None:
            raise ValueError(f"this star was built without {name}")
        if self.root is not None:
            return read_table(self.spark, self.root, name, layout=self.layout)
        return read_catalog_table(self.spark, name, self.database)

    @cached_property
    def fact(self) -> DataFrame:
        return self.table("fact_sales")

    @cached_property
    def customer(self) -> DataFrame:
        return self.table("dim_customer")

    @cached_property
    def track(self) -> DataFrame:
        return self.table("dim_track")

    @cached_property
    def date(self) -> DataFrame:
        return self.table("dim_date")

    @cached_property
    def billing(self) -> DataFrame:
        return self.table("dim_billing_location")

    #: The fact with its sale ``Year`` partition column, when read from a
    #: year-partitioned layout (see :meth:`with_year_partitioned_fact`).
    fact_by_year: DataFrame | None = None

    def with_year_partitioned_fact(self, path: str) -> "Star":
        """Read the fact from a folder partitioned by sale Year, such as the
        export of ``fact_export_by_year``.

        Year must be the calendar year of each row's DateKey, NULL when the
        DateKey is NULL or not in the calendar.  Reports that filter on the
        calendar then add a Year predicate, so Spark skips the other years'
        folders entirely.
        """
        with_year = StructType([*FACT_SALES.fields, StructField("Year", IntegerType())])
        raw = self.spark.read.schema(with_year).parquet(path)
        self.__dict__["fact"] = conform(raw, "fact_sales")
        self.fact_by_year = raw
        return self

    def fact_for_years(self, first: int | None, last: int | None, undated: bool = False) -> DataFrame:
        """The fact, limited to sale years ``first``..``last`` when it is year-partitioned.

        Each bound is optional.  With ``undated``, rows outside the calendar
        (Year NULL) are kept too.  Without a year-partitioned layout this is
        the whole fact; callers still apply their own exact filters.
        """
        if self.fact_by_year is None or (first is None and last is None):
            return self.fact
        year = F.col("Year")
        cond = F.lit(True)
        if first is not None:
            cond = cond & (year >= F.lit(int(first)))
        if last is not None:
            cond = cond & (year <= F.lit(int(last)))
        if undated:
            cond = cond | year.isNull()
        return self.fact_by_year.where(cond).select(*FACT_SALES.fieldNames())

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        *,
        fact: DataFrame | None = None,
        customer: DataFrame | None = None,
        track: DataFrame | None = None,
        date: DataFrame | None = None,
        billing: DataFrame | None = None,
    ) -> "Star":
        """A star over DataFrames already in hand, each checked against its schema."""
        star = cls.__new__(cls)
        star.spark, star.root, star.database, star.layout = spark, None, None, ""
        given = {
            "fact": ("fact_sales", fact),
            "customer": ("dim_customer", customer),
            "track": ("dim_track", track),
            "date": ("dim_date", date),
            "billing": ("dim_billing_location", billing),
        }
        for attr, (name, df) in given.items():
            if df is not None:
                star.__dict__[attr] = conform(df, name)
        return star

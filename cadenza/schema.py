"""Declared schemas of the sales star and checks of inputs against them.

Every report reads its inputs through :func:`conform`, which rejects a table
that lacks a declared column or stores one with another type, and then keeps
only the declared columns.  Nullability is not checked: the loads that feed
the star leave NULLs in most columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_B = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FACT_SALES = _struct(
    ("InvoiceLineId", _B),
    ("InvoiceId", _B),
    ("CustomerKey", _B),
    ("TrackKey", _B),
    ("DateKey", _B),
    ("BillingLocationKey", _B),
    ("Quantity", _I),
    ("UnitPrice", T.DecimalType(10, 2)),
    ("LineTotal", T.DecimalType(18, 4)),
    ("LoadedAt", T.TimestampNTZType()),
)

DIM_CUSTOMER = _struct(
    ("CustomerKey", _B),
    ("CustomerId", _B),
    ("FirstName", _S),
    ("LastName", _S),
    ("Company", _S),
    ("Email", _S),
    ("City", _S),
    ("State", _S),
    ("Country", _S),
    ("PostalCode", _S),
    ("ValidFrom", _D),
    ("ValidTo", _D),
    ("IsCurrent", T.BooleanType()),
)

DIM_TRACK = _struct(
    ("TrackKey", _B),
    ("TrackId", _B),
    ("TrackName", _S),
    ("AlbumTitle", _S),
    ("ArtistName", _S),
    ("GenreName", _S),
    ("MediaType", _S),
    ("Composer", _S),
    ("Milliseconds", _I),
    ("UnitPrice", T.DecimalType(10, 2)),
)

DIM_DATE = _struct(
    ("DateKey", _B),
    ("Date", _D),
    ("Year", _I),
    ("Quarter", _I),
    ("Month", _I),
    ("MonthName", _S),
    ("DayOfMonth", _I),
    ("DayOfWeek", _I),
    ("DayName", _S),
    ("IsWeekend", T.BooleanType()),
)

DIM_BILLING_LOCATION = _struct(
    ("BillingLocationKey", _B),
    ("Address", _S),
    ("City", _S),
    ("State", _S),
    ("Country", _S),
    ("PostalCode", _S),
)

CLUB_PURCHASES = _struct(
    ("PurchaseId", _B),
    ("CustomerId", _B),
    ("TrackKey", _B),
    ("PurchasedOn", _D),
    ("LineTotal", T.DecimalType(18, 4)),
)

CUSTOMER_CHANGES = _struct(
    ("ChangeId", _B),
    ("CustomerId", _B),
    ("FirstName", _S),
    ("LastName", _S),
    ("Company", _S),
    ("Email", _S),
    ("City", _S),
    ("State", _S),
    ("Country", _S),
    ("PostalCode", _S),
    ("EffectiveFrom", _D),
    ("ReceivedAt", T.TimestampNTZType()),
)

SHOP_CUSTOMERS = _struct(
    ("RecordId", _B),
    ("Shop", _S),
    ("FirstName", _S),
    ("LastName", _S),
    ("BirthDate", _D),
    ("Email", _S),
    ("Phone", _S),
    ("City", _S),
    ("Country", _S),
    ("PostalCode", _S),
    ("RegisteredOn", _D),
)

#: Declared schema per table name.
TABLES: dict[str, T.StructType] = {
    "fact_sales": FACT_SALES,
    "dim_customer": DIM_CUSTOMER,
    "dim_track": DIM_TRACK,
    "dim_date": DIM_DATE,
    "dim_billing_location": DIM_BILLING_LOCATION,
    "club_purchases": CLUB_PURCHASES,
    "customer_changes": CUSTOMER_CHANGES,
    "shop_customers": SHOP_CUSTOMERS,
}

#: The key each dimension is joined on from the fact.
DIMENSION_KEYS: dict[str, str] = {
    "dim_customer": "CustomerKey",
    "dim_track": "TrackKey",
    "dim_date": "DateKey",
    "dim_billing_location": "BillingLocationKey",
}


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or holds one with another type."""


def schema_problems(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Describe every declared column that is missing or differently typed."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return problems


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``table``; keep declared columns.

    Raises :class:`SchemaMismatch` naming every problem at once.  Extra
    columns are dropped, so a wider table upstream does not disturb the
    reports.
    """
    declared = TABLES[table]
    problems = schema_problems(df.schema, declared)
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*declared.fieldNames())

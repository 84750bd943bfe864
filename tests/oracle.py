"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "fact_sales",
    "dim_customer",
    "dim_track",
    "dim_date",
    "dim_billing_location",
    "club_purchases",
    "customer_changes",
    "shop_customers",
)


def duck(folder: str):
    """A DuckDB connection with one view per table in ``folder``."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        files = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(folder: str, sql: str) -> list[tuple]:
    con = duck(folder)
    try:
        return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def assert_same(df: DataFrame, folder: str, sql: str, ordered: bool = False) -> None:
    """Spark rows equal DuckDB rows, as multisets or, with ``ordered``, in order."""
    got = rows_of(df)
    want = sql_rows(folder, sql)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"

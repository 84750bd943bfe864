"""Rows of a library SQL constant over Parquet tables of the corpus."""

from __future__ import annotations

import os

import duckdb


def sql_rows(sql: str, folder: str, tables: list[str], columns: str = "*") -> set[tuple]:
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(folder, f"{name}.parquet")
        files = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return set(con.execute(f"SELECT {columns} FROM ({sql})").fetchall())

"""Every report with a fixed answer equals DuckDB's answer from the library's SQL."""

from __future__ import annotations

import os

import pytest

from cadenza.operators import aggregate
from tests.cases import ORACLE_CASES
from tests.oracle import assert_same


@pytest.mark.parametrize("name", sorted(ORACLE_CASES))
def test_matches_duckdb_at_sf001(spark, sf001, name):
    job, sql, ordered = ORACLE_CASES[name]
    assert_same(job(spark, sf001), sf001, sql, ordered)


@pytest.mark.parametrize("name", sorted(ORACLE_CASES))
def test_matches_duckdb_when_dimensions_count_as_large(spark, data_dir, name, monkeypatch):
    """The same answers when every growing dimension is joined after pre-aggregation."""
    monkeypatch.setattr(aggregate, "BROADCAST_DIMENSION_BYTES", -1)
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables beside the scale folders")
    job, sql, ordered = ORACLE_CASES[name]
    assert_same(job(spark, odd), odd, sql, ordered)


@pytest.mark.parametrize("name", sorted(ORACLE_CASES))
def test_matches_duckdb_on_odd_rows(spark, data_dir, name):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables beside the scale folders")
    job, sql, ordered = ORACLE_CASES[name]
    assert_same(job(spark, odd), odd, sql, ordered)

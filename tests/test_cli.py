"""The command-line runner lists the reports and writes one."""

from __future__ import annotations

import os

from cadenza.__main__ import available, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(available())
    assert "sales_by_customer" in listed and "streaming_fact_ingest" in listed


def test_writes_a_report_with_a_parameter(spark, sf0001, scratch):
    out = os.path.join(scratch, "genre_2011")
    assert main(["genre_sales_in_year", sf0001, "--param", "year=2011", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["GenreName", "Amount"]
    assert written.count() > 0

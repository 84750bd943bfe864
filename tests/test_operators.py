"""Operators against brute-force answers on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from cadenza.operators.graph import connected_components
from cadenza.operators.ranking import running_totals, top_k_with_ties
from cadenza.plans.quality import latest_deliveries
from cadenza.schema import FACT_SALES


def test_running_totals_match_a_sorted_scan(spark):
    rnd = random.Random(7)
    # Made-up values with many ties, so buckets and tie-breaks both matter.
    data = [(i, rnd.choice([1, 2, 2, 3, 5, 8, 8, 8, 13]) * 1.0) for i in range(500)]
    df = spark.createDataFrame(data, "id long, v double")
    for descending in (True, False):
        got = running_totals(
            df, "v", descending=descending, tiebreak=["id"], sums={"pos": F.lit(1), "cum": F.col("v")}, buckets=16
        ).collect()
        order = sorted(data, key=lambda r: ((-r[1] if descending else r[1]), r[0]))
        want = {}
        cum = 0.0
        for pos, (i, v) in enumerate(order, start=1):
            cum += v
            want[i] = (pos, cum)
        assert {r.id: (r.pos, r.cum) for r in got} == want


def test_running_totals_on_few_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, 5.0)], "id long, v double")
    assert [tuple(r) for r in running_totals(df, "v", descending=True, tiebreak=["id"], sums={"p": F.lit(1)}).collect()] == [(1, 5.0, 1)]
    empty = spark.createDataFrame([], "id long, v double")
    assert running_totals(empty, "v", descending=True, tiebreak=["id"], sums={"p": F.lit(1)}).count() == 0


def test_top_k_keeps_ties_and_skips_nulls(spark):
    df = spark.createDataFrame(
        [("a", "x", 5), ("a", "y", 5), ("a", "z", 4), ("a", "w", None), ("b", "x", 1)], "g string, k string, v int"
    )
    got = {(r.g, r.k): r.rank for r in top_k_with_ties(df, ["g"], "v", 1).collect()}
    assert got == {("a", "x"): 1, ("a", "y"): 1, ("b", "x"): 1}


def test_latest_delivery_wins_with_nulls_lowest(spark):
    t1, t2 = dt.datetime(2012, 1, 1), dt.datetime(2012, 2, 1)

    def row(line, q, total, loaded):
        return (line, 1, 1, 1, 20120101, 1, q, Decimal("1.00"), None if total is None else Decimal(total), loaded)

    # Made-up deliveries of two lines: a later load wins; on equal loads the larger total wins, NULL lowest.
    data = [
        row(1, 1, "1.0000", t1),
        row(1, 2, "2.0000", t2),
        row(2, 1, None, t1),
        row(2, 3, "0.5000", t1),
        row(2, 3, "0.5000", t1),
    ]
    got = {r.InvoiceLineId: (r.Quantity, r.LineTotal) for r in latest_deliveries(spark.createDataFrame(data, FACT_SALES)).collect()}
    assert got == {1: (2, Decimal("2.0000")), 2: (3, Decimal("0.5000"))}


def test_connected_components_on_a_small_graph(spark):
    edges = spark.createDataFrame([("d", "e"), ("b", "c"), ("a", "b"), ("x", "x"), ("e", "f")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "d", "x": "x"}


def test_upsert_log_compaction_keeps_the_table_and_later_runs(spark, scratch):
    from cadenza.operators.upsert_log import UpsertLog

    schema = "k long, v long, note string"
    log = UpsertLog(spark, f"{scratch}/log", spark.createDataFrame([], schema).schema, ["k"], ["v"])

    def run(seq, rows):
        return log.append(spark.createDataFrame(rows, schema), seq, compact_every=2)

    assert run(0, [(1, 1, "a"), (2, 5, "b")])
    assert run(1, [(1, 3, "c")])  # second run: compaction writes a base
    assert not run(1, [(1, 9, "replayed")])  # a replayed run is skipped
    assert run(2, [(2, 4, "d"), (3, None, "e")])
    assert run(3, [(3, 2, "f")])
    got = {r.k: (r.v, r.note) for r in log.table().collect()}
    assert got == {1: (3, "c"), 2: (5, "b"), 3: (2, "f")}
    assert log.commits().where("base").count() == 2


def test_connected_components_on_a_long_chain(spark):
    # A made-up path of 64 nodes listed from the far end: the least label must travel its whole length.
    names = [f"n{i:02d}" for i in range(64)]
    edges = spark.createDataFrame([(names[i + 1], names[i]) for i in reversed(range(63))], "src string, dst string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {n: "n00" for n in names}


def test_connected_components_keep_a_small_plan_on_long_chains(spark):
    # The size estimate of the result's plan must not grow with the rounds: its digits once doubled in each.
    ids = spark.range(1000)
    groups = connected_components(ids.select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")))
    assert groups.where("component = 0").count() == groups.count() == 1001
    groups.createOrReplaceTempView("chain_groups")
    plan = spark.sql("EXPLAIN COST SELECT * FROM chain_groups").first()[0]
    assert "sizeInBytes" in plan and "EiB" not in plan


def test_a_run_stopped_before_its_marker_leaves_no_trace(spark, scratch):
    from cadenza.operators.upsert_log import UpsertLog

    schema = spark.createDataFrame([], "k long, v long").schema
    log = UpsertLog(spark, f"{scratch}/log", schema, ["k"], ["v"])
    assert log.append(spark.createDataFrame([(1, 1)], schema), 0)
    # A delta written by a run that stopped before committing: present on disk, never referenced.
    spark.createDataFrame([(1, 99), (2, 99)], schema).write.parquet(f"{scratch}/log/deltas/00000000000000000001-stopped")
    assert {tuple(r) for r in log.table().collect()} == {(1, 1)}
    assert log.append(spark.createDataFrame([(2, 5)], schema), 1)
    assert {tuple(r) for r in log.table().collect()} == {(1, 1), (2, 5)}

"""The source report equals its SQL, and the transducer a sorted list."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from cadenza.llm import source_divergence
from cadenza.llm.transducer import Builder, Transducer
from tests.llm.corpus_sql import sql_rows

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def rows(df):
    got = [tuple(r) for r in df.select(COLUMNS).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("cut", [0, 1, 700, None])
def test_joined_ranges_make_one_minimal_transducer(cut):
    rng = random.Random(1)
    terms = sorted({"".join(rng.choices("abcé", k=rng.randint(1, 7))).encode() for _ in range(3000)})
    whole, parts = Builder(), Builder()
    whole.build(terms)
    starts = []
    for own in (terms[:cut], terms[len(terms[:cut]) :]):
        builder = Builder()
        start = builder.build(own)
        starts.append(parts.add(builder.pack(), start))
    transducer = Transducer(parts, parts.join(*starts))
    assert transducer.size == len(terms) and len(transducer.final) == len(whole.states) + 1
    words = [*terms, b"zz", b"ab\xc3", b"aaaaaaaaaaaa"]
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    found = transducer.ordinals(np.frombuffer(b" ".join(words) + b" ", np.uint8), ends - [len(w) for w in words], ends)
    assert found.tolist() == [*range(len(terms)), -1, -1, -1]
    assert [transducer.term(i) for i in range(len(terms))] == terms


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_report_agrees_with_sql(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    want = sql_rows(source_divergence.SOURCE_DIVERGENCE_SQL, folder, ["documents"], ", ".join(COLUMNS))
    assert rows(source_divergence.source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))) == want


def test_several_passes_and_odd_rows_agree_with_sql(spark, scratch, monkeypatch):
    rng = random.Random(2)
    terms = [f"{a}{b}" for a in "abcdÉé你" for b in "xyzÀ"]
    docs = [(" ".join(rng.choices(terms, k=30)), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "", None])) for _ in range(300)]
    docs += [(None, "en", "no text"), ("once " * 50, "fr", "s1"), ("1 2 3", "fr", "s2"), ("ax", "fr", None), *docs[:20], (" ".join(terms * 3000), "en", "s1")]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "text string, lang string, source string, term string, n int")
    table.write.parquet(f"{scratch}/documents.parquet")
    monkeypatch.setattr(source_divergence, "PASS_TERMS", 12)
    monkeypatch.setattr(source_divergence, "RANGE_TERMS", 5)
    want = sql_rows(source_divergence.SOURCE_DIVERGENCE_SQL, scratch, ["documents"], ", ".join(COLUMNS))
    assert rows(source_divergence.source_divergence(table)) == want


def test_shares_do_not_overflow():
    counts = np.array([0, 7, 10**13])
    assert source_divergence.shares(counts, 10**13 + 7, 3).tolist() == [1 + 10**9 * (int(c) + 2) // (10**13 + 13) for c in counts]


def test_empty_table(spark):
    assert not rows(source_divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")))

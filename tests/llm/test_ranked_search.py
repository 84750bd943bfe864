"""The dual-tree search returns what scoring every pair returns."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from cadenza.llm import dual_tree
from tests.llm.corpus_sql import sql_rows

DOCS = "doc_id bigint, text string, n bigint, terms string, item string"


def words(text):
    return [t.lower() if t.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def brute_force(docs, items, k):
    held = [(i, Counter(words(t))) for i, t in docs if words(t)]
    n_docs, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item_id, text in items:
        scores = []
        for doc_id, c in held:
            m = 75 + 25 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in words(text) if t in c)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return out


def rows(df):
    return {tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect()}


def test_all_pairs_agree_with_odd_rows(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(80)] + ["Éa", "éa", "你好", "x9"]
    text = lambda n: " ".join(rng.choices(vocabulary, weights=[1 / (i + 1) for i in range(len(vocabulary))], k=n))
    docs = [(i, text(rng.choice([1, 5, 40]))) for i in range(1500)]
    docs += [(5000, None), (5001, ""), (5002, "--"), (5003, text(20_000)), (None, text(30)), (5004, docs[3][1]), (5005, docs[3][1].upper())]
    items = [(i, text(rng.choice([1, 8, 30]))) for i in range(90)] + [(200, None), (201, ""), (202, "absent"), (None, "w1 w1 w70")]
    got = dual_tree.ranked_documents(
        spark.createDataFrame([(i, t, 1, "a", "b") for i, t in docs], DOCS).repartition(3),
        spark.createDataFrame([(i, t, 2) for i, t in items], "item_id bigint, text string, rank int"),
        k=7,
    )
    assert rows(got) == brute_force(docs, items, 7)


def test_long_items_are_scored_in_whole_numbers():
    weights = np.array([20_000, 5], np.int64)
    trees = dual_tree.item_trees([Counter({0: 10**6, 1: 1}), Counter({1: 2})], weights)
    assert {t.leaves.dtype for t in trees} == {np.dtype(np.int64)}
    search = dual_tree.Search(trees, 2, weights, docs=3, total=9, k=2)
    search.add(np.array([8, 4]), [2, 1], np.array([2, 1]), np.array([0, 1, 1]), np.array([1, 1, 1]))
    two, one = (10**9 // (1000 + 12 * (75 + 25 * n * 3 // 9)) for n in (2, 1))
    assert search.scores.tolist() == [[20_000 * 10**6 * two + 5 * two, 5 * one], [10 * one, 10 * two]]
    assert search.ids.tolist() == [[8, 4], [4, 8]]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert not rows(dual_tree.ranked_documents(docs.limit(0), items)) and not rows(dual_tree.ranked_documents(docs, items.limit(0)))


def test_ranking_agrees_with_sql(spark, sf0001):
    docs, items = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "benchmark"))
    want = sql_rows(dual_tree.RANKED_DOCUMENTS_SQL, sf0001, ["documents", "benchmark"])
    assert rows(dual_tree.ranked_documents(docs, items)) == want

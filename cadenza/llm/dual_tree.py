"""Exact ranked lexical search of many items at once, by pairs of tree nodes.

Items and documents are vectors over the items' terms: an item holds weights,
a document the saturated frequency of each term, and a score is their inner
product.  Both sides are arranged in trees whose nodes hold the greatest value
of each coordinate beneath them, so the product of two nodes' maxima bounds
every score between their leaves.  Where that bound lies below the weakest
kth-best score among a node's items, the whole batch of pairs is skipped; what
is left is scored exactly.

The work in Spark:

1. every text is read once and reduced to its frequencies of the items' terms;
2. the terms' document counts come from one aggregation over these vectors;
3. each task searches its own documents and returns every item's k best;
4. a window picks the k best of those.

Items are few beside the documents.  They are sent to the tasks in blocks of
bounded size, each block being one such search.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.storage import stored

#: Bytes of item text in one block; its terms and weights go to every task.
ITEM_BYTES = 8_000_000
#: Documents searched together, and children of a tree node.
DOCS, FAN_OUT = 512, 8
#: Cells of one dense matrix of items and terms.
CELLS = 4_000_000

_SEPARATORS = bytes(b for b in range(0x80) if not chr(b).isalnum())
_FOLD = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))

#: The ranking in SQL, over tables documents and benchmark with unique ids.
RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
    FROM documents),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS total FROM lengths),
found AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM found, corpus GROUP BY term),
wanted AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
    FROM benchmark),
scores AS (
    SELECT item_id, doc_id,
           sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // total))))::BIGINT AS score
    FROM wanted JOIN found USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus
    GROUP BY item_id, doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII; only A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def _maxima(rows: np.ndarray) -> np.ndarray:
    """Coordinate maxima of each ``FAN_OUT`` rows in turn."""
    return np.maximum.reduceat(rows, np.arange(0, len(rows), FAN_OUT))


@dataclass
class ItemTree:
    """Up to a few hundred items over the terms they hold."""

    items: np.ndarray  # their numbers within the block
    column: np.ndarray  # of each term of the block, or -1
    leaves: np.ndarray  # items x terms: weight times occurrences

    def __post_init__(self):
        self.nodes = _maxima(self.leaves)
        self.top = _maxima(self.nodes)


def item_trees(items: list[Counter], weights: np.ndarray) -> list[ItemTree]:
    """Trees over items (term number -> occurrences); items that share their rarest terms lie together."""
    full = [i for i, own in enumerate(items) if own]
    full.sort(key=lambda i: sorted(((weights[t], t) for t in items[i]), reverse=True))
    trees, at = [], 0
    while at < len(full):
        held: set[int] = set()
        end = at
        while end < len(full) and end - at < FAN_OUT**3 // 2:
            more = held | items[full[end]].keys()
            if end > at and len(more) * (end - at + 1) > CELLS:
                break
            held, end = more, end + 1
        own = np.array(full[at:end])
        columns = np.array(sorted(held))
        column = np.full(len(weights), -1, np.int64)
        column[columns] = np.arange(len(columns))
        # A document's value for a term is below a million, so this bounds every score and sum on the way.
        greatest = max(sum(int(weights[t]) * n for t, n in items[i].items()) for i in own) * 1_000_000
        leaves = np.zeros((len(own), len(columns)), np.float64 if greatest < 2**53 else np.int64)
        for row, i in enumerate(own):
            for t, n in items[i].items():
                leaves[row, column[t]] = n * weights[t]
        trees.append(ItemTree(own, column, leaves))
        at = end
    return trees


class Search:
    """The k best documents of every item among those shown so far."""

    def __init__(self, trees: list[ItemTree], n_items: int, weights: np.ndarray, docs: int, total: int, k: int):
        self.trees, self.docs, self.total, self.k = trees, docs, total, k
        self.rarity = np.argsort(np.argsort(-weights, kind="stable"))
        self.scores = np.zeros((n_items, k), np.int64)
        self.ids = np.full((n_items, k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, lengths: list[int], counts: np.ndarray, term: np.ndarray, tf: np.ndarray) -> None:
        """Documents by id, number of terms, and their ``counts`` entries each of (term, frequency)."""
        usual = np.array([75 + 25 * n * self.docs // self.total for n in lengths], np.int64)
        doc = np.repeat(np.arange(len(ids)), counts)
        value = 1_000_000_000 * tf // (1000 * tf + 12 * usual[doc])
        rarest = np.full(len(ids), len(self.rarity))
        np.minimum.at(rarest, doc, self.rarity[term])
        order = np.argsort(rarest, kind="stable")  # documents that share a rare term lie together
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        by_place = np.argsort(place[doc], kind="stable")
        row, term, value = place[doc][by_place], term[by_place], value[by_place]
        edges = np.searchsorted(row, np.arange(0, len(ids) + DOCS, DOCS))
        for block, (lo, hi) in enumerate(zip(edges, edges[1:])):
            if hi > lo:
                first = block * DOCS
                self._search(ids[order[first : first + DOCS]], row[lo:hi] - first, term[lo:hi], value[lo:hi])

    def _search(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, value: np.ndarray) -> None:
        for tree in self.trees:
            column = tree.column[term]
            held = column >= 0
            leaves = np.zeros((len(ids), tree.leaves.shape[1]), tree.leaves.dtype)
            leaves[row[held], column[held]] = value[held]
            nodes = _maxima(leaves)
            self._pairs(tree, ids, leaves, nodes, _maxima(nodes))

    def _pairs(self, tree: ItemTree, ids: np.ndarray, leaves: np.ndarray, nodes: np.ndarray, top: np.ndarray) -> None:
        kth = self.scores[tree.items, -1]
        starts = np.arange(0, len(kth), FAN_OUT)
        weakest = np.minimum.reduceat(kth, starts)
        over = tree.top @ top.T
        over = (over > 0) & (over >= np.minimum.reduceat(weakest, np.arange(0, len(weakest), FAN_OUT))[:, None])
        bound = np.zeros((len(tree.nodes), len(nodes)), leaves.dtype)
        for i, j in zip(*np.nonzero(over)):
            a, b = slice(i * FAN_OUT, (i + 1) * FAN_OUT), slice(j * FAN_OUT, (j + 1) * FAN_OUT)
            bound[a, b] = tree.nodes[a] @ nodes[b].T
        for j in np.argsort(-bound.max(axis=0), kind="stable"):  # promising documents first: they raise the bar for the rest
            open_nodes = np.flatnonzero((bound[:, j] > 0) & (bound[:, j] >= weakest))
            if not len(open_nodes):
                continue
            rows = (open_nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            rows = rows[rows < len(kth)]
            span = slice(j * FAN_OUT, (j + 1) * FAN_OUT)
            found = (tree.leaves[rows] @ leaves[span].T).astype(np.int64)
            better = ((found > 0) & (found >= kth[rows, None])).any(axis=1)
            if better.any():
                rows, found = rows[better], found[better]
                self._keep(tree.items[rows], found, ids[span])
                kth[rows] = self.scores[tree.items[rows], -1]
                weakest = np.minimum.reduceat(kth, starts)

    def _keep(self, items: np.ndarray, found: np.ndarray, ids: np.ndarray) -> None:
        scores = np.concatenate([self.scores[items], found], axis=1)
        docs = np.concatenate([self.ids[items], np.broadcast_to(ids, found.shape)], axis=1)
        best = np.lexsort((docs, -scores))[:, : self.k]
        self.scores[items] = np.take_along_axis(scores, best, 1)
        self.ids[items] = np.take_along_axis(docs, best, 1)

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(item, document, score) of all scores above zero."""
        item, at = np.nonzero(self.scores)
        return item, self.ids[item, at], self.scores[item, at]


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Of each document with a term: its number of terms, and how often it holds those of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            ids, lengths, held, tf = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = terms(text.as_py())
                if words:
                    found = [(numbers[w], n) for w, n in Counter(words).items() if w in numbers]
                    ids.append(doc_id)
                    lengths.append(len(words))
                    held.append([t for t, _ in found])
                    tf.append([n for _, n in found])
            columns = [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(tf, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "tf"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, n bigint, terms array<int>, tf array<int>")


def _block_best(vectors: DataFrame, items: list[Counter], vocabulary_size: int, k: int) -> DataFrame | None:
    docs, total = vectors.agg(F.count("*"), F.sum("n")).first()
    if not docs:
        return None
    weights = np.zeros(vocabulary_size, np.int64)
    for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the items' own terms
        weights[term] = math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1)))
    shared = vectors.sparkSession.sparkContext.broadcast((item_trees(items, weights), weights))
    n_items = len(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, weights = shared.value
        search = Search(trees, n_items, weights, docs, total, k)
        for batch in batches:
            held = batch.column("terms")
            counts = np.diff(held.offsets.to_numpy())
            tf = batch.column("tf").flatten().to_numpy().astype(np.int64)
            search.add(batch.column("doc_id").to_numpy(), batch.column("n").to_pylist(), counts, held.flatten().to_numpy(), tf)
        item, doc, score = search.best()
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(doc), pa.array(score)], names=["item", "doc_id", "score"])

    best = vectors.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(run, "item int, doc_id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents of each item: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text.  A term's weight
    falls with the number of documents holding it, its frequency saturates
    the sooner the shorter the document, and repeats in an item count again.
    All scores are exact integers; equal ones go by doc_id.  Documents
    without a score above 0 never appear, so an item may have fewer than
    ``k`` rows, or none if its text is NULL or empty.

    An item that repeats with the same text counts once; one id with several
    texts gets a list for each.  Repeated documents each take a rank.  A
    document without an id counts in the corpus but is never returned.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BYTES)
    id_type = items.schema["item_id"].dataType.simpleString()
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # about ITEM_BYTES
        vocabulary: dict[bytes, int] = {}
        own = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms(r["text"])) for r in rows]
        if not vocabulary:
            continue
        best = _block_best(stored(_vectors(docs, vocabulary), "term-vectors"), own, len(vocabulary), k)
        if best is None:
            break
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"item int, item_id {id_type}")
        best = best.join(names, "item").select("item_id", "rank", "doc_id", "score")
        found = best if found is None else found.unionByName(best)
    if found is None:
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id bigint, score bigint")
    return found

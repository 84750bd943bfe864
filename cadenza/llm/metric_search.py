"""Exact top-k search by inner product with M-trees.

Inner products are turned into distances: with one more component that brings
all stored vectors to the same length, the largest inner product with a query
is the smallest Euclidean distance.  The vectors are dealt evenly to trees of
bounded size.  A tree has two levels of paged nodes: a leaf page holds vectors
with their distances to the page's pivot, and inner pages hold leaf pages with
their covering radii and the distances of their pivots to the parent's.

Queries travel in blocks to every tree.  Each query visits the tree's pages
best first, by the least distance their covering radius allows, and stops when
no page can hold a better row.  Stored distances spare computations twice: a
page whose pivot's distance to its parent already rules it out is skipped
without computing its own, and so are a page's vectors by their distances to
the pivot.  The best rows of all trees are merged at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.storage import stored

#: Vectors per tree, per leaf page, and queries per block.
TREE, PAGE, BLOCK = 8192, 128, 512
_EXACT = 2.0**53


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of float rows holding integers."""
    top = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if top < _EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _nearest(points: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(pivots, each point's pivot): spread-out rows of ``points`` and the nearest of them."""
    pivots = points[np.linspace(0, len(points) - 1, min(n, len(points))).astype(int)]
    return pivots, _distances(points, pivots).argmin(1)


@dataclass
class MTree:
    """Vectors in leaf pages; ``lifted`` are the vectors with the component that gives them equal length."""

    vectors: np.ndarray
    ids: np.ndarray
    length: float

    def __post_init__(self) -> None:
        free = np.maximum(self.length**2 - (self.vectors**2).sum(1), 0)
        lifted = np.hstack([self.vectors, np.sqrt(free)[:, None]])
        _, near = _nearest(lifted, -(-len(lifted) // PAGE))
        order = np.lexsort((self.ids, near))
        starts = np.flatnonzero(np.concatenate([[True], near[order][1:] != near[order][:-1]]))
        edges = [p for a, b in zip(starts, [*starts[1:], len(order)]) for p in range(a, b, PAGE)] + [len(order)]
        self.vectors, self.ids, lifted = self.vectors[order], self.ids[order], lifted[order]
        self.pages = list(zip(edges, edges[1:]))
        self.pivots = np.array([lifted[a:b].mean(0) for a, b in self.pages])
        self.to_pivot = np.concatenate([_distances(lifted[a:b], p[None])[:, 0] for (a, b), p in zip(self.pages, self.pivots)])
        self.radius = np.array([self.to_pivot[a:b].max() for a, b in self.pages])
        self.parents, self.parent = _nearest(self.pivots, max(1, round(len(self.pages) ** 0.5)))
        self.to_parent = np.sqrt(((self.pivots - self.parents[self.parent]) ** 2).sum(1))
        self.slack = 1e-6 * (self.length + 1)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, scores, whether there is such a row) of each query's best ``k`` rows without its own id."""
        n = len(queries)
        best = np.full((n, k), np.iinfo(np.int64).min)
        names = np.zeros((n, k), np.int64)
        filled = np.zeros((n, k), bool)
        lifted = np.hstack([queries, np.zeros((n, 1))])
        squares = (queries**2).sum(1) + self.length**2
        from_parent = _distances(lifted, self.parents)
        bound = np.maximum(np.abs(from_parent[:, self.parent] - self.to_parent) - self.radius, 0)  # by stored distances alone
        exact = np.zeros(bound.shape, bool)
        distance = np.full(bound.shape, np.nan)
        visited = np.zeros(bound.shape, bool)
        open_ = np.arange(n)
        while len(open_):
            page = np.where(visited[open_], np.inf, bound[open_]).argmin(1)
            near = bound[open_, page]
            full = filled[open_].all(1)
            worst = np.sqrt(np.maximum(squares[open_] - 2 * best[open_, -1].astype(float) * full, 0))
            go = ~visited[open_, page] & (~full | (near <= worst + self.slack))
            open_, page, worst = open_[go], page[go], np.where(full, worst, np.inf)[go]
            for p in np.unique(page):
                rows = open_[page == p]
                new = rows[~exact[rows, p]]
                if len(new):  # the page's own distance, then back into the queue
                    distance[new, p] = _distances(lifted[new], self.pivots[p : p + 1])[:, 0]
                    bound[new, p] = np.maximum(bound[new, p], distance[new, p] - self.radius[p])
                    exact[new, p] = True
                rows, limit = rows[exact[rows, p]], worst[page == p]
                ready = bound[rows, p] <= limit + self.slack
                visited[rows[~ready], p] = True
                rows, limit = rows[ready], limit[ready]
                if not len(rows):
                    continue
                visited[rows, p] = True
                a, b = self.pages[p]
                possible = np.abs(distance[rows, p][:, None] - self.to_pivot[a:b]) <= limit[:, None] + self.slack
                some = np.flatnonzero(possible.any(0))
                scores = _products(queries[rows], self.vectors[a:b][some])
                ids = np.broadcast_to(self.ids[a:b][some], scores.shape)
                valid = possible[:, some] & (ids != own[rows][:, None])
                scores = np.concatenate([best[rows], scores], axis=1)
                ids = np.concatenate([names[rows], ids], axis=1)
                valid = np.concatenate([filled[rows], valid], axis=1)
                order = np.lexsort((ids, -scores, ~valid), axis=1)[:, :k]
                best[rows] = np.take_along_axis(scores, order, 1)
                names[rows] = np.take_along_axis(ids, order, 1)
                filled[rows] = np.take_along_axis(valid, order, 1)
        return names, best, filled


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have vec_id (bigint) and vector (array of double holding integers).
    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller
    vec_id, and rows with the query's own vec_id are no candidates.  Identical
    rows count once.  A query meets only vectors of its own length; NULL ids
    and empty or NULL vectors take no part.
    """
    fields = ["vec_id", "vector"]
    usable = "vec_id IS NOT NULL AND size(vector) > 0"
    queries = queries.select(fields).where(usable).distinct().withColumn("dim", F.size("vector"))
    vectors = vectors.select(fields).where(usable).distinct().withColumn("dim", F.size("vector"))
    vectors = stored(vectors, "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    sizes = vectors.groupBy("dim").agg(F.ceil(F.count("*") / TREE).alias("trees"), F.sqrt(F.max(squares)).alias("length"))
    sizes = F.broadcast(sizes)  # one row per vector length
    blocks = stored(queries.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(-(-queries.count() // BLOCK) or 1))), "queries")

    dealt = vectors.join(sizes, "dim").withColumn("tree", F.expr("pmod(xxhash64(vec_id), trees)"))
    number_of_blocks = blocks.select("dim", "block").distinct()
    stored_rows = dealt.join(F.broadcast(number_of_blocks), "dim").select("dim", "tree", "block", "length", "vec_id", "vector", F.lit(False).alias("query"))
    sent = blocks.join(sizes, "dim").withColumn("tree", F.explode(F.expr("sequence(0L, trees - 1)")))
    sent = sent.select("dim", "tree", "block", "length", "vec_id", "vector", F.lit(True).alias("query"))

    def search(rows: pa.Table) -> pa.Table:
        query = rows["query"].to_numpy()
        ids = rows["vec_id"].to_numpy()
        width = rows["dim"][0].as_py()
        flat = rows["vector"].combine_chunks()
        points = np.asarray(flat.flatten(), np.float64).reshape(-1, width)
        if query.all() or not query.any():
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        tree = MTree(points[~query], ids[~query], rows["length"][0].as_py())
        found, scores, filled = tree.search(points[query], ids[query], k)
        asked = np.broadcast_to(ids[query][:, None], found.shape)
        return pa.table({"query_id": asked[filled], "vec_id": found[filled], "score": scores[filled]})

    found = stored_rows.unionByName(sent).groupBy("dim", "tree", "block").applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def as_integers(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and floor(scale * x) of every component; rows with a NULL, NaN or infinite component are left out."""
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select("vec_id", values.alias("vector"))

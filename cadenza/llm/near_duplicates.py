"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A text is the multiset of its shingles (five successive words).  A shingle
weighs more the rarer it is in the corpus, so passages that many documents
share count for less than a document's own words.  Two texts are alike when
their weighted Jaccard similarity (sum of minima over sum of maxima) reaches a
threshold.

1. *Corpus frequencies* of all shingles are added up in a table of fixed size
   indexed by hash: a shingle's count there includes a floor that grows with
   the corpus like the counts themselves, so weights mean the same at any size.
2. *Improved consistent weighted sampling* draws a few samples per text; two
   texts agree on a sample with the probability of their similarity.  Samples
   are grouped into bands, and texts that agree on a band become candidates.
3. *Verification* computes candidates' similarity from their shingles.  Exact
   copies are one text from the start.  In each band every text is compared
   with one pivot; texts that turn out unlike it are then compared with those
   other members of the band that the triangle inequality of the weighted
   Jaccard distance leaves possible, and bit maps that show most of the
   shingles in which two texts differ.  The join looks at the maps of every such pair,
   but only pairs close to the threshold leave it, so a group of thousands of
   copies costs few comparisons per copy, and no link between different texts is lost.
4. Linked texts form classes: the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.hashing import mix, shingles, stream, text_slices, word_hashes
from cadenza.llm.id_filter import among, key_bits
from cadenza.llm.storage import stored
from cadenza.operators.graph import connected_components

WORDS = 5
SLOTS = 2**20
CHUNK = 2**14
BLOCK_CHARS = 3_000_000
SETS = 1000  # texts whose bit maps are made together
LEVELS, LONGS = 4, 8  # bit maps by weight of the shingle, and 64-bit numbers in each
ROUNDING = 1e-4


def _gamma_quantiles() -> np.ndarray:
    """65,536 equally likely values of the Gamma(2, 1) distribution."""
    x = np.concatenate([np.geomspace(1e-5, 1, 200_000), np.linspace(1, 40, 400_000)[1:]])
    return np.interp((np.arange(65536) + 0.5) / 65536, 1 - (1 + x) * np.exp(-x), x)


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """Occurrences of shingles in all texts, added up in ``SLOTS`` slots by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SLOTS, np.int64)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in text_slices(texts, BLOCK_CHARS):
                grams, _, _ = shingles(*word_hashes(texts[lo:hi]), WORDS)
                table += np.bincount((grams & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        yield pack(dict(enumerate(table.reshape(-1, CHUNK))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pack(total)

    def pack(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
        columns = [pa.array(list(chunks), pa.int32()), pa.array([c.tobytes() for c in chunks.values()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["chunk", "counts"])

    ddl = "chunk int, counts binary"
    rows = docs.select("text").mapInArrow(count, ddl).repartition("chunk").mapInArrow(add, ddl).collect()
    out = np.zeros(SLOTS, np.int64)
    for row in rows:
        out[row["chunk"] * CHUNK : (row["chunk"] + 1) * CHUNK] += np.frombuffer(row["counts"], np.int64)
    return out


def shingle_weights(frequencies: np.ndarray, n_docs: int, rarity: float) -> np.ndarray:
    """Weight per slot: 1 for a shingle found once per document, rising with log(1 / frequency) to 1 + ``rarity``."""
    floor = max(1.0, frequencies.sum() / SLOTS)
    share = np.clip(np.maximum(frequencies, floor) / max(n_docs, 1), None, 1.0)
    rarest = min(floor / max(n_docs, 1), 0.5)
    return (1 + rarity * np.log(share) / np.log(rarest)).astype(np.float32)


@dataclass
class Sampler:
    """Improved consistent weighted sampling with ``bands * rows`` samples per text."""

    weights: np.ndarray
    bands: int
    rows: int

    def __post_init__(self) -> None:
        gamma = _gamma_quantiles()
        self.r = gamma.astype(np.float32)
        self.log_c = np.log(gamma).astype(np.float32)
        self.beta = ((np.arange(65536) + 0.5) / 65536).astype(np.float32)
        self.seeds = stream(3, self.bands * self.rows)

    def band_keys(self, grams: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(numbers of the texts that have shingles, their band keys); ``text`` is ascending."""
        order = np.argsort(mix(grams + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), kind="stable")
        new = np.concatenate([[True], (grams[order][1:] != grams[order][:-1]) | (text[order][1:] != text[order][:-1])])
        first = order[new]
        times = np.diff(np.flatnonzero(new), append=len(order)).astype(np.float32)
        back = np.argsort(first)
        at, times = first[back], times[back]
        grams, text = grams[at], text[at]
        log_weight = np.log(times * self.weights[(grams & np.uint64(SLOTS - 1)).astype(np.int64)])
        starts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
        out = np.zeros((len(starts), self.bands), np.uint64)
        for k, seed in enumerate(self.seeds):
            u = (grams ^ seed) * np.uint64(0xD6E8FEB86659FD93)
            u ^= u >> np.uint64(32)
            u *= np.uint64(0xD6E8FEB86659FD93)
            r = self.r[u >> np.uint64(48)]
            beta = self.beta[u >> np.uint64(16) & np.uint64(0xFFFF)]
            step = np.floor(log_weight / r + beta)
            a = self.log_c[u >> np.uint64(32) & np.uint64(0xFFFF)] - r * (step - beta + 1)
            bits = a.view(np.int32).astype(np.int64)
            bits = np.where(bits < 0, bits ^ 0x7FFFFFFF, bits)  # orders like the floats
            name = (grams + step.astype(np.int64).astype(np.uint64) * np.uint64(0xA0761D6478BD642F)) >> np.uint64(32)
            least = np.minimum.reduceat(bits << 32 | name.astype(np.int64), starts)
            band = k // self.rows
            out[:, band] = mix(out[:, band] + (least & 0xFFFFFFFF).astype(np.uint64) + np.uint64(band + 1))
        return text[starts], out


def _signatures(docs: DataFrame, sampler) -> DataFrame:
    """doc_id, text_hash_1 and _2 (equal for equal word sequences) and bands; NULLs for texts without words."""
    factors = stream(4, 2) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in text_slices(texts, BLOCK_CHARS):
                words, counts = word_hashes(texts[lo:hi])
                full = np.flatnonzero(counts)
                hashes = np.zeros((2, hi - lo), np.uint64)
                bands = np.zeros((hi - lo, sampler.value.bands), np.uint64)
                if len(full):
                    first = (np.cumsum(counts) - counts)[full]
                    within = (np.arange(len(words)) - np.repeat(first, counts[full])).astype(np.uint64)
                    for i in range(2):
                        hashes[i, full] = mix(np.add.reduceat(words * (mix(within + factors[i]) | np.uint64(1)), first))
                    grams, text, _ = shingles(words, counts, WORDS)
                    at, keys = sampler.value.band_keys(grams, text)
                    bands[at] = keys
                none = counts == 0
                columns = [pa.array(h.view(np.int64), pa.int64(), mask=none) for h in hashes]
                lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), bands.shape[1]).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo), *columns, lists],
                    names=["doc_id", "text_hash_1", "text_hash_2", "bands"],
                )

    ddl = "doc_id bigint, text_hash_1 bigint, text_hash_2 bigint, bands array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(run, ddl)


def _shingle_sets(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """doc_id and packed sorted 32-bit shingle hashes (as often as they occur) of the documents in the bit map."""
    bits = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            known = np.flatnonzero(ids.is_valid().to_numpy(zero_copy_only=False))
            keep = known[among(bits.value, ids.take(pa.array(known)).to_numpy())]
            texts = batch.column("text").take(pa.array(keep)).to_pylist()
            for lo, hi in text_slices(texts, BLOCK_CHARS):
                grams, text, _ = shingles(*word_hashes(texts[lo:hi]), WORDS)
                edges = np.searchsorted(text, np.arange(hi - lo + 1))
                grams = grams.astype(np.uint32)
                sets = [np.sort(grams[a:b]).tobytes() for a, b in zip(edges, edges[1:])]
                columns = [ids.take(pa.array(keep[lo:hi])), pa.array(sets, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "grams"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, grams binary")


def _difference_maps(sets: DataFrame, weights, rarity: float) -> DataFrame:
    """member, total (the weight of a text's shingles) and maps: for each level of weight, the parities of its shingles by hash.

    Every bit in which two texts' maps differ stands for at least one shingle that they do not share.
    """
    bits = LONGS * 64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SETS):
                own = [np.frombuffer(g.as_buffer(), np.uint32) for g in batch.column("grams").slice(at, SETS)]
                text = np.repeat(np.arange(len(own)), [len(g) for g in own])
                grams = np.concatenate(own).astype(np.int64)
                weight = weights.value[grams & (SLOTS - 1)].astype(np.float64)
                level = np.clip((weight - 1) * LEVELS / (rarity or 1), 0, LEVELS - 1).astype(np.int64)
                place = (text * LEVELS + level) * bits + (grams * bits >> 32)
                odd = np.bincount(place, minlength=len(own) * LEVELS * bits) & 1
                maps = np.packbits(odd.astype(np.uint8)).view(np.int64)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(maps), LEVELS * LONGS).cast(pa.list_(pa.int64()))
                total = pa.array(np.bincount(text, weight, len(own)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, SETS), total, lists], names=["member", "total", "maps"])

    return sets.mapInArrow(run, "member bigint, total double, maps array<bigint>")


def _least_difference(rarity: float) -> Column:
    """Weight of shingles that, by their maps, two texts do not share; the true weight may be higher."""
    bits = [F.bit_count(F.col("maps_a")[i].bitwiseXOR(F.col("maps")[i])) for i in range(LEVELS * LONGS)]
    return sum((1 + rarity * level / LEVELS) * sum(bits[level * LONGS + 1 : (level + 1) * LONGS], bits[level * LONGS]) for level in range(LEVELS))


def weighted_jaccard(a: np.ndarray, b: np.ndarray, weights: np.ndarray) -> float:
    """Similarity of two sorted arrays of shingle hashes, each as often as it occurs."""
    both = np.concatenate([a, b])
    names, index = np.unique(both, return_inverse=True)
    in_a = np.bincount(index[: len(a)], minlength=len(names))
    in_b = np.bincount(index[len(a) :], minlength=len(names))
    weight = weights[names & np.uint32(SLOTS - 1)]
    most = float((weight * np.maximum(in_a, in_b)).sum())
    return float((weight * np.minimum(in_a, in_b)).sum()) / most if most else 0.0


def _similarities(pairs: DataFrame, sets: DataFrame, weights) -> DataFrame:
    """a, b, similarity of each distinct pair of documents."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("grams_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("grams_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = zip(batch.column("grams_a"), batch.column("grams_b"))
            found = [weighted_jaccard(np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32), weights.value) for a, b in own]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())], names=["a", "b", "similarity"])

    joined = pairs.select("a", "b").distinct().join(left, "a").join(right, "b")
    return joined.mapInArrow(run, "a bigint, b bigint, similarity double")


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, bands: int = 10, rows: int = 4, rarity: float = 0.5) -> DataFrame:
    """The class of every document: doc_id and class_id, the smallest doc_id among its near-duplicates.

    A document without near-duplicates is a class of its own, as is one whose
    text is NULL or has no word.  Rows that share a doc_id are one document; a
    row with a NULL doc_id is left out.  Texts of fewer than five words count
    as one shingle.  Links are found with probability 1 - (1 - s**rows)**bands
    at similarity s (0.995 at 0.8), and every found link is verified.
    """
    spark = docs.sparkSession
    frequencies = shingle_frequencies(docs)
    weights = shingle_weights(frequencies, docs.count(), rarity)
    sampler = spark.sparkContext.broadcast(Sampler(weights, bands, rows))
    weight_table = spark.sparkContext.broadcast(weights)
    signed = stored(_signatures(docs.where("doc_id IS NOT NULL"), sampler), "signatures")

    same = ["text_hash_1", "text_hash_2"]
    texts = signed.where(F.col(same[0]).isNotNull()).groupBy(same).agg(F.min("doc_id").alias("member"), F.first("bands").alias("bands"))
    texts = stored(texts, "distinct-texts")
    members = texts.select("member", F.posexplode("bands").alias("band", "key"))
    pivots = members.groupBy("band", "key").agg(F.min("member").alias("pivot"), F.count("*").alias("size")).where("size > 1").drop("size")
    placed = stored(members.join(pivots, ["band", "key"]).where("member <> pivot"), "band-members")

    candidates = placed.select("member").union(placed.select("pivot"))
    sets = stored(_shingle_sets(docs, key_bits(candidates, "member")).dropDuplicates(["doc_id"]), "shingle-sets")
    to_pivot = stored(_similarities(placed.select(F.col("pivot").alias("a"), F.col("member").alias("b")), sets, weight_table), "pivot-links")
    links = to_pivot.where(F.col("similarity") >= threshold).select("a", "b")
    grouped = connected_components(links, "a", "b")

    def labelled(column: str) -> DataFrame:
        return grouped.select(F.col("node").alias(column), F.col("component").alias(f"{column}_class"))

    known = placed.join(to_pivot.select(F.col("a").alias("pivot"), F.col("b").alias("member"), "similarity"), ["pivot", "member"])
    known = known.join(labelled("member"), "member", "left").join(labelled("pivot"), "pivot", "left")
    known = known.select(
        "band", "key", "member", (1 - F.col("similarity")).alias("distance"),
        F.coalesce("member_class", "member").alias("class"),
        F.coalesce("pivot_class", "pivot").alias("pivot_class"),
    )
    known = stored(known.join(_difference_maps(sets, weight_table, rarity), "member"), "band-distances")
    apart = known.where(F.col("class") != F.col("pivot_class")).select("band", "key", F.col("member").alias("a"), F.col("distance").alias("distance_a"), F.col("class").alias("class_a"), F.col("total").alias("total_a"), F.col("maps").alias("maps_a"))
    others = known.select("band", "key", F.col("member").alias("b"), F.col("distance").alias("distance_b"), "class", "total", "maps", (F.col("class") != F.col("pivot_class")).alias("apart"))
    reach = 1 - threshold
    rest = apart.join(others, ["band", "key"]).where(
        (F.col("class_a") != F.col("class"))
        & (~F.col("apart") | (F.col("a") < F.col("b")))
        & (F.abs(F.col("distance_a") - F.col("distance_b")) <= reach + 1e-9)
        & (_least_difference(rarity) <= ((1 - threshold) / (1 + threshold) + ROUNDING) * (F.col("total_a") + F.col("total")))
    )
    more = _similarities(rest, sets, weight_table).where(F.col("similarity") >= threshold).select("a", "b")
    more = stored(more, "other-links")
    if more.limit(1).count():
        grouped = connected_components(links.union(more), "a", "b")

    classes = texts.select(*same, "member").join(grouped, F.col("member") == F.col("node"), "left")
    classes = classes.select(*same, F.coalesce("component", "member").alias("class_id"))
    found = signed.select("doc_id", *same).join(classes, same, "left")
    return found.groupBy("doc_id").agg(F.min(F.coalesce("class_id", "doc_id")).alias("class_id"))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` without the near-duplicates of another row's document; the smallest doc_id of each class stays.

    Rows with a NULL doc_id stay, as do all rows of a document that stays.
    """
    dropped = near_duplicate_classes(docs, **settings).where("doc_id <> class_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)

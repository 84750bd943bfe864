"""Training documents that contain benchmark items, exactly or in edited form.

1. Any four words in order out of five neighbouring ones are a seed, in items
   and documents alike, so a copy keeps seeds even when every fourth word was
   replaced, removed or added.
2. Documents are joined to items on all seeds they share.  A seed's position in
   both says where in the document the item would lie.
3. Smith-Waterman alignment of the item's words with that part of the document
   scores the copy; replaced, missing and added words cost a little each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.hashing import mix, stream, text_slices, word_hashes
from cadenza.llm.id_filter import among, key_bits
from cadenza.llm.storage import stored

WORDS = 5
PATTERNS = [(0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4)]
PENALTY = 0.25
BLOCK_CHARS = 3_000_000


def _grams(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(seed, its text's number, its first word's index in ``words``) by every pattern, ordered by text."""
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))  # words from here to the end of the text
    factors = stream(2, 4) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    grams = [sum(padded[j : j + len(words)] * f for j, f in zip(pattern, factors)) for pattern in PATTERNS]
    keep = np.stack([left > pattern[-1] for pattern in PATTERNS], axis=1)
    at = np.nonzero(keep)[0]
    return mix(np.stack(grams, axis=1)[keep]).view(np.int64), text[at], at


def _seeds(benchmark: DataFrame) -> DataFrame:
    """seed, item_id, position and the item's number of words, for every seed of items of at least ``WORDS`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = word_hashes(batch.column("text").to_pylist())
            grams, item, at = _grams(words, counts)
            long = counts[item] >= WORDS
            grams, item, at = grams[long], item[long], at[long]
            first = np.cumsum(counts) - counts
            columns = [pa.array(grams), batch.column("item_id").take(pa.array(item)), pa.array(at - first[item]), pa.array(counts[item])]
            yield pa.RecordBatch.from_arrays(columns, names=["seed", "item_id", "position", "words"])

    return benchmark.select("item_id", "text").mapInArrow(run, "seed bigint, item_id bigint, position bigint, words bigint")


def _suspects(docs: DataFrame, bits) -> DataFrame:
    """Documents holding seeds of the bit map: doc_id, their words' hashes, the seeds and their positions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in text_slices(texts, BLOCK_CHARS):
                words, counts = word_hashes(texts[lo:hi])
                grams, text, at = _grams(words, counts)
                hit = among(bits.value, grams)
                grams, text, at = grams[hit], text[hit], at[hit]
                own = np.unique(text)
                ends = np.cumsum(counts)
                edges = np.searchsorted(text, np.append(own, hi - lo))
                parts = [words[ends[t] - counts[t] : ends[t]].astype(np.uint32).tobytes() for t in own]
                offsets = pa.array(edges.astype(np.int32))
                columns = [
                    batch.column("doc_id").take(pa.array(own + lo)),
                    pa.array(parts, pa.binary()),
                    pa.ListArray.from_arrays(offsets, pa.array(grams)),
                    pa.ListArray.from_arrays(offsets, pa.array(at - (ends - counts)[text])),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "words", "seeds", "positions"])

    ddl = "doc_id bigint, words binary, seeds array<bigint>, positions array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(run, ddl)


def align(item: np.ndarray, part: np.ndarray, penalty: float = PENALTY) -> float:
    """Smith-Waterman score of two word sequences (1 per equal word, minus ``penalty`` per edit) over the item's length."""
    steps = penalty * np.arange(len(part) + 1)
    row = np.zeros(len(part) + 1)
    best = 0.0
    for word in item:
        scores = np.maximum(row - penalty, 0.0)
        scores[1:] = np.maximum(scores[1:], row[:-1] + np.where(part == word, 1.0, -penalty))
        row = np.maximum.accumulate(scores + steps) - steps  # words of the part without counterpart
        best = max(best, float(row.max()))
    return best / len(item) if len(item) else 0.0


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Documents containing a benchmark item: doc_id, item_id, similarity, first_word (where the copy begins, about).

    ``similarity`` is the alignment score over the item's length: 1 for an
    exact copy, about 0.7 with a quarter of the words replaced or removed, and
    at most about a third for texts that only share phrases.  One row per document and item, for the best copy.  Items of
    fewer than five words are no evidence and never match; NULL texts hold
    nothing; rows with a NULL doc_id or item_id are left out.  Rows that share
    a doc_id are searched each and reported together.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.where("doc_id IS NOT NULL")
    benchmark = benchmark.where("item_id IS NOT NULL")
    seeds = stored(_seeds(benchmark), "seeds")
    suspects = stored(_suspects(docs, context.broadcast(key_bits(seeds, "seed"))), "suspects")

    hits = suspects.select("doc_id", F.explode(F.arrays_zip("seeds", "positions")).alias("hit"))
    hits = hits.select("doc_id", F.col("hit.seeds").alias("seed"), F.col("hit.positions").alias("at")).join(seeds, "seed")
    start = F.col("at") - F.col("position")
    places = hits.select("doc_id", "item_id", "words", start.alias("start"), F.floor(start / F.col("words")).alias("part"))
    places = places.groupBy("doc_id", "item_id", "words", "part").agg(F.min("start").alias("start"), F.max("start").alias("last"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, begin = [], []
            rows = zip(*(batch.column(c) for c in ("text", "item", "start", "last")))
            for text, item_text, start, last in rows:
                item = word_hashes([item_text.as_py()])[0].astype(np.uint32)
                slack = int((1 - threshold) / PENALTY * len(item)) + 2  # more added words than that cost too much
                lo = max(0, start.as_py() - slack)
                part = np.frombuffer(text.as_buffer(), np.uint32)[lo : last.as_py() + len(item) + slack]
                possible = np.isin(item, part).mean() >= threshold
                found.append(align(item, part) if possible else 0.0)
                begin.append(max(0, start.as_py()))
            columns = [batch.column("doc_id"), batch.column("item_id"), pa.array(found, pa.float64()), pa.array(begin, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "similarity", "first_word"])

    texts = suspects.select("doc_id", F.col("words").alias("text"))
    items = benchmark.select("item_id", F.col("text").alias("item"))
    aligned = places.drop("words").join(texts, "doc_id").join(items, "item_id")
    aligned = aligned.select("doc_id", "item_id", "text", "item", "start", "last")
    scored = aligned.mapInArrow(score, "doc_id bigint, item_id bigint, similarity double, first_word bigint")
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("place")))
    found = scored.where(F.col("similarity") >= threshold).groupBy("doc_id", "item_id").agg(best.alias("best"))
    return found.select("doc_id", "item_id", "best.similarity", (-F.col("best.place")).alias("first_word"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows with a NULL doc_id stay."""
    found = contaminated_documents(docs, benchmark, **settings).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)

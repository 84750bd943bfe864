"""Per-document sums of a value that is worked out once per distinct word.

Many text measures are sums over a document's words of a value that depends
on the word alone: its number of tokenizer pieces, or the logarithm of its
corpus count.  Documents hold far more words than the corpus holds distinct
ones, and the distinct ones are too many to broadcast, so the documents'
word frequencies are joined to the values:

1. each task counts the words of a block of documents and deals the distinct
   words, with the frequencies per document, to buckets by the word's hash;
2. one task holds all occurrences of the words of its buckets, works out each
   word's value once, and sends back sums per document;
3. the sums of a block are added up.

The frequencies travel as packed arrays, one row per block and bucket, and a
word has one entry per document at most, so a word found in every document
weighs no more than any other that is.  Memory per task follows the size of a
shuffle partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.hashing import segment_hashes, text_slices

#: Characters of text counted at a time.
BLOCK_CHARS = 6_000_000
BLOCK_DOCS = 60_000

#: (texts, ids) -> (words of each text, numbers to keep for each text, weight of each text in the corpus counts)
Reader = Callable[[list[str], list[int | None]], tuple[list[list[bytes]], list[np.ndarray], np.ndarray]]
#: (distinct words, their corpus counts) -> one array of values per measure
Valuer = Callable[[pa.Array, np.ndarray], list[np.ndarray]]

_ROW = pa.schema(
    [
        ("bucket", pa.int32()),
        ("block", pa.int64()),
        ("words", pa.list_(pa.binary())),
        ("sizes", pa.binary()),
        ("weights", pa.binary()),
        ("docs", pa.binary()),
        ("freqs", pa.binary()),
        ("ids", pa.list_(pa.int64())),
        ("kept", pa.binary()),
    ]
)
_ROW_DDL = (
    "bucket int, block bigint, words array<binary>, sizes binary, weights binary, "
    "docs binary, freqs binary, ids array<bigint>, kept binary"
)
_SUM = pa.schema(
    [
        ("block", pa.int64()),
        ("docs", pa.binary()),
        ("sums", pa.binary()),
        ("ids", pa.list_(pa.int64())),
        ("kept", pa.binary()),
        ("total", pa.float64()),
        ("distinct", pa.int64()),
    ]
)
_SUM_DDL = "block bigint, docs binary, sums binary, ids array<bigint>, kept binary, total double, distinct bigint"


def _binary_hashes(words: pa.Array) -> np.ndarray:
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    out = np.zeros(len(words), np.uint64)
    full = ends[1:] > ends[:-1]
    out[full] = segment_hashes(data, ends[:-1][full], ends[1:][full])
    return out


def _block_rows(words: list[list[bytes]], weight: np.ndarray, buckets: int) -> Iterator[dict]:
    """One row per bucket: its words, and for each word the documents holding it and how often."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    flat = pa.array([w for ws in words for w in ws], pa.binary()).dictionary_encode()
    if not len(flat):
        return
    distinct = flat.dictionary
    n_docs = len(words)
    pair = flat.indices.to_numpy().astype(np.int64) * n_docs + np.repeat(np.arange(n_docs), lengths)
    pair.sort()
    first = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]]))
    freq = np.diff(first, append=len(pair)).astype(np.int32)
    pair = pair[first]
    word, doc = pair // n_docs, (pair % n_docs).astype(np.uint16)
    in_corpus = np.bincount(word, weights=freq * weight[doc], minlength=len(distinct))
    bucket = (_binary_hashes(distinct) % np.uint64(buckets)).astype(np.int64)
    by_bucket = np.argsort(bucket, kind="stable")
    size = np.bincount(word, minlength=len(distinct))
    start = np.cumsum(size) - size
    size_in_order = size[by_bucket]
    moved = np.cumsum(size_in_order) - size_in_order
    take = np.arange(len(pair)) - np.repeat(moved, size_in_order) + np.repeat(start[by_bucket], size_in_order)
    doc, freq = doc[take], freq[take]
    distinct = distinct.take(pa.array(by_bucket))
    edges = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
    pair_edges = np.concatenate([moved, [len(pair)]])[edges]
    for b in np.flatnonzero(np.diff(edges)):
        lo, hi, p, q = edges[b], edges[b + 1], pair_edges[b], pair_edges[b + 1]
        yield {
            "bucket": int(b),
            "words": distinct.slice(lo, hi - lo),
            "sizes": size_in_order[lo:hi].astype(np.int32).tobytes(),
            "weights": in_corpus[by_bucket[lo:hi]].astype(np.int64).tobytes(),
            "docs": doc[p:q].tobytes(),
            "freqs": freq[p:q].tobytes(),
        }


def _count_words(read: Reader, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts, ids = batch.column("text").to_pylist(), batch.column("doc_id")
            for lo, hi in text_slices(texts, BLOCK_CHARS):
                for start in range(lo, hi, BLOCK_DOCS):
                    end = min(hi, start + BLOCK_DOCS)
                    own = ids.slice(start, end - start)
                    words, kept, weight = read([t or "" for t in texts[start:end]], own.to_pylist())
                    rows = list(_block_rows(words, weight, buckets))
                    none = {"words": None, "sizes": None, "weights": None, "docs": None, "freqs": None}
                    rows = [r | {"ids": None, "kept": None} for r in rows]
                    kept = np.asarray(kept, np.float64).tobytes()
                    rows.append(none | {"bucket": block % buckets, "ids": own, "kept": kept})
                    for at in range(0, len(rows), 64):
                        part = rows[at : at + 64]
                        arrays = [_column(part, f, block) for f in _ROW]
                        yield pa.RecordBatch.from_arrays(arrays, schema=_ROW)
                    block += 1

    return run


def _column(rows: list[dict], field: pa.Field, block: int) -> pa.Array:
    if field.name == "block":
        return pa.array([block] * len(rows), pa.int64())
    values = [r[field.name] for r in rows]
    if not pa.types.is_list(field.type):
        return pa.array(values, field.type)
    ends = np.cumsum([0] + [len(v) if v is not None else 0 for v in values])
    offsets = pa.array([None if v is None else int(e) for v, e in zip(values, ends)] + [int(ends[-1])], pa.int32())
    flat = [v for v in values if v is not None]
    return pa.ListArray.from_arrays(offsets, pa.concat_arrays(flat) if flat else pa.array([], field.type.value_type))


def _sum_values(value: Valuer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for i in range(batch.num_rows):
                row = {f: batch.column(f)[i] for f in ("words", "sizes", "weights", "docs", "freqs", "ids", "kept")}
                block = batch.column("block")[i].as_py()
                if row["ids"].is_valid:
                    out = [[block], [None], [None], [row["ids"].as_py()], [row["kept"].as_py()], [None], [None]]
                    yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(out, _SUM)], schema=_SUM)
                else:
                    numbers = [np.frombuffer(row[c].as_py(), t) for c, t in (("sizes", np.int32), ("weights", np.int64), ("docs", np.uint16), ("freqs", np.int32))]
                    rows.append((block, row["words"].values, *numbers))
        if not rows:
            return
        coded = pa.concat_arrays([r[1] for r in rows]).dictionary_encode()
        index = coded.indices.to_numpy()
        counts = np.bincount(index, weights=np.concatenate([r[3] for r in rows]), minlength=len(coded.dictionary))
        values = value(coded.dictionary, counts)
        sums: dict[int, np.ndarray] = {}
        at = 0
        for block, words, sizes, _, docs, freqs in rows:
            word = np.repeat(index[at : at + len(words)], sizes)
            at += len(words)
            need = int(docs.max()) + 1
            held = sums.get(block)
            if held is None or held.shape[1] < need:
                grown = np.zeros((len(values), need))
                if held is not None:
                    grown[:, : held.shape[1]] = held
                held = sums[block] = grown
            for k, v in enumerate(values):
                held[k, :need] += np.bincount(docs, weights=v[word] * freqs, minlength=need)
        totals = [float(counts.sum())], [int((counts > 0).sum())]
        for block, held in sums.items():
            docs = np.flatnonzero(held.any(axis=0))
            out = [[block], [docs.astype(np.uint16).tobytes()], [held[:, docs].tobytes()], [None], [None], *totals]
            totals = [None], [None]
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(out, _SUM)], schema=_SUM)

    return run


def word_sums(docs: DataFrame, read: Reader, value: Valuer) -> DataFrame:
    """Partial sums of ``docs`` (doc_id, text), for ``finish``.

    ``docs`` should be read from storage: blocks are told apart by partition
    and order, which a repeated task must find again.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = docs.select("doc_id", "text").mapInArrow(_count_words(read, 3 * partitions), _ROW_DDL)
    return counted.repartition(partitions, "bucket").mapInArrow(_sum_values(value), _SUM_DDL)


def finish(sums: DataFrame, measures: int, result: Callable[[np.ndarray, np.ndarray], list], schema: pa.Schema, ddl: str) -> DataFrame:
    """One row per document: doc_id, then the columns ``result`` makes of (numbers kept, sums)."""

    def add_up(block: pa.Table) -> pa.Table:
        rows = block.to_pylist()
        own = next(r for r in rows if r["ids"] is not None)
        total = np.zeros((measures, len(own["ids"])))
        for r in rows:
            if r["docs"] is not None:
                at = np.frombuffer(r["docs"], np.uint16)
                total[:, at] += np.frombuffer(r["sums"]).reshape(measures, len(at))
        kept = np.frombuffer(own["kept"]).reshape(-1, len(own["ids"]))
        columns = [own["ids"], *result(kept, total)]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return sums.drop("total", "distinct").groupBy("block").applyInArrow(add_up, ddl)


def corpus_totals(sums: DataFrame) -> tuple[int, int]:
    """(weighted words, distinct words with a positive count) of the whole corpus."""
    row = sums.agg(F.sum("total"), F.sum("distinct")).first()
    return int(row[0] or 0), int(row[1] or 0)

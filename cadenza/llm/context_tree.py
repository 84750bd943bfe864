"""Text probabilities by context-tree weighting over bytes.

A text is its words, ASCII-lower-cased, joined by single spaces and closed by
one end byte.  Every byte is eight binary decisions; for each decision and
each context of the preceding 0 to ``depth`` bytes a Krichevsky-Trofimov
estimate is formed from the counts of the training documents, and the
estimates of all depths are mixed with the weights of context-tree weighting,
which follow from the same counts.  Where a longer context was never met with
a decision, the path ends and the longest one met decides.  The result is a
proper distribution over texts; minus its logarithm is the text's code length.

Every context of the corpus counts, so the tree grows with it and stays on the
cluster:

1. documents are stored in blocks of a few megabytes, and each block lists its
   distinct grams (a byte and its context) and words, with their occurrences
   in training documents.  Grams travel as packed arrays, one per block and
   bucket, since a block has hundreds of thousands;
2. these are added up over all blocks.  A code holds the nearest byte first,
   so the contexts that end in the same two bytes form one branch of the tree,
   which a single task weighs.  Only the trunk above the branches, whose size
   the alphabet bounds, passes through the driver;
3. each block gets back one number per distinct gram and word, and sums them
   over its texts.

Words serve a unigram baseline with add-one smoothing.  A frequent word or
gram has one entry per block, and no task holds all its entries: they stream
past the values of their bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.hashing import mix, segment_hashes, stream, text_slices
from cadenza.llm.storage import stored

END = b"\n"
#: Bytes of text in a block, and characters of it worked on at a time.
BLOCK_BYTES = 16_000_000
SLICE_CHARS = 3_000_000
#: Context bytes that tell the branches of the tree apart.
TRUNK = 2
#: Grams of whole branches weighed at a time.
BRANCH_GRAMS = 400_000
#: A block's table: its texts (``trained`` is set), its grams by bucket, and its words (``word`` is set).
#: A word is two hashes; the end of a text, counted as a word, has 0 in both.
_BLOCK = pa.schema(
    [
        ("block", pa.int64()),
        ("doc_id", pa.int64()),
        ("trained", pa.bool_()),
        ("text", pa.string()),
        ("bucket", pa.int32()),
        ("grams", pa.binary()),
        ("numbers", pa.binary()),
        ("word", pa.int64()),
        ("check", pa.int32()),
        ("n", pa.int64()),
    ]
)
_BLOCK_DDL = "block bigint, doc_id bigint, trained boolean, text string, bucket int, grams binary, numbers binary, word bigint, check int, n bigint"

_SECOND_HASH = stream(8, 256)


def _joined(texts: list[str | None], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes of all texts with ``depth`` end bytes around each, bytes per text with one end, words per text)."""
    words = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
    parts = [b" ".join(w) for w in words]
    pad = END * depth
    data = np.frombuffer(pad + pad.join(parts) + pad, np.uint8)
    return data, np.fromiter(map(len, parts), np.int64, len(parts)) + 1, np.fromiter(map(len, words), np.int64, len(words))


def _grams(data: np.ndarray, lengths: np.ndarray, depth: int) -> np.ndarray:
    """Code of every byte of the texts: the ``depth`` bytes before it, nearest first, then the byte."""
    codes = data[depth:].astype(np.int64)
    for back in range(1, depth + 1):
        codes |= data[depth - back : len(data) - back].astype(np.int64) << 8 * (depth - back + 1)
    gaps = np.repeat(np.arange(len(lengths)) * (depth - 1), lengths)
    return codes[np.arange(len(gaps)) + gaps]


def _word_keys(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of every word, of 64 and 16 bits: enough to tell a billion words apart."""
    inside = np.concatenate([[False], (data != 32) & (data != END[0]), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    second = segment_hashes(_SECOND_HASH[data], edges[0::2], edges[1::2])
    return segment_hashes(data, edges[0::2], edges[1::2]).view(np.int64), (second >> np.uint64(48)).astype(np.int32)


def _packed(values: np.ndarray) -> bytes:
    """The bytes of all values by their place in a value, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _by_bucket(grams: np.ndarray, depth: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(order of sorted grams by bucket, where each bucket starts and ends); contexts alike in their nearest bytes stay together."""
    bucket = (mix((grams >> 8 * max(depth - 3, 1)).view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _bucket_columns(grams: np.ndarray, numbers: np.ndarray, depth: int, buckets: int) -> dict[str, list]:
    order, edges = _by_bucket(grams, depth, buckets)
    grams, numbers = grams[order], numbers[order]
    full = np.flatnonzero(np.diff(edges))
    parts = [slice(edges[b], edges[b + 1]) for b in full]
    return {"bucket": full.tolist(), "grams": [_packed(np.diff(grams[p], prepend=0)) for p in parts], "numbers": [_packed(numbers[p]) for p in parts]}


def _added(keys: np.ndarray, *rest: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, what else belongs to each, and the sum of the last array."""
    keys, at, index = np.unique(keys, return_index=True, return_inverse=True)
    return keys, *(r[at] for r in rest[:-1]), np.bincount(index, weights=rest[-1], minlength=len(keys)).astype(np.int64)


def in_blocks(docs: DataFrame, folds: int, held_out: int, depth: int, buckets: int) -> DataFrame:
    """The texts in blocks, each with its distinct grams and words and their occurrences in training documents."""

    def rows(block: int, length: int, **columns) -> pa.RecordBatch:
        columns["block"] = np.full(length, block)
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(length, f.type) for f in _BLOCK], schema=_BLOCK)

    def entries(block: int, grams: list, words: list) -> Iterator[pa.RecordBatch]:
        by_bucket = _bucket_columns(*_added(*map(np.concatenate, zip(*grams))), depth, buckets)
        yield rows(block, len(by_bucket["bucket"]), **by_bucket)
        word, check, n = _added(*map(np.concatenate, zip(*words)))
        yield rows(block, len(word), word=word, check=check, n=n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, grams, words = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            texts = batch.column("text").to_pylist()
            trained = batch.column("trained").to_numpy(zero_copy_only=False).astype(np.int64)
            for lo, hi in text_slices(texts, SLICE_CHARS):
                data, lengths, n_words = _joined(texts[lo:hi], depth)
                codes = _grams(data, lengths, depth) << 1 | np.repeat(trained[lo:hi], lengths)
                codes.sort()
                first = np.flatnonzero(np.diff(codes >> 1, prepend=-1))
                grams.append((codes[first] >> 1, np.add.reduceat(codes & 1, first)))
                words.append(_added(*_word_keys(data), np.repeat(trained[lo:hi], n_words)))
                words.append((np.zeros(1, np.int64), np.zeros(1, np.int32), trained[lo:hi].sum(keepdims=True)))
                yield rows(block, hi - lo, **{c: batch.column(c).slice(lo, hi - lo) for c in ("doc_id", "trained", "text")})
                size += len(data)
                if size >= BLOCK_BYTES:
                    yield from entries(block, grams, words)
                    block, size, grams, words = block + 1, 0, [], []
        if grams:
            yield from entries(block, grams, words)

    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(fold != held_out, F.lit(True)).alias("trained"), "text")
    return docs.mapInArrow(run, _BLOCK_DDL)


def gram_counts(blocks: DataFrame, buckets: int) -> DataFrame:
    """gram and n, its occurrences in all training documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for grams, numbers in zip(batch.column("grams"), batch.column("numbers")):
                held.append((np.cumsum(_unpacked(grams.as_buffer(), np.int64)), _unpacked(numbers.as_buffer(), np.int64)))
                size += len(held[-1][0])
                if size > 2 * len(held[0][0]) + SLICE_CHARS:
                    held = [_added(*map(np.concatenate, zip(*held)))]
                    size = len(held[0][0])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _added(*map(np.concatenate, zip(*held)))], names=["gram", "n"])

    packed = blocks.where("bucket IS NOT NULL").select("bucket", "grams", "numbers")
    return packed.repartition(buckets, "bucket").mapInArrow(run, "gram bigint, n bigint")


def block_values(blocks: DataFrame, values: DataFrame, buckets: int) -> DataFrame:
    """block, bucket and the packed values of the block's grams there, in their order; ``values`` has bucket, grams, numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, known = None, [], None
        for batch in batches:
            found = []
            for block, bucket, grams, numbers in zip(*(batch.column(c) for c in ("block", "bucket", "grams", "numbers"))):
                keys = np.cumsum(_unpacked(grams.as_buffer(), np.int64))
                if not block.is_valid:  # a bucket's values come before its blocks
                    if bucket.as_py() != current:
                        current, parts = bucket.as_py(), []
                    parts.append((keys, _unpacked(numbers.as_buffer(), np.float32)))
                    known = None
                    continue
                if known is None:
                    all_keys, all_values = map(np.concatenate, zip(*parts))
                    order = np.argsort(all_keys)
                    known = all_keys[order], all_values[order]
                found.append((block.as_py(), current, _packed(known[1][np.searchsorted(known[0], keys)])))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.binary()))], names=["block", "bucket", "packed"])

    wanted = blocks.where("bucket IS NOT NULL").select("block", "bucket", "grams", F.lit(None).cast("binary").alias("numbers"))
    both = wanted.union(values.select(F.lit(None).cast("bigint"), "bucket", "grams", "numbers"))
    both = both.repartition(buckets, "bucket").sortWithinPartitions("bucket", F.col("block").asc_nulls_first())
    return both.mapInArrow(run, "block bigint, bucket int, packed binary")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """log Gamma(x) for x >= 0.5: Stirling's series after shifting x up by six."""
    shift = np.ones_like(x)
    for k in range(6):
        shift *= x + k
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(shift)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """log of the Krichevsky-Trofimov probability of any sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


class Nodes(NamedTuple):
    """Contexts of one depth at one of a byte's eight decisions.

    A key is the context followed by the bits decided before.  ``log_p`` is the
    weighted log probability of all that was counted at and below a node,
    ``weight`` the share of the node's own estimate in it.
    """

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_p: np.ndarray
    weight: np.ndarray

    @property
    def estimate(self) -> np.ndarray:
        """Chance of a one."""
        return (self.ones + 0.5) / (self.zeros + self.ones + 1)


def _leaves(grams: np.ndarray, n: np.ndarray, bit: int) -> tuple[Nodes, np.ndarray]:
    """The deepest nodes at decision ``bit`` and the node of each of the sorted grams."""
    keys = grams >> 8 - bit
    new = np.diff(keys, prepend=-1) != 0
    first = np.flatnonzero(new)
    ones = np.add.reduceat(n * (grams >> 7 - bit & 1), first).astype(np.float64)
    zeros = np.add.reduceat(n, first) - ones
    return Nodes(keys[first], zeros, ones, _log_estimate(zeros, ones), np.ones(len(first))), np.cumsum(new) - 1


def _shorter(nodes: Nodes, bit: int) -> tuple[Nodes, np.ndarray]:
    """The nodes whose contexts lack the farthest byte, and which of them each node belongs to."""
    keys, up = np.unique(nodes.keys >> bit + 8 << bit | nodes.keys & 2**bit - 1, return_inverse=True)
    zeros, ones, below = (np.bincount(up, weights=x, minlength=len(keys)) for x in (nodes.zeros, nodes.ones, nodes.log_p))
    own = _log_estimate(zeros, ones)
    log_p = np.logaddexp(own, below) - np.log(2)
    return Nodes(keys, zeros, ones, log_p, np.exp(own - np.log(2) - log_p)), up


def _climb(nodes: Nodes, bit: int, steps: int) -> list[tuple[Nodes, np.ndarray | None]]:
    """``nodes`` and those of up to ``steps`` bytes less, each with its nodes' places among the next ones."""
    path = []
    for _ in range(steps):
        above, up = _shorter(nodes, bit)
        path.append((nodes, up))
        nodes = above
    return [*path, (nodes, None)]


def _descend(path: list[tuple[Nodes, np.ndarray | None]], passed: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry the chance of a one settled by shorter contexts, and the share left open, down to the path's first nodes."""
    for (nodes, up), (above, _) in zip(path[-2::-1], path[::-1]):
        settled = passed + share * above.estimate
        met = nodes.zeros + nodes.ones > 0
        passed = np.where(met, (passed + share * above.weight * above.estimate)[up], settled[up])
        share = np.where(met, (share * (1 - above.weight))[up], 0.0)
    return passed, share


def branch_tops(grams: np.ndarray, n: np.ndarray, depth: int) -> list[Nodes]:
    """For each decision the nodes where whole branches, given by their sorted grams, meet the trunk."""
    return [_climb(_leaves(grams, n, bit)[0], bit, depth - TRUNK)[-1][0] for bit in range(8)]


def trunk(tops: list[Nodes]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each decision: keys of the branches' tops, what shorter contexts settle there, and the share they leave."""
    out = []
    for bit, nodes in enumerate(tops):
        path = _climb(nodes, bit, TRUNK)
        roots = len(path[-1][0].keys)
        out.append((nodes.keys, *_descend(path, np.zeros(roots), np.ones(roots))))
    return out


def log_probabilities(grams: np.ndarray, n: np.ndarray, depth: int, above: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """log10 probability of each gram's byte in its context; ``grams`` are sorted and make up whole branches."""
    total = np.zeros(len(grams))
    for bit, (keys, passed, share) in enumerate(above):
        leaves, leaf = _leaves(grams, n, bit)
        path = _climb(leaves, bit, depth - TRUNK)
        at = np.searchsorted(keys, path[-1][0].keys)
        passed, share = _descend(path, passed[at], share[at])
        one = passed + share * leaves.estimate
        total += np.log10(np.where(grams >> 7 - bit & 1, one[leaf], 1 - one[leaf]))
    return total


def _branches(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(grams, counts) of whole branches from batches sorted by gram."""
    held: list[np.ndarray] = []
    shift = 8 * (depth - TRUNK + 1)
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(np.array([batch.column("gram").to_numpy(), batch.column("n").to_numpy()]))
        if sum(h.shape[1] for h in held) > BRANCH_GRAMS:
            rows = np.concatenate(held, axis=1)
            cut = int(np.searchsorted(rows[0], rows[0, -1] >> shift << shift))
            if cut:
                yield rows[0, :cut], rows[1, :cut]
            held = [rows[:, cut:]]
    if held:
        yield tuple(np.concatenate(held, axis=1))


def gram_values(grams: DataFrame, depth: int, buckets: int) -> DataFrame:
    """log10 probability of the byte of each gram (gram, n), packed by bucket: bucket, grams, numbers."""
    branch = F.shiftright("gram", 8 * (depth - TRUNK + 1))
    grams = grams.repartition(branch).sortWithinPartitions("gram")

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _branches(batches, depth):
            for bit, nodes in enumerate(branch_tops(keys, n, depth)):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(nodes.keys), bit, np.int32)), *map(pa.array, nodes[:4])], names=["bit", *Nodes._fields[:4]])

    found = grams.mapInArrow(tops, "bit int, keys bigint, zeros double, ones double, log_p double").toArrow().sort_by([("bit", "ascending"), ("keys", "ascending")])
    by_bit = [found.filter(pc.equal(found["bit"], bit)) for bit in range(8)]
    joints = [Nodes(*(t[c].to_numpy() for c in Nodes._fields[:4]), np.ones(len(t))) for t in by_bit]
    above = grams.sparkSession.sparkContext.broadcast(trunk(joints))

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _branches(batches, depth):
            columns = _bucket_columns(keys, log_probabilities(keys, n, depth, above.value).astype(np.float32), depth, buckets)
            yield pa.RecordBatch.from_arrays([pa.array(c, _BLOCK.field(name).type) for name, c in columns.items()], names=list(columns))

    return grams.mapInArrow(values, "bucket int, grams binary, numbers binary")


def text_scores(docs: DataFrame, folds: int = 7, held_out: int = 2, depth: int = 5) -> DataFrame:
    """log10 probability of every text by the context tree, beside an add-one unigram baseline.

    The models learn from all documents whose crc32(doc_id) modulo ``folds``
    is not ``held_out`` (a NULL doc_id counts as training).  Columns: doc_id,
    held_out, n_tokens (words and one end), n_known (tokens met in training),
    train_tokens, base_score, score.  A NULL text counts as empty: one token,
    the end.  Repeated rows are counted and scored as often as they occur.
    Without training documents every decision is even; an empty table gives
    an empty result.  ``depth`` is 2 to 6 bytes.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(in_blocks(docs, folds, held_out, depth, buckets), "text-blocks")
    grams = stored(gram_counts(blocks, buckets), "gram-counts")
    words = blocks.where("word IS NOT NULL")
    counts = stored(words.groupBy("word", "check").agg(F.sum("n").alias("count")), "word-counts")
    totals = counts.agg(F.sum("count"), F.count_if(F.col("count") > 0)).first()
    tokens, distinct = int(totals[0] or 0), int(totals[1])

    known = words.select("block", "word", "check").join(counts, ["word", "check"]).select("block", "word", "count")
    known = known.unionByName(block_values(blocks, gram_values(grams, depth, buckets), buckets), allowMissingColumns=True)

    def score(block: pa.Table, values: pa.Table) -> pa.Table:
        of_words = values.filter(pc.is_valid(values["word"])).sort_by("word")
        word_keys, count = of_words["word"].to_numpy(), of_words["count"].to_numpy()
        ends = count[np.searchsorted(word_keys, 0)]
        own = block["text"].to_pylist()
        words, slices = [], []
        for lo, hi in text_slices(own, SLICE_CHARS):
            data, lengths, n_words = _joined(own[lo:hi], depth)
            codes, index = np.unique(_grams(data, lengths, depth), return_inverse=True)
            slices.append((codes, index.astype(np.int32), np.cumsum(lengths) - lengths))
            seen = count[np.searchsorted(word_keys, _word_keys(data)[0])]
            seen = np.insert(seen, np.cumsum(n_words), ends)  # every text's end follows its words
            first = np.cumsum(n_words + 1) - n_words - 1
            base = np.add.reduceat(np.log10((seen + 1) / (tokens + distinct + 1)), first)
            words.append((n_words + 1, np.add.reduceat((seen > 0).astype(np.int64), first), base))
        all_grams = np.unique(np.concatenate([codes for codes, _, _ in slices]))
        log_p = np.empty(len(all_grams))
        packed = values.filter(pc.is_valid(values["bucket"])).sort_by("bucket")["packed"]
        log_p[_by_bucket(all_grams, depth, buckets)[0]] = np.concatenate([_unpacked(p.as_buffer(), np.float32) for p in packed])
        scores = [np.add.reduceat(log_p[np.searchsorted(all_grams, codes)][index], first) for codes, index, first in slices]
        n_tokens, n_known, base = map(np.concatenate, zip(*words))
        columns = [block["doc_id"], pc.invert(block["trained"]), n_tokens, n_known, np.full(len(own), tokens), base, np.concatenate(scores)]
        return pa.table(columns, names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    ddl = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    texts = blocks.where("trained IS NOT NULL").select("block", "doc_id", "trained", "text")
    known = known.withColumnRenamed("block", "used_in")
    return texts.groupBy("block").cogroup(known.groupBy("used_in")).applyInArrow(score, ddl)

"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

Instead of encoding word by word, a block of text is cut into its pieces, and
the merges are applied to all distinct pieces together, in rank order: an
inverted index leads from each mergeable pair's rank to the places where it
stands, and a merge touches only those places and their neighbours.  Documents
are then put together from their pieces' ids.

Short pieces, nearly all of them, advance side by side in numpy arrays: each
pass applies every piece's lowest-ranked merge.  Long ones, which would need
many passes, go through the index rank by rank.

A worker keeps the ids of pieces it has met, up to a fixed number, so frequent
words are merged once.  Blocks are independent: no data are shuffled.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from cadenza.llm.hashing import small_batches, text_slices
from cadenza.llm.splitting import split

#: Characters of text whose distinct pieces are merged together.
BLOCK_CHARS = 2_000_000
#: Pieces a worker remembers; when more have been met it starts afresh.
REMEMBERED = 200_000
#: Bytes up to which a piece is merged beside others.
SHORT = 48
_NONE = np.int32(2**31 - 1)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> dict[bytes, int]:
    """Ranks from a ``.tiktoken`` file (base64 token, rank); the folder defaults to the environment's TOKENIZER_DIR."""
    lines = (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


class Replay:
    """Encodes sets of pieces by one vocabulary of byte-sequence ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.known: dict[str, tuple[int, ...]] = {}
        self._pairs: dict[tuple[int, int], int | None] = {}
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        splits = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    splits[left << 32 | right] = rank
        self._keys = np.array(sorted(splits), np.int64)
        self._ranks = np.array([splits[k] for k in self._keys.tolist()], np.int32)

    def _merged_all(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of many pairs of neighbours joined, ``_NONE`` where they don't merge."""
        if not len(self._keys):
            return np.full(len(left), _NONE)
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], _NONE)

    def encode(self, pieces: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """The ids of every distinct piece: lowest rank first, leftmost first, as BPE defines it."""
        out: dict[str, tuple[int, ...]] = {}
        short: list[str] = []
        data: list[bytes] = []
        long: list[str] = []
        for piece in pieces:
            own = piece.encode()
            whole = self.ranks.get(own)
            if whole is not None:
                out[piece] = (whole,)
            elif len(own) > SHORT:
                long.append(piece)
            elif own:
                short.append(piece)
                data.append(own)
        for at in range(0, len(short), 100_000):
            out.update(zip(short[at : at + 100_000], self._side_by_side(data[at : at + 100_000])))
        out.update(self._by_index(long))
        return out

    def _side_by_side(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Ids of short pieces; each pass merges the lowest-ranked, leftmost pair of every piece not yet done."""
        out: list[tuple[int, ...]] = [()] * len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        token = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        word = np.repeat(np.arange(len(pieces)), lengths)
        rank = np.full(len(token), _NONE)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self._merged_all(token[inner], token[inner + 1])
        while len(token):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(starts, append=len(token))
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == _NONE
            if done.any():
                ids = token[np.repeat(done, sizes)].tolist()
                ends = np.cumsum(sizes[done]).tolist()
                for name, lo, hi in zip(word[starts[done]].tolist(), [0, *ends], ends):
                    out[name] = tuple(ids[lo:hi])
                left = np.repeat(~done, sizes)
                token, word, rank = token[left], word[left], rank[left]
                lowest, sizes = lowest[~done], sizes[~done]
                if not len(token):
                    break
            places = np.flatnonzero(rank == np.repeat(lowest, sizes))
            places = places[np.concatenate([[True], word[places[1:]] != word[places[:-1]]])]
            token[places] = rank[places]
            kept = np.ones(len(token), bool)
            kept[places + 1] = False
            places -= np.arange(len(places))  # one token fewer for each merge further left
            token, word, rank = token[kept], word[kept], rank[kept]
            rank[places] = _NONE
            for at in (places[places + 1 < len(token)], places[places > 0] - 1):
                at = at[word[at] == word[at + 1]]
                rank[at] = self._merged_all(token[at], token[at + 1])
        return out

    def _merged(self, left: int, right: int) -> int | None:
        """The rank of two neighbouring tokens joined, or None."""
        pair = (left, right)
        if pair not in self._pairs:
            if len(self._pairs) > 2_000_000:
                self._pairs.clear()
            self._pairs[pair] = self.ranks.get(self.tokens[left] + self.tokens[right])
        return self._pairs[pair]

    def _by_index(self, pieces: list[str]) -> dict[str, tuple[int, ...]]:
        """Ids of long pieces, by an index from each rank to the places of its pair."""
        out: dict[str, tuple[int, ...]] = {}
        names: list[str] = []
        starts: list[int] = []
        token: list[int] = []
        word: list[int] = []
        single = [self.ranks[bytes([b])] for b in range(256)]
        for piece in pieces:
            data = piece.encode()
            starts.append(len(token))
            word.extend([len(names)] * len(data))
            names.append(piece)
            token.extend([single[b] for b in data])
        n = len(token)
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        index: dict[int, list[int]] = defaultdict(list)
        merged = self._merged
        for i in range(n - 1):
            if word[i] == word[i + 1]:
                rank = merged(token[i], token[i + 1])
                if rank is not None:
                    index[rank].append(i)
        queue = list(index)
        heapq.heapify(queue)
        while queue:
            rank = heapq.heappop(queue)
            places = index.pop(rank, None)
            if places is None:
                continue
            places.sort()
            waiting = -1  # a word in which this merge made a pair of lower rank, due before the word's next place
            for i in places:
                own = word[i]
                j = after[i]
                if token[i] < 0 or j >= n or word[j] != own or merged(token[i], token[j]) != rank:
                    continue
                if own == waiting:
                    if rank not in index:
                        heapq.heappush(queue, rank)
                    index[rank].append(i)
                    continue
                token[i], token[j] = rank, -1
                k = after[i] = after[j]
                if k < n:
                    before[k] = i
                    if word[k] == own:
                        new = merged(rank, token[k])
                        if new is not None:
                            if new not in index:
                                heapq.heappush(queue, new)
                            index[new].append(i)
                            if new <= rank:
                                waiting = own
                h = before[i]
                if h >= 0 and word[h] == own:
                    new = merged(token[h], rank)
                    if new is not None:
                        if new not in index:
                            heapq.heappush(queue, new)
                        index[new].append(h)
                        if new <= rank:
                            waiting = own
        starts.append(n)
        for name, lo, hi in zip(names, starts, starts[1:]):
            out[name] = tuple([t for t in token[lo:hi] if t >= 0])
        return out

    def encode_texts(self, texts: list[str]) -> Iterator[list[tuple[int, ...]]]:
        """For each text, the ids of its pieces in order."""
        for lo, hi in text_slices(texts, BLOCK_CHARS):
            if len(self.known) > REMEMBERED:
                self.known.clear()
            cut = [split(t) for t in texts[lo:hi]]
            new = set().union(*cut).difference(self.known)
            self.known |= self.encode(new)
            for pieces in cut:
                yield [self.known[p] for p in pieces]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join([self.tokens[i] for i in ids])


_replays: dict[str, Replay] = {}


def _replay(ranks: dict[bytes, int], name: str) -> Replay:
    """The worker's own encoder, kept between tasks for the pieces it remembers."""
    if name not in _replays:
        _replays.clear()
        _replays[name] = Replay(ranks)
    return _replays[name]


def _shared_ranks(spark: SparkSession, ranks: dict[bytes, int]):
    """The vocabulary, of fixed size, sent to each executor once; and a name that tells it from others."""
    name = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    return spark.sparkContext.broadcast(ranks), name


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with the column ``ids`` (array of int): its text's token ids, without special tokens.

    A column already called ids is replaced.  A NULL text counts as empty and has no ids.
    """
    shared, name = _shared_ranks(docs.sparkSession, ranks)
    kept = [f for f in docs.schema.fields if f.name != "ids"]
    columns = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay = _replay(shared.value, name)
        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for lo, hi in text_slices(texts, BLOCK_CHARS):
                ids = [np.fromiter(chain.from_iterable(pieces), np.int32) for pieces in replay.encode_texts(texts[lo:hi])]
                own = [batch.column(c).slice(lo, hi - lo) for c in columns]
                yield pa.RecordBatch.from_arrays([*own, pa.array(ids, pa.list_(pa.int32()))], names=[*columns, "ids"])

    schema = StructType([*kept, StructField("ids", ArrayType(IntegerType()))])
    return docs.select(columns).mapInArrow(run, schema)


def decoded_texts(ids: pa.ListArray, tokens: dict[int, bytes]) -> list[str]:
    """The text of each row's ids, row by row: as Python numbers, a whole batch's ids take ten times their size."""
    rows = (row.values.to_numpy().tolist() if row.is_valid else [] for row in ids)
    return [b"".join([tokens[i] for i in row]).decode("utf-8", "replace") for row in rows]


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with its ``text`` column rebuilt from ``ids``; NULL ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})
    columns = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value
        for batch in small_batches(batches):
            texts = decoded_texts(batch.column("ids"), tokens)
            own = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(own, names=columns)

    return encoded.mapInArrow(run, encoded.schema)


def encoding_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode every text; its number of tokens and digests of both results.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas) and decoded_sha256 (of the bytes the ids decode to), both in
    lower-case hex.  Two runs agree on a text exactly when they agree on its
    digests, so large corpora can be compared without keeping their ids.  A
    NULL text counts as empty; repeated rows give repeated results.
    """
    shared, name = _shared_ranks(docs.sparkSession, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay = _replay(shared.value, name)
        written: dict[tuple[int, ...], tuple[str, bytes]] = {}
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            sizes, ids_digests, text_digests = [], [], []
            for pieces in replay.encode_texts(texts):
                for ids in set(pieces).difference(written):
                    written[ids] = (",".join(map(str, ids)), replay.decode(ids))
                parts = [written[ids] for ids in pieces]
                sizes.append(sum(map(len, pieces)))
                ids_digests.append(hashlib.sha256(",".join([p[0] for p in parts]).encode()).hexdigest())
                text_digests.append(hashlib.sha256(b"".join([p[1] for p in parts])).hexdigest())
                if len(written) > REMEMBERED:
                    written.clear()
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    ddl = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, ddl)

"""BPE encoding that reuses the chunks of text that documents share.

A rolling hash of the last characters cuts texts where their content says so,
so a passage copied into another document is cut at the same places there,
whatever surrounds it.  A chunk that was encoded before isn't encoded again.

A cut may fall inside a word, and then neither chunk alone has the right ids
there.  The joins are repaired: the word's parts from both sides are put
together, over as many chunks as the word spans, and encoded anew.  The split
pattern never matches across white space and neither do special tokens or
Unicode composition, so from there on the chunks' own ids agree with an
encoding of the whole text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from cadenza.llm.hashing import stream, text_slices

#: Characters that the rolling hash looks at, and the average length of a chunk; both powers of two.
WINDOW = 16
CHUNK_CHARS = 256
#: Characters of text cut into chunks at a time.
BLOCK_CHARS = 4_000_000
#: What a Python worker remembers between texts: distinct words, and characters of chunks.
REMEMBERED_WORDS = 400_000
REMEMBERED_CHARS = 30_000_000

_LETTER, _NUMBER, _SPACE = "a-zªµºß-öø-ſ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
#: The vocabulary's split pattern, spelt out for lower-case text that ``_PLAIN`` lets through.
_PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_NUMBER}]|[^{_SPACE}{_LETTER}{_NUMBER}]+")
_BEYOND_PLAIN = re.compile("[^\x00-įı-ſ]")
_EDGES = re.compile(r"[ \t\n\r]")
_BY_CHARACTER = stream(13, 4096).astype(np.uint32) | np.uint32(1)
_FACTOR = 0x9E3779B1


def chunk_ends(text: str) -> list[int]:
    """Where ``text`` is cut; the last end is its length.  Each cut depends on the ``WINDOW`` characters before it alone."""
    n = len(text)
    if n <= WINDOW:
        return [n] if n else []
    h = _BY_CHARACTER[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) % 4096]
    width, factor = 1, _FACTOR
    while width < WINDOW:
        h = h[width:] + h[:-width] * np.uint32(factor)
        width, factor = 2 * width, factor * factor % 2**32
    ends = (np.flatnonzero(h >> np.uint32(32 - CHUNK_CHARS.bit_length() + 1) == 0) + WINDOW).tolist()
    return ends if ends and ends[-1] == n else [*ends, n]


class ChunkEncoder:
    """Encodes and decodes texts by one vocabulary, remembering words and chunks up to a bound."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        content = json.loads(tokenizer_json)
        self.whole = Tokenizer.from_str(tokenizer_json)
        self.whole.no_truncation()
        self.whole.no_padding()
        added = [t["content"] for t in content["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, added))) if added else None
        byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self.merge = Tokenizer.from_str(json.dumps(content | {"normalizer": None, "pre_tokenizer": byte_level, "added_tokens": []}))
        self.merge.no_truncation()
        self.merge.no_padding()
        size = self.whole.get_vocab_size(with_added_tokens=True)
        self.numbers = list(range(size))
        self.written = [str(i) for i in self.numbers]
        self.tokens = [self.whole.id_to_token(i) or "" for i in self.numbers]
        self.words: dict[str, tuple[int, ...]] = {}
        self.chunks: dict[str, tuple[str, list[int], str] | None] = {}
        self.held = 0

    def _spans(self, spans: list[str]) -> list[list[int]]:
        """Ids of strings that begin and end where no match crosses."""
        out: list[list[int]] = [[]] * len(spans)
        plain: list[tuple[int, list[str]]] = []
        other = []
        for i, span in enumerate(spans):
            if _BEYOND_PLAIN.search(span) or self.special and self.special.search(span):
                other.append(i)
            elif span:
                plain.append((i, _PIECE.findall(span.lower())))
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        words = self.words
        new = list({p for _, pieces in plain for p in pieces if p not in words})
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            for word, found in zip(part, self.merge.encode_batch_fast(part, add_special_tokens=False)):
                words[word] = tuple([self.numbers[i] for i in found.ids])
        for i, pieces in plain:
            out[i] = [t for p in pieces for t in words[p]]
        for i, found in zip(other, self.whole.encode_batch_fast([spans[i] for i in other], add_special_tokens=False)):
            out[i] = found.ids
        return out

    def _learn(self, chunks: Iterable[str]) -> None:
        """Encode chunks from their first to their last white space; the rest belongs to words that neighbours continue."""
        edges, inner = [], []
        for chunk in chunks:
            first = _EDGES.search(chunk)
            if first is None:
                self.chunks[chunk] = None
                continue
            last = max(chunk.rfind(s) for s in " \t\n\r")
            edges.append((chunk, chunk[: first.start()], chunk[last + 1 :]))
            inner.append(chunk[first.start() : last + 1])
        for (chunk, head, tail), ids in zip(edges, self._spans(inner)):
            self.chunks[chunk] = head, ids, tail

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text."""
        for lo, hi in text_slices(texts, BLOCK_CHARS):
            cut = []
            for text in texts[lo:hi]:
                ends = chunk_ends(text)
                cut.append([text[a:b] for a, b in zip([0, *ends], ends)])
            if self.held > REMEMBERED_CHARS:
                self.chunks.clear()
                self.held = 0
            new = set().union(*cut).difference(self.chunks)
            self.held += sum(map(len, new))
            self._learn(new)
            joins: list[str] = []
            laid: list[list[list[int] | int]] = []  # per text: ids of a chunk, or the number of a join
            for chunks in cut:
                parts: list[list[int] | int] = []
                open_word: list[str] = []
                for chunk in chunks:
                    known = self.chunks[chunk]
                    if known is None:
                        open_word.append(chunk)
                        continue
                    head, ids, tail = known
                    parts += [len(joins), ids]
                    joins.append("".join([*open_word, head]))
                    open_word = [tail]
                parts.append(len(joins))
                joins.append("".join(open_word))
                laid.append(parts)
            repaired = self._spans(joins)
            for parts in laid:
                ids = []
                for part in parts:
                    ids += repaired[part] if isinstance(part, int) else part
                yield ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, special tokens included, as the vocabulary defines it: its tokens with a space between."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in ids])


_encoders: dict[str, ChunkEncoder] = {}


def _encoder(tokenizer_json: str) -> ChunkEncoder:
    """The Python worker's own encoder, kept between tasks for what it remembers."""
    name = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = ChunkEncoder(tokenizer_json)
    return _encoders[name]


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``docs`` with the column ``ids`` (array of int): its text's token ids, without begin and end tokens.

    ``tokenizer_json`` describes a BPE vocabulary over lower-cased words, with
    white space dropped and no decoder.  Special tokens written out in a text
    become their ids, as the tokenizers library has it.  A column already
    called ids is replaced.  A NULL text counts as empty and has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one file, whatever the corpus
    kept = [f for f in docs.schema.fields if f.name != "ids"]
    columns = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            ids = list(encoder.encode([t or "" for t in batch.column("text").to_pylist()]))
            own = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*own, pa.array(ids, pa.list_(pa.int32()))], names=[*columns, "ids"])

    return docs.select(columns).mapInArrow(run, StructType([*kept, StructField("ids", ArrayType(IntegerType()))]))


def encoding_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode and decode every text; its number of tokens and digests of both results.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    space) and decoded_sha256 (of the decoded text in UTF-8), both in
    lower-case hex.  A NULL text counts as empty; repeated rows give repeated
    results; an empty table gives an empty one; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        written = encoder.written
        for batch in batches:
            sizes, ids_digests, text_digests = [], [], []
            for ids in encoder.encode([t or "" for t in batch.column("text").to_pylist()]):
                sizes.append(len(ids))
                ids_digests.append(hashlib.sha256(" ".join([written[i] for i in ids]).encode()).hexdigest())
                text_digests.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    ddl = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, ddl)

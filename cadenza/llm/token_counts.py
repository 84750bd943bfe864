"""Token counts of documents, without keeping any token id.

Byte-level BPE never merges across the pieces its split pattern cuts a text
into, so a document's token count is the sum of its pieces' counts.  Each
distinct piece of the corpus is encoded once and its count joined to the
documents' piece frequencies (see ``word_sums``).
"""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.splitting import split
from cadenza.llm.word_sums import finish, word_sums

_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 1024) -> DataFrame:
    """Tokens of every document: doc_id, n_bytes, n_tokens, over_limit (n_tokens > ``limit``).

    ``tokenizer_json`` is the content of a byte-level BPE ``tokenizer.json``.
    Its added tokens (such as an end-of-text marker) count as one token where
    their text occurs, as the tokenizers library does by default.  A NULL text
    counts as empty: 0 bytes, 0 tokens.  Repeated rows give repeated results;
    a NULL doc_id stays NULL.  Columns other than doc_id and text are ignored.
    """
    special = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens", [])]
    cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def read(texts, ids):
        words = []
        for text in texts:
            parts = [text]
            if cut is not None and any(s in text for s in special):
                parts = cut.split(text)
            own = []
            for i, part in enumerate(parts):
                own += [part] if i % 2 else split(part)
            words.append([w.encode() for w in own])
        sizes = np.array([sum(map(len, own)) for own in words], np.float64)
        return words, [sizes], np.zeros(len(texts))

    def count(words: pa.Array, _: np.ndarray) -> list[np.ndarray]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        counts = np.zeros(len(words))
        for at in range(0, len(words), 10_000):
            texts = [w.decode() for w in words.slice(at, 10_000).to_pylist()]
            encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            counts[at : at + len(texts)] = [len(e) for e in encoded]
        return [counts]

    sums = word_sums(docs, read, count)
    counted = finish(sums, 1, lambda kept, total: [kept[0].astype(np.int64), np.rint(total[0]).astype(np.int64)], _SCHEMA, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")

"""Token counts and BPE encoding agree with the tokenizer libraries."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from cadenza.llm import merge_replay, splitting, token_counts

SPECIAL = "<|endoftext|>"


def odd_texts() -> list[str | None]:
    """Random mixtures, made up for the test, of what split patterns and merges treat differently."""
    rng = random.Random(0)
    signs = "aab  \n\t\r'sétheing12٣你好՘🙂\x85\xa0\x1c"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 150))) for _ in range(300)]
    return [*texts, None, "", "a" * 3000, "the" * 400, f"one{SPECIAL} two{SPECIAL}", " " * 500 + "x", texts[0]]


def test_counts_match_the_library(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, n_tokens int")
    tokenizer = token_counts.read_tokenizer()
    library = Tokenizer.from_str(tokenizer)
    got = {r["doc_id"]: r for r in token_counts.token_counts(docs, tokenizer).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False))
        assert (got[i]["n_tokens"], got[i]["n_bytes"], got[i]["over_limit"]) == (n, len((text or "").encode()), n > 1024)


def test_encoding_matches_the_library_and_decodes(spark):
    texts = odd_texts()
    ranks = merge_replay.read_ranks()
    library = tiktoken.Encoding("test", pat_str=splitting.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    encoded = merge_replay.encode_documents(docs, ranks)
    for row in encoded.collect():
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
    decoded = {r["doc_id"]: r["text"] for r in merge_replay.decode_documents(encoded, ranks).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(texts)}
    for row in merge_replay.encoding_digests(docs, ranks).collect():
        ids = library.encode_ordinary(texts[row["doc_id"]] or "")
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((texts[row["doc_id"]] or "").encode()).hexdigest()


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_counts.token_counts(none, token_counts.read_tokenizer()).count() == 0
    assert merge_replay.encoding_digests(none, merge_replay.read_ranks()).count() == 0


def test_decoding_holds_few_ids_as_python_numbers():
    ids = pa.array([*(np.full(20_000, 300 + i, np.int32) for i in range(50)), None], pa.list_(pa.int32()))
    tokens = {300 + i: bytes([65 + i]) for i in range(50)}
    tracemalloc.start()
    texts = merge_replay.decoded_texts(ids, tokens)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts == [*(chr(65 + i) * 20_000 for i in range(50)), ""]
    assert peak < 8_000_000  # the million ids together would take over 30 MB


def test_remembered_pieces_are_bounded_within_one_call(monkeypatch):
    monkeypatch.setattr(merge_replay, "BLOCK_CHARS", 1000)
    monkeypatch.setattr(merge_replay, "REMEMBERED", 500)
    replay = merge_replay.Replay({bytes([b]): b for b in range(256)})
    texts = [" ".join(f"w{chr(97 + i % 26)}{chr(97 + j)}{chr(97 + i // 26)}" for j in range(26)) for i in range(200)]
    most = 0
    for text, pieces in zip(texts, replay.encode_texts(texts), strict=True):
        assert [i for piece in pieces for i in piece] == list(text.encode())
        most = max(most, len(replay.known))
    assert most < 1000  # the texts have over 5,000 different pieces

"""Encoding by shared chunks gives the tokenizers library's ids and text."""

from __future__ import annotations

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from cadenza.llm import chunk_reuse


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return chunk_reuse.read_tokenizer()


def odd_texts() -> list[str | None]:
    """Random mixtures, made up for the test, of what normalisation, splitting and merging treat differently."""
    rng = random.Random(0)
    plain = "aab  \n\t\r'sétheing12\x85\xa0\x1c\x00ÀÉſŸŉ²½!?-e'reLLªµºßŀĿ"
    texts = ["".join(rng.choices(plain, k=rng.randint(0, 1500))) for _ in range(200)]
    texts += ["".join(rng.choices(plain + "你好՘🙂İ́ͅ", k=rng.randint(0, 1500))) for _ in range(200)]
    shared = "".join(rng.choices("etaoin shrdlu", k=5000))
    texts += [f"{i}{shared[i * 7 :]}" for i in range(20)]
    return [*texts, None, "", "a" * 3000, "one<|endoftext|>two <|startoftext|>'s" * 60, "it's we'll" * 90, texts[0]]


def test_ids_and_decoded_text_match_the_library(spark, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, ids string, n_tokens int")
    encoded = {r["doc_id"]: r["ids"] for r in chunk_reuse.encode_documents(docs, tokenizer).collect()}
    digests = {r["doc_id"]: r for r in chunk_reuse.encoding_digests(docs, tokenizer).collect()}
    assert len(encoded) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert encoded[i] == ids
        assert digests[i]["n_tokens"] == len(ids)
        assert digests[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digests[i]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_shared_passages_are_cut_alike_and_encoded_once(tokenizer, monkeypatch):
    rng = random.Random(4)
    passage = " ".join("".join(rng.choices("etaoinsr", k=5)) for _ in range(3000))
    first, second = f"Before it. {passage}", f"{'Something else ' * 40}{passage} and after"
    ends = [{e - text.index(passage) for e in chunk_reuse.chunk_ends(text)} for text in (first, second)]
    inside = [{e for e in own if chunk_reuse.WINDOW <= e < len(passage)} for own in ends]
    assert inside[0] == inside[1] and len(inside[0]) > 20
    encoder = chunk_reuse.ChunkEncoder(tokenizer)
    learnt = []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda chunks: learn(learnt.append(sum(map(len, chunks))) or chunks))
    list(encoder.encode([first]))
    list(encoder.encode([second]))
    assert learnt[1] < len(second) - 0.9 * len(passage)


def test_forgetting_changes_nothing(tokenizer, monkeypatch):
    texts = [t or "" for t in odd_texts()]
    want = list(chunk_reuse.ChunkEncoder(tokenizer).encode(texts))
    for name, value in (("REMEMBERED_WORDS", 10), ("REMEMBERED_CHARS", 100), ("BLOCK_CHARS", 2000)):
        monkeypatch.setattr(chunk_reuse, name, value)
    assert list(chunk_reuse.ChunkEncoder(tokenizer).encode(texts)) == want


def test_empty_table(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert not chunk_reuse.encoding_digests(docs, tokenizer).collect()

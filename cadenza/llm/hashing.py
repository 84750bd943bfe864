"""Vectorised 64-bit hashes of the words and word n-grams of many texts.

A text's words are its runs of letters, digits and non-ASCII characters,
lower-cased; everything else separates words.  All functions work on whole
batches of texts with numpy, wrap modulo 2**64 and give the same values in
every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SPAN = 4096


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the output."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def stream(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers belonging to ``seed``."""
    first = (seed * 0x632BE59BD9B4E019) % 2**64
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _GOLDEN + np.uint64(first))


_BY_POSITION = stream(1, _SPAN) | np.uint64(1)
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte segment ``data[start:end]``; segments are in order, not empty and don't overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum()), dtype=np.int64) - np.repeat(first, lengths)
    values = data[within + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    if lengths.max() > _SPAN:
        values += (within // _SPAN).astype(np.uint64) * np.uint64(257)
        within %= _SPAN
    values *= _BY_POSITION[within]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def word_spans(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, word starts, word ends, words per text) of the lower-cased texts laid end to end."""
    parts = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
    inside = _IS_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    text_ends = np.cumsum([len(p) + 1 for p in parts])
    upto = np.searchsorted(starts, text_ends)
    return data, starts, ends, np.diff(upto, prepend=0)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, words per text)."""
    data, starts, ends, counts = word_spans(texts)
    return segment_hashes(data, starts, ends), counts


def shingles(words: np.ndarray, counts: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of every n-gram of words, its text's number, its first word's index in ``words``).

    A text of 1 to n-1 words has one shingle, made of all its words.
    """
    total = len(words)
    text = np.repeat(np.arange(len(counts)), counts)
    factors = stream(2, n) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    text_end = np.cumsum(counts)
    left = np.repeat(text_end, counts) - np.arange(total)  # words from here to the end of the text
    grams = np.zeros(total, np.uint64)
    for j in range(n):
        grams += np.where(left > j, padded[j : j + total], np.uint64(0)) * factors[j]
    keep = (left >= n) | ((np.repeat(counts, counts) < n) & (left == np.repeat(counts, counts)))
    at = np.flatnonzero(keep)
    return mix(grams[at]), text[at], at


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``rows`` at a time.

    Spark sends 10,000 documents in a batch.  As Python strings, and again as
    results, they take many times their size, and a worker keeps much of that memory for its next tasks.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_slices(texts: list[str | None], size: int):
    """(start, end) of consecutive runs of texts of about ``size`` characters each; a longer text is a run of its own."""
    start = held = 0
    for i, t in enumerate(texts):
        n = len(t) if t else 0
        if i > start and held + n > size:
            yield start, i
            start, held = i, 0
        held += n
    if len(texts) > start:
        yield start, len(texts)

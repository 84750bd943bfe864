"""Toxicity scores from a small bidirectional recurrent network.

A word enters the network as the sum of a vector of its own and vectors of its
character sequences, so unseen words built like known ones are recognised.  A
gated recurrent network reads a window of words in both directions, attention
weighs its states, and a linear layer scores the window.  A document's score is
that of its most toxic window; windows overlap and cover the whole text.

Labels say that a document is toxic, not where.  Training therefore goes back
and forth between finding each training document's most toxic window under the
current network and fitting the network to those windows.  It sets out from the
words and character sequences found in more toxic documents than chance
explains: they point at the first windows, and their vectors start apart.  It runs in numpy on
a sample of fixed size; scoring runs on Spark over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.hashing import mix, segment_hashes, small_batches, text_slices, word_spans

WINDOW, STRIDE = 32, 24
WORDS, GRAMS = 4096, 16384
SIZE, STATE = 12, 8
GRAM = 4
BLOCK_CHARS = 2_000_000
_TABLES = ("words", "grams")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Words:
    """The distinct words of some texts and the hashed features that make their vectors."""

    def __init__(self, texts: list[str | None]):
        data, starts, ends, self.counts = word_spans(texts)
        hashes, first, self.index = np.unique(segment_hashes(data, starts, ends), return_index=True, return_inverse=True)
        self.word = (hashes & np.uint64(WORDS - 1)).astype(np.int64)
        starts, ends = starts[first], ends[first]
        # Sequences of GRAM bytes, counting the separator before a word as its first character.
        sizes = np.maximum(ends - starts + 1 - (GRAM - 1), 1)
        self.edges = np.cumsum(sizes) - sizes
        at = np.arange(int(sizes.sum())) - np.repeat(self.edges, sizes) + np.repeat(starts - 1, sizes)
        end = np.repeat(ends, sizes)
        code = np.zeros(len(at), np.uint64)
        for j in range(GRAM):
            place = at + j
            inside = (place >= np.repeat(starts, sizes)) & (place < end)
            code = code << np.uint64(8) | np.where(inside, data[np.minimum(place, len(data) - 1)], 0).astype(np.uint64)
        self.gram = (mix(code) & np.uint64(GRAMS - 1)).astype(np.int64)
        self.scale = (1 / np.sqrt(sizes)).astype(np.float32)[:, None]
        self.sizes = sizes

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """(word numbers per window, -1 beyond the text's end; the text of each window); a text without words has one window."""
        n = 1 + np.maximum(0, -(-(self.counts - WINDOW) // STRIDE))
        text = np.repeat(np.arange(len(self.counts)), n)
        begin = (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * STRIDE
        place = begin[:, None] + np.arange(WINDOW)
        inside = place < self.counts[text][:, None]
        flat = np.minimum(place + (np.cumsum(self.counts) - self.counts)[text][:, None], max(len(self.index) - 1, 0))
        index = self.index if len(self.index) else np.zeros(1, np.int64)
        return np.where(inside, index[flat], -1), text


class Network:
    """Bidirectional gated recurrent network with attention pooling."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)

        def start(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        self.p = {
            "words": start(WORDS, SIZE, scale=0.1), "grams": start(GRAMS, SIZE, scale=0.1),
            "in_f": start(SIZE, 3 * STATE, scale=0.4), "in_b": start(SIZE, 3 * STATE, scale=0.4),
            "own_f": start(STATE, 3 * STATE, scale=0.3), "own_b": start(STATE, 3 * STATE, scale=0.3),
            "bias_f": np.zeros(3 * STATE, np.float32), "bias_b": np.zeros(3 * STATE, np.float32),
            "look": start(2 * STATE, scale=0.3), "out": start(2 * STATE, scale=0.3), "bias": np.zeros(1, np.float32),
        }
        self.offset = 0.0

    def vectors(self, words: Words) -> np.ndarray:
        if not len(words.word):
            return np.zeros((0, SIZE), np.float32)
        return self.p["words"][words.word] + np.add.reduceat(self.p["grams"][words.gram], words.edges) * words.scale

    def _read(self, inputs: np.ndarray, windows: np.ndarray, own: np.ndarray, backwards: bool, trace: list | None) -> np.ndarray:
        """States after each word of all windows; ``inputs`` has a last row for the places beyond a text's end."""
        h = np.zeros((len(windows), STATE), np.float32)
        states = np.empty((WINDOW, len(windows), STATE), np.float32)
        for t in range(WINDOW - 1, -1, -1) if backwards else range(WINDOW):
            x = inputs[windows[:, t]]
            passed = h @ own
            gates = 1 / (1 + np.exp(-(x[:, : 2 * STATE] + passed[:, : 2 * STATE])))
            keep, reset = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(x[:, 2 * STATE :] + reset * passed[:, 2 * STATE :])
            after = (new + keep * (h - new)) * (windows[:, t] >= 0)[:, None]
            if trace is not None:
                trace.append((t, h, keep, reset, new, passed[:, 2 * STATE :]))
            h = states[t] = after
        return states

    def logits(self, vectors: np.ndarray, windows: np.ndarray, trace: dict | None = None) -> np.ndarray:
        p, both = self.p, []
        for side in "fb":
            inputs = np.vstack([vectors @ p[f"in_{side}"] + p[f"bias_{side}"], np.zeros((1, 3 * STATE), np.float32)])
            steps = None if trace is None else trace.setdefault(side, [])
            both.append(self._read(inputs, windows, p[f"own_{side}"], side == "b", steps))
        look = both[0] @ p["look"][:STATE] + both[1] @ p["look"][STATE:]
        look = np.where(windows.T >= 0, look, -30)
        share = np.exp(look - look.max(0))
        share /= share.sum(0)
        pooled = np.hstack([np.einsum("tb,tbh->bh", share, states) for states in both])
        if trace is not None:
            trace.update(states=np.concatenate(both, axis=2), share=share, pooled=pooled)
        return pooled @ p["out"] + p["bias"]

    def gradients(self, words: Words, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy of some windows."""
        p, trace = self.p, {}
        vectors = self.vectors(words)
        error = ((_sigmoid(self.logits(vectors, windows, trace)) - labels) / len(labels)).astype(np.float32)
        g = {"out": trace["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * p["out"]
        to_share = np.einsum("bh,tbh->tb", to_pooled, trace["states"])
        to_look = trace["share"] * (to_share - (trace["share"] * to_share).sum(0))
        g["look"] = np.einsum("tb,tbh->h", to_look, trace["states"])
        to_states = trace["share"][:, :, None] * to_pooled + to_look[:, :, None] * p["look"]
        to_vectors = np.zeros((len(vectors) + 1, SIZE), np.float32)
        for side, part in (("f", slice(0, STATE)), ("b", slice(STATE, None))):
            own = p[f"own_{side}"]
            to_own, to_h = np.zeros_like(own), np.zeros((len(windows), STATE), np.float32)
            to_inputs = np.zeros((len(vectors) + 1, 3 * STATE), np.float32)
            for t, h, keep, reset, new, passed in reversed(trace[side]):
                d = (to_h + to_states[t, :, part]) * (windows[:, t] >= 0)[:, None]
                d_new = d * (1 - keep) * (1 - new * new)
                d_gates = np.hstack([d * (h - new) * keep * (1 - keep), d_new * passed * reset * (1 - reset)])
                d_passed = np.hstack([d_gates, d_new * reset])
                to_own += h.T @ d_passed
                to_h = d * keep + d_passed @ own.T
                np.add.at(to_inputs, windows[:, t], np.hstack([d_gates, d_new]))
            to_inputs = to_inputs[:-1]
            g[f"own_{side}"], g[f"bias_{side}"] = to_own, to_inputs.sum(0)
            g[f"in_{side}"] = vectors.T @ to_inputs
            to_vectors[:-1] += to_inputs @ p[f"in_{side}"].T
        to_vectors = to_vectors[:-1]
        g["words"], g["grams"] = np.zeros_like(p["words"]), np.zeros_like(p["grams"])
        np.add.at(g["words"], words.word, to_vectors)
        np.add.at(g["grams"], words.gram, np.repeat(to_vectors * words.scale, words.sizes, axis=0))
        return g

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The logit of each text's most toxic window."""
        out = np.empty(len(texts))
        for lo, hi in text_slices(texts, BLOCK_CHARS):
            words = Words(texts[lo:hi])
            windows, text = words.windows()
            vectors = self.vectors(words)
            logit = np.concatenate([self.logits(vectors, windows[i : i + 2048]) for i in range(0, len(windows), 2048)])
            logit[windows[:, 0] < 0] = -10  # no words, nothing toxic
            out[lo:hi] = np.maximum.reduceat(logit, np.searchsorted(text, np.arange(hi - lo)))
        return out - self.offset


def _document_shares(text: np.ndarray, feature: np.ndarray, size: int, labels: np.ndarray) -> np.ndarray:
    """How far each feature's share of toxic documents lies beyond chance, from -1 to 1.

    The difference of the shares is measured in standard errors; up to three
    are expected among thousands of features and count as none.
    """
    pairs = np.unique(text * size + feature)
    toxic = labels[pairs // size] == 1
    held = [np.bincount(pairs[toxic == side] % size, minlength=size) for side in (True, False)]
    n = [max(int((labels == v).sum()), 1) for v in (1, 0)]
    share = (held[0] + held[1] + 1) / (sum(n) + 2)
    z = (held[0] / n[0] - held[1] / n[1]) / np.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1]))
    return (np.sign(z) * np.clip((np.abs(z) - 3) / 3, 0, 1)).astype(np.float32)


def _set_out(net: Network, words: Words, labels: np.ndarray) -> None:
    """Start the first coordinate of every vector from the documents that hold its feature."""
    text = np.repeat(np.arange(len(labels)), words.counts)
    net.p["words"][:, 0] = _document_shares(text, words.word[words.index], WORDS, labels)
    sizes = words.sizes[words.index]
    first = np.cumsum(sizes) - sizes
    gram = words.gram[np.arange(int(sizes.sum())) - np.repeat(first, sizes) + np.repeat(words.edges[words.index], sizes)]
    net.p["grams"][:, 0] = _document_shares(np.repeat(text, sizes), gram, GRAMS, labels)


def train(texts: list[str | None], labels: np.ndarray, rounds: int = 8, batch: int = 96, rate: float = 0.01, decay: float = 0.003, seed: int = 0) -> Network:
    """Fit a network to texts labelled 0 or 1 by Adam; the cut between the classes is set where it errs least."""
    net = Network(seed)
    if not (labels == 1).any() or not (labels == 0).any():
        net.offset = -30.0 if labels.any() else 30.0
        return net
    rng = np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in net.p.items()}
    square = {k: np.zeros_like(v) for k, v in net.p.items()}
    all_words = Words(texts)
    windows, text = all_words.windows()
    first = np.searchsorted(text, np.arange(len(texts)))
    pools = [np.flatnonzero(labels == v) for v in (1, 0)]
    _set_out(net, all_words, labels)
    step = 0
    for turn in range(rounds):
        vectors = net.vectors(all_words)
        if turn:
            logit = np.concatenate([net.logits(vectors, windows[i : i + 4096]) for i in range(0, len(windows), 4096)])
        else:
            logit = np.append(vectors[:, 0], np.float32(-9))[windows].max(axis=1)  # a window's most telling word
        order = np.lexsort((-logit, text))
        chosen = order[first]  # each text's highest-scoring window
        for _ in range(60):
            picked = np.concatenate([rng.choice(pool, batch // 2) for pool in pools])
            at = chosen[picked]
            clean = rng.random(len(picked)) < 0.5  # any window of a clean text is clean
            spread = first[picked] + (rng.random(len(picked)) * np.diff(first, append=len(text))[picked]).astype(int)
            at = np.where(clean & (labels[picked] == 0), spread, at)
            used, index = np.unique(windows[at], return_inverse=True)
            shift = int(used[0] == -1)
            own = _subset(all_words, used[shift:])
            g = net.gradients(own, index.reshape(len(at), WINDOW) - shift, labels[picked].astype(np.float32))
            step += 1
            for k in _TABLES:  # vectors of the words just seen shrink, so chance words don't decide
                g[k] += decay * net.p[k] * (g[k] != 0)
            for k, v in g.items():
                mean[k] += 0.1 * (v - mean[k])
                square[k] += 0.01 * (v * v - square[k])
                net.p[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    scores = net.scores(texts)
    order = np.argsort(scores)
    ordered, truth = scores[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(truth)]) / truth.sum() + np.concatenate([np.cumsum((1 - truth)[::-1])[::-1], [0]]) / (1 - truth).sum()
    best = np.flatnonzero(errors == errors.min())
    cut = int(best[len(best) // 2])
    net.offset = float(ordered[max(cut - 1, 0)] + ordered[min(cut, len(ordered) - 1)]) / 2
    return net


def _subset(words: Words, used: np.ndarray) -> Words:
    out = object.__new__(Words)
    out.word, out.sizes, out.scale = words.word[used], words.sizes[used], words.scale[used]
    out.edges = np.cumsum(out.sizes) - out.sizes
    out.gram = words.gram[np.arange(int(out.sizes.sum())) - np.repeat(out.edges, out.sizes) + np.repeat(words.edges[used], out.sizes)]
    return out


def _held_out(folds: int):
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, folds: int = 5, sample: int = 1500, longest: int = 10_000) -> Network:
    """Train on at most ``sample`` labelled texts of each class, of 1 to ``longest`` characters.

    Short texts tie a label to few windows.  Documents whose crc32(doc_id)
    modulo ``folds`` is 0 are held out.  The labels alone decide which texts
    are read, those with the smallest hashes of doc_id, so only these leave
    storage and every run picks the same.  An id with both labels counts as
    toxic.  Without any labels no text is toxic.
    """
    usable = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").where(~_held_out(folds)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    toxic: dict[int, int] = {}
    for value in (0, 1):  # at most ``sample`` ids each
        toxic |= {r["doc_id"]: value for r in usable.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect()}
    chosen = docs.sparkSession.createDataFrame(list(toxic.items()), "doc_id bigint, toxic int")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where(F.length("text").between(1, longest))
    rows = sorted(tuple(r) for r in texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").distinct().collect())
    return train([r[1] for r in rows], np.array([r[2] for r in rows], int))


def toxicity_scores(docs: DataFrame, network: Network, folds: int = 5) -> DataFrame:
    """Every document's toxicity: doc_id, held_out (not used for training), score from 0 to 1, predicted (score >= 0.5).

    A text without words, NULL or not, scores near 0 unless all labelled texts are toxic.  Repeated rows
    give repeated results; a NULL doc_id stays NULL and counts as not held out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _sigmoid(shared.value.scores(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")
    return scored.select("doc_id", _held_out(folds).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(shared.value.scores(batch.column("text").to_pylist()) < 0))

    return docs.mapInArrow(run, docs.schema)

"""A vocabulary as a minimal acyclic transducer: bytes in, a term's place in lexicographic order out.

States that accept the same endings are one state, so a vocabulary takes a
fraction of its text, and every edge carries the number of terms that come
before those behind it: the sum along a term's path is its ordinal.  Parts of
a sorted vocabulary can be built in different places and joined.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

State = tuple[bool, tuple[tuple[int, int], ...]]


class Builder:
    """Minimal states over sorted terms; equal states are stored once."""

    def __init__(self):
        self.states: list[State] = []
        self.known: dict[State, int] = {}

    def _state(self, final: bool, edges: tuple[tuple[int, int], ...]) -> int:
        state = final, edges
        if state not in self.known:
            self.known[state] = len(self.states)
            self.states.append(state)
        return self.known[state]

    def build(self, terms: Iterable[bytes]) -> int:
        """The start state of the vocabulary ``terms``, which are sorted and don't repeat."""
        path: list[tuple[bool, list]] = [(False, [])]
        last = b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, edges = path.pop()
                path[-1][1].append((last[len(path) - 1], self._state(final, tuple(edges))))

        for term in terms:
            shared = 0
            for a, b in zip(last, term):
                if a != b:
                    break
                shared += 1
            close(shared)
            path += [(i == len(term), []) for i in range(shared + 1, len(term) + 1)]
            last = term
        close(0)
        return self._state(path[0][0], tuple(path[0][1]))

    def pack(self) -> dict[str, bytes]:
        """All states as packed arrays, for ``add``."""
        edges = [e for _, own in self.states for e in own]
        return {
            "finals": np.array([f for f, _ in self.states], np.uint8).tobytes(),
            "degrees": np.array([len(own) for _, own in self.states], np.uint16).tobytes(),
            "labels": np.array([b for b, _ in edges], np.uint8).tobytes(),
            "children": np.array([c for _, c in edges], np.int32).tobytes(),
        }

    def add(self, packed: dict[str, bytes], start: int) -> int:
        """Take over another builder's states; the state that ``start`` is here."""
        labels, children = np.frombuffer(packed["labels"], np.uint8).tolist(), np.frombuffer(packed["children"], np.int32).tolist()
        ends = np.cumsum(np.frombuffer(packed["degrees"], np.uint16), dtype=np.int64).tolist()
        here: list[int] = []
        for final, lo, hi in zip(packed["finals"], [0, *ends], ends):
            here.append(self._state(bool(final), tuple([(labels[i], here[children[i]]) for i in range(lo, hi)])))
        return here[start]

    def join(self, first: int, second: int) -> int:
        """The union of two vocabularies, every term of ``first`` sorting before all of ``second``."""
        shared = []
        while True:
            a, b = self.states[first], self.states[second]
            if not (a[1] and b[1] and a[1][-1][0] == b[1][0][0]):
                break
            shared.append((a, b))
            first, second = a[1][-1][1], b[1][0][1]
        joined = self._state(a[0] or b[0], a[1] + b[1])
        for a, b in reversed(shared):
            joined = self._state(a[0] or b[0], (*a[1][:-1], (a[1][-1][0], joined), *b[1][1:]))
        return joined


class Transducer:
    """Finds the ordinals of many words at once, and the terms of ordinals."""

    def __init__(self, builder: Builder, start: int):
        used = {start}
        for i in range(len(builder.states) - 1, -1, -1):  # children come before their parents
            if i in used:
                used.update(child for _, child in builder.states[i][1])
        order = sorted(used)
        number = {s: i + 1 for i, s in enumerate(order)}  # 0 is the dead end
        labels = sorted({b for s in order for b, _ in builder.states[s][1]})
        self.column = np.full(256, len(labels), np.int64)
        self.column[labels] = np.arange(len(labels))
        self.width = len(labels) + 1
        self.start = number[start]
        self.final = np.zeros(len(order) + 1, bool)
        self.next = np.zeros((len(order) + 1) * self.width, np.int32)
        self.before = np.zeros((len(order) + 1) * self.width, np.int32)
        size = np.zeros(len(order) + 1, np.int64)
        for s in order:
            final, edges = builder.states[s]
            at, seen = number[s], int(final)
            self.final[at] = final
            for byte, child in edges:
                cell = at * self.width + self.column[byte]
                self.next[cell], self.before[cell] = number[child], seen
                seen += size[number[child]]
            size[at] = seen
        self.size = int(size[self.start])

    def ordinals(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The ordinal of each word ``data[start:end]``, or -1 for words outside the vocabulary."""
        out = np.full(len(starts), -1, np.int64)
        word = np.arange(len(starts))
        at, end = starts.astype(np.int64), ends
        state, ordinal = np.full(len(starts), self.start, np.int64), np.zeros(len(starts), np.int64)
        while len(word):
            done = at == end
            if done.any():
                accepted = done & self.final[state]
                out[word[accepted]] = ordinal[accepted]
                word, at, end, state, ordinal = (x[~done] for x in (word, at, end, state, ordinal))
            cell = state * self.width + self.column[data[at]]
            state = self.next[cell].astype(np.int64)
            ordinal = ordinal + self.before[cell]
            at = at + 1
            alive = state > 0
            if not alive.all():
                word, at, end, state, ordinal = (x[alive] for x in (word, at, end, state, ordinal))
        return out

    def term(self, ordinal: int) -> bytes:
        """The term that has ``ordinal``."""
        state, out = self.start, bytearray()
        while ordinal or not self.final[state]:
            cells = slice(state * self.width, (state + 1) * self.width)
            fits = np.flatnonzero((self.next[cells] > 0) & (self.before[cells] <= ordinal))[-1]  # columns follow the bytes' order
            out.append(int(np.flatnonzero(self.column == fits)[0]))
            ordinal -= int(self.before[cells][fits])
            state = int(self.next[cells][fits])
        return bytes(out)

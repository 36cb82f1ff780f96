"""A minimal acyclic transducer that numbers a sorted vocabulary.

It reads a term byte by byte and gives its place in the sorted vocabulary, or tells that
the term isn't there.  Equal endings of terms share their states, so it takes far less
memory than the terms.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np


class Transducer:
    """Built from distinct terms that come in byte order."""

    def __init__(self, terms: Iterable[bytes]):
        #: States by what they accept: whether a term ends there, and the bytes onward.
        self._states: dict[tuple, int] = {}
        #: Of each state: whether a term ends there, and how many ends it leads to.
        self._final: list[bool] = []
        self._ends: list[int] = []
        keys: list[int] = []
        targets: list[int] = []
        skipped: list[int] = []

        def settle(final: bool, onward: list[tuple[int, int]]) -> int:
            """The number of the state that accepts just this."""
            accepts = (final, *onward)
            state = self._states.get(accepts)
            if state is None:
                state = self._states[accepts] = len(self._final)
                ends = int(final)
                for byte, target in onward:
                    keys.append(state << 8 | byte)
                    targets.append(target)
                    skipped.append(ends)
                    ends += self._ends[target]
                self._final.append(final)
                self._ends.append(ends)
            return state

        # The states along the last term may still get more bytes onward; those that the
        # next term leaves behind are settled.
        last = b""
        path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
        for term in terms:
            shared = 0
            for a, b in zip(last, term):
                if a != b:
                    break
                shared += 1
            while len(path) > shared + 1:
                state = settle(*path.pop())
                path[-1][1].append((last[len(path) - 1], state))
            path.extend((False, []) for _ in range(len(term) - shared))
            path[-1] = (True, path[-1][1])
            last = term
        while len(path) > 1:
            state = settle(*path.pop())
            path[-1][1].append((last[len(path) - 1], state))
        self.start = settle(*path.pop())
        self._states.clear()
        self.final = np.array(self._final)
        # States are settled in order, so the keys of state and byte are sorted.
        self.keys, self.targets, self.skipped = (np.array(x, np.int64) for x in (keys, targets, skipped))

    def __len__(self) -> int:
        return self._ends[self.start]

    def ordinals(self, terms: Sequence[bytes]) -> np.ndarray:
        """The place of each term in the vocabulary, -1 for others.  All terms take their
        next byte together."""
        sizes = np.fromiter(map(len, terms), np.int64, len(terms))
        data = np.frombuffer(b"".join(terms), np.uint8).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        found = np.full(len(terms), -1, np.int64)
        on = np.arange(len(terms))
        state, passed = np.full(len(terms), self.start, np.int64), np.zeros(len(terms), np.int64)
        depth = 0
        while len(on):
            over = sizes[on] == depth
            ends = over & self.final[state]
            found[on[ends]] = passed[ends]
            on, state, passed = on[~over], state[~over], passed[~over]
            if not len(on) or not len(self.keys):
                break
            key = state << 8 | data[starts[on] + depth]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            on, at = on[known], at[known]
            state, passed = self.targets[at], passed[known] + self.skipped[at]
            depth += 1
        return found

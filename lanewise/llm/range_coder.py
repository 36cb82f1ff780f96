"""Adaptive range coding of token ids, many blocks side by side.

A block is coded on its own, from a fresh model, so it can be read without its
neighbours.  Three id predictions feed each step: the id last seen after the
two ids before (order 2), the id last seen after the one before (order 1), and
the id frequencies of the block so far (order 0).  How often each prediction has
been right, given how often its context has repeated itself, sets its share of
the coding interval; the order-0 share is dealt out by frequency.  Frequencies
are kept for groups of 16 neighbouring ids, which keeps the model of a block
small, and are brought up to date at fixed places in the block.

Encoder and decoder run the same model over one column of all blocks at a time.
The arithmetic is that of a carry-less range coder with 64-bit registers and
16-bit output words.
"""

from __future__ import annotations

import numpy as np

#: Ids in a block, and blocks that are coded side by side.
BLOCK, LANES = 2048, 4096
#: Places at which order-0 frequencies are brought up to date.
UPDATES = {32, 128, 512, 1024}
#: Bits of: an interval's shares by order, of order 0's by group, an id in its group.
SHARE_BITS, GROUP_BITS, INNER_BITS, SLOTS = 12, 16, 4, 1024
U = np.uint64
TOP, LOW, INNER = U(1 << 48), U((1 << 32) - 1), (1 << INNER_BITS) - 1


class Model:
    """Predictions for the next id of each of ``lanes`` blocks."""

    def __init__(self, lanes: int, vocabulary: int):
        self.lane, self.size = np.arange(lanes), (vocabulary >> INNER_BITS) + 1
        assert self.size < 1 << (GROUP_BITS - 1) and lanes <= LANES
        self.counts = np.zeros((lanes, self.size), np.uint16)
        self.steps = np.tile(np.arange(self.size + 1, dtype=np.int32), (lanes, 1))
        self.spread(0)
        self.last = np.zeros((2, lanes), np.int64)
        self.guess = np.zeros((2, lanes * SLOTS), np.int32)
        self.trust = np.zeros((2, lanes * SLOTS), np.int8)
        self.right = np.tile(np.array([1, 1, 2], np.int64), (lanes * 16, 1))
        self.recent: list[np.ndarray] = []

    def spread(self, seen: int) -> None:
        """Order-0 intervals: each group has width 1 and a share of the rest by its count."""
        if seen:
            np.cumsum(self.counts, axis=1, dtype=np.int32, out=self.steps[:, 1:])
            rest = (1 << GROUP_BITS) - self.size
            self.steps[:, 1:] = self.steps[:, 1:].astype(np.float64) * (rest / seen)
            self.steps[:, 1:] += np.arange(1, self.size + 1, dtype=np.int32)
        else:
            self.steps[:, -1] = 1 << GROUP_BITS
        # One sorted array over all lanes, so that one search serves them all.
        self.flat = (self.steps + (self.lane << GROUP_BITS).astype(np.int32)[:, None]).ravel()

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids foretold by orders 2 and 1, and where their shares end."""
        one, two = self.last
        self.at = np.stack([(two * 40503 + one * 9973) % SLOTS, one * 40503 % SLOTS]) + self.lane * SLOTS
        guess = np.stack([self.guess[0][self.at[0]], self.guess[1][self.at[1]]])
        self.state = self.lane * 16 + self.trust[0][self.at[0]] * 4 + self.trust[1][self.at[1]]
        right = self.right[self.state]
        total = right.sum(1)
        free = (1 << SHARE_BITS) - 96
        first = 16 + right[:, 0] * free // total
        return guess, first, first + 16 + right[:, 1] * free // total

    def learn(self, ids: np.ndarray, order: np.ndarray, seen: int) -> None:
        """Takes in the next id of each lane; ``order`` names the prediction that coded it."""
        self.right[self.state, order] += 2
        for k in (0, 1):
            at = self.at[k]
            held = self.guess[k][at] == ids
            self.trust[k][at] = np.where(held, np.minimum(self.trust[k][at] + 1, 3), 1)
            self.guess[k][at] = ids
        self.last = np.stack([ids, self.last[0]])
        self.recent.append(ids)
        if seen in UPDATES:
            for column in self.recent:
                self.counts[self.lane, column >> INNER_BITS] += 1
            self.recent = []
            self.spread(seen)


def settle(low: np.ndarray, width: np.ndarray, shift) -> None:
    """Moves out words until every interval is wide enough again."""
    open_ = np.arange(len(low))
    while len(open_):
        a, b = low[open_], width[open_]
        same = (a ^ (a + b)) < TOP
        narrow = ~same & (b <= LOW)
        out = same | narrow
        if not out.any():
            return
        open_, a, b = open_[out], a[out], b[out]
        b = np.where(narrow[out], (~a + U(1)) & LOW, b)
        shift(open_, a >> U(48))
        low[open_], width[open_] = a << U(16), b << U(16)


def encode(blocks: list[np.ndarray], vocabulary: int) -> list[bytes]:
    """Codes up to LANES blocks; the longest must come first."""
    lengths = np.array(list(map(len, blocks)))
    ids = np.zeros((lengths.max(), len(blocks)), np.int64)
    for n, block in enumerate(blocks):
        ids[: len(block), n] = block
    model = Model(len(blocks), vocabulary)
    low, width = np.zeros(len(blocks), U), np.full(len(blocks), ~U(0))
    words, used = np.zeros((len(blocks), 3 * len(ids) + 8), np.uint16), np.zeros(len(blocks), np.int64)

    def shift(lanes: np.ndarray, word: np.ndarray) -> None:
        words[lanes, used[lanes]] = word
        used[lanes] += 1

    for step, column in enumerate(ids):
        guess, first, second = model.predict()
        order = np.where(guess[0] == column, 0, np.where(guess[1] == column, 1, 2))
        start = np.choose(order, [0, first, second]).astype(U)
        end = np.choose(order, [first, second, 1 << SHARE_BITS]).astype(U)
        live = lengths > step
        unit = width >> U(SHARE_BITS)
        a, b = low + unit * start, unit * (end - start)
        rare = np.flatnonzero(order == 2)
        place = rare * (model.size + 1) + (column[rare] >> INNER_BITS)
        base = (rare << GROUP_BITS).astype(np.int64)
        part = b[rare] >> U(GROUP_BITS)
        begin = (model.flat[place] - base).astype(U)
        inner = part * ((model.flat[place + 1] - base).astype(U) - begin) >> U(INNER_BITS)
        a[rare] += part * begin + inner * (column[rare] & INNER).astype(U)
        b[rare] = inner
        if live.all():
            low, width = a, b
            settle(low, width, shift)
        else:
            mine = np.flatnonzero(live)
            some, wide = a[mine], b[mine]
            settle(some, wide, lambda lanes, word, mine=mine: shift(mine[lanes], word))
            low[mine], width[mine] = some, wide
        model.learn(column, order, step + 1)
    for _ in range(4):
        shift(model.lane, low >> U(48))
        low <<= U(16)
    return [w[:n].astype("<u2").tobytes() for w, n in zip(words, used)]


def decode(coded: list[bytes], lengths: list[int], vocabulary: int) -> list[np.ndarray]:
    """The ids of up to LANES blocks with these lengths."""
    lanes = len(coded)
    words = np.zeros((lanes, max(map(len, coded)) // 2 + 8), U)
    for n, data in enumerate(coded):
        words[n, : len(data) // 2] = np.frombuffer(data, "<u2")
    used = np.full(lanes, 4)
    code = (words[:, 0] << U(48)) | (words[:, 1] << U(32)) | (words[:, 2] << U(16)) | words[:, 3]
    model = Model(lanes, vocabulary)
    low, width = np.zeros(lanes, U), np.full(lanes, ~U(0))
    ids = np.zeros((max(lengths), lanes), np.int64)
    last_word = words.shape[1] - 1

    def shift(at: np.ndarray, _: np.ndarray) -> None:
        # Beyond the end of a shorter block it reads zeros; those ids are dropped.
        code[at] = (code[at] << U(16)) | words[at, np.minimum(used[at], last_word)]
        used[at] += 1

    for step in range(len(ids)):
        guess, first, second = model.predict()
        unit = width >> U(SHARE_BITS)
        point = np.minimum((code - low) // unit, U((1 << SHARE_BITS) - 1)).astype(np.int64)
        order = (point >= first).astype(np.int64) + (point >= second)
        start = np.choose(order, [0, first, second]).astype(U)
        end = np.choose(order, [first, second, 1 << SHARE_BITS]).astype(U)
        low, width = low + unit * start, unit * (end - start)
        column = np.where(order == 0, guess[0], guess[1]).astype(np.int64)
        rare = np.flatnonzero(order == 2)
        base = (rare << GROUP_BITS).astype(np.int64)
        part = width[rare] >> U(GROUP_BITS)
        point = np.minimum((code[rare] - low[rare]) // part, U((1 << GROUP_BITS) - 1)).astype(np.int64)
        place = np.searchsorted(model.flat, (base + point).astype(np.int32), side="right") - 1
        begin = (model.flat[place] - base).astype(U)
        inner = part * ((model.flat[place + 1] - base).astype(U) - begin) >> U(INNER_BITS)
        low[rare] += part * begin
        own = np.minimum((code[rare] - low[rare]) // inner, U(INNER))
        column[rare] = (place - rare * (model.size + 1) << INNER_BITS) + own.astype(np.int64)
        low[rare] += inner * own
        width[rare] = inner
        settle(low, width, shift)
        ids[step] = column
        model.learn(column, order, step + 1)
    return [ids[:n, k] for k, n in enumerate(lengths)]

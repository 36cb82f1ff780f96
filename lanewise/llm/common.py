"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, modulus: int) -> Column:
    """The fold of a row: CRC-32 of its key written as text, modulo ``modulus``."""
    return F.crc32(F.col(key).cast("string")) % modulus


def hash_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, or all of fewer, always the same ones for the same keys.

    Hashes are spread evenly, so a share of the rows is kept by a limit for the hash: the
    rows are counted, and filtered where they are read."""
    share = min(1.0, size / max(rows.count(), 1))
    limit = min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63))
    return rows.where(F.xxhash64(F.col(key)) <= F.lit(limit))


def portions(texts: Iterable[str | None], characters: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive texts, null ones as empty, in lists of about so many characters, so
    that what is computed for one list stays small.  A longer text is alone in its list."""
    held: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if held and size + len(text) > characters:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text) + 100
    if held:
        yield held


def ragged(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``flat`` at ``starts`` with these sizes, one after another."""
    before = np.cumsum(sizes) - sizes
    return flat[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


class ChunkEncoder:
    """Encodes texts chunk by chunk between spaces and remembers each chunk's ids.

    ``ids_of`` gives the ids of chunks in one array and the number of each.  At
    most ``remembered`` chunks, and those of one call, are held in memory.
    """

    def __init__(self, ids_of: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], remembered: int = 250_000):
        self.ids_of, self.remembered = ids_of, remembered
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, chunks: list[str]) -> None:
        ids, sizes = self.ids_of(chunks)
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks))))
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if not texts:
            return []
        if len(self.known) > self.remembered:
            self.forget()
        split = [t.split(" ") for t in texts]
        chunks = list(chain.from_iterable(split))
        at = list(map(self.known.get, chunks))
        if new := list({c for c, n in zip(chunks, at) if n is None}):
            self.learn(new)
            at = [self.known[c] if n is None else n for c, n in zip(chunks, at)]
        at = np.array(at, np.int64)
        sizes = self.starts[at + 1] - self.starts[at]
        ends = np.cumsum(sizes)[np.cumsum(list(map(len, split))) - 1]
        return np.split(ragged(self.ids, self.starts[at], sizes), ends[:-1])

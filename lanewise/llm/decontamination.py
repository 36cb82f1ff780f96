"""Benchmark passages in training texts, also with changed words.

Spaced seeds find them: a mask picks some words of a short window and ignores the
others, so a changed word spoils only the windows whose mask picks it.  The hashes of
all windows of the benchmark items are joined with those of every document, and each
hit is checked by laying the item over the document at that place.

An item is in a text if at least SIMILARITY of its words stand in their places, or if
a stretch of LEAST_STRETCH words or more does.  Case and signs don't count.  Items of
fewer than five words must stand there whole.  Null and empty texts and items match
nothing.  Repeated texts and items are each searched and found.

No such item is missed: with at most one word in five changed, some five words in a row
have at most one changed word, and the masks leave out each of the five in turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.common import portions, read_documents
from lanewise.llm.licenses import WORDS

SIMILARITY, LEAST_STRETCH = 0.8, 13
#: Items of fewer words must stand in a text unchanged.
LEAST_WORDS = 5
#: Places of a window of LEAST_WORDS words that each mask picks: all but one.  The first
#: mask, one word further on, is also the one that leaves out the first place.
MASKS = [(0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4)]
#: Benchmark items that are sent to the executors at once.
ITEMS_AT_ONCE = 20_000
FILTER_BITS = 22
RANDOM = np.random.default_rng(7).integers(1, 2**63, 320, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUE, PLACE_VALUE = RANDOM[:256], RANDOM[256:]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of some texts, and where each text's begin and end."""
    data = [b" " + t.encode("utf-8", "replace").translate(WORDS) + b" " for t in texts]
    flat = np.frombuffer(b"".join(data), np.uint8)
    at = np.flatnonzero(flat != 32)
    starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    place = np.arange(len(at)) - np.repeat(starts, np.diff(np.r_[starts, len(at)]))
    value = BYTE_VALUE[flat[at]] * (PLACE_VALUE[place & 63] + (place >> 6).astype(np.uint64))
    hashes = np.add.reduceat(value ^ (value >> np.uint64(29)), starts)
    ends = np.cumsum(list(map(len, data)))
    return hashes ^ (hashes >> np.uint64(32)), np.r_[0, np.searchsorted(at[starts], ends)]


def window_hashes(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    size = len(words) - mask[-1]
    total = np.zeros(max(size, 0), np.uint64)
    for n, place in enumerate(mask):
        total += words[place : place + size] * PLACE_VALUE[n] if size > 0 else total
    return total ^ (total >> np.uint64(31))


@dataclass
class Seeds:
    """Windows of benchmark items, ready to be looked up."""

    ids: list
    words: list[np.ndarray]
    tables: list[tuple]  # mask, sorted hashes, item and place of each, filter

    @staticmethod
    def of(items: pd.DataFrame) -> Seeds:
        hashes, cuts = word_hashes(items["text"].fillna("").tolist())
        words = [hashes[a:b] for a, b in zip(cuts, cuts[1:])]
        short = {len(w) for w in words if 0 < len(w) < LEAST_WORDS}
        tables = []
        long = [n for n, w in enumerate(words) if len(w) >= LEAST_WORDS]
        whole = [(tuple(range(size)), [n for n, w in enumerate(words) if len(w) == size]) for size in sorted(short)]
        for mask, own in [*((m, long) for m in MASKS), *whole]:
            found = [window_hashes(words[n], mask) for n in own]
            if not found:
                continue
            keys = np.concatenate(found)
            item = np.repeat(own, list(map(len, found)))
            place = np.concatenate([np.arange(len(f)) for f in found])
            order = np.argsort(keys, kind="stable")
            marked = np.zeros(1 << FILTER_BITS, bool)
            marked[keys & np.uint64(marked.size - 1)] = True
            tables.append((mask, keys[order], item[order], place[order], marked))
        return Seeds(items["item_id"].tolist(), words, tables)

    def find(self, texts: list[str]) -> list[list[dict]]:
        """For each text the items in it, with their first word's place and likeness."""
        words, cuts = word_hashes(texts)
        pairs = []
        for mask, keys, item, place, marked in self.tables:
            own = window_hashes(words, mask)
            at = np.flatnonzero(marked[own & np.uint64(marked.size - 1)])
            first, last = np.searchsorted(keys, own[at]), np.searchsorted(keys, own[at], side="right")
            times = last - first
            entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
            at = np.repeat(at, times)
            text = np.searchsorted(cuts, at, side="right") - 1
            pairs.append(np.stack([text, item[entry], at - place[entry]]))
        found: list[list[dict]] = [[] for _ in texts]
        if pairs:
            for text, item, start in np.unique(np.concatenate(pairs, axis=1), axis=1).T.tolist():
                likeness = self.likeness(words[cuts[text] : cuts[text + 1]], item, start - int(cuts[text]))
                if likeness:
                    found[text].append({"item_id": self.ids[item], "first_word": start - int(cuts[text]), "likeness": likeness})
        return found

    def likeness(self, words: np.ndarray, item: int, start: int) -> float:
        """Share of the item's words that stand in the text from ``start``; 0 if too few."""
        own = self.words[item]
        a, b = max(start, 0), min(start + len(own), len(words))
        same = words[a:b] == own[a - start : b - start]
        share = float(same.sum() / len(own))
        if share >= (SIMILARITY if len(own) >= LEAST_WORDS else 1):
            return share
        # A changed word takes back what four equal ones gave.
        score = np.cumsum(np.where(same, 1, -4))
        stretch = (score - np.minimum.accumulate(np.r_[0, score])[:-1]).max(initial=0)
        return share if stretch >= LEAST_STRETCH else 0.0


def item_blocks(benchmark: DataFrame) -> Iterator[Seeds]:
    """The benchmark in blocks of about ITEMS_AT_ONCE items."""
    items = benchmark.select("item_id", "text")
    blocks = items.count() // ITEMS_AT_ONCE + 1
    for n in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n)
        yield Seeds.of(own.toPandas())


def benchmark_passages(text: Column, benchmark: DataFrame) -> Column:
    """An array of ``item_id``, ``first_word`` and ``likeness`` of the items in a text."""

    def finder(seeds: Seeds) -> Column:
        held = SparkSession.active().sparkContext.broadcast(seeds)

        @F.pandas_udf("array<struct<item_id: long, first_word: long, likeness: double>>")
        def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([f for part in portions(texts) for f in held.value.find(part)])

        return find.asNondeterministic()(text)

    return F.concat(*map(finder, item_blocks(benchmark)))


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each benchmark item at each place where it stands in a document."""
    found = benchmark_passages(F.col("text"), read_benchmark(spark, folder))
    return read_documents(spark, folder).select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")

"""Log-probability of texts by context-tree weighting, and by word frequencies.

The model reads a text byte by byte, and each byte as eight binary choices.  For every
choice there are counts behind the last DEPTH bytes, behind one less, and so on down to
none.  Each gives a Krichevsky-Trofimov estimate, and the tree weights them by how well
each depth has coded the training texts.  A context that was never seen leaves the
choice to the shorter ones.

Each byte with its context is a window.  Windows are counted and weighted in parts that
share their last TOP + 1 context bytes; only what lies above those parts, which no
corpus can make larger than 256 ** (TOP + 1) choices, is weighted in one place.
A row of counts holds many windows as packed 64-bit numbers, so that Spark moves blocks
of them instead of a row for each.

Word frequencies give a plain measure beside it: each word's share of all training
tokens, where unknown words count half.  A-Z counts as a-z in both.  Null texts count as
empty: they have only the end token.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.common import fold, portions, ragged, read_documents
from lanewise.llm.near_duplicates import LOWER
from lanewise.session import new_run_dir
from lanewise.sources.sinks import write_and_read

#: A byte that UTF-8 never uses stands before and after each text.
EDGE = b"\xff"
#: Context bytes of a window, at most six, and of the choices weighted in one place.
DEPTH, TOP = 6, 2
#: Windows that are looked up where texts are read; others are joined.
MOST_HELD = 1 << 22
#: Characters of texts whose windows are sorted at once.
COUNTED_AT_ONCE = 3_000_000
#: Windows that a task holds before their counts are added up, and different ones after
#: which it hands them on, about.
MOST_ADDED, MOST_COUNTED = 2_000_000, 1_200_000
#: Groups of contexts, and of words, whose counts come together in one task each.
GROUPS = 1024
#: Windows that are weighted at once, at least; a group is never parted.
WEIGHTED_AT_ONCE = 100_000
#: The end token; no word holds white space.
END = b" "
#: Words with at least this share of all tokens are looked up where texts are read;
#: there can't be more of them than its inverse.
COMMON_SHARE = 1 / 500_000
#: Log-gamma of small whole numbers and a half, less half of log pi, and of those and one.
HALVES, WHOLES = np.array([(math.lgamma(n + 0.5) - math.log(math.pi) / 2, math.lgamma(n + 1)) for n in range(4096)]).T


def lowered(text: str) -> bytes:
    return text.encode("utf-8", "replace").translate(LOWER)


def word_key(word: bytes) -> int:
    """A word's 64-bit hash, which stands for it in joins."""
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def byte_windows(data: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each byte of all texts and for their ends, and each text's share of
    them.  It holds the context from the last byte back, and then the byte itself."""
    flat = b"".join(EDGE * 8 + d + EDGE for d in data)
    before = np.ndarray(len(flat) - 8, "<u8", flat, strides=(1,))
    windows = before >> np.uint64(64 - 8 * DEPTH)
    windows <<= np.uint64(8)
    windows |= np.frombuffer(flat, np.uint8)[8:]
    sizes = np.array([len(d) + 1 for d in data])
    # The edges before a text are contexts only.
    keep = np.ones(len(windows), bool)
    keep[(np.cumsum(sizes + 8)[:-1, None] - 8 + np.arange(8)).ravel()] = False
    return windows[keep].view(np.int64), sizes


def log_estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of ``a`` zeros and ``b`` ones."""

    def log_gamma(x: np.ndarray) -> np.ndarray:
        # Stirling's series, exact to 1e-10 for numbers as large as these.
        return (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3)

    most = len(HALVES) - 1
    small = lambda x: np.minimum(x, most).astype(np.int64)
    found = HALVES[small(a)] + HALVES[small(b)] - WHOLES[small(a + b)]
    large = np.flatnonzero(a + b > most)
    if len(large):
        half = lambda x: np.where(x > most, log_gamma(np.maximum(x, most) + 0.5) - math.log(math.pi) / 2, HALVES[small(x)])
        found[large] = half(a[large]) + half(b[large]) - log_gamma(a[large] + b[large] + 1)
    return found


@dataclass
class Level:
    """Binary choices behind contexts of one length.  A choice's number is its context
    and, in the last byte, a one followed by the bits that are settled."""

    choices: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    #: Log-probability of the counts by all longer contexts; the longest have none.
    below: np.ndarray | None = None
    #: Where the choice behind one byte less stands in the next level.
    shorter: np.ndarray | None = None
    #: Log-probability of the counts by this context alone, and twice that by the tree.
    leaf: np.ndarray = field(init=False)
    whole: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.leaf = log_estimate(self.zeros, self.ones)
        if self.below is None:
            self.below = self.leaf
        self.whole = np.logaddexp(self.leaf, self.below)

    @staticmethod
    def of_windows(windows: np.ndarray, counts: np.ndarray) -> tuple[Level, np.ndarray, np.ndarray]:
        """The longest contexts of sorted windows; the place of each window's eight
        choices, and their bits."""
        bit = np.arange(8)[:, None]
        ones = ((windows >> (7 - bit)) & 1).astype(bool)
        # Sorted for each bit; the choices of two bits are never the same.
        choices = (windows & ~255) | (((windows & 255) | 256) >> (8 - bit))
        new = np.ones(choices.shape, bool)
        new[:, 1:] = choices[:, 1:] != choices[:, :-1]
        first = np.flatnonzero(new)
        count = lambda chosen: np.add.reduceat((chosen * counts).ravel(), first).astype(float)
        return Level(choices[new], count(~ones), count(ones)), np.cumsum(new).reshape(new.shape) - 1, ones

    def next(self) -> Level:
        """The same choices behind one byte less."""
        choices, self.shorter = np.unique((self.choices >> 16 << 8) | (self.choices & 255), return_inverse=True)
        sums = (np.bincount(self.shorter, x, len(choices)) for x in (self.zeros, self.ones, self.whole - math.log(2)))
        return Level(choices, *sums)

    def mixed(self, above: np.ndarray) -> np.ndarray:
        """Of each choice: the probability of a one, the part of it that this context and
        shorter ones give, and the weight left for longer ones.  ``above`` has the same
        for the context with one byte less."""
        shorter, given, left = above
        own = np.exp(self.leaf - self.whole)
        guess = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        chance = np.where(self.zeros + self.ones > 0, given + left * guess, shorter)
        return np.stack([chance, given + left * own * guess, left * (1 - own)])


def climbed(level: Level, steps: int) -> list[Level]:
    levels = [level]
    for _ in range(steps):
        levels.append(levels[-1].next())
    return levels


def descended(levels: list[Level], above: np.ndarray) -> np.ndarray:
    """What ``mixed`` gives for the first of ``levels``, from that above the last."""
    found = levels[-1].mixed(above)
    for level in levels[-2::-1]:
        found = level.mixed(found[:, level.shorter])
    return found


def top_choices(choices: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The choices behind TOP bytes in order, and what ``mixed`` gives for them."""
    choices = choices.sort_values("choice")
    level = Level(choices["choice"].to_numpy(np.int64), *(choices[c].to_numpy(float) for c in ("zeros", "ones", "below")))
    levels = climbed(level, TOP)
    return level.choices, descended(levels, np.array([[0.5], [0.0], [1.0]]))


def numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64)


def added(counts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Sorted keys, and the sums of what stands beside each."""
    columns = zip(*counts)
    keys = np.concatenate(next(columns))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    # One column after another, so that only one is held in another order.
    return keys[first], *(np.add.reduceat(np.concatenate(c)[order], first) for c in columns)


COUNTS = "word boolean, part int, keys binary, times binary, n binary"


def in_groups(word: bool, keys: np.ndarray, times: np.ndarray, n: np.ndarray) -> Iterator[pd.DataFrame]:
    """Sorted counts, a row for each group of keys.  Windows with the same last TOP + 1
    context bytes are in one group."""
    context = keys >> 8 * (DEPTH - TOP)
    first = np.flatnonzero(np.r_[True, context[1:] != context[:-1]])
    sizes = np.diff(first, append=len(keys))
    group = (context[first] * 2654435761 >> 16) % GROUPS
    order = np.argsort(group, kind="stable")
    at = ragged(np.arange(len(keys)), first[order], sizes[order])
    ends = np.cumsum(np.bincount(group, sizes, GROUPS)).astype(np.int64)
    rows = []
    for part, own in enumerate(np.split(at, ends[:-1])):
        if len(own):
            rows.append((word, part, *(c[own].astype(np.int64).tobytes() for c in (keys, times, n))))
        if len(rows) == 64 or part == GROUPS - 1:
            yield pd.DataFrame(rows, columns=["word", "part", "keys", "times", "n"])
            rows = []


def times_class(times: np.ndarray) -> np.ndarray:
    """Windows are held in memory by classes of how often they occur."""
    return (np.log2(times) * 8).astype(np.int64)


#: ``taught`` and ``different`` count the tokens and words of a row; ``classes`` counts its
#: windows by ``times_class``; the last four are its choices behind TOP bytes.
PARTS = (
    "word boolean, keys binary, times binary, n binary, taught long, different long, classes array<long>, "
    "choice array<long>, zeros array<double>, ones array<double>, below array<double>"
)


def whole_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds up the counts of each group, whose rows follow each other, and joins small groups."""
    names = [c.split()[0] for c in PARTS.split(", ")]

    def part(word: bool, groups: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        keys, times, n = added(groups)
        row = [word, keys.tobytes(), times.tobytes(), n.tobytes(), int(n.sum()), len(keys)]
        if word:
            row += [None] * 5
        else:
            top = climbed(Level.of_windows(keys, n)[0], DEPTH - TOP)[-1]
            row += [np.bincount(times_class(times)), top.choices, top.zeros, top.ones, top.below]
        return pd.DataFrame([row], columns=names)

    # Counts of whole groups, and of the group that may go on, which are added up now and then.
    whole: list[tuple[np.ndarray, ...]] = []
    held: list[tuple[np.ndarray, ...]] = []
    size, bound, current = 0, MOST_COUNTED, None
    for batch in batches:
        for word, group, *counts in batch.itertuples(index=False):
            if current != (word, group):
                if held:
                    whole.append(added(held))
                if whole and (current[0] != word or sum(len(g[0]) for g in whole) >= WEIGHTED_AT_ONCE):
                    yield part(current[0], whole)
                    whole = []
                held, size, bound, current = [], 0, MOST_COUNTED, (word, group)
            held.append(tuple(map(numbers, counts)))
            size += len(held[-1][0])
            if size > bound:
                held = [added(held)]
                size = len(held[0][0])
                bound = 2 * size + MOST_COUNTED
    if held:
        yield part(current[0], [*whole, added(held)])


def weighted(windows: DataFrame, folder: str) -> DataFrame:
    """Windows as ``keys`` and ``logs``, the base-10 log-probabilities of their bytes
    behind their contexts.  Up to MOST_HELD, the most frequent ones, are ``held``."""
    top = windows.select(F.inline(F.arrays_zip("choice", "zeros", "ones", "below"))).groupBy("choice")
    top = top.agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below")))
    classes = windows.select(F.posexplode("classes").alias("size", "count")).groupBy("size").agg(F.sum("count").alias("count"))
    classes = sorted(classes.where("count > 0").collect(), reverse=True)
    fit = [r["size"] for r, all_ in zip(classes, np.cumsum([r["count"] for r in classes])) if all_ <= MOST_HELD]
    least = min(fit, default=1 << 20)
    above = windows.sparkSession.sparkContext.broadcast(top_choices(top.toArrow().to_pandas()))

    def descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                keys, times, n = map(numbers, row)
                level, at, ones = Level.of_windows(keys, n)
                *levels, last = climbed(level, DEPTH - TOP)
                choices, mixed = above.value
                chance = descended(levels, mixed[:, np.searchsorted(choices, last.choices)][:, levels[-1].shorter])[0][at]
                logs = np.log10(np.where(ones, chance, 1 - chance).prod(0))
                held = times_class(times) >= least
                rows = [(k, keys[held == k].tobytes(), logs[held == k].tobytes()) for k in (True, False)]
                yield pd.DataFrame(rows, columns=["held", "keys", "logs"])

    found = windows.select("keys", "times", "n").mapInPandas(descend, "held boolean, keys binary, logs binary")
    return write_and_read(found, folder)


def unpacked(parts: DataFrame, values: str, kind: str, least: float = -math.inf, below: float = math.inf) -> DataFrame:
    """A row of ``key`` and ``value`` for each packed key whose value is in these bounds."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, found in batch.itertuples(index=False):
                found = np.frombuffer(found, np.int64 if kind == "long" else np.float64)
                own = (found >= least) & (found < below)
                yield pd.DataFrame({"key": numbers(keys)[own], "value": found[own]})

    return parts.select("keys", values).mapInPandas(rows, f"key long, value {kind}")


def most_frequent(windows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order and logs of the windows that are held."""
    found = windows.where("held").select("keys", "logs").toArrow()
    keys = numbers(b"".join(found["keys"].to_pylist()))
    logs = np.frombuffer(b"".join(found["logs"].to_pylist()), np.float64)
    order = np.argsort(keys)
    return keys[order], logs[order].astype(np.float32)


def looked_up(windows: np.ndarray, keys: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """The log of each window, NaN if it isn't held."""
    found = np.full(len(windows), np.nan)
    if len(keys):
        # Sorted first, they are found several times faster.
        order = np.argsort(windows)
        wanted = windows[order]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        found[order] = np.where(keys[at] == wanted, logs[at], np.nan)
    return found


def text_counts(texts: DataFrame, folder: str) -> DataFrame:
    """Counts of the words and windows (``word`` tells which) of all rows of ``text``:
    ``times``, and ``n``, how often it stands in rows that ``teach``.  Words are counted
    in those only."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            words: Counter = Counter()
            for teach in (True, False):
                for part in portions(batch["text"][batch["teach"] == teach], COUNTED_AT_ONCE):
                    data = [lowered(t) for t in part]
                    if teach:
                        for d in data:
                            words.update(d.split())
                        words[END] += len(data)
                    windows = np.empty(sum(map(len, data)) + len(data), np.int64)
                    at = 0
                    for n in range(0, len(data), 200):
                        own, _ = byte_windows(data[n : n + 200])
                        windows[at : at + len(own)] = own
                        at += len(own)
                    del data
                    windows.sort()
                    first = np.flatnonzero(np.r_[True, windows[1:] != windows[:-1]])
                    times = np.diff(first, append=len(windows))
                    held.append((windows[first], times, times * teach))
                    if sum(len(h[0]) for h in held) > MOST_ADDED:
                        held = [added(held)]
                        if len(held[0][0]) > MOST_COUNTED:
                            yield from in_groups(False, *held.pop())
            if words:
                n = np.array(list(words.values()))
                yield from in_groups(True, *added([(np.array(list(map(word_key, words))), n, n)]))
        if held:
            yield from in_groups(False, *added(held))

    seen = texts.select("text", "teach").mapInPandas(count, COUNTS)
    seen = seen.repartition("word", "part").sortWithinPartitions("word", "part")
    return write_and_read(seen.mapInPandas(whole_parts, PARTS), folder)


SCORED = "doc_id long, held_out boolean, word boolean, key long, times long, n_tokens long, n_known long, base double, score double"


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores every row of ``doc_id`` and ``text``; those where ``held_out`` is false
    teach.  Rows with the same ``doc_id`` are added up."""
    folder = new_run_dir(docs.sparkSession, "contexts")
    teach = F.coalesce(~held_out, F.lit(False)).alias("teach")
    counts = text_counts(docs.select("text", teach), f"{folder}/counts")
    words = counts.where("word")
    total, distinct = words.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("taught", "different"))).first()
    windows = weighted(counts.where("not word"), f"{folder}/weighted")
    least = max(total * COMMON_SHARE, 1)
    common = unpacked(words, "n", "long", least).orderBy("key").toArrow()
    held = docs.sparkSession.sparkContext.broadcast((most_frequent(windows), *(common[c].to_numpy() for c in ("key", "value"))))
    everything = math.log10(total + 0.5 * (distinct + 1))
    names = [c.split()[0] for c in SCORED.split(", ")]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, known, seen = held.value
        # Words met so far: their place in the list of keys and counts, 0 for rare ones.
        places: dict[bytes, int] = {}
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for n in range(0, len(batch), 200):
                part = batch.iloc[n : n + 200]
                data = [lowered(t) for t in part["text"].fillna("")]
                own_windows, sizes = byte_windows(data)
                logs = looked_up(own_windows, *frequent)
                if len(places) > 250_000:
                    places, keys, counts = {}, keys[:0], counts[:0]
                split = [[*d.split(), END] for d in data]
                tokens = list(chain.from_iterable(split))
                at = list(map(places.get, tokens))
                if new := list({t for t, place in zip(tokens, at) if place is None}):
                    places.update(zip(new, range(len(places), len(places) + len(new))))
                    own = np.array(list(map(word_key, new)))
                    where = np.searchsorted(known, own)
                    found = np.append(known, 0)[where] == own
                    keys = np.append(keys, own)
                    counts = np.append(counts, np.where(found & (where < len(known)), np.append(seen, 0)[where], 0))
                    at = list(map(places.get, tokens))
                at, lengths = np.array(at), np.array(list(map(len, split)))
                starts = np.cumsum(lengths) - lengths
                met = counts[at] > 0
                rows = part[["doc_id", "held_out"]]
                # These rows meet no word: their keys are as good as random and their times are 0.
                yield rows.assign(
                    word=True, key=keys[at[starts]], times=0, n_tokens=lengths, n_known=np.add.reduceat(met.astype(np.int64), starts),
                    base=np.add.reduceat(np.where(met, np.log10(counts[at] + 0.5), 0), starts) - lengths * everything,
                    score=np.add.reduceat(np.nan_to_num(logs), np.cumsum(sizes) - sizes),
                )
                owner = np.arange(len(part))
                for word, missed, all_, per in ((True, ~met, keys[at], lengths), (False, np.isnan(logs), own_windows, sizes)):
                    texts = rows.iloc[np.repeat(owner, per)[missed]]
                    yield texts.assign(word=word, key=all_[missed], times=1).reindex(columns=names)

    parts = docs.select("doc_id", held_out.alias("held_out"), "text").mapInPandas(score, SCORED)
    # What is looked up above is never missed.
    rare = unpacked(words, "n", "long", below=least).select(F.lit(True).alias("word"), "key", F.col("value").alias("seen"), F.lit(None).cast("double").alias("log"))
    values = rare.unionAll(unpacked(windows.where("not held"), "logs", "double").select(F.lit(False), "key", F.lit(None).cast("long"), "value"))
    joined = parts.join(values, ["word", "key"], "left")
    times, seen = F.when(F.col("word"), F.col("times")).otherwise(0), F.coalesce("seen", F.lit(0))
    return joined.groupBy("doc_id", "held_out").agg(
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.sum(F.when(seen > 0, times).otherwise(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.sum("base") + F.sum(times * F.log10(seen + 0.5))).alias("base_score"),
        (F.sum("score") + F.coalesce(F.sum(F.col("log") * F.col("times")), F.lit(0.0))).alias("score"),
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document, learned from four of the five folds."""
    return score_texts(read_documents(spark, folder), fold("doc_id", 5) == 1)

"""Secrets in texts: fixed patterns, and strings in the format of known credentials.

Fixed patterns find assigned secrets, access keys and long hexadecimal strings.
What they find in all documents are labelled credentials.  For each kind,
the prefix tree of some credentials is folded into a small probabilistic automaton
by merging states whose continuations don't differ significantly; then all of them are
counted on it.  Every other long
mix of letters and digits is then scored: how much likelier an automaton makes it than
the character pairs of ordinary words do.  It must score about as high as credentials of
that kind which the automaton didn't learn from, and higher than ordinary long words.

Null and empty texts have no secrets.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.llm.common import read_documents
from lanewise.session import new_run_dir
from lanewise.sources.sinks import write_and_read

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Kind, pattern, the group that is the credential, and its least length.
PATTERNS = [
    ("assign", ASSIGNED, 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
]
KINDS = [kind for kind, *_ in PATTERNS]
#: Other candidates: long runs with both a letter and a digit.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
LEARNED_KIND = "format"
#: Credentials of each kind that give its automaton its states, which are compared in
#: pairs, and the length beyond which a credential or word teaches nothing.
EXAMPLES, LONGEST = 500, 200
#: Bits by which a candidate must be likelier than as ordinary text.
LEAST_BITS = 24.0
#: Standard deviations by which a candidate may score below the known credentials.
DEVIATIONS = 2.5
#: Of the credentials of a kind, one in so many sets the limit instead of teaching.
HELD_OUT = 4
#: Character classes and their sizes; within a class all characters are alike.
CLASSES = {"digit": "0123456789", "low-hex": "abcdef", "low": "ghijklmnopqrstuvwxyz", "up-hex": "ABCDEF", "up": "GHIJKLMNOPQRSTUVWXYZ"}
CLASS_OF = {c: name for name, all_ in CLASSES.items() for c in all_}
#: Ordinary words; long ones without digits are never candidates.
WORD, LONG_WORD = re.compile(r"[A-Za-z0-9+/_=-]+"), 10
#: Different words that a task counts before it passes their parts on.
HELD_WORDS = 300_000
#: How much of each character pair's share is chance.
CHANCE = 0.1
#: Parts of a bit to which the scores of ordinary words are told apart.
STEPS = 1_000


@dataclass
class State:
    visits: int = 0
    ends: int = 0
    next: dict[str, int] = field(default_factory=dict)
    taken: dict[str, int] = field(default_factory=dict)


class Automaton:
    """A probabilistic automaton over character classes, learned from examples.

    Prefix-tree states are merged when, by Hoeffding's bound, neither how often a
    string ends there nor how it goes on differs, in them and in all that follows.
    """

    def __init__(self, examples: list[str], confidence: float = 0.05):
        self.margin = math.sqrt(0.5 * math.log(2 / confidence))
        self.states = [State()]
        for text in examples:
            at = 0
            for c in text:
                self.states[at].visits += 1
                kind = CLASS_OF.get(c, c)
                self.states[at].taken[kind] = self.states[at].taken.get(kind, 0) + 1
                if kind not in self.states[at].next:
                    self.states[at].next[kind] = len(self.states)
                    self.states.append(State())
                at = self.states[at].next[kind]
            self.states[at].visits += 1
            self.states[at].ends += 1
        self.merge_states()

    def merge_states(self) -> None:
        settled = [0]
        while True:
            inside = set(settled)
            edges = [(s, kind, t) for s in settled for kind, t in self.states[s].next.items() if t not in inside]
            if not edges:
                return
            source, kind, new = max(edges, key=lambda e: (self.states[e[2]].visits, -e[2]))
            for old in settled:
                if self.alike(old, new):
                    self.states[source].next[kind] = old
                    self.fold(old, new)
                    break
            else:
                settled.append(new)

    def alike(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            x, y = (self.states[s] for s in todo.pop())
            allowed = self.margin * (x.visits**-0.5 + y.visits**-0.5)
            shares = [(x.ends, y.ends), *((x.taken.get(k, 0), y.taken.get(k, 0)) for k in {*x.taken, *y.taken})]
            if any(abs(p / x.visits - q / y.visits) > allowed for p, q in shares):
                return False
            todo += [(x.next[k], y.next[k]) for k in x.next.keys() & y.next.keys()]
        return True

    def fold(self, a: int, b: int) -> None:
        """Adds the tree below ``b`` to the automaton at ``a``."""
        todo = [(a, b)]
        while todo:
            x, y = (self.states[s] for s in todo.pop())
            x.visits += y.visits
            x.ends += y.ends
            for kind, n in y.taken.items():
                x.taken[kind] = x.taken.get(kind, 0) + n
                if kind in x.next:
                    todo.append((x.next[kind], y.next[kind]))
                else:
                    x.next[kind] = y.next[kind]

    def moves(self, texts: Iterable[str]) -> Counter:
        """How often strings leave each state by each character class, or end there ('')."""
        found = Counter()
        for text in texts:
            at = 0
            for c in text:
                kind = CLASS_OF.get(c, c)
                found[at, kind] += 1
                at = self.states[at].next.get(kind, at)
            found[at, ""] += 1
        return found

    def recount(self, moves: dict[tuple[int, str], int]) -> None:
        """Takes the likelihoods from these moves in place of the examples."""
        for state in self.states:
            state.visits, state.taken = 0, {}
        for (at, kind), n in moves.items():
            state = self.states[at]
            state.visits += n
            if kind in state.next:
                state.taken[kind] = n

    def bits(self, text: str) -> float:
        """Base-2 log-likelihood of a string; what was never seen costs 12 bits a character.
        Where it ends doesn't count, as credentials of a kind differ in length."""
        total, at = 0.0, 0
        for c in text:
            kind = CLASS_OF.get(c, c)
            state = self.states[at]
            if not state.taken.get(kind):
                total -= 12
                continue
            total += math.log2(state.taken[kind] / state.visits / len(CLASSES.get(kind, c)))
            at = state.next[kind]
        return total


class CharacterPairs:
    """How likely strings are by the character pairs of ordinary words."""

    def __init__(self, pairs: dict[str, int]):
        first = Counter()
        for pair, n in pairs.items():
            first[pair[0]] += n
        self.logs = {p: math.log2((1 - CHANCE) * n / first[p[0]] + CHANCE / 66) for p, n in pairs.items()}

    def bits(self, text: str) -> float:
        unseen = math.log2(CHANCE / 66)
        return sum(self.logs.get(a + b, unseen) for a, b in zip(" " + text, text))


@dataclass
class OrdinaryText:
    """The character pairs of ordinary words, and a table of the different long ones."""

    pairs: CharacterPairs
    words: DataFrame

    @property
    def long_words(self) -> list[str]:
        """All long words in order, to look at those of a small corpus."""
        return [r.word for r in self.words.orderBy("word").collect()]


class Format:
    """The format of one kind of credential, and how well a string must fit it."""

    def __init__(self, examples: list[str], ordinary: CharacterPairs):
        self.ordinary = ordinary
        self.automaton = Automaton(examples)
        self.mean = self.deviation = self.least = 0.0

    def gain(self, text: str) -> float:
        """Bits by which a string is likelier as a credential than as ordinary text."""
        return self.automaton.bits(text) - self.ordinary.bits(text)

    def set_usual(self, count: int, gains: float, sizes: float, squares: float) -> None:
        """The usual gain of known credentials, from their number and the sums of their
        gains, their sizes, and their squared gains by size.

        The deviation is that of a further credential from the mean of these, as in a
        prediction interval: the fewer they are, the less certain is their mean."""
        self.mean = gains / sizes
        spread = squares - 2 * self.mean * gains + self.mean**2 * sizes
        self.deviation = math.sqrt(max(spread, 0.0) / max(count - 1, 1) * (1 + 1 / count))

    def fits(self, text: str) -> bool:
        size = len(text)
        usual = self.mean * size - DEVIATIONS * self.deviation * math.sqrt(size)
        return self.gain(text) >= max(LEAST_BITS, self.least * size, usual)


def fixed_finds(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and credential of what the fixed patterns find, in order."""
    lowered = text.lower()
    found = []
    for kind, pattern, group, least in PATTERNS:
        if kind == "assign" and not any(w in lowered for w in ASSIGNED_WORDS) or kind == "access" and "AKIA" not in text:
            continue
        found += [(m.start(), m.end(), kind, m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


class Taken:
    """The parts of a text that finds cover, in order and merged."""

    def __init__(self, finds: list[tuple]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end, *_ in sorted(finds):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touches(self, start: int, end: int) -> bool:
        at = bisect_left(self.starts, end) - 1
        return at >= 0 and self.ends[at] > start


def learned_finds(text: str, formats: list[Format], taken: list[tuple]) -> list[tuple[int, int, str, str]]:
    """Candidates outside the fixed finds that have the format of a credential."""
    found, covered = [], Taken(taken)
    for m in CANDIDATE.finditer(text):
        value = m[0]
        if value.isalpha() or not re.search("[0-9]", value) or not re.search("[A-Za-z]", value):
            continue
        if covered.touches(m.start(), m.end()):
            continue
        if any(f.fits(value) for f in formats):
            found.append((m.start(), m.end(), LEARNED_KIND, value))
    return found


def all_finds(text: str, formats: list[Format]) -> list[tuple[int, int, str, str]]:
    fixed = fixed_finds(text)
    return sorted(fixed + learned_finds(text, formats, fixed), key=lambda f: (f[0], [*KINDS, LEARNED_KIND].index(f[2])))


def ordinary_text(docs: DataFrame) -> OrdinaryText:
    """Learned from all words outside fixed finds, in the whole texts of all documents.

    A batch of texts gives counts of its character pairs, which are few, and its long
    words.  The different long words are written to the shared work folder."""

    def parts_of(words: Counter) -> pd.DataFrame:
        pairs, long = Counter(), []
        for word, n in words.items():
            if len(word) <= LONGEST:
                for a, b in zip(" " + word, word):
                    pairs[a + b] += n
                if len(word) >= LONG_WORD and not re.search("[0-9]", word):
                    long.append(word)
        numbers = [*pairs.values(), *([0] * len(long))]
        return pd.DataFrame({"part": pd.Series([*pairs, *long], dtype=object), "n": pd.Series(numbers, dtype="int64")})

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Counter()
        for text in (t for batch in batches for t in batch["text"].fillna("")):
            if finds := fixed_finds(text):
                covered = Taken(finds)
                words.update(m[0] for m in WORD.finditer(text) if not covered.touches(m.start(), m.end()))
            else:
                words.update(WORD.findall(text))
            if len(words) > HELD_WORDS:
                yield parts_of(words)
                words = Counter()
        yield parts_of(words)

    spark = docs.sparkSession
    parts = docs.select("text").mapInPandas(counted, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))
    parts = write_and_read(parts, f"{new_run_dir(spark, 'words')}/parts")
    pairs = {r.part: r.n for r in parts.where(F.length("part") == 2).collect()}
    return OrdinaryText(CharacterPairs(pairs), parts.where(F.length("part") > 2).select(F.col("part").alias("word")))


def known_credentials(docs: DataFrame) -> DataFrame:
    """The different credentials that the fixed patterns find in all documents, written to
    the shared work folder, by ``kind``.  One in HELD_OUT is ``held``, by its hash."""

    def labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {(k, v) for t in batch["text"].fillna("") for _, _, k, v in fixed_finds(t) if len(v) <= LONGEST}
            if found:
                yield pd.DataFrame(sorted(found), columns=["kind", "value"])

    held = F.pmod(F.xxhash64("value"), F.lit(HELD_OUT)) == 0
    found = docs.select("text").mapInPandas(labelled, "kind string, value string").distinct().withColumn("held", held)
    return write_and_read(found, f"{new_run_dir(docs.sparkSession, 'credentials')}/known")


def learn_formats(docs: DataFrame) -> list[Format]:
    """The format of each kind of credential that stands in ``docs``.

    The EXAMPLES credentials of a kind with the smallest hashes give its automaton its
    states.  All credentials then count: those held out set how well a string must fit,
    the others the likelihoods.  Where a kind has few, each does both."""
    known = known_credentials(docs)
    sizes = known.groupBy("kind").agg(F.count("*").alias("n"), F.count_if("held").alias("held")).collect()
    if not sizes:
        return []
    few = [r.kind for r in sizes if r.n < 2 * HELD_OUT or r.held in (0, r.n)]
    both = F.col("kind").isin(few) if few else F.lit(False)
    teaching, held = known.where(both | ~F.col("held")), known.where(both | F.col("held"))
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    examples = teaching.withColumn("place", place).where(F.col("place") <= EXAMPLES).toPandas()
    ordinary = ordinary_text(docs)
    formats = {kind: Format(sorted(own["value"]), ordinary.pairs) for kind, own in examples.groupby("kind")}

    def moves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for kind, own in batch.groupby("kind"):
                found = shapes.value[kind].automaton.moves(own["value"])
                yield pd.DataFrame([(kind, at, c, n) for (at, c), n in found.items()], columns=["kind", "at", "c", "n"])

    shapes = docs.sparkSession.sparkContext.broadcast(formats)
    counts = teaching.select("kind", "value").mapInPandas(moves, "kind string, at long, c string, n long")
    taken: dict[str, dict] = {kind: {} for kind in formats}
    for r in counts.groupBy("kind", "at", "c").agg(F.sum("n").alias("n")).collect():
        taken[r.kind][r.at, r.c] = r.n
    for kind, own in formats.items():
        own.automaton.recount(taken[kind])
    set_limits(formats, held, ordinary.words)
    return list(formats.values())


def set_limits(formats: dict[str, Format], held: DataFrame, words: DataFrame) -> None:
    """Sets how well a string must fit each format: about as well as the held-out
    credentials of its kind, and better than 999 of 1,000 long ordinary words."""
    learned = held.sparkSession.sparkContext.broadcast(formats)

    @F.pandas_udf("double")
    def gain(kinds: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series([learned.value[k].gain(v) for k, v in zip(kinds, values)], dtype=float)

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter((k, math.floor(f.gain(w) / len(w) * STEPS)) for k, f in learned.value.items() for w in batch["word"])
            if found:
                yield pd.DataFrame([(k, at, n) for (k, at), n in found.items()], columns=["kind", "step", "n"])

    size = F.length("value")
    gains = held.select("kind", size.alias("size"), gain("kind", "value").alias("gain"))
    sums = gains.groupBy("kind").agg(F.count("*").alias("n"), F.sum("gain"), F.sum("size"), F.sum(F.col("gain") ** 2 / F.col("size")))
    for kind, *own in sums.collect():
        formats[kind].set_usual(*own)
    counts = words.mapInPandas(steps, "kind string, step long, n long").groupBy("kind", "step").agg(F.sum("n").alias("n"))
    up_to = Window.partitionBy("kind").orderBy("step")
    ranks = counts.withColumns({"end": F.sum("n").over(up_to), "all": F.sum("n").over(Window.partitionBy("kind"))})
    limits = ranks.where(F.col("end") > F.floor(F.col("all") * 999 / 1000)).groupBy("kind").agg(F.min("step").alias("step"))
    for kind, step in limits.collect():
        formats[kind].least = step / STEPS


def find_secrets(text: Column, formats: list[Format]) -> Column:
    """An array of ``kind``, ``start`` and ``end`` (in code points, end exclusive)."""
    held = SparkSession.active().sparkContext.broadcast(formats)

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [all_finds(t, held.value) for t in texts.fillna("")]
            yield pd.Series([[{"kind": k, "start": a, "end": b} for a, b, k, _ in f] for f in found])

    return find.asNondeterministic()(text)


def redact_secrets(text: Column, formats: list[Format], mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of each secret; null stays null."""
    held = SparkSession.active().sparkContext.broadcast(formats)

    def redacted(text: str | None) -> str | None:
        if text is None:
            return None
        parts, at = [], 0
        for start, end, *_ in all_finds(text, held.value):
            if end > at:
                parts += [text[at : max(at, start)], mark] if start >= at else []
                at = end
        return "".join([*parts, text[at:]])

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(redacted)

    return redact.asNondeterministic()(text)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = read_documents(spark, folder)
    found = docs.select("doc_id", find_secrets(F.col("text"), learn_formats(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    fixed = F.filter("found", lambda s: s["kind"] != LEARNED_KIND)
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )

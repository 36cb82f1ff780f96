"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each the majority vote of the hashes of all word shingles.
Two fingerprints within four bits differ in at most two bits in one of their halves.
So every fingerprint is entered in a table under each value that is within one bit of
one of its halves: fingerprints that are close in a half then meet under a value that
lies between them.  What meets is compared over all 64 bits.

Equal fingerprints are one entry, whatever the number of their texts.  Where up to FEW
different ones meet under one value, which happens by chance in a large corpus, they are
compared on the spot.  Larger crowds aren't compared in pairs, which would be many.
They are entered again under all 64-bit values within two bits: those that meet there are
surely within four bits of each other, and those within four bits surely meet.

A text of fewer words than a shingle is one shingle.  Null and empty texts have
fingerprint zero, which links like any other.  Rows without ``doc_id`` get their
component from the other rows, or null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.common import read_documents
from lanewise.llm.components import connected_components
from lanewise.session import checkpointed

SHINGLE_WORDS, MOST_BITS, SEED = 4, 4, 42
#: Fingerprints under one value that are compared with each other.  Up to about eight
#: billion documents, hardly more meet by chance.
FEW = 64
LOWER = bytes(range(256)).lower()
#: Shingles whose votes are counted at once.
VOTES_AT_ONCE = 1 << 20


def text_fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts.tolist(), last)], "<u8")
    votes = np.zeros(64, np.int64)
    for n in range(0, len(hashes), VOTES_AT_ONCE):
        bits = np.unpackbits(hashes[n : n + VOTES_AT_ONCE].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, its 64 bits as a signed number."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts.fillna("")], dtype="int64")

    return fingerprint.asNondeterministic()(text)


def numbers(values: list[int]) -> Column:
    """An array of 64-bit patterns as signed numbers."""
    signed = ",".join(str(v - (1 << 64) if v >> 63 else v) for v in values)
    return F.transform(F.split(F.lit(signed), ","), lambda v: v.cast("long"))


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between distinct values of ``fingerprint`` that hold
    together all that differ in at most four bits."""
    flips = [0] + [1 << n for n in range(32)]
    value = F.col("fingerprint")
    # The half that a table holds is told by the sign: the upper half is written in
    # the upper 31 bits and the sign, the lower half below them.
    upper = F.transform(numbers([f << 32 for f in flips]), lambda f: F.struct(F.lit(1).alias("half"), F.shiftrightunsigned(value.bitwiseXOR(f), 32).alias("part")))
    lower = F.transform(numbers(flips), lambda f: F.struct(F.lit(0).alias("half"), value.bitwiseXOR(f).bitwiseAND(F.lit((1 << 32) - 1)).alias("part")))
    entries = spread(fingerprints).select(value, F.explode(F.concat(upper, lower)).alias("at")).select("fingerprint", "at.half", "at.part")
    met = entries.groupBy("half", "part").agg(F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
    met = checkpointed(met.where("n > 1"))
    alone = met.where("n = 2").select("a", "b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS)
    # Shuffled joins: what meets grows with the documents and would fill the driver in a broadcast.
    under = lambda n: entries.join(met.where(n).select("half", "part").hint("shuffle_hash"), ["half", "part"])
    gathered = under(F.col("n").between(3, FEW))
    gathered = gathered.groupBy("half", "part").agg(F.collect_list("fingerprint").alias("all"))
    few = gathered.select(F.inline(links_among(F.col("all"))))
    crowd = under(F.col("n") > FEW).select("fingerprint").distinct()
    return alone.union(few).union(crowd_links(spread(crowd))).distinct()


def spread(fingerprints: DataFrame) -> DataFrame:
    """The rows dealt to as many tasks as a shuffle has, before each becomes many."""
    return fingerprints.repartition(int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")


def joining_links(values: np.ndarray) -> list[dict]:
    """The fewest links that hold together all values which near ones connect."""
    patterns = values.view(np.uint64)
    near = np.bitwise_count(patterns[:, None] ^ patterns) <= MOST_BITS
    links: list[dict] = []
    if near.sum() == len(values):
        return links
    waiting = np.ones(len(values), bool)
    for first in range(len(values)):
        reached = [first] if waiting[first] else []
        waiting[first] = False
        for a in reached:
            new = np.flatnonzero(near[a] & waiting).tolist()
            waiting[new] = False
            reached += new
            links += [{"a": int(values[a]), "b": int(values[b])} for b in new]
    return links


def links_among(groups: Column) -> Column:
    """Links within each array of fingerprints."""

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def link(groups: pd.Series) -> pd.Series:
        return groups.map(joining_links)

    return link(groups)


def crowd_links(crowd: DataFrame) -> DataFrame:
    """Links each fingerprint to the smallest one that it meets under each 64-bit
    value within two bits of both; at most 2081 fingerprints can meet there."""
    single = [1 << n for n in range(64)]
    around = [0, *single, *(a | b for a, b in combinations(single, 2))]
    value = F.col("fingerprint")
    entries = crowd.select(value, F.explode(F.transform(numbers(around), lambda f: value.bitwiseXOR(f))).alias("centre"))
    met = entries.groupBy("centre").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    return met.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a <> b").distinct()


def near_duplicate_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` that the text is linked to over any number of links."""
    # Fingerprints are kept, not texts: they are read several times.
    marked = checkpointed(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint")))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left")
    grouped = grouped.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    components = grouped.join(smallest.hint("merge"), "root").select("fingerprint", "component_id")
    found = marked.join(components.hint("merge"), "fingerprint")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicate_components(read_documents(spark, folder))

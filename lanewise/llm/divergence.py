"""How the words of each source diverge from its language and from other sources.

A language keeps the terms that stand in at least three of its documents.  Kept terms are
sorted and cut into parts of about equal size; a task builds a minimal transducer over
the terms of a part and streams the terms of all texts in that range through it.  So no
task holds the whole vocabulary, and nothing of it passes through the driver but where
its parts begin.  A term's ordinal, its part and its place there, follows byte order: it
stands for the term where counts are joined, and decides ties.

A term's share p in a source or language counts in billionths, with one more occurrence
of each kept term.  Its divergence from another share q is (p - q)**2 / q, rounded down.

Terms are runs of ASCII letters and all other characters beyond ASCII; only A-Z are
lower-cased.  Texts are used whole.  Null texts, languages and sources count as empty
ones, and repeated rows as documents of their own.  A source without kept terms has the
share of one occurrence for each term.  Empty tables give no rows.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.llm.common import portions, read_documents
from lanewise.llm.transducer import Transducer
from lanewise.session import checkpointed

LEAST_DOCUMENTS, MOST_TERMS = 3, 200
#: Terms in a part of the vocabulary, about.
PART_TERMS = 50_000
#: Lower bits of an ordinal that number the terms of a part, as Spark numbers the rows of
#: a partition.
PART_BITS = 33
#: Characters of texts that are counted at once.
PORTION = 30_000_000
#: Lower-cases A-Z and puts a space for everything that isn't in a term.
TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(TERM_BYTES).split(b" ")


def document_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``term`` and the number ``n`` of documents that hold it, in parts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for part in portions(texts, PORTION):
                    held: Counter = Counter()
                    for text in part:
                        held.update(set(terms_of(text)))
                    del held[b""]
                    yield pd.DataFrame({"lang": lang, "term": list(held), "n": list(held.values())})

    return docs.select("lang", "text").mapInPandas(count, "lang string, term binary, n long")


def vocabulary(docs: DataFrame) -> DataFrame:
    """The kept terms of each ``lang``, numbered in order: the upper bits of an ``ordinal``
    tell the part of the vocabulary."""
    held = document_terms(docs).groupBy("lang", "term").agg(F.sum("n").alias("n"))
    kept = checkpointed(held.where(F.col("n") >= LEAST_DOCUMENTS).select("lang", "term"))
    ranges = kept.repartitionByRange(kept.count() // PART_TERMS + 1, "lang", "term").sortWithinPartitions("lang", "term")
    return checkpointed(ranges.withColumn("ordinal", F.monotonically_increasing_id()))


def source_terms(docs: DataFrame, begins: list[tuple[bytes, bytes, int]]) -> DataFrame:
    """How often each ``source`` of a language uses each ``term``, ``n``, in portions; with
    the part of the vocabulary in whose range the term lies.  ``begins`` has the language
    and term that each part begins with, and its number."""

    def part_of(lang: bytes, term: bytes) -> int:
        return begins[max(0, bisect_right(begins, (lang, term, math.inf)) - 1)][2]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (lang, source), texts in batch.groupby(["lang", "source"])["text"]:
                for portion in portions(texts, PORTION):
                    held: Counter = Counter()
                    for text in portion:
                        held.update(terms_of(text))
                    del held[b""]
                    parts = [part_of(lang.encode(), t) for t in held]
                    yield pd.DataFrame({"part": parts, "lang": lang, "source": source, "term": list(held), "n": list(held.values())})

    schema = "part int, lang string, source string, term binary, n long"
    return docs.select("lang", "source", "text").mapInPandas(count, schema)


def ordinal_counts(kept: DataFrame, used: DataFrame) -> DataFrame:
    """Streams the terms that texts use through the transducers of their parts: how often,
    ``n``, each ``source`` of a language uses the kept term with each ``ordinal``."""

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, waiting, built = None, {}, {}
        for batch in batches:
            for (now, in_text, lang), rows in batch.groupby(["part", batch["source"].notna(), "lang"]):
                if now != part:
                    part, waiting, built = now, {}, {}
                if not in_text:
                    first, terms = waiting.setdefault(lang, (rows["place"].iloc[0], []))
                    terms.extend(rows["term"])
                    continue
                if lang in waiting:
                    first, terms = waiting.pop(lang)
                    built[lang] = first, Transducer(terms)
                if lang in built:
                    first, transducer = built[lang]
                    found = transducer.ordinals(rows["term"].tolist())
                    yield rows[["lang", "source", "n"]].assign(ordinal=first + found)[found >= 0]

    part = F.shiftright("ordinal", PART_BITS).cast("int").alias("part")
    rows = kept.select(part, F.col("ordinal").alias("place"), "lang", F.lit(None).alias("source"), "term", F.lit(None).alias("n"))
    # The vocabulary of a part comes in order, and after it what texts use.
    last = F.shiftleft(F.col("part").cast("long") + 1, PART_BITS) - 1
    rows = rows.unionByName(used.withColumn("place", last)).repartition("part").sortWithinPartitions("place")
    found = rows.mapInPandas(stream, "lang string, source string, n long, ordinal long")
    return found.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


def whole(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def share(n: Column, total: Column, terms: Column) -> Column:
    """The share of ``n`` among ``total`` in billionths, each of the terms once more.

    It is divided out three digits at a time, which fits 64 bits up to 9e15 terms in all."""
    everything = total + terms
    left, found = n + 1, F.lit(1)
    for digits in (1_000_000, 1000, 1):
        found += whole(left * 1000, everything) * digits
        left = left * 1000 % everything
    return found


def divergence(p: Column, q: Column) -> Column:
    """Shares are a billion at most, so this fits 64 bits, also in sum: shares add up to
    about a billion."""
    return whole((p - q) * (p - q), q)


def source_pairs(sources: DataFrame, counts: DataFrame) -> DataFrame:
    """``value``, the divergence of each source ``id`` from each ``other`` one of its
    language over all kept terms.

    ``sources`` has the number of kept terms, ``terms``, and the share ``none`` of a term
    that the source doesn't use; ``counts`` the ``share`` of each that it does.  Terms that
    one source uses are added by how many have the same share, as if no other source used
    them.  Only terms that two sources share are joined, to put that right."""
    col = F.col
    own = counts.groupBy("id", "share").agg(F.count("*").alias("times"))
    ends = sources.select("id", "lang", "terms", "none")
    both = ends.join(ends.select(col("id").alias("other"), "lang", col("none").alias("other_none")), "lang").where("id <> other")
    both = both.drop("lang")

    def sum_of(rows: DataFrame, value: Column) -> DataFrame:
        return rows.groupBy("id", "other").agg(F.sum(value).alias("value"))

    # What each term adds where neither source uses it, and how a used term changes that.
    plain = divergence(col("none"), col("other_none"))
    nowhere = both.select("id", "other", F.when(col("terms") > 0, col("terms") * plain).otherwise(0).alias("value"))
    by_source = sum_of(own.join(both, "id"), col("times") * (divergence(col("share"), col("other_none")) - plain))
    by_other = own.withColumnRenamed("id", "other").join(both, "other")
    by_other = sum_of(by_other, col("times") * (divergence(col("none"), col("share")) - plain))
    used = counts.select("ordinal", "id", "share", "none")
    shared = used.join(used.toDF("ordinal", "other", "other_share", "other_none"), "ordinal").where("id <> other")
    p, q = col("share"), col("other_share")
    put_right = divergence(p, q) - divergence(p, col("other_none")) - divergence(col("none"), q) + plain
    parts = nowhere.unionByName(by_source).unionByName(by_other).unionByName(sum_of(shared, put_right))
    return sum_of(parts, col("value"))


def ranked(rows: DataFrame, tie: str) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(F.col("value").desc(), tie)))


def source_divergence(docs: DataFrame) -> DataFrame:
    """For each ``lang`` and ``source``: in ``part`` 'pair' its divergence from each other
    source; in ``part`` 'term' the terms that it uses more than its language does, by what
    they add to its divergence from that, MOST_TERMS at most.  ``item`` is the other source
    or the term."""
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = vocabulary(docs)
    begins = kept.where(F.col("ordinal") % (1 << PART_BITS) == 0).collect()
    begins = sorted((r.lang.encode(), bytes(r.term), r.ordinal >> PART_BITS) for r in begins)
    counts = checkpointed(ordinal_counts(kept, source_terms(docs, begins or [(b"", b"", 0)])))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(terms, "lang", "left").join(totals, ["lang", "source"], "left")
    # From here on a number stands for a source and its language.
    sources = sources.join(totals.groupBy("lang").agg(F.sum("total").alias("lang_total")), "lang", "left")
    sources = sources.fillna(0, ["terms", "total", "lang_total"]).withColumn("id", F.monotonically_increasing_id())
    sources = checkpointed(sources)
    number = lambda n: F.when(F.col("terms") > 0, share(n, F.col("total"), F.col("terms")))
    sources = sources.withColumn("none", number(F.lit(0).cast("long")))
    counts = counts.join(sources, ["lang", "source"]).select("id", "ordinal", "n", number(F.col("n")).alias("share"), "none", "lang_total", "terms")

    names = sources.select("id", "lang", "source")
    pairs = source_pairs(sources, counts).join(sources.select(F.col("id").alias("other"), F.col("source").alias("item")), "other")
    pairs = ranked(pairs, "item").join(names, "id")
    everywhere = counts.groupBy("ordinal", "lang_total", "terms").agg(F.sum("n").alias("n"))
    everywhere = everywhere.select("ordinal", share(F.col("n"), F.col("lang_total"), F.col("terms")).alias("usual"))
    typical = counts.select("id", "ordinal", "share").join(everywhere, "ordinal").where(F.col("share") > F.col("usual"))
    typical = typical.select("id", "ordinal", divergence(F.col("share"), F.col("usual")).alias("value"))
    items = kept.select("ordinal", F.col("term").cast("string").alias("item"))
    typical = ranked(typical, "ordinal").where(F.col("rank") <= MOST_TERMS).join(items, "ordinal").join(names, "id")
    columns = lambda part: ("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return pairs.select(*columns("pair")).unionAll(typical.select(*columns("term")))


def divergence_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    return source_divergence(read_documents(spark, folder))

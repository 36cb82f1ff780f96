"""SimHash fingerprints with weighted terms, made with built-in functions alone.

The terms of a text are its words.  Each votes with the bits of its hash, for or
against, and long words, which say more about a text, have more votes.  A bit of the
fingerprint is 1 where the votes for it prevail.

Fingerprints within a radius are found with permuted block tables: the 64 bits are cut
into blocks, and there is a table for each choice of all blocks but ``radius``.  Two
fingerprints within the radius agree in all blocks of at least one table.

Null and empty texts have no votes and fingerprint zero.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.llm.common import read_documents
from lanewise.session import checkpointed

#: Votes of a word by its length in characters, up to this many.
MOST_VOTES = 12
RADIUS, BLOCKS = 3, 6


def fingerprinted(texts: DataFrame, *keys: str) -> DataFrame:
    """``fingerprint`` (long) of ``text``, with the columns ``keys`` (or ``doc_id``),
    which tell the texts apart."""
    keys = keys or ("doc_id",)
    words = texts.select(*keys, F.explode(F.split(F.coalesce("text", F.lit("")), r"\s+")).alias("word"))
    length = F.least(F.length("word"), F.lit(MOST_VOTES)).cast("long")
    votes = words.select(*keys, F.xxhash64("word").alias("h"), (length * length).alias("w"))
    # Two bits are counted in one number, 32 bits apart: half as many sums.
    pairs = F.lit((1 << 32) | 1)
    sums = [
        F.sum(F.shiftrightunsigned("h", n).bitwiseAND(pairs) * F.col("w")).alias(f"v{n}") for n in range(32)
    ]
    counted = votes.groupBy(*keys).agg(F.sum("w").alias("all"), *sums)
    bits = []
    for n in range(32):
        low, high = F.col(f"v{n}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"v{n}", 32)
        bits += [F.when(low * 2 > F.col("all"), F.lit(1 << n)).otherwise(F.lit(0).cast("long"))]
        bits += [F.when(high * 2 > F.col("all"), F.shiftleft(F.lit(1).cast("long"), n + 32)).otherwise(F.lit(0).cast("long"))]
    return counted.select(*keys, F.aggregate(F.array(*bits), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def block_tables(value: Column) -> Column:
    """The keys of a fingerprint: one for each table, which keeps some of the blocks."""
    edges = [64 * n // BLOCKS for n in range(BLOCKS + 1)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for n, kept in enumerate(combinations(blocks, BLOCKS - RADIUS)):
        mask = sum(kept)
        mask = F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")
        keys.append(F.struct(F.lit(n).alias("table"), value.bitwiseAND(mask).alias("key")))
    return F.array(*keys)


def within_radius(wanted: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Pairs ``fingerprint`` and ``near`` of different values, at most RADIUS bits
    apart, the first from ``wanted`` and the second from ``fingerprints``."""
    tables = lambda rows, name: rows.select(F.col("fingerprint").alias(name), F.explode(block_tables(F.col("fingerprint"))).alias("at")).select(name, "at.*")
    met = tables(wanted.select("fingerprint").distinct(), "fingerprint").join(tables(fingerprints.select("fingerprint").distinct(), "near"), ["table", "key"])
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near")))
    return met.where((apart > 0) & (apart <= RADIUS)).select("fingerprint", "near").distinct()


def next_keys(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """All columns of ``rows`` and ``next``, the following key in ascending order; the
    first follows the last.  Keys are sorted in ranges, and only the ends of ranges are
    compared across them."""
    ranged = rows.where(F.col(key).isNotNull()).repartitionByRange(key)
    ranged = checkpointed(ranged.withColumn("range", F.spark_partition_id()))
    ends = ranged.groupBy("range").agg(F.min(key).alias("first"))
    around = Window.orderBy("range")
    ends = ends.select("range", F.coalesce(F.lead("first").over(around), F.first("first").over(around)).alias("after"))
    following = ranged.withColumn("next", F.lead(key).over(Window.partitionBy("range").orderBy(key)))
    return following.join(ends, "range").select(*rows.columns, F.coalesce("next", "after").alias("next"))


def edited_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``next``, ``n_chars`` and ``text``: every text with the last half of
    its characters replaced by as many from the start of the next document.

    Whole texts move once, to learn how much of their start is wanted; after that only
    the parts that are used do."""
    text = F.coalesce("text", F.lit(""))
    half = lambda size: F.floor(size / 2).cast("int")
    places = next_keys(docs.select("doc_id", F.length(text).alias("n_chars")))
    starts = docs.select(F.col("doc_id").alias("next"), text.alias("text")).join(places, "next")
    starts = starts.select("doc_id", "next", F.col("n_chars").cast("long").alias("n_chars"), F.left("text", half(F.col("n_chars"))).alias("start"))
    heads = docs.select("doc_id", F.left(text, F.length(text) - half(F.length(text))).alias("head"))
    return starts.join(heads, "doc_id").select("doc_id", "next", "n_chars", F.concat("head", "start").alias("text"))


def edit_likeness(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """How alike the fingerprint of each document is to that of its edited text and to
    that of the next document.  For each document whose id is divisible by ``every``,
    ``n_near`` is the number of other documents within the radius, copies included.
    Documents without ``doc_id`` have no next one and are left out."""
    docs = read_documents(spark, folder)
    own = checkpointed(fingerprinted(docs.where("doc_id is not null")))
    edited = edited_texts(docs)
    # The digest goes along as a key, so that the edited texts are made only once.
    edited = edited.withColumn("edited_sha256", F.sha2("text", 256))
    changed = fingerprinted(edited, "doc_id", "next", "n_chars", "edited_sha256").withColumnRenamed("fingerprint", "edited")
    wanted = own.where(F.col("doc_id") % every == 0).select("fingerprint").distinct()
    pairs = within_radius(wanted, own).union(wanted.select("fingerprint", F.col("fingerprint").alias("near")))
    # Documents are counted per fingerprint first: many copies are one row in the join.
    sizes = own.groupBy(F.col("fingerprint").alias("near")).agg(F.count("*").alias("texts"))
    near = pairs.join(sizes, "near").groupBy("fingerprint").agg((F.sum("texts") - 1).alias("n_near"))
    following = own.toDF("next", "following")
    shown = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    found = changed.join(own, "doc_id").join(following, "next").join(near, "fingerprint", "left")
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        shown("fingerprint").alias("fingerprint"),
        shown("edited").alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("following")).alias("near_next"),
        F.when(F.col("doc_id") % every == 0, F.col("n_near")).alias("n_near"),
    )

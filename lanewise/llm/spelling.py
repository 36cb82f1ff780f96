"""Groups of spelling variants: words that one edit turns into each other.

Two words are near if they differ by exactly one inserted, deleted or replaced character.
An edit can't touch both halves of a word.  So the shorter of two near words (any, if
they are equally long) offers its two halves as chunks, and the longer one offers its
grams of the same sizes at the places where a half can stand, shifted by one at most.
The part outside a common chunk holds the edit and is halved in the same way.  Words
thus meet only if they share about three quarters of their letters in place, and what
meets is verified.  No common prefix or ending makes a large group.

A word's form is its most frequent near word, if that is at least twice as frequent as
the word; equally frequent ones count in code-point order.  Its root is the last word of
the chain of forms.

Words are runs of letters of the Latin alphabet, those of Latin-1 included; only A-Z are
lower-cased.  Texts are used whole; null and empty ones have no words.  Repeated rows
count each.  Empty tables give no rows, and other columns than ``text`` aren't read.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.session import checkpointed

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS, LEAST_TIMES = 5, 3
#: How much more frequent a form is than its variants.
FORM_RATIO = 2


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def frequent_words(texts: DataFrame) -> DataFrame:
    """``word`` and how often it occurs, ``n``."""
    words = texts.select(F.explode(F.split(lower_ascii(F.col("text")), f"[^{LETTERS}]+")).alias("word"))
    counts = words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= LEAST_TIMES)


def halves(start: Column, size: Column) -> list[tuple[Column, Column, Column, Column]]:
    """Each half of the part of a word, and then the other one, by start and size."""
    first = F.floor(size / 2).cast("int")
    return [(start, first, start + first, size - first), (start + first, size - first, start, first)]


def chunk_keys(word: Column, extra: int) -> Column:
    """Keys of the chunks that a word has in common with a near word of ``extra`` letters
    less: the length of that word, the halves chosen, and the letters of both chunks."""
    size = F.length(word) - extra
    keys = []
    for n, (start, length, rest, rest_length) in enumerate(halves(F.lit(1), size)):
        for m, (inner, inner_length, _, _) in enumerate(halves(rest, rest_length)):
            # A second half stands behind the edit, and so one extra letter further on.
            outside = F.substring(word, start + extra * n, length)
            inside = F.substring(word, inner + extra * m, inner_length)
            keys.append(F.xxhash64(size, F.lit(2 * n + m), outside, inside))
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """Each ``word`` with each ``near`` word, and how often that occurs, ``near_n``."""
    short = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(chunk_keys(F.col("word"), 0)).alias("key"))
    both = F.concat(chunk_keys(F.col("word"), 0), chunk_keys(F.col("word"), 1))
    long = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(both).alias("key"))
    # Of two words of one length, each would find the other: one of them is enough.
    ordered = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    met = short.join(long, "key").where(ordered & (F.levenshtein("a", "b", 1) == 1))
    pairs = met.select("a", "a_n", "b", "b_n").distinct()
    sides = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return pairs.select(F.inline(sides))


def chain_ends(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of ``form`` that starts at the word.
    Each turn doubles the length of the chains that are followed."""
    now = checkpointed(links.select("word", F.col("form").alias("root")))
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = checkpointed(now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        now = further.select("word", "root")
        if further.where("next is not null").isEmpty():
            return now


def spelling_variants(texts: DataFrame) -> DataFrame:
    """Every frequent ``word`` with its ``form`` and ``root``; ``n``, ``n_near`` and
    ``form_n`` tell how often it occurs, how many near words it has, and how often its
    form occurs."""
    words = checkpointed(frequent_words(texts))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    known = checkpointed(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = chain_ends(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Languages of the spans of a text.

Letters are read in words.  The script of a word's letters narrows its candidate
languages to those that use that script.  Each word gets a score for each
candidate from its letter triples, learned from labelled documents, and the best
path through all words, with a penalty for each switch of language, labels spans
of one language.  The language with the most letters is that of the document.

Null texts and texts without letters have the language ``und`` and score 0.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.common import fold, hash_sample, portions, read_documents

BUCKETS = 1 << 16
#: Labelled documents that the word scores are learned from.
TRAINING_DOCUMENTS = 5_000
#: What a switch of language costs, in units of log-likelihood.
SWITCH_PENALTY = 12.0
#: First code points of ranges that hold one script each: Latin, Greek, Cyrillic,
#: Armenian, Hebrew, Arabic, Indic, Thai and neighbours, Georgian, Hangul Jamo,
#: Ethiopic and others, Latin and Greek additions, kana, Han, Hangul, the rest.
SCRIPT_STARTS = [0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x3040, 0x3400, 0xAC00, 0xD7B0]
SCRIPTS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 0, 11, 12, 9, 13])


@cache
def letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def words(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Letter triples of all words of some texts: their buckets and scripts, where
    each word's begin, and the text that each word stands in."""
    lowered = [t.lower() + "\n" for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    is_letter = letters()[codes]
    codes = np.r_[0, np.where(is_letter, codes, 0), 0]
    triples = (codes[:-2] * 7919 + codes[1:-1] * 104729 + codes[2:] * 1299709) % 2147483647 % BUCKETS
    at = np.flatnonzero(is_letter)
    starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    ends = np.cumsum(list(map(len, lowered)))
    scripts = SCRIPTS[np.searchsorted(SCRIPT_STARTS, codes[at + 1], side="right") - 1]
    return triples[at], scripts, starts, np.searchsorted(ends, at[starts], side="right")


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # log-likelihood of a letter triple by bucket and language
    uses: np.ndarray  # whether a language uses a script, by script and language

    def label(self, texts: list[str], penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The language number, letters and text number of each word."""
        triples, scripts, starts, text = words(texts)
        if not len(starts):
            return (np.zeros(0, np.int64),) * 3
        lengths = np.diff(np.r_[starts, len(triples)])
        fit = np.add.reduceat(self.scores[triples], starts, axis=0)
        fits = self.uses[scripts[starts]]
        fit[~fits & fits.any(1, keepdims=True)] -= 1e6
        return best_paths(fit, text, penalty), lengths, text


def best_paths(fit: np.ndarray, text: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of the words of all texts, one word of every text at a time."""
    first = np.flatnonzero(np.diff(text, prepend=-1))
    sizes = np.diff(np.r_[first, len(text)])
    order = np.argsort(-sizes, kind="stable")
    first, sizes = first[order], sizes[order]
    # The texts that have a word at a step are always the first ones of the order.
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), side="right")
    back = np.zeros(fit.shape, np.int8 if fit.shape[1] < 128 else np.int32)
    total = fit[first].copy()
    own = np.arange(fit.shape[1])
    for step in range(1, sizes[0]):
        n = active[step]
        held = total[:n]
        best = held.argmax(1)
        switch = held[np.arange(n), best] - penalty
        stay = held >= switch[:, None]
        at = first[:n] + step
        back[at] = np.where(stay, own, best[:, None])
        total[:n] = np.where(stay, held, switch[:, None]) + fit[at]
    label = np.zeros(len(fit), np.int64)
    now = total.argmax(1)
    for step in range(sizes[0] - 1, -1, -1):
        n = active[step]
        at = first[:n] + step
        label[at] = now[:n]
        now[:n] = back[at, now[:n]]
    return label


def learn_languages(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learns word scores from rows of ``doc_id``, ``text`` and ``lang``.

    At most about ``documents`` rows are used, those with the smallest hashes of
    ``doc_id``.  Rows without text or language teach nothing.
    """

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for texts in portions(rows["text"]):
                    triples, scripts, _, _ = words(texts)
                    for kind, seen in ((0, triples), (1, scripts)):
                        bucket, n = np.unique(seen, return_counts=True)
                        yield pd.DataFrame({"lang": lang, "kind": kind, "bucket": bucket, "n": n})

    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    seen = hash_sample(rows, "doc_id", documents).mapInPandas(counts, "lang string, kind int, bucket long, n long")
    # At most one row for each language and bucket.
    table = seen.groupBy("lang", "kind", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    column = table["lang"].map({lang: n for n, lang in enumerate(languages)})

    def spread(kind: int, size: int) -> np.ndarray:
        own, out = table["kind"] == kind, np.zeros((size, len(languages)))
        out[table["bucket"][own], column[own]] = table["n"][own]
        return out

    triples, scripts = spread(0, BUCKETS), spread(1, int(SCRIPTS.max()) + 1)
    scores = np.log((triples + 0.1) / (triples.sum(0) + 0.1 * BUCKETS))
    return LanguageModel(languages, scores.astype(np.float32), scripts > 0.01 * scripts.sum(0))


def language_spans(text: Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """A struct of ``lang``, ``score`` (its share of the letters) and ``spans``:
    the language and number of words of each span of one language, in order."""
    held = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, spans array<struct<lang: string, words: long>>")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = held.value
        for texts in (part for batch in batches for part in portions(batch)):
            if not model.languages:
                yield pd.DataFrame({"lang": "und", "score": 0.0, "spans": [[] for _ in texts]})
                continue
            labels, lengths, text = model.label(texts, penalty)
            share = np.bincount(text * len(model.languages) + labels, lengths, len(texts) * len(model.languages))
            share = share.reshape(len(texts), -1)
            total, best = share.sum(1), share.argmax(1)
            spans: list[list] = [[] for _ in texts]
            cuts = np.flatnonzero((np.diff(labels, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
            for n, k, size in zip(text[cuts].tolist(), labels[cuts].tolist(), np.diff(np.r_[cuts, len(labels)]).tolist()):
                spans[n].append({"lang": model.languages[k], "words": size})
            names = np.where(total > 0, np.array(model.languages, object)[best], "und")
            yield pd.DataFrame({"lang": names, "score": share.max(1) / np.maximum(total, 1), "spans": spans})

    return label.asNondeterministic()(text)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = read_documents(spark, folder)
    held_out = fold("doc_id", 4) == 2
    model = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_spans(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.size("found.spans").cast("long").alias("n_spans"),
    )

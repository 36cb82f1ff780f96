"""Byte-pair encoding and decoding with batched merge rounds.

The vocabulary file (the JSON format of the tokenizers library, with a word-end
suffix) gives the merges.  All words that a batch of texts holds and that have
not been met before go into one flat symbol array.  Each round looks up every
neighbouring pair in the sorted pair keys by binary search, finds the lowest
rank of each word and merges that pair wherever it stands in the word, until no
word has a pair left.

Null texts count as empty and have no ids.  Special tokens written in a text
get their own ids.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.common import ChunkEncoder, portions, ragged, read_documents, tokenizer_path

#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 250_000
#: Characters of the texts whose new words are merged together.
CHARACTERS_AT_ONCE = 4_000_000
NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    visible Latin-1 characters stand for themselves, the rest follow from 256."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in shown)
    moved = {b: 256 + n for n, b in enumerate(hidden)}
    return [chr(moved.get(b, b)) for b in range(256)]


class PairMerger:
    """Encodes and decodes with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters])
        self.last = np.array([vocab[c + suffix] for c in characters])
        self.width = max(tokens) + 1
        shown = [(tokens.get(i, "") + " ").encode() for i in range(self.width)]
        self.shown, self.shown_sizes = np.frombuffer(b"".join(shown), np.uint8), np.array(list(map(len, shown)))
        self.shown_starts = np.cumsum(self.shown_sizes) - self.shown_sizes
        pairs = np.array([(vocab[a] * self.width + vocab[b], vocab[a + b]) for a, b in model["merges"]])
        order = np.argsort(pairs[:, 0], kind="stable")
        self.keys, self.merged, self.ranks = pairs[order, 0], pairs[order, 1], order
        self.forget()

    def forget(self) -> None:
        # A special token is one id, whatever its letters would merge to.
        self.known = {token: n for n, token in enumerate(self.special)}
        self.ids = np.array([*self.special.values()], np.int32)
        self.starts = np.arange(len(self.ids) + 1)

    def look_up(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of the pairs that start at these places."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] * self.width + symbols[after]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        fits = (self.keys[found] == key) & (word[at] == word[after]) & (at != after)
        return np.where(fits, self.ranks[found], NO_RANK), self.merged[found]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols, word = self.inner[data], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        done = []
        rank, result = self.look_up(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(word)]))
            ready = best == NO_RANK
            done.append((word[ready], symbols[ready]))
            chosen = (rank == best) & ~ready
            # Of overlapping equal pairs (a a a) every second one merges, from the left.
            places = np.arange(len(chosen))
            run = np.maximum.accumulate(np.where(chosen & ~np.r_[False, chosen[:-1]], places, 0))
            left = np.flatnonzero(chosen & ((places - run) % 2 == 0))
            symbols[left] = result[left]
            keep = ~ready
            keep[left + 1] = False
            # Only pairs that touch a merged symbol are looked up again.
            touched = np.zeros(len(keep), bool)
            touched[left] = True
            symbols, word, rank, result, touched = (x[keep] for x in (symbols, word, rank, result, touched))
            again = np.flatnonzero(touched | np.r_[touched[1:], False])
            rank[again], result[again] = self.look_up(symbols, word, again)
        word, symbols = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, int),) * 2
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def words(self, text: str) -> list[str]:
        """The lower-cased words, numbers and signs of a text; white space is dropped."""
        # Each character is lower-cased on its own: a final sigma gets no form of its own.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return [text] if text.isalpha() else self.pieces.findall(text)

    def pieces_of(self, chunk: str) -> list[str]:
        """Words of a chunk with the special tokens that are written in it."""
        if "<|" not in chunk:
            return self.words(chunk)
        parts = self.split_special.split(chunk)
        return [w for part in parts for w in ([part] if part in self.special else self.words(part))]

    def ids_of(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks in one array, and the number of ids of each."""
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        pieces = [self.pieces_of(c) for c in chunks]
        words = list(chain.from_iterable(pieces))
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        ids, counts = self.merge([w.encode("utf-8", "replace") for w in new])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        sizes = self.starts[at + 1] - self.starts[at]
        ends = np.r_[0, np.cumsum(sizes)][np.cumsum(list(map(len, pieces)))]
        return ragged(self.ids, self.starts[at], sizes), np.diff(ends, prepend=0)

    def decode(self, ids: np.ndarray) -> str:
        """Tokens joined by spaces, special tokens included, as the tokenizers
        library decodes with a vocabulary that names no decoder."""
        return ragged(self.shown, self.shown_starts[ids], self.shown_sizes[ids])[:-1].tobytes().decode()


def encode_and_decode(text: Column, vocabulary: str) -> Column:
    """A struct of ``ids`` (array of int) and ``decoded`` (string) for a text column.

    ``vocabulary`` is the path of the tokenizer file, readable on every executor.
    """

    @F.pandas_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = PairMerger(vocabulary)
        # No word crosses a space, so each chunk between spaces encodes on its own.
        encoder = ChunkEncoder(coder.ids_of)
        for batch in batches:
            for texts in portions(batch, CHARACTERS_AT_ONCE):
                ids = encoder.encode(texts)
                yield pd.DataFrame({"ids": ids, "decoded": [coder.decode(i) for i in ids]})

    return encode.asNondeterministic()(text)


def encoded_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every document."""
    coded = docs.select("doc_id", encode_and_decode(F.col("text"), vocabulary).alias("coded"))
    return coded.select("doc_id", "coded.ids", "coded.decoded")


def encoding_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number of ids of each document, and digests of its ids and decoded text."""
    coded = encoded_documents(read_documents(spark, folder), vocabulary or tokenizer_path("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Text quality by the votes of similar labelled texts.

The terms of a text are its pairs of neighbouring character classes (letters by
case, digits, white space, and each sign on its own) and its repeated words.  A
singular value decomposition of a labelled sample gives the latent space.  A
document's latent vector is compared with those of all labelled texts, block by
block, and the most similar ones vote with their similarity as weight.

Null texts count as empty; an empty text is compared like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.common import fold, hash_sample, portions, read_documents

#: Labelled texts that vote; their vectors are sent to every executor.
VOTERS = 4_000
DIMENSIONS, NEIGHBOURS = 48, 25
#: How much more a repeated word counts than a pair of characters.
REPEATS_WEIGH = 4
#: Texts whose similarities are held in memory at once.
BLOCK = 500
#: Texts scored this or higher are kept.
KEEP_SCORE = 0.3


def character_classes() -> np.ndarray:
    """The class of each UTF-8 byte."""
    kinds = [
        "lower" if chr(b).islower() else "upper" if chr(b).isupper() else "digit" if chr(b).isdigit() else chr(b)
        for b in range(128)
    ]
    kinds = ["control" if k < " " and k != "\n" else k for k in kinds] + ["beyond"] * 128
    return np.unique(kinds, return_inverse=True)[1]


CLASSES = character_classes()
WIDTH = int(CLASSES.max()) + 1
TERMS = WIDTH * WIDTH + 2


def term_weights(texts: list[str]) -> np.ndarray:
    """Damped frequency of every term in each text, a row for each text."""
    data = [t.encode("utf-8", "replace") + b"\n" for t in texts]
    classes = CLASSES[np.frombuffer(b"".join(data), np.uint8)]
    sizes = np.array(list(map(len, data)))
    text = np.repeat(np.arange(len(texts)), sizes)
    inside = text[1:] == text[:-1]
    at = text[1:] * TERMS + classes[:-1] * WIDTH + classes[1:]
    counts = np.bincount(at[inside], minlength=len(texts) * TERMS).reshape(len(texts), TERMS).astype(np.float32)
    for n, words in enumerate(map(str.split, texts)):
        # Each weighs like a word of average length.
        counts[n, -2] = 6 * sum(map(eq, words, words[1:]))
        counts[n, -1] = 6 * (len(words) - len(set(words)))
    found = np.log1p(1000 * counts / sizes[:, None])
    found[:, -2:] *= REPEATS_WEIGH
    return found


def blocks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    for part in portions(texts):
        yield from (part[n : n + BLOCK] for n in range(0, len(part), BLOCK))


@dataclass
class Voters:
    importance: np.ndarray  # of each term
    axes: np.ndarray  # of the latent space
    vectors: np.ndarray  # unit vectors of the labelled texts
    labels: np.ndarray

    def latent(self, terms: np.ndarray) -> np.ndarray:
        found = (terms * self.importance) @ self.axes
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str]) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighted by cosine."""
        if not len(self.labels):
            return np.ones(len(texts))
        out = []
        for part in blocks(texts):
            near = self.latent(term_weights(part)) @ self.vectors.T
            k = min(NEIGHBOURS, near.shape[1])
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, best, 1), 1e-6)
            out.append((weight * self.labels[best]).sum(1) / weight.sum(1))
        return np.clip(np.concatenate(out), 0, 1) if out else np.zeros(0)


def learn_voters(docs: DataFrame, labels: DataFrame, voters: int = VOTERS) -> Voters:
    """Learns from rows of ``doc_id`` and ``text`` and of ``doc_id`` and ``quality``.

    At most about ``voters`` labelled rows are used, those with the smallest
    hashes of ``doc_id``.  Without labelled rows every text scores 1.
    """

    @F.pandas_udf("binary")
    def terms(texts: pd.Series) -> pd.Series:
        rows: list[bytes] = []
        for part in blocks(texts):
            rows += [row.astype(np.float16).tobytes() for row in term_weights(part)]
        return pd.Series(rows)

    chosen = hash_sample(labels.where("quality is not null").select("doc_id", "quality"), "doc_id", voters)
    # The chosen labels are few by their bound, so they go to the documents.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    table = rows.select("doc_id", "quality", terms("text").alias("terms")).toPandas().sort_values("doc_id")
    found = np.frombuffer(b"".join(table["terms"]), np.float16).reshape(-1, TERMS).astype(np.float32)
    if not len(found):
        return Voters(np.ones(TERMS), np.zeros((TERMS, 1)), np.zeros((0, 1)), np.zeros(0))
    importance = np.log((1 + len(found)) / (1 + (found > 0).sum(0))) + 0.3
    spread = found * importance
    _, axes = np.linalg.eigh(spread.T @ spread)
    model = Voters(importance.astype(np.float32), axes[:, -DIMENSIONS:].astype(np.float32), np.zeros(0), np.zeros(0))
    model.vectors, model.labels = model.latent(found), table["quality"].to_numpy(np.float32)
    return model


def quality_score(text: Column, model: Voters) -> Column:
    held = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(held.value.score(texts), dtype="float64")

    return score.asNondeterministic()(text)


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels of four of the five folds; the rest is held out."""
    return labels.where(fold("doc_id", 5) != 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict of every document."""
    docs = read_documents(spark, folder)
    model = learn_voters(docs, training_labels(read_labels(spark, folder)))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))

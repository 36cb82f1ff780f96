"""Exact search for the largest inner products, by an impact-ordered index.

Components count in units of 1/1024.  A posting says that a vector has a component in a
dimension; its impact is the component, rounded to a multiple of the index's step.  The
postings of a block of vectors are kept in segments by descending size of impact.  A
block of queries takes the segments in that order and adds them to its scores.  How far a
score can still be off is known for each vector from what its segments have left out.
The search stops when this proves that only few vectors can be among the best, and
scores those exactly.

Every block of queries meets every block of vectors in a task of its own.  Neither side
is collected, and Spark sends one of them to all executors only if it is small.

Vectors that are null or hold a null, infinite or NaN component take no part, nor do rows
without an id.  A shorter vector counts as ending in zeros.  Components are held to 2**27
units, so that scores fit 64 bits.  A repeated query id is asked once, with the smallest
of its vectors; repeated rows are candidates each, but never of their own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.session import checkpointed

UNITS, MOST_UNITS = 1024, 2.0**27
#: Vectors in a block of the index, and queries in a block.
INDEXED, ASKED = 8192, 256
#: The largest component of a block has about this many steps.
STEPS = 64
#: The search for a query stops when at most this share of a block can be among the best.
FEW = 1 / 32
PACKED = "ids binary, units binary"


def in_units(vectors: pd.Series) -> np.ndarray:
    """One row of whole units per vector, filled up with zeros."""
    found = np.zeros((len(vectors), max([1, *map(len, vectors)])))
    for row, v in zip(found, vectors):
        row[: len(v)] = v
    return np.clip(np.floor(found * UNITS), -MOST_UNITS, MOST_UNITS).astype(np.int64)


def packed(rows: DataFrame, size: int) -> DataFrame:
    """The rows of ``id`` and ``vector`` in blocks of at most ``size``."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n in range(0, len(batch), size):
                part = batch.iloc[n : n + size]
                units = in_units(part["vector"])
                yield pd.DataFrame({"ids": [part["id"].to_numpy(np.int64).tobytes()], "units": [units.tobytes()]})

    return rows.repartition(rows.count() // size + 1).mapInPandas(pack, PACKED)


def unpacked(ids: bytes, units: bytes) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, np.int64)
    return own, np.frombuffer(units, np.int64).reshape(len(own), -1)


class ImpactIndex:
    """Posting segments of a block of vectors, the largest impacts first."""

    def __init__(self, ids: np.ndarray, units: np.ndarray):
        self.ids, self.units = ids, units
        largest = int(np.abs(units).max())
        step = max(1, largest // STEPS)
        impacts = np.rint(units / step) * step
        left = units.astype(float)
        self.segments, self.off = [], []
        while largest >= step:
            # A segment holds the impacts that are more than half the largest ones left.
            rows, dimensions = np.nonzero(np.abs(impacts) > largest // 2)
            held = impacts[rows, dimensions]
            impacts[rows, dimensions] = 0
            left[rows, dimensions] -= held
            self.segments.append((rows, dimensions, held))
            self.off.append(np.sqrt((left**2).sum(1)))
            largest //= 2

    def best(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its place, and the ids and exact scores of the ``k`` vectors that
        score highest; ties go to smaller ids.  ``own`` has the id that a query leaves out."""
        shared = min(queries.shape[1], self.units.shape[1])
        weights = np.zeros((len(queries), self.units.shape[1]))
        weights[:, :shared] = queries[:, :shared]
        size = np.sqrt((weights**2).sum(1))[:, None]
        open_, sums = np.arange(len(queries)), np.where(self.ids == own[:, None], -np.inf, 0)
        settled: dict[int, np.ndarray] = {}
        for n, ((rows, dimensions, impacts), off) in enumerate(zip(self.segments, self.off), 1):
            added = np.zeros(self.units.shape)
            added[rows, dimensions] = impacts
            sums += weights[open_] @ added.T
            # Cauchy-Schwarz; the rounding errors of the sums are far below what is added.
            bound = size[open_] * off * (1 + 1e-9) + 1
            least = np.partition(sums - bound, -k, 1)[:, -k, None] if k < len(self.ids) else -np.inf
            possible = (sums + bound >= least) & (sums > -np.inf)
            done = (possible.sum(1) <= max(k, FEW * len(self.ids))) | (n == len(self.segments))
            settled.update((q, np.flatnonzero(p)) for q, p in zip(open_[done], possible[done]))
            open_, sums = open_[~done], sums[~done]
            if not len(open_):
                break
        for q in range(len(queries)):
            # A block of zeros has no segment: all its vectors score 0.
            at = settled.get(q, np.flatnonzero(self.ids != own[q]))
            scores = self.units[at, :shared] @ queries[q, :shared]
            first = np.lexsort((self.ids[at], -scores))[:k]
            yield q, self.ids[at][first], scores[first]


def top_products(rows: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest inner products for each query.

    ``rows`` has ``id`` and ``vector``; ``is_query`` tells which of them are queries.
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to smaller ids."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.select("id", "vector").where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)
    queries = rows.where(is_query).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = checkpointed(packed(rows, INDEXED))
    queries = checkpointed(packed(queries, ASKED)).toDF("query_ids", "queries")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, index = None, None
        for batch in batches:
            for ids, units, query_ids, queries in zip(*(batch[c] for c in ("ids", "units", "query_ids", "queries"))):
                if ids != held:
                    held, index = ids, ImpactIndex(*unpacked(ids, units))
                own, asked = unpacked(query_ids, queries)
                for q, found, scores in index.best(asked, own, k):
                    yield pd.DataFrame({"query_id": own[q], "id": found, "score": scores})

    found = blocks.crossJoin(queries).mapInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return top_products(rows, F.col("id") % 100 == 0).withColumnRenamed("id", "vec_id")

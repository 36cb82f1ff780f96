"""The vector search against scores of all pairs."""

import math
import random

import pytest

from lanewise.llm import vector_search
from lanewise.llm.vector_search import top_products


def vectors(spark, rows):
    return spark.createDataFrame(rows, "id long, vector array<float>, score string")


def brute(rows, k):
    held = []
    for own, vector, _ in rows:
        if own is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            # Values of 32 bits, as the table holds them.
            held.append((own, [math.floor(1024 * x) for x in vector]))
    found = {}
    for own, query in held:
        if own % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in held if i != own)
            found[own] = [(n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return {q: r for q, r in found.items() if r}


def searched(spark, rows, k):
    found = {}
    for r in top_products(vectors(spark, rows), vector_search.F.col("id") % 5 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    return found


def half(x):
    """Rounded to a fraction that 32 bits hold exactly."""
    return round(x * 4096) / 4096


@pytest.mark.parametrize("k", [1, 10])
def test_search_equals_all_pairs(spark, monkeypatch, k):
    monkeypatch.setattr(vector_search, "INDEXED", 70)
    monkeypatch.setattr(vector_search, "ASKED", 8)
    draw = random.Random(k)
    rows = [(n, [half(draw.gauss(0, 1)) for _ in range(12)], "x") for n in range(300)]
    # Groups of equal vectors: ties go to smaller ids.
    rows += [(n, rows[n % 2][1], "x") for n in range(300, 360)]
    assert searched(spark, rows, k) == brute(rows, k)


def test_odd_vectors(spark):
    rows = [
        (0, [1.0, 0.5], "x"), (1, [0.25], "x"), (2, [], "x"), (3, None, "x"), (4, [1.0, None], "x"), (5, [-1.0, 2.0, 3.0], "x"),
        (6, [math.inf, 0.0], "x"), (7, [math.nan], "x"), (None, [1.0], "x"), (10, [0.0, 0.0], "x"), (11, [1.0, 0.5], "x"), (11, [1.0, 0.5], "x"),
    ]
    assert searched(spark, rows, 10) == brute(rows, 10)


def test_zeros_single_rows_and_empty_tables(spark):
    zeros = [(n, [0.0, 0.0], "x") for n in range(15)]
    assert searched(spark, zeros, 3) == brute(zeros, 3)
    assert searched(spark, [(0, [1.0], "x")], 3) == {} == searched(spark, [], 3)


def test_job_answers_every_hundredth_embedding(spark, scratch):
    draw = random.Random(1)
    rows = [(n, [half(draw.gauss(0, 1)) for _ in range(8)]) for n in range(250)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = vector_search.nearest_vectors(spark, scratch)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    best = {r.query_id: r.vec_id for r in found.where("rank = 1").collect()}
    units = [[math.floor(1024 * x) for x in v] for _, v in rows]
    score = lambda a, b: sum(x * y for x, y in zip(units[a], units[b]))
    assert found.count() == 30
    assert best == {q: min((n for n in range(250) if n != q), key=lambda n: (-score(q, n), n)) for q in (0, 100, 200)}

"""Benchmark passages in texts, against a comparison at every position."""

import random

import pandas as pd
from pyspark.sql import functions as F

from lanewise.llm import decontamination
from llm.helpers import ODD, documents, prose


def longest_stretch(same):
    best = score = 0
    for equal in same:
        score = max(0, score + (1 if equal else -4))
        best = max(best, score)
    return best


def places(text, item):
    """Where the item stands in the text, by comparing it at every position."""
    text, item, found = text.split(), item.split(), []
    for start in range(1 - len(item), len(text)):
        same = [0 <= start + n < len(text) and text[start + n] == w for n, w in enumerate(item)]
        share = sum(same) / len(item)
        if share >= (0.8 if len(item) >= 5 else 1) or longest_stretch(same) >= 13:
            found.append((start, share))
    return found


def test_changed_items_of_all_lengths_equal_brute_force():
    r = random.Random(11)
    words = [f"w{n}" for n in range(400)]
    items = [" ".join(r.choices(words, k=size)) for size in range(1, 21) for _ in range(8)]
    texts = []
    for item in items:
        own = item.split()
        for changes in range(len(own) // 5 + 2):
            copy = list(own)
            for n in r.sample(range(len(own)), min(changes, len(own))):
                copy[n] = "changed"
            around = r.choices(words, k=6)
            texts.append(" ".join(r.choice([[*around, *copy], [*copy, *around], [*around[:3], *copy, *around[3:]], copy[1:], copy[:-1]])))
    seeds = decontamination.Seeds.of(pd.DataFrame({"item_id": range(len(items)), "text": items}))
    for text, found in zip(texts, seeds.find(texts), strict=True):
        want = {(n, *place) for n, item in enumerate(items) for place in places(text, item)}
        assert {(f["item_id"], f["first_word"], f["likeness"]) for f in found} == want


def test_odd_texts_and_items(spark):
    item = prose(1, 40)
    benchmark = spark.createDataFrame([(1, item, "x"), (2, None, "x"), (3, "", "x"), (1, item, "x")], "item_id long, text string, lang string")
    found = documents(spark, ODD).select("doc_id", F.explode(decontamination.benchmark_passages(F.col("text"), benchmark)).alias("f"))
    rows = [(r.doc_id, r.f.item_id, r.f.first_word, r.f.likeness) for r in found.orderBy("doc_id").collect()]
    assert rows == [(n, 1, 0, 1.0) for n in (5, 5, 6, 6)]
    nothing = documents(spark, ODD).select(decontamination.benchmark_passages(F.col("text"), benchmark.limit(0)).alias("f"))
    assert nothing.where(F.size("f") > 0).count() == 0

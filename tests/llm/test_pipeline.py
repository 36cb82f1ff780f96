"""The stages of the corpus pipeline, each on its own, and the whole chain."""

import os

import pytest

import corpus_pipeline
from llm.helpers import ODD, prose

FOLDER = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows(spark, texts):
    return spark.createDataFrame([(n, t, None, "web", len(t or "")) for n, t in texts], SCHEMA)


def ids(docs):
    return sorted(r.doc_id for r in docs.collect())


def test_near_duplicates_leave_one_document_of_each_group(spark):
    # One word changes four shingles, which hardly moves the votes of a text this long.
    text = prose(3, 6000)
    copy = f"other {text}"
    docs = rows(spark, [(4, text), (9, text), (7, copy), (5, prose(4, 400)), (8, None), (6, "")])
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == [4, 5, 6]


def test_benchmark_documents_go_and_secrets_are_replaced(spark, scratch):
    item = prose(8, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    secret = "password = hunter2hunter2"  # made up for this test
    docs = rows(spark, [(1, f"{prose(1, 20)} {item}"), (2, f"{prose(2, 20)} {secret} {prose(5, 9)}"), (3, None), (3, None)])
    clean = corpus_pipeline.uncontaminated_documents(spark, docs, scratch)
    assert clean.columns == docs.columns and ids(clean) == [2, 3, 3]
    redacted = corpus_pipeline.redacted_documents(spark, clean, scratch)
    text = next(r for r in redacted.collect() if r.doc_id == 2)
    assert "hunter2" not in text.text and prose(5, 9) in text.text and text.n_chars == len(text.text)


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("empty", [False, True])
def test_all_stages(spark, scratch, empty):
    noise = lambda n: " ".join(w.upper() + "!!" for w in prose(n, 60).split())
    texts = [*ODD, *(prose(n, 60) if n % 2 else noise(n) for n in range(100, 200))]
    docs = rows(spark, enumerate(texts))
    labels = spark.createDataFrame([(len(ODD) + n, n % 2, 0) for n in range(80)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, prose(195, 60)), (2, None)], "item_id long, text string")
    for name, table in {"documents": docs, "labels": labels, "benchmark": benchmark}.items():
        (table.limit(0) if empty else table).write.parquet(f"{scratch}/{name}.parquet")
    found = corpus_pipeline.run(spark, scratch)
    left = set(ids(found))
    prose_ids = {len(ODD) + n for n in range(1, 100, 2)}
    assert {"ids", "decoded"} <= set(found.columns)
    assert left - set(range(len(ODD))) == (set() if empty else prose_ids - {len(ODD) + 95})

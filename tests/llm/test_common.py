"""Samples by hash."""

from lanewise.llm.common import hash_sample


def test_samples_have_about_the_wanted_size_and_stay_the_same(spark):
    rows = spark.range(20_000)
    found = {r.id for r in hash_sample(rows, "id", 1000).collect()}
    assert 850 < len(found) < 1150
    assert {r.id for r in hash_sample(rows.repartition(7), "id", 1000).collect()} == found
    assert hash_sample(rows, "id", 20_000).count() == 20_000 == hash_sample(rows, "id", 10**9).count()
    assert hash_sample(rows.limit(0), "id", 5).count() == 0

"""The first line per id equals a brute-force Python selection on random rows
with NULLs, padded ids and repeats."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lanewise.operators import staging
from lanewise.operators.staging import clean_id, keep_first_per_key
from pyspark.sql import functions as F

SCHEMA = "load_id string, lane string, price decimal(18,2), flag boolean"
COLS = ["load_id", "lane", "price", "flag"]

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["1", " 1", "1 ", "2", "  ", "", None, "3"]),
        st.sampled_from(["A,TX -> B,CA", "a", "", None, "Ä,TX -> B,CA"]),
        st.one_of(st.none(), st.integers(-300, 300).map(lambda c: Decimal(c).scaleb(-2))),
        st.one_of(st.none(), st.booleans()),
    ),
    min_size=1,
    max_size=25,
)


def brute_force(rows):
    groups = {}
    for r in rows:
        key = r[0].strip(" ") if r[0] is not None else None
        if not key:
            continue
        groups.setdefault(key, []).append(r)

    def sort_key(r):
        # Ascending by every column with NULLs last; text compares by code point.
        return tuple((v is None, v if v is not None else 0) for v in r)

    return {k: (min(v, key=sort_key), len(v)) for k, v in groups.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_first_line_per_id_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {
        r["__key"]: (tuple(r[c] for c in COLS), r["copies"])
        for r in keep_first_per_key(df, clean_id(F.col("load_id")), COLS, "copies").collect()
    }
    assert got == brute_force(rows)


def test_busy_ids_are_reduced_apart(spark, monkeypatch):
    monkeypatch.setattr(staging, "BUSY_ROWS", 3)
    monkeypatch.setattr(staging, "BUSY_KEYS", 2)
    rows = [(str(n % k), f"{n % 3}", None if n % 4 else Decimal("1.00"), n % 2 == 0) for k in (2, 3, 5, 7) for n in range(20)]
    found = keep_first_per_key(spark.createDataFrame([*rows, (None, "a", None, True)], SCHEMA), clean_id(F.col("load_id")), COLS, "copies")
    assert {r["__key"]: (tuple(r[c] for c in COLS), r["copies"]) for r in found.collect()} == brute_force(rows)
    assert found.count() == 7


def test_only_lines_of_repeated_ids_are_shuffled(spark, monkeypatch):
    rows = [(str(n), "a", None, True) for n in range(300)] + [("7", "A", None, True), (" 7", "b", None, None)]
    lines = spark.createDataFrame(rows, SCHEMA)
    first = lambda: keep_first_per_key(lines, clean_id(F.col("load_id")), COLS, "copies")
    found = {r["__key"]: (tuple(r[c] for c in COLS), r["copies"]) for r in first().collect()}
    assert found == brute_force(rows)
    # A line that isn't shuffled stays in the part of the input that it was read from.
    place = lambda df, key: {r[0]: r[1] for r in df.select(key, F.spark_partition_id()).collect()}
    read, kept = place(lines.where("lane = 'a'"), "load_id"), place(first(), "__key")
    assert all(kept[i] == read[i] for i in read if i != "7")
    monkeypatch.setattr(staging, "FEW_REPEATED", 0)
    assert {r["__key"]: (tuple(r[c] for c in COLS), r["copies"]) for r in first().collect()} == brute_force(rows)

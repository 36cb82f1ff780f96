"""Fingerprints and near-duplicate components against brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from lanewise.llm import fingerprints, near_duplicates
from llm.helpers import ODD, documents, prose


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    shingles = [" ".join(words[n : n + 4]) for n in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(values, bits):
    group = list(range(len(values)))
    for a, b in combinations(range(len(values)), 2):
        if (values[a] ^ values[b]).bit_count() <= bits and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def test_components_equal_brute_force(spark):
    long = prose(7, 900).split()
    copies = [" ".join([*long[:n], "changed", *long[n + 1 :]]) for n in range(0, 900, 30)]
    texts = [*ODD, *copies, *(prose(n, 50) for n in range(30, 60)), copies[0].upper()]
    rows = near_duplicates.near_duplicate_components(documents(spark, texts)).orderBy("doc_id").collect()
    values = list(map(plain_fingerprint, texts))
    assert [int(r.fingerprint, 16) for r in rows] == values
    assert [r.component_id for r in rows] == roots(values, 4)


@pytest.mark.parametrize("few", [2, 8, 64])
def test_links_hold_crowds_together(spark, monkeypatch, few):
    monkeypatch.setattr(near_duplicates, "FEW", few)
    # A chain of values two bits apart, all with the same upper half, and two others.
    values = [1 << 60 | 1 << n | 1 << (n + 1) for n in range(29)] + [1 << 62, 3 << 61]
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    group = list(range(len(values)))
    for a, b in ((values.index(r.a), values.index(r.b)) for r in links):
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert group == roots(values, 4)


def test_fingerprints_that_meet_by_chance_stay_few(spark, monkeypatch):
    r = random.Random(4)
    halves = [r.getrandbits(31) for _ in range(300)]
    values = [half << 32 | r.getrandbits(32) for half in halves for _ in range(20)]
    entered = []
    links_of = near_duplicates.crowd_links
    monkeypatch.setattr(near_duplicates, "crowd_links", lambda crowd: entered.append(crowd.count()) or links_of(crowd))
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    near = [{a, b} for n in range(0, len(values), 20) for a, b in combinations(values[n : n + 20], 2) if (a ^ b).bit_count() <= 4]
    assert [{r.a, r.b} for r in links.collect()] == near and entered == [0]


def test_block_tables_find_all_within_radius(spark):
    base = 0x1234_5678_9ABC_DEF0
    values = [base, base ^ 1, base ^ (1 << 20 | 1 << 41 | 1 << 60), base ^ 0b1111, 0, 7]
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {(r.fingerprint, r.near) for r in fingerprints.within_radius(rows, rows).collect()}
    assert found == {(a, b) for a in values for b in values if 0 < (a ^ b).bit_count() <= fingerprints.RADIUS}


def test_edited_texts_take_their_end_from_the_next(spark):
    texts = ["abcdef", "XYZ", "", None, "12345678"]
    rows = fingerprints.edited_texts(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["abcXYZ", "XY", "", "", "1234abcd"]


def test_fingerprint_is_the_weighted_majority(spark):
    rows = {r.doc_id: r.fingerprint for r in fingerprints.fingerprinted(documents(spark, ODD)).collect()}
    assert len(rows) == len(ODD) and rows[0] == rows[1] == 0 and rows[5] == rows[6]
    one = spark.createDataFrame([(1, "lantern")], "doc_id long, text string")
    want = one.selectExpr("xxhash64(text)").first()[0]
    assert fingerprints.fingerprinted(one).first().fingerprint == want


def test_fingerprints_that_meet_are_not_gathered_for_a_broadcast(spark, capsys):
    rows = spark.createDataFrame([(v,) for v in (1, 2, 4, 1 << 40)], "fingerprint long")
    links = near_duplicates.fingerprint_links(rows)
    capsys.readouterr()
    links.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan

"""Divergence of sources against a plain computation over all terms."""

import random
import re
from collections import Counter, defaultdict

from lanewise.llm import divergence
from llm.helpers import ODD

LOWER = {c: c + 32 for c in range(65, 91)}


def brute(rows):
    rows = [tuple(x or "" for x in r) for r in rows]
    words = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t.translate(LOWER))
    found = []
    for lang in {r[0] for r in rows}:
        held, uses = Counter(), defaultdict(Counter)
        for own, source, text in rows:
            if own == lang:
                held.update(set(words(text)))
                uses[source].update(words(text))
        kept = sorted((w for w, n in held.items() if n >= 3), key=str.encode)

        def shares(count):
            total = sum(count[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (count[w] + 1) // total for w in kept}

        usual = shares(sum(uses.values(), Counter()))
        p = {s: shares(c) for s, c in uses.items()}
        value = lambda a, b: (a - b) * (a - b) // b
        for source in uses:
            pairs = [(-sum(value(p[source][w], p[o][w]) for w in kept), o.encode(), o) for o in uses if o != source]
            terms = [(-value(p[source][w], usual[w]), w.encode(), w) for w in kept if uses[source][w] and p[source][w] > usual[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                found += [(lang, source, part, item, -v, n) for n, (v, _, item) in enumerate(items, 1)]
    return sorted(found)


def audited(spark, rows):
    docs = spark.createDataFrame([(*r, 7) for r in rows], "lang string, source string, text string, value long")
    return sorted(map(tuple, divergence.source_divergence(docs).collect()))


def made_up(seed, size):
    draw = random.Random(seed)
    terms = ["".join(draw.choice("abcé漢") for _ in range(draw.randint(1, 4))) for _ in range(300)]
    text = lambda: " ".join(draw.choices(terms, range(300, 0, -1), k=draw.randint(0, 60)))
    return [(draw.choice(["en", "en", "fr", None]), draw.choice(["s1", "s1", "s1", "s2", "é", None]), text().title()) for _ in range(size)]


def test_equals_plain_computation_over_several_parts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "PART_TERMS", 40)
    monkeypatch.setattr(divergence, "PORTION", 500)
    rows = made_up(1, 250) + [("en", "s3", t) for t in ODD] + [("en", "none", ""), ("de", "s1", "einmal"), ("de", None, None)]
    found = audited(spark, rows)
    assert found == brute(rows)
    assert {("de", "s1", "pair", "", 0, 1), ("de", "", "pair", "s1", 0, 1)} <= set(found)


def test_ranks_end_at_the_limit_and_ties_follow_byte_order(spark):
    # 260 terms that only one source uses, each once a document.
    terms = " ".join(f"{a}{b}" for a in "abcdefghijklm" for b in "zyxwvutsrqponmlkjih é"[:20])
    rows = [("en", "s1", terms)] * 3 + [("en", "s2", "river")] * 3
    found = audited(spark, rows)
    assert found == brute(rows) and sum(r[1:3] == ("s1", "term") for r in found) == 200


def test_empty_table(spark):
    assert audited(spark, []) == []

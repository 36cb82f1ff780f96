"""Spelling variants against comparisons of all pairs of words."""

import random
import re
from collections import Counter

from lanewise.llm.spelling import near_words, spelling_variants
from llm.helpers import ODD, documents


def one_edit(a, b):
    """Whether exactly one inserted, deleted or replaced character makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:n] + b[n + 1 :] == a for n in range(len(b)))


def brute(texts):
    lower = {c: c + 32 for c in range(65, 91)}
    n = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(lower)) if len(w) >= 5)
    n = {w: c for w, c in n.items() if c >= 3}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


def found(spark, texts):
    rows = spelling_variants(documents(spark, texts)).collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


def test_variants_equal_brute_force(spark):
    draw = random.Random(3)
    base = ["".join(draw.choice("abé") for _ in range(draw.randint(4, 9))) for _ in range(60)]
    texts = list(ODD)
    for word in base:
        for _ in range(8):
            other = list(word)
            for _ in range(draw.randint(0, 2)):
                at = draw.randrange(len(other) + 1)
                other[at : at + draw.randint(0, 1)] = draw.choice(["", "a", "b", "é"])
            texts.append(" ".join(["".join(other).capitalize()] * draw.choice([1, 3, 4, 7, 20])))
    want = brute(texts)
    assert found(spark, texts) == want
    assert any(root not in (word, form) for word, form, root, *_ in want)


def test_every_single_edit_is_found(spark):
    # All edits of a few words, with letters outside ASCII, as words of their own.
    words = {"abcde", "garden", "lanternÿ", "aaaaaaa", "mississippi"}
    for word in list(words):
        for at in range(len(word) + 1):
            words |= {word[:at] + "q" + word[at:], word[:at] + "q" + word[at + 1 :], word[:at] + word[at + 1 :]}
    words = sorted(w for w in words if len(w) >= 5)
    pairs = near_words(spark.createDataFrame([(w, 3) for w in words], "word string, n long")).collect()
    assert sorted((r.word, r.near) for r in pairs) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_chains_and_empty_tables(spark):
    texts = ["lanternab " * 3 + "lanterna " * 6 + "lantern " * 12 + "lanter " * 24 + "lante " * 48, None, ""]
    assert {r[0]: r[2] for r in found(spark, texts)} == {w: "lante" for w in ("lanternab", "lanterna", "lantern", "lanter", "lante")}
    assert found(spark, []) == set()

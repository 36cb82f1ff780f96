"""Small document tables for tests; all texts and secrets are made up."""

from __future__ import annotations

import random

WORDS = "river stone cloud maple winter garden copper lantern harbor meadow signal timber velvet island canyon".split()


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "s", "ing"]) for _ in range(words))


#: Texts that are null, empty, blank, repeated, very long or unusual.
ODD = [None, "", "  \n ", "a", "a", prose(1, 40), prose(1, 40), prose(2, 20_000), "ΑΣ İ ½ 漢字 🎉\x1c\x85end", "x  y \n z <|endoftext|> it's"]


def documents(spark, texts, **more):
    """Documents with a clashing extra column for each common output name."""
    rows = [(n, t, "en" if n % 2 else None, "x", 1.5) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, fingerprint string, score double")

"""License statements in texts, by ordered signature rules.

A text is read as lower-case words, so line breaks and signs don't matter.  Each
rule is tried whose keyword begins a word of the text.  Rules with a lower rank are more certain; a find that
lies inside one of a lower or equal rank is dropped.

Null and empty texts have no words and no licenses.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.common import read_documents

#: Phrases that always count, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: License families: label, keyword, name as a pattern over words, version pattern.
FAMILIES = [
    ("gpl", "gpl", r"(?:gnu )?gpl", r"v?[123](?: 0)?"),
    ("gpl", "general", r"(?:gnu )?general public license", r"[123](?: 0)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", r"v?[23](?: [01])?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license", r"[23](?: [01])?"),
    ("lgpl", "library", r"(?:gnu )?library general public license", r"2(?: 0)?"),
    ("agpl", "agpl", r"(?:gnu )?agpl", r"v?3(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public license", r"[13](?: 0)?"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation license", r"1 [123]"),
    ("apache", "apache", r"apache(?: software)?", r"(?:1 [01]|2(?: 0)?)"),
    ("mit", "mit", r"mit(?: x11)?", r"0"),
    ("mit", "expat", r"expat", r"0"),
    ("bsd", "bsd", r"(?:(?:simplified|modified|new|revised|original|[0234] clause) )?bsd", r"[0234] clause"),
    ("isc", "isc", r"isc", r"0"),
    ("mpl", "mozilla", r"mozilla public", r"(?:1 [01]|2 0)"),
    ("mpl", "mpl", r"mpl", r"(?:1 [01]|2 0)"),
    ("epl", "eclipse", r"eclipse public", r"[12] 0"),
    ("cddl", "cddl", r"cddl", r"1 [01]"),
    ("cddl", "distribution", r"common development and distribution", r"1 [01]"),
    ("eupl", "european", r"european union public", r"1 [012]"),
    ("artistic", "artistic", r"(?:perl )?artistic", r"[12] 0"),
    ("zlib", "zlib", r"zlib(?: libpng)?", r"0"),
    ("boost", "boost", r"boost software", r"1 0"),
    ("python", "python", r"python software foundation", r"2(?: 0)?"),
    ("ofl", "font", r"sil open font", r"1 [01]"),
    ("unlicense", "unlicense", r"unlicense", r"0"),
    ("bsd", "0bsd", r"0bsd", r"0"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl", r"1 [123]"),
    ("gfdl", "fdl", r"(?:gnu )?fdl", r"1 [123]"),
    ("epl", "epl", r"epl", r"[12] 0"),
    ("eupl", "eupl", r"eupl", r"1 [012]"),
    ("ofl", "ofl", r"(?:sil )?ofl", r"1 [01]"),
    ("boost", "bsl", r"bsl", r"1 0"),
    ("python", "psf", r"psf", r"2(?: 0)?"),
    ("odbl", "odbl", r"(?:odc )?odbl", r"1 0"),
    ("ms-pl", "ms pl", r"ms pl", r"0"),
    ("ms-rl", "ms rl", r"ms rl", r"0"),
    ("afl", "afl", r"afl", r"(?:1 [12]|2 [01]|3 0)"),
    ("afl", "academic", r"academic free", r"(?:1 [12]|2 [01]|3 0)"),
    ("osl", "osl", r"osl", r"(?:1 [01]|2 [01]|3 0)"),
    ("osl", "open software", r"open software", r"(?:1 [01]|2 [01]|3 0)"),
    ("cpl", "common public", r"common public", r"1 0"),
    ("cecill", "cecill", r"cecill(?: [bc])?", r"(?:1 [01]|2 [01])"),
    ("upl", "universal", r"universal permissive", r"1 0"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)?", r"0"),
    ("mulan", "mulan", r"mulan(?: permissive software| psl)", r"[12](?: 0)?"),
    ("sspl", "sspl", r"sspl", r"1(?: 0)?"),
    ("sspl", "server side", r"server side public", r"1(?: 0)?"),
    ("busl", "business source", r"business source", r"1 [01]"),
    ("wtfpl", "wtfpl", r"wtfpl", r"2"),
    ("odbl", "database", r"open (?:data commons )?(?:open )?database", r"1 0"),
    ("ms-pl", "microsoft", r"microsoft public", r"0"),
    ("ms-rl", "reciprocal", r"microsoft reciprocal", r"0"),
    ("postgresql", "postgresql", r"postgresql", r"0"),
    ("openssl", "openssl", r"openssl", r"0"),
    ("cc0", "cc0", r"(?:creative commons )?cc0", r"1 0(?: universal)?"),
    ("cc-by-nc-nd", "by nc nd", r"(?:cc|creative commons) by nc nd", r"[1234] [05]"),
    ("cc-by-nc-sa", "by nc sa", r"(?:cc|creative commons) by nc sa", r"[1234] [05]"),
    ("cc-by-nc", "by nc", r"(?:cc|creative commons) by nc", r"[1234] [05]"),
    ("cc-by-nd", "by nd", r"(?:cc|creative commons) by nd", r"[1234] [05]"),
    ("cc-by-sa", "by sa", r"(?:cc|creative commons) by sa", r"[1234] [05]"),
    ("cc-by", "by", r"(?:cc|creative commons) by", r"[1234] [05]"),
    ("cc-by-sa", "sharealike", r"creative commons attribution sharealike", r"[1234] [05]"),
    ("cc-by-nc", "noncommercial", r"creative commons attribution noncommercial", r"[1234] [05]"),
    ("cc-by", "attribution", r"creative commons attribution", r"[1234] [05]"),
]
#: A version after a name, also joined to it: "gpl version 3", "gpl v3", "gplv3", "gpl3".
VERSION = r"(?:(?: licen[cs]e)?(?: version| ver| v)? v?|v?){version}"
#: How a family is named: rank, certainty and the words around its name.
STATEMENTS = [
    (0, 1.0, r"spdx license identifier {name}(?:{joined})?(?: only| or later)?"),
    (1, 0.95, r"(?:dual |re)?(?:licen[cs]ed|released|distributed|available|published|provided|shared|offered) under (?:the |an? )?(?:terms of )?(?:the )?{name}(?:{joined}| licen[cs]e)?"),
    (1, 0.95, r"(?:dual |re)?licen[cs]ed (?:with|as|by) (?:the |an? )?{name}(?:{joined}| licen[cs]e)?"),
    # Works are also released by organisations of these names: only a license counts here.
    (1, 0.95, r"(?:released|distributed|available|published|provided|shared|offered) (?:with|as|by) (?:the |an? )?{name}(?:{joined}| licen[cs]e)"),
    (2, 0.9, r"(?:subject to|governed by|according to|covered by|under) (?:the |an? )?(?:terms (?:and conditions )?of )(?:the |an? )?{name}(?:{joined}| licen[cs]e)?"),
    (2, 0.9, r"(?:subject to|governed by|according to|covered by) (?:the |an? )?{name}(?:{joined}| licen[cs]e)?"),
    (3, 0.8, r"{name}{joined}"),
    (4, 0.6, r"(?:the )?{name} (?:style |type )?licen[cs]ed?"),
    (5, 0.5, r"licen[cs]e[sd]?(?: is| type| name| id)? (?:the )?{name}"),
]
#: Sentences of license texts: label, keyword and pattern.
TEXTS = [
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("apache", "compliance", r"you may not use this file except in compliance with the license"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("apache", "contributor", r"licensed to the apache software foundation asf under one or more contributor license agreements"),
    ("agpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("gpl", "verbatim", r"everyone is permitted to copy and distribute verbatim copies of this license document"),
    ("mpl", "source code form", r"this source code form is subject to the terms of the mozilla public license"),
    ("gfdl", "permission", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("boost", "permission", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("postgresql", "permission", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("cc0", "waived", r"has waived all copyright and related or neighboring rights"),
    ("wtfpl", "do what", r"do what the fuck you want to public license"),
    ("bsd", "endorse", r"may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("public-domain", "domain", r"(?:dedicated to|released into|placed in|in) the public domain"),
    ("proprietary", "reserved", r"all rights reserved"),
]
#: A-Z as a-z; ASCII characters that are neither letters nor digits as spaces.
WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


@dataclass(frozen=True)
class Rule:
    rank: int
    certainty: float
    label: str
    keyword: bytes
    pattern: re.Pattern


def rules() -> list[Rule]:
    """All signature rules, most certain first."""
    out = [
        Rule(rank, certainty, label, keyword.encode(), re.compile(rb" " + words.format(name=f"(?:{name})", joined=VERSION.format(version=version)).encode() + rb"(?= )"))
        for rank, certainty, words in STATEMENTS
        for label, keyword, name, version in FAMILIES
    ]
    out += [Rule(0, 1.0, label, keyword.encode(), re.compile(b" " + text.encode() + b"(?= )")) for label, keyword, text in TEXTS]
    return sorted(out, key=lambda r: r.rank)


def scan(text: str, ordered: list[Rule]) -> tuple[int, list[tuple], list[tuple]]:
    """Number of words; places of the fixed phrases (word, label); and the rules'
    finds (first word, word after the last, label, certainty)."""
    words = text.encode("utf-8", "replace").translate(WORDS).split()
    joined = b" " + b" ".join(words) + b" "
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    number = lambda at: int(np.searchsorted(spaces, at))
    places = [
        (number(m.start()), label)
        for phrase, label in PHRASES.items()
        for m in re.finditer(b" (?=" + phrase.encode() + b" )", joined)
    ]
    kept: list[tuple] = []
    # The starts of what is kept, in order, and how far the spans up to each reach.
    starts, reach = [], []
    present = {k for k in {rule.keyword for rule in ordered} if b" " + k in joined}
    for rule in ordered:
        if rule.keyword in present:
            new = []
            for m in rule.pattern.finditer(joined):
                before = bisect_right(starts, m.start())
                if not before or reach[before - 1] < m.end():
                    new.append((m.start(), m.end(), rule.label, rule.certainty))
            if new:
                kept = sorted(kept + new)
                starts, reach = [k[0] for k in kept], list(accumulate((k[1] for k in kept), max))
    finds = [(number(a), number(b), label, certainty) for a, b, label, certainty in kept]
    return len(words), sorted(places), sorted(finds)


FOUND = (
    "n_words long, phrases array<struct<word: long, label: string>>, "
    "licenses array<struct<first_word: long, end_word: long, label: string, certainty: double>>"
)


def find_licenses(text: Column) -> Column:
    """A struct of ``n_words``, ``phrases`` and ``licenses`` for a text column."""

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ordered = rules()
        for texts in batches:
            found = [scan(t, ordered) for t in texts.fillna("")]
            yield pd.DataFrame(
                {
                    "n_words": [n for n, _, _ in found],
                    "phrases": [[dict(zip(("word", "label"), p)) for p in places] for _, places, _ in found],
                    "licenses": [
                        [dict(zip(("first_word", "end_word", "label", "certainty"), f)) for f in finds] for _, _, finds in found
                    ],
                }
            )

    return find.asNondeterministic()(text)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Places of the fixed phrases and all license labels of every document."""
    found = read_documents(spark, folder).select("doc_id", find_licenses(F.col("text")).alias("f")).select("doc_id", "f.*")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "licenses.label")).alias("labels"),
        F.greatest(
            F.coalesce(F.array_max("licenses.certainty"), F.lit(0.0)),
            F.when(F.size("phrases") > 0, 0.5).otherwise(0.0),
        ).alias("score"),
    )

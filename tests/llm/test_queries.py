"""The queries over a folder of documents, column by column against plain versions."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from lanewise.llm import bpe, credentials, fingerprints, language_model, licenses, token_file
from llm.helpers import ODD, documents, prose

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
LOWER = {c: c + 32 for c in range(65, 91)}
# Credentials and license notices are made up for these tests.
TEXTS = [
    *ODD,
    'é password="abcDEF12/+" and Api_Key: short, API-KEY=longenough1; token = tok-en.value_9',
    f"AKIA{'Q7' * 8} AKIA{'Q7' * 5} {'0a1b' * 8} {'0a1b' * 7} secret={'0f' * 20}",
    "Under the Apache License, MIT-License or CC BY; gnu GENERAL public license. apache licenses",
    *(prose(n, 30) for n in range(40, 60)),
    prose(1, 40),
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    documents(spark, TEXTS).write.parquet(f"{path}/documents.parquet")
    return path


def rows_of(found):
    rows = {r.doc_id: r for r in found.collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    return [(rows[n], text or "") for n, text in enumerate(TEXTS)]


def test_secret_spans(spark, folder):
    # Letters in either case are spelled out, as other letters mustn't match them.
    name = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))
    assign = re.compile(f"({name})[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    for row, text in rows_of(credentials.secret_spans(spark, folder)):
        kinds = {
            "assign": [m.span() for m in assign.finditer(text) if len(m[2]) >= 8],
            "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
            "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
        }
        assert [row.n_assign, row.n_access, row.n_hex] == list(map(len, kinds.values()))
        spans = sorted((a, n, f"{kind}:{a}:{b}") for n, (kind, own) in enumerate(kinds.items()) for a, b in own)
        assert row.base_sha256 == digest(",".join(s for *_, s in spans))
        assert {s for *_, s in spans} <= set(row.spans.split(","))


def test_license_labels(spark, folder):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for row, text in rows_of(licenses.license_labels(spark, folder)):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        found = [(n, n + len(p.split()) - 1, k) for p, k in phrases.items() for n in range(len(words)) if words[n : n + len(p.split())] == p.split()]
        starts = [n for n, *_ in found] or [None]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(found), min(starts), max(starts))
        labels = {k for *_, k in found}
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(row.labels.split(",")) | {""}
        assert 0 <= row.score <= 1


def test_language_model_counts(spark, folder):
    tokens = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER)), None]
    held = lambda n: zlib.crc32(str(n).encode()) % 5 == 1
    counts = Counter(t for n, text in enumerate(TEXTS) if not held(n) for t in tokens(text or ""))
    total = counts.total()
    for row, text in rows_of(language_model.text_scores(spark, folder)):
        own = tokens(text)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held(row.doc_id), len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own))
        assert row.score < 0


def test_edited_texts_and_near_documents(spark, folder):
    found = rows_of(fingerprints.edit_likeness(spark, folder, every=2))
    values = [int(row.fingerprint, 16) for row, _ in found]
    for n, (row, text) in enumerate(found):
        half, following = len(text) // 2, found[(n + 1) % len(found)][1]
        assert row.n_chars == len(text) and row.edited_sha256 == digest(text[: len(text) - half] + following[:half])
        assert row.near_next == 1 - (values[n] ^ values[(n + 1) % len(values)]).bit_count() / 64
        assert row.near_edited == 1 - (values[n] ^ int(row.edited_fingerprint, 16)).bit_count() / 64
        near = sum((v ^ values[n]).bit_count() <= fingerprints.RADIUS for v in values) - 1
        assert row.n_near == (None if n % 2 else near)


@needs_tokenizers
def test_encodings(spark, folder):
    words, data = (Tokenizer.from_file(f"{FOLDER}/{name}.json") for name in ("word_bpe_49k", "byte_bpe_50k"))
    for row, text in rows_of(bpe.encoding_digests(spark, folder)):
        ids = words.encode(text, add_special_tokens=False).ids
        decoded = words.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), digest(" ".join(map(str, ids))), digest(decoded))
    start = 0
    for row, text in rows_of(token_file.token_file_index(spark, folder)):
        ids = [*data.encode(text, add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)

"""Encoders against the tokenizers library, and round trips of the token file."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lanewise.llm import bpe, range_coder, token_file
from llm.helpers import ODD, documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def odd_texts():
    r = random.Random(5)
    letters = "aaabcdeABC '’.,!<|>é́Σσ漢\t\n 12½'s'll🎉 \x1fİ"
    return [t or "" for t in ODD] + ["".join(r.choice(letters) for _ in range(r.randint(1, 60))) for _ in range(1500)]


def test_merge_rounds_equal_the_library():
    path = f"{FOLDER}/word_bpe_49k.json"
    library, coder = Tokenizer.from_file(path), bpe.PairMerger(path)
    encoder = bpe.ChunkEncoder(coder.ids_of)
    texts = odd_texts()
    for text, ids in zip(texts, encoder.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want
        assert coder.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_documents_are_encoded_and_decoded(spark):
    rows = bpe.encoded_documents(documents(spark, ODD), f"{FOLDER}/word_bpe_49k.json").collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(ODD)
    assert found[0].ids == [] and found[0].decoded == ""
    assert found[5].ids == found[6].ids != []
    empty = documents(spark, []).limit(0)
    assert bpe.encoded_documents(empty, f"{FOLDER}/word_bpe_49k.json").count() == 0


def test_chunked_encoding_equals_whole_texts():
    path = f"{FOLDER}/byte_bpe_50k.json"
    library, texts = Tokenizer.from_file(path), odd_texts()
    for text, ids in zip(texts, token_file.TextEncoder(path).encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_range_coder_round_trip():
    r = np.random.default_rng(1)
    blocks = [r.integers(0, 50_257, range_coder.BLOCK), np.zeros(1000, int), r.zipf(1.3, 700) % 50_257, np.array([50_256])]
    coded = range_coder.encode(blocks, 50_257)
    back = range_coder.decode(coded, list(map(len, blocks)), 50_257)
    assert all((a == b).all() for a, b in zip(blocks, back))
    assert len(coded[1]) < 300  # a constant block costs almost nothing


def test_damaged_block_is_noticed():
    data = bytearray(token_file.pack(np.arange(5000), 50_257))
    data[4000] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_file.unpack(bytes(data), 50_257)


def test_token_file_holds_all_documents_in_order(spark, scratch):
    path = f"{FOLDER}/byte_bpe_50k.json"
    token_file.write_token_file(documents(spark, ODD).repartition(3), f"{scratch}/ids", path)
    library, start = Tokenizer.from_file(path), 0
    for row, text in zip(token_file.read_token_file(spark, f"{scratch}/ids", path).orderBy("doc_id").collect(), ODD, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)

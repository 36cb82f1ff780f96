"""Token files: the ids of a document collection, range-coded in checksummed blocks.

A token file is a Parquet folder.  A row is a segment: consecutive documents in
ascending ``doc_id`` order with their numbers of ids, and the ids of all of them
in blocks that can be read on their own.  A document may cross blocks but not
segments.  Each block starts with three little-endian 32-bit numbers: its ids,
the bytes of its code and the CRC-32 of its ids; reading fails if that differs.

Null and empty texts have only the end id.  A row without ``doc_id`` comes first.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.llm import range_coder
from lanewise.llm.common import ChunkEncoder, portions, read_documents, tokenizer_path
from lanewise.session import new_run_dir

#: Marks the first chunk of a text, which has no space before it.
FIRST = "\ue000"
#: Texts in which a space has other white space beside it, or that hold the mark.
IRREGULAR = re.compile(rf" \s|\s |{FIRST}")
#: Ids of documents that are coded together; a longer document is coded alone.
SEGMENT_IDS = range_coder.LANES * range_coder.BLOCK
SEGMENTS = "part int, number int, n_ids long, doc_ids array<long>, sizes array<long>, blocks binary"


class TextEncoder:
    """Encodes with the tokenizers library, each chunk between spaces only once.

    A byte-level vocabulary never joins a space to what stands before it, so
    chunks encode on their own wherever a single space parts two words.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.chunks = ChunkEncoder(self.ids_of, remembered=250_000)

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(c.ids, np.int32) for c in coded]

    def ids_of(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.whole([c[1:] if c[:1] == FIRST else " " + c for c in chunks])
        return np.concatenate(ids), np.array(list(map(len, ids)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        odd = [bool(IRREGULAR.search(t)) for t in texts]
        whole = iter(self.whole([t for t, o in zip(texts, odd) if o]))
        split = iter(self.chunks.encode([FIRST + t for t, o in zip(texts, odd) if not o]))
        return [next(whole if o else split) for o in odd]


def pack(ids: np.ndarray, vocabulary: int) -> bytes:
    blocks = [ids[n : n + range_coder.BLOCK] for n in range(0, len(ids), range_coder.BLOCK)]
    out = []
    for n in range(0, len(blocks), range_coder.LANES):
        some = blocks[n : n + range_coder.LANES]
        for block, code in zip(some, range_coder.encode(some, vocabulary)):
            head = np.array([len(block), len(code), zlib.crc32(block.astype("<u4"))], "<u4")
            out += [head.tobytes(), code]
    return b"".join(out)


def unpack(data: bytes, vocabulary: int) -> np.ndarray:
    """All ids of packed blocks; ValueError if a block isn't as it was written."""
    heads, codes, at = [], [], 0
    while at < len(data):
        heads.append(np.frombuffer(data, "<u4", 3, at).tolist())
        codes.append(data[at + 12 : at + 12 + heads[-1][1]])
        at += 12 + heads[-1][1]
    out = []
    for n in range(0, len(codes), range_coder.LANES):
        some = heads[n : n + range_coder.LANES]
        ids = range_coder.decode(codes[n : n + range_coder.LANES], [h[0] for h in some], vocabulary)
        out += [block.astype("<u4") for block in ids]
        if any(zlib.crc32(block) != h[2] for block, h in zip(out[n:], some)):
            raise ValueError("a block of the token file is damaged")
    return np.concatenate(out) if out else np.zeros(0, "<u4")


def write_token_file(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encodes every document, adds ``end_id`` to each and writes the token file.

    ``vocabulary`` is the path of a byte-level tokenizer file that every executor
    can read.
    """

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, number = TextEncoder(vocabulary), TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        held: list[np.ndarray] = []
        total = 0

        def segment() -> pd.DataFrame:
            blocks = pack(np.concatenate(held), encoder.vocabulary)
            return pd.DataFrame([(part, number, total, keys, list(map(len, held)), blocks)], columns=names)

        names = [field.split()[0] for field in SEGMENTS.split(", ")]
        for batch in batches:
            ids = (own for texts in portions(batch["text"], 4_000_000) for own in encoder.encode(texts))
            for key, own in zip(batch["doc_id"].astype("Int64"), ids):
                if held and total + len(own) >= SEGMENT_IDS:
                    yield segment()
                    keys, held, total, number = [], [], 0, number + 1
                keys.append(None if key is pd.NA else int(key))
                held.append(np.append(own, np.int32(end_id)))
                total += len(held[-1])
        if held:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(segments, SEGMENTS).write.parquet(path)


def read_token_file(spark: SparkSession, path: str, vocabulary: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit numbers) of every document."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = TextEncoder(vocabulary).vocabulary
        for batch in batches:
            for row in batch.itertuples():
                ids, ends = unpack(row.blocks, size), np.cumsum(row.sizes)
                for n in range(0, len(ends), 2000):
                    own = pd.DataFrame({"doc_id": pd.array(row.doc_ids, "Int64")[n : n + 2000], "n_tokens": row.sizes[n : n + 2000]})
                    stops = ends[n : n + 2000]
                    own["before"] = stops - own["n_tokens"]
                    own["ids"] = [ids[a:b].tobytes() for a, b in zip(own["before"], stops)]
                    yield own.assign(part=row.part, number=row.number)

    file = spark.read.schema(SEGMENTS).parquet(path)
    # One small row a segment: how many ids stand before it in the whole file.
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = file.select("part", "number", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("offset"))
    docs = file.mapInPandas(documents, "part int, number int, doc_id long, before long, n_tokens long, ids binary")
    return docs.join(offsets, ["part", "number"]).select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def token_file_index(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Writes the token file of all documents and lists each document's place,
    number of ids and checksum as they are read back from it."""
    vocabulary = vocabulary or tokenizer_path("byte_bpe_50k.json")
    path = f"{new_run_dir(spark, 'tokens')}/ids"
    write_token_file(read_documents(spark, folder), path, vocabulary)
    return read_token_file(spark, path, vocabulary).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
